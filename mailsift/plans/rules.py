"""Cleaning rules and the cleaning pipeline.

A :class:`CleaningRules` value says which columns are imputed, dropped and
scrubbed; :data:`DEFAULT_RULES` is the rule set for campaign metadata. The
pipeline builds one lazy plan: a single mode job runs first (its winners
become literals), then cleaning is a projection, and both missing-value
profiles are global aggregates.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailsift.functions.columns import col, present, value_set
from mailsift.functions.tokens import (
    CATEGORY_FALLBACK,
    CATEGORY_TOKENS,
    LOAD_TOKENS,
    TEXT_PLACEHOLDER,
    TEXT_TOKENS,
)
from mailsift.operators.clean import (
    DEFAULT_TIMESTAMP_FORMATS,
    _replace,
    drop_columns,
    normalize_column_names,
    nullify_tokens,
    scrub_text_columns,
    timestamp_expr,
    token_null_expr,
)
from mailsift.operators.impute import column_modes, fill_with_modes
from mailsift.operators.quality import missing_profile


@dataclass(frozen=True)
class CleaningRules:
    """Which columns each cleaning step touches, by exact name."""

    timestamp_columns: Sequence[str] = ("Sending_Date",)
    timestamp_formats: Sequence[str] = DEFAULT_TIMESTAMP_FORMATS
    category_columns: Sequence[str] = ("Sending_Time", "Day")
    category_tokens: Sequence[str] = CATEGORY_TOKENS
    category_fallback: str = CATEGORY_FALLBACK
    drop: Sequence[str] = ("To", "Logo", "Sender_Name")
    # 'Coined.Word' can never match a normalised name (its dot is gone),
    # so that column passes through unscrubbed unless a caller lists
    # 'CoinedWord'.
    text_columns: Sequence[str] = (
        "Closing_Remarks", "Coined.Word", "Sender_Email", "Sender_Title", "Url_Title",
    )
    text_tokens: Sequence[str] = TEXT_TOKENS
    text_placeholder: str = TEXT_PLACEHOLDER
    profile_exclude: Sequence[str] = ("Email_Content",)
    load_tokens: Sequence[str] = field(default=LOAD_TOKENS)


DEFAULT_RULES = CleaningRules()


@dataclass
class CleanResult:
    """A cleaned table and its missing-value report.

    ``apply`` is the cleaning projection (with the modes fixed), so the
    report can run it over a table that also carries the loaded columns.
    """

    loaded: DataFrame
    cleaned: DataFrame
    apply: Callable[[DataFrame], DataFrame]
    exclude: tuple[str, ...]

    @property
    def missing_before(self) -> DataFrame:
        """Null cells per column of the loaded table."""
        return missing_profile(self.loaded, self.exclude)

    @property
    def missing_after(self) -> DataFrame:
        """Null cells per column of the cleaned table."""
        return missing_profile(self.cleaned, self.exclude)

    @property
    def comparison(self) -> DataFrame:
        """Null counts per column before and after, ordered by column name.

        One pass: the loaded columns ride along under private names through
        the cleaning projection, and one global aggregate counts both
        sides. A column the cleaning dropped has a null "after" count.
        """
        before = [c for c in self.loaded.columns if c not in self.exclude]
        tags = {c: f"__before_{i}" for i, c in enumerate(before)}
        wide = self.apply(
            self.loaded.select(*[col(c) for c in self.loaded.columns], *[col(c).alias(t) for c, t in tags.items()])
        )
        after = [c for c in self.cleaned.columns if c not in self.exclude]
        counts = wide.agg(
            *[F.count_if(col(t).isNull()).alias(f"b{i}") for i, t in enumerate(tags.values())],
            *[F.count_if(col(c).isNull()).alias(f"a{j}") for j, c in enumerate(after)],
        )
        rows = []
        for name in sorted(set(before) | set(after)):
            b = F.col(f"b{before.index(name)}") if name in tags else F.lit(None).cast("bigint")
            a = F.col(f"a{after.index(name)}") if name in after else F.lit(None).cast("bigint")
            rows.append(F.struct(F.lit(name).alias("column_name"), b.alias("missing_before"), a.alias("missing_after")))
        return counts.select(F.inline(F.array(*rows))).orderBy("column_name")


def load_tokens_to_null(df: DataFrame, tokens: Sequence[str] = LOAD_TOKENS) -> DataFrame:
    """Null every string cell equal to a load token."""
    return nullify_tokens(df, None, tokens)


def imputation_modes(df: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> dict[str, object]:
    """The fill value of every imputed column, found in one job."""
    return column_modes(prepare_imputed(df, rules), _imputed_columns(df, rules))


def _imputed_columns(df: DataFrame, rules: CleaningRules) -> list[str]:
    return present(df, rules.timestamp_columns) + present(df, rules.category_columns)


def prepare_imputed(df: DataFrame, rules: CleaningRules) -> DataFrame:
    """The imputed columns as the modes see them: timestamps parsed, category tokens null."""
    exprs = {n: timestamp_expr(col(n), rules.timestamp_formats) for n in present(df, rules.timestamp_columns)}
    categories = present(df, rules.category_columns)
    if categories:
        token_set = value_set(rules.category_tokens)
        exprs.update({n: token_null_expr(col(n), token_set) for n in categories})
    return _replace(df, exprs)


def clean_table(
    df: DataFrame,
    rules: CleaningRules = DEFAULT_RULES,
    keys: Sequence[str] = (),
    normalize: bool = True,
    modes: dict[str, object] | None = None,
) -> CleanResult:
    """Clean a loaded table (load tokens already null) and profile it.

    Steps: names normalised; timestamps parsed and filled with their mode;
    category tokens nulled and filled with the mode, else the fallback;
    listed columns dropped; free-text columns scrubbed. ``keys`` are carried
    through and left out of the profiles, as are ``rules.profile_exclude``.
    The modes are found by one aggregation job when this is called, unless
    ``modes`` gives them (as from counts kept by a stream); the cleaning
    itself is a lazy projection.
    """
    if normalize:
        df = normalize_column_names(df)
    exclude = tuple(keys) + tuple(rules.profile_exclude)
    ts_cols = present(df, rules.timestamp_columns)
    cat_cols = present(df, rules.category_columns)
    if modes is None:
        modes = column_modes(prepare_imputed(df, rules), ts_cols + cat_cols)
    modes = {n: modes.get(n) for n in ts_cols + cat_cols}

    def apply(frame: DataFrame) -> DataFrame:
        filled = fill_with_modes(prepare_imputed(frame, rules), {n: modes[n] for n in ts_cols})
        filled = fill_with_modes(filled, {n: modes[n] for n in cat_cols}, rules.category_fallback)
        dropped = drop_columns(filled, rules.drop)
        return scrub_text_columns(
            dropped, present(dropped, rules.text_columns), rules.text_tokens, rules.text_placeholder
        )

    return CleanResult(df, apply(df), apply, exclude)
