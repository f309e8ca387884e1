"""Cleaning operators: column names, dropping, token nulling, text scrubbing.

All of them are projections. Rules that name a column apply only when that
exact (case-sensitive) name is present, so a rule for ``Day`` never touches a
``day`` column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailsift.functions.columns import col, is_one_of, present, select_positions, string_columns, value_set
from mailsift.functions.names import normalize_name
from mailsift.functions.text import WS_CLASS, capitalize_first, strip_ws
from mailsift.functions.tokens import TEXT_PLACEHOLDER, TEXT_TOKENS

# Default formats tried, in order, when a text column is parsed to timestamps.
DEFAULT_TIMESTAMP_FORMATS = ("yyyy-MM-dd HH:mm:ss", "yyyy-MM-dd", "M/d/yyyy")

# Characters that survive text scrubbing: a-z, 0-9, whitespace and . , ! ?
_DISALLOWED_TEXT = r"[^a-z0-9" + WS_CLASS + r".,!?]"


class ColumnNameCollision(ValueError):
    """Two columns normalise to the same name (compared without case)."""


def normalized_names(names: Sequence[str]) -> list[str]:
    """Normalised names; raises :class:`ColumnNameCollision` on a clash."""
    out = [normalize_name(n) for n in names]
    seen: dict[str, str] = {}
    for raw, new in zip(names, out):
        key = new.casefold()
        if key in seen:
            raise ColumnNameCollision(
                f"columns {seen[key]!r} and {raw!r} both normalise to {new!r} "
                "(names are compared without case)"
            )
        seen[key] = raw
    return out


def normalize_column_names(df: DataFrame) -> DataFrame:
    """Rename every column to its normalised name, keeping case and order."""
    return df.toDF(*normalized_names(df.columns))


def drop_columns(df: DataFrame, cols: Sequence[str] = ("To", "Logo", "Sender_Name")) -> DataFrame:
    """Drop the listed columns that exist under exactly that name; ignore the rest."""
    drop = set(cols)
    keep = [i for i, n in enumerate(df.columns) if n not in drop]
    if len(keep) == len(df.columns):
        return df
    return select_positions(df, keep)


def _parsed_parts(text: Column, fmt: str) -> Column | None:
    """Zone-free parse for the built-in formats; None for other formats."""
    shapes = {
        "yyyy-MM-dd HH:mm:ss": (
            r"\A([0-9]{4})-([0-9]{2})-([0-9]{2}) ([01][0-9]|2[0-3]):([0-5][0-9]):([0-5][0-9])\z",
            (1, 2, 3, 4, 5, 6),
        ),
        "yyyy-MM-dd": (r"\A([0-9]{4})-([0-9]{2})-([0-9]{2})\z", (1, 2, 3, None, None, None)),
        "M/d/yyyy": (r"\A([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})\z", (3, 1, 2, None, None, None)),
    }
    if fmt not in shapes:
        return None
    pattern, groups = shapes[fmt]

    def part(g: int | None) -> Column:
        if g is None:
            return F.lit(0)
        return F.regexp_extract(text, pattern, g).cast("int")

    year = F.regexp_extract(text, pattern, groups[0])
    ts = F.try_make_timestamp_ntz(*[part(g) for g in groups])
    return F.when(text.rlike(pattern) & (year != F.lit("0000")), ts)


def timestamp_expr(c: Column, formats: Sequence[str] = DEFAULT_TIMESTAMP_FORMATS) -> Column:
    """First successful parse of the whole cell, as a zone-free timestamp.

    The three default formats are parsed from their digits, so no session
    time zone is involved; any other Spark datetime pattern goes through
    ``try_to_timestamp`` in the session time zone.
    """
    text = c.cast("string")
    attempts = []
    for fmt in formats:
        parsed = _parsed_parts(text, fmt)
        if parsed is None:
            parsed = F.try_to_timestamp(text, F.lit(fmt)).cast("timestamp_ntz")
        attempts.append(parsed)
    return F.coalesce(*attempts) if len(attempts) > 1 else attempts[0]


def coerce_timestamp(
    df: DataFrame, col_name: str = "Sending_Date", formats: Sequence[str] = DEFAULT_TIMESTAMP_FORMATS
) -> DataFrame:
    """Replace a text column by its parsed timestamps; failures become null."""
    if col_name not in df.columns:
        return df
    return _replace(df, {col_name: timestamp_expr(col(col_name), formats)})


def token_null_expr(c: Column, tokens: Sequence[str] | Column, fold: bool = False) -> Column:
    """The cell as text, or null when it equals a token.

    With ``fold``, the cell is stripped and lower-cased first and the folded
    text is the result. ``tokens`` may be a set from
    :func:`~mailsift.functions.columns.value_set`, shared by many columns.
    """
    text = c.cast("string")
    if fold:
        text = F.lower(strip_ws(text))
    return F.when(~is_one_of(text, value_set(tokens)), text)


def nullify_tokens(
    df: DataFrame, cols: Sequence[str] | None, tokens: Sequence[str], fold: bool = False
) -> DataFrame:
    """Null cells equal to a token in ``cols`` (default: every string column)."""
    names = string_columns(df) if cols is None else present(df, cols)
    if not names:
        return df
    token_set = value_set(tokens)
    return _replace(df, {n: token_null_expr(col(n), token_set, fold) for n in names})


def fill_constant(df: DataFrame, cols: Sequence[str], value: str = TEXT_PLACEHOLDER) -> DataFrame:
    """Replace nulls, but not empty strings, with ``value``."""
    return _replace(df, {n: F.coalesce(col(n), F.lit(value)) for n in present(df, cols)})


def clean_text_expr(
    c: Column, tokens: Sequence[str] | Column = TEXT_TOKENS, placeholder: str = TEXT_PLACEHOLDER
) -> Column:
    """Fold and null tokens, delete disallowed characters, capitalise, fill.

    The order matters: tokens are tested before characters are deleted, so
    '***' ends as '' and '(none)' as 'None'; there is no second strip.
    """
    folded = token_null_expr(c, tokens, fold=True)
    kept = F.regexp_replace(folded, _DISALLOWED_TEXT, "")
    return F.coalesce(capitalize_first(kept), F.lit(placeholder))


def scrub_text_columns(
    df: DataFrame,
    names: Sequence[str],
    tokens: Sequence[str] | Column = TEXT_TOKENS,
    placeholder: str = TEXT_PLACEHOLDER,
) -> DataFrame:
    """:func:`clean_text_expr` over many columns, staged in three projections.

    Folding, token nulling with character deletion, and capitalising with
    the fill each read the previous value twice; as separate projections
    (which Catalyst keeps apart for that reason) each value is computed
    once and the generated code stays small, however many columns are
    scrubbed.
    """
    if not names:
        return df
    token_set = value_set(tokens)
    folded = _replace(df, {n: F.lower(strip_ws(col(n).cast("string"))) for n in names})
    kept = _replace(
        folded,
        {n: F.regexp_replace(F.when(~is_one_of(col(n), token_set), col(n)), _DISALLOWED_TEXT, "") for n in names},
    )
    return _replace(kept, {n: F.coalesce(capitalize_first(col(n)), F.lit(placeholder)) for n in names})


def clean_text(
    df: DataFrame,
    cols: Sequence[str] = ("Closing_Remarks", "Coined.Word", "Sender_Email", "Sender_Title", "Url_Title"),
    tokens: Sequence[str] = TEXT_TOKENS,
    placeholder: str = TEXT_PLACEHOLDER,
) -> DataFrame:
    """Scrub the free-text columns that exist under exactly these names."""
    return scrub_text_columns(df, present(df, cols), tokens, placeholder)


def _replace(df: DataFrame, exprs: dict[str, Column]) -> DataFrame:
    """Replace columns in place, by exact name, keeping column order."""
    if not exprs:
        return df
    return df.select(*[exprs[n].alias(n) if n in exprs else col(n) for n in df.columns])
