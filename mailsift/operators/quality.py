"""Data-quality operators: incomplete rows, counts, profiles and previews."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailsift.functions.columns import col, fence
from mailsift.functions.text import is_blank
from mailsift.operators.extract import FEATURE_COLUMNS


def any_blank_expr(cols: Sequence[str]) -> Column:
    """True when any of the columns is blank (null, or '' after stripping)."""
    return reduce(or_, [is_blank(col(c)) for c in cols])


def incomplete_rows(df: DataFrame, cols: Sequence[str] = FEATURE_COLUMNS) -> DataFrame:
    """Rows where any of ``cols`` is blank; rows unchanged, duplicates kept.

    The filter is fenced off from the columns' computation (see
    :func:`~mailsift.functions.columns.fence`).
    """
    return fence(df).where(any_blank_expr(cols))


def summary_exprs(cols: Sequence[str] = FEATURE_COLUMNS) -> list[Column]:
    """Aggregates giving total and incomplete row counts."""
    return [
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(any_blank_expr(cols)).alias("incomplete_rows"),
    ]


def run_summary(df: DataFrame, cols: Sequence[str] = FEATURE_COLUMNS) -> DataFrame:
    """One row: all rows and incomplete rows, counted in one pass."""
    return df.agg(*summary_exprs(cols))


def _profile(df: DataFrame, names: Sequence[str], test, value_name: str) -> DataFrame:
    aliases = [f"_p{i}" for i in range(len(names))]
    counts = df.agg(*[F.count_if(test(col(n))).alias(a) for n, a in zip(names, aliases)])
    rows = F.array(
        *[
            F.struct(F.lit(n).alias("column_name"), F.col(a).alias(value_name))
            for n, a in zip(names, aliases)
        ]
    )
    return counts.select(F.inline(rows))


def missing_profile(df: DataFrame, exclude: Sequence[str] = ("Email_Content",)) -> DataFrame:
    """Null cells per column, in table order, leaving out ``exclude``.

    Only nulls are missing; '' is a value. One global aggregate: each task
    counts its rows and Spark merges the partial counts.
    """
    names = [c for c in df.columns if c not in set(exclude)]
    return _profile(df, names, lambda c: c.isNull(), "missing")


def blank_profile(df: DataFrame, cols: Sequence[str] = FEATURE_COLUMNS) -> DataFrame:
    """Blank values (null, or '' after stripping) per column."""
    return _profile(df, list(cols), is_blank, "blank")


def compare_missing(before: DataFrame, after: DataFrame) -> DataFrame:
    """Align two profiles by column name; a column missing on one side is null there."""
    return (
        before.withColumnRenamed("missing", "missing_before")
        .join(after.withColumnRenamed("missing", "missing_after"), "column_name", "full")
        .select("column_name", "missing_before", "missing_after")
        .orderBy("column_name")
    )


def preview(df: DataFrame, n: int = 5, order_by: Sequence[str] | str | None = None) -> DataFrame:
    """The first ``n`` rows by ``order_by``; a top-k, not a full sort."""
    if order_by is None:
        return df.limit(n)
    keys = [order_by] if isinstance(order_by, str) else list(order_by)
    return df.orderBy(*[col(k) for k in keys]).limit(n)
