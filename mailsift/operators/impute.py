"""Mode imputation.

The mode of every column is found in one distributed job: the columns are
unpivoted to (column, value) pairs, counted with a partial (map-side)
aggregation, and reduced to one winner per column. A hot value therefore
costs one counter per task, never one task, and near-unique columns spill
like any other aggregation. Only the winners, one scalar per column, reach
the driver; they are applied back as literals, so the fill is a plain
projection with no join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mailsift.functions.columns import col, present, value_set
from mailsift.functions.tokens import CATEGORY_FALLBACK, CATEGORY_TOKENS
from mailsift.operators.clean import (
    DEFAULT_TIMESTAMP_FORMATS,
    _replace,
    timestamp_expr,
    token_null_expr,
)


def _order_fields(c, dtype: T.DataType) -> list:
    """Typed sort keys for a column's values: exactly one is non-null per type."""
    if isinstance(dtype, (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.BooleanType)):
        as_long, as_double, as_ts = c.cast("bigint"), None, None
    elif isinstance(dtype, (T.FloatType, T.DoubleType, T.DecimalType)):
        as_long, as_double, as_ts = None, c.cast("double"), None
    elif isinstance(dtype, (T.TimestampNTZType, T.TimestampType, T.DateType)):
        as_long, as_double, as_ts = None, None, c.cast("timestamp_ntz")
    else:
        as_long = as_double = as_ts = None
    return [
        (as_long if as_long is not None else F.lit(None).cast("bigint")).alias("o_long"),
        (as_double if as_double is not None else F.lit(None).cast("double")).alias("o_double"),
        (as_ts if as_ts is not None else F.lit(None).cast("timestamp_ntz")).alias("o_ts"),
    ]


def value_counts(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows of (column_name, value as text, typed sort keys, n) for the columns' non-null values.

    One aggregation over the unpivoted columns with map-side partial
    counts. Counts of separate parts of a table can be summed by
    ``(column_name, v)`` before :func:`modes_from_counts`.
    """
    names = present(df, cols)
    if not names:
        return df.sparkSession.createDataFrame([], "column_name string, v string, o_long bigint, o_double double, o_ts timestamp_ntz, n bigint")
    types = {f.name: f.dataType for f in df.schema.fields}
    pairs = df.select(
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(n).alias("column_name"),
                        col(n).cast("string").alias("v"),
                        *_order_fields(col(n), types[n]),
                    )
                    for n in names
                ]
            )
        )
    ).where(F.col("v").isNotNull())
    return pairs.groupBy("column_name", "v", "o_long", "o_double", "o_ts").agg(F.count(F.lit(1)).alias("n"))


def modes_from_counts(counts: DataFrame, types: dict[str, T.DataType]) -> dict[str, object]:
    """The winner of each column in ``types``: most rows, then the smallest value.

    Only one row per column reaches the driver.
    """
    ranked = counts.groupBy("column_name", "v", "o_long", "o_double", "o_ts").agg(F.sum("n").alias("n"))
    rank = F.struct((-F.col("n")).alias("r"), "o_long", "o_double", "o_ts", "v")
    winners = ranked.groupBy("column_name").agg(F.min_by("v", rank).alias("mode")).collect()
    found = {r["column_name"]: r["mode"] for r in winners}
    return {n: (None if found.get(n) is None else (found[n], t)) for n, t in types.items()}


def column_modes(df: DataFrame, cols: Sequence[str]) -> dict[str, object]:
    """Most frequent non-null value of each column; ties go to the smallest.

    "Smallest" is the column's own order: earliest for timestamps, numeric
    for numbers, code-point order for strings. A column with no value maps
    to None.
    """
    names = present(df, cols)
    if not names:
        return {}
    types = {f.name: f.dataType for f in df.schema.fields if f.name in names}
    return modes_from_counts(value_counts(df, names), {n: types[n] for n in names})


def fill_with_modes(df: DataFrame, modes: dict[str, object], fallback: str | None = None) -> DataFrame:
    """Fill nulls of each column with its mode, else ``fallback`` when given."""
    exprs = {}
    for n, m in modes.items():
        if m is not None:
            value, dtype = m
            exprs[n] = F.coalesce(col(n), F.lit(value).cast(dtype))
        elif fallback is not None:
            exprs[n] = F.coalesce(col(n), F.lit(fallback))
    return _replace(df, exprs)


def impute_timestamp_mode(
    df: DataFrame, col_name: str = "Sending_Date", formats: Sequence[str] = DEFAULT_TIMESTAMP_FORMATS
) -> DataFrame:
    """Parse to timestamps and fill failures and gaps with the most frequent one.

    The earliest timestamp wins a tie; a column where nothing parses stays null.
    """
    if col_name not in df.columns:
        return df
    parsed = _replace(df, {col_name: timestamp_expr(col(col_name), formats)})
    return fill_with_modes(parsed, column_modes(parsed, [col_name]))


def impute_category_mode(
    df: DataFrame,
    cols: Sequence[str] = ("Sending_Time", "Day"),
    tokens: Sequence[str] = CATEGORY_TOKENS,
    fallback: str = CATEGORY_FALLBACK,
) -> DataFrame:
    """Null category tokens, then fill each column's gaps with its mode.

    The smallest string wins a tie; a column with no value becomes ``fallback``.
    """
    names = present(df, cols)
    if not names:
        return df
    token_set = value_set(tokens)
    nulled = _replace(df, {n: token_null_expr(col(n), token_set) for n in names})
    return fill_with_modes(nulled, column_modes(nulled, names), fallback)
