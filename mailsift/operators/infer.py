"""Type inference for text columns, as a CSV loader does it.

One global aggregate tests every string column at once; the chosen types
are schema, decided on the driver, and applied as casts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailsift.functions.columns import col, is_one_of, string_columns, value_set
from mailsift.operators.clean import _replace

# An optional sign and ASCII digits.
INTEGER_PATTERN = r"\A[+-]?[0-9]++\z"
# A decimal number with optional point and exponent, or a NaN/inf spelling.
FLOAT_PATTERN = (
    r"\A(?:[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
    r"|(?i:[+-]?(?:nan|inf|infinity)))\z"
)
# The boolean spellings a CSV loader recognises.
BOOLEAN_VALUES = ("True", "False", "TRUE", "FALSE", "true", "false")


def type_checks(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """One row per text column: non-null count and whether all values fit each type.

    A single global aggregate. Checks of separate parts of a table combine
    with a sum and ``bool_and`` by column name (see :func:`types_from_checks`).
    """
    strings = set(string_columns(df))
    names = [n for n in (df.columns if cols is None else cols) if n in strings]
    aggs = _check_aggregates(names)
    rows = [
        F.struct(
            F.lit(n).alias("column_name"),
            F.col(f"n{i}").alias("n"),
            F.col(f"d{i}").alias("all_digits"),
            F.col(f"i{i}").alias("all_int"),
            F.col(f"f{i}").alias("all_float"),
            F.col(f"b{i}").alias("all_bool"),
        )
        for i, n in enumerate(names)
    ]
    if not rows:
        return df.sparkSession.createDataFrame(
            [], "column_name string, n bigint, all_digits boolean, all_int boolean, all_float boolean, all_bool boolean"
        )
    return df.agg(*aggs).select(F.inline(F.array(*rows)))


def _check_aggregates(names: Sequence[str]) -> list:
    """Per column i: non-null count ``n{i}`` and whether all values fit each type."""
    aggs = []
    booleans = value_set(BOOLEAN_VALUES)
    for i, n in enumerate(names):
        c = col(n)
        aggs += [
            F.count(c).alias(f"n{i}"),
            F.bool_and(c.isNull() | c.rlike(INTEGER_PATTERN)).alias(f"d{i}"),
            F.bool_and(c.isNull() | (c.rlike(INTEGER_PATTERN) & c.try_cast("bigint").isNotNull())).alias(f"i{i}"),
            F.bool_and(c.isNull() | (c.rlike(FLOAT_PATTERN) & c.try_cast("double").isNotNull())).alias(f"f{i}"),
            F.bool_and(c.isNull() | is_one_of(c, booleans)).alias(f"b{i}"),
        ]
    return aggs


def _choose(n, all_digits, all_int, all_float, all_bool) -> str:
    """The first type all of a column's values fit; 'string' for a column with no value.

    Whole numbers too long for a bigint stay text: a double would lose digits.
    """
    if not n:
        return "string"
    if all_int:
        return "bigint"
    if all_float and not all_digits:
        return "double"
    if all_bool:
        return "boolean"
    return "string"


def types_from_checks(checks: DataFrame) -> dict[str, str]:
    """The chosen type of each checked column (one small row per column reaches the driver)."""
    merged = checks.groupBy("column_name").agg(
        F.sum("n").alias("n"),
        F.bool_and("all_digits").alias("all_digits"),
        F.bool_and("all_int").alias("all_int"),
        F.bool_and("all_float").alias("all_float"),
        F.bool_and("all_bool").alias("all_bool"),
    )
    return {
        r["column_name"]: _choose(r["n"], r["all_digits"], r["all_int"], r["all_float"], r["all_bool"])
        for r in merged.collect()
    }


def infer_types(df: DataFrame, cols: Sequence[str] | None = None) -> dict[str, str]:
    """Map each column to 'bigint', 'double', 'boolean' or 'string'.

    A text column gets the first type that all of its non-null values fit;
    a column with no value at all stays 'string'. Typed columns keep their
    type. Values must also fit the type's range: a column of whole numbers of
    which one is too long for a bigint stays text and keeps every digit.
    """
    names = [n for n in (df.columns if cols is None else cols) if n in df.columns]
    current = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    strings = set(string_columns(df))
    tested = [n for n in names if n in strings]
    chosen = {}
    if tested:
        # One global aggregate; its single row reaches the driver.
        row = df.agg(*_check_aggregates(tested)).first()
        chosen = {n: _choose(row[f"n{i}"], row[f"d{i}"], row[f"i{i}"], row[f"f{i}"], row[f"b{i}"]) for i, n in enumerate(tested)}
    return {n: chosen.get(n, "string") if n in strings else current[n] for n in names}


def apply_types(df: DataFrame, types: dict[str, str]) -> DataFrame:
    """Cast the columns whose inferred type differs from their current one."""
    current = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    return _replace(
        df, {n: col(n).cast(t) for n, t in types.items() if n in current and current[n] != t}
    )


def infer_and_cast(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Infer the column types and cast to them."""
    return apply_types(df, infer_types(df, cols))
