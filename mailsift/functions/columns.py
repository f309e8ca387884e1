"""Column references that are safe for any column name.

Spark resolves names case-insensitively by default and treats a dot as struct
access, so a raw ``F.col(name)`` can pick the wrong column or fail on names
such as ``Coined.Word``. Every lookup by name in this package goes through
:func:`col`, and only after an exact, case-sensitive test against
``df.columns``.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def col(name: str) -> Column:
    """Reference a column by its literal name, dots and spaces included."""
    return F.col("`" + name.replace("`", "``") + "`")


def present(df: DataFrame, names: Iterable[str]) -> list[str]:
    """The given names that are exactly (case-sensitively) columns of ``df``."""
    existing = set(df.columns)
    return [n for n in names if n in existing]


def select_positions(df: DataFrame, positions: Sequence[int]) -> DataFrame:
    """Keep the columns at ``positions``, in that order, with their names.

    Works by position, so it is immune to case-insensitive name clashes.
    """
    names = df.columns
    tmp = [f"_pos{i}" for i in range(len(names))]
    return df.toDF(*tmp).select(*[tmp[i] for i in positions]).toDF(*[names[i] for i in positions])


def value_set(values: Sequence[str] | Column) -> Column:
    """An array literal of ``values``, for membership tests with :func:`is_one_of`.

    Build it once and share it across the columns an operator touches:
    every literal is a separate call into the JVM while the plan is built,
    so a per-column ``isin`` over a long token list makes plan building,
    not the data, the slow part of a wide table. A Column is returned as is.
    """
    if isinstance(values, Column):
        return values
    if not values:
        return F.array().cast("array<string>")
    return F.array(*[F.lit(v) for v in values])


def is_one_of(c: Column, values: Column) -> Column:
    """Whether ``c`` equals a member of the set built by :func:`value_set`.

    Null when ``c`` is null, as with ``isin``.
    """
    return F.array_contains(values, c)


def string_columns(df: DataFrame) -> list[str]:
    """Names of the columns whose type is string."""
    return [f.name for f in df.schema.fields if f.dataType.simpleString() == "string"]


def fence(df: DataFrame) -> DataFrame:
    """The same rows and columns, behind a node filters cannot be pushed through.

    Catalyst pushes a filter below the projection that computes its
    columns by copying their expressions into the filter. For columns that
    are expensive to compute (the parsed message features) that doubles the
    work and can exceed the generated-code size limit. Re-emitting each row
    through a one-element ``inline`` keeps the filter above the projection.
    """
    return df.select(F.inline(F.array(F.struct(*[col(c).alias(c) for c in df.columns]))))
