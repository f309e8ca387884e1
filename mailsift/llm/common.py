"""Helpers shared by the text operators."""

from __future__ import annotations

import pyspark.sql.functions as F
from pyspark.sql import Column, DataFrame, SparkSession

from mailsift.session import shared_dir
from mailsift.sources.tables import read_table

#: What separates words: the six ASCII whitespace characters, as ``bytes.split()`` has them.
GAP = r"[\x20\x09-\x0D]+"

#: Most rows of a table that is broadcast; a longer one is joined by a shuffle.
BROADCAST_ROWS = 100_000


def documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The stored document table of a dataset folder."""
    return read_table(spark, base_dir, "documents")


def words(text: Column) -> Column:
    """The words of a text in order; a null text has none."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), GAP), lambda w: w != "")


def saved(df: DataFrame) -> DataFrame:
    """Write a table to the shared checkpoint folder and go on from the written copy.

    The copy cuts the lineage, is computed once however often it is read, and
    survives lost executors.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint()


def small(df: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """Mark a saved table for broadcasting if it has at most ``rows`` rows."""
    return F.broadcast(df) if df.limit(rows + 1).count() <= rows else df


def bound_arrow_batches(spark: SparkSession, size: str = "16m") -> None:
    """Cap Arrow batches by bytes, so that a batch of long texts fits a Python worker.

    A cap that the session already has stays.
    """
    key = "spark.sql.execution.arrow.maxBytesPerBatch"
    if spark.conf.get(key, None) in (None, "-1", str(2**63 - 1), str(2**31 - 1)):
        spark.conf.set(key, size)


def with_fields(df: DataFrame, made: Column, fields: list[str]) -> DataFrame:
    """Add the fields of a struct column as columns, whatever names the table has; equal names are replaced."""
    name = "made"
    while name in {c.lower() for c in df.columns}:
        name += "_"
    return df.withColumn(name, made).withColumns({f: F.col(name)[f] for f in fields}).drop(name)
