"""From raw documents to shards of training text, in five stages.

Quality rules drop poor documents, one document of each group of near
duplicates stays, those with benchmark passages go, sources are mixed to
target weights, and the mix is dealt into shards. Every stage takes the
session, the documents its predecessor kept and the dataset folder.

All stages read whole texts of any length and keep the columns they are given,
whatever their names. An empty table passes through as an empty table.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from mailsift.llm import benchmark, mixing, outliers, simhash, splitters
from mailsift.llm.common import documents
from mailsift.llm.jobs import SOURCE_WEIGHTS
from mailsift.session import run_dir
from mailsift.sources.tables import read_table


def quality_rules(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents that fail fixed limits or are outliers among their source's texts.

    Null, empty and very short texts fail the limits. Rows are judged each on
    its own, so repeated rows share their fate; null languages and sources
    are groups like others.
    """
    return outliers.keep_good(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one document of each group whose fingerprints link at two bits or fewer.

    The smallest doc_id stays, of repeated rows one. Texts without words are
    one group.
    """
    return simhash.one_of_each(docs, shingle=3, distance=2)


def decontamination(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark; texts without words hold none."""
    return benchmark.decontaminate(docs, read_table(spark, base_dir, "benchmark"))


def source_mixing(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources reach their target weights.

    Documents without a source are a source of their own, the last. Texts
    without words add nothing to it and come as often as the source's whole
    repetitions. The same documents give the same mix.
    """
    return mixing.repeated(docs, SOURCE_WEIGHTS)


def sharding(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Deal the mix into 24 shards of near equal bytes.

    Adds ``size``, ``shard`` and ``slot``, in place of columns of these names.
    Copies of a document are records like others and may lie in two shards.
    """
    return splitters.shard(docs, 24)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality_rules", quality_rules),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("source_mixing", source_mixing),
    ("sharding", sharding),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the stored documents; each result is written to the shared folder and read back."""
    out = run_dir(spark, "corpus")
    docs = documents(spark, base_dir)
    for name, stage in STAGES:
        stage(spark, docs, base_dir).write.parquet(f"{out}/{name}")
        docs = spark.read.parquet(f"{out}/{name}")
    return docs
