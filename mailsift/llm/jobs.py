"""The text operators as jobs over a stored dataset folder.

Each job takes the session and the folder, applies an operator to the whole
table and returns its result as ids, counts and digests.
"""

from __future__ import annotations

import pyspark.sql.functions as F
from pyspark.sql import DataFrame, SparkSession

from mailsift.llm import benchmark, collocations, credentials, divergence, language, licences, mixing, outliers, passages, simhash, splitters, toxicity, wordpiece
from mailsift.llm.common import documents
from mailsift.llm.folds import held_out
from mailsift.sources.tables import read_table

#: Weights of the sources in the order of their names, repeating.
SOURCE_WEIGHTS = [3.0, 1.0, 2.0]


def robust_outliers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Text statistics of every document and whether the quality rules keep it."""
    report = outliers.quality_report(documents(spark, base_dir))
    return report.select("doc_id", *outliers.STATISTICS, "base_failed", "kept", "distance")


def byte_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's place in 24 shards of near equal bytes."""
    docs = documents(spark, base_dir)
    placed = splitters.shard(docs.withColumn("text_crc32", F.crc32(F.coalesce("text", F.lit("")))), 24)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def benchmark_hits(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words of each document lie in ten-word windows of benchmark items, and of which items."""
    marked = benchmark.mark(documents(spark, base_dir), read_table(spark, base_dir, "benchmark"))
    return marked.select(
        "document.doc_id", "n_words", "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def source_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words a mix of one and a half times the corpus takes of each document."""
    mixed = mixing.mix(documents(spark, base_dir), SOURCE_WEIGHTS)
    return mixed.select("document.doc_id", "size", "source_size", "target", (F.col("times") * F.col("size")).alias("taken"))


def simhash_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprint of every document and the smallest doc_id among its near duplicates."""
    found = simhash.near_duplicates(documents(spark, base_dir))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document without the passages of 20 words or more that stand earlier in the corpus."""
    kept = passages.without_repeats(documents(spark, base_dir))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def word_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Main language of every document by a model of its words' languages."""
    docs = documents(spark, base_dir)
    return language.predict(docs.select("doc_id", "text"), language.learn(docs)).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def toxic_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """How likely each document is toxic, disguised insults included."""
    scored = toxicity.toxicity(documents(spark, base_dir), read_table(spark, base_dir, "labels"))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def word_piece_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words and greedy word pieces of every document."""
    return wordpiece.token_counts(documents(spark, base_dir)).select("doc_id", "n_words", "n_tokens")


def licence_notices(spark: SparkSession, base_dir: str) -> DataFrame:
    """Licence notices in every document."""
    return licences.licences(documents(spark, base_dir)).select("doc_id", "licence", "similarity", "licences")


def phrase_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 2,000 phrases of each language that are furthest above chance."""
    return collocations.collocations(documents(spark, base_dir))


def secret_spans(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where passwords, keys and tokens stand in every document."""
    marked = credentials.mark(documents(spark, base_dir))
    listed = lambda found: F.array_join(F.transform(found, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    number = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    plain = F.filter("secrets", lambda s: s["kind"].isin(*credentials.PLAIN_KINDS))
    return marked.select("document.doc_id", *map(number, credentials.PLAIN_KINDS), F.sha2(listed(plain), 256).alias("base_sha256"), listed("secrets").alias("spans"))


def source_divergence(spark: SparkSession, base_dir: str) -> DataFrame:
    """How far the sources of each language are apart in their words, and which words mark them."""
    return divergence.divergence(documents(spark, base_dir))
