"""Near duplicates by SimHash fingerprints, linked through balls of half the radius.

Two fingerprints within ``2 r`` bits have a common variant within ``r`` bits
of each. Every distinct fingerprint therefore emits its variants, a shuffle
brings equal variants together, and the pairs that meet are verified. A
variant has as many fingerprints around it as a ball has points, so no group
grows with the corpus, and exact copies have been merged beforehand.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyspark.sql.functions as F
from pyspark.sql import Column, DataFrame, Window
from xxhash import xxh64_intdigest

from mailsift.llm.common import bound_arrow_batches, saved
from mailsift.llm.components import components


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """Bits that are set in over half of the XXH64 hashes of a text's shingles (ASCII lower case)."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    grams = map(b" ".join, zip(*(words[i:] for i in range(shingle)))) if len(words) >= shingle else [b" ".join(words)]
    hashes = np.fromiter((xxh64_intdigest(g, 42) for g in grams), "uint64")
    # Bits are counted in eight byte lanes at a time; 255 sums fit a lane.
    counts = np.zeros((8, 8), "int64")
    for low in range(0, len(hashes), 255):
        part = hashes[low : low + 255]
        for bit in range(8):
            lanes = ((part >> np.uint64(bit)) & np.uint64(0x0101010101010101)).sum(dtype="uint64")
            counts[:, bit] += np.frombuffer(int(lanes).to_bytes(8, "little"), "uint8")
    return sum(1 << i for i, n in enumerate(counts.ravel()) if 2 * n > len(hashes))


def with_fingerprint(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """Add ``fingerprint`` as a signed long with the same bits."""
    bound_arrow_batches(docs.sparkSession)

    @F.pandas_udf("long")
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(np.array([fingerprint(t, shingle) for t in texts], "uint64").view("int64"))

    return docs.withColumn("fingerprint", of("text"))


def _ball(radius: int) -> list[int]:
    """Masks that flip up to ``radius`` of 64 bits, as signed longs."""
    masks = [sum(1 << b for b in bits) for n in range(radius + 1) for bits in combinations(range(64), n)]
    return np.array(masks, "uint64").view("int64").tolist()


def links(prints: DataFrame, distance: int = 2) -> DataFrame:
    """Links ``a``, ``b`` between distinct fingerprints that join all within ``distance`` bits.

    For an even distance any two fingerprints around a variant are near
    enough, so each is linked to the smallest. For an odd one the pairs around
    a variant are compared; a ball's size bounds their number.
    """
    radius = (distance + 1) // 2
    masks = F.explode(F.array(*map(F.lit, _ball(radius))))
    variants = prints.select("fingerprint", masks.alias("mask")).select("fingerprint", F.col("fingerprint").bitwiseXOR(F.col("mask")).alias("variant"))
    near = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= distance
    if distance % 2 == 0:  # any two points of the ball are near enough
        met = variants.select(F.min("fingerprint").over(Window.partitionBy("variant")).alias("a"), F.col("fingerprint").alias("b"))
    else:
        v, w = (variants.select("variant", F.col("fingerprint").alias(c)) for c in "ab")
        met = v.join(w, "variant").select("a", "b")
    return met.where("a < b").distinct().where(near)


def _named(prints: DataFrame, distance: int) -> DataFrame:
    """``print``, each distinct fingerprint, with its ``group`` (a fingerprint) and the group's smallest doc_id."""
    distinct = saved(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("least_id")))
    heads = saved(components(links(distinct, distance)))
    grouped = distinct.join(heads, F.col("fingerprint") == F.col("node"), "left")
    alone = grouped.where("node is null").select("fingerprint", F.col("fingerprint").alias("group"), F.col("least_id").alias("component_id"))
    linked = grouped.where("node is not null").select("fingerprint", F.col("head").alias("group"), "least_id")
    names = linked.groupBy("group").agg(F.min("least_id").alias("component_id"))
    return alone.union(linked.select("fingerprint", "group").join(names, "group").select("fingerprint", "group", "component_id")).withColumnRenamed("fingerprint", "print")


def near_duplicates(docs: DataFrame, shingle: int = 3, distance: int = 2) -> DataFrame:
    """doc_id, fingerprint and component_id, the smallest doc_id that links reach.

    Documents without a word have the fingerprint 0 and are linked like any
    others. Null ids take part in groups but name one only if it has no other.
    """
    prints = saved(with_fingerprint(docs.select("doc_id", "text"), shingle).select("doc_id", "fingerprint"))
    return prints.join(_named(prints, distance), F.col("fingerprint") == F.col("print")).select("doc_id", "fingerprint", "component_id")


def one_of_each(docs: DataFrame, shingle: int = 3, distance: int = 2) -> DataFrame:
    """One document of each group of near duplicates, the one of smallest doc_id, with all its columns.

    Among rows that share that id the choice falls by a hash of the row;
    rows that are repeated as a whole leave one.
    """
    row = {"row_a": F.xxhash64("document.doc_id", "document.text"), "row_b": F.hash("document.text", "document.doc_id")}
    keyed = docs.select(F.struct("*").alias("document")).withColumns(row)
    prints = saved(with_fingerprint(keyed.select("document.doc_id", "document.text", *row), shingle).drop("text"))
    rank = F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", *row)
    chosen = prints.join(_named(prints, distance), F.col("fingerprint") == F.col("print")).groupBy("group").agg(F.min(rank).alias("first"))
    return keyed.join(saved(chosen.select("first.row_a", "first.row_b")), [*row], "left_semi").dropDuplicates([*row]).select("document.*")
