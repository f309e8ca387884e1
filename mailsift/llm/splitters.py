"""Shards of near equal bytes by sampled splitters.

Records are ordered by the hash of their text and then by their key, which
shuffles the corpus while equal texts stay neighbours. Splitters are drawn as
quantiles of a sample in which a record counts by its size; they cut the order
into ranges that one task can sort. Ranges that turn out overfull, as a
passage copied a million times makes them, are cut again by record key. With
every range's bytes known, running totals place each record exactly, so the
result doesn't depend on the sample.
"""

from __future__ import annotations

from itertools import accumulate

import numpy as np
import pandas as pd
import pyspark.sql.functions as F
from pyspark.sql import DataFrame, Window

from mailsift.llm.common import bound_arrow_batches, saved

#: Bytes of a range, and most ranges. Beyond their product (3 TB) ranges grow, to 1 GB for 100 TB; a task sorts that by spilling.
RANGE_BYTES, MOST_RANGES = 2**25, 100_000

#: Records drawn for each range, so 2 million numbers at most.
DRAWN = 20

#: Bytes of a range that is cut again, as a multiple of the mean range.
OVERFULL = 3


def record_size(text) -> F.Column:
    """UTF-8 bytes of a text (null: none) and 8 for its length field."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 8


def _below(edges: np.ndarray, place: np.ndarray, tie: np.ndarray) -> np.ndarray:
    """How many of the edges, ordered pairs of numbers, are below each record's pair."""
    low, high = (np.searchsorted(edges[0], place, side=side) for side in ("left", "right"))
    while (open_ := low < high).any():  # several edges within one text
        middle = (low + high) // 2
        under = open_ & (edges[1][np.minimum(middle, len(edges[1]) - 1)] < tie)
        low, high = np.where(under, middle + 1, low), np.where(open_ & ~under, middle, high)
    return low


def shard(docs: DataFrame, shards: int, ranges: int | None = None) -> DataFrame:
    """Add ``size``, ``shard`` (from 0) and ``slot`` (place in the shard, gapless from 0).

    Shards hold consecutive records and near equal bytes: each ends with the
    record that crosses its share. Input columns of those three names are
    replaced, all others stay. ``ranges`` is the number of sorted pieces, by
    default one for every 32 MB and at least four for every shard. Null and empty
    texts are records of 8 bytes. Rows that are repeated as a whole are placed one
    after the other; an empty table gives an empty result.
    """
    spark = docs.sparkSession
    bound_arrow_batches(spark)
    names = {c: f"column_{i}" for i, c in enumerate(docs.columns)}  # so that no user column has a name used here
    text = F.col(names["text"])
    records = docs.toDF(*names.values()).withColumns({
        "bytes": record_size(text),
        "place": F.xxhash64(F.coalesce(text, F.lit(""))),
        "tie": F.xxhash64(names["doc_id"], F.lit("tie")),
    })
    keys = saved(records.select("bytes", "place", "tie"))
    total, rows, largest = keys.agg(F.coalesce(F.sum("bytes"), F.lit(0)), F.count(F.lit(1)), F.max("bytes")).first()
    if not rows:
        return docs.withColumns({"size": F.lit(0).cast("long"), "shard": F.lit(0), "slot": F.lit(0).cast("long")})
    ranges = ranges or max(4 * shards, min(MOST_RANGES, total // RANGE_BYTES))

    # A record is drawn with a chance in proportion to its size, decided by its own hash so that reruns agree.
    dice = F.pmod(F.xxhash64("tie", "place", F.lit("draw")), F.lit(2**31 - 1)) / (2**31 - 1)
    drawn = np.array([r[0] for r in keys.where(dice < F.col("bytes") * (DRAWN * ranges / total)).select("place").collect()], "int64")
    cuts = np.unique(np.quantile(drawn, np.linspace(0, 1, ranges + 1)[1:-1], method="lower")) if len(drawn) and ranges > 1 else drawn[:0]
    edges = np.stack([cuts, np.full(len(cuts), np.iinfo("int64").max)])

    def piece_of(edges: np.ndarray) -> F.Column:
        @F.pandas_udf("long")
        def find(place: pd.Series, tie: pd.Series) -> pd.Series:
            return pd.Series(_below(edges, place.to_numpy("int64"), tie.to_numpy("int64")))

        return find("place", "tie")

    held = {r["piece"]: r["held"] for r in keys.groupBy(piece_of(edges).alias("piece")).agg(F.sum("bytes").alias("held")).collect()}
    mean = total / ranges
    overfull = {k: int(b // mean) for k, b in held.items() if b > max(OVERFULL * mean, 2 * largest)}
    if overfull:
        # Cut by text first and by record key within a text, so that the pieces follow the same order.
        crowd = sum(held[k] for k in overfull)
        among = spark.createDataFrame([(k,) for k in overfull], "piece long")
        wanted = keys.withColumn("piece", piece_of(edges)).join(F.broadcast(among), "piece", "left_semi")  # a row for each overfull range
        points: dict[int, list[tuple[int, int]]] = {}
        for piece, *point in wanted.where(dice < F.col("bytes") * (DRAWN * sum(overfull.values()) / crowd)).select("piece", "place", "tie").collect():
            points.setdefault(piece, []).append(tuple(point))
        inner = {sorted(found)[i * len(found) // n] for k, found in points.items() for n in [min(overfull[k], len(found))] for i in range(1, n)}
        edges = np.array(sorted({*zip(*edges.tolist()), *inner}), "int64").reshape(-1, 2).T

    keys = keys.withColumn("piece", piece_of(edges))
    sums = {r[0]: (r[1], r[2]) for r in keys.groupBy("piece").agg(F.sum("bytes"), F.count(F.lit(1))).collect()}
    order = sorted(sums)
    before = zip(order, accumulate((sums[k][0] for k in order), initial=0), accumulate((sums[k][1] for k in order), initial=0))
    offsets = spark.createDataFrame(list(before), "piece long, bytes_before long, rows_before long")

    in_piece = Window.partitionBy("piece").orderBy("place", "tie", "bytes")

    def placed(df: DataFrame) -> DataFrame:
        """``shard`` and ``nth`` (place in the whole order) of records with a piece."""
        return (
            df.join(F.broadcast(offsets), "piece")  # a row for each piece
            .withColumns({
                "nth": F.col("rows_before") + F.row_number().over(in_piece) - 1,
                "ahead": F.col("bytes_before") + F.sum("bytes").over(in_piece.rowsBetween(Window.unboundedPreceding, 0)) - F.col("bytes"),
            })
            .withColumn("shard", F.least(F.lit(shards - 1), F.floor(F.col("ahead") * shards / total)).cast("int"))
        )

    heads = {r[0]: r[1] for r in placed(keys).groupBy("shard").agg(F.min("nth")).collect()}
    head = F.element_at(F.create_map(*(F.lit(x) for k, v in sorted(heads.items()) for x in (k, v))), F.col("shard"))
    kept = [F.col(names[c]).alias(c) for c in docs.columns if c not in ("size", "shard", "slot")]
    return placed(records.withColumn("piece", piece_of(edges))).select(*kept, F.col("bytes").alias("size"), "shard", (F.col("nth") - head).alias("slot"))
