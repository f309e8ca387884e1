"""Shards against a brute-force placement, and user columns that have the sharder's own names."""

from __future__ import annotations

import random

import pyspark.sql.functions as F
import pytest

from mailsift.llm import splitters

OWN_NAMES = ("place", "tie", "piece", "ahead", "nth", "bytes_before", "bytes", "document", "rows_before")


def placement(rows: list, shards: int) -> dict[int, tuple]:
    """All records in one order, dealt to shards by the bytes before them."""
    rows = sorted(rows, key=lambda r: (r.a, r.b, r.s))
    total, ahead, slots, out = sum(r.s for r in rows), 0, [0] * shards, {}
    for r in rows:
        shard = min(shards - 1, ahead * shards // total)
        out[r.doc_id] = (r.s, shard, slots[shard])
        slots[shard], ahead = slots[shard] + 1, ahead + r.s
    return out


@pytest.mark.parametrize("ranges", [None, 1, 7, 300])
def test_shards_match_brute_force(spark, ranges):
    dice = random.Random(7)
    texts = [None, "", "copied text " * 4] + ["".join(dice.choices("ab ", k=dice.randint(0, 400))) for _ in range(200)]
    rows = [(i, texts[2] if i % 3 == 0 else dice.choice(texts), *(f"mine {i}" for _ in OWN_NAMES)) for i in range(900)]
    df = spark.createDataFrame(rows, "doc_id long, text string, " + ", ".join(f"{name} string" for name in OWN_NAMES)).repartition(3)
    text = F.coalesce("text", F.lit(""))
    keys = df.select("doc_id", F.xxhash64(text).alias("a"), F.xxhash64("doc_id", F.lit("tie")).alias("b"), (F.octet_length(text) + 8).alias("s")).collect()
    got = splitters.shard(df, 5, ranges)
    assert got.columns == [*df.columns, "size", "shard", "slot"]
    assert got.select(df.columns).exceptAll(df).isEmpty()
    assert {r.doc_id: (r["size"], r.shard, r.slot) for r in got.collect()} == placement(keys, 5)
