"""The five stages of the corpus pipeline on small made-up tables, odd ones included."""

from __future__ import annotations

import random
from collections import Counter

import pytest

import corpus_pipeline

# Columns that the stages use themselves or might.
OWN = ("n_chars", "kept", "document", "shard_key", "fingerprint", "component_id", "times", "spans", "items", "place")
SCHEMA = "doc_id long, text string, lang string, source string, " + ", ".join(f"{name} string" for name in OWN)


def staged(spark, rows: list[tuple], items: list[tuple], scratch: str) -> dict[str, list]:
    """The rows after each stage, every stage reading what the one before wrote."""
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    docs, out = spark.createDataFrame([(*r, *(f"mine {r[0]}" for _ in OWN)) for r in rows], SCHEMA), {}
    for name, stage in corpus_pipeline.STAGES:
        before = docs.columns
        stage(spark, docs, scratch).write.parquet(f"{scratch}/{name}")
        docs = spark.read.parquet(f"{scratch}/{name}")
        out[name] = docs.collect()
        assert docs.columns[: len(before)] == before
        assert name == "sharding" or docs.columns == before
        assert all(r[c] == f"mine {r.doc_id}" for r in out[name] for c in OWN)
    return out


def test_each_stage_does_its_part(spark, scratch):
    dice = random.Random(21)
    said = lambda n: " ".join("".join(dice.choices("abcdefghijklm", k=dice.randint(3, 8))) for _ in range(n))
    rows = [(i, said(dice.randint(30, 90)), "en", f"s{i % 3}") for i in range(120)]
    passage = said(12)
    copies = [(200 + i, rows[5][1], "en", "s1") for i in range(20)]
    leaks = [(300 + i, f"{said(40)} {passage} {said(20)}", "en", "s2") for i in range(4)]
    poor = [(400, None, None, None), (401, "", "en", "s0"), (402, "too short", "en", None), (403, "again and again we say it " * 2000, "en", "s1"), (None, None, None, None)]
    out = staged(spark, rows + copies + leaks + poor, [(1, passage), (2, None), (1, passage)], scratch)
    ids = {name: {r.doc_id for r in kept} for name, kept in out.items()}
    clean = {r[0] for r in rows}
    assert ids["quality_rules"] == clean | {r[0] for r in copies + leaks}
    assert ids["near_duplicates"] == clean | {r[0] for r in leaks}
    assert ids["decontamination"] == clean
    assert ids["source_mixing"] <= clean and max(Counter(r.doc_id for r in out["source_mixing"]).values()) <= 2
    assert Counter(r.doc_id for r in out["sharding"]) == Counter(r.doc_id for r in out["source_mixing"])
    assert {r.shard for r in out["sharding"]} <= set(range(24))


@pytest.mark.parametrize("rows", [[], [(1, None, None, None)], [(1, "", "en", "s"), (1, "", "en", "s")]])
def test_empty_tables_and_texts_pass_through(spark, scratch, rows):
    assert staged(spark, rows, [], scratch)["sharding"] == []
