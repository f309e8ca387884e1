"""Benchmark windows against a plain search, and the memory of their index."""

from __future__ import annotations

import random
import tracemalloc

from mailsift.llm import benchmark


def plain_search(text: str | None, items: list[tuple], size: int) -> tuple[int, int, list[str]]:
    """Words of a text, how many lie in a window of an item, and the items found, every place compared with every window."""
    words = benchmark.fold(text)
    hit, found = [False] * len(words), set()
    for item, item_text in items:
        known = benchmark.fold(item_text)
        length = min(size, len(known))
        for i in range(len(known) - length + 1 if length else 0):
            for at in range(len(words) - length + 1):
                if words[at : at + length] == known[i : i + length]:
                    hit[at : at + length] = [True] * length
                    found |= {str(item)} if item is not None else set()
    return len(words), sum(hit), sorted(found)


def test_windows_match_a_plain_search(spark, monkeypatch):
    dice = random.Random(11)
    said = lambda low, high: " ".join(dice.choices(["oak", "Elm", "fir,", "ash-yew", "é", "7"], k=dice.randint(low, high)))
    items = [(i, said(0, 8)) for i in range(25)]
    items += [(100 + i, items[3][1]) for i in range(30)] + [(3, items[3][1]), (None, said(4, 6)), (200, None), (201, "")]
    texts = [said(0, 40) for _ in range(120)] + [None, "", "...", "birch " * 5000 + items[3][1]]
    df = spark.createDataFrame([(i, t, "mine") for i, t in enumerate(texts)], "doc_id long, text string, items string")
    table = spark.createDataFrame(items, "item_id long, text string")
    expected = [plain_search(t, items, 5) for t in texts]
    for names, block in ((10_000, 2**20), (20, 150)):
        monkeypatch.setattr(benchmark, "NAMES", names)
        rows = benchmark.mark(df, table, 5, block).orderBy("document.doc_id").collect()
        assert [(r.n_words, r.n_hit, r["items"]) for r in rows] == expected
        assert {r.document["items"] for r in rows} == {"mine"}


def test_the_index_of_a_full_block_stays_small():
    dice = random.Random(1)
    vocabulary = ["".join(dice.choices("abcdefghijklmnop", k=dice.randint(2, 10))) for _ in range(100_000)]
    items, size = [], 0
    while size < benchmark.BLOCK_BYTES:
        items.append((" ".join(dice.choices(vocabulary, k=60)), [str(len(items))]))
        size += len(items[-1][0])
    tracemalloc.start()
    windows = benchmark.WindowSet(items, 10)
    held, most = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert held < 50 * 2**20 and most < 100 * 2**20
    assert windows.scan(f"x {items[77][0]} y")[1] == {"77"}
