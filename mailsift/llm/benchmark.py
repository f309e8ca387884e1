"""Benchmark decontamination: find test passages in training text and remove them.

The windows of the benchmark items are broadcast as a hash set, every
document is scanned once against it, and each hit is verified word by word.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
import pyspark.sql.functions as F
from pyspark.core.broadcast import Broadcast
from pyspark.sql import DataFrame

from mailsift.llm.common import bound_arrow_batches, saved

#: Lower-cases A-Z and turns every other ASCII character but digits and letters into a space.
FOLD = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or 48 <= c <= 57 or 97 <= c <= 122 else 32 for c in range(256))

#: A word in a text that isn't folded yet.
WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")

#: Benchmark text broadcast at once; a larger benchmark is scanned for in several passes.
BLOCK_BYTES = 4 * 2**20

#: Ids that one row holds of the items with equal text, about.
NAMES = 10_000


def fold(text: str | None) -> list[bytes]:
    """Normalised words of a text."""
    return (text or "").encode("utf-8", "surrogatepass").translate(FOLD).split()


class WindowSet:
    """Windows of benchmark items by length, and the items each one occurs in.

    A window is ``size`` consecutive words of an item, or the whole item if it
    has fewer. Words are numbered and the numbers of all items stand in one
    array. Each length has the 64-bit hashes of its windows in order, with
    their places in that array: hashes find candidates, the numbers decide.
    """

    def __init__(self, items: list[tuple[str | None, list[str]]], size: int) -> None:
        self.names = [names for _, names in items]
        self.vocabulary: dict[bytes, int] = {}
        self.factors = np.random.default_rng(7).integers(1, 2**63, size, "uint64") * np.uint64(2) + np.uint64(1)
        numbered = [np.array([self.vocabulary.setdefault(w, len(self.vocabulary) + 1) for w in fold(text)], "int32") for text, _ in items]
        self.words = np.concatenate([np.zeros(0, "int32"), *numbered])
        counts = np.array([len(n) for n in numbered], "int64")
        self.ends = np.cumsum(counts)
        self.windows: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for length in np.unique(np.minimum(counts[counts > 0], size)).tolist():
            last = len(self.words) - length + 1
            starts = np.zeros(last, bool)
            for i in np.flatnonzero(np.minimum(counts, size) == length):
                starts[self.ends[i] - counts[i] : self.ends[i] - length + 1] = True
            hashes = np.zeros(last, "uint64")
            for j in range(length):
                hashes += self.words[j : last + j].astype("uint64") * self.factors[j]
            places = np.flatnonzero(starts).astype("int32")
            order = np.argsort(hashes[places], kind="stable")
            self.windows[length] = hashes[places][order], places[order]

    def scan(self, text: str | None) -> tuple[np.ndarray, set[str]]:
        """Which words of a text lie in a benchmark window, and the items found."""
        tokens = fold(text)
        ids = np.fromiter(map(self.vocabulary.get, tokens, repeat(0)), "int32", len(tokens))
        unknown = np.concatenate([[0], np.cumsum(ids == 0)])
        edges, found = np.zeros(len(ids) + 1, "int64"), set()
        for length, (hashes, places) in self.windows.items():
            if len(ids) < length:
                continue
            starts = np.flatnonzero(unknown[length:] == unknown[:-length])
            if not len(starts):
                continue
            windows, held = np.lib.stride_tricks.sliding_window_view(ids, length), {}
            for part in np.array_split(starts, len(starts) // 65536 + 1):
                codes = (windows[part].astype("uint64") * self.factors[:length]).sum(axis=1, dtype="uint64")
                low = np.searchsorted(hashes, codes)
                for k in np.flatnonzero(hashes[np.minimum(low, len(hashes) - 1)] == codes):
                    at = part[k]
                    key = windows[at].tobytes()
                    if key not in held:
                        same = places[low[k] : np.searchsorted(hashes, codes[k], side="right")]
                        known = np.lib.stride_tricks.sliding_window_view(self.words, length)
                        same = same[(known[same] == windows[at]).all(axis=1)]
                        held[key] = len(same) > 0
                        found.update(np.searchsorted(self.ends, same, side="right").tolist())
                    if held[key]:
                        edges[at] += 1
                        edges[at + length] -= 1
        return np.cumsum(edges[:-1]) > 0, {name for i in found for name in self.names[i]}


def merged(benchmark: DataFrame) -> DataFrame:
    """``text`` and ``names``: each item text once, with the ids of its items.

    A text of very many items has several rows, of about ``NAMES`` ids each.
    """
    spread = benchmark.count() // NAMES + 1
    group = F.pmod(F.xxhash64("item_id"), F.lit(spread))
    return benchmark.groupBy("text", group.alias("part")).agg(F.collect_set(F.col("item_id").cast("string")).alias("names")).select("text", "names")


def _scanner(windows: Broadcast):
    """A column function that adds the hits of one window set to those already known."""

    @F.pandas_udf("n_words long, spans array<int>, items array<string>")
    def scan(batches: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for texts, spans, items in batches:
            out = []
            for text, had, known in zip(texts, spans, items):
                hit, found = windows.value.scan(text)
                for a, b in zip(had[::2], had[1::2]):
                    hit[a:b] = True
                edges = np.flatnonzero(np.diff(np.concatenate([[False], hit, [False]]).astype("int8")))
                out.append((len(hit), edges.tolist(), sorted(found.union(known))))
            yield pd.DataFrame(out, columns=["n_words", "spans", "items"])

    return scan


def mark(docs: DataFrame, benchmark: DataFrame, window: int = 10, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``document`` (the input row), n_words, n_hit, spans and items.

    ``spans`` has the first word and the word after the last of each run of
    hit words, one after the other; ``items`` the ids of the items found, as
    sorted strings. Items without an id mark words but aren't listed; repeated
    items count once. A null text has no words. Texts of any length are
    scanned whole; repeated rows are each marked.
    """
    spark = docs.sparkSession
    bound_arrow_batches(spark)
    known = saved(merged(benchmark))
    size = known.agg(F.sum(F.octet_length("text") + 10 * F.size("names"))).first()[0] or 0
    passes = size // block_bytes + 1
    part = F.pmod(F.xxhash64("text", "names"), F.lit(passes))
    marked = docs.select(F.struct("*").alias("document"), F.lit(0).cast("long").alias("n_words"), F.array().cast("array<int>").alias("spans"), F.array().cast("array<string>").alias("items"))
    for k in range(passes):
        rows = known.where(part == k).collect()  # about block_bytes
        windows = spark.sparkContext.broadcast(WindowSet([tuple(r) for r in rows], window))

        marked = marked.withColumn("found", _scanner(windows)("document.text", "spans", "items")).select("document", "found.*")
        if k < passes - 1:  # one index at a time in the workers' memory
            marked = saved(marked)
    ends = lambda odd: F.aggregate(F.filter("spans", lambda x, i: i % 2 == odd), F.lit(0).cast("long"), lambda a, x: a + x)
    return marked.withColumn("n_hit", ends(1) - ends(0)).select("document", "n_words", "n_hit", "spans", "items")


def cut(text: str, spans: list[int]) -> str:
    """A text without the given runs of words; a line break stands where a run was."""
    places = [m.span() for m in WORD.finditer(text)]
    kept, end = [], 0
    for a, b in zip(spans[::2], spans[1::2]):
        kept.append(text[end : places[a][0]])
        end = places[b - 1][1]
    return "\n".join([*kept, text[end:]])


def decontaminate(docs: DataFrame, benchmark: DataFrame, window: int = 10, remove: str = "documents") -> DataFrame:
    """The documents without benchmark passages, with their own columns.

    ``remove="documents"`` drops each document with a hit; ``"spans"`` cuts
    the hit words out and leaves the rest of the text.
    """
    marked = mark(docs, benchmark, window)
    if remove == "documents":
        return marked.where("n_hit = 0").select("document.*")

    @F.pandas_udf("string")
    def without(texts: pd.Series, spans: pd.Series) -> pd.Series:
        return pd.Series([cut(t, s) if len(s) else t for t, s in zip(texts, spans)], dtype="object")

    return marked.select(F.col("document").withField("text", without("document.text", "spans")).alias("document")).select("document.*")
