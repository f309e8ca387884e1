"""Phrases that say more than their words: collocations of a corpus by prefix-free parsing.

A text is cut where the content itself says so: at each group of four words whose
hash falls on a multiple. Neighbouring chunks share those four words, so equal
passages give equal chunks wherever they stand, and a passage copied a million
times is one entry of the dictionary with that frequency. Phrases of up to five
words are then counted inside distinct chunks, weighted; one that begins within the
shared words is left to the next chunk.

Phrases are counted under 64-bit keys, and only where all word pairs in them are
frequent, so that few of the many rare phrases reach a shuffle. The texts of the
frequent ones are looked up at the end.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyspark.sql.functions as F
from pyspark.core.broadcast import Broadcast
from pyspark.sql import DataFrame, Window

from mailsift.llm.common import bound_arrow_batches, saved, small
from mailsift.llm.keys import HALF, MIX, SECTION_BYTES, SENT, Text, blocks, bucket_count, holds, key_set, name_key, sections, sent, summed, totals
from mailsift.session import run_dir

#: Words of the longest phrase.
LONGEST = 5

#: Words that neighbouring chunks share. A phrase that begins before them lies within its chunk.
SHARED = LONGEST - 1

#: One in so many word groups ends a chunk.
SPACING = 32

#: Stands for punctuation and line ends, as a word of its own; no UTF-8 text holds this byte.
BREAK = b"\xff"

#: Punctuation and line ends become breaks, tabs spaces.
MARKS = bytes.maketrans(b".,;:!?\n\v\f\r\t", BREAK * 10 + b" ")

#: Text whose phrases are put together before they are sent on.
BLOCK_BYTES = 16 * 2**20


def _keys(hashes: np.ndarray, size: int, seed: np.ndarray | None = None) -> np.ndarray:
    """A key of each ``size`` consecutive words."""
    n = max(0, len(hashes) - size + 1)
    out = np.full(n, MIX) if seed is None else seed[:n]
    for j in range(size):
        out = (out ^ hashes[j : n + j]) * MIX
        out ^= out >> HALF
    return out


def parse(text: bytes, spacing: int = SPACING) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """The chunks of a text; of each, the words and breaks that no other chunk begins phrases with, and the words among them."""
    words = Text(text.lower().translate(MARKS).replace(BREAK, b" " + BREAK + b" "))
    n = len(words.first)
    if not n:
        return [], np.zeros(0, "int64"), np.zeros(0, "int64")
    cuts = np.flatnonzero(_keys(words.hashes(), SHARED) % np.uint64(spacing) == 0)
    starts = np.concatenate([[0], cuts[cuts > 0]])
    following = np.append(starts[1:], n)
    stop = np.minimum(following + SHARED, n)
    spoken = np.concatenate([[0], np.cumsum(np.frombuffer(words.text, "uint8")[words.first] != BREAK[0])])
    chunks = [words.text[i:j] for i, j in zip(words.first[starts].tolist(), words.last[stop - 1].tolist())]
    return chunks, following - starts, spoken[following] - spoken[starts]


def dictionary(docs: DataFrame, spacing: int = SPACING) -> DataFrame:
    """lang, chunk, own and spoken (as :func:`parse` counts them) and times: the distinct chunks of all texts with their frequencies."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[str, list[bytes], np.ndarray, np.ndarray]] = []
        size = 0
        for batch in batches:
            for lang, text in zip(*(c.to_pylist() for c in batch.columns)):
                for part in sections(text, b"\n"):
                    held.append((lang, *parse(part, spacing)))
                    size += len(part)
                    if size >= 4 * SECTION_BYTES:
                        yield together(held)
                        held, size = [], 0
        if held:
            yield together(held)

    def together(held: list[tuple[str, list[bytes], np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        langs, chunks, own, spoken = zip(*held)
        lang = pa.array([x for x, c in zip(langs, chunks) for _ in c], pa.string())
        return pa.record_batch([lang, pa.array([x for c in chunks for x in c], pa.binary()), pa.array(np.concatenate(own), pa.int32()), pa.array(np.concatenate(spoken), pa.int32())], names=["lang", "chunk", "own", "spoken"])

    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    return texts.mapInArrow(cut, "lang string, chunk binary, own int, spoken int").groupBy("lang", "chunk", "own", "spoken").agg(F.count(F.lit(1)).alias("times"))


def _found(block: pa.Table, sizes: list[int], shorter: np.ndarray | None) -> Iterator[tuple[int, Text, np.ndarray, np.ndarray, np.ndarray]]:
    """Phrases of a block of chunks whose parts of one word, or else of two, may all be in ``shorter``.

    Gives size, words, where the phrases begin, their keys, and the chunks they are in.
    """
    lang = block["lang"].combine_chunks().dictionary_encode()
    seeds = np.array([name_key(x) for x in lang.dictionary.to_pylist()], "uint64")[lang.indices.to_numpy()]
    chunks, own = block["chunk"].to_pylist(), block["own"].to_numpy()
    cuts = [0, *(np.flatnonzero(np.diff(np.cumsum([len(c) for c in chunks]) // SECTION_BYTES)) + 1).tolist(), len(chunks)]
    for low, high in zip(cuts, cuts[1:]):
        if low == high:
            continue
        words = Text((b" " + BREAK + BREAK + b" ").join(chunks[low:high]) + b" " + BREAK + BREAK)
        hashes = words.hashes()
        broken = np.frombuffer(words.text, "uint8")[words.first] == BREAK[0]
        ends = np.flatnonzero(broken & (words.last - words.first == 2))  # a doubled break stands between chunks
        starts = np.concatenate([[0], ends[:-1] + 1])
        length = ends - starts + 1
        seed = np.repeat(seeds[low:high], length)
        passed = np.concatenate([[0], np.cumsum(broken)])
        edges = np.zeros(len(hashes) + 1, "int8")
        edges[starts] += 1
        edges[starts + own[low:high]] -= 1
        begins = np.cumsum(edges[:-1], dtype="int8") > 0
        part = min(2, min(sizes) - 1)
        frequent = holds(shorter, _keys(hashes, part, seed)) if shorter is not None and part else None
        for size in sizes:
            n = max(0, len(hashes) - size + 1)
            counted = begins[:n] & (passed[size:] == passed[:n])
            if frequent is not None:
                for j in range(size - part + 1):
                    counted &= frequent[j : n + j]
            places = np.flatnonzero(counted)
            yield size, words, places, _keys(hashes, size, seed)[places], low + np.searchsorted(ends, places)


def _counted(chunks: DataFrame, sizes: list[int], least: int, buckets: int, shorter: Broadcast | None) -> DataFrame:
    """key and f of the phrases of these sizes that occur ``least`` times or more."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, BLOCK_BYTES):
            times = block["times"].to_numpy()
            found = [(keys, times[chunk]) for _, _, _, keys, chunk in _found(block, sizes, shorter.value if shorter else None)]
            yield sent(None, None, *summed(*map(np.concatenate, zip(*found))), buckets)

    return totals(chunks.mapInArrow(count, SENT), least).select("key", F.col("n").alias("f"))


def _spelt(chunks: DataFrame, wanted: Broadcast, thinned: bool) -> DataFrame:
    """key, lang, phrase and words (their number) of the phrases whose keys may be wanted; if ``thinned``, read from one in 16 of their places."""

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(0, "uint64")
        for block in blocks(batches, BLOCK_BYTES):
            for size, words, places, keys, chunk in _found(block, list(range(1, LONGEST + 1)), None):
                held = np.flatnonzero(holds(wanted.value, keys))
                if thinned:
                    held = held[(keys[held] + places[held].astype("uint64")) * MIX >> np.uint64(60) == 0]
                held = held[~np.isin(keys[held], seen)]
                new, first = np.unique(keys[held], return_index=True)
                seen = np.concatenate([seen, new]) if len(seen) < 2_000_000 else new
                at = places[held[first]]
                phrases = [b" ".join(words.text[i:j].split()) for i, j in zip(words.first[at].tolist(), words.last[at + size - 1].tolist())]
                yield pa.record_batch([pa.array(new.view("int64")), block["lang"].combine_chunks().take(pa.array(chunk[held[first]])), pa.array(phrases, pa.binary()), pa.array([size] * len(new), pa.int32())], names=["key", "lang", "phrase", "words"])

    return chunks.mapInArrow(spell, "key long, lang string, phrase binary, words int").distinct()


def frequent_phrases(chunks: DataFrame, least: int = 100) -> DataFrame:
    """lang, phrase, words (their number) and f of all phrases of up to five words that occur ``least`` times in a language.

    Words come first, then pairs of frequent words, then all longer phrases in
    which every pair is frequent.
    """
    spark = chunks.sparkSession
    buckets = bucket_count(chunks, "chunk")
    chunks = chunks.select("lang", "chunk", "own", "times")
    found, shorter = None, None
    for sizes in ([1], [2], list(range(3, LONGEST + 1))):
        level = saved(_counted(chunks, sizes, least, buckets, shorter))
        found = level if found is None else found.union(level)
        shorter = spark.sparkContext.broadcast(key_set(level))
    # A frequent phrase stands in many places, so a few are read first, and all of them for what was missed.
    spelt = saved(_spelt(chunks, spark.sparkContext.broadcast(key_set(found)), thinned=True).join(found, "key").dropDuplicates(["key"]))
    missed = saved(found.join(spelt, "key", "left_anti"))
    if not missed.isEmpty():
        spelt = spelt.unionByName(_spelt(chunks, spark.sparkContext.broadcast(key_set(missed)), thinned=False).join(missed, "key"))
    return spelt.select("lang", F.col("phrase").cast("string").alias("phrase"), "words", "f")


def collocations(docs: DataFrame, least: int = 100, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of each language by score: lang, rank, phrase, a, l, r, n and score.

    A phrase of two to five words counts if it occurs ``a >= least`` times between
    punctuation marks. Cut in two, its parts occur ``l`` and ``r`` times among ``n``
    words, and ``1000 a n / (l r)``, rounded down, says how much oftener the phrase
    is than chance has it; the cut with the lowest score counts. A phrase goes if a
    longer one holds it and is as frequent. Ties go by frequency, then by phrase.

    Null texts are empty; documents without a language form the language ``und``.
    Repeated rows count each time. An empty table gives no rows, and texts of any
    length are read in sections.
    """
    bound_arrow_batches(docs.sparkSession)
    path = run_dir(docs.sparkSession, "phrase-chunks")
    dictionary(docs).write.parquet(path)  # smaller than a checkpoint
    chunks = docs.sparkSession.read.parquet(path)
    totals = saved(chunks.groupBy("lang").agg(F.sum(F.col("spoken") * F.col("times")).alias("n")))
    known = saved(frequent_phrases(chunks, least))
    held = F.split("phrase", " ")
    part = lambda start, size: F.array_join(F.slice(held, start, size), " ")

    phrases = known.where("words > 1")
    # A phrase two words longer is no more frequent than the one between, so the next longer ones decide.
    inner = phrases.where("words > 2").select("lang", "f", F.explode(F.array(part(F.lit(1), F.col("words") - 1), part(F.lit(2), F.col("words") - 1))).alias("phrase"))
    whole = phrases.join(inner.groupBy("lang", "phrase").agg(F.max("f").alias("longer")), ["lang", "phrase"], "left").where("longer is null or longer < f")

    cuts = whole.select("lang", "phrase", F.col("f").alias("a"), F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("cut"), "words")
    cuts = cuts.withColumns({"left": part(F.lit(1), F.col("cut")), "right": part(F.col("cut") + 1, F.col("words") - F.col("cut"))})
    parts = lambda phrase, f: small(known.select("lang", F.col("phrase").alias(phrase), F.col("f").alias(f)))
    joined = cuts.join(parts("left", "l"), ["lang", "left"]).join(parts("right", "r"), ["lang", "right"]).join(F.broadcast(totals), "lang")  # a row for each language
    score = F.expr("(cast(1000 * a as decimal(18,0)) * cast(n as decimal(19,0))) div (cast(l as decimal(18,0)) * cast(r as decimal(18,0)))")
    scored = joined.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("best")).select("lang", "phrase", "a", "best.l", "best.r", "n", "best.score")

    # The best of each of 64 parts of a language first, so that no task ranks all of its phrases.
    order = [F.desc("score"), F.desc("a"), "phrase"]
    some = F.row_number().over(Window.partitionBy("lang", "share").orderBy(*order))
    best = scored.withColumn("share", F.pmod(F.xxhash64("phrase"), F.lit(64))).withColumn("place", some).where(F.col("place") <= top)
    ranked = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)))
    return ranked.where(F.col("rank") <= top).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
