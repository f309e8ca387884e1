"""Source divergence audit: how the words of each source differ from those of others.

Only terms that enough documents of a language hold are compared. They are found
by iceberg refinement of byte prefixes: all terms with a rare prefix are rare, so
each level counts the documents of longer prefixes below those that were common
enough at the level before, until only complete terms remain. The long tail of
rare terms is dropped early and never counted term by term.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
import pyspark.sql.functions as F
from pyspark.core.broadcast import Broadcast
from pyspark.sql import DataFrame, Window

from mailsift.llm.common import BROADCAST_ROWS, bound_arrow_batches, saved, small
from mailsift.llm.keys import SENT, Text, bucket_count, distinct, holds, key_set, name_key, sections, sent, summed, totals

#: Lower-cases A-Z and turns every other ASCII character but letters into a space.
LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or 97 <= c <= 122 else 32 for c in range(256))

#: Bytes of the first prefixes, and how many times longer those of the next level are.
FIRST, LONGER = 6, 3

#: The lowest bit of a key: set for a complete term, clear for the prefix of longer ones.
WHOLE = np.uint64(1)

#: Keys that a task holds before it sums them up and sends them on.
HELD = 4_000_000


def _terms(text: bytes, lang: np.uint64) -> Iterator[tuple[Text, np.ndarray]]:
    """The terms of a text in sections, with their keys."""
    for part in sections(text.translate(LETTERS), b" "):
        words = Text(part)
        yield words, (words.hashes() ^ lang) | WHOLE


def _prefixes(text: bytes, lang: np.uint64, length: int, before: int, known: np.ndarray | None) -> np.ndarray:
    """Keys of a text's distinct prefixes of ``length`` bytes and of its terms that are no longer.

    Terms of up to ``before`` bytes are settled; of the others, those count
    whose prefix of that length is known.
    """
    found = []
    for words, whole in _terms(text, lang):
        size = words.last - words.first
        start = lambda n: (words.hashes(np.minimum(words.last, words.first + n)) ^ lang) & ~WHOLE
        keys = np.where(size > length, start(length), whole)
        found.append(keys if known is None else keys[(size > before) & holds(known, start(before))])
    return distinct(np.concatenate(found))


def _dealt(docs: DataFrame, keys_of: Callable[[bytes, np.uint64], np.ndarray], buckets: int, by_source: bool) -> DataFrame:
    """The keys of all texts, summed in each task by language and, if wanted, by source."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[tuple[str, str | None], list[np.ndarray]] = {}
        names: dict[str, np.uint64] = {}
        size = 0
        for batch in batches:
            for lang, source, text in zip(*(c.to_pylist() for c in batch.columns)):
                keys = keys_of(text, names[lang] if lang in names else names.setdefault(lang, name_key(lang)))
                held.setdefault((lang, source if by_source else None), []).append(keys)
                size += len(keys)
                if size >= HELD:
                    yield from hand_on(held)
                    held, size = {}, 0
        yield from hand_on(held)

    def hand_on(held: dict[tuple[str, str | None], list[np.ndarray]]) -> Iterator[pa.RecordBatch]:
        for (lang, source), parts in held.items():
            keys = np.concatenate(parts)
            yield sent(lang, source, *summed(keys, np.ones(len(keys), "int64")), buckets)

    return docs.mapInArrow(count, SENT)


def common_terms(docs: DataFrame, least: int, buckets: int) -> DataFrame:
    """lang and key of the terms that at least ``least`` documents of the language hold.

    ``docs`` has the columns lang, source and text (as bytes), none null.
    """
    length, before, known, kept = FIRST, 0, None, None
    while True:
        keys_of = lambda text, lang, length=length, before=before, known=known: _prefixes(text, lang, length, before, known.value if known else None)
        level = saved(totals(_dealt(docs, keys_of, buckets, by_source=False), least).select("lang", "key"))
        whole = level.where(F.col("key") % 2 != 0)
        kept = whole if kept is None else kept.union(whole)
        longer = level.where(F.col("key") % 2 == 0)
        if longer.isEmpty():
            return kept
        before, length, known = length, LONGER * length, docs.sparkSession.sparkContext.broadcast(key_set(longer))


def _spelt(docs: DataFrame, wanted: Broadcast) -> DataFrame:
    """key, lang and term of the terms whose keys may be wanted."""

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            for lang, _, text in zip(*(c.to_pylist() for c in batch.columns)):
                for words, keys in _terms(text, name_key(lang)):
                    at = np.flatnonzero(holds(wanted.value, keys))
                    new = {k: i for k, i in zip(keys[at].view("int64").tolist(), at.tolist()) if k not in seen}
                    if new:
                        seen = seen | new.keys() if len(seen) < 1_000_000 else set(new)
                        terms = [words.text[words.first[i] : words.last[i]] for i in new.values()]
                        yield pa.record_batch([pa.array(new.keys(), pa.int64()), pa.array([lang] * len(new), pa.string()), pa.array(terms, pa.binary())], names=["key", "lang", "term"])

    return docs.mapInArrow(spell, "key long, lang string, term binary").distinct()


def _apart(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How far each two sources of a language are apart over a batch of terms."""
    for batch in batches:
        for lang in batch["lang"].unique():
            shares = batch["shares"].filter(pa.compute.equal(batch["lang"], lang))
            table = shares.flatten().to_numpy().reshape(len(shares), -1)
            n = table.shape[1]
            for i in range(n):
                one = table[:, i : i + 1]
                value = ((one - table) ** 2 // (one + table)).sum(axis=0)
                yield pa.record_batch([pa.array([lang.as_py()] * n, pa.string()), pa.array([i] * n, pa.int32()), pa.array(range(n), pa.int32()), pa.array(value)], names=["lang", "place", "other", "value"])


def divergence(docs: DataFrame, least: int = 10, top: int = 10) -> DataFrame:
    """lang, source, part, item, value and rank: how far each source is from the others of its language, and in which terms.

    A term's share in a source is smoothed and held as a whole number of
    billionths, so that results are exact. Two shares p and q differ by
    ``(p - q)^2 / (p + q)``. Rows of part ``pair`` sum that over all common terms
    for each other source; those of part ``term`` have the ``top`` terms that the
    source uses more than its language does. Ties go by item.

    Null texts, languages and sources count as ''. Sources without a common term
    are compared all the same, and a language without one has the value 0 for
    each pair. Repeated rows count each time. An empty table gives no rows. Texts
    of any length are read in sections. The result has a row for each pair of
    sources, and so has the work for each term.
    """
    bound_arrow_batches(docs.sparkSession)
    filled = lambda name: F.coalesce(F.col(name), F.lit("")).alias(name)
    docs = docs.select(filled("lang"), filled("source"), F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    buckets = bucket_count(docs, "text")
    terms = saved(common_terms(docs, least, buckets))
    known = docs.sparkSession.sparkContext.broadcast(key_set(terms))

    def occurrences(text: bytes, lang: np.uint64) -> np.ndarray:
        return np.concatenate([keys[holds(known.value, keys)] for _, keys in _terms(text, lang)])

    counts = saved(totals(_dealt(docs, occurrences, buckets, by_source=True)).join(terms, ["lang", "key"], "left_semi"))

    sizes = counts.groupBy("lang", "source").agg(F.sum("n").alias("size"))
    groups = saved(docs.select("lang", "source").distinct().join(sizes, ["lang", "source"], "left").fillna(0, ["size"]))
    # One row for each language: its sources with their sizes, and its number of terms.
    listed = groups.groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("source", "size"))).alias("sources"), F.sum("size").alias("lang_size"))
    langs = listed.join(terms.groupBy("lang").agg(F.count(F.lit(1)).alias("terms")), "lang")
    if groups.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS:
        langs = F.broadcast(langs)

    share = "1 + cast(1000000000 as decimal(10,0)) * cast({n} + 2 as decimal(20,0)) div cast({size} + 2 * terms as decimal(20,0))"
    held = counts.groupBy("lang", "key").agg(F.map_from_entries(F.collect_list(F.struct("source", "n"))).alias("held"), F.sum("n").alias("lang_n"))
    shares = saved(
        held.join(langs, "lang")
        .withColumn("counts", F.expr("transform(sources, s -> coalesce(held[s.source], 0L))"))
        .select(
            "lang", "key", "counts",
            F.expr(f"transform(sources, (s, i) -> {share.format(n='counts[i]', size='s.size')})").alias("shares"),
            F.expr(share.format(n="lang_n", size="lang_size")).alias("q"),
        )
    )
    places = saved(groups.select("lang", "source", (F.row_number().over(Window.partitionBy("lang").orderBy("source")) - 1).alias("place")))
    mine, other = places, places.select("lang", F.col("source").alias("item"), F.col("place").alias("other"))
    apart = shares.select("lang", "shares").mapInArrow(_apart, "lang string, place int, other int, value long").groupBy("lang", "place", "other").agg(F.sum("value").alias("value"))
    near = mine.join(other, "lang").where("place <> other").join(apart, ["lang", "place", "other"], "left").fillna(0, ["value"]).withColumn("part", F.lit("pair"))

    used = shares.select("lang", "key", "q", F.posexplode(F.arrays_zip("counts", "shares")).alias("place", "of")).where("of.counts > 0 and of.shares > q")
    value = F.expr("((of.shares - q) * (of.shares - q)) div (of.shares + q)")
    each = Window.partitionBy("lang", "source")
    # Terms are spelt out only for those that can be among the top, ties included.
    best = saved(used.join(small(places), ["lang", "place"]).select("lang", "source", "key", value.alias("value")).withColumn("at", F.rank().over(each.orderBy(F.desc("value")))).where(F.col("at") <= top))
    wanted = docs.sparkSession.sparkContext.broadcast(key_set(best))
    marks = best.join(_spelt(docs, wanted), ["lang", "key"]).select("lang", "source", F.col("term").cast("string").alias("item"), "value", F.lit("term").alias("part"))

    rank = F.row_number().over(each.orderBy(F.desc("value"), "item"))
    columns = ["lang", "source", "part", "item", "value", "rank"]
    return near.withColumn("rank", rank).select(columns).union(marks.withColumn("rank", rank).where(F.col("rank") <= top).select(columns))
