"""Words as 64-bit keys: how the operators that count over all texts do so in bounded memory.

Keys are made from whole texts at once, summed in each task, sent on in buckets
and summed again there. A set of keys of any length fits a bit field of fixed size.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyspark.sql.functions as F
from pyspark.sql import DataFrame

#: Bits of a key set, so that it takes 8 MB however many keys it has.
SLOTS = 2**26

#: Where in a key its second bit of the set is read.
SECOND = 27

#: Bytes of text that are split into words at once.
SECTION_BYTES = 2**20

#: Text whose keys one summing task holds, about.
BUCKET_BYTES = 32 * 2**20

MIX = np.uint64(0x9E3779B97F4A7C15)
HALF = np.uint64(32)


@cache
def _letters() -> np.ndarray:
    return np.random.default_rng(5).integers(1, 2**64, 256, "uint64")


@cache
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number and of its inverse."""
    base = 0xC2B2AE3D27D4EB4F
    out = np.ones((2, size + 1), "uint64")
    out[0, 1:], out[1, 1:] = base, pow(base, -1, 2**64)
    return tuple(np.cumprod(out, axis=1))


class Text:
    """Where the words of a text (all but spaces) begin and end, and the hash of any stretch of it."""

    def __init__(self, text: bytes) -> None:
        self.text = text
        codes = np.frombuffer(text, "uint8")
        ahead, self.back = _powers(1 << max(20, len(text).bit_length()))
        self.sums = np.zeros(len(codes) + 1, "uint64")
        np.cumsum(_letters()[codes] * ahead[: len(codes)], out=self.sums[1:])
        word = np.zeros(len(codes) + 2, bool)
        np.not_equal(codes, 32, out=word[1:-1])
        edges = np.flatnonzero(word[1:] != word[:-1])
        self.first, self.last = edges[::2], edges[1::2]

    def hashes(self, last: np.ndarray | None = None) -> np.ndarray:
        """A hash of each word, or of its part up to ``last``."""
        out = (self.sums[self.last if last is None else last] - self.sums[self.first]) * self.back[self.first]
        out = (out ^ (out >> HALF)) * MIX
        return out ^ (out >> HALF)


@cache
def name_key(name: str) -> np.uint64:
    """The key of a name, to tell equal words of several languages apart; that of the word itself is another."""
    return (Text(name.encode().replace(b" ", b"_") or b"_").hashes() * MIX)[0]


def summed(keys: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, with the sums of their times."""
    single = times == 1  # nearly all; numbers alone are sorted ten times as fast as with their places
    found, n = _runs(np.sort(keys[single]))
    if single.all():
        return found, n
    order = np.argsort(keys[~single])
    others, many = keys[~single][order], times[~single][order]
    first = np.flatnonzero(np.concatenate([[True], others[1:] != others[:-1]]))
    others, many = others[first], np.add.reduceat(many, first)
    at = np.searchsorted(found, others)
    known = np.zeros(len(others), bool)
    known[at < len(found)] = found[at[at < len(found)]] == others[at < len(found)]
    n[at[known]] += many[known]
    return np.insert(found, at[~known], others[~known]), np.insert(n, at[~known], many[~known])


def _runs(ordered: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    if not len(ordered):
        return ordered, np.zeros(0, "int64")
    first = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]]))
    return ordered[first], np.diff(first, append=len(ordered))


def distinct(keys: np.ndarray) -> np.ndarray:
    """Distinct keys in order."""
    return _runs(np.sort(keys))[0]


SENT = "lang string, source string, bucket int, keys binary, times binary"


def sent(lang: str | None, source: str | None, keys: np.ndarray, times: np.ndarray, buckets: int) -> pa.RecordBatch:
    """Keys in order with their times, dealt to buckets by their size."""
    edges = np.searchsorted(keys, np.array([2**64 * i // buckets for i in range(1, buckets)], "uint64"))
    parts = [(i, k.tobytes(), t.tobytes()) for i, (k, t) in enumerate(zip(np.split(keys, edges), np.split(times, edges))) if len(k)]
    columns = [[lang] * len(parts), [source] * len(parts), *([p[i] for p in parts] for i in range(3))]
    return pa.record_batch([pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.string(), pa.int32(), pa.binary(), pa.binary()))], names=["lang", "source", "bucket", "keys", "times"])


def totals(dealt: DataFrame, least: int = 1) -> DataFrame:
    """lang, source, key and n of all keys sent ``least`` times or more."""

    def add(parts: pa.Table) -> pa.Table:
        numbers = lambda name, kind: np.frombuffer(b"".join(parts[name].to_pylist()), kind)
        keys, n = summed(numbers("keys", "uint64"), numbers("times", "int64"))
        keys, n = keys[n >= least], n[n >= least]
        name = lambda column: pa.array([parts[column][0].as_py()] * len(keys), pa.string())
        return pa.table({"lang": name("lang"), "source": name("source"), "key": keys.view("int64"), "n": n})

    return dealt.groupBy("lang", "source", "bucket").applyInArrow(add, "lang string, source string, key long, n long")


def bucket_count(df: DataFrame, text: str) -> int:
    """Buckets for the words of a text column: one for every 32 MB."""
    return (df.agg(F.sum(F.octet_length(text))).first()[0] or 0) // BUCKET_BYTES + 1


def key_set(keys: DataFrame) -> np.ndarray:
    """The long column ``key`` as a bit field of :data:`SLOTS` bits.

    A key sets two bits, which it may share with others, so :func:`holds` can let
    others through, more of them as the set fills, but never misses a member.
    """
    both = F.array(F.col("key"), F.shiftrightunsigned("key", SECOND))
    slot = F.pmod("slot", F.lit(SLOTS))
    parts = keys.select(F.explode(both).alias("slot")).groupBy(F.shiftright(slot, 15).alias("part")).agg(F.bitmap_construct_agg(slot.bitwiseAND(F.lit(2**15 - 1))).alias("bits"))
    out = np.zeros((SLOTS >> 15, 2**12), "uint8")
    for part, bits in parts.collect():  # 2,048 rows of 4 KB at most
        out[part] = np.frombuffer(bits, "uint8")
    return out.ravel()


def holds(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Which of some unsigned 64-bit keys may be in the set."""

    def bit(keys: np.ndarray) -> np.ndarray:
        slot = keys & np.uint64(SLOTS - 1)
        return (bits[slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype("uint8")) & 1 > 0

    out = bit(keys)
    likely = np.flatnonzero(out)
    out[likely] = bit(keys[likely] >> np.uint64(SECOND))
    return out


def blocks(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.Table]:
    """Batches put together until they have about ``size`` bytes."""
    held, total = [], 0
    for batch in batches:
        held.append(batch)
        total += batch.nbytes
        if total >= size:
            yield pa.Table.from_batches(held)
            held, total = [], 0
    if held:
        yield pa.Table.from_batches(held)


def sections(text: bytes, mark: bytes, size: int = SECTION_BYTES) -> Iterator[bytes]:
    """A text in parts of about ``size`` bytes that end where ``mark`` stands, so that no word is cut."""
    start = 0
    while len(text) - start > size:
        end = text.find(mark, start + size)
        if end < 0:
            break
        yield text[start:end]
        start = end
    yield text[start:] if start else text
