"""Removal of passages that the corpus has had before, by level-wise doubling.

Windows of half the wanted length are compared first. Only those that are
repeated are extended to twice that length and compared again; the windows
that survive there are the repeated passages. Of the first level's windows it
is enough to compare each passage's smallest hash: equal passages have equal
smallest hashes.

Documents travel in blocks of compressed text. A block sends each of its
distinct hashes once to the task that owns the hash and gets one bit back, so
a passage that stands in a third of all documents costs a few bytes a block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyspark.sql.functions as F
from pyspark import TaskContext
from pyspark.sql import DataFrame
from xxhash import xxh64_intdigest

from mailsift.llm.common import bound_arrow_batches

#: Text in a block, about.
BLOCK_BYTES = 4 * 2**20

#: Text whose hashes one comparing task holds at a time, about.
BUCKET_BYTES = 64 * 2**20

BASE = np.uint64(0x9E3779B97F4A7C15)
LAST = np.iinfo("int64").max


class _WordHashes(dict):
    """Hash of each word, kept for the next time; starts anew when it has grown large."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > 300_000:
            self.clear()
        self[word] = out = xxh64_intdigest(word)
        return out


_hashes = _WordHashes()


def _slide(values: np.ndarray, width: int, best: np.ufunc) -> np.ndarray:
    """``best`` of each ``width`` consecutive values."""
    done = 1
    while 2 * done <= width:
        values = best(values[:-done], values[done:])
        done *= 2
    return best(values[: len(values) - width + done], values[width - done :]) if width > done else values


class _Block:
    """The words of some documents and their windows' hashes."""

    def __init__(self, packed: bytes, window: int) -> None:
        self.docs = pa.ipc.open_stream(packed).read_all()
        self.words: list[list[bytes]] = [(t or "").encode("utf-8", "surrogatepass").split() for t in self.docs["text"].to_pylist()]
        self.ends = np.cumsum([len(w) for w in self.words])
        self.window = window
        n, half = int(self.ends[-1]), window // 2
        self.size = n
        hashes = np.fromiter((h for w in self.words for h in map(_hashes.__getitem__, w)), "uint64", n)
        self.starts = np.zeros(0, "int64")
        if n < window:
            return
        short = hashes[: n - half + 1].copy()
        for j in range(1, half):
            short = short * BASE + hashes[j : n - half + 1 + j]
        self.short = short
        # Windows of the full length that lie in one document.
        of = np.searchsorted(self.ends, np.arange(n), side="right")
        self.of = of
        self.inside = of[: n - window + 1] == of[window - 1 :]
        self.starts = np.flatnonzero(self.inside)
        self.least = _slide(short, window - half + 1, np.minimum)

    def anchors(self) -> tuple[np.ndarray, np.ndarray]:
        """Distinct smallest short hashes of the passages, and whether this block has each at two places."""
        if not len(self.starts):
            return np.zeros(0, "uint64"), np.zeros(0, bool)
        reach = self.window - self.window // 2
        least = np.where(self.inside, self.least, np.uint64(0))
        pad = np.zeros(reach, "uint64")
        highest = _slide(np.concatenate([pad, least, pad]), reach + 1, np.maximum)
        keys, counts = np.unique(self.short[(self.short == highest) & (highest > 0)], return_counts=True)
        return keys, counts > 1

    def extended(self, keys: np.ndarray, repeated: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Full windows that hold a repeated short one, in the order of hash, document and place: hashes, doc_ids, starts."""
        keys = keys[repeated]
        if not len(keys) or not len(self.starts):
            return np.zeros(0, "uint64"), np.zeros(0, "int64"), np.zeros(0, "int64")
        least = self.least[self.starts]
        starts = self.starts[keys[np.minimum(np.searchsorted(keys, least), len(keys) - 1)] == least]
        half = self.window // 2
        factor = np.uint64(pow(int(BASE) ^ 0x5555, half, 2**64) | 1)
        full = self.short[starts] * factor + self.short[starts + half]
        ids = self.docs["doc_id"].fill_null(LAST).to_numpy()[self.of[starts]]
        order = np.lexsort((starts, ids, full))
        return full[order], ids[order], starts[order]


def _deal(block: int, level: int, buckets: int, keys: np.ndarray, values: np.ndarray) -> dict[str, list]:
    """Rows that send keys with a value each to the buckets that own them."""
    bucket = (keys % np.uint64(buckets)).astype("int64")
    order = np.argsort(bucket, kind="stable")
    held, first = np.unique(bucket[order], return_index=True)
    return {
        "block": [block] * len(held), "level": [level] * len(held), "bucket": held.tolist(),
        "keys": [x.tobytes() for x in np.split(keys[order], first[1:])] if len(held) else [],
        "values": [x.tobytes() for x in np.split(values[order], first[1:])] if len(held) else [],
    }


def _answers(told: pa.Table, level: int, buckets: int, keys: np.ndarray) -> np.ndarray:
    """The bit that came back for each key."""
    out = np.zeros(len(keys), bool)
    bucket = (keys % np.uint64(buckets)).astype("int64")
    order = np.argsort(bucket, kind="stable")
    held, first, count = np.unique(bucket[order], return_index=True, return_counts=True)
    place = dict(zip(held.tolist(), zip(first.tolist(), count.tolist())))
    for row in told.to_pylist():
        if row["level"] == level:
            at, n = place[row["bucket"]]
            out[order[at : at + n]] = np.unpackbits(np.frombuffer(row["bits"], "uint8"), count=n).astype(bool)
    return out


SENT = pa.schema([("block", pa.int64()), ("level", pa.int32()), ("bucket", pa.int64()), ("keys", pa.binary()), ("values", pa.binary())])
TOLD = pa.schema([("block", pa.int64()), ("level", pa.int32()), ("bucket", pa.int64()), ("bits", pa.binary())])
SENT_TYPE = "block long, level int, bucket long, keys binary, values binary"
TOLD_TYPE = "block long, level int, bucket long, bits binary"


def _repeated(sent: pa.Table) -> pa.Table:
    """For the short windows of a bucket: whether each is found at two places or more."""
    keys = [np.frombuffer(k, "uint64") for k in sent["keys"].to_pylist()]
    many = [np.frombuffer(v, bool) for v in sent["values"].to_pylist()]
    every, counts = np.unique(np.concatenate([*keys, *(k[m] for k, m in zip(keys, many))]), return_counts=True)
    return _reply(sent, [counts[np.searchsorted(every, k)] > 1 for k in keys])


def _first(sent: pa.Table) -> pa.Table:
    """For the full windows of a bucket: whether the block has the first occurrence of all."""
    keys = [np.frombuffer(k, "uint64") for k in sent["keys"].to_pylist()]
    ids = [np.frombuffer(v, "int64") for v in sent["values"].to_pylist()]
    lengths = [len(k) for k in keys]
    every, blocks = np.concatenate(keys), np.repeat(sent["block"].to_numpy(), lengths)
    order = np.lexsort((blocks, np.concatenate(ids), every))
    head = np.ones(len(every), bool)
    head[1:] = every[order][1:] != every[order][:-1]
    won = np.zeros(len(every), bool)
    won[order[head]] = True
    return _reply(sent, np.split(won, np.cumsum(lengths)[:-1]))


def _reply(sent: pa.Table, bits: list[np.ndarray]) -> pa.Table:
    packed = pa.array([np.packbits(b).tobytes() for b in bits], pa.binary())
    return pa.table([sent["block"], sent["level"], sent["bucket"], packed], schema=TOLD)


def without_repeats(docs: DataFrame, window: int = 20, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """doc_id, n_words, n_removed and ``text``, the kept words joined by one space.

    A word goes if it lies in a run of ``window`` words (an even number) that
    also starts earlier: in a document of smaller doc_id, or before in the
    same one. Runs are judged on the texts as they came. Documents without an
    id come last; rows that share an id are taken in stored order. A null text
    has no words.
    """
    spark = docs.sparkSession
    bound_arrow_batches(spark)
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    buckets = max(parts, total // BUCKET_BYTES)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32
        held, size = [], 0
        for batch in batches:
            at = 0
            for i, n in enumerate(pa.compute.binary_length(batch["text"]).to_pylist()):
                size += (n or 0) + 64
                if size >= block_bytes or i == len(batch) - 1:
                    held.append(batch.slice(at, i + 1 - at))
                    at = i + 1
                if size >= block_bytes:
                    yield _packed(block, held)
                    block, held, size = block + 1, [], 0
        if held:
            yield _packed(block, held)

    def _packed(block: int, held: list[pa.RecordBatch]) -> pa.RecordBatch:
        out = pa.BufferOutputStream()
        with pa.ipc.new_stream(out, held[0].schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as to:
            to.write_table(pa.Table.from_batches(held).combine_chunks())
        return pa.record_batch([pa.array([block]), pa.array([out.getvalue().to_pybytes()], pa.binary())], names=["block", "packed"])

    def compare_short(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, packed in zip(*(c.to_pylist() for c in batch.columns)):
                yield pa.record_batch(_deal(block, 1, buckets, *_Block(packed, window).anchors()), schema=SENT)

    def extend(block: pa.Table, told: pa.Table) -> pa.Table:
        if not len(block):
            return SENT.empty_table()
        b = _Block(block["packed"][0].as_py(), window)
        keys, _ = b.anchors()
        full, ids, _ = b.extended(keys, _answers(told, 1, buckets, keys))
        full, first = np.unique(full, return_index=True)
        return pa.table(_deal(block["block"][0].as_py(), 2, buckets, full, ids[first]), schema=SENT)

    def remove(block: pa.Table, told: pa.Table) -> pa.Table:
        b = _Block(block["packed"][0].as_py(), window)
        keys, _ = b.anchors()
        full, _, starts = b.extended(keys, _answers(told, 1, buckets, keys))
        distinct, first = np.unique(full, return_index=True)
        stays = np.zeros(len(full), bool)
        stays[first[_answers(told, 2, buckets, distinct)]] = True
        edges = np.zeros(b.size + 1, "int64")
        np.add.at(edges, starts[~stays], 1)
        np.add.at(edges, starts[~stays] + window, -1)
        gone = np.cumsum(edges[:-1]) > 0
        texts, removed = [], []
        for words, end in zip(b.words, b.ends):
            out = gone[end - len(words) : end]
            removed.append(int(out.sum()))
            texts.append(b" ".join([w for w, x in zip(words, out) if not x] if removed[-1] else words).decode("utf-8", "surrogatepass"))
        return pa.table({"doc_id": b.docs["doc_id"], "n_words": pa.array([len(w) for w in b.words], pa.int64()), "n_removed": pa.array(removed, pa.int64()), "text": pa.array(texts, pa.string())})

    # The shuffled blocks are written once and read by all three steps.
    blocks = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(pack, "block long, packed binary").repartition(parts, "block")
    short = blocks.mapInArrow(compare_short, SENT_TYPE).groupBy("bucket").applyInArrow(_repeated, TOLD_TYPE)
    full = blocks.groupBy("block").cogroup(short.groupBy("block")).applyInArrow(extend, SENT_TYPE).groupBy("bucket").applyInArrow(_first, TOLD_TYPE)
    return blocks.groupBy("block").cogroup(short.union(full).groupBy("block")).applyInArrow(remove, "doc_id long, n_words long, n_removed long, text string")
