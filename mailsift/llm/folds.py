"""Held-out documents of the trained operators."""

from __future__ import annotations

import pyspark.sql.functions as F
from pyspark.sql import Column, DataFrame


def held_out(doc_id: Column | str = "doc_id") -> Column:
    """True for the fifth of documents, by a checksum of their id, that no model learns from. A null id is held out."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string") if isinstance(doc_id, str) else doc_id.cast("string")) % 5 == 0, F.lit(True))


def training_sample(docs: DataFrame, label: str, each: int) -> DataFrame:
    """About ``each`` documents of each label, drawn by a hash of their id; ``docs`` has no held-out ones."""
    counts = {r[0]: r[1] for r in docs.groupBy(label).count().collect()}
    dice = F.pmod(F.xxhash64("doc_id", F.lit("train")), F.lit(1_000_003)) / 1_000_003
    share = F.element_at(F.create_map(*(F.lit(x) for k, n in counts.items() for x in (k, each / n))), F.col(label)) if counts else F.lit(1.0)
    return docs.where(dice < share)
