"""Connected components of a large undirected graph by alternating stars."""

from __future__ import annotations

import pyspark.sql.functions as F
from pyspark.sql import DataFrame

from mailsift.llm.common import saved


def _star(links: DataFrame, large: bool) -> DataFrame:
    """Hang neighbours on each node's smallest neighbour.

    The large star does so with neighbours above the node, the small star with
    the node and its neighbours below it.
    """
    both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b"))) if large else links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    heads = both.groupBy("a").agg(F.min("b").alias("head")).select(F.col("a").alias("node"), F.least("a", "head").alias("head"))
    hung = both.join(heads, F.col("a") == F.col("node"))
    if large:
        out = hung.where("b > a").select(F.col("b").alias("a"), F.col("head").alias("b"))
    else:
        out = hung.select(F.col("b").alias("a"), F.col("head").alias("b")).union(heads.select(F.col("node").alias("a"), F.col("head").alias("b")))
    return out.where("a <> b").distinct()


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``head``, its component's smallest node, for each node with a link.

    ``links`` has the long columns ``a`` and ``b``. Rounds go on until a round
    changes no link; their number grows with the logarithm of the graph. Only
    a count and a checksum of the links come to the driver.
    """
    state = lambda df: tuple(df.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
    links = saved(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    was = state(links)
    while was[0]:
        links = saved(_star(_star(links, large=True), large=False))
        now = state(links)
        if now == was:
            break
        was = now
    found = links.select(F.col("a").alias("node"), F.col("b").alias("head"))
    return found.union(found.select(F.col("head").alias("node"), "head").distinct())
