"""Mixing sources to target weights with a cap on repetition.

Water-filling shares a budget of words among sources by weight. A source whose
share would repeat it more than the allowed number of epochs is clamped there,
and what it can't take goes to the others by weight, until none is above its
cap. Each source is then taken whole as often as fits its target, and once
more in part: documents in a seeded random order until the target is reached.
"""

from __future__ import annotations

import pyspark.sql.functions as F
from pyspark.sql import Column, DataFrame, Window

from mailsift.llm.common import saved, small, words


def word_count(text: Column) -> Column:
    """Number of words of a text; none for null."""
    return F.size(words(text)).cast("long")


def targets(sources: DataFrame, budget: float, epochs: float) -> DataFrame:
    """Add ``target`` to a table of sources with ``source_size`` and ``weight``.

    ``budget`` is a multiple of all sizes together. Sources reach their caps
    in the order of cap to weight, so one pass in that order clamps and
    reshares: what is left for a source and those after it is the budget less
    the caps before it.
    """
    cap = F.col("source_size") * epochs
    order = Window.orderBy(F.col("source_size") / F.col("weight"), F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    rest = order.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy().rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    level = (F.sum("source_size").over(everything) * budget - F.coalesce(F.sum(cap).over(before), F.lit(0.0))) / F.sum("weight").over(rest)
    # The level rises while sources are clamped; the first one below its cap has the level of all after it.
    free = F.when(level * F.col("weight") < cap, level)
    return (
        sources.withColumn("free", free)
        .withColumn("level", F.first("free", ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, 0)))
        .withColumn("target", F.when(F.col("level").isNull(), cap).otherwise(F.least(cap, F.col("level") * F.col("weight"))).cast("double"))
        .drop("free", "level")
    )


def mix(docs: DataFrame, weights: list[float], budget: float = 1.5, epochs: float = 2.0, seed: int = 17, block: int = 2_000) -> DataFrame:
    """Every document as ``document``, with size, source_size, target and ``times`` it is taken.

    Sources in code point order, null last, weigh ``weights`` in turn. The
    partial repetition follows the order of a seeded hash of each row;
    running totals are taken in blocks of about ``block`` documents of a
    source, so a source of any size is spread over many tasks. The words taken
    miss a source's target by half a document at most. Repeated rows count as
    documents of their own; a null or empty text has size 0 and follows the
    whole repetitions only.
    """
    sized = docs.select(F.struct("*").alias("document"), word_count(F.col("text")).alias("size"), "source", F.xxhash64(F.lit(seed), "doc_id", "text").alias("draw"))
    table = saved(sized.select("source", "size", "draw"))
    each = table.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("docs"))
    turn = F.pmod(F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1, F.lit(len(weights)))
    plan = targets(each.withColumn("weight", F.element_at(F.array(*(F.lit(float(w)) for w in weights)), turn.cast("int") + 1)), budget, epochs)
    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    plan = saved(
        plan.withColumn("whole", F.floor(ratio + 1e-9).cast("long"))
        .withColumns({"part": F.greatest(F.lit(0.0), F.col("target") - F.col("whole") * F.col("source_size")), "blocks": F.ceil(F.col("docs") / block).cast("long")})
        .select(F.col("source").alias("of"), "source_size", "target", "whole", "part", "blocks")
    )

    def in_blocks(df: DataFrame) -> DataFrame:
        """Rows with their source's plan and the block of the random order that they fall in."""
        share = F.shiftrightunsigned("draw", 33) / float(2**31)
        return df.join(small(plan), F.col("source").eqNullSafe(F.col("of"))).withColumn("block", F.floor(share * F.col("blocks")))

    sums = in_blocks(table).groupBy("of", "block").agg(F.sum("size").alias("block_size"))
    ahead = F.sum("block_size").over(Window.partitionBy("of").orderBy("block")) - F.col("block_size")
    sums = saved(sums.select(F.col("of").alias("b_of"), F.col("block").alias("b_block"), ahead.alias("ahead")))
    order = F.shiftrightunsigned("draw", 1)
    within = Window.partitionBy("of", "block").orderBy(order, "size").rowsBetween(Window.unboundedPreceding, 0)
    middle = F.col("ahead") + F.sum("size").over(within) - F.col("size") / 2
    return (
        in_blocks(sized)
        .join(small(sums), F.col("of").eqNullSafe(F.col("b_of")) & (F.col("block") == F.col("b_block")))
        .withColumn("times", F.col("whole") + F.when((F.col("size") > 0) & (middle <= F.col("part")), 1).otherwise(0))
        .select("document", "size", "source_size", "target", "times")
    )


def repeated(docs: DataFrame, weights: list[float], budget: float = 1.5, epochs: float = 2.0) -> DataFrame:
    """The mixed corpus: each document as often as the mix takes it, with its own columns."""
    mixed = mix(docs, weights, budget, epochs).where("times > 0")
    return mixed.select("document", F.explode(F.sequence(F.lit(1), F.col("times")))).select("document.*")
