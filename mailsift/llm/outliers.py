"""Quality rules: fixed limits first, then robust multivariate outliers.

Each document becomes a vector of transformed text statistics. For every
language and source the minimum covariance determinant (MCD) gives a centre
and a spread that the outliers themselves can't pull towards them; documents
far from the centre by Mahalanobis distance are rejected.

The estimates are found as FAST-MCD does: several starts, a few concentration
steps each, the start of least determinant carried on to the end. One step is
one grouped aggregation of moments by distance class, so a source with a third
of all documents costs counters, not a large group in one task.
"""

from __future__ import annotations

import math
from functools import reduce

import pyspark.sql.functions as F
from pyspark.sql import Column, DataFrame, Window

from mailsift.functions.columns import fence
from mailsift.llm.common import GAP, saved, small, words
from mailsift.session import run_dir

STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

#: Words in a window that is looked for elsewhere in its text.
REPEAT_WINDOW = 8

#: Least spread of each transformed statistic (word length, symbols, repeated
#: lines, repeated words). Most clean texts have no symbols and no repeats at
#: all; without a least spread the first symbol would make an outlier. That of
#: the symbols lets a short text have one or two, but not one at every other word.
FLOORS = (0.04, 0.02, 0.12, 0.15)

#: Words that a short text borrows from its source's average, so that the
#: chance spread of a 20-word text doesn't count as an oddity. More would hide
#: what is odd in texts of up to a few hundred words.
PRIOR_WORDS = 40

#: Share of the documents that the estimates are taken from.
CORE = 0.75


def text_statistics(docs: DataFrame) -> DataFrame:
    """``document`` (the input row) and the statistics of its whole text.

    n_words, word_chars (code points in words), n_symbols (``#*$%&|<>``),
    n_dup_lines (lines with a word that equal an earlier line) and
    n_repeat_words (words covered by 8-word windows that occur twice or more).
    A null text has the statistics of an empty one: zeros.
    """
    text = F.coalesce(F.col("document.text"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    w = REPEAT_WINDOW
    counted = (
        docs.select(F.struct("*").alias("document"))
        .withColumns({"words": words(F.col("document.text")), "lines": lines})
        .withColumns({
            "n_words": F.size("words").cast("long"),
            "word_chars": F.length(F.regexp_replace(text, GAP, "")).cast("long"),
            "n_symbols": F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long"),
            "n_dup_lines": (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long"),
            "windows": F.when(
                F.size("words") >= w,
                F.transform(F.sequence(F.lit(1), F.size("words") - (w - 1)), lambda i: F.xxhash64(F.slice("words", i, w))),
            ),
        })
        .drop("words", "lines")
    )
    # Only texts with a repeated window sort their windows; the starts of equal ones then stand side by side.
    ordered = F.when(
        F.size(F.array_distinct("windows")) < F.size("windows"),
        F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("at")))),
    )
    hash_at = lambda k: F.get(F.col("ordered"), k)["h"]
    repeated = F.filter("ordered", lambda x, k: F.coalesce(x["h"] == hash_at(k - 1), F.lit(False)) | F.coalesce(x["h"] == hash_at(k + 1), F.lit(False)))
    covered = F.aggregate(
        F.transform("starts", lambda at, k: F.least(F.lit(w), F.coalesce(F.get(F.col("starts"), k + 1) - at, F.lit(w)))),
        F.lit(0), lambda total, x: total + x,
    )
    out = (
        counted.withColumn("ordered", ordered)
        .withColumn("starts", F.sort_array(F.transform(repeated, lambda x: x["at"])))
        .select("document", *STATISTICS[:-1], F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"))
    )
    return fence(out)  # a filter on the verdict must not count everything again


def base_failed() -> Column:
    """Fixed limits: under 20 words, or more than 30% of the words in repeated windows."""
    return (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))


def _vector() -> list[Column]:
    """Transformed statistics. ``word_length`` is the average of the document's source."""
    n = F.col("n_words") + PRIOR_WORDS
    chars = F.col("word_chars") + PRIOR_WORDS * F.col("word_length")
    share = lambda part, whole: F.asin(F.sqrt(F.least(part / whole, F.lit(1.0))))
    return [F.log(chars / n / F.col("word_length")), share(F.col("n_symbols"), chars), share(F.col("n_dup_lines"), n), share(F.col("n_repeat_words"), n)]


P = len(FLOORS)
PAIRS = [(i, j) for i in range(P) for j in range(i + 1)]
SUMS = ["n", *(f"s{i}" for i in range(P)), *(f"q{i}{j}" for i, j in PAIRS)]
MODEL = [*(f"m{i}" for i in range(P)), *(f"l{i}{j}" for i, j in PAIRS)]


def _moments() -> list[Column]:
    z = [F.col(f"z{i}") for i in range(P)]
    return [F.count(F.lit(1)).alias("n"), *(F.sum(z[i]).alias(f"s{i}") for i in range(P)), *(F.sum(z[i] * z[j]).alias(f"q{i}{j}") for i, j in PAIRS)]


def _estimates(moments: DataFrame, inflate: float) -> DataFrame:
    """Centre and Cholesky factor of the covariance from summed moments; ``spread`` is the log determinant."""
    out = moments.withColumns({f"m{i}": F.col(f"s{i}") / F.col("n") for i in range(P)})
    for i, j in PAIRS:  # row by row, each entry from those before it
        cov = inflate * (F.col(f"q{i}{j}") / F.col("n") - F.col(f"m{i}") * F.col(f"m{j}")) + (FLOORS[i] ** 2 if i == j else 0.0)
        rest = reduce(lambda a, k: a - F.col(f"l{i}{k}") * F.col(f"l{j}{k}"), range(j), cov)
        out = out.withColumn(f"l{i}{j}", F.sqrt(F.greatest(rest, F.lit(1e-12))) if i == j else rest / F.col(f"l{j}{j}"))
    return out.withColumn("spread", sum((F.log(F.col(f"l{i}{i}")) for i in range(P)), F.lit(0.0)))


def _distance(z: list[Column]) -> Column:
    """Squared Mahalanobis distance by forward substitution through the Cholesky factor."""
    y: list[Column] = []
    for i in range(P):
        y.append(reduce(lambda a, k: a - F.col(f"l{i}{k}") * y[k], range(i), z[i] - F.col(f"m{i}")) / F.col(f"l{i}{i}"))
    return sum((v * v for v in y[1:]), y[0] * y[0])


def _chi2_cdf(x: float, dof: int) -> float:
    """For even degrees of freedom."""
    return 1 - math.exp(-x / 2) * sum((x / 2) ** k / math.factorial(k) for k in range(dof // 2))


def _chi2_quantile(share: float, dof: int) -> float:
    low, high = 0.0, 1000.0
    for _ in range(100):
        mid = (low + high) / 2
        low, high = (mid, high) if _chi2_cdf(mid, dof) < share else (low, mid)
    return high


def _concentrate(vectors: DataFrame, models: DataFrame, inflate: float) -> DataFrame:
    """One step: estimates from the ``CORE`` of documents nearest to the current ones.

    Distances are taken in classes of an eighth of an octave, and the moments
    summed by class, so that one aggregation finds both the core's edge and
    its moments.
    """
    near = F.floor(8 * F.log2(_distance([F.col(f"z{i}") for i in range(P)]) + 1e-6))
    classes = vectors.join(small(models.select("pool", "start", *MODEL)), "pool").groupBy("pool", "start", near.alias("near")).agg(*_moments())
    each = Window.partitionBy("pool", "start")
    inner = classes.withColumns({"before": F.sum("n").over(each.orderBy("near")) - F.col("n"), "of": F.sum("n").over(each)}).where(F.col("before") < CORE * F.col("of"))
    return saved(_estimates(inner.groupBy("pool", "start").agg(*(F.sum(c).alias(c) for c in SUMS)), inflate))


def fit(stats: DataFrame, min_docs: int = 100, starts: int = 4, steps: int = 3) -> DataFrame:
    """MCD estimates for each lang and source of a stored table of statistics.

    Documents that fail the fixed limits take no part. Sources with fewer than
    ``min_docs`` others are estimated together with the small sources of their
    language, and failing that with all small sources; if even those are too
    few there is no estimate, and nothing is rejected by distance.
    """
    passed = stats.where(~base_failed())
    groups = passed.groupBy("lang", "source").agg(F.count(F.lit(1)).alias("docs"), F.sum("word_chars").alias("chars"), F.sum("n_words").alias("in_words"))
    few = F.coalesce(F.sum(F.when(F.col("docs") < min_docs, F.col("docs"))).over(Window.partitionBy("lang")), F.lit(0))
    level = F.when(F.col("docs") >= min_docs, 2).when(few >= min_docs, 1).otherwise(0)
    pool = Window.partitionBy("pool")
    groups = saved(
        groups.withColumn("level", level)
        .withColumn("pool", F.to_json(F.struct("level", F.when(F.col("level") > 0, F.col("lang")).alias("lang"), F.when(F.col("level") > 1, F.col("source")).alias("source"))))
        .select("lang", "source", "pool", (F.sum("chars").over(pool) / F.sum("in_words").over(pool)).alias("word_length"), F.sum("docs").over(pool).alias("pool_docs"))
        .where(F.col("pool_docs") >= min_docs)
    )
    g, s = small(groups).alias("g"), passed.alias("s")
    vectors = saved(
        s.join(g, F.col("s.lang").eqNullSafe(F.col("g.lang")) & F.col("s.source").eqNullSafe(F.col("g.source")))
        .select("pool", "pool_docs", F.pmod(F.xxhash64("s.doc_id", *STATISTICS), F.lit(1_000_003)).alias("dice"), *(z.alias(f"z{i}") for i, z in enumerate(_vector())))
    )
    # The first start takes all documents, each other one a few dozen drawn by a hash of the row.
    drawn = F.pmod(F.col("dice") * (2 * F.col("start") + 1), F.lit(1_000_003)) * F.col("pool_docs") < 1_000_003 * 8 * (P + 1)
    first = vectors.withColumn("start", F.explode(F.array(*map(F.lit, range(starts))))).where((F.col("start") == 0) | drawn)
    # The core of a normal cloud is narrower than the cloud by this factor.
    inflate = CORE / _chi2_cdf(_chi2_quantile(CORE, P), P + 2)
    models = saved(_estimates(first.groupBy("pool", "start").agg(*_moments()), 1.0))
    for _ in range(2):
        models = _concentrate(vectors, models, inflate)
    best = F.row_number().over(Window.partitionBy("pool").orderBy("spread", "start"))
    models = models.withColumn("best", best).where("best = 1").drop("best")
    for _ in range(steps):
        models = _concentrate(vectors, models, inflate)
    return saved(groups.join(models.select("pool", *MODEL), "pool").select("lang", "source", "word_length", *MODEL))


def judge(stats: DataFrame, estimates: DataFrame, tail: float = 1e-5) -> DataFrame:
    """Add ``base_failed``, ``distance`` (squared; null without an estimate) and ``kept``.

    A document is kept if it passes the fixed limits and its distance is not
    in the outer ``tail`` of what a normal cloud would show.
    """
    e = small(estimates).select(F.col("lang").alias("e_lang"), F.col("source").alias("e_source"), "word_length", *MODEL)
    joined = stats.join(e, F.col("lang").eqNullSafe(F.col("e_lang")) & F.col("source").eqNullSafe(F.col("e_source")), "left")
    return (
        joined.withColumns({"base_failed": base_failed(), "distance": _distance(_vector())})
        .withColumn("kept", ~F.col("base_failed") & F.coalesce(F.col("distance") <= _chi2_quantile(1 - tail, P), F.lit(True)))
        .drop("e_lang", "e_source", "word_length", *MODEL)
    )


def quality_report(docs: DataFrame) -> DataFrame:
    """Statistics and verdict of every document: doc_id, lang, source, the statistics, base_failed, distance, kept.

    Repeated rows are judged alike, each on its own row. Null languages and
    sources form groups of their own.
    """
    stats = saved(text_statistics(docs).select("document.doc_id", "document.lang", "document.source", *STATISTICS))
    return judge(stats, fit(stats))


def keep_good(docs: DataFrame) -> DataFrame:
    """The documents that pass the quality rules, with all their columns.

    Documents are stored with their statistics in the shared folder, so that
    no text is counted twice; the estimates read the statistics alone.
    """
    spark = docs.sparkSession
    path = run_dir(spark, "text-statistics")
    text_statistics(docs).write.parquet(path)
    stats = spark.read.parquet(path).select("document", "document.doc_id", "document.lang", "document.source", *STATISTICS)
    return judge(stats, fit(stats.drop("document"))).where("kept").select("document.*")
