"""What marks phishing in the stored mail: its words, and who sends it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mailsift.functions.columns import fence
from mailsift.functions.text import strip_ws
from mailsift.operators.extract import extract_features
from mailsift.plans.mailings import address_expr
from mailsift.sources.tables import mail_messages

#: Letters and the marks that combine with them.
WORD_PATTERN = r"[\p{L}\p{M}]+"

#: Messages that a sender borrows from the average of those like it; fewer of its own say little.
PRIOR = 50.0


def _folded_label():
    return F.lower(strip_ws(F.coalesce("label", F.lit(""))))


def word_labels(messages: DataFrame) -> DataFrame:
    """One row per word of titles and bodies: messages with it, phishing ones among them, and their sender domains.

    A word is a run of letters in lower case and counts once for a message.
    """
    said = lambda name: F.regexp_extract_all(F.lower(name), F.lit(WORD_PATTERN), 0)
    features = extract_features(messages).select((_folded_label() == "phishing").alias("phishing"), F.nullif("sender_domain", F.lit("")).alias("sender_domain"), F.array_distinct(F.concat(said("title"), said("body"))).alias("words"))
    return fence(features).select("phishing", "sender_domain", F.explode("words").alias("word")).groupBy("word").agg(
        F.count(F.lit(1)).alias("messages"), F.count_if("phishing").alias("phishing"), F.count_distinct("sender_domain").alias("sender_domains")
    )


def word_label_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which words of the stored messages mark phishing."""
    return word_labels(mail_messages(spark, base_dir))


def score_phishing(messages: DataFrame, folds: int = 10) -> DataFrame:
    """row_id and ``score``, the estimated probability that a message is phishing; null if no message is labelled.

    The score is the share of phishing among other labelled messages of the same
    address, drawn towards that of its domain, and that towards the share of all,
    the more so the fewer there are. Messages are dealt to ``folds`` by their
    message_id, and only other folds teach a message's score, so neither its own
    label nor that of a re-delivered copy bears on it. The folds also spread a
    sender of a third of all mail over several tasks.
    """
    known = _folded_label()
    mail = extract_features(messages, keep=("row_id", "message_id")).select(
        "row_id", "sender_domain", address_expr(F.col("sender")).alias("address"),
        F.pmod(F.xxhash64(F.coalesce("message_id", F.col("row_id").cast("string"))), F.lit(folds)).alias("fold"),
        known.isin("phishing", "legitimate").cast("long").alias("labelled"), (known == "phishing").cast("long").alias("phishing"),
    )
    counts = fence(mail).groupBy("sender_domain", "address", "fold").agg(F.sum("labelled").alias("labelled"), F.sum("phishing").alias("phishing"))

    def others(keys: list[str], name: str) -> DataFrame:
        """Labelled and phishing messages of the other folds, for each group and fold: ten rows a group at most."""
        each = Window.partitionBy(*keys)
        table = counts.groupBy(*keys, "fold").agg(F.sum("labelled").alias("n"), F.sum("phishing").alias("p"))
        return table.select(*keys, "fold", (F.sum("n").over(each) - F.col("n")).alias(f"{name}_n"), (F.sum("p").over(each) - F.col("p")).alias(f"{name}_p"), F.sum("n").over(each).alias(f"{name}_all"))

    drawn = lambda name, towards: (F.col(f"{name}_p") + PRIOR * towards) / (F.col(f"{name}_n") + PRIOR)
    overall = (F.col("every_p") + 0.5) / (F.col("every_n") + 1.0)
    score = F.when(F.col("every_all") > 0, drawn("address", drawn("domain", overall)))
    scores = (
        others(["sender_domain", "address"], "address")
        .join(others(["sender_domain"], "domain"), ["sender_domain", "fold"])
        .join(F.broadcast(others([], "every")), "fold")  # a row for each fold
        .select("sender_domain", "address", "fold", score.alias("score"))
    )
    return mail.join(scores, ["sender_domain", "address", "fold"]).select("row_id", "score")


def phishing_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """How likely each stored message is phishing, to label the others and to find doubtful labels."""
    return score_phishing(mail_messages(spark, base_dir))
