"""Which mailing a stored message belongs to, and what became of each campaign."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mailsift.functions.patterns import SENDER_ADDRESS_PATTERN
from mailsift.functions.text import strip_ws
from mailsift.operators.clean import timestamp_expr
from mailsift.operators.extract import extract_features
from mailsift.operators.infer import FLOAT_PATTERN
from mailsift.plans.metadata import loaded
from mailsift.sources.tables import mail_messages, mail_metadata


def address_expr(sender: Column) -> Column:
    """The mail address in a sender text: the first '@' with a domain and what stands before it; '' if either is missing."""
    name, domain = (F.regexp_extract(F.coalesce(sender, F.lit("")), SENDER_ADDRESS_PATTERN, i) for i in (1, 2))
    return F.when(name != "", F.concat(name, F.lit("@"), domain)).otherwise("")


def link_mailings(messages: DataFrame, metadata: DataFrame) -> DataFrame:
    """Each message with the latest mailing that its sender had sent when it arrived: row_id, label, sender_address, mailing.

    ``mailing`` has sent_at, record_id and campaign, and is null if there is none.
    Instead of joining all mailings of a sender with all its messages, both are
    put in one order of time, day by day: the work grows with the rows, and a
    sender of a third of all mail is dealt to as many tasks as there are days.
    """
    sent = loaded(metadata).select(
        address_expr(F.lower("Sender_Email")).alias("sender_address"),
        F.struct(timestamp_expr(F.col("Sending_Date")).alias("sent_at"), "record_id", F.col("Campaign").alias("campaign")).alias("mailing"),
    ).where("sender_address <> '' and mailing.sent_at is not null")
    sent = sent.groupBy("sender_address", F.col("mailing.sent_at").alias("at")).agg(F.max("mailing").alias("mailing"))
    mail = extract_features(messages, keep=("row_id", "received_at")).select(
        address_expr(F.col("sender")).alias("sender_address"), F.col("received_at").cast("timestamp_ntz").alias("at"), F.struct("row_id", "label").alias("message")
    )
    day = F.to_date("at").alias("day")
    events = sent.select("sender_address", day, "at", "mailing", F.lit(None).alias("message")).union(mail.where("sender_address <> ''").select("sender_address", day, "at", F.lit(None).alias("mailing"), "message"))
    within = Window.partitionBy("sender_address", "day").orderBy("at", F.col("message").isNotNull())  # a mailing of the same moment counts
    same_day = events.withColumn("mailing", F.last("mailing", ignorenulls=True).over(within)).where("message is not null")

    days = events.groupBy("sender_address", "day").agg(F.max("mailing").alias("mailing"))
    before = Window.partitionBy("sender_address").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    earlier = days.select("sender_address", "day", F.last("mailing", ignorenulls=True).over(before).alias("earlier"))
    linked = same_day.join(earlier, ["sender_address", "day"]).select("message.*", "sender_address", F.coalesce("mailing", "earlier").alias("mailing"))
    return linked.union(mail.where("sender_address = ''").select("message.*", "sender_address", F.lit(None).alias("mailing")))


def message_mailings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The mailing that each stored message most likely belongs to."""
    linked = link_mailings(mail_messages(spark, base_dir), mail_metadata(spark, base_dir))
    return linked.select("row_id", "sender_address", "mailing.record_id", "mailing.sent_at", "mailing.campaign")


def campaigns(messages: DataFrame, metadata: DataFrame) -> DataFrame:
    """One row per campaign: its mailings, recipients, open rate, first and last date, and the stored messages linked to it.

    Mailings without a campaign stand under null. The open rate is weighted by
    recipients; numbers that aren't valid count nowhere.
    """
    table = loaded(metadata)
    number = F.when(F.col("Recipients").rlike(r"\A[0-9]+\z"), F.col("Recipients").try_cast("bigint"))
    rate = F.when(F.col("Open_Rate_").rlike(FLOAT_PATTERN), F.col("Open_Rate_").try_cast("double"))
    # Rows with one record_id are copies of one mailing.
    mailings = table.select("record_id", F.col("Campaign").alias("campaign"), number.alias("recipients"), F.when(rate.between(0, 1), rate).alias("rate"), timestamp_expr(F.col("Sending_Date")).alias("sent_at")).dropDuplicates(["record_id"])
    rated = F.col("recipients").isNotNull() & F.col("rate").isNotNull()
    weight = F.sum(F.when(rated, F.col("recipients").cast("double")))
    sent = mailings.groupBy("campaign").agg(
        F.count(F.lit(1)).alias("mailings"),
        F.sum(F.col("recipients").cast("decimal(28,0)")).cast("decimal(38,0)").alias("recipients"),
        F.when(weight > 0, F.sum(F.when(rated, F.col("recipients") * F.col("rate"))) / F.nullif(weight, F.lit(0.0))).alias("open_rate"),
        F.min("sent_at").alias("first_sent"),
        F.max("sent_at").alias("last_sent"),
    )
    linked = link_mailings(messages, metadata).where("mailing is not null").groupBy(F.col("mailing.campaign").alias("of")).agg(
        F.count(F.lit(1)).alias("messages"), F.count_if(F.lower(strip_ws(F.col("label"))) == "phishing").alias("phishing")
    )
    joined = sent.join(linked, F.col("campaign").eqNullSafe(F.col("of")), "left")
    return joined.drop("of").fillna(0, ["messages", "phishing"])


def campaign_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """What each campaign sent, whom it reached, and how much stored mail of it is labelled phishing."""
    return campaigns(mail_messages(spark, base_dir), mail_metadata(spark, base_dir))
