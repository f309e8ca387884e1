"""Reports on what the mail tables hold and what the jobs did to them.

Each is one grouped aggregation with partial counts per task, or one
projection, so a domain or host with a third of all rows is no hot spot.
"""

from __future__ import annotations

from functools import partial

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mailsift.functions import names as name_rules
from mailsift.functions.columns import col, fence, present, value_set
from mailsift.functions.patterns import LINK_HOST_PATTERN
from mailsift.functions.text import strip_ws
from mailsift.functions.tokens import LOAD_TOKENS
from mailsift.operators.clean import normalize_column_names, timestamp_expr, token_null_expr
from mailsift.operators.extract import FEATURE_COLUMNS, MESSAGE_COLUMNS, extract_features, sender_domain_expr
from mailsift.operators.quality import any_blank_expr
from mailsift.plans.metadata import KEY, loaded
from mailsift.plans.rules import DEFAULT_RULES, CleaningRules, imputation_modes
from mailsift.sources import csv_check
from mailsift.sources.tables import landed_files, mail_messages, mail_metadata

cloudpickle.register_pickle_by_value(csv_check)
cloudpickle.register_pickle_by_value(name_rules)


def _is_phishing(label: Column) -> Column:
    return F.lower(strip_ws(label)) == "phishing"


def link_hosts(messages: DataFrame) -> DataFrame:
    """One row per host that links lead to: its links, messages, phishing messages, sender domains and first and last receipt.

    A user name before an '@' is no host: 'http://bank.test@evil.test/' leads
    to evil.test. Links without a host count nowhere.
    """
    host = lambda link: F.lower(F.rtrim(F.regexp_extract(link, LINK_HOST_PATTERN, 1), F.lit(".")))
    features = extract_features(messages, keep=("received_at",))
    # No link holds a '|'. Sorted, the links to one host stand side by side and the first stands for the message.
    hosts = features.select(
        "received_at", "sender_domain", _is_phishing(F.col("label")).alias("phishing"),
        F.array_sort(F.transform(F.split("urls", r"\|"), host)).alias("hosts"),
    )
    marked = F.transform("hosts", lambda h, i: F.struct(h.alias("host"), F.coalesce(F.get(F.col("hosts"), i - 1) != h, F.lit(True)).alias("first")))
    links = fence(hosts).select("received_at", "sender_domain", "phishing", F.inline(marked)).where("host <> ''")
    return links.groupBy("host").agg(
        F.count(F.lit(1)).alias("links"),
        F.count_if("first").alias("messages"),
        F.count_if(F.col("first") & F.col("phishing")).alias("phishing"),
        F.count_distinct(F.when(F.col("sender_domain") != "", F.col("sender_domain"))).alias("sender_domains"),
        F.min("received_at").alias("first_received"),
        F.max("received_at").alias("last_received"),
    )


def link_host_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where the links of the stored messages lead, how often, and how much of it is phishing."""
    return link_hosts(mail_messages(spark, base_dir))


def sender_domains(messages: DataFrame, metadata: DataFrame) -> DataFrame:
    """One row per sender domain of either table: what it sent as mail beside its mailings and campaigns.

    Senders without a domain count under ''.
    """
    date = F.make_date("year", "month", "day")
    mail = extract_features(messages).groupBy("sender_domain").agg(
        F.count(F.lit(1)).alias("messages"),
        F.sum("url_count").alias("links"),
        F.count_if(_is_phishing(F.col("label"))).alias("phishing"),
        F.min(date).alias("first_date"),
        F.max(date).alias("last_date"),
    )
    sent = loaded(metadata).select(F.coalesce(sender_domain_expr(F.lower("Sender_Email")), F.lit("")).alias("sender_domain"), "Campaign")
    mailings = sent.groupBy("sender_domain").agg(F.count(F.lit(1)).alias("mailings"), F.count_distinct("Campaign").alias("campaigns"))
    count = lambda name: F.coalesce(name, F.lit(0).cast("long")).alias(name)
    return mail.join(mailings, "sender_domain", "full").select(
        "sender_domain", count("messages"), count("links"), count("phishing"), "first_date", "last_date", count("mailings"), count("campaigns")
    )


def sender_domain_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """What each sender domain sent, over the stored messages and the campaign metadata."""
    return sender_domains(mail_messages(spark, base_dir), mail_metadata(spark, base_dir))


def filled_cells(metadata: DataFrame, rules: CleaningRules = DEFAULT_RULES, key: str = KEY) -> DataFrame:
    """One row per cell that cleaning fills with a mode or placeholder: key, column, the cell as stored, its new value."""
    table = normalize_column_names(metadata)
    modes = imputation_modes(loaded(metadata), rules)
    load_tokens = value_set(LOAD_TOKENS)
    given = lambda name: token_null_expr(col(name), load_tokens)
    cells = []

    def add(name: str, value: Column, fill: str) -> None:
        cells.append(F.struct(F.lit(name).alias("column_name"), col(name).cast("string").alias("original"), F.when(value.isNull(), F.lit(fill)).alias("filled_with")))

    for name in present(table, rules.timestamp_columns):
        if modes[name] is not None:
            add(name, timestamp_expr(given(name), rules.timestamp_formats), modes[name][0])
    for name in present(table, rules.category_columns):
        add(name, token_null_expr(given(name), rules.category_tokens), modes[name][0] if modes[name] else rules.category_fallback)
    for name in present(table, rules.text_columns):
        add(name, token_null_expr(given(name), rules.text_tokens, fold=True), rules.text_placeholder)
    return table.select(col(key), F.inline(F.filter(F.array(*cells), lambda cell: cell["filled_with"].isNotNull())))


def metadata_filled_cells(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every cell of the stored metadata that cleaning fills in, so that invented values can be told from given ones."""
    return filled_cells(mail_metadata(spark, base_dir))


def check_files(files: DataFrame) -> DataFrame:
    """Each landed file with its first problem, the column names concerned, and its record counts.

    Problems, in this order: no header, not UTF-8, open quote, missing column
    (messages), name clash (metadata). No file makes the check fail.
    """
    schema = f"file_id {files.schema['file_id'].dataType.simpleString()}, path string, kind string, problem string, names array<string>, records long, short_records long, long_records long"
    known = files.where(F.col("kind").isin("messages", "metadata")).select("file_id", "path", "kind", "content")
    return known.mapInPandas(partial(csv_check.examine_batches, required=MESSAGE_COLUMNS), schema)


def landed_file_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Find landed files that would stop or spoil the extraction and cleaning jobs."""
    return check_files(landed_files(spark, base_dir))


def monthly_labels(messages: DataFrame) -> DataFrame:
    """One row per year, month and label: its messages, incomplete ones, those with links, and sender domains.

    Labels that differ in case or outer white space are one, missing ones are
    ''. Messages without a valid date stand under a null year and month.
    """
    features = extract_features(messages)
    marked = features.select(
        "year", "month", F.lower(strip_ws(F.coalesce("label", F.lit("")))).alias("label"),
        any_blank_expr(FEATURE_COLUMNS).alias("blank"), (F.col("url_count") > 0).alias("linked"), "sender_domain",
    )
    return fence(marked).groupBy("year", "month", "label").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if("blank").alias("incomplete"),
        F.count_if("linked").alias("with_links"),
        F.count_distinct(F.when(F.col("sender_domain") != "", F.col("sender_domain"))).alias("sender_domains"),
    )


def labels_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """How the labelled messages are made up, month by month."""
    return monthly_labels(mail_messages(spark, base_dir))
