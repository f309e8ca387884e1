"""Jobs over the stored raw messages (``mail_messages``).

Every job here is one narrow scan-and-project stage over the whole table:
extraction never shuffles, so it scales with the number of scan tasks. The
only aggregates are global counts, which Spark computes as per-task partials
merged in one small final step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from mailsift.operators import extract as ex
from mailsift.operators.quality import (
    blank_profile,
    incomplete_rows as incomplete_rows_op,
    missing_profile,
    preview,
    run_summary as run_summary_op,
)
from mailsift.plans.rules import DEFAULT_RULES, CleaningRules, CleanResult, clean_table, load_tokens_to_null
from mailsift.session import job_dir, run_dir
from mailsift.sources import sinks
from mailsift.sources.tables import mail_messages

KEY = "row_id"

FEATURE_SCHEMA = T.StructType(
    [
        T.StructField("day", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("urls", T.StringType()),
        T.StructField("url_count", T.IntegerType()),
        T.StructField("sender_domain", T.StringType()),
        T.StructField("sender", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("body", T.StringType()),
        T.StructField("label", T.StringType()),
    ]
)
MESSAGE_FEATURE_SCHEMA = T.StructType([T.StructField(KEY, T.LongType())] + FEATURE_SCHEMA.fields)


def features(messages: DataFrame) -> DataFrame:
    """row_id and the ten feature columns of each stored message."""
    return ex.extract_features(messages, keep=(KEY,))


def extract_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The feature record of every stored message, keyed by row_id.

    Re-delivered copies each keep their own row; nothing is de-duplicated.
    """
    return features(mail_messages(spark, base_dir))


def _contents(spark: SparkSession, base_dir: str) -> DataFrame:
    return mail_messages(spark, base_dir).select(KEY, "Email_Subject", "Email_Content", "Label")


def split_headers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sender, raw date text and body of each message's leading header block."""
    df = mail_messages(spark, base_dir).select(KEY, "Email_Content")
    return ex.split_headers(df).select(KEY, "sender", "date_str", "body")


def parse_date_parts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Header date text and its day, month and year (month-first, then day-first)."""
    heads = split_headers(spark, base_dir).select(KEY, "date_str")
    return ex.parse_date_parts(heads)


def extract_urls(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every http(s) link of each whole message, in order, duplicates kept."""
    df = mail_messages(spark, base_dir).select(KEY, "Email_Content")
    return ex.extract_urls(df).select(KEY, "urls")


def summarize_urls(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each message's links as one pipe-joined string, with their count."""
    return ex.summarize_urls(extract_urls(spark, base_dir))


def extract_sender_domain(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each message's sender text and its mail domain."""
    heads = split_headers(spark, base_dir).select(KEY, "sender")
    return ex.extract_sender_domain(heads)


def extract_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten-column feature record, keyed by row_id."""
    return features(_contents(spark, base_dir))


def incomplete_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Feature rows with any blank field."""
    return incomplete_rows_op(extract_messages(spark, base_dir))


def run_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Total and incomplete feature rows, counted in one pass."""
    return run_summary_op(extract_messages(spark, base_dir))


def messages_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored messages whose features have a blank field, for manual review."""
    return incomplete_rows_op(extract_messages(spark, base_dir))


def messages_run_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """All extracted messages and the incomplete ones."""
    return run_summary_op(extract_messages(spark, base_dir))


def features_preview(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five extracted messages with the smallest row_id."""
    return features(preview(_contents(spark, base_dir), 5, KEY))


def feature_blank_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Blank values per feature column over all stored messages."""
    return blank_profile(extract_messages(spark, base_dir))


def feature_missing_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Null cells per feature column; only the date parts can be null."""
    return missing_profile(extract_messages(spark, base_dir), exclude=(KEY, "Email_Content"))


def write_csv(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the features as a CSV folder and return the folder read back."""
    out = run_dir(spark, "features-csv")
    sinks.write_csv(extract_messages(spark, base_dir), out)
    return sinks.read_csv(spark, out, MESSAGE_FEATURE_SCHEMA)


def write_with_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write all features, an audit copy of incomplete rows and the counts of both; return the audit read back."""
    out = run_dir(spark, "features-audit")
    counts = sinks.write_with_audit(extract_messages(spark, base_dir), f"{out}/features", f"{out}/audit")
    sinks.write_counts(spark, counts, f"{out}/counts")
    return sinks.read_csv(spark, f"{out}/audit", MESSAGE_FEATURE_SCHEMA)


def extract_then_clean_table(
    messages: DataFrame, rules: CleaningRules = DEFAULT_RULES, keys: tuple[str, ...] = (KEY,)
) -> CleanResult:
    """Extraction then cleaning in one plan, with no intermediate file.

    Load tokens are nulled in the feature table's text columns, as a CSV
    loader would; the default rules name no feature column, so nothing else
    changes unless ``rules`` aim at the feature names.
    """
    extracted = ex.extract_features(messages, keep=keys)
    loaded = load_tokens_to_null(extracted, rules.load_tokens)
    return clean_table(loaded, rules, keys=keys)


def extract_then_clean(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored messages extracted and cleaned with the default rules; saved with the missing-value report and read back."""
    return sinks.save_result(extract_then_clean_table(mail_messages(spark, base_dir)), job_dir(spark, "extract-clean", base_dir))


# Rules a caller aims at the feature record: title and body are scrubbed as
# free text for a text classifier; nothing is imputed or dropped.
FEATURE_RULES = CleaningRules(
    timestamp_columns=(),
    category_columns=(),
    drop=(),
    text_columns=("title", "body"),
    profile_exclude=(),
)


def clean_features_with_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    """The feature table cleaned by :data:`FEATURE_RULES` instead of the metadata defaults."""
    return extract_then_clean_table(mail_messages(spark, base_dir), FEATURE_RULES).cleaned
