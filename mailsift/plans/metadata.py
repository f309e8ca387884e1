"""Jobs over the stored campaign metadata (``mail_metadata``).

Cleaning is two passes over the table: one aggregation finds every mode at
once (partial counts per task, so a value on a third of the rows is no hot
spot), and one projection applies them. Type inference adds one global
aggregate. The missing-value profiles are global aggregates too.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailsift.functions.tokens import CATEGORY_TOKENS, LOAD_TOKENS, TEXT_TOKENS
from mailsift.operators import clean as cl
from mailsift.operators import impute as im
from mailsift.operators.infer import infer_and_cast, infer_types as infer_types_op
from mailsift.operators.quality import missing_profile as missing_profile_op, preview as preview_op
from mailsift.plans.rules import DEFAULT_RULES, CleanResult, clean_table, imputation_modes, load_tokens_to_null
from mailsift.session import job_dir, run_dir
from mailsift.sources import sinks
from mailsift.sources.csv_files import read_table_csv
from mailsift.sources.tables import mail_metadata

KEY = "record_id"

#: Columns that hold numbers or flags; all others stay text, so that codes such as 0042 keep their zeros.
TYPED_COLUMNS = ("Recipients", "Open_Rate_", "Is_Bulk")


def loaded(df: DataFrame) -> DataFrame:
    """Names normalised and load tokens null in every text column."""
    return load_tokens_to_null(cl.normalize_column_names(df), LOAD_TOKENS)


def loaded_metadata(spark: SparkSession, base_dir: str) -> DataFrame:
    """The stored metadata as a loader hands it over."""
    return loaded(mail_metadata(spark, base_dir))


def clean_loaded_table(df: DataFrame, keys=(KEY,)) -> CleanResult:
    """Load and clean a metadata table with the default rules, keeping its types."""
    return clean_table(loaded(df), DEFAULT_RULES, keys=keys, normalize=False)


def clean_metadata_table(df: DataFrame, keys=(KEY,)) -> CleanResult:
    """Load a metadata table, type its number and flag columns and clean it with the default rules."""
    table = loaded(df)
    typed = infer_and_cast(table, [c for c in TYPED_COLUMNS if c in table.columns])
    return clean_table(typed, DEFAULT_RULES, keys=keys, normalize=False)


def normalize_column_names(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each column's position, raw name and normalised name.

    Fails with a clear error when two names normalise to one.
    """
    raw = mail_metadata(spark, base_dir).columns
    names = cl.normalized_names(raw)
    rows = [(i + 1, r, n) for i, (r, n) in enumerate(zip(raw, names))]
    return spark.createDataFrame(rows, "position int, raw_name string, column_name string")


def infer_types(spark: SparkSession, base_dir: str) -> DataFrame:
    """The type a CSV loader gives each metadata column."""
    df = loaded_metadata(spark, base_dir)
    types = infer_types_op(df)
    rows = [(i + 1, n, types[n]) for i, n in enumerate(df.columns)]
    return spark.createDataFrame(rows, "position int, column_name string, inferred_type string")


def drop_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """The metadata without To, Logo and Sender_Name (exact names only)."""
    return cl.drop_columns(cl.normalize_column_names(mail_metadata(spark, base_dir)), DEFAULT_RULES.drop)


def coerce_timestamp(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each sending date cell and its parsed timestamp, null when no format fits."""
    df = mail_metadata(spark, base_dir)
    return df.select(
        KEY,
        F.col("Sending_Date").alias("raw"),
        cl.timestamp_expr(F.col("Sending_Date")).alias("sending_ts"),
    )


def nullify_load_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every metadata cell equal to a load token made null."""
    return loaded_metadata(spark, base_dir)


def nullify_category_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sending time and day with category tokens made null."""
    df = loaded_metadata(spark, base_dir).select(KEY, "Sending_Time", "Day")
    return cl.nullify_tokens(df, ("Sending_Time", "Day"), CATEGORY_TOKENS)


_TEXT = ("Closing_Remarks", "Sender_Email", "Sender_Title", "Url_Title")


def nullify_text_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """The four free-text columns folded, with text tokens made null."""
    df = loaded_metadata(spark, base_dir).select(KEY, *_TEXT)
    return cl.nullify_tokens(df, _TEXT, TEXT_TOKENS, fold=True)


def fill_constant(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw closing remarks and sender e-mail with nulls filled by the placeholder."""
    df = mail_metadata(spark, base_dir).select(KEY, "Closing_Remarks", "Sender_Email")
    return cl.fill_constant(df, ("Closing_Remarks", "Sender_Email"))


def clean_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """The four free-text columns scrubbed."""
    df = loaded_metadata(spark, base_dir).select(KEY, *_TEXT)
    return cl.clean_text(df, _TEXT)


def impute_timestamp_mode(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sending dates parsed, with failures and gaps filled by the most frequent one."""
    df = mail_metadata(spark, base_dir).select(KEY, "Sending_Date")
    return im.impute_timestamp_mode(df, "Sending_Date")


def impute_category_mode(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sending time and day with gaps filled by each column's most frequent value."""
    df = loaded_metadata(spark, base_dir).select(KEY, "Sending_Time", "Day")
    return im.impute_category_mode(df, ("Sending_Time", "Day"))


def missing_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Null cells per metadata column after loading."""
    return missing_profile_op(loaded_metadata(spark, base_dir), exclude=(KEY, "Email_Content"))


def clean_metadata(spark: SparkSession, base_dir: str) -> DataFrame:
    """The stored metadata cleaned with the default rules."""
    return clean_metadata_table(mail_metadata(spark, base_dir)).cleaned


def save_clean_metadata(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean the stored metadata, save it with its missing-value comparison, and return the saved table."""
    result = clean_metadata_table(mail_metadata(spark, base_dir))
    return sinks.save_result(result, job_dir(spark, "metadata-clean", base_dir))


def metadata_missing_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Null counts per column before and after cleaning the stored metadata."""
    return clean_metadata_table(mail_metadata(spark, base_dir)).comparison


def preview(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five cleaned metadata rows with the smallest record_id; only they are cleaned."""
    result = clean_metadata_table(mail_metadata(spark, base_dir))
    return result.apply(preview_op(result.loaded, 5, KEY))


def metadata_modes(df: DataFrame) -> DataFrame:
    """One row: the fill values of sending date, sending time and day."""
    modes = imputation_modes(loaded(df))

    def value(name: str, dtype: str):
        m = modes.get(name)
        return F.lit(None).cast(dtype) if m is None else F.lit(m[0]).cast(dtype)

    spark = df.sparkSession
    return spark.range(1).select(
        value("Sending_Date", "timestamp_ntz").alias("sending_date_mode"),
        value("Sending_Time", "string").alias("sending_time_mode"),
        value("Day", "string").alias("day_mode"),
    )


def metadata_csv_roundtrip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cleaned metadata written as CSV, then loaded back with the default loader."""
    out = run_dir(spark, "metadata-csv")
    sinks.write_csv(clean_metadata(spark, base_dir), out)
    back = read_table_csv(spark, out)
    return infer_and_cast(back)
