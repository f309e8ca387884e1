"""Jobs over CSV files dropped into the landing folder (``landed_files``).

Each landed row is one whole CSV file. Files are parsed in parallel, one
file per record batch, then handed to the same extraction and cleaning
plans as the stored tables. Results are written below the session's shared
folder and returned as the written tables read back.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mailsift.functions.tokens import LOAD_TOKENS
from mailsift.operators.extract import FEATURE_COLUMNS, MESSAGE_COLUMNS, extract_features
from mailsift.operators.infer import infer_and_cast
from mailsift.operators.quality import any_blank_expr
from mailsift.plans.rules import DEFAULT_RULES
from mailsift.plans.metadata import TYPED_COLUMNS, clean_metadata_table
from mailsift.session import run_dir
from mailsift.sources import sinks
from mailsift.sources.csv_files import choose_fields, load_landed_table, parse_csv_files, read_csv_text, read_fields
from mailsift.sources.tables import landed_files

KEYS = ("file_id", "record_no")


def message_files(files: DataFrame) -> DataFrame:
    """Landed files of kind 'messages'."""
    return files.where(F.col("kind") == "messages")


def metadata_files(files: DataFrame) -> DataFrame:
    """Landed files of kind 'metadata'."""
    return files.where(F.col("kind") == "metadata")


def landed_messages(files: DataFrame) -> DataFrame:
    """Raw message records of the landed message files, picked by header name."""
    return parse_csv_files(message_files(files), MESSAGE_COLUMNS)


def landed_features(files: DataFrame) -> DataFrame:
    """file_id, record_no and the ten feature columns of every landed message record."""
    return extract_features(landed_messages(files), keep=KEYS)


@dataclass
class ExtractRun:
    """Where an extraction run wrote its tables, and what it counted."""

    features_path: str
    audit_path: str
    total_rows: int
    incomplete_rows: int


def run_extract_job(files: DataFrame, out_dir: str) -> ExtractRun:
    """Landed message files to a features table, an audit table and their counts (Parquet).

    A file is parsed by one task. Its records are stored first, so that
    extraction is dealt out by records and not by files.
    """
    return _extract_records(landed_messages(files), KEYS, out_dir)


def run_extract_file(spark: SparkSession, path: str, out_dir: str, key: str = "row_id") -> ExtractRun:
    """One raw-message CSV file of any size to a features table, an audit table and their counts.

    ``key`` names the file's column of whole numbers that identify its records.
    """
    records = read_csv_text(spark, path, (key, *MESSAGE_COLUMNS))
    return _extract_records(records.withColumn(key, F.col(key).cast("long")), (key,), out_dir)


def _extract_records(records: DataFrame, keys: tuple[str, ...], out_dir: str) -> ExtractRun:
    spark, features_path, audit_path = records.sparkSession, f"{out_dir}/features", f"{out_dir}/audit"
    records.write.mode("overwrite").parquet(f"{out_dir}/records")
    stored = spark.read.parquet(f"{out_dir}/records")
    counts = sinks.write_with_audit(extract_features(stored, keep=keys), features_path, audit_path, fmt="parquet")
    sinks.write_counts(spark, counts, f"{out_dir}/counts")
    return ExtractRun(features_path, audit_path, counts["total_rows"], counts["incomplete_rows"])


def _extract_run(spark: SparkSession, base_dir: str) -> ExtractRun:
    return run_extract_job(landed_files(spark, base_dir), run_dir(spark, "landed-extract"))


def read_messages_csv(spark: SparkSession, base_dir: str) -> DataFrame:
    """Subject, content and label of every record of the landed message files."""
    return landed_messages(landed_files(spark, base_dir))


def extract_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run the landed extraction and return its features table."""
    run = _extract_run(spark, base_dir)
    return spark.read.parquet(run.features_path)


def landed_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run the landed extraction and return its audit table."""
    run = _extract_run(spark, base_dir)
    return spark.read.parquet(run.audit_path)


def landed_run_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run the landed extraction and return the counts it reported."""
    run = _extract_run(spark, base_dir)
    return spark.createDataFrame(
        [(run.total_rows, run.incomplete_rows)], "total_rows bigint, incomplete_rows bigint"
    )


def file_counts(files: DataFrame) -> DataFrame:
    """Per landed message file: records extracted and how many are incomplete.

    Every message file is listed, one that yields no record with zeros, so
    a file the parser cannot read, or one whose records all lack a field,
    stands out. The counts are a grouped count by file_id with map-side
    partial counts; the file list joins them on its unique key, so both
    join sides hold one row per file and never one row per record.
    """
    counts = landed_features(files).groupBy("file_id").agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(any_blank_expr(FEATURE_COLUMNS)).alias("incomplete_rows"),
    )
    listed = message_files(files).select("file_id", "path", "landed_at")
    return listed.join(counts, "file_id", "left").select(
        "file_id",
        "path",
        "landed_at",
        F.coalesce("total_rows", F.lit(0)).alias("total_rows"),
        F.coalesce("incomplete_rows", F.lit(0)).alias("incomplete_rows"),
    )


def extract_job_counts_by_file(spark: SparkSession, base_dir: str) -> DataFrame:
    """Total and incomplete records extracted from each landed message file."""
    return file_counts(landed_files(spark, base_dir))


#: The columns of exported campaign metadata.
METADATA_COLUMNS = (
    "Sending_Date", "Sending_Time", "Day", "To", "Logo", "Sender_Name", "Closing_Remarks", "CoinedWord",
    "Sender_Email", "Sender_Title", "Url_Title", "Email_Content", "Recipients", "Open_Rate_", "Is_Bulk", "Campaign",
)


def metadata_table(records: DataFrame) -> DataFrame:
    """Stored metadata records with the columns of campaign metadata, and all other cells in ``other_columns``.

    ``other_columns`` lists name and value of the cells that aren't missing, by name.
    """
    table = choose_fields(records, METADATA_COLUMNS, keep=(*KEYS, "fields"))
    cells = F.filter(F.map_entries("fields"), lambda c: ~c["key"].isin(*METADATA_COLUMNS) & c["value"].isNotNull() & ~c["value"].isin(*LOAD_TOKENS))
    others = F.array_sort(F.transform(cells, lambda c: F.struct(c["key"].alias("column_name"), c["value"].alias("value"))))
    return infer_and_cast(table.withColumn("other_columns", others).drop("fields"), TYPED_COLUMNS)


def read_table_csv(spark: SparkSession, base_dir: str) -> DataFrame:
    """All landed metadata files as one table by column name, whatever columns each has."""
    path = run_dir(spark, "landed-records")
    read_fields(metadata_files(landed_files(spark, base_dir))).write.parquet(path)
    return metadata_table(spark.read.parquet(path))


@dataclass
class CleanRun:
    """Where a cleaning run wrote its tables."""

    loaded_path: str
    cleaned_path: str
    comparison_path: str
    cleaned_schema: T.StructType | None = None


def run_clean_job(files: DataFrame, out_dir: str) -> CleanRun:
    """Landed metadata files to a cleaned CSV table and a missing-value comparison.

    The files are read once, into a table of records below ``out_dir``; type
    inference, the mode job, the cleaned table and both profiles then read that
    table instead of parsing the CSV again.
    """
    run = CleanRun(f"{out_dir}/loaded", f"{out_dir}/cleaned", f"{out_dir}/comparison")
    loaded = load_landed_table(metadata_files(files), run.loaded_path)
    result = clean_metadata_table(loaded, keys=KEYS)
    sinks.write_csv(result.cleaned, run.cleaned_path)
    result.comparison.write.mode("overwrite").parquet(run.comparison_path)
    run.cleaned_schema = result.cleaned.schema
    return run


def clean_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run the landed cleaning and return the cleaned table read back."""
    run = run_clean_job(landed_files(spark, base_dir), run_dir(spark, "landed-clean"))
    scrubbed = [n for n in DEFAULT_RULES.text_columns if n in run.cleaned_schema.names]
    return sinks.read_csv(spark, run.cleaned_path, run.cleaned_schema, blank_columns=scrubbed)


def landed_missing_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run the landed cleaning and return its before/after missing-value comparison."""
    run = run_clean_job(landed_files(spark, base_dir), run_dir(spark, "landed-clean"))
    return spark.read.parquet(run.comparison_path).orderBy("column_name")
