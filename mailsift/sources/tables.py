"""Stored tables: each is a Parquet dataset named ``<table>.parquet`` in a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

MAIL_MESSAGES = "mail_messages"
MAIL_METADATA = "mail_metadata"
LANDED_FILES = "landed_files"


def table_path(base_dir: str, name: str) -> str:
    """Location of table ``name`` in the dataset folder ``base_dir``."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Scan a stored table; Spark prunes columns and pushes filters into the scan."""
    return spark.read.parquet(table_path(base_dir, name))


def spread(df: DataFrame) -> DataFrame:
    """Deal a scan to as many partitions as the session setting ``spark.mailsift.scanPartitions`` names.

    A small table stored as one file with one row group is scanned by a
    single task, which leaves the CPU-heavy parsing on one core; set it for
    such tables. Unset, as it should be for large ones, scans stay as they are.
    """
    partitions = df.sparkSession.conf.get("spark.mailsift.scanPartitions", None)
    return df.repartition(int(partitions)) if partitions else df


def mail_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Received raw messages: row_id, message_id, subject, content, label, received_at."""
    return spread(read_table(spark, base_dir, MAIL_MESSAGES))


def mail_metadata(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exported campaign metadata, one text column per export field plus record_id."""
    return spread(read_table(spark, base_dir, MAIL_METADATA))


def landed_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """CSV files dropped into the landing folder: file_id, path, kind, content, landed_at."""
    return spread(read_table(spark, base_dir, LANDED_FILES))
