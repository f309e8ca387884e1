"""Restartable streams that extract features as messages or files arrive.

Both streams keep their progress in a checkpoint folder and write with
exactly-once semantics, so a stop and restart at any point neither loses
nor repeats a row. There is no watermark and no time window: a message or
file that arrives late is processed like any other, since each row's
features depend on that row alone.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mailsift.operators.extract import MESSAGE_COLUMNS, extract_features
from mailsift.sources.csv_files import parse_csv_files
from mailsift.plans.landed import file_counts, landed_features
from mailsift.plans.messages import features
from mailsift.sources.sinks import write_counts, write_with_audit
from mailsift.sources.tables import spread


@dataclass
class StreamOutput:
    """Folders a stream writes: features, audit rows, counts of both, and its progress."""

    features_path: str
    audit_path: str
    counts_path: str
    checkpoint_path: str


def stream_outputs(out_dir: str) -> StreamOutput:
    """The standard layout of a stream's folders below ``out_dir``."""
    return StreamOutput(f"{out_dir}/features", f"{out_dir}/audit", f"{out_dir}/counts", f"{out_dir}/_progress")


BatchTransform = Callable[[DataFrame], DataFrame]


def _batch_writer(out: StreamOutput, with_audit: bool, per_batch: BatchTransform | None):
    """A foreachBatch sink that is idempotent per batch id.

    Each micro-batch overwrites its own ``batch_id=N`` folder, so a batch
    replayed after a failure replaces its earlier partial output instead of
    adding to it. The audit copy is read back from the batch's written
    folder, so a batch is computed once and never held in memory, however
    large the backlog it covers.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = per_batch(batch) if per_batch is not None else batch
        features_dir = f"{out.features_path}/batch_id={batch_id}"
        if with_audit:
            counts = write_with_audit(rows, features_dir, f"{out.audit_path}/batch_id={batch_id}", fmt="parquet")
            write_counts(batch.sparkSession, counts, f"{out.counts_path}/batch_id={batch_id}")
        else:
            rows.write.mode("overwrite").parquet(features_dir)

    return write


def run_stream(
    stream_features: DataFrame,
    out: StreamOutput,
    with_audit: bool = True,
    available_now: bool = True,
    per_batch: BatchTransform | None = None,
):
    """Start writing a feature stream; with ``available_now``, process what is there and stop.

    ``per_batch``, when given, turns each micro-batch into the rows written
    (as :func:`batch_features` does for a stream of raw messages).
    """
    writer = (
        stream_features.writeStream.foreachBatch(_batch_writer(out, with_audit, per_batch))
        .option("checkpointLocation", out.checkpoint_path)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def read_output(spark: SparkSession, path: str, schema) -> DataFrame:
    """Everything a stream has written to ``path`` (all batches), without the batch id."""
    return spark.read.schema(schema).parquet(path).select(*schema.names)


def read_counts(spark: SparkSession, path: str, by: Sequence[str] = ()) -> DataFrame:
    """The counts that a stream has written for its batches, summed up."""
    counts = spark.read.parquet(path).drop("batch_id")
    return counts.groupBy(*by).agg(*(F.sum(c).alias(c) for c in counts.columns if c not in by))


def run_day_counts(stream: DataFrame, out_dir: str) -> str:
    """Count landed message files and their records by landing day as files arrive; return the folder of the counts.

    Each micro-batch keeps its own counts under its batch id, and a batch that
    is run again replaces them, so a restart neither loses a file nor counts it
    twice. No day is ever closed: late files add to it in a later batch.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        days = file_counts(spread(batch)).groupBy(F.to_date("landed_at").alias("landed_on"))
        counts = days.agg(F.count(F.lit(1)).alias("files"), F.sum("total_rows").alias("total_rows"), F.sum("incomplete_rows").alias("incomplete_rows"))
        counts.write.mode("overwrite").parquet(f"{out_dir}/counts/batch_id={batch_id}")

    stream.writeStream.foreachBatch(write).option("checkpointLocation", f"{out_dir}/_progress").trigger(availableNow=True).start().awaitTermination()
    return f"{out_dir}/counts"


def stream_path(source: str) -> str:
    """``source`` in a form the file stream source accepts.

    The file source lists a folder, or the files matching a glob; a path to
    a single file is turned into a glob that matches just that file.
    """
    if any(ch in source for ch in "*?[{") or source.endswith("/"):
        return source
    return source[:-1] + "[" + source[-1] + "]"


def file_stream_reader(spark: SparkSession, source: str, schema):
    """A Parquet stream reader with a fixed schema (a stream cannot infer one)."""
    return spark.readStream.schema(schema)


def message_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stored raw messages read as a stream of Parquet files, in arrival order."""
    schema = spark.read.parquet(source).schema
    reader = file_stream_reader(spark, source, schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(stream_path(source))


def batch_features(batch: DataFrame) -> DataFrame:
    """Features of one micro-batch of raw messages, keyed by row_id.

    The batch is spread over the cores first when it has fewer partitions
    (a backlog of one stored file is one partition); a batch of many files
    is extracted where it was read.
    """
    return features(spread(batch))


def message_features_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Features (keyed by row_id) of stored messages as they arrive."""
    return features(message_stream(spark, source, max_files_per_trigger))


def landed_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed file rows (one CSV file each) read as a stream."""
    schema = spark.read.parquet(source).schema
    reader = file_stream_reader(spark, source, schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(stream_path(source))


def batch_landed_features(batch: DataFrame) -> DataFrame:
    """Features of one micro-batch of landed message files, keyed by file_id and record_no.

    The batch's files are spread over the cores first when it has fewer
    partitions, so they are parsed in parallel.
    """
    return landed_features(spread(batch))


def landed_features_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Features (keyed by file_id, record_no) of landed message files as they arrive."""
    return landed_features(landed_stream(spark, source, max_files_per_trigger))


def landing_folder_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Features of raw-message CSV files as they are dropped into ``folder``.

    Files are picked up by Spark's ``binaryFile`` source (subfolders
    included); each row is keyed by the file's path and record number.
    """
    schema = T.StructType(
        [
            T.StructField("path", T.StringType(), False),
            T.StructField("modificationTime", T.TimestampType(), False),
            T.StructField("length", T.LongType(), False),
            T.StructField("content", T.BinaryType(), True),
        ]
    )
    reader = spark.readStream.format("binaryFile").schema(schema).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    files = reader.load(folder).select("path", "content")
    records = parse_csv_files(files, MESSAGE_COLUMNS, key="path")
    return extract_features(records, keep=("path", "record_no"))
