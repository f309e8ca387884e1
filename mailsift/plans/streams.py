"""Stream jobs over the stored tables, run until caught up.

Each run uses a fresh folder below the session's shared folder for its
output and progress; calling :func:`~mailsift.streaming.extract_stream.run_stream`
again on the same folder resumes where it stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from mailsift.plans.messages import MESSAGE_FEATURE_SCHEMA
from mailsift.session import run_dir
from mailsift.sources.tables import LANDED_FILES, MAIL_MESSAGES, table_path
from mailsift.streaming import clean_stream as cs
from mailsift.streaming import extract_stream as es

LANDED_FEATURE_SCHEMA = T.StructType(
    [T.StructField("file_id", T.LongType()), T.StructField("record_no", T.IntegerType())]
    + MESSAGE_FEATURE_SCHEMA.fields[1:]
)


def messages_stream_extract(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored messages streamed through extraction; returns every row written."""
    out = es.stream_outputs(run_dir(spark, "messages-stream"))
    stream = es.message_stream(spark, table_path(base_dir, MAIL_MESSAGES))
    es.run_stream(stream, out, with_audit=False, per_batch=es.batch_features)
    return es.read_output(spark, out.features_path, MESSAGE_FEATURE_SCHEMA)


def landed_stream_extract(spark: SparkSession, base_dir: str) -> DataFrame:
    """Landed message files streamed through extraction; returns every row written."""
    out = es.stream_outputs(run_dir(spark, "landed-stream"))
    stream = es.landed_stream(spark, table_path(base_dir, LANDED_FILES))
    es.run_stream(stream, out, with_audit=True, per_batch=es.batch_landed_features)
    return es.read_output(spark, out.features_path, LANDED_FEATURE_SCHEMA)


def landed_stream_clean(spark: SparkSession, base_dir: str) -> DataFrame:
    """Landed metadata files streamed into a loaded table; returns it cleaned."""
    out = run_dir(spark, "landed-clean-stream")
    stream = cs.loaded_metadata_stream(spark, table_path(base_dir, LANDED_FILES))
    cs.run_loaded_stream(stream, out)
    return cs.cleaned_from_loaded(spark, out).cleaned


def landed_stream_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Landed message files, their records and the incomplete ones by landing day, counted as files arrive."""
    stream = es.landed_stream(spark, table_path(base_dir, LANDED_FILES))
    return es.read_counts(spark, es.run_day_counts(stream, run_dir(spark, "landed-counts")), by=("landed_on",))
