"""Streams: same rows as the batch jobs, and restarts neither lose nor repeat rows."""

from __future__ import annotations

import os

from pyspark.sql import functions as F
from pyspark.sql import types as T

from mailsift.plans import landed, messages, streams
from mailsift.operators.quality import incomplete_rows
from mailsift.plans.messages import FEATURE_SCHEMA, MESSAGE_FEATURE_SCHEMA
from mailsift.sources.tables import mail_messages
from mailsift.streaming import extract_stream as es

from datasets import dataset


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_message_stream_equals_batch(spark):
    folder = dataset("sf0.01")
    assert _same(streams.messages_stream_extract(spark, folder), messages.extract_messages(spark, folder))


def test_landed_stream_equals_batch(spark):
    folder = dataset("sf0.01")
    assert _same(streams.landed_stream_extract(spark, folder), landed.extract_job(spark, folder))


def test_landed_clean_stream_equals_batch(spark):
    folder = dataset("sf0.01")
    assert _same(streams.landed_stream_clean(spark, folder), landed.clean_job(spark, folder))


def test_restart_resumes_without_loss_or_repeats(spark, scratch):
    source = f"{scratch}/arrivals"
    rows = mail_messages(spark, dataset("sf0.001"))
    first, second = rows.where("row_id % 2 = 0"), rows.where("row_id % 2 = 1")
    first.write.mode("append").parquet(source)
    out = es.stream_outputs(f"{scratch}/out")
    es.run_stream(es.message_features_stream(spark, source, max_files_per_trigger=1), out)
    second.write.mode("append").parquet(source)
    es.run_stream(es.message_features_stream(spark, source, max_files_per_trigger=1), out)
    es.run_stream(es.message_features_stream(spark, source, max_files_per_trigger=1), out)
    got = es.read_output(spark, out.features_path, MESSAGE_FEATURE_SCHEMA)
    assert got.count() == rows.count()
    assert got.select("row_id").distinct().count() == rows.count()
    assert _same(got, messages.features(rows))
    audit = es.read_output(spark, out.audit_path, MESSAGE_FEATURE_SCHEMA)
    assert audit.exceptAll(got).count() == 0


def test_raw_stream_extracted_per_batch_resumes_and_audits_exactly(spark, scratch):
    source = f"{scratch}/arrivals"
    rows = mail_messages(spark, dataset("sf0.001"))
    first, second = rows.where("row_id % 2 = 0"), rows.where("row_id % 2 = 1")
    first.write.mode("append").parquet(source)
    out = es.stream_outputs(f"{scratch}/out")
    es.run_stream(es.message_stream(spark, source), out, per_batch=es.batch_features)
    second.write.mode("append").parquet(source)
    es.run_stream(es.message_stream(spark, source), out, per_batch=es.batch_features)
    got = es.read_output(spark, out.features_path, MESSAGE_FEATURE_SCHEMA)
    expected = messages.features(rows)
    assert got.count() == rows.count()
    assert _same(got, expected)
    audit = es.read_output(spark, out.audit_path, MESSAGE_FEATURE_SCHEMA)
    assert _same(audit, incomplete_rows(expected))


def test_landing_folder_stream_picks_up_new_files_once(spark, scratch):
    landing = f"{scratch}/landing"
    os.makedirs(f"{landing}/2024/01")

    def drop(name: str, n: int) -> None:
        # Made-up messages for the test.
        with open(f"{landing}/2024/01/{name}", "w", encoding="utf-8", newline="") as f:
            f.write("Email_Subject,Email_Content,Label\n")
            for i in range(n):
                f.write(f's{i},"From: a{i}@x.example\nDate: 1/2/2024\n\nsee http://x.example/{i}",l\n')

    out = es.stream_outputs(f"{scratch}/out")
    drop("a.csv", 3)
    es.run_stream(es.landing_folder_stream(spark, landing, max_files_per_trigger=1), out)
    drop("b.csv", 4)
    es.run_stream(es.landing_folder_stream(spark, landing, max_files_per_trigger=1), out)
    schema = T.StructType(
        [T.StructField("path", T.StringType()), T.StructField("record_no", T.IntegerType())] + FEATURE_SCHEMA.fields
    )
    got = es.read_output(spark, out.features_path, schema)
    assert got.count() == 7
    assert got.select("path", "record_no").distinct().count() == 7
    assert es.read_output(spark, out.audit_path, schema).count() == 0


def test_metadata_stream_restart_equals_batch_over_all_files(spark, scratch):
    from mailsift.streaming import clean_stream as cs

    files = spark.read.parquet(f"{dataset('sf0.01')}/landed_files.parquet")
    source = f"{scratch}/landed"
    ordered = files.orderBy("landed_at").collect()
    half = len(ordered) // 2
    spark.createDataFrame(ordered[:half], files.schema).write.mode("append").parquet(source)
    out = f"{scratch}/out"
    cs.run_loaded_stream(cs.loaded_metadata_stream(spark, source, max_files_per_trigger=1), out)
    spark.createDataFrame(ordered[half:], files.schema).write.mode("append").parquet(source)
    cs.run_loaded_stream(cs.loaded_metadata_stream(spark, source, max_files_per_trigger=1), out)
    streamed = cs.cleaned_from_loaded(spark, out).cleaned
    assert _same(streamed, landed.clean_job(spark, dataset("sf0.01")))


def test_metadata_stream_matches_batch_on_numeric_categories(spark, scratch):
    from datetime import datetime

    from mailsift.streaming import clean_stream as cs

    # Made-up metadata files for the test: Day and Sending_Time hold numbers
    # written with and without leading zeros, which stay different values.
    first = b"Sending_Date,Sending_Time,Day\r\n2024-01-02,0900,007\r\n2024-01-02,0900,007\r\n,,\r\n"
    second = b"Sending_Date,Sending_Time,Day\r\n2024-01-03,900,7\r\n2024-01-03,1000,3\r\n2024-01-03,1000,3\r\n,,\r\n"
    rows = [
        (1, "in/a.csv", "metadata", first, datetime(2024, 1, 1)),
        (2, "in/b.csv", "metadata", second, datetime(2024, 1, 2)),
    ]
    schema = "file_id long, path string, kind string, content binary, landed_at timestamp"
    folder = f"{scratch}/data"
    spark.createDataFrame(rows, schema).write.parquet(f"{folder}/landed_files.parquet")
    source = f"{folder}/landed_files.parquet"
    out = f"{scratch}/out"
    cs.run_loaded_stream(cs.loaded_metadata_stream(spark, source, max_files_per_trigger=1), out)
    streamed = cs.cleaned_from_loaded(spark, out).cleaned
    batch = landed.clean_job(spark, folder)
    assert streamed.where("Day IS NULL OR Sending_Time IS NULL").count() == 0
    assert _same(streamed, batch)


def test_day_counts_survive_a_restart_and_late_files(spark, scratch):
    files = spark.read.parquet(f"{dataset('sf0.01')}/landed_files.parquet")
    late, rest = files.where("file_id % 3 = 0"), files.where("file_id % 3 <> 0")
    out = f"{scratch}/out"
    for part in (rest, late, late.limit(0)):
        part.write.mode("append").parquet(f"{scratch}/landed")
        counts = es.run_day_counts(es.landed_stream(spark, f"{scratch}/landed"), out)
    got = es.read_counts(spark, counts, by=("landed_on",))
    each = landed.file_counts(files).groupBy(F.to_date("landed_at").alias("landed_on"))
    assert _same(got, each.agg(F.count("file_id").alias("files"), F.sum("total_rows").alias("total_rows"), F.sum("incomplete_rows").alias("incomplete_rows")))


def test_extraction_stream_keeps_the_counts_of_the_batch_job(spark, scratch):
    folder = dataset("sf0.01")
    out = es.stream_outputs(scratch)
    source = f"{folder}/landed_files.parquet"
    for _ in range(2):  # the second run finds nothing new
        es.run_stream(es.landed_stream(spark, source), out, per_batch=es.batch_landed_features)
    assert tuple(es.read_counts(spark, out.counts_path).first()) == tuple(landed.landed_run_summary(spark, folder).first())


def test_a_running_metadata_stream_takes_up_new_columns(spark, scratch):
    from datetime import datetime

    from mailsift.streaming import clean_stream as cs

    # Made-up metadata files: the second brings a column that the first lacks.
    schema = "file_id long, path string, kind string, content binary, landed_at timestamp"
    for i, data in enumerate([b"Day\nMonday\n", b"Campaign,Day\n0042,NA\n"]):
        spark.createDataFrame([(i, "in", "metadata", data, datetime(2024, 1, 1))], schema).write.mode("append").parquet(f"{scratch}/landed")
        cs.run_loaded_stream(cs.loaded_metadata_stream(spark, f"{scratch}/landed"), f"{scratch}/out")
    cleaned = cs.cleaned_from_loaded(spark, f"{scratch}/out").cleaned
    assert sorted((r.file_id, r.Day, r.Campaign) for r in cleaned.collect()) == [(0, "Monday", None), (1, "Monday", "0042")]
