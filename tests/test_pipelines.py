"""File-to-file jobs over folders of CSV files the tests write."""

from __future__ import annotations

import os

from mailsift.plans import pipelines
from mailsift.plans.messages import FEATURE_SCHEMA
from mailsift.sources import sinks
from pyspark.sql import types as T


# Made-up messages for the test: two complete, one without a link, one short record.
MESSAGES_CSV = (
    "Email_Subject,Email_Content,Label\r\n"
    'Hello,"From: Ann <ann@mail.example>\r\nDate: 3/5/2024\r\n\r\nSee https://x.example/a, ok",Phishing\r\n'
    '"Quoted, subject","From: b@b.example\nDate: 13/4/2024\nNo link here",Legitimate\r\n'
    "\r\n"
    'Short,"Date: 1/2/2023\nhttp://y.example"\r\n'
)

METADATA_CSV = (
    " Sending Date,Sending Time,Day ,To,Closing Remarks,Coined.Word,Is Bulk?\n"
    "2024-01-02,9:00,Monday,a@x.example,BEST Regards!,WORD#,True\n"
    "bad,10:00,NA,,***,,False\n"
    ",10:00,Monday,b@x.example,,W2,\n"
)


def _write(folder: str, name: str, text: str, encoding: str = "utf-8") -> None:
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding=encoding, newline="") as f:
        f.write(text)


def test_extract_pipeline(spark, scratch):
    _write(f"{scratch}/in", "batch.csv", MESSAGES_CSV)
    counts = pipelines.extract_pipeline(spark, f"{scratch}/in", f"{scratch}/out", f"{scratch}/audit")
    assert counts == {"total_rows": 3, "incomplete_rows": 2}
    schema = T.StructType([T.StructField("path", T.StringType()), T.StructField("record_no", T.IntegerType())] + FEATURE_SCHEMA.fields)
    got = sorted(tuple(r)[2:] for r in sinks.read_csv(spark, f"{scratch}/out", schema).collect())
    assert got == sorted([
        (5, 3, 2024, "https://x.example/a,", 1, "mail.example", "ann <ann@mail.example>", "Hello", "See https://x.example/a, ok", "Phishing"),
        (13, 4, 2024, "", 0, "b.example", "b@b.example", "Quoted, subject", "No link here", "Legitimate"),
        (2, 1, 2023, "http://y.example", 1, "", "", "Short", "http://y.example", ""),
    ])
    assert sinks.read_csv(spark, f"{scratch}/audit", schema).count() == 2


def test_clean_pipeline(spark, scratch):
    _write(f"{scratch}/meta", "m.csv", METADATA_CSV)
    report = pipelines.clean_pipeline(spark, f"{scratch}/meta", f"{scratch}/clean", f"{scratch}/report")
    cleaned = spark.read.option("header", "true").csv(report.cleaned_path)
    assert cleaned.columns == ["Sending_Date", "Sending_Time", "Day", "Closing_Remarks", "CoinedWord", "Is_Bulk"]
    rows = sorted((tuple(r) for r in cleaned.collect()), key=repr)
    assert rows == sorted([
        ("2024-01-02 00:00:00", "9:00", "Monday", "Best regards!", "WORD#", "true"),
        ("2024-01-02 00:00:00", "10:00", "Monday", None, None, "false"),
        ("2024-01-02 00:00:00", "10:00", "Monday", "No data provided", "W2", None),
    ], key=repr)
    comparison = [tuple(r) for r in spark.read.option("header", "true").csv(report.comparison_path).collect()]
    assert sorted(comparison, key=repr) == sorted([
        ("Closing_Remarks", "1", "0"), ("CoinedWord", "1", "1"), ("Day", "1", "0"), ("Is_Bulk", "1", "1"),
        ("Sending_Date", "1", "0"), ("Sending_Time", "0", "0"), ("To", "1", None),
    ], key=repr)


def test_extract_then_clean_pipeline(spark, scratch):
    _write(f"{scratch}/in", "batch.csv", MESSAGES_CSV)
    report = pipelines.extract_then_clean_pipeline(spark, f"{scratch}/in", f"{scratch}/out", f"{scratch}/report")
    comparison = spark.read.option("header", "true").csv(report.comparison_path).collect()
    assert all(r["missing_before"] == r["missing_after"] for r in comparison)
