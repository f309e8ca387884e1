"""Landed-file jobs against a file-by-file brute-force reading of the same table."""

from __future__ import annotations

import csv
import io
from datetime import datetime

import pyarrow.parquet as pq
import pytest

from mailsift.operators.extract import extract_features
from mailsift.plans import landed
from datasets import dataset


def brute_force_records(folder: str):
    table = pq.read_table(f"{folder}/landed_files.parquet").to_pylist()
    out = []
    for row in table:
        if row["kind"] != "messages":
            continue
        text = row["content"].decode("utf-8-sig").replace("\r\n", "\n").replace("\r", "\n")
        reader = csv.DictReader(io.StringIO(text, newline=""))
        for n, rec in enumerate(reader, start=1):
            out.append((row["file_id"], n, rec.get("Email_Subject") or "", rec.get("Email_Content") or "",
                        rec.get("Label") or ""))
    return out


def extracted(spark, records) -> list[tuple]:
    """The feature records of messages that were read without the job under test."""
    df = spark.createDataFrame(records, "file_id long, record_no int, Email_Subject string, Email_Content string, Label string")
    return sorted((tuple(r) for r in extract_features(df, keep=("file_id", "record_no")).collect()), key=repr)


def test_read_messages_csv_matches_brute_force(spark):
    path = dataset("sf0.01")
    got = sorted(tuple(r) for r in landed.read_messages_csv(spark, path).collect())
    assert got == sorted(brute_force_records(path))


def test_counts_by_file_list_files_without_records(spark):
    # Made-up landed files for the test: one header-only file, one with a
    # complete record, and one metadata file that must not be listed.
    header = b"Email_Subject,Email_Content,Label\r\n"
    record = b'Hi,"From: a@b.example\nDate: 3/4/2024\nSee https://x.example now",spam\r\n'
    when = datetime(2024, 1, 1)
    files = spark.createDataFrame(
        [
            (1, "in/empty.csv", "messages", header, when),
            (2, "in/one.csv", "messages", header + record, when),
            (3, "in/meta.csv", "metadata", b"Day\r\nMonday\r\n", when),
        ],
        "file_id long, path string, kind string, content binary, landed_at timestamp",
    )
    got = sorted((r["file_id"], r["total_rows"], r["incomplete_rows"]) for r in landed.file_counts(files).collect())
    assert got == [(1, 0, 0), (2, 1, 0)]


def _landed(spark, *contents: bytes):
    """Made-up landed metadata files for the tests."""
    rows = [(i, f"in/{i}.csv", "metadata", c, datetime(2024, 1, 1)) for i, c in enumerate(contents)]
    return spark.createDataFrame(rows, "file_id long, path string, kind string, content binary, landed_at timestamp")


def test_metadata_codes_keep_their_zeros_and_leading_blank_lines_are_skipped(spark, scratch):
    files = _landed(spark, b"\r\nCampaign,Closing Remarks,Sending Time,Recipients\r\n0042,007,0900,12\r\n", b"Recipients,Campaign\r\n7,0043\r\n")
    landed.run_clean_job(files, scratch)
    rows = spark.read.option("header", "true").csv(f"{scratch}/cleaned").orderBy("file_id").collect()
    assert [(r.Campaign, r.Closing_Remarks, r.Sending_Time, r.Recipients) for r in rows] == [("0042", "007", "0900", "12"), ("0043", "No data provided", "0900", "7")]


def test_a_repeated_header_fails_clearly(spark, scratch):
    with pytest.raises(Exception, match="repeats column"):
        landed.run_clean_job(_landed(spark, b"Day,Day,Campaign\r\nMonday,Friday,C\r\n"), scratch)


def test_one_large_file(spark, scratch):
    """Made-up mail with quotes, commas and line breaks in its fields, columns in another order."""
    source = f"{scratch}/mail.csv"
    with open(source, "w", encoding="utf-8", newline="") as f:
        f.write('Label,row_id,Email_Content,Email_Subject\r\n')
        f.write('safe,7,"From: Ann <ann@shop.test>\r\nDate: 01/02/2024\r\nsee ""this"", http://good.test/a",\"one,\r\ntwo\"\r\n')
        f.write('\r\nsafe,8,,\r\n')
    run = landed.run_extract_file(spark, source, f"{scratch}/out")
    rows = {r.row_id: r for r in spark.read.parquet(run.features_path).collect()}
    assert (run.total_rows, run.incomplete_rows) == (2, 1)
    assert rows[7].title == "one,\ntwo" and rows[7].body == 'see "this", http://good.test/a' and rows[7].sender_domain == "shop.test"
    assert [r.row_id for r in spark.read.parquet(run.audit_path).collect()] == [8]


def test_cells_of_unknown_columns_are_listed(spark, scratch):
    from mailsift.sources.csv_files import read_fields

    files = _landed(spark, b"Zeta,Day,alpha b,Recipients\n1,Monday,NA,5\n2,,x\n")
    read_fields(files).write.parquet(f"{scratch}/records")
    rows = landed.metadata_table(spark.read.parquet(f"{scratch}/records")).orderBy("record_no").collect()
    assert [[tuple(o) for o in r.other_columns] for r in rows] == [[("Zeta", "1")], [("Zeta", "2"), ("alpha_b", "x")]]
    assert [(r.Day, r.Recipients, r.Campaign) for r in rows] == [("Monday", 5, None), (None, None, None)]


def test_long_integers_keep_every_digit(spark):
    from mailsift.operators.infer import infer_and_cast

    df = spark.createDataFrame([("12345678901234567890", "1"), ("7", "2.5")], "a string, b string")
    assert infer_and_cast(df).collect() == [("12345678901234567890", 1.0), ("7", 2.5)]
