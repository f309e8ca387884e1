"""Reports over small made-up mail tables whose answers are known."""

from __future__ import annotations

import datetime as dt

from mailsift.operators.clean import ColumnNameCollision, normalized_names
from mailsift.plans import metadata, reports
from mailsift.sources.csv_check import examine

from datasets import dataset

DAY = [dt.datetime(2024, 1, d) for d in range(1, 6)]
MESSAGE = "row_id long, Email_Subject string, Email_Content string, Label string, received_at timestamp_ntz"


def messages(spark):
    """Made-up mail for the tests."""
    return spark.createDataFrame(
        [
            (1, "a", "From: Ann <ann@Shop.test>\nDate: 01/02/2024\nhttp://bank.test@Evil.test:80/x http://evil.test./?a@b http://good.test", " Phishing ", DAY[1]),
            (2, "b", "From: bob@other.test\nhttps://EVIL.test", "safe", DAY[0]),
            (3, None, "no sender, http://:80/ has no host", None, DAY[2]),
            (4, "d", None, "phishing", DAY[3]),
        ],
        MESSAGE,
    )


def test_link_hosts(spark):
    got = {r[0]: tuple(r)[1:] for r in reports.link_hosts(messages(spark)).collect()}
    assert got == {"evil.test": (3, 2, 1, 2, DAY[0], DAY[1]), "good.test": (1, 1, 1, 1, DAY[1], DAY[1])}
    assert reports.link_hosts(messages(spark).limit(0)).count() == 0


def test_sender_domains(spark):
    sent = spark.createDataFrame(
        [(1, "X@SHOP.test", "c1"), (2, "x@shop.test", "C1"), (3, "x@shop.test", "NA"), (4, None, "c1"), (5, "new@late.test", None)],
        "record_id long, Sender_Email string, Campaign string",
    )
    got = {r[0]: tuple(r)[1:] for r in reports.sender_domains(messages(spark), sent).collect()}
    date = dt.date(2024, 1, 2)
    assert got == {
        "shop.test": (1, 3, 1, date, date, 3, 2),
        "other.test": (1, 1, 0, None, None, 0, 0),
        "late.test": (0, 0, 0, None, None, 1, 0),
        "": (2, 1, 1, None, None, 1, 1),
    }


def test_filled_cells(spark):
    rows = [
        (1, "2024-01-05", "NaT", "Monday", "***", "No data provided"),
        (2, "soon", "09:00", None, " None ", "a@b.test"),
        (2, None, "09:00", "Monday", "bye", "nan"),
    ]
    table = spark.createDataFrame(rows, "record_id long, Sending_Date string, Sending_Time string, Day string, Closing_Remarks string, Sender_Email string")
    got = sorted(map(tuple, reports.filled_cells(table).collect()), key=repr)
    date = "2024-01-05 00:00:00"
    assert got == sorted(
        [
            (1, "Sending_Time", "NaT", "09:00"),
            (2, "Sending_Date", "soon", date),
            (2, "Sending_Date", None, date),
            (2, "Day", None, "Monday"),
            (2, "Closing_Remarks", " None ", "No data provided"),
            (2, "Sender_Email", "nan", "No data provided"),
        ],
        key=repr,
    )
    undated = reports.filled_cells(table.where("record_id = 2"))
    assert undated.where("column_name = 'Sending_Date'").count() == 0


def test_filled_cells_hold_what_cleaning_writes(spark):
    folder = dataset("sf0.001")
    cleaned = metadata.clean_metadata(spark, folder)
    for name in ("Sending_Date", "Day", "Url_Title"):
        filled = reports.metadata_filled_cells(spark, folder).where(f"column_name = '{name}'")
        assert filled.join(cleaned, "record_id").where(f"filled_with <> cast({name} AS string)").count() == 0


def test_file_problems():
    wanted = ["Email_Subject", "Email_Content", "Label"]
    head = b"Email_Subject,Email_Content,Label\n"
    assert examine(b"\n\r\n", "messages", wanted) == ("no header", [], 0, 0, 0)
    assert examine(head + b"a,\xff,c\n", "messages", wanted) == ("not UTF-8", [], 1, 0, 0)
    assert examine(head + b'a,b\n\na,"b\nc,d\n', "messages", wanted) == ("open quote", [], 2, 2, 0)
    assert examine(b"\xef\xbb\xbfLabel,email_subject\n1,2,3\nend", "messages", wanted) == ("missing column", ["Email_Content", "Email_Subject"], 2, 1, 1)
    assert examine(head + b'"a ""x""\n",b,c', "messages", wanted) == (None, [], 1, 0, 0)
    assert examine(b"Day,day ,Day,To\n", "metadata", wanted) == ("name clash", ["Day", "Day", "day "], 0, 0, 0)
    assert examine(b"end\nend\nend", "metadata", wanted) == (None, [], 2, 0, 0)


def test_landed_files_are_all_checked(spark):
    for name in ("sf0.001", "odd"):
        files = spark.read.parquet(dataset(name) + "/landed_files.parquet").where("kind IN ('messages', 'metadata')")
        checked = reports.landed_file_check(spark, dataset(name))
        assert checked.count() == files.count()


def test_clash_is_what_normalising_refuses():
    try:
        normalized_names(["A b", "a_b"])
    except ColumnNameCollision:
        assert examine(b"A b,a_b\n", "metadata", [])[:2] == ("name clash", ["A b", "a_b"])
    else:
        raise AssertionError("names that clash were accepted")


def test_monthly_labels(spark):
    got = {tuple(r)[:3]: tuple(r)[3:] for r in reports.monthly_labels(messages(spark)).collect()}
    assert got == {
        (2024, 1, "phishing"): (1, 0, 1, 1),
        (None, None, "safe"): (1, 1, 1, 1),
        (None, None, ""): (1, 1, 1, 0),
        (None, None, "phishing"): (1, 1, 0, 0),
    }
    assert reports.monthly_labels(messages(spark).limit(0)).count() == 0
