"""CSV sources and sinks: landed files, round trips and the audit split."""

from __future__ import annotations

import glob
import os
import random

import pytest

from datasets import dataset
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mailsift.operators.extract import extract_features
from mailsift.plans.landed import landed_features, landed_messages
from mailsift.plans.messages import FEATURE_SCHEMA
from mailsift.session import shared_dir
from mailsift.sources import sinks
from mailsift.sources.csv_files import (
    choose_fields,
    field_names,
    load_landed_table,
    parse_csv_files,
    read_csv_text,
    read_fields,
    read_messages_csv,
    read_table_csv,
)

FILES_SCHEMA = "file_id bigint, kind string, content binary"


def files(spark, *contents, kind="messages"):
    return spark.createDataFrame(
        [(i + 1, kind, bytearray(c)) for i, c in enumerate(contents)], FILES_SCHEMA
    )


def test_columns_are_picked_by_name_with_extras_and_bom(spark):
    a = "Label,Folder,Email_Content,Email_Subject\nspam,inbox,body one,subj\n".encode("utf-8")
    b = "\ufeffEmail_Subject,Email_Content,Label,Spam_Score\ns2,c2,l2,0.5\n".encode("utf-8")
    got = sorted(tuple(r) for r in landed_messages(files(spark, a, b)).collect())
    assert got == [(1, 1, "subj", "body one", "spam"), (2, 1, "s2", "c2", "l2")]


def test_quotes_newlines_blank_lines_and_short_records(spark):
    text = (
        'Email_Subject,Email_Content,Label\r\n'
        '"a, b","line1\r\nline2 ""quoted""\rline3",x\r\n'
        '\r\n'
        'short,only two\n'
        '\n'
        'long,c,l,surplus,fields\n'
    ).encode("utf-8")
    got = [tuple(r) for r in landed_messages(files(spark, text)).orderBy("record_no").collect()]
    assert got == [
        (1, 1, "a, b", 'line1\nline2 "quoted"\nline3', "x"),
        (1, 2, "short", "only two", ""),
        (1, 3, "long", "c", "l"),
    ]


def test_missing_required_column_fails_the_job(spark):
    bad = "Email_Subject,Label\ns,l\n".encode("utf-8")
    with pytest.raises(Exception, match="lacks column"):
        landed_messages(files(spark, bad)).collect()


def test_landed_features_match_in_memory_extraction(spark):
    text = 'Email_Subject,Email_Content,Label\nhi,"From: A@B.example\nDate: 1/2/2024\n\nsee http://x.example",l\n'
    feats = landed_features(files(spark, text.encode("utf-8"))).collect()
    direct = extract_features(
        spark.createDataFrame([("hi", "From: A@B.example\nDate: 1/2/2024\n\nsee http://x.example", "l")],
                              "Email_Subject string, Email_Content string, Label string")
    ).collect()
    assert [tuple(r)[2:] for r in feats] == [tuple(r) for r in direct]


def test_metadata_files_are_read_as_latin1_with_tokens_null(spark, scratch):
    header = " Sending Date,Day ,Coined.Word\r\n"
    utf8 = (header + "2024-01-02,Monday,café\r\n,NA,x\r\n").encode("utf-8")
    latin = (header + "1/2/2024,Unknown,né\r\n").encode("latin-1")
    got = sorted(tuple(r) for r in load_landed_table(files(spark, utf8, latin, kind="metadata"), f"{scratch}/records").collect())
    assert got == [
        (1, 1, "2024-01-02", "Monday", "cafÃ©"),
        (1, 2, None, None, "x"),
        (2, 1, "1/2/2024", None, "né"),
    ]


def test_read_messages_csv_from_a_folder(spark, scratch):
    os.makedirs(f"{scratch}/landing/a")
    with open(f"{scratch}/landing/a/one.csv", "w", encoding="utf-8", newline="") as f:
        f.write('Label,Email_Subject,Email_Content\nl1,s1,"multi\r\nline"\n')
    with open(f"{scratch}/landing/two.csv", "w", encoding="utf-8", newline="") as f:
        f.write("\ufeffEmail_Subject,Email_Content,Label\ns2,c2,l2\n")
    got = sorted(tuple(r)[1:] for r in read_messages_csv(spark, f"{scratch}/landing").collect())
    assert got == [(1, "s1", "multi\nline", "l1"), (1, "s2", "c2", "l2")]


FEATURES_WITH_KEY = T.StructType([T.StructField("row_id", T.LongType())] + FEATURE_SCHEMA.fields)

# Odd but valid values: padding, commas, quotes, line breaks and blanks.
ODD_FEATURES = [
    (1, None, None, None, "", 0, "", "", "  padded  ", "a,b\n\"c\"\r\nd", ""),
    (2, 5, 3, 2024, "http://a.example/x,|https://b.example", 2, "b.example", "x <y@b.example>", "t", "", "Phishing"),
]


def test_write_csv_round_trip(spark, scratch):
    df = spark.createDataFrame(ODD_FEATURES, FEATURES_WITH_KEY)
    sinks.write_csv(df, f"{scratch}/out")
    sinks.write_csv(df, f"{scratch}/out")
    back = sinks.read_csv(spark, f"{scratch}/out", FEATURES_WITH_KEY)
    assert sorted(tuple(r) for r in back.collect()) == sorted(ODD_FEATURES)
    for part in glob.glob(f"{scratch}/out/part-*.csv"):
        with open(part, encoding="utf-8") as f:
            assert f.readline().startswith("row_id,day,month")


def test_one_csv_file_is_written_by_several_tasks(spark, scratch):
    df = spark.range(0, 50, 1, 5).select("id", F.when(F.col("id") % 3 > 0, F.lit('a "b",\r\né')).alias("some text"))
    sinks.write_csv(df.coalesce(1), f"{scratch}/folder")
    spark.sparkContext.setJobGroup("one-file", "")
    try:
        sinks.write_csv_file(df, f"{scratch}/new/one.csv")
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    with open(glob.glob(f"{scratch}/folder/part-*")[0], "rb") as expected, open(f"{scratch}/new/one.csv", "rb") as got:
        assert got.read() == expected.read()
    status = spark.sparkContext.statusTracker()
    tasks = [status.getStageInfo(s).numTasks for j in status.getJobIdsForGroup("one-file") for s in status.getJobInfo(j).stageIds]
    assert tasks.count(5) == 1 and max(tasks) == 6  # five parts written, then copied with the header
    with pytest.raises(FileExistsError):
        sinks.write_csv_file(df, f"{scratch}/new/one.csv")
    sinks.write_csv_file(df.limit(0), f"{scratch}/none.csv")
    with open(f"{scratch}/none.csv", encoding="utf-8") as f:
        assert f.read() == "id,some text\n"


def test_write_with_audit_copies_incomplete_rows_and_counts(spark, scratch):
    df = spark.createDataFrame(ODD_FEATURES, FEATURES_WITH_KEY)
    counts = sinks.write_with_audit(df, f"{scratch}/main", f"{scratch}/audit")
    assert counts == {"total_rows": 2, "incomplete_rows": 2}
    assert sinks.read_csv(spark, f"{scratch}/audit", FEATURES_WITH_KEY).count() == 2
    assert sinks.read_csv(spark, f"{scratch}/main", FEATURES_WITH_KEY).count() == 2


def test_empty_audit_still_has_a_header(spark, scratch):
    complete = [(3, 1, 1, 2024, "http://a.example", 1, "a.example", "a@a.example", "t", "b", "l")]
    df = spark.createDataFrame(complete, FEATURES_WITH_KEY)
    counts = sinks.write_with_audit(df, f"{scratch}/main", f"{scratch}/audit")
    assert counts == {"total_rows": 1, "incomplete_rows": 0}
    parts = glob.glob(f"{scratch}/audit/part-*.csv")
    assert parts
    with open(parts[0], encoding="utf-8") as f:
        assert f.read().strip() == "row_id,day,month,year,urls,url_count,sender_domain,sender,title,body,label"


def test_table_loader_reads_utf8_as_latin1(spark, scratch):
    os.makedirs(f"{scratch}/t")
    with open(f"{scratch}/t/a.csv", "w", encoding="utf-8", newline="") as f:
        f.write("Name,Day\ncafé,Unknown\nunknown,nil\n")
    got = [tuple(r) for r in read_table_csv(spark, f"{scratch}/t").collect()]
    assert got == [("cafÃ©", None), ("unknown", "nil")]


def test_parse_keeps_every_record_of_many_files(spark):
    contents = [
        ("Email_Subject,Email_Content,Label\n" + "".join(f"s{i},c{i},l{i}\n" for i in range(n))).encode()
        for n in range(1, 30)
    ]
    df = parse_csv_files(files(spark, *contents).repartition(5), ["Email_Subject"])
    assert df.count() == sum(range(1, 30))
    assert df.groupBy("file_id", "record_no").count().where("count > 1").count() == 0


def test_metadata_round_trip_reads_back_as_the_loader_sees_it(spark):
    from mailsift.functions.tokens import LOAD_TOKENS
    from mailsift.plans import metadata

    folder = dataset("sf0.01")
    cleaned = metadata.clean_metadata(spark, folder).collect()
    back = metadata.metadata_csv_roundtrip(spark, folder)
    assert back.schema["Sending_Date"].dataType.simpleString() == "string"
    assert back.schema["Recipients"].dataType.simpleString() == "bigint"

    def as_loaded(value):
        if value is None:
            return None
        if isinstance(value, str):
            text = value.encode("utf-8").decode("latin-1")
            return None if text in LOAD_TOKENS else text
        if hasattr(value, "strftime"):
            return value.strftime("%Y-%m-%d %H:%M:%S")
        return value

    expected = sorted((tuple(as_loaded(v) for v in r) for r in cleaned), key=repr)
    assert sorted((tuple(r) for r in back.collect()), key=repr) == expected


def test_files_with_other_columns_load_by_name(spark, scratch):
    a = b" Day ,Coined.Word,To\r\nMonday,W#,\r\n\r\nFriday\r\n"
    b = b"Extra,Day\n5,NA\n"
    records = read_fields(files(spark, a, b, b"To\n", kind="metadata"))
    assert field_names(records) == ["Day", "CoinedWord", "To", "Extra"]
    table = choose_fields(records, ["Extra", "Day"])
    assert sorted(map(tuple, table.collect())) == [(1, 1, None, "Monday"), (1, 2, None, "Friday"), (2, 1, "5", None)]
    with pytest.raises(Exception, match="once names are normalised"):
        read_fields(files(spark, b"A b,A_b\n1,2\n")).collect()
    os.makedirs(f"{scratch}/t")
    for name, data in (("a.csv", a), ("b.csv", b)):
        with open(f"{scratch}/t/{name}", "wb") as f:
            f.write(data)
    assert sorted(map(tuple, read_table_csv(spark, f"{scratch}/t").collect()), key=repr) == [("Friday", None, None, None), ("Monday", "W#", None, None), (None, None, None, "5")]


def odd_csv(seed: int) -> bytes:
    """Random records with stray quotes, line breaks in fields, mixed line ends, and short and blank ones."""
    dice = random.Random(seed)
    cell = lambda: dice.choice(["plain", "", 'stray "quote', '"a" b', '"line\nbreak, ""said"""', '"two\r\n\r\nbreaks"', '"\r"', "é", '"' + "long, \n" * 40 + '"', '""', '"end"', "end"])
    end = lambda: dice.choice(["\n", "\r\n", "\r", "\n\n"])
    lines = ["Label,Email_Subject,label,Email_Content\n"] + [",".join(cell() for _ in range(dice.randint(1, 5))) + end() for _ in range(120)]
    return "".join(lines).encode()


@pytest.mark.parametrize("seed", range(4))
def test_tasks_that_share_a_file_read_what_one_task_reads(spark, scratch, seed):
    data = odd_csv(seed)
    with open(f"{scratch}/one.csv", "wb") as f:
        f.write(b"\xef\xbb\xbf" * (seed % 2) + data)
    columns = ("Email_Subject", "Email_Content", "Label")
    expected = sorted(tuple(r)[1:] for r in parse_csv_files(files(spark, data), columns).collect())
    for size in ("100000", "700", "97"):
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
        spark.conf.set("spark.sql.files.openCostInBytes", "1")
        try:
            got = read_csv_text(spark, f"{scratch}/one.csv", columns)
            assert sorted(tuple(r)[1:] for r in got.collect()) == expected
        finally:
            spark.conf.unset("spark.sql.files.maxPartitionBytes")
            spark.conf.unset("spark.sql.files.openCostInBytes")


@pytest.mark.parametrize("seed", range(3))
def test_tasks_that_share_a_table_file_keep_its_line_breaks(spark, scratch, seed):
    # Made up for this test: one file's last quote is left open on purpose.
    data = odd_csv(seed).replace(b",label,", b",path,") + b'last,"never closed\r\n' * (seed % 2)
    os.makedirs(f"{scratch}/t")
    for name, content in (("a.csv", data), ("b.csv", b"Extra,Label\r\nNA,x\r\n")):
        with open(f"{scratch}/t/{name}", "wb") as f:
            f.write(content)
    names = ["Label", "Email_Subject", "path", "Email_Content", "Extra"]
    whole = choose_fields(read_fields(files(spark, data, b"Extra,Label\r\nNA,x\r\n")), names, keep=())
    expected = sorted(map(tuple, whole.collect()), key=repr)
    for size in ("100000", "700", "97"):
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
        spark.conf.set("spark.sql.files.openCostInBytes", "1")
        try:
            got = read_table_csv(spark, f"{scratch}/t")
            assert got.columns == names and sorted(map(tuple, got.collect()), key=repr) == expected
        finally:
            spark.conf.unset("spark.sql.files.maxPartitionBytes")
            spark.conf.unset("spark.sql.files.openCostInBytes")


def test_a_large_table_file_is_shared_among_tasks(spark, scratch, monkeypatch):
    with open(f"{scratch}/one.csv", "w", encoding="utf-8") as f:
        f.write("Day,Text\n" + "Monday,x\n" * 2000)
    monkeypatch.setattr("mailsift.sources.csv_files.run_dir", lambda spark, name: f"{scratch}/{name}")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4000")
    spark.conf.set("spark.sql.files.openCostInBytes", "1")
    try:
        assert read_table_csv(spark, f"{scratch}/one.csv").count() == 2000
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
        spark.conf.unset("spark.sql.files.openCostInBytes")
    assert len(glob.glob(f"{scratch}/csv-records/part-*")) >= 5  # one for each task that read a part of the file, of 4,000 bytes at most


def test_results_are_replaced_only_when_complete(spark, scratch):
    table = spark.range(3)
    sinks.replace_tables({"a": table, "b": table}, f"{scratch}/out")
    sinks.replace_tables({"a": spark.range(5), "b": table}, f"{scratch}/out")
    failing = table.select(F.raise_error(F.lit("stop")).alias("id"))
    with pytest.raises(Exception, match="stop"):
        sinks.replace_tables({"a": spark.range(9), "b": failing}, f"{scratch}/out")
    assert spark.read.parquet(f"{scratch}/out/a").count() == 5 and spark.read.parquet(f"{scratch}/out/b").count() == 3
    assert not glob.glob(f"{shared_dir(spark).removeprefix('file:')}/mailsift/staged-*")
