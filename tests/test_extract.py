"""Message extraction: hand-worked cases and generated messages."""

from __future__ import annotations

import time

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from mailsift.operators import extract as ex
from mailsift.operators.quality import incomplete_rows, run_summary
from mailsift.plans import messages as jobs
from mailsift.sources.tables import mail_messages

from datasets import dataset

# All addresses, names and links below are made up for the tests.
HEADER_CASES = [
    ("From: Ann <A@X.com>\nDate: 3/5/2024\nTo: b@y.org\n\nHello\n  World ", ("ann <a@x.com>", "3/5/2024", "Hello\n  World")),
    ("From: a@x.com\n\n\tFROM: B@Y.com\nHi", ("b@y.com", "", "Hi")),
    ("Subject: s\nFrom: a@x.com\nHi", ("", "", "Subject: s\nFrom: a@x.com\nHi")),
    ("From: from: a@x.com\nAttachment: f.pdf", ("a@x.com", "", "")),
    ("From: a@x.com\nFrom:\nHi", ("", "", "Hi")),
    ("From : a@x.com", ("", "", "From : a@x.com")),
    ("\xa0Date: 1/2/2024\nTo: whom it may concern\nHi", ("", "1/2/2024", "Hi")),
    ("", ("", "", "")),
    (None, ("", "", "")),
    ("From: a@x.com\r\nDate: 1/2/2024\r\rBody\r\nline", ("a@x.com", "1/2/2024", "Body\nline")),
]

DATE_CASES = [
    ("03/04/2024", (4, 3, 2024)),
    ("13/4/2024", (13, 4, 2024)),
    ("2/29/2024", (29, 2, 2024)),
    ("3/ 5/2024", (5, 3, 2024)),
    (" 3/5/2024 ", (5, 3, 2024)),
] + [
    (x, (None, None, None))
    for x in ["2/29/2023", "13/ 5/2024", "3/5/24", "3/5/2024 10:00", "2024-03-05", "1/1/0000",
              "003/5/2024", "", "٣/5/2024", "Tue, 5 Mar 2024 10:00:00 +0000", "2/30/2024"]
]

URL_CASES = [
    ("see http://a.com/x, then https://b.org.", ["http://a.com/x,", "https://b.org."]),
    ("https://a.com/p?q=1#top", ["https://a.com/p?q=1"]),
    ("http://a.com/~u", ["http://a.com/"]),
    ('<a href="http://a.com">http://b.com</a>', ["http://a.com", "http://b.com</a>"]),
    ("http://a.com|http://a.com", ["http://a.com", "http://a.com"]),
    ("http://a.com,http://b.com", ["http://a.com,http://b.com"]),
    ("http://café.fr", ["http://caf"]),
    ("HTTP://A.COM www.a.com http://", []),
]

DOMAIN_CASES = [
    ("ann <a@mail.x.com>", "mail.x.com"),
    ("a@x.com, b@y.com", "x.com"),
    ("a@x.com.", "x.com."),
    ("a@my_host.com", "my"),
    ("a @ b@y.com", "y.com"),
    ("help desk", ""),
]


def test_split_headers_cases(spark):
    df = spark.createDataFrame([(c,) for c, _ in HEADER_CASES], "Email_Content string")
    got = [(r.sender, r.date_str, r.body) for r in ex.split_headers(df).collect()]
    assert got == [e for _, e in HEADER_CASES]


def test_date_cases(spark):
    df = spark.createDataFrame([(c,) for c, _ in DATE_CASES], "date_str string")
    got = [(r.day, r.month, r.year) for r in ex.parse_date_parts(df).collect()]
    assert got == [e for _, e in DATE_CASES]


def test_url_cases(spark):
    df = spark.createDataFrame([(c,) for c, _ in URL_CASES], "Email_Content string")
    got = [r.urls for r in ex.extract_urls(df).collect()]
    assert got == [e for _, e in URL_CASES]
    summary = ex.summarize_urls(ex.extract_urls(df)).collect()
    assert [(r.urls, r.url_count) for r in summary] == [("|".join(e), len(e)) for _, e in URL_CASES]


def test_sender_domain_cases(spark):
    df = spark.createDataFrame([(c,) for c, _ in DOMAIN_CASES], "sender string")
    assert [r.sender_domain for r in ex.extract_sender_domain(df).collect()] == [e for _, e in DOMAIN_CASES]


def test_long_message_does_not_overflow(spark):
    content = "From: a@b.com\n" * 20000 + "Hi " + "x" * 100000 + " http://a.com/" + "y" * 40000
    df = spark.createDataFrame([("s", content, "l")], "Email_Subject string, Email_Content string, Label string")
    row = ex.extract_features(df).first()
    assert row.sender == "a@b.com" and row.url_count == 1 and len(row.urls) == len("http://a.com/") + 40000


# Parts of made-up messages with what each must give: senders and their domain, dates and their parts.
SENDERS = [("From: Ann <Ann@Mail.Example.com>", "ann <ann@mail.example.com>", "mail.example.com"), ("FROM:b@c.example", "b@c.example", "c.example"), (" \tfrom:  no address ", "no address", ""), ("From:", "", ""), (None, "", "")]
DATES = [("Date: 3/5/2024", (5, 3, 2024)), ("date: 13/4/2024", (13, 4, 2024)), ("DATE:  1/ 2/2023", (2, 1, 2023)), ("Date: 2/30/2024", (None,) * 3), ("Date: 2024-03-05", (None,) * 3), (None, (None,) * 3)]
LINKS = ["http://a.example/x?q=1", "https://B.example/Y.", "https://c.example/(z)"]
BODIES = ["", "Hello there", "Subject: hi", "From a friend", "caf\u00e9  au lait", "From : no@header.example"]


@st.composite
def messages(draw):
    """A message put together from known parts, and the record it must give."""
    sender, date = draw(st.sampled_from(SENDERS)), draw(st.sampled_from(DATES))
    links, body = draw(st.lists(st.sampled_from(LINKS), max_size=3)), draw(st.sampled_from(BODIES))
    head = draw(st.permutations([sender[0], date[0], draw(st.sampled_from([None, "To: z@example.org", "Attachment: f.pdf"]))]))
    gap = draw(st.sampled_from(["", "\n", "\n\n \t\n"]))
    text = "\n".join(x for x in [body, *links] if x)
    content = (gap + "\n".join(x for x in head if x) + "\n" + gap + text).replace("\n", draw(st.sampled_from(["\n", "\r\n", "\r"])))
    subject = draw(st.sampled_from([None, "", " ", "Hello", " padded "]))
    label = draw(st.sampled_from([None, "", "Phishing", " spam"]))
    record = (*date[1], "|".join(links), len(links), sender[2], sender[1], subject or "", text, label or "")
    return (subject, content, label), record


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(messages(), min_size=1, max_size=40))
def test_features_give_back_the_parts(spark, made):
    rows, expected = [m[0] for m in made], [m[1] for m in made]
    df = spark.createDataFrame(rows, "Email_Subject string, Email_Content string, Label string")
    assert [tuple(r) for r in ex.extract_features(df).collect()] == expected


def test_many_blank_lines_take_no_time(spark):
    content = "From: a@b.example" + "\n" * 100_000 + "Date: 1/2/2024\nHi"
    df = spark.createDataFrame([("s", content, "l")], "Email_Subject string, Email_Content string, Label string")
    start = time.monotonic()
    row = ex.extract_features(df).first()
    assert (row.sender, row.day, row.body) == ("a@b.example", 2, "Hi")
    assert time.monotonic() - start < 10


def test_incomplete_rows_and_summary(spark):
    rows = [
        ("s", "From: a@b.example\nDate: 1/2/2024\nhttp://x.example", "l"),
        ("s", "From: a@b.example\nDate: 1/2/2024\nno link", "l"),
        (" ", "From: a@b.example\nDate: 1/2/2024\nhttp://x.example", "l"),
        ("s", "From: a@b.example\nDate: 1/2/2024\nhttp://x.example", "l"),
    ]
    df = spark.createDataFrame(rows, "Email_Subject string, Email_Content string, Label string")
    feats = ex.extract_features(df)
    assert sorted((r.title, r.body) for r in incomplete_rows(feats).collect()) == [(" ", "http://x.example"), ("s", "no link")]
    assert tuple(run_summary(feats).first()) == (4, 2)


def test_results_do_not_depend_on_partitioning(spark):
    rows = [(str(i), c, "l") for i, (c, _) in enumerate(HEADER_CASES * 5)]
    df = spark.createDataFrame(rows, "Email_Subject string, Email_Content string, Label string")
    one = sorted((tuple(r) for r in ex.extract_features(df.coalesce(1)).collect()), key=repr)
    many = sorted((tuple(r) for r in ex.extract_features(df.repartition(7)).collect()), key=repr)
    assert one == many


@pytest.mark.parametrize("op", ["features", "audit"])
def test_plans_stay_in_the_jvm_without_shuffles(spark, op):
    df = spark.createDataFrame([("s", "c", "l")], "Email_Subject string, Email_Content string, Label string")
    plan = ex.extract_features(df)
    if op == "audit":
        plan = incomplete_rows(plan)
    text = plan._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in text
    assert "EvalPython" not in text
    assert "WholeStageCodegen" in text or "*(" in text


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_laws_over_the_stored_messages(spark, folder):
    path = dataset(folder)
    feats = jobs.extract_messages(spark, path)
    rows = feats.collect()
    assert len(rows) == mail_messages(spark, path).count()
    for r in rows:
        assert (r.day is None) == (r.month is None) == (r.year is None)
        assert r.url_count == (0 if r.urls == "" else len(r.urls.split("|")))
        assert r.sender == r.sender.lower() and r.sender_domain == r.sender_domain.lower()
    audit = jobs.messages_audit(spark, path)
    assert audit.exceptAll(feats).count() == 0
    total, incomplete = jobs.messages_run_summary(spark, path).first()
    assert (total, incomplete) == (len(rows), audit.count())
