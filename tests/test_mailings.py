"""Mailings, campaigns, words and phishing scores against plain restatements over the stored tables and small made-up ones."""

from __future__ import annotations

import math
import re
import unicodedata
from collections import defaultdict
from datetime import datetime, timedelta

import pytest

from mailsift.functions.tokens import LOAD_TOKENS
from mailsift.operators.extract import extract_features
from mailsift.plans import mailings, phishing
from mailsift.plans.metadata import coerce_timestamp

from datasets import dataset

AROUND = set('<>()[],;:"@')


def address(sender: str | None) -> str:
    """The rule in plain steps: the first '@' before a domain, then back to what can't be part of a name."""
    found = re.search(r"@([A-Za-z0-9.\-]+)", sender or "")
    if not found:
        return ""
    start = found.start()
    while start and not (sender[start - 1].isspace() or sender[start - 1] in AROUND):
        start -= 1
    return sender[start : found.end()] if start < found.start() else ""


def test_addresses(spark):
    cases = ["ann <a.b@x.com>", "@x.com", "a@@x.com", "x@ y@z.de", "b@c,d@e", "no", "", None, "a" * 50_000, "\xa0é@b.c>", 'say "q"@r.s', "a@b@c"]
    df = spark.createDataFrame([(i, c) for i, c in enumerate(cases)], "i int, sender string")
    assert [r[0] for r in df.orderBy("i").select(mailings.address_expr(df.sender)).collect()] == [address(c) for c in cases]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def stored(spark, request):
    """Messages with their features, metadata with parsed dates, and the folder they come from."""
    folder = dataset(request.param)
    messages = spark.read.parquet(f"{folder}/mail_messages.parquet")
    features = extract_features(messages, keep=("row_id", "received_at", "message_id")).collect()
    metadata = spark.read.parquet(f"{folder}/mail_metadata.parquet").collect()
    dates = {(r.record_id, r.raw): r.sending_ts for r in coerce_timestamp(spark, folder).collect()}
    return folder, features, {r.record_id: (r, dates[r.record_id, r.Sending_Date]) for r in metadata}


def linked(features, metadata) -> dict[int, tuple]:
    sent = defaultdict(list)
    for record_id, (row, date) in metadata.items():
        if date and (a := address((row.Sender_Email or "").lower())):
            sent[a].append((date, record_id, None if row.Campaign in LOAD_TOKENS else row.Campaign))
    out = {}
    for r in features:
        a = address(r.sender)
        date, record_id, campaign = max((m for m in sent[a] if m[0] <= r.received_at), key=lambda m: m[:2], default=(None, None, None))
        out[r.row_id] = (a, record_id, date, campaign)
    return out


def test_messages_are_linked_to_the_latest_mailing(spark, stored):
    folder, features, metadata = stored
    got = {r[0]: tuple(r)[1:] for r in mailings.message_mailings(spark, folder).collect()}
    assert got == linked(features, metadata) and len(features) == len(got)


def test_campaigns(spark, stored):
    folder, features, metadata = stored
    links, expected = linked(features, metadata), defaultdict(lambda: [0, [], [], [], 0, 0])
    for row, date in metadata.values():
        out = expected[None if row.Campaign in LOAD_TOKENS else row.Campaign]
        out[0] += 1
        n = int(row.Recipients) if re.fullmatch("[0-9]+", row.Recipients or "") else None
        rate = float(row.Open_Rate_) if re.fullmatch(r"[0-9]*\.?[0-9]+", row.Open_Rate_ or "") else None
        out[1] += [n] if n is not None else []
        out[2] += [(n, rate)] if n is not None and rate is not None and rate <= 1 else []
        out[3] += [date] if date else []
    for r in features:
        if links[r.row_id][1] is not None:
            expected[links[r.row_id][3]][4] += 1
            expected[links[r.row_id][3]][5] += r.label.strip().lower() == "phishing"
    rows = mailings.campaign_report(spark, folder).collect()
    assert {r.campaign for r in rows} == expected.keys() and len(rows) == len(expected)
    for r in rows:
        count, sizes, rated, dates, messages, bad = expected[r.campaign]
        assert (r.mailings, r.recipients, r.messages, r.phishing) == (count, sum(sizes) if sizes else None, messages, bad)
        assert (r.first_sent, r.last_sent) == ((min(dates), max(dates)) if dates else (None, None))
        total = sum(n for n, _ in rated)
        assert r.open_rate == (pytest.approx(sum(n * x for n, x in rated) / total) if total else None)


def test_words_and_their_labels(spark, stored):
    folder, features, _ = stored
    expected = defaultdict(lambda: [0, 0, set()])
    for r in features:
        letters = lambda text: "".join(c if unicodedata.category(c)[0] in "LM" else " " for c in text.lower()).split()
        for word in {*letters(r.title), *letters(r.body)}:
            expected[word][0] += 1
            expected[word][1] += r.label.strip().lower() == "phishing"
            expected[word][2] |= {r.sender_domain} - {""}
    got = {r[0]: tuple(r)[1:] for r in phishing.word_label_report(spark, folder).collect()}
    assert got == {w: (n, bad, len(domains)) for w, (n, bad, domains) in expected.items()}


def test_every_message_has_a_score(spark, stored):
    folder, features, _ = stored
    got = {r.row_id: r.score for r in phishing.phishing_scores(spark, folder).collect()}
    assert got.keys() == {r.row_id for r in features} and all(0 < s < 1 for s in got.values())


# Made-up mail: one domain sends phishing nine times of ten, others seldom.
def test_scores_follow_the_senders_and_never_the_own_label(spark):
    bad = lambda i: i % 10 < 9 if i % 3 == 0 else i % 10 == 0
    rows = [(i, f"m{i // 2}", "s", f"From: u{i % 4}@{'evil' if i % 3 == 0 else 'shop'}.test\nhello", " Phishing" if bad(i // 3) and i % 3 == 0 or bad(i) and i % 3 else "legitimate", datetime(2024, 1, 1) + timedelta(hours=i)) for i in range(6000)]
    rows.append((9000, None, None, None, None, datetime(2024, 1, 1)))
    schema = "row_id long, message_id string, Email_Subject string, Email_Content string, Label string, received_at timestamp_ntz"
    score = {r.row_id: r.score for r in phishing.score_phishing(spark.createDataFrame(rows, schema)).collect()}
    marked = {r[0]: "Phishing" in r[4] for r in rows[:-1]}
    mean = lambda of, ids: sum(of[i] for i in ids) / len(ids)
    for ids in ([i for i in marked if i % 3 == 0], [i for i in marked if i % 3]):
        assert abs(mean(score, ids) - mean(marked, ids)) < 0.05
    loss = lambda chance: -sum(math.log(chance(i) if marked[i] else 1 - chance(i)) for i in marked)
    assert loss(score.get) < loss(lambda i: mean(marked, marked))
    turned = [(*r[:4], "legitimate" if r[1] == "m30" else r[4], r[5]) for r in rows]
    again = {r.row_id: r.score for r in phishing.score_phishing(spark.createDataFrame(turned, schema)).collect()}
    assert (again[60], again[61]) == (score[60], score[61]) and again != score
    unlabelled = spark.createDataFrame([(*r[:4], "?", r[5]) for r in rows[:5]], schema)
    assert {r.score for r in phishing.score_phishing(unlabelled).collect()} == {None}
