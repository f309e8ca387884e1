"""The text operators on small made-up documents, odd ones included, against plain restatements."""

from __future__ import annotations

import random
import textwrap
from collections import Counter
from itertools import combinations

import pyspark.sql.functions as F
import pytest
from datasets import dataset
from xxhash import xxh64_intdigest

from mailsift.llm import benchmark, folds, language, licences, mixing, outliers, passages, simhash, splitters, toxicity, wordpiece

# "size" and "fingerprint" are names that operators use themselves.
SCHEMA = "doc_id long, text string, lang string, source string, size string, fingerprint string"


def made_up(n: int = 60, seed: int = 5) -> list[tuple]:
    """Texts of random words with copies, near copies, shared passages and odd rows."""
    dice = random.Random(seed)
    vocabulary = ["".join(dice.choices("abcdefghij", k=dice.randint(2, 7))) for _ in range(300)]
    passage = " ".join(dice.choices(vocabulary, k=30))
    rows = []
    for i in range(n):
        words = dice.choices(vocabulary, k=dice.randint(1, 120))
        if i % 7 == 0:
            words[len(words) // 2 : len(words) // 2] = passage.split()
        text = rows[i // 2][1] if i % 11 == 10 else " ".join(words)
        rows.append((i, text, "en" if i % 3 else "fr", f"s{i % 4}" if i % 5 else None, "x", "y"))
    rows += [(n, None, None, None, None, None), (n + 1, "", "en", "s1", "x", "y"), (n + 2, " \n\t", "en", "s1", "x", "y")]
    rows += [(n + 3, "word " * 3000, "en", "s1", "x", "y"), (n + 3, "word " * 3000, "en", "s1", "x", "y"), (None, rows[3][1], "en", "s0", "x", "y")]
    return rows


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(made_up(), SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def test_statistics_and_fixed_limits(spark):
    repeated = "one two three four five six seven eight "
    cases = [("a# b\n\na# b\nc", (5, 7, 2, 1, 0)), (repeated * 2, (16, 66, 0, 0, 16)), (None, (0, 0, 0, 0, 0)), (repeated + "nine", (9, 37, 0, 0, 0))]
    df = spark.createDataFrame([(i, t, "en", "s") for i, (t, _) in enumerate(cases)], "doc_id long, text string, lang string, source string")
    got = outliers.text_statistics(df).orderBy("document.doc_id").select(*outliers.STATISTICS).collect()
    assert [tuple(r) for r in got] == [(n, len("".join((t or "").split())), s, d, r) for t, (n, _, s, d, r) in cases]


def test_outliers_go_and_clean_texts_stay(spark):
    dice = random.Random(1)
    clean = [" ".join("".join(dice.choices("abcde", k=dice.randint(2, 8))) for _ in range(200)) for _ in range(150)]
    junk = [" ".join(w + "###" for w in t.split()) for t in clean[:12]]
    df = spark.createDataFrame([(i, t, "en", None) for i, t in enumerate(clean + junk)], "doc_id long, text string, lang string, source string")
    assert {r.doc_id for r in outliers.keep_good(df).collect()} == set(range(150))


def test_short_menus_go_and_good_documents_stay(spark):
    dice = random.Random(6)
    prose = lambda n: ["".join(dice.choices("abcde", k=dice.randint(2, 8))) for _ in range(n)]
    menus = [" | ".join(prose(n)) for n in range(15, 75, 5)]
    stored = spark.read.parquet(dataset("sf0.1") + "/documents.parquet").where("lang = 'en'").select("doc_id", "text", "lang", F.lit("s").alias("source"))
    labels = spark.read.parquet(dataset("sf0.1") + "/labels.parquet").where("quality = 1")
    good = stored.join(labels.select("doc_id").distinct(), "doc_id").limit(600)
    signs = [(-100 - i, " ".join(prose(25)) + " R&D", "en", "s") for i in range(5)]
    df = good.unionByName(spark.createDataFrame([(-1 - i, t, "en", "s") for i, t in enumerate(menus)] + signs, good.schema))
    report = outliers.quality_report(df).where("not base_failed").collect()  # the fixed limits are not in question here
    assert len(report) > 500
    assert {r.doc_id for r in report if not r.kept} == {-1 - i for i in range(len(menus))}


def test_quality_rules_take_odd_tables(docs, none):
    assert outliers.quality_report(docs).count() == docs.count()
    assert outliers.keep_good(none).columns == none.columns


def test_shards_have_near_equal_bytes_and_gapless_slots(docs, none):
    rows = splitters.shard(docs, 4).collect()
    assert len(rows) == docs.count()
    largest, total = max(r["size"] for r in rows), sum(r["size"] for r in rows)
    for shard in range(4):
        held = [r for r in rows if r.shard == shard]
        assert sorted(r.slot for r in held) == list(range(len(held)))
        assert abs(sum(r["size"] for r in held) - total / 4) <= largest
    assert splitters.shard(none, 4).count() == 0


def test_a_range_full_of_copies_is_cut(spark):
    df = spark.createDataFrame([(i, "same text") for i in range(3000)] + [(5000 + i, f"text {i}") for i in range(300)], "doc_id long, text string")
    sizes = [r[1] for r in splitters.shard(df, 6).groupBy("shard").count().collect()]
    assert len(sizes) == 6 and max(sizes) - min(sizes) < 60


def test_mix_reaches_capped_targets(spark, docs, none):
    sources = spark.createDataFrame([("a", 10, 3.0), ("b", 100, 1.0), ("c", 90, 2.0)], "source string, source_size long, weight double")
    # a is clamped at 20; the other 280 would go 1 to 2, but c is clamped at 180 as well.
    assert {r.source: round(r.target) for r in mixing.targets(sources, 1.5, 2.0).collect()} == {"a": 20, "b": 100, "c": 180}
    rows = mixing.mix(docs, [3.0, 1.0, 2.0]).select("document.source", "size", "target", "times").collect()
    for source in {r.source for r in rows}:
        held = [r for r in rows if r.source == source]
        assert abs(sum(r.times * r["size"] for r in held) - held[0].target) <= max(r["size"] for r in held) / 2 + 1
        assert all(0 <= r.times <= 2 for r in held)
    assert sorted(rows, key=repr) == sorted(mixing.mix(docs.repartition(5), [3.0, 1.0, 2.0]).select("document.source", "size", "target", "times").collect(), key=repr)
    assert mixing.repeated(none, [1.0]).columns == none.columns


def test_fingerprints_and_groups_match_brute_force(docs, none):
    rows = simhash.near_duplicates(docs).collect()
    texts = {r.doc_id: r.text for r in docs.collect()}
    prints = {}
    for r in rows:
        words = (texts[r.doc_id] or "").lower().split()
        grams = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxh64_intdigest(g, 42) for g in grams]
        prints[r.doc_id] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
        assert r.fingerprint % 2**64 == prints[r.doc_id]
    head = {i: i for i in prints if i is not None}
    for _ in head:
        for a, b in combinations(head, 2):
            if (prints[a] ^ prints[b]).bit_count() <= 2:
                head[a] = head[b] = min(head[a], head[b])
        if all(head[head[i]] == head[i] for i in head):
            break
    assert {r.doc_id: r.component_id for r in rows if r.doc_id is not None} == head
    assert sorted(r.doc_id for r in simhash.one_of_each(docs).collect()) == sorted(set(head.values()))
    assert simhash.one_of_each(none).count() == 0


def test_links_join_all_prints_within_two_bits(spark):
    dice = random.Random(3)
    start = dice.getrandbits(62)
    chain = [start]
    for _ in range(40):  # each two bits from the one before
        a, b = dice.sample(range(62), 2)
        chain.append(chain[-1] ^ 1 << a ^ 1 << b)
    prints = spark.createDataFrame([(i, p) for i, p in enumerate(dict.fromkeys(chain))], "doc_id long, fingerprint long")
    named = simhash._named(prints, 2).collect()
    assert {r.component_id for r in named} == {0}


def test_benchmark_windows_and_removal(spark, docs, none):
    item = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu"
    items = spark.createDataFrame([(1, item), (20, item), (3, "Short Item!"), (None, "no id here"), (4, None)], "item_id long, text string")
    texts = [f"x {item.upper()}, y", "alpha beta gamma delta epsilon zeta eta theta iota", "a short-item b; no id here", None, "kappa alpha beta gamma delta epsilon zeta eta theta iota kappa"]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for size in (2**20, 20):  # one pass and several
        got = [(r.n_words, r.n_hit, r["items"]) for r in benchmark.mark(df, items, block_bytes=size).orderBy("document.doc_id").collect()]
        assert got == [(14, 12, ["1", "20"]), (9, 0, []), (7, 5, ["3"]), (0, 0, []), (11, 10, ["1", "20"])]
    cut = [r.text for r in benchmark.decontaminate(df, items, remove="spans").orderBy("doc_id").collect()]
    assert cut[0] == "x \n, y" and cut[1] == texts[1] and cut[3] is None
    assert [r.doc_id for r in benchmark.decontaminate(df, items).collect()] == [1, 3]
    assert benchmark.decontaminate(none, items.limit(0)).columns == none.columns


def test_repeated_passages_match_brute_force(docs, none):
    got = {(r.doc_id, r.n_words, r.n_removed, r.text) for r in passages.without_repeats(docs, block_bytes=4000).collect()}
    seen, expected = set(), set()
    for row in sorted(docs.collect(), key=lambda r: (r.doc_id is None, r.doc_id)):
        words = (row.text or "").split()
        gone = [False] * len(words)
        for i in range(len(words) - 19):
            window = tuple(words[i : i + 20])
            if window in seen:
                gone[i : i + 20] = [True] * 20
            seen.add(window)
        expected.add((row.doc_id, len(words), sum(gone), " ".join(w for w, g in zip(words, gone) if not g)))
    assert got == expected
    assert passages.without_repeats(none).count() == 0


def test_piece_counts_match_greedy_search():
    dice = random.Random(9)
    for _ in range(60):
        pieces = {"".join(dice.choices("▁abü", k=dice.randint(1, 5))) for _ in range(16)}
        counter = wordpiece.PieceCounter(pieces)
        for _ in range(60):
            token = dice.choice(["", " "]) + "".join(dice.choices("abüc", k=dice.randint(1, 12)))
            word = token.replace(" ", "▁")
            at = n = 0
            while at < len(word):
                end = next((e for e in range(len(word), at, -1) if word[at:e] in pieces), None)
                n += 1 if end else len(word[at].encode())
                at = end or at + 1
            assert counter[token] == n, (pieces, token)


def test_token_counts_of_odd_rows(spark, none):
    chinese = "今天天气很好我们去公园散步吧"
    texts = [None, "", " \n", "the river", "the river", f"{chinese}。", "x" * 100_000, "the " * 50_000, "the, (river)"]
    df = spark.createDataFrame([(i, t, "mine") for i, t in enumerate(texts)], "doc_id long, text string, made string")
    rows = wordpiece.token_counts(df).orderBy("doc_id").collect()
    assert {r.made for r in rows} == {"mine"}
    assert [r.n_words for r in rows] == [0, 0, 0, 2, 2, len(chinese) + 1, 1, 50_000, 5]
    tokens = [r.n_tokens for r in rows]
    assert tokens[:5] == [0, 0, 0, 2, 2] and tokens[5] > len(chinese) and 10_000 < tokens[6] <= 100_001 and tokens[7] == 50_000
    assert wordpiece.token_counts(none).count() == 0


def test_licence_notices(spark, none):
    texts = ["Intro\nLicensed under the Apache License, version 2.0!\nmore", "Released under the MIT license.\nLicensed under CC BY-NC 4.0.", "the license of a driver", None, ""]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert [r["licences"] for r in licences.licences(df).orderBy("doc_id").collect()] == [["Apache-2.0"], ["CC-BY-NC-4.0", "MIT"], [], [], []]
    assert licences.licences(none).count() == 0


def test_licence_notices_over_several_lines_and_within_one(spark):
    full = {name: text for name, text in licences.TEMPLATES}  # the last of a name is its full text
    header = next(text for name, text in licences.TEMPLATES if name == "GPL-3.0" and "redistribute" in text)
    cases = [
        ("MIT", "Copyright (c) 2020 Somebody\n\n" + textwrap.fill(full["MIT"], 72)),
        ("BSD-3-Clause", textwrap.fill(full["BSD-3-Clause"], 72)),
        ("BSD-2-Clause", textwrap.fill(full["BSD-2-Clause"], 72)),
        ("GPL-3.0", "A tool.\n" + textwrap.indent(textwrap.fill(header, 60), " * ") + "\nint main"),
        ("MIT", "The code of this small tool is released under the MIT License. See the file for more."),
        (None, "A driver needs a license. The software of the car is free to use, and the permission is granted under the usual conditions."),
    ]
    df = spark.createDataFrame([(i, t) for i, (_, t) in enumerate(cases)], "doc_id long, text string")
    assert [r.licence for r in licences.licences(df).orderBy("doc_id").collect()] == [name for name, _ in cases]


def test_each_licence_and_version_is_told_from_its_kin(spark):
    gnu = "This {} is free software; you can redistribute it and/or modify it under the terms of the GNU {} General Public License as published by the Free Software Foundation; either version {} of the License, or (at your option) any later version."
    cases = [
        ("CC-BY-SA-3.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 3.0 Unported License."),
        ("CC-BY-SA-3.0", "Text licensed under CC BY-SA 3.0."),
        ("CC-BY-NC-SA-4.0", "Licensed under CC BY-NC-SA 4.0."),
        ("CC-BY-NC-SA-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License."),
        ("Apache-1.1", "Licensed under the Apache License, Version 1.1 (the \"License\"); you may not use this file except in compliance with the License."),
        ("Apache-1.1", "Licensed under the Apache License, Version 1.1."),
        ("LGPL-2.1", gnu.format("library", "Lesser", "2.1")),
        ("AGPL-3.0", gnu.format("program", "Affero", "3")),
        ("GPL-2.0", gnu.format("program", "", "2")),
        ("GPL-3.0", gnu.format("program", "", "3")),
    ]
    df = spark.createDataFrame([(i, t) for i, (_, t) in enumerate(cases)], "doc_id long, text string")
    assert [r["licences"] for r in licences.licences(df).orderBy("doc_id").collect()] == [[name] for name, _ in cases]


def test_similarity_matches_every_stretch_compared(spark):
    dice = random.Random(8)
    said = lambda n: " ".join(dice.choices("oak elm fir ash yew".split(), k=n))
    pairs = lambda text: [tuple(p) for p in zip(text.split(), text.split()[1:])]
    for _ in range(4):
        template = said(9)
        texts = [" ".join([said(dice.randint(0, 9)), *(w for w in template.split() if dice.random() < 0.9), said(5)]) for _ in range(40)]
        known = set(pairs(template))
        best = []
        for text in texts:
            steps = pairs(text)
            stretches = [set(steps[i:j]) for i in range(len(steps)) for j in range(i + 1, min(len(steps), i + 2 * len(template.split())) + 1)]
            best.append(max(2 * len(s & known) / (len(s) + len(known)) for s in stretches))
        got = licences.licences(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), [("X", template)]).orderBy("doc_id").collect()
        for r, most in zip(got, best):
            assert (r.similarity is not None) == (most >= 0.8)
            assert r.similarity is None or 0.8 <= r.similarity <= most + 1e-9


# Insults, plain and disguised, are made up for the test.
def test_disguised_words_are_restored_and_scored(spark, none):
    dice = random.Random(2)
    plain = "we walked along the river and talked about the weather with another friend from town and you".split()
    rows = [(i, " ".join(dice.choices(plain, k=30)) + (" you idiot" if i % 3 == 0 else ""), int(i % 3 == 0)) for i in range(240)]
    odd = [(1000, "you 1d10t"), (1001, "an i d i o t"), (1002, "idiiiiot"), (1003, "the river"), (1004, None), (1005, "")]
    df = spark.createDataFrame([r[:2] for r in rows] + odd, "doc_id long, text string")
    labels = spark.createDataFrame([(r[0], r[2]) for r in rows], "doc_id long, toxic int")
    score = {r.doc_id: r.score for r in toxicity.toxicity(df, labels).collect()}
    assert all((score[i] >= 0.5) == bool(toxic) for i, _, toxic in rows)
    assert [score[i] >= 0.5 for i, _ in odd] == [True, True, True, False, False, False]
    assert toxicity.toxicity(none, labels.limit(0)).count() == 0


def character_model(text: str) -> toxicity.CharacterModel:
    return toxicity.CharacterModel(Counter(toxicity.CharacterModel.codes([text] * 50).tolist()))


# Insults are made up for the test.
def test_words_disguised_up_to_their_end_are_restored():
    reader = toxicity.Reader(character_model("you are an idiot and a fool full of shit what an ass he is"))
    for written, word in {"1d107": "idiot", "idio7": "idiot", "f001": "fool", "5h17": "shit", "a$$": "ass", "(1d10t!)": "idiot", "f00l!!": "fool"}.items():
        assert word in reader.words(f"you {written} there"), written


# Insults are made up for the test.
def test_doubled_and_separated_letters_are_restored():
    reader = toxicity.Reader(character_model("you are an idiot and a fool full of shit what an ass he is"))
    forms = {"idioot": "idiot", "iddiot": "idiot", "a s s": "ass", "a.s.s": "ass", "i/d/i/o/t": "idiot", "i\u200bd\u200biot": "idiot", "id*ot": "idiot", "i*d*i*o*t": "idiot", "sshit": "shit"}
    knowing = toxicity.Reader(reader.model, {"idiot", "ass", "shit"})
    for written, word in forms.items():
        assert word in reader.words(f"you {written} there"), written
        assert word in knowing.words(f"you {written} there"), written


def test_decoding_finds_the_likeliest_reading():
    from itertools import product
    from math import isclose

    model = character_model("the cat sat on a mat and ate the tart that the cat had")
    letters = lambda char: [(c, toxicity.DISGUISED) for c in toxicity.DISGUISES.get(char, "")] + ([(char, 0.0)] if char.isalpha() else [])

    def likelihood(word: str) -> float:
        codes = [0, 0, 0, *(ord(c) - 96 for c in word), 0]
        return float(sum(model.log[tuple(codes[i : i + 4])] for i in range(len(codes) - 3)))

    for written in ("c4t", "7h3", "m@t", "t4r7", "tthat", "maat", "h*d", "a73", "1l1"):
        options = []
        for i, char in enumerate(written):
            echo = i > 0 and written[i - 1] == char
            options.append(letters(char) + ([("", toxicity.REPEATED)] if echo else []))
        readings = {}
        for path in product(*options):
            word = "".join(c for c, _ in path)
            readings[word] = max(readings.get(word, -1e9), sum(cost for _, cost in path) + likelihood(word))
        assert isclose(readings[toxicity.restore(written, model)], max(readings.values()), rel_tol=1e-5), written


# Insults are made up for the test.
def test_inflected_insults_count_in_long_texts():
    dice = random.Random(12)
    prose = [" ".join("".join(dice.choices("abcdefghij", k=6)) for _ in range(n)) for n in (30, 10_000)]
    reader = toxicity.Reader(character_model("the river"), {"idiot*"})
    scorer = toxicity.Scorer({"idiot*": 6.0}, -3.0)
    for text in prose:
        assert scorer.score(reader.words(f"{text} idiotic idiots")) > 0.5 > scorer.score(reader.words(text))


# Insults are made up for the test.
def test_words_anywhere_in_a_long_spaced_text_are_restored():
    model = character_model("we went along the river and you idiot fell in")
    for n in range(50, 70):
        text = ("wewentalongtheriver" * 9)[:n] + "youidiotfellin"
        assert "idiot" in toxicity.Reader(model).words(" ".join(text)), n


# The words stand for insults and are made up for the test.
def test_every_word_with_evidence_has_a_weight(spark):
    name = lambda i: "".join("abcdefghij"[int(d)] for d in f"{i:04d}")
    rows = [(i, " ".join("z" + name(i // 2 * 10 % 1200 + k) for k in range(10)) if i % 2 else "the river", i % 2) for i in range(7200)]
    df = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = character_model("the river")
    scorer = toxicity.learn(df.select("doc_id", "text"), df.select("doc_id", "toxic"), model, evidence=5.0)
    assert {"z" + name(i) for i in range(1200)} <= scorer.weights.keys()
    reader = toxicity.Reader(model)
    assert scorer.score(reader.words(rows[1][1])) > 0.5 > scorer.score(reader.words("the river"))


def test_languages_of_mixed_text(spark, docs, none):
    dice = random.Random(4)
    stems = {"en": ["thing", "other", "with", "about"], "de": ["schon", "über", "keit", "nicht"]}
    text = lambda lang: " ".join("".join(dice.choices(stems[lang], k=dice.randint(1, 2))) for _ in range(40))
    rows = [(i, text("de" if i % 2 else "en"), "de" if i % 2 else "en") for i in range(200)]
    df = spark.createDataFrame(rows + [(900, None, "en"), (901, "12 + 3", "de"), (902, text("de") + " " + text("en") + " " + text("en"), None)], "doc_id long, text string, lang string")
    got = {r.doc_id: (r.lang_pred, r.score) for r in language.predict(df.select("doc_id", "text"), language.learn(df)).collect()}
    assert all(got[i][0] == lang for i, _, lang in rows)
    assert got[900] == got[901] == ("und", 0.0)
    assert got[902][0] == "en" and 0.5 < got[902][1] < 0.8
    assert {r.lang_pred for r in language.predict(docs.limit(3), language.learn(none)).collect()} == {"und"}


def test_long_texts_are_labelled_in_parts(spark, monkeypatch):
    df = spark.createDataFrame([(i, ("the other thing " if i % 2 else "nicht schon wieder ") * 20, "en" if i % 2 else "de", "mine") for i in range(60)], "doc_id long, text string, lang string, made string")
    model = language.learn(df, longest=100)
    texts = ["the other thing " * 500, "x" * 3000, None, "nicht " * 400 + "thing " * 1000]
    whole, n = language._summed(texts, model)
    monkeypatch.setattr(language, "CHUNK", 700)
    assert all(len(p) <= 700 for t in texts for p in language._parts(t or ""))
    parts, m = language._summed(texts, model)
    assert n.tolist() == [1500, 1, 0, 1400] and m.tolist() == [1500, 5, 0, 1400]  # a word without end is cut
    assert abs(whole[[0, 3]] - parts[[0, 3]]).max() < 3
    assert {r.made for r in language.predict(df, model).collect()} == {"mine"}


def test_forward_backward_is_exact():
    import numpy as np

    dice = np.random.default_rng(0)
    scores, moves = dice.normal(size=(150, 3)), dice.normal(size=(3, 3))
    doc = np.repeat([0, 2], [149, 1])
    got = language.marginals(scores, moves, doc)
    emit, move = np.exp(scores[:149]), np.exp(moves)
    ahead, behind = [np.full(3, 1 / 3)], [np.ones(3)]
    for e in emit:
        ahead.append((ahead[-1] @ move) * e / ((ahead[-1] @ move) * e).sum())
    for e in emit[:0:-1]:
        behind.append(move @ (e * behind[-1]) / (move @ (e * behind[-1])).sum())
    both = np.array(ahead[1:]) * np.array(behind[::-1])
    assert np.allclose(got[:149], both / both.sum(axis=1, keepdims=True))


def test_a_fifth_is_held_out(spark):
    share = spark.range(5000).select(folds.held_out("id").cast("int").alias("h")).groupBy().avg("h").first()[0]
    assert 0.15 < share < 0.25
