"""Cleaning, imputation and type inference on small hand-made tables."""

from __future__ import annotations

import datetime as dt

import pytest

from mailsift.functions.tokens import LOAD_TOKENS
from mailsift.operators import clean as cl
from mailsift.operators import impute as im
from mailsift.operators.infer import infer_types
from mailsift.operators.quality import compare_missing, missing_profile
from mailsift.plans.rules import DEFAULT_RULES, CleaningRules, clean_table, load_tokens_to_null

TEXT_CASES = [
    ("  BEST Regards! ", "Best regards!"),
    (None, "No data provided"),
    (" No Data ", "No data provided"),
    ("John_D@Example.com", "Johndexample.com"),
    ("***", ""),
    ("- Thanks", " thanks"),
    ("(none)", "None"),
    ("unknown", "Unknown"),
    ("Élan. VITAL", "Lan. vital"),
    ("a\xa0b", "A\xa0b"),
    ("NIL", "No data provided"),
    ("Merci, André!", "Merci, andr!"),
]


def test_clean_text_cases(spark):
    df = spark.createDataFrame([(c,) for c, _ in TEXT_CASES], "Closing_Remarks string")
    got = [r[0] for r in cl.clean_text(df, ["Closing_Remarks"]).collect()]
    assert got == [e for _, e in TEXT_CASES]


def test_single_column_scrub_matches_staged_scrub(spark):
    df = spark.createDataFrame([(c,) for c, _ in TEXT_CASES], "t string")
    one = [r[0] for r in df.select(cl.clean_text_expr(df["t"])).collect()]
    assert one == [e for _, e in TEXT_CASES]


def test_clean_text_is_not_idempotent(spark):
    df = spark.createDataFrame([("(none)",)], "t string")
    once = cl.clean_text(df, ["t"])
    twice = cl.clean_text(once, ["t"])
    assert once.first()[0] == "None" and twice.first()[0] == "No data provided"


def test_token_sets_match_isin(spark):
    from pyspark.sql import functions as F

    from mailsift.functions.columns import is_one_of, value_set

    df = spark.createDataFrame([("na",), ("",), (None,), ("NA ",), ("x",)], "t string")
    tokens = ("na", "")
    got = df.select(
        is_one_of(F.col("t"), value_set(tokens)).alias("set"),
        F.col("t").isin(*tokens).alias("isin"),
        is_one_of(F.col("t"), value_set(())).alias("none"),
    ).collect()
    assert [r["set"] for r in got] == [r["isin"] for r in got] == [True, True, None, False, False]
    assert [r["none"] for r in got] == [False, False, None, False, False]
    nulled = cl.nullify_tokens(df, ["t"], ())
    assert [r[0] for r in nulled.collect()] == ["na", "", None, "NA ", "x"]


def test_normalize_names():
    names = [" Sending Date ", "Coined.Word", "Url Title?", "a  b", "Open Rate (%)", "Is Bulk?"]
    assert cl.normalized_names(names) == ["Sending_Date", "CoinedWord", "Url_Title", "a__b", "Open_Rate_", "Is_Bulk"]


@pytest.mark.parametrize("names", [["a b", "a_b"], ["Day", "day "], ["x.y", "xy"]])
def test_name_collisions_fail_clearly(spark, names):
    with pytest.raises(cl.ColumnNameCollision, match="normalise"):
        cl.normalized_names(names)


def test_drop_is_exact_and_case_sensitive(spark):
    df = spark.createDataFrame([("a", "b", "c")], "to string, Logo string, Other string")
    assert cl.drop_columns(df).columns == ["to", "Other"]


def test_load_tokens(spark):
    df = spark.createDataFrame([(v,) for v in ["Unknown", "unknown", "N/A", "nil", "", " NA", "NaT"]], "c string")
    got = [r[0] for r in load_tokens_to_null(df).collect()]
    assert got == [None, "unknown", None, "nil", None, " NA", "NaT"]
    assert len(LOAD_TOKENS) == 21


def test_fill_constant_keeps_empty_strings(spark):
    df = spark.createDataFrame([(None,), ("",), ("N/A",)], "c string")
    assert [r[0] for r in cl.fill_constant(df, ["c"]).collect()] == ["No data provided", "", "N/A"]


def test_timestamp_formats(spark):
    raw = ["2024-01-05 10:11:12", "2024-01-05", "1/5/2024", "01/05/2024", "2024-02-30", "31.10.2023",
           "soon", "", None, "2024-01-05 24:00:00", "0000-01-01", "003/5/2024", " 2024-01-05"]
    df = spark.createDataFrame([(v,) for v in raw], "Sending_Date string")
    got = [r[0] for r in cl.coerce_timestamp(df).collect()]
    d = dt.datetime
    assert got == [d(2024, 1, 5, 10, 11, 12), d(2024, 1, 5), d(2024, 1, 5), d(2024, 1, 5)] + [None] * 9


def test_timestamp_mode_earliest_wins_and_all_null_stays(spark):
    df = spark.createDataFrame([(v,) for v in ["2024-01-02", "2024-01-01", "bad", None]], "Sending_Date string")
    got = [r[0] for r in im.impute_timestamp_mode(df).collect()]
    assert got == [dt.datetime(2024, 1, 2), dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 1)]
    empty = spark.createDataFrame([(None,), ("x",)], "Sending_Date string")
    assert [r[0] for r in im.impute_timestamp_mode(empty).collect()] == [None, None]


def test_category_mode_smallest_wins_and_fallback(spark):
    df = spark.createDataFrame([("9:00", None), ("10:00", None), ("NaT", None), (None, None)], "Sending_Time string, Day string")
    got = [tuple(r) for r in im.impute_category_mode(df).collect()]
    assert got == [("9:00", "Unknown"), ("10:00", "Unknown"), ("10:00", "Unknown"), ("10:00", "Unknown")]


def test_modes_do_not_depend_on_partitioning(spark):
    values = ["b"] * 50 + ["a"] * 50 + ["c"] * 49 + [None] * 10
    df = spark.createDataFrame([(v,) for v in values], "Day string")
    for parts in (1, 3, 8):
        assert im.column_modes(df.repartition(parts), ["Day"])["Day"][0] == "a"


def test_hot_value_is_counted_exactly(spark):
    df = spark.range(30000).selectExpr("CASE WHEN id % 3 = 0 THEN 'hot' ELSE CAST(id AS STRING) END AS Day")
    assert im.column_modes(df.repartition(8), ["Day"])["Day"][0] == "hot"


def test_infer_types(spark):
    df = spark.createDataFrame(
        [("5", "5", "5", "yes", "True", None), (None, "2.5", "1d", "no", "false", None), ("-7", "1e3", "2", "x", None, None)],
        "a string, b string, c string, d string, e string, f string",
    )
    assert infer_types(df) == {"a": "bigint", "b": "double", "c": "string", "d": "string", "e": "boolean", "f": "string"}


def test_compare_missing_marks_dropped_columns_null(spark):
    df = spark.createDataFrame([(None, "x", 1), (None, None, 2)], "To string, Day string, k long")
    result = clean_table(df, DEFAULT_RULES, keys=("k",))
    rows = {r.column_name: (r.missing_before, r.missing_after) for r in result.comparison.collect()}
    assert rows == {"To": (2, None), "Day": (1, 0)}


def test_feature_names_are_untouched_by_default_rules(spark):
    df = spark.createDataFrame([(None, "x"), (3, "")], "day int, sender string")
    result = clean_table(df, DEFAULT_RULES)
    assert [tuple(r) for r in result.cleaned.collect()] == [(None, "x"), (3, "")]
    assert sorted(result.missing_before.collect()) == sorted(result.missing_after.collect())


def test_rules_can_target_other_columns(spark):
    rules = CleaningRules(timestamp_columns=(), category_columns=("label",), drop=("urls",), text_columns=("title",))
    df = spark.createDataFrame([("A", "Hi!", "u"), (None, "***", "v"), ("A", None, "w")], "label string, title string, urls string")
    got = [tuple(r) for r in clean_table(df, rules).cleaned.collect()]
    assert got == [("A", "Hi!"), ("A", ""), ("A", "No data provided")]


def test_missing_profile_counts_only_nulls(spark):
    df = spark.createDataFrame([("", None, "x"), (None, None, "y")], "a string, b string, Email_Content string")
    assert [tuple(r) for r in missing_profile(df).collect()] == [("a", 1), ("b", 2)]
    before = missing_profile(df)
    assert [tuple(r) for r in compare_missing(before, before).collect()] == [("a", 1, 1), ("b", 2, 2)]


# Generated cells mix tokens, padding, case, punctuation and non-ASCII letters.
CELL_PIECES = ["", " ", "NA", "na", "N/A", "nil", "None", "(none)", "***", "- Thanks", "BEST Regards!",
               "Élan", "\xa0x\xa0", "a@b.example", "No Data", "12", "3.5", "true", "TRUE", "yes", "İstanbul", "ß"]


def test_metadata_cleaning_does_not_depend_on_partitioning(spark):
    from mailsift.plans.metadata import clean_metadata_table
    from mailsift.sources.tables import read_table

    from datasets import dataset

    raw = read_table(spark, dataset("odd"), "mail_metadata")
    one, many = clean_metadata_table(raw.coalesce(1)), clean_metadata_table(raw.repartition(7))
    assert one.cleaned.schema == many.cleaned.schema
    assert one.cleaned.exceptAll(many.cleaned).count() == 0 and many.cleaned.exceptAll(one.cleaned).count() == 0
    assert one.comparison.collect() == many.comparison.collect()
