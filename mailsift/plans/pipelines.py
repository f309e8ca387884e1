"""File-to-file jobs: raw-message CSV files to features, any CSV table to a cleaned table.

These are the batch jobs a data team schedules: each reads a folder of
CSV files, writes its outputs (overwriting), and returns what it counted.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession

from mailsift.operators.extract import extract_features
from mailsift.operators.infer import infer_and_cast
from mailsift.plans.messages import extract_then_clean_table
from mailsift.plans.rules import DEFAULT_RULES, CleaningRules, clean_table
from mailsift.sources import sinks
from mailsift.sources.csv_files import read_messages_csv, read_table_csv


def extract_pipeline(spark: SparkSession, src: str, out: str, audit: str) -> dict[str, int]:
    """Raw-message CSV files of any size under ``src`` to a feature CSV folder and an audit copy.

    Each row keeps its source file path and 1-based record number, so an
    audit row can be traced back to its file. Returns the total and
    incomplete record counts.
    """
    features = extract_features(read_messages_csv(spark, src), keep=("path", "record_no"))
    return sinks.write_with_audit(features, out, audit)


@dataclass
class CleanReport:
    """Where a cleaning job wrote its table and report."""

    cleaned_path: str
    comparison_path: str


def clean_pipeline(
    spark: SparkSession,
    src: str,
    out: str,
    report: str,
    rules: CleaningRules = DEFAULT_RULES,
    encoding: str = "ISO-8859-1",
) -> CleanReport:
    """Any CSV table under ``src`` to a cleaned CSV folder and a missing-value report.

    The table is loaded as ``encoding`` with NA tokens null, names are
    normalised, types inferred, then ``rules`` applied. The report (column,
    missing before, missing after) is written as CSV too.
    """
    loaded = infer_and_cast(read_table_csv(spark, src, encoding=encoding))
    result = clean_table(loaded, rules)
    sinks.write_csv(result.cleaned, out)
    sinks.write_csv(result.comparison, report)
    return CleanReport(out, report)


def extract_then_clean_pipeline(
    spark: SparkSession, src: str, out: str, report: str, rules: CleaningRules = DEFAULT_RULES
) -> CleanReport:
    """Raw-message CSV files to a cleaned feature table in one plan, with no intermediate file."""
    result = extract_then_clean_table(read_messages_csv(spark, src), rules, keys=("path", "record_no"))
    sinks.write_csv(result.cleaned, out)
    sinks.write_csv(result.comparison, report)
    return CleanReport(out, report)
