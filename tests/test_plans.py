"""Physical plans: column pruning at the scan, no Python, no shuffle in extraction."""

from __future__ import annotations

import re

import pytest

from mailsift.plans import messages, metadata

from datasets import dataset


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _read_schema(plan: str) -> set[str]:
    found = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    assert found, plan
    return {field.split(":")[0] for field in found[0].split(",")}


@pytest.mark.parametrize(
    "job, columns",
    [
        (messages.extract_messages, {"row_id", "Email_Subject", "Email_Content", "Label"}),
        (messages.split_headers, {"row_id", "Email_Content"}),
        (messages.extract_urls, {"row_id", "Email_Content"}),
        (metadata.fill_constant, {"record_id", "Closing_Remarks", "Sender_Email"}),
    ],
)
def test_scan_reads_only_needed_columns(spark, job, columns):
    assert _read_schema(_plan(job(spark, dataset("sf0.01")))) == columns


@pytest.mark.parametrize("job", [messages.extract_messages, messages.messages_audit, messages.messages_run_summary])
def test_extraction_runs_in_the_jvm(spark, job):
    plan = _plan(job(spark, dataset("sf0.01")))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_metadata_cleaning_is_a_projection_after_the_modes(spark):
    plan = _plan(metadata.clean_metadata(spark, dataset("sf0.01")))
    assert "Join" not in plan and "EvalPython" not in plan
    # The only exchange allowed is the round-robin spread of a scan that
    # has fewer partitions than cores; nothing is shuffled by key.
    exchanges = re.findall(r"Exchange (\w+)", plan)
    assert set(exchanges) <= {"RoundRobinPartitioning"}, plan
