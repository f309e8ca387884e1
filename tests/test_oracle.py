"""Each job against the SQL stating its result, run by DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt

import duckdb
import pytest

from mailsift.plans import messages, messages_sql, metadata, metadata_sql

from datasets import dataset

CASES = {
    "extract_messages": (messages.extract_messages, messages_sql.EXTRACT_MESSAGES_SQL),
    "extract_features": (messages.extract_features, messages_sql.EXTRACT_MESSAGES_SQL),
    "split_headers": (messages.split_headers, messages_sql.SPLIT_HEADERS_SQL),
    "parse_date_parts": (messages.parse_date_parts, messages_sql.PARSE_DATE_PARTS_SQL),
    "extract_urls": (messages.extract_urls, messages_sql.EXTRACT_URLS_SQL),
    "summarize_urls": (messages.summarize_urls, messages_sql.SUMMARIZE_URLS_SQL),
    "extract_sender_domain": (messages.extract_sender_domain, messages_sql.EXTRACT_SENDER_DOMAIN_SQL),
    "messages_audit": (messages.messages_audit, messages_sql.MESSAGES_AUDIT_SQL),
    "incomplete_rows": (messages.incomplete_rows, messages_sql.MESSAGES_AUDIT_SQL),
    "run_summary": (messages.run_summary, messages_sql.MESSAGES_RUN_SUMMARY_SQL),
    "features_preview": (messages.features_preview, messages_sql.FEATURES_PREVIEW_SQL),
    "feature_blank_profile": (messages.feature_blank_profile, messages_sql.FEATURE_BLANK_PROFILE_SQL),
    "feature_missing_profile": (messages.feature_missing_profile, messages_sql.FEATURE_MISSING_PROFILE_SQL),
    "write_csv": (messages.write_csv, messages_sql.EXTRACT_MESSAGES_SQL),
    "write_with_audit": (messages.write_with_audit, messages_sql.MESSAGES_AUDIT_SQL),
    "extract_then_clean": (messages.extract_then_clean, messages_sql.EXTRACT_THEN_CLEAN_SQL),
    "nullify_load_tokens": (metadata.nullify_load_tokens, metadata_sql.NULLIFY_LOAD_TOKENS_SQL),
    "nullify_category_tokens": (metadata.nullify_category_tokens, metadata_sql.NULLIFY_CATEGORY_TOKENS_SQL),
    "nullify_text_tokens": (metadata.nullify_text_tokens, metadata_sql.NULLIFY_TEXT_TOKENS_SQL),
    "fill_constant": (metadata.fill_constant, metadata_sql.FILL_CONSTANT_SQL),
    "clean_text": (metadata.clean_text, metadata_sql.CLEAN_TEXT_SQL),
    "coerce_timestamp": (metadata.coerce_timestamp, metadata_sql.COERCE_TIMESTAMP_SQL),
    "impute_timestamp_mode": (metadata.impute_timestamp_mode, metadata_sql.IMPUTE_TIMESTAMP_MODE_SQL),
    "impute_category_mode": (metadata.impute_category_mode, metadata_sql.IMPUTE_CATEGORY_MODE_SQL),
    "missing_profile": (metadata.missing_profile, metadata_sql.MISSING_PROFILE_SQL),
    "drop_columns": (metadata.drop_columns, metadata_sql.DROP_COLUMNS_SQL),
    "clean_metadata": (metadata.clean_metadata, metadata_sql.CLEAN_METADATA_SQL),
    "metadata_missing_report": (metadata.metadata_missing_report, metadata_sql.METADATA_MISSING_REPORT_SQL),
    "preview": (metadata.preview, metadata_sql.PREVIEW_SQL),
    "infer_types": (metadata.infer_types, metadata_sql.INFER_TYPES_SQL),
}


def _norm(value):
    if isinstance(value, float):
        return round(value, 9)
    if isinstance(value, list):
        return tuple(value)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    return value


def _rows(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


def duckdb_rows(folder: str, sql: str):
    con = duckdb.connect()
    for table in ("mail_messages", "mail_metadata"):
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{folder}/{table}.parquet')")
    return con.execute(sql).fetchall()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_its_sql(spark, name, folder):
    job, sql = CASES[name]
    path = dataset(folder)
    got = _rows(job(spark, path).collect())
    expected = _rows(duckdb_rows(path, sql))
    assert len(got) == len(expected)
    assert got == expected
