"""SQL (DuckDB dialect) stating what each metadata job returns, used as test oracles.

Each constant states what the job of the same name in
:mod:`mailsift.plans.metadata` returns, over a view named ``mail_metadata``
with the stored table's columns.
"""

from __future__ import annotations

from mailsift.functions.text import WS_CLASS
from mailsift.functions.tokens import CATEGORY_TOKENS, LOAD_TOKENS, TEXT_PLACEHOLDER, TEXT_TOKENS
from mailsift.plans.messages_sql import WS_SQL

# The stored metadata table's text columns, in table order.
METADATA_TEXT_COLUMNS = (
    "Sending_Date", "Sending_Time", "Day", "To", "Logo", "Sender_Name", "Closing_Remarks",
    "CoinedWord", "Sender_Email", "Sender_Title", "Url_Title", "Email_Content", "Recipients",
    "Open_Rate_", "Is_Bulk", "Campaign",
)
SCRUBBED = ("Closing_Remarks", "Sender_Email", "Sender_Title", "Url_Title")
DROPPED = ("To", "Logo", "Sender_Name")
PROFILED = tuple(c for c in METADATA_TEXT_COLUMNS if c != "Email_Content")


def _in_list(values) -> str:
    return "(" + ", ".join("'" + v.replace("'", "''") + "'" for v in values) + ")"


def _q(c: str) -> str:
    return '"' + c + '"'


LOADED_CTE = "loaded AS (SELECT record_id, " + ", ".join(
    f"CASE WHEN {_q(c)} IN {_in_list(LOAD_TOKENS)} THEN NULL ELSE {_q(c)} END AS {_q(c)}"
    for c in METADATA_TEXT_COLUMNS
) + " FROM mail_metadata)"

NULLIFY_LOAD_TOKENS_SQL = f"WITH {LOADED_CTE} SELECT * FROM loaded"


def _category(c: str) -> str:
    return f"CASE WHEN {_q(c)} IN {_in_list(CATEGORY_TOKENS)} THEN NULL ELSE {_q(c)} END"


NULLIFY_CATEGORY_TOKENS_SQL = (
    f"WITH {LOADED_CTE} SELECT record_id, {_category('Sending_Time')} AS Sending_Time, "
    f"{_category('Day')} AS Day FROM loaded"
)


def _folded(c: str) -> str:
    f = f"lower(trim({_q(c)}, {WS_SQL}))"
    return f"CASE WHEN {f} IN {_in_list(TEXT_TOKENS)} THEN NULL ELSE {f} END"


def _scrubbed(c: str) -> str:
    kept = f"regexp_replace({_folded(c)}, '[^a-z0-9{WS_CLASS}.,!?]', '', 'g')"
    return f"coalesce(upper(substr({kept}, 1, 1)) || substr({kept}, 2), '{TEXT_PLACEHOLDER}')"


NULLIFY_TEXT_TOKENS_SQL = f"WITH {LOADED_CTE} SELECT record_id, " + ", ".join(
    f"{_folded(c)} AS {c}" for c in SCRUBBED
) + " FROM loaded"

FILL_CONSTANT_SQL = (
    f"SELECT record_id, coalesce(Closing_Remarks, '{TEXT_PLACEHOLDER}') AS Closing_Remarks, "
    f"coalesce(Sender_Email, '{TEXT_PLACEHOLDER}') AS Sender_Email FROM mail_metadata"
)

CLEAN_TEXT_SQL = f"WITH {LOADED_CTE} SELECT record_id, " + ", ".join(
    f"{_scrubbed(c)} AS {c}" for c in SCRUBBED
) + " FROM loaded"


def _timestamp(c: str) -> str:
    full = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"
    day = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
    us = r"\A([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})\z"
    us_iso = (
        f"regexp_extract({c}, '{us}', 3) || '-' || lpad(regexp_extract({c}, '{us}', 1), 2, '0') "
        f"|| '-' || lpad(regexp_extract({c}, '{us}', 2), 2, '0')"
    )
    return (
        "coalesce("
        f"CASE WHEN regexp_matches({c}, '{full}') AND substr({c}, 1, 4) <> '0000' THEN try_cast({c} AS TIMESTAMP) END, "
        f"CASE WHEN regexp_matches({c}, '{day}') AND substr({c}, 1, 4) <> '0000' THEN try_cast({c} AS TIMESTAMP) END, "
        f"CASE WHEN regexp_matches({c}, '{us}') AND regexp_extract({c}, '{us}', 3) <> '0000' "
        f"THEN try_cast({us_iso} AS TIMESTAMP) END)"
    )


COERCE_TIMESTAMP_SQL = (
    f"SELECT record_id, Sending_Date AS raw, {_timestamp('Sending_Date')} AS sending_ts FROM mail_metadata"
)

IMPUTE_TIMESTAMP_MODE_SQL = f"""
WITH parsed AS (SELECT record_id, {_timestamp('Sending_Date')} AS ts FROM mail_metadata),
mode AS (SELECT ts FROM parsed WHERE ts IS NOT NULL GROUP BY ts ORDER BY count(*) DESC, ts LIMIT 1)
SELECT record_id, coalesce(ts, (SELECT ts FROM mode)) AS Sending_Date FROM parsed
"""


def _mode_of(table: str, c: str) -> str:
    return (
        f"(SELECT {c} FROM {table} WHERE {c} IS NOT NULL GROUP BY {c} "
        f"ORDER BY count(*) DESC, {c} LIMIT 1)"
    )


IMPUTE_CATEGORY_MODE_SQL = f"""
WITH {LOADED_CTE},
cat AS (SELECT record_id, {_category('Sending_Time')} AS Sending_Time, {_category('Day')} AS Day FROM loaded)
SELECT record_id,
  coalesce(Sending_Time, {_mode_of('cat', 'Sending_Time')}, 'Unknown') AS Sending_Time,
  coalesce(Day, {_mode_of('cat', 'Day')}, 'Unknown') AS Day
FROM cat
"""

MISSING_PROFILE_SQL = f"WITH {LOADED_CTE}\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, CAST(count(*) FILTER (WHERE {_q(c)} IS NULL) AS BIGINT) AS missing FROM loaded"
    for c in PROFILED
)

DROP_COLUMNS_SQL = "SELECT record_id, " + ", ".join(
    _q(c) for c in METADATA_TEXT_COLUMNS if c not in DROPPED
) + " FROM mail_metadata"

_CLEANED_CTES = f"""{LOADED_CTE},
prep AS (
  SELECT *, {_timestamp('Sending_Date')} AS ts,
    {_category('Sending_Time')} AS st, {_category('Day')} AS dy
  FROM loaded
),
cleaned AS (
  SELECT record_id,
    coalesce(ts, {_mode_of('prep', 'ts')}) AS Sending_Date,
    coalesce(st, {_mode_of('prep', 'st')}, 'Unknown') AS Sending_Time,
    coalesce(dy, {_mode_of('prep', 'dy')}, 'Unknown') AS Day,
    {_scrubbed('Closing_Remarks')} AS Closing_Remarks,
    CoinedWord,
    {_scrubbed('Sender_Email')} AS Sender_Email,
    {_scrubbed('Sender_Title')} AS Sender_Title,
    {_scrubbed('Url_Title')} AS Url_Title,
    Email_Content,
    CAST(Recipients AS BIGINT) AS Recipients,
    CAST(Open_Rate_ AS DOUBLE) AS Open_Rate_,
    CAST(Is_Bulk AS BOOLEAN) AS Is_Bulk,
    Campaign
  FROM prep
)"""

CLEAN_METADATA_SQL = f"WITH {_CLEANED_CTES} SELECT * FROM cleaned"

PREVIEW_SQL = f"WITH {_CLEANED_CTES} SELECT * FROM cleaned ORDER BY record_id LIMIT 5"

_AFTER = tuple(c for c in PROFILED if c not in DROPPED)

METADATA_MISSING_REPORT_SQL = f"""
WITH {_CLEANED_CTES},
before AS ({" UNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST(count(*) FILTER (WHERE {_q(c)} IS NULL) AS BIGINT) AS missing FROM loaded"
    for c in PROFILED)}),
after AS ({" UNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST(count(*) FILTER (WHERE {_q(c)} IS NULL) AS BIGINT) AS missing FROM cleaned"
    for c in _AFTER)})
SELECT coalesce(b.column_name, a.column_name) AS column_name, b.missing AS missing_before, a.missing AS missing_after
FROM before b FULL OUTER JOIN after a ON a.column_name = b.column_name
ORDER BY 1
"""


def _inferred(c: str) -> str:
    col = _q(c)
    integer = r"\A[+-]?[0-9]+\z"
    number = r"\A(?:[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|(?i:[+-]?(?:nan|inf|infinity)))\z"
    bools = "('True', 'False', 'TRUE', 'FALSE', 'true', 'false')"
    return (
        f"CASE WHEN count({col}) = 0 THEN 'string' "
        f"WHEN bool_and({col} IS NULL OR (regexp_matches({col}, '{integer}') AND try_cast({col} AS BIGINT) IS NOT NULL)) THEN 'bigint' "
        f"WHEN bool_and({col} IS NULL OR regexp_matches({col}, '{integer}')) THEN 'string' "
        f"WHEN bool_and({col} IS NULL OR (regexp_matches({col}, '{number}') AND try_cast({col} AS DOUBLE) IS NOT NULL)) THEN 'double' "
        f"WHEN bool_and({col} IS NULL OR {col} IN {bools}) THEN 'boolean' ELSE 'string' END"
    )


INFER_TYPES_SQL = f"WITH {LOADED_CTE}\nSELECT 1 AS position, 'record_id' AS column_name, 'bigint' AS inferred_type\n" + "".join(
    f"UNION ALL SELECT {i + 2}, '{c}', {_inferred(c)} FROM loaded\n" for i, c in enumerate(METADATA_TEXT_COLUMNS)
)
