"""SQL (DuckDB dialect) stating what each message job returns, used as test oracles.

Each constant states in SQL what the job of the same name in
:mod:`mailsift.plans.messages` returns, over a view named ``mail_messages``.
The patterns are the ones in :mod:`mailsift.functions.patterns` with the
possessive quantifiers written as plain ones (RE2 has none; the result is
the same because nothing after them can match what they would give back).
"""

from __future__ import annotations

from mailsift.functions.patterns import DAY_FIRST_DATE, MONTH_FIRST_DATE, URL_PATTERN
from mailsift.functions.text import WHITESPACE_CHARS, WS_CLASS

WS_SQL = " || ".join(f"chr({ord(c)})" for c in WHITESPACE_CHARS)
HEAD_RE = r"\A(?:[" + WS_CLASS + r"]*(?i:from|date|to|attachment):[^\n]*)*"
FROM_RE = r"(?s)\A(?:.*\n)?[" + WS_CLASS + r"]*(from:[^\n]*)"
DATE_RE = r"(?s)\A(?:.*\n)?[" + WS_CLASS + r"]*(date:[^\n]*)"
MF_RE = MONTH_FIRST_DATE.replace("^", r"\A").replace("$", r"\z")
DF_RE = DAY_FIRST_DATE.replace("^", r"\A").replace("$", r"\z")


def _date_from(text: str, pattern: str, m: int, d: int) -> str:
    def part(g: int) -> str:
        return f"regexp_extract({text}, '{pattern}', {g})"

    return (
        f"CASE WHEN regexp_matches({text}, '{pattern}') AND {part(3)} <> '0000' THEN "
        f"try_cast({part(3)} || '-' || lpad({part(m)}, 2, '0') || '-' || lpad(trim({part(d)}), 2, '0') AS DATE) END"
    )


FEATURES_SQL = f"""
WITH src AS (
  SELECT row_id,
         coalesce(Email_Subject, '') AS title,
         coalesce(Label, '') AS label,
         regexp_replace(coalesce(Email_Content, ''), '\\r\\n?', chr(10), 'g') AS text
  FROM mail_messages
), headed AS (
  SELECT *, regexp_extract(text, '{HEAD_RE}', 0) AS head FROM src
), parsed AS (
  SELECT *,
    trim(replace(regexp_extract(lower(head), '{FROM_RE}', 1), 'from:', ''), {WS_SQL}) AS sender,
    trim(replace(regexp_extract(lower(head), '{DATE_RE}', 1), 'date:', ''), {WS_SQL}) AS date_str,
    regexp_extract_all(text, '{URL_PATTERN}') AS links,
    trim(substr(text, length(head) + 1), {WS_SQL}) AS body
  FROM headed
), dated AS (
  SELECT *, coalesce({_date_from(f"trim(date_str, {WS_SQL})", MF_RE, 1, 2)},
                     {_date_from(f"trim(date_str, {WS_SQL})", DF_RE, 2, 1)}) AS dt
  FROM parsed
), features AS (
  SELECT row_id,
    CAST(day(dt) AS INTEGER) AS day, CAST(month(dt) AS INTEGER) AS month, CAST(year(dt) AS INTEGER) AS year,
    array_to_string(links, '|') AS urls, CAST(len(links) AS INTEGER) AS url_count,
    regexp_extract(sender, '@([-.0-9A-Za-z]+)', 1) AS sender_domain,
    sender, title, body, label,
    date_str, links
  FROM dated
)"""



def _blank(c: str) -> str:
    return f"coalesce(trim(CAST({c} AS VARCHAR), {WS_SQL}), '') = ''"


FEATURE_NAMES = ("day", "month", "year", "urls", "url_count", "sender_domain", "sender", "title", "body", "label")
INCOMPLETE_SQL_PREDICATE = " OR ".join(_blank(c) for c in FEATURE_NAMES)
_FEATURE_LIST = ", ".join(FEATURE_NAMES)

EXTRACT_MESSAGES_SQL = f"{FEATURES_SQL}\nSELECT row_id, {_FEATURE_LIST} FROM features"
SPLIT_HEADERS_SQL = f"{FEATURES_SQL}\nSELECT row_id, sender, date_str, body FROM features"
PARSE_DATE_PARTS_SQL = f"{FEATURES_SQL}\nSELECT row_id, date_str, day, month, year FROM features"
EXTRACT_URLS_SQL = f"{FEATURES_SQL}\nSELECT row_id, links AS urls FROM features"
SUMMARIZE_URLS_SQL = f"{FEATURES_SQL}\nSELECT row_id, urls, url_count FROM features"
EXTRACT_SENDER_DOMAIN_SQL = f"{FEATURES_SQL}\nSELECT row_id, sender, sender_domain FROM features"
MESSAGES_AUDIT_SQL = (
    f"{FEATURES_SQL}\nSELECT row_id, {_FEATURE_LIST} FROM features WHERE {INCOMPLETE_SQL_PREDICATE}"
)
MESSAGES_RUN_SUMMARY_SQL = (
    f"{FEATURES_SQL}\nSELECT CAST(count(*) AS BIGINT) AS total_rows, "
    f"CAST(count(*) FILTER (WHERE {INCOMPLETE_SQL_PREDICATE}) AS BIGINT) AS incomplete_rows FROM features"
)
FEATURES_PREVIEW_SQL = f"{FEATURES_SQL}\nSELECT row_id, {_FEATURE_LIST} FROM features ORDER BY row_id LIMIT 5"
FEATURE_BLANK_PROFILE_SQL = f"{FEATURES_SQL}\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, CAST(count(*) FILTER (WHERE {_blank(c)}) AS BIGINT) AS blank FROM features"
    for c in FEATURE_NAMES
)
FEATURE_MISSING_PROFILE_SQL = f"{FEATURES_SQL}\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS missing FROM features"
    for c in FEATURE_NAMES
)

# Load tokens nulled in the feature table's text columns; nothing else changes.
_LOAD_TOKENS_SQL = (
    "('na','NA','Unknown','','N/A','n/a','#N/A','#N/A N/A','#NA','<NA>','NULL','null','None',"
    "'NaN','nan','-NaN','-nan','1.#IND','-1.#IND','1.#QNAN','-1.#QNAN')"
)
_TEXT_FEATURES = ("urls", "sender_domain", "sender", "title", "body", "label")
EXTRACT_THEN_CLEAN_SQL = f"{FEATURES_SQL}\nSELECT row_id, day, month, year, " + ", ".join(
    f"CASE WHEN {c} IN {_LOAD_TOKENS_SQL} THEN NULL ELSE {c} END AS {c}" if c != "urls" else
    f"CASE WHEN urls IN {_LOAD_TOKENS_SQL} THEN NULL ELSE urls END AS urls, url_count"
    for c in _TEXT_FEATURES
) + " FROM features"
