"""Message extraction: raw subject, content and label to the feature record.

Each step is available twice: as a Column builder (``*_expr``) for composing
one projection, and as a ``DataFrame -> DataFrame`` operator that adds its
columns. ``extract_features`` composes all steps into a single projection,
so the whole extraction is one narrow stage: no shuffle, no Python, and
whole-stage code generation over the scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailsift.functions.columns import col
from mailsift.functions.patterns import (
    DAY_FIRST_DATE,
    HEADER_BLOCK_PATTERN,
    MONTH_FIRST_DATE,
    SENDER_DOMAIN_PATTERN,
    URL_PATTERN,
    last_field_pattern,
)
from mailsift.functions.text import lf_newlines, strip_ws

# The ten feature columns, in output order.
FEATURE_COLUMNS = (
    "day", "month", "year", "urls", "url_count",
    "sender_domain", "sender", "title", "body", "label",
)

# The raw-message columns extraction reads.
MESSAGE_COLUMNS = ("Email_Subject", "Email_Content", "Label")


def normalized_text_expr(c: Column) -> Column:
    """Null as '' and CRLF or CR as LF: how a text-mode CSV reader hands over a field."""
    return lf_newlines(F.coalesce(c, F.lit("")))


def header_block_expr(content: Column) -> Column:
    """The leading run of blank lines and from:/date:/to:/attachment: lines."""
    return F.regexp_extract(content, HEADER_BLOCK_PATTERN, 0)


def header_value_expr(head: Column, name: str) -> Column:
    """Value of the last ``name:`` line of a header block, lower case, '' if none.

    Every occurrence of ``name:`` in that line is removed, not only the
    leading one; an empty last line wins over earlier ones.
    """
    prefix = name.lower() + ":"
    line = F.regexp_extract(F.lower(head), last_field_pattern(prefix), 1)
    return strip_ws(F.replace(line, F.lit(prefix), F.lit("")))


def body_expr(content: Column, head: Column) -> Column:
    """Everything after the header block, stripped, case and inner spacing kept."""
    return strip_ws(content.substr(F.length(head) + 1, F.length(content) + 1))


def _shaped_date(text: Column, pattern: str, m: int, d: int) -> Column:
    """Date from ``text`` when it has the given shape and is a real calendar day."""
    year = F.regexp_extract(text, pattern, 3)
    month = F.regexp_extract(text, pattern, m)
    day = F.trim(F.regexp_extract(text, pattern, d))
    ts = F.try_make_timestamp_ntz(
        year.cast("int"), month.cast("int"), day.cast("int"), F.lit(0), F.lit(0), F.lit(0)
    )
    return F.when(text.rlike(pattern) & (year != F.lit("0000")), F.to_date(ts))


def date_expr(date_str: Column) -> Column:
    """Month-first, else day-first, M/D/YYYY date; null when neither is a real date."""
    text = strip_ws(date_str)
    return F.coalesce(
        _shaped_date(text, MONTH_FIRST_DATE, 1, 2),
        _shaped_date(text, DAY_FIRST_DATE, 2, 1),
    )


def urls_expr(content: Column) -> Column:
    """Every http(s) link in the text, left to right, duplicates kept."""
    return F.regexp_extract_all(content, F.lit(URL_PATTERN), 0)


def sender_domain_expr(sender: Column) -> Column:
    """First run of letters, digits, dots and hyphens after an '@', else ''."""
    return F.regexp_extract(sender, SENDER_DOMAIN_PATTERN, 1)


def split_headers(
    df: DataFrame,
    col_name: str = "Email_Content",
    sender: str = "sender",
    date_str: str = "date_str",
    body: str = "body",
) -> DataFrame:
    """Add sender, raw date text and body taken from the leading header block."""
    content = normalized_text_expr(col(col_name))
    head = header_block_expr(content)
    return df.withColumns(
        {
            sender: header_value_expr(head, "from"),
            date_str: header_value_expr(head, "date"),
            body: body_expr(content, head),
        }
    )


def parse_date_parts(df: DataFrame, col_name: str = "date_str") -> DataFrame:
    """Add day, month and year; all three are null when the text is no date."""
    date = date_expr(col(col_name))
    return df.withColumns(
        {
            "day": F.dayofmonth(date),
            "month": F.month(date),
            "year": F.year(date),
        }
    )


def extract_urls(df: DataFrame, col_name: str = "Email_Content", out: str = "urls") -> DataFrame:
    """Add the array of links found anywhere in the message, headers included."""
    return df.withColumn(out, urls_expr(normalized_text_expr(col(col_name))))


def summarize_urls(df: DataFrame, col_name: str = "urls") -> DataFrame:
    """Replace the link array with a pipe-joined string and add its length."""
    links = col(col_name)
    return df.withColumns(
        {"url_count": F.size(links), col_name: F.array_join(links, "|")}
    ).select(*[c for c in df.columns], "url_count")


def extract_sender_domain(df: DataFrame, col_name: str = "sender") -> DataFrame:
    """Add the sender's mail domain."""
    return df.withColumn("sender_domain", sender_domain_expr(col(col_name)))


def extract_features(
    df: DataFrame,
    keep: Sequence[str] = (),
    subject: str = "Email_Subject",
    content: str = "Email_Content",
    label: str = "Label",
) -> DataFrame:
    """Project raw messages to ``keep`` plus the ten feature columns.

    Missing subject, content or label count as ''. Title and label are kept
    unchanged; sender and domain are lower case; the body keeps its case.
    The work is staged in projections (text; header block; sender, date
    text, links and body; date; the record). Catalyst keeps the stages apart because
    their values are used more than once, so every regular expression runs
    once per row, and all three stages share one generated code stage.
    """
    keys = [col(k).alias(f"_k{i}") for i, k in enumerate(keep)]
    kept = [f"_k{i}" for i in range(len(keep))]
    text = df.select(
        *keys,
        F.coalesce(col(subject), F.lit("")).alias("_title"),
        F.coalesce(col(label), F.lit("")).alias("_label"),
        normalized_text_expr(col(content)).alias("_text"),
    )
    headed = text.select(*kept, "_title", "_label", "_text", header_block_expr(F.col("_text")).alias("_head"))
    parsed = headed.select(
        *kept,
        "_title",
        "_label",
        header_value_expr(F.col("_head"), "from").alias("_sender"),
        header_value_expr(F.col("_head"), "date").alias("_date_text"),
        urls_expr(F.col("_text")).alias("_links"),
        body_expr(F.col("_text"), F.col("_head")).alias("_body"),
    )
    dated = parsed.select(
        *kept, "_title", "_label", "_sender", "_links", "_body",
        date_expr(F.col("_date_text")).alias("_date"),
    )
    return dated.select(
        *[F.col(k).alias(name) for k, name in zip(kept, keep)],
        F.dayofmonth("_date").alias("day"),
        F.month("_date").alias("month"),
        F.year("_date").alias("year"),
        F.array_join("_links", "|").alias("urls"),
        F.size("_links").alias("url_count"),
        sender_domain_expr(F.col("_sender")).alias("sender_domain"),
        F.col("_sender").alias("sender"),
        F.col("_title").alias("title"),
        F.col("_body").alias("body"),
        F.col("_label").alias("label"),
    )
