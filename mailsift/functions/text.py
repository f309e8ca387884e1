"""Whitespace, blank and capitalisation helpers built from Spark expressions.

Python's ``str.strip`` removes 29 characters, not the ASCII set that Spark's
``trim`` removes. The jobs in this package reproduce Python's notion of
whitespace everywhere, so every strip goes through :func:`strip_ws`.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The 29 characters Python's str.isspace() accepts: tab, LF, VT, FF, CR,
# the four information separators, space, NEL, no-break space, ogham space,
# the eleven spaces U+2000..U+200A, line and paragraph separators, narrow
# no-break space, medium mathematical space and ideographic space.
WHITESPACE_CHARS = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f\x20\x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# The same set written for a regex character class (Java and RE2 syntax).
WS_CLASS = (
    r"\x09-\x0d\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}"
    r"\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}"
)


def strip_ws(c: Column) -> Column:
    """Remove Python whitespace from both ends of a string column."""
    return F.btrim(c, F.lit(WHITESPACE_CHARS))


def lf_newlines(c: Column) -> Column:
    """Translate CRLF and lone CR to LF, as a text-mode file reader does."""
    return F.regexp_replace(c, r"\r\n?", "\n")


def is_blank(c: Column) -> Column:
    """True when a value is null or empty after converting to text and stripping.

    Numbers are read as their decimal text, so ``0`` is not blank.
    """
    return F.coalesce(strip_ws(c.cast("string")), F.lit("")) == F.lit("")


def capitalize_first(c: Column) -> Column:
    """Upper-case the first character and keep the rest as it is."""
    return F.concat(F.upper(F.substring(c, 1, 1)), F.substring(c, 2, 2147483647))
