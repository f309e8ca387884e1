"""Regular expressions for the message parser.

All patterns are Java regex syntax, evaluated inside Spark's ``regexp_*``
expressions. Possessive quantifiers keep the matcher from backtracking on
long inputs.
"""

from __future__ import annotations

from mailsift.functions.text import WS_CLASS

# An http or https link: a lower-case scheme, then one or more of '!' and the
# ASCII ranges U+0024..U+005F and a-z. The range '$-_' covers digits, capitals
# and most punctuation; a link stops at whitespace, '"', '#', '`', '{', '|',
# '}', '~' and any non-ASCII character.
URL_PATTERN = r"https?://[!$-_a-z]+"

# The host of a link: what follows the scheme and a user name up to an '@'.
LINK_HOST_PATTERN = r"\Ahttps?://(?:[^/?]*@)?([A-Za-z0-9._\-]*)"

# The leading header block: any run of blank space and lines starting with
# from:, date:, to: or attachment: (any case, after leading whitespace).
HEADER_BLOCK_PATTERN = (
    r"\A(?:[" + WS_CLASS + r"]*+(?i:from|date|to|attachment):[^\n]*+)*+"
)


def last_field_pattern(prefix: str) -> str:
    """Pattern whose group 1 is the last line of a block starting with ``prefix``.

    The greedy lead-in makes the matcher settle on the last such line. The
    white space before the prefix holds no line break, so a run of blank lines
    is read once and not once for each of its lines.
    """
    return r"(?s)\A(?:.*\n)?[" + WS_CLASS + r"&&[^\n]]*+(" + prefix + r"[^\n]*)"


# Month-first and day-first dates: one or two ASCII digits for month and day
# (a one-digit day may carry one leading space when it comes second), and
# exactly four for the year.
MONTH_FIRST_DATE = r"^(1[0-2]|0?[1-9])/(3[01]|[12][0-9]|0?[1-9]| [1-9])/([0-9]{4})$"
DAY_FIRST_DATE = r"^(3[01]|[12][0-9]|0?[1-9])/(1[0-2]|0?[1-9])/([0-9]{4})$"

# The mail domain: the first run of ASCII letters, digits, dots and hyphens
# right after an '@'.
SENDER_DOMAIN_PATTERN = r"@([A-Za-z0-9.\-]+)"

# A mail address: what stands before an '@' with a domain (groups 1 and 2), back to
# white space, a bracket, quote, comma, colon, semicolon or another '@'.
_AROUND_ADDRESS = WS_CLASS + r'<>()\[\],;:"@'
SENDER_ADDRESS_PATTERN = rf"(?<![^{_AROUND_ADDRESS}])([^{_AROUND_ADDRESS}]*+)@([A-Za-z0-9.\-]+)"
