"""Secret scan: passwords, keys and tokens that must not reach a training corpus.

An Aho-Corasick automaton finds the keywords that secrets begin with in one pass.
Only there is a pattern tried, anchored at the hit. Tokens that carry their own
checksum count only if it is right, so that look-alikes in prose and sample code
are left alone.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from collections.abc import Callable, Iterator
from functools import cache

import ahocorasick
import pandas as pd
import pyspark.sql.functions as F
from pyspark.sql import DataFrame

from mailsift.llm.common import bound_arrow_batches

BASE58 = "123456789ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijkmnopqrstuvwxyz"
BASE62 = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"


def _number(text: str, digits: str) -> int:
    out = 0
    for char in text:
        out = out * len(digits) + digits.index(char)
    return out


def crc_is_right(token: str) -> bool:
    """The last six characters are the CRC-32 of the thirty before them, in base 62."""
    return zlib.crc32(token[-36:-6].encode()) == _number(token[-6:], BASE62)


def base58_is_right(token: str) -> bool:
    """The last four of 82 bytes begin the doubled SHA-256 of the others."""
    number = _number(token, BASE58)
    if number >= 256**82:
        return False
    raw = number.to_bytes(82, "big")
    return hashlib.sha256(hashlib.sha256(raw[:-4]).digest()).digest()[:4] == raw[-4:]


#: Fewest hexadecimal digits of a key.
HEX_DIGITS = 24

#: Kind, the keywords it begins with in lower case, its pattern, and what makes a match count.
KINDS: list[tuple[str, tuple[str, ...], str, Callable[[re.Match], bool]]] = [
    ("assign", ("password", "passwd", "secret", "token", "apikey", "api_key"), r"""(?ai:(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+))""", lambda m: len(m[2]) >= 6),
    ("access", ("akia",), r"AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 20),
    ("hex", ("#" * HEX_DIGITS,), r"[0-9a-f]+", lambda m: len(m[0]) >= HEX_DIGITS),
    ("github", ("ghp_", "gho_", "ghu_", "ghs_", "ghr_"), r"gh[pousr]_[A-Za-z0-9]{36}(?![A-Za-z0-9])", lambda m: crc_is_right(m[0])),
    ("npm", ("npm_",), r"npm_[A-Za-z0-9]{36}(?![A-Za-z0-9])", lambda m: crc_is_right(m[0])),
    ("wallet", ("xprv",), r"xprv[1-9A-HJ-NP-Za-km-z]{107}(?![A-Za-z0-9])", lambda m: base58_is_right(m[0])),
]

PATTERNS = [re.compile(pattern) for _, _, pattern, _ in KINDS]

#: Kinds that need no checksum.
PLAIN_KINDS = ("assign", "access", "hex")

#: Shows hexadecimal digits as '#', so that a long run of them is a keyword too, and all else as a space.
DIGITS = bytes(35 if chr(c) in "0123456789abcdef" else 32 for c in range(256))


@cache
def _keywords(digits: bool) -> ahocorasick.Automaton:
    out = ahocorasick.Automaton()
    for place, (kind, keywords, _, _) in enumerate(KINDS):
        if (kind == "hex") == digits:
            for word in keywords:
                out.add_word(word, (place, len(word)))
    out.make_automaton()
    return out


def secrets(text: str | None) -> list[tuple[str, int, int]]:
    """Kind, start and end (exclusive, in characters) of the secrets of a text, by start and then in the order of :data:`KINDS`.

    Matches of one kind don't overlap; those of different kinds may.
    """
    if not text:
        return []
    raw = text.encode("latin-1", "replace")  # a byte for each character, so that places agree
    hits = [(end - size + 1, place) for end, (place, size) in _keywords(False).iter(raw.lower().decode("latin-1"))]
    hits += [(end - size + 1, place) for end, (place, size) in _keywords(True).iter_long(raw.translate(DIGITS).decode("latin-1"))]
    found, done = [], [0] * len(KINDS)
    for start, place in sorted(hits):
        if start >= done[place] and (match := PATTERNS[place].match(text, start)):
            done[place] = match.end()
            if KINDS[place][3](match):
                found.append((KINDS[place][0], start, match.end()))
    return found


def mark(docs: DataFrame) -> DataFrame:
    """``document`` (the input row) and ``secrets``, an array of kind, start and end.

    Whole texts are read, whatever their length. Null and empty texts have no
    secrets; repeated rows are marked alike, each on its own row.
    """
    bound_arrow_batches(docs.sparkSession)

    @F.pandas_udf("array<struct<kind:string,start:int,end:int>>")
    def find(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([[dict(zip(("kind", "start", "end"), hit)) for hit in secrets(t)] for t in texts], dtype="object")

    return docs.select(F.struct("*").alias("document")).withColumn("secrets", find("document.text"))


def redact(docs: DataFrame) -> DataFrame:
    """The documents with every secret in their text replaced by its kind in angle brackets; overlapping ones by the first's."""
    text = F.col("document.text")
    step = lambda s, x: F.when(x["start"] < s["end"], F.struct(s["text"].alias("text"), F.greatest(s["end"], x["end"]).alias("end"))).otherwise(
        F.struct(F.concat(s["text"], text.substr(s["end"] + 1, x["start"] - s["end"]), F.lit("<"), x["kind"], F.lit(">")).alias("text"), x["end"].alias("end"))
    )
    clean = F.aggregate("secrets", F.struct(F.lit("").alias("text"), F.lit(0).alias("end")), step, lambda s: F.concat(s["text"], text.substr(s["end"] + 1, F.length(text))))
    return mark(docs).select(F.col("document").withField("text", F.when(F.size("secrets") > 0, clean).otherwise(text)).alias("document")).select("document.*")
