"""Per-task CSV parsing code run inside ``mapInPandas``.

This module needs only the standard library, pandas and the name rules, and is shipped with those to
the Python workers by value with each task, so executors need no copy of
this package installed.
"""

from __future__ import annotations

import csv
import io
import sys
from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby
from operator import itemgetter

import pandas as pd

from mailsift.functions.names import clashing_names, normalize_name

#: A batch of records is handed on at this many rows or characters, whichever comes first.
CHUNK_ROWS = 20_000
CHUNK_CHARS = 2**25


class MissingColumnError(ValueError):
    """A CSV file's header lacks a required column."""


class RepeatedColumnError(ValueError):
    """A CSV file's header names a wanted column twice, so its fields can't be told apart."""


def decoded(blob, encoding: str, translate_newlines: bool) -> str:
    """The file's text; CRLF and CR become LF when ``translate_newlines``."""
    text = bytes(blob).decode(encoding)
    if translate_newlines:
        text = text.replace("\r\n", "\n").replace("\r", "\n")
    return text


def records(text: str) -> tuple[list[str], Iterator[list[str]]]:
    """The header and the non-blank records of one CSV text."""
    reader = csv.reader(io.StringIO(text, newline=""))
    rows = (row for row in reader if row)
    return next(rows, []), rows


def parse_batches(
    batches: Iterator[pd.DataFrame],
    columns: Sequence[str],
    out_names: Sequence[str],
    encoding: str,
    translate_newlines: bool,
    required: bool,
    missing: str | None,
) -> Iterator[pd.DataFrame]:
    """Records of every file in the batches: key, record_no, then ``columns``."""
    csv.field_size_limit(sys.maxsize)
    wanted = list(columns)
    buf: list[list] = []
    chars = 0
    for pdf in batches:
        for file_key, blob in zip(pdf["k"], pdf["c"]):
            header, rows = records(decoded(blob, encoding, translate_newlines))
            pos = {name: i for i, name in enumerate(header)}
            if twice := [c for c in wanted if header.count(c) > 1]:
                raise RepeatedColumnError(f"CSV file {file_key!r}: header {header!r} repeats column(s) {twice!r}")
            absent = [c for c in wanted if c not in pos]
            if required and absent:
                raise MissingColumnError(
                    f"CSV file {file_key!r}: header {header!r} lacks column(s) {absent!r}"
                )
            idx = [pos.get(c) for c in wanted]
            for n, row in enumerate(rows, start=1):
                width = len(row)
                buf.append(
                    [file_key, n] + [row[i] if i is not None and i < width else missing for i in idx]
                )
                chars += sum(map(len, row))
                if len(buf) >= CHUNK_ROWS or chars >= CHUNK_CHARS:
                    yield pd.DataFrame(buf, columns=list(out_names))
                    buf, chars = [], 0
    if buf:
        yield pd.DataFrame(buf, columns=list(out_names))


def field_batches(batches: Iterator[pd.DataFrame], encoding: str) -> Iterator[pd.DataFrame]:
    """Records of every file as maps from normalised header name to cell: key, record_no, fields.

    Record 0 is the header itself, with empty cells, so that the columns of
    files without records are known too.
    """
    csv.field_size_limit(sys.maxsize)
    buf: list[tuple] = []
    chars = 0
    for pdf in batches:
        for file_key, blob in zip(pdf["k"], pdf["c"]):
            header, rows = records(decoded(blob, encoding, False))
            if clashing := clashing_names(header):
                raise RepeatedColumnError(f"CSV file {file_key!r}: header {header!r} repeats column(s) {clashing!r} once names are normalised")
            names = [normalize_name(name) for name in header]
            buf.append((file_key, 0, dict.fromkeys(names)))
            for n, row in enumerate(rows, start=1):
                buf.append((file_key, n, dict(zip(names, row))))
                chars += sum(map(len, row))
                if len(buf) >= CHUNK_ROWS or chars >= CHUNK_CHARS:
                    yield pd.DataFrame(buf)
                    buf, chars = [], 0
    if buf:
        yield pd.DataFrame(buf)


def file_lines(batches: Iterator[pd.DataFrame], encoding: str | None) -> Iterator[tuple[tuple[str, int], str]]:
    """Each line of file splits after its file and the split's first byte.

    Lines are text without their breaks, which become LF, or with an ``encoding``
    the bytes between LFs, whose other breaks are kept.
    """
    for pdf in batches:
        for path, start, value in zip(pdf["path"], pdf["start"], pdf["value"]):
            line = f"{value if encoding is None else bytes(value).decode(encoding)}\n"
            for part in io.StringIO(line, newline="") if "\r" in line else (line,):
                yield (path, start), part


def splits(batches: Iterator[pd.DataFrame], encoding: str | None) -> Iterator[tuple[str, int, Iterator[str]]]:
    """File, first byte and lines of each file split that a task reads."""
    for (path, start), lines in groupby(file_lines(batches, encoding), itemgetter(0)):
        yield path, start, map(itemgetter(1), lines)


def split_records(lines: Iterable[str], quoted: bool, brief: bool = False) -> Iterator[tuple[list[str], list[str], bool]]:
    """Fields and lines of each record of a split, and whether the split leaves it open.

    ``quoted`` says that the split begins within a quoted field. With ``brief``,
    lines that only lengthen a quoted field are left out, except in the first
    record of a split that doesn't begin in one; so a long field takes no memory.
    """
    taken: list[str] = []
    over, whole = False, not (brief and quoted)

    def fed() -> Iterator[str]:
        nonlocal over
        mark = '"' if quoted else ""
        for line in lines:
            if whole or '"' in line or not (taken or mark):
                taken.append(line)
                yield mark + line
                mark = ""
        over = True
        yield "end\n"  # becomes a record of its own unless a quoted field is open

    for row in csv.reader(fed()):
        if taken:
            yield row, taken, over
            taken.clear()
            whole = whole and not (brief and row)


def survey_splits(batches: Iterator[pd.DataFrame], encoding: str | None = None) -> Iterator[pd.DataFrame]:
    """What each split comes to if it begins outside a quoted field (0) or within one (1): records begun, and whether it ends in one."""
    csv.field_size_limit(sys.maxsize)
    for path, start, lines in splits(batches, encoding):
        out, lines = {"path": path, "start": start, "header": None}, list(lines)
        for quoted in (False, True):
            count, is_open, rest = 0, quoted, quoted
            for row, _, is_open in split_records(lines, quoted, brief=True):
                if not rest:  # else it is the rest of a record that began earlier
                    if row and not count and not start and not quoted:
                        out["header"] = None if is_open else row
                    count += bool(row)
                rest = False
            out |= {f"records{quoted:d}": count, f"quoted{quoted:d}": is_open}
        yield pd.DataFrame([out])


def parse_splits(
    batches: Iterator[pd.DataFrame], begins: dict, places: dict[str, list[int | None]], missing: str | None, pieces: bool, encoding: str | None = None
) -> Iterator[pd.DataFrame]:
    """Records of file splits: path, record_no and cells; or, with ``pieces``, the parts of those that cross a split's edge.

    ``begins`` has for each split whether it begins within a quoted field and the
    number of the next record, ``places`` for each file where the wanted cells
    stand. Parts have the number of their record and the split's first byte, by
    which they are put together.
    """
    csv.field_size_limit(sys.maxsize)
    for path, start, lines in splits(batches, encoding):
        rest, number = begins[path, start]
        out, chars = [], 0
        for row, own, is_open in split_records(lines, rest):
            crosses = rest or is_open
            if pieces and crosses:
                out.append((path, number - 1 if rest else number, start, "".join(own)))
            elif not pieces and not crosses and number and row:
                out.append((path, number, chosen(row, places[path], missing)))
                chars += sum(map(len, row))
            number += bool(row) and not rest
            rest = False
            if len(out) >= CHUNK_ROWS or chars >= CHUNK_CHARS:
                yield pd.DataFrame(out)
                out, chars = [], 0
        if out:
            yield pd.DataFrame(out)


def chosen(row: list[str], places: Sequence[int | None], missing: str | None) -> list[str | None]:
    """The fields at some places; one that a short record or the whole file lacks is ``missing``."""
    return [row[i] if i is not None and i < len(row) else missing for i in places]


def join_pieces(pdf: pd.DataFrame, places: dict[str, list[int | None]], missing: str | None) -> pd.DataFrame:
    """One record from its parts in several splits."""
    csv.field_size_limit(sys.maxsize)
    path, number = pdf["path"].iloc[0], pdf["record_no"].iloc[0]
    row = next(csv.reader(io.StringIO("".join(pdf.sort_values("start")["piece"]), newline="")))
    return pd.DataFrame([(path, number, chosen(row, places[path], missing))], columns=["path", "record_no", "cells"])
