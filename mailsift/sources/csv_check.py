"""Examine CSV files held as bytes for faults that would stop or spoil a job.

Runs inside ``mapInPandas``, one file at a time, and reads records as
:mod:`mailsift.sources.csv_tasks` does.
"""

from __future__ import annotations

import csv
import io
import sys
from collections.abc import Iterator, Sequence

import pandas as pd

from mailsift.functions.names import clashing_names

#: Appended to a text as a record of its own; it is one only if no quote is open.
_END = "end"


def examine(blob: bytes, kind: str, required: Sequence[str]) -> tuple[str | None, list[str], int, int, int]:
    """First problem of a file, the names it concerns, and its records: all, too short, too long."""
    data, valid = bytes(blob), True
    if kind == "messages":
        try:
            text = data.decode("utf-8-sig")
        except UnicodeDecodeError:
            text, valid = data.decode("utf-8-sig", "replace"), False
        text = text.replace("\r\n", "\n").replace("\r", "\n")
    else:
        text = data.decode("ISO-8859-1")

    header: list[str] | None = None
    records = short = long = 0
    closed = False
    for row in csv.reader(io.StringIO(f"{text}\n{_END}", newline="")):
        if closed:  # what looked like the end was a record of the file
            header, records, short, long = _counted([_END], header, records, short, long)
        closed = row == [_END]
        if row and not closed:
            header, records, short, long = _counted(row, header, records, short, long)

    lacking = sorted(c for c in required if kind == "messages" and c not in (header or []))
    clashing = clashing_names(header or []) if kind == "metadata" else []
    if header is None:
        return "no header", [], 0, 0, 0
    problem, names = next(
        (
            found
            for holds, found in (
                (not valid, ("not UTF-8", [])),
                (not closed, ("open quote", [])),
                (lacking, ("missing column", lacking)),
                (clashing, ("name clash", clashing)),
            )
            if holds
        ),
        (None, []),
    )
    return problem, names, records, short, long


def _counted(row: list[str], header: list[str] | None, records: int, short: int, long: int) -> tuple[list[str], int, int, int]:
    if header is None:
        return row, records, short, long
    return header, records + 1, short + (len(row) < len(header)), long + (len(row) > len(header))


def examine_batches(batches: Iterator[pd.DataFrame], required: Sequence[str]) -> Iterator[pd.DataFrame]:
    """Every file of the batches with what :func:`examine` finds."""
    csv.field_size_limit(sys.maxsize)
    for files in batches:
        found = [examine(blob, kind, required) for blob, kind in zip(files["content"], files["kind"])]
        result = pd.DataFrame(found, columns=["problem", "names", "records", "short_records", "long_records"], index=files.index)
        yield pd.concat([files[["file_id", "path", "kind"]], result], axis=1)
