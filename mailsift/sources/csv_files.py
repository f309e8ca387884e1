"""CSV files held as bytes, one file per row, parsed to records in parallel.

Landed files arrive as rows of (key, content bytes), either from a table or
from Spark's ``binaryFile`` source over a folder. Spark's own CSV reader
binds columns by position and uses one header for all files, but each
landed file has its own header and column order, so files are parsed one
by one inside ``mapInPandas`` with Python's ``csv`` module, which also
gives the exact quoting, blank-line and short-record rules of a Python CSV
reader. Landed files are small, so each is read by one task;
:func:`read_csv_text` and :func:`read_table_csv` share larger ones among
several. All later work on the records is Spark expressions.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial
from itertools import chain

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mailsift.functions import names as name_rules
from mailsift.functions.columns import col
from mailsift.functions.tokens import LOAD_TOKENS
from mailsift.operators.clean import normalized_names, nullify_tokens
from mailsift.session import run_dir
from mailsift.sources import csv_tasks
from mailsift.sources.csv_tasks import MissingColumnError

cloudpickle.register_pickle_by_value(csv_tasks)

cloudpickle.register_pickle_by_value(name_rules)

__all__ = ["MissingColumnError", "parse_csv_files", "read_csv_text", "read_fields", "read_messages_csv", "read_table_csv"]


def parse_csv_files(
    files: DataFrame,
    columns: Sequence[str],
    key: str = "file_id",
    content: str = "content",
    encoding: str = "utf-8-sig",
    translate_newlines: bool = True,
    required: bool = True,
    missing: str | None = "",
) -> DataFrame:
    """One row per CSV record: ``key``, ``record_no`` and ``columns`` as text.

    Fields are picked by header name, in any order; other columns are
    ignored and surplus fields unused. Blank lines are skipped and not
    counted in ``record_no`` (1-based). A field absent from a short record,
    or a column absent from a file's header, is ``missing``. With
    ``required``, a file whose header lacks one of ``columns`` fails the
    job with :class:`MissingColumnError`. ``utf-8-sig`` ignores a leading
    byte-order mark; ``translate_newlines`` turns CRLF and CR into LF first,
    as a text-mode reader does.
    """
    key_type = files.schema[key].dataType
    wanted = list(columns)
    schema = T.StructType(
        [T.StructField(key, key_type), T.StructField("record_no", T.IntegerType())]
        + [T.StructField(c, T.StringType()) for c in wanted]
    )
    out_names = [key, "record_no", *wanted]

    parse = partial(
        csv_tasks.parse_batches,
        columns=wanted,
        out_names=out_names,
        encoding=encoding,
        translate_newlines=translate_newlines,
        required=required,
        missing=missing,
    )
    return files.select(col(key).alias("k"), col(content).alias("c")).mapInPandas(parse, schema)


def read_fields(files: DataFrame, key: str = "file_id", content: str = "content", encoding: str = "ISO-8859-1") -> DataFrame:
    """Records of CSV files as maps, each file read once: ``key``, ``record_no`` and ``fields``.

    ``fields`` has a record's cells under the normalised names of its own
    file's header, so files may have any columns in any order, and what columns
    there are need not be known before. Record 0 of each file is its header.
    Two names of a file that normalise to one fail the job.
    """
    schema = T.StructType([files.schema[key], T.StructField("record_no", T.IntegerType()), T.StructField("fields", T.MapType(T.StringType(), T.StringType()))])
    return files.select(col(key).alias("k"), col(content).alias("c")).mapInPandas(partial(csv_tasks.field_batches, encoding=encoding), schema)


def field_names(records: DataFrame, key: str = "file_id") -> list[str]:
    """All column names of stored records, in the order of the first file and place that have them."""
    heads = records.where("record_no = 0").select(col(key).alias("k"), F.posexplode(F.map_keys("fields")).alias("place", "name")).where("name <> ''")
    rows = heads.groupBy("name").agg(F.min(F.struct("k", "place")).alias("first")).orderBy("first").collect()  # a row for each name
    return [r["name"] for r in rows]


def choose_fields(records: DataFrame, names: Sequence[str], na_values: Sequence[str] = LOAD_TOKENS, keep: Sequence[str] = ("file_id", "record_no")) -> DataFrame:
    """``keep`` and the named columns of stored records, one row for each; NA tokens and cells that a record lacks are null.

    Names of several files that differ only in case fail with a clear error.
    """
    normalized_names(names)
    cell = lambda name: F.try_element_at("fields", F.lit(name)).alias(name)
    return nullify_tokens(records.where("record_no > 0").select(*map(col, keep), *map(cell, names)), names, na_values)


def _survey(lines: DataFrame, encoding: str | None = None) -> tuple[dict[str, list[str]], dict[tuple[str, int], tuple[bool, int]], bool]:
    """Each file's header, how each of its splits begins, and whether any record crosses a split's edge.

    Where a split begins can't be told from itself, as it may be within a quoted
    field with line breaks. So each split's records are counted for both cases,
    and a running total over the splits of a file (a row for each, on Spark's
    driver) says which case holds.
    """
    found = lines.mapInPandas(
        partial(csv_tasks.survey_splits, encoding=encoding),
        "path string, start long, header array<string>, records0 long, quoted0 boolean, records1 long, quoted1 boolean",
    )
    headers, begins, crossing = {}, {}, False
    for row in sorted(found.collect(), key=lambda r: (r["path"], r["start"])):
        path = row["path"]
        if path not in headers:
            headers[path], quoted, number = list(row["header"] or []), False, 0
        elif number <= quoted:
            raise MissingColumnError(f"CSV file {path!r}: its header doesn't end within the first split of the file")
        begins[path, row["start"]] = quoted, number
        number += row[f"records{quoted:d}"]
        quoted = row[f"quoted{quoted:d}"]
        crossing |= quoted
    return headers, begins, crossing


def _parse(lines: DataFrame, begins: dict, crossing: bool, places: dict[str, list[int | None]], missing: str | None, encoding: str | None = None) -> DataFrame:
    """Path, record_no and cells of every record; those that cross an edge are put together from their parts."""
    parse = partial(csv_tasks.parse_splits, begins=begins, places=places, missing=missing, encoding=encoding)
    schema = "path string, record_no long, cells array<string>"
    whole = lines.mapInPandas(partial(parse, pieces=False), schema)
    if not crossing:
        return whole
    pieces = lines.mapInPandas(partial(parse, pieces=True), "path string, record_no long, start long, piece string").where("record_no > 0")
    return whole.union(pieces.groupBy("path", "record_no").applyInPandas(partial(csv_tasks.join_pieces, places=places, missing=missing), schema))


def read_csv_text(spark: SparkSession, path: str, columns: Sequence[str]) -> DataFrame:
    """Columns of UTF-8 CSV files of any size, chosen by header name: path, record_no and ``columns`` as text.

    Several tasks share a large file. A first pass finds how each split begins,
    then each task reads its records with the ``csv`` module. The rules are those
    of :func:`parse_csv_files` with its defaults.
    """
    text = spark.read.option("recursiveFileLookup", "true").text(path)
    lines = text.select("value", F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("start"))
    headers, begins, crossing = _survey(lines)
    for file, header in headers.items():
        if absent := [c for c in columns if c not in header]:
            raise MissingColumnError(f"CSV file {file!r}: header {header!r} lacks column(s) {absent!r}")
        if twice := [c for c in columns if header.count(c) > 1]:
            raise csv_tasks.RepeatedColumnError(f"CSV file {file!r}: header {header!r} repeats column(s) {twice!r}")
    places = {file: [header.index(c) for c in columns] for file, header in headers.items()}
    records = _parse(lines, begins, crossing, places, "")
    return records.select("path", "record_no", *(F.col("cells")[i].alias(c) for i, c in enumerate(columns)))


def read_messages_csv(spark: SparkSession, path: str) -> DataFrame:
    """Raw messages from UTF-8 CSV files of any size: path, record_no, subject, content, label."""
    return read_csv_text(spark, path, ("Email_Subject", "Email_Content", "Label"))


def read_table_csv(
    spark: SparkSession,
    path: str,
    encoding: str = "ISO-8859-1",
    na_values: Sequence[str] = LOAD_TOKENS,
) -> DataFrame:
    """Any folder of CSV files as one table of text, with columns by name and NA tokens null.

    Files may have different columns in any order; a column that a file lacks is
    null for its records. Names are normalised. The files are decoded as
    ``encoding`` whatever their real encoding, so a UTF-8 file read as ISO-8859-1
    shows each accented letter as two characters. Line breaks inside quoted
    fields are kept as written. A UTF-8 byte-order mark is skipped.

    Several tasks share a large file, as in :func:`read_csv_text`. Only encodings
    that write a line break as several bytes (UTF-16) need a task for each whole file.
    """
    stored = run_dir(spark, "csv-records")
    if len("\n".encode(encoding)) > 1:
        files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path).select("path", "content")
        read_fields(files, key="path", encoding=encoding).write.parquet(stored)
        records = spark.read.parquet(stored)
        return choose_fields(records, field_names(records, "path"), na_values, keep=())

    text = spark.read.option("recursiveFileLookup", "true").option("lineSep", "\n").text(path)
    lines = text.select(F.col("value").cast("binary"), F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("start"))
    headers, begins, crossing = _survey(lines, encoding)
    for file, header in headers.items():
        if clashing := name_rules.clashing_names(header):
            raise csv_tasks.RepeatedColumnError(f"CSV file {file!r}: header {header!r} repeats column(s) {clashing!r} once names are normalised")
    own = {file: [name_rules.normalize_name(name) for name in header] for file, header in headers.items()}
    names = [name for name in dict.fromkeys(chain.from_iterable(own.values())) if name]
    normalized_names(names)  # fails if names of several files differ only in case
    places = {file: [has.index(name) if name in has else None for name in names] for file, has in own.items()}
    _parse(lines, begins, crossing, places, None, encoding).write.parquet(stored)
    cells = spark.read.parquet(stored).select(*(F.col("cells")[i].alias(name) for i, name in enumerate(names)))
    return nullify_tokens(cells, names, na_values)


def load_landed_table(files: DataFrame, path: str, na_values: Sequence[str] = LOAD_TOKENS) -> DataFrame:
    """Landed CSV files of one table, all columns as text with NA tokens null.

    The records are stored at ``path`` in one pass over the files. Columns are
    the union of the files' normalised header names.
    """
    read_fields(files).write.mode("overwrite").parquet(path)
    records = files.sparkSession.read.parquet(path)
    return choose_fields(records, field_names(records), na_values)
