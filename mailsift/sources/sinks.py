"""CSV sinks, the audit split, and reading written CSV back with its types."""

from __future__ import annotations

import os
import shutil
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mailsift.functions.columns import col
from mailsift.operators.extract import FEATURE_COLUMNS
from mailsift.operators.quality import any_blank_expr, incomplete_rows
from mailsift.session import scratch_dir

# Writer options: a header, minimal quoting with doubled quotes, nulls and
# empty strings both written as nothing, values never trimmed, zone-free
# timestamps as 'yyyy-MM-dd HH:mm:ss'. Line breaks inside fields are kept.
CSV_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss",
    "encoding": "UTF-8",
}

CSV_READ_OPTIONS = {
    "header": "true",
    "multiLine": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
    "mode": "FAILFAST",
}


def write_csv(df: DataFrame, path: str) -> None:
    """Overwrite ``path`` with ``df`` as a folder of UTF-8 CSV part files."""
    df.write.mode("overwrite").options(**CSV_WRITE_OPTIONS).csv(path)


def write_csv_file(df: DataFrame, path: str) -> None:
    """Write ``df`` as one new UTF-8 CSV file named ``path``, of any size.

    Spark writes the records in parts, and one task for each part copies it to
    its place in the file, so no task handles the whole. That takes a folder
    that all machines mount; other stores can't be written at several places
    at once, so there one task writes ``path`` as a folder with a single file.
    """
    spark = df.sparkSession
    file = spark._jvm.org.apache.hadoop.fs.Path(path)
    store = file.getFileSystem(spark._jsc.hadoopConfiguration())
    if store.exists(file):
        raise FileExistsError(path)
    if store.getUri().getScheme() != "file":
        return write_csv(df.coalesce(1), path)
    store.mkdirs(file.getParent())
    target = store.makeQualified(file).toUri().getPath()

    def copy(place: tuple[str, int]) -> None:
        part, start = place
        with open(part, "rb") as source, open(os.open(target, os.O_WRONLY | os.O_CREAT, 0o666), "wb") as whole:
            whole.seek(start)
            shutil.copyfileobj(source, whole)

    with scratch_dir(spark, "csv-parts") as parts:
        write_csv(df.limit(0), f"{parts}/0-header")
        df.write.options(**CSV_WRITE_OPTIONS | {"header": "false"}).csv(f"{parts}/1-records")
        written = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(parts).select("path", "length")
        places, start = [], 0
        for name, length in sorted(written.collect()):  # a row for each part
            places.append((spark._jvm.org.apache.hadoop.fs.Path(name).toUri().getPath(), start))
            start += length
        spark.sparkContext.parallelize(places, len(places)).foreach(copy)


def read_csv(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    blank_columns: Sequence[str] | None = None,
) -> DataFrame:
    """Read a folder written by :func:`write_csv` back with ``schema``.

    The writer writes '' and null alike as an empty field, so the reader
    needs to know which text columns hold '' rather than null: an empty
    field is '' in ``blank_columns`` (default: every text column) and null
    everywhere else.
    """
    df = spark.read.options(**CSV_READ_OPTIONS).schema(schema).csv(path)
    if blank_columns is None:
        blank_columns = [f.name for f in schema.fields if isinstance(f.dataType, T.StringType)]
    blanks = set(blank_columns)
    return df.select(
        *[
            F.coalesce(col(f.name), F.lit("")).alias(f.name) if f.name in blanks else col(f.name)
            for f in schema.fields
        ]
    )


def write_with_audit(
    df: DataFrame,
    path: str,
    audit_path: str,
    cols: Sequence[str] = FEATURE_COLUMNS,
    fmt: str = "csv",
) -> dict[str, int]:
    """Write all rows to ``path`` and copy the incomplete ones to ``audit_path``.

    The rows are computed once: the main write counts total and incomplete
    rows as it goes (an observed metric, no extra pass), and the audit is
    then read from the written main output rather than recomputed. The
    copy is therefore exactly the written rows that are incomplete, and
    losing an executor after the main write costs nothing but a re-read.
    Both outputs are overwritten and both get a header, even when no row
    is incomplete.
    """
    obs = Observation("write_with_audit")
    observed = df.observe(
        obs,
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(any_blank_expr(cols)).alias("incomplete_rows"),
    )
    _write(observed, path, fmt)
    metrics = obs.get
    written = _read(df.sparkSession, path, df.schema, fmt)
    _write(incomplete_rows(written, cols), audit_path, fmt)
    return {"total_rows": int(metrics["total_rows"]), "incomplete_rows": int(metrics["incomplete_rows"])}


def write_counts(spark: SparkSession, counts: dict[str, int], path: str) -> None:
    """Save the counts that :func:`write_with_audit` reports as a table of one row."""
    row = [F.lit(n).cast("long").alias(name) for name, n in counts.items()]
    spark.range(1).select(*row).write.mode("overwrite").parquet(path)


def _write(df: DataFrame, path: str, fmt: str) -> None:
    if fmt == "csv":
        write_csv(df, path)
    else:
        df.write.mode("overwrite").format(fmt).save(path)


def _read(spark: SparkSession, path: str, schema: T.StructType, fmt: str) -> DataFrame:
    if fmt == "csv":
        return read_csv(spark, path, schema, blank_columns=())
    return spark.read.schema(schema).format(fmt).load(path)


def replace_tables(tables: dict[str, DataFrame], out_dir: str) -> None:
    """Save tables as Parquet folders below ``out_dir``, in place of what an earlier run left there.

    All of them are computed and stored in a scratch folder first. Only then are
    the old ones overwritten, by plain copies, so a run that fails on the way
    leaves the earlier results as they were.
    """
    spark = next(iter(tables.values())).sparkSession
    with scratch_dir(spark, "staged") as staged:
        for name, table in tables.items():
            table.write.parquet(f"{staged}/{name}")
        for name in tables:
            spark.read.parquet(f"{staged}/{name}").write.mode("overwrite").parquet(f"{out_dir}/{name}")


def save_result(result, out_dir: str) -> DataFrame:
    """Save a cleaning result's table and its missing-value comparison below ``out_dir``; return the saved table."""
    replace_tables({"cleaned": result.cleaned, "comparison": result.comparison}, out_dir)
    return result.cleaned.sparkSession.read.parquet(f"{out_dir}/cleaned")
