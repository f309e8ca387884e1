"""A restartable stream that loads landed metadata files as they arrive.

Each micro-batch parses its files and appends the raw
records to a loaded table (idempotently per batch id), together with small
per-batch statistics: type checks and value counts of the imputed columns.
Cleaning imputes with modes over every record seen so far, so the cleaned
table is derived when it is read, from the records plus the summed
statistics: it always reflects all arrived files, needs no rewriting after
a restart, and never rescans the records to find types or modes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailsift.functions.columns import present
from mailsift.operators.impute import modes_from_counts, value_counts
from mailsift.operators.infer import apply_types, type_checks, types_from_checks
from mailsift.plans.landed import KEYS, metadata_files
from mailsift.plans.metadata import TYPED_COLUMNS, loaded
from mailsift.plans.rules import DEFAULT_RULES, CleaningRules, CleanResult, prepare_imputed, clean_table
from mailsift.sources.csv_files import choose_fields, field_names, read_fields
from mailsift.streaming.extract_stream import file_stream_reader, stream_path


def loaded_metadata_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed metadata records as a stream of maps, so that files may bring new columns at any time."""
    schema = spark.read.parquet(source).schema
    reader = file_stream_reader(spark, source, schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return read_fields(metadata_files(reader.parquet(stream_path(source))))


def _statistics(batch: DataFrame, keys: Sequence[str], rules: CleaningRules):
    """Per-batch type checks and value counts of the columns cleaning imputes."""
    table = loaded(choose_fields(batch, field_names(batch), keep=keys))
    checks = type_checks(table, [c for c in table.columns if c not in keys])
    prepared = prepare_imputed(table, rules)
    imputed = present(table, rules.timestamp_columns) + present(table, rules.category_columns)
    return checks, value_counts(prepared, imputed)


def run_loaded_stream(
    stream: DataFrame,
    out_dir: str,
    available_now: bool = True,
    keys: Sequence[str] = KEYS,
    rules: CleaningRules = DEFAULT_RULES,
):
    """Append loaded records below ``out_dir``, exactly once per record.

    Beside the records, each micro-batch writes its type checks and the
    value counts of the imputed columns; both are a few rows per column,
    so the cleaned view later combines them instead of rescanning every
    record for types and modes. Each batch overwrites its own
    ``batch_id=N`` folders, so a replayed batch replaces its partial output.
    The statistics are computed from the batch's written records, so the
    files are parsed once and no batch is held in memory.
    """
    paths = StreamTables(out_dir)

    def write(batch: DataFrame, batch_id: int) -> None:
        loaded_dir = f"{paths.loaded}/batch_id={batch_id}"
        batch.write.mode("overwrite").parquet(loaded_dir)
        rows = batch.sparkSession.read.parquet(loaded_dir)
        checks, counts = _statistics(rows, keys, rules)
        checks.write.mode("overwrite").parquet(f"{paths.type_checks}/batch_id={batch_id}")
        counts.write.mode("overwrite").parquet(f"{paths.value_counts}/batch_id={batch_id}")

    writer = stream.writeStream.foreachBatch(write).option("checkpointLocation", paths.progress)
    if available_now:
        writer = writer.trigger(availableNow=True)
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


class StreamTables:
    """The folders of a metadata stream: records, statistics and progress."""

    def __init__(self, out_dir: str) -> None:
        self.loaded = f"{out_dir}/loaded"
        self.type_checks = f"{out_dir}/type_checks"
        self.value_counts = f"{out_dir}/value_counts"
        self.progress = f"{out_dir}/_progress"


def cleaned_from_loaded(
    spark: SparkSession, out_dir: str, keys: Sequence[str] = KEYS, rules: CleaningRules = DEFAULT_RULES
) -> CleanResult:
    """Clean every record loaded so far with types and modes from the kept statistics.

    Types and modes are decided from the small per-batch tables (the modes
    are taken over the text values), so the records are
    read once, by the cleaning projection itself.
    """
    paths = StreamTables(out_dir)
    records = spark.read.parquet(paths.loaded)
    table = loaded(choose_fields(records, field_names(records), keep=keys))
    types = types_from_checks(spark.read.parquet(paths.type_checks).drop("batch_id").where(F.col("column_name").isin(*TYPED_COLUMNS)))
    typed = apply_types(table, types)
    prepared_types = {f.name: f.dataType for f in prepare_imputed(table, rules).schema.fields}
    imputed = present(table, rules.timestamp_columns) + present(table, rules.category_columns)
    counts = spark.read.parquet(paths.value_counts).drop("batch_id")
    modes = modes_from_counts(counts, {n: prepared_types[n] for n in imputed})
    return clean_table(typed, rules, keys=keys, normalize=False, modes=modes)
