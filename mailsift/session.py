"""Session helpers: a tuned local session and the shared work folder."""

from __future__ import annotations

import hashlib
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def build_session(master: str | None = "local[*]", app_name: str = "mailsift", **conf: str) -> SparkSession:
    """A session with adaptive execution on and the UI off.

    ``master=None`` keeps whatever master the launcher configured. Arrow
    batches are capped at 256 rows and 64 MB, whichever comes first: the
    only Python step parses whole CSV files, one file per row, so a batch
    holds that many files in memory (a single larger file still makes a
    batch of its own).
    Python call-site capture for error messages is off: it costs several
    JVM round trips per Column call, which makes building the plan of a
    wide cleaning job slower than running it on a small table. Generated
    methods are capped at 8000 bytes of bytecode, the largest the HotSpot
    JIT compiles: a wider fused stage (many scrubbed text columns and a
    date parse in one projection) then falls back to per-expression code
    instead of running uncompiled, which is several times slower.

    Extra ``conf`` entries are applied as given (use dotted keys through a
    dict: ``build_session(**{"spark.sql.shuffle.partitions": "8"})``).
    """
    builder = SparkSession.builder if master is None else SparkSession.builder.master(master)
    builder = (
        builder.appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.maxRecordsPerBatch", "256")
        .config("spark.sql.execution.arrow.maxBytesPerBatch", str(64 * 1024 * 1024))
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.codegen.hugeMethodLimit", "8000")
    )
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as the session names it.

    Jobs write their tables, stream sinks and stream progress below it, so
    what they write survives the loss of any executor.
    """
    path = spark.sparkContext.getCheckpointDir()
    if not path:
        path = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not path and spark.sparkContext.master.startswith("local"):
        # A single-machine session has no cluster to share with; give it a
        # private folder, as a test session would.
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="mailsift-"))
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "no shared folder: set spark.checkpoint.dir (or call "
            "SparkContext.setCheckpointDir) to a folder every executor can reach"
        )
    return path.rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder below the shared folder for one run of job ``name``."""
    return f"{shared_dir(spark)}/mailsift/{name}-{uuid.uuid4().hex[:12]}"


def job_dir(spark: SparkSession, name: str, source: str) -> str:
    """The folder below the shared folder where job ``name`` keeps its result for one source, the same at every run."""
    return f"{shared_dir(spark)}/mailsift/{name}-{hashlib.sha256(source.encode()).hexdigest()[:12]}"


@contextmanager
def scratch_dir(spark: SparkSession, name: str) -> Iterator[str]:
    """A fresh folder below the shared folder that is removed when the block ends, whether or not it failed."""
    path = run_dir(spark, name)
    try:
        yield path
    finally:
        folder = spark._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
