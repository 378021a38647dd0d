"""Session helpers: the shared work folder and size-checked broadcasts."""

from __future__ import annotations

import hashlib
import math
import tempfile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CHECKPOINT_CONF = "spark.checkpoint.dir"
OUTPUT_CONF = "spark.franchise.outputDir"

# Largest size in bytes that a join side may have to be broadcast.
BROADCAST_BYTES = 256 << 20

# Rows that one task groups or sorts, on average.
TASK_ROWS = 1 << 19


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    A cluster must name it in ``spark.checkpoint.dir``.  Only a local-mode
    session without one gets a fresh folder of its own, since its executors
    share the machine.
    """
    sc = spark.sparkContext
    path = spark.conf.get(CHECKPOINT_CONF, None) or sc.getCheckpointDir()
    if not path:
        if not sc.master.startswith("local"):
            raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder that every executor can reach")
        path = tempfile.mkdtemp(prefix="franchise-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(path)
    return path.rstrip("/")


def output_root(spark: SparkSession) -> str:
    """Where published tables and pages go: ``spark.franchise.outputDir`` or a
    folder below the checkpoint folder."""
    path = spark.conf.get(OUTPUT_CONF, None)
    return path.rstrip("/") if path else checkpoint_dir(spark) + "/published"


def job_folder(spark: SparkSession, job: str, data_dir: str) -> str:
    """Where a job publishes what it makes of the tables in ``data_dir``.

    A rerun finds the same folder, so it replaces or resumes its own output;
    other inputs have folders of their own."""
    source = hashlib.sha256(data_dir.rstrip("/").encode()).hexdigest()[:16]
    return f"{output_root(spark)}/{job}/{source}"


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage,
    so that reuse survives the loss of executors."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def fits_broadcast(df: DataFrame, limit: int | None = None) -> bool:
    """Prove that ``df`` takes at most ``limit`` bytes (default
    ``BROADCAST_BYTES``) with a distributed sum: texts by their length, 8 bytes
    for any other value and 16 for a row.  Callers pass dimension tables or
    materialised lists, never the edit log."""
    limit = BROADCAST_BYTES if limit is None else limit
    texts = [F.coalesce(F.octet_length(c), F.lit(0)) for c, kind in df.dtypes if kind in ("string", "binary")]
    width = sum(texts, F.lit(16 + 8 * len(df.columns)))
    return (df.agg(F.sum(width.cast("long"))).first()[0] or 0) <= limit


def broadcast_if_small(df: DataFrame, limit: int | None = None) -> DataFrame:
    """Hint a broadcast only after proving that ``df`` takes at most ``limit``
    bytes; otherwise leave the join strategy to Spark (sort-merge with adaptive
    skew splitting)."""
    return F.broadcast(df) if fits_broadcast(df, limit) else df


def dealt_out(df: DataFrame, rows: int, key: str) -> DataFrame:
    """Shuffle ``df``, of at most ``rows`` rows, by ``key`` into parts of about
    ``TASK_ROWS`` rows.

    Adaptive execution merges parts by their compressed size, and ids, dates and
    counts grow up to a hundredfold when a task sorts them.  It leaves parts
    alone whose number is given; below one for each core it has no reason to
    make them larger.
    """
    parts = math.ceil(rows / TASK_ROWS)
    if parts <= df.sparkSession.sparkContext.defaultParallelism:
        return df.repartition(key)
    return df.repartition(parts, key)
