"""Shared folders for intermediate results, and broadcasts and batches of bounded size."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Tables of a few short columns are broadcast up to this many rows.
BROADCAST_ROWS = 1_000_000

# Rows travel to Python functions in batches of about this many bytes at most.
BATCH_BYTES = 4 << 20


def shared_folder(spark: SparkSession, label: str) -> str:
    """A new folder path below the cluster's checkpoint folder.

    A local session without one gets a fresh temporary checkpoint folder; on a
    cluster the setting ``spark.checkpoint.dir`` is required.
    """
    base = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        if not spark.sparkContext.master.startswith("local["):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        base = tempfile.mkdtemp(prefix="run-")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(base)
    return f"{base.rstrip('/')}/{label}-{uuid.uuid4().hex}"


def use_short_batches(spark: SparkSession) -> None:
    """Send rows to Python functions in batches of at most about ``BATCH_BYTES`` from now on.

    Spark's own limit is 10,000 rows or 64 MB.  A batch of long texts then exists several
    times over in each Python worker and in its executor, which keep the memory afterwards.
    A lower limit of the session stays.
    """
    name = "spark.sql.execution.arrow.maxBytesPerBatch"
    if not 0 < int(spark.conf.get(name).rstrip("b")) <= BATCH_BYTES:
        spark.conf.set(name, str(BATCH_BYTES))


def stored(rows: DataFrame) -> DataFrame:
    """Rows written once as compressed columns and read back, which takes a fraction of a checkpoint's disk space."""
    path = shared_folder(rows.sparkSession, "rows")
    rows.write.option("compression", "zstd").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def broadcast_if_small(rows: DataFrame, most: int = BROADCAST_ROWS) -> DataFrame:
    """Mark a table of short rows for broadcast after counting at most ``most``;
    a larger one is left to a shuffle join."""
    return F.broadcast(rows) if rows.count() <= most else rows
