"""Session settings and small helpers shared by the jobs."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.storagelevel import StorageLevel


def use_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC, and keep generated code short enough to compile.

    Parsing and formatting of timestamp text depend on the session time zone;
    every job reads and writes UTC text, so the jobs set it before planning.

    The JVM only interprets methods of more than 8000 bytes, which checks and
    conversions of many fields easily reach when Spark joins them into one; with
    this limit it runs such steps one by one instead.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.codegen.hugeMethodLimit", "8000")
    return spark


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder the cluster names, or None when unset."""
    found = spark.sparkContext.getCheckpointDir()
    if found:
        return found
    return spark.conf.get("spark.checkpoint.dir", None)


def materialize(df: DataFrame, reliable: bool = True) -> DataFrame:
    """Keep a reused intermediate result.

    With ``reliable`` and a checkpoint folder configured, the result is
    written there as compressed columns, which cuts the lineage and survives
    the loss of executors.  Otherwise it is persisted in memory and on disk, and lost
    blocks are recomputed from the lineage; that suits small lookups whose
    lineage is cheap.
    """
    folder = checkpoint_dir(df.sparkSession)
    if reliable and folder:
        path = f"{folder.rstrip('/')}/kept-{uuid.uuid4().hex}"
        df.write.option("compression", "zstd").parquet(path)
        return df.sparkSession.read.schema(df.schema).parquet(path)
    return df.persist(StorageLevel.MEMORY_AND_DISK)


def with_known_size(df: DataFrame) -> DataFrame:
    """Persist a lookup table and fill it, so that Spark knows its size in bytes.

    Joins with it are then broadcast below the session's broadcast threshold and
    shuffled beyond it.
    """
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    kept.count()
    return kept
