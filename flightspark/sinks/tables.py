"""Writing into catalog tables that must already exist."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


LOAD_COLUMN = "load_id"


class MissingTableError(RuntimeError):
    """The target table of a write does not exist; nothing was created."""


def require_table(spark: SparkSession, name: str) -> list[tuple[str, str]]:
    """The ``(column, type)`` list of an existing table, or MissingTableError."""
    if not spark.catalog.tableExists(name):
        raise MissingTableError(f"table {name} does not exist; it is never created by this job")
    return [(f.name, f.dataType.simpleString()) for f in spark.table(name).schema.fields]


def _aligned(df: DataFrame, columns: list[tuple[str, str]]) -> DataFrame:
    """``df`` with the target's columns, matched by name, in the target's order."""
    return df.select(*[F.col(name).cast(dtype).alias(name) for name, dtype in columns])


def overwrite_table(df: DataFrame, name: str) -> None:
    """Replace the contents of an existing table with ``df``.

    Columns are matched by name; running twice leaves one copy.
    """
    columns = require_table(df.sparkSession, name)
    _aligned(df, columns).write.insertInto(name, overwrite=True)


def append_table(df: DataFrame, name: str) -> None:
    """Append ``df`` to an existing table, columns matched by name."""
    columns = require_table(df.sparkSession, name)
    _aligned(df, columns).write.insertInto(name, overwrite=False)


def replace_load(df: DataFrame, name: str, load_id: str) -> None:
    """Put ``df`` into an existing table as the one load of this id.

    The table's last column is its partition column ``load_id``.  Writing a load
    again replaces it, so a repeated write leaves one copy; other loads stay.
    """
    spark = df.sparkSession
    columns = require_table(spark, name)
    if columns[-1][0] != LOAD_COLUMN:
        raise ValueError(f"table {name} needs {LOAD_COLUMN} as its partition column")
    mode = "spark.sql.sources.partitionOverwriteMode"
    before = spark.conf.get(mode)
    spark.conf.set(mode, "dynamic")
    try:
        _aligned(df.withColumn(LOAD_COLUMN, F.lit(load_id)), columns).write.insertInto(name, overwrite=True)
    finally:
        spark.conf.set(mode, before)
