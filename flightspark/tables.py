"""Reading the source tables of a data folder.

A data folder holds one Parquet table per name, ``<root>/<name>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one source table; column pruning and filters reach the scan."""
    return spark.read.parquet(table_path(root, name))
