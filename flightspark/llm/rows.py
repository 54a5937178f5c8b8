"""Keeping chosen rows of a table of documents, also where ids or whole rows repeat."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def keep_marked(docs: DataFrame, kept: DataFrame, mark: Column) -> DataFrame:
    """The rows of ``docs`` whose ``doc_id`` and ``mark`` are in ``kept``, one of each, all columns kept.

    ``kept`` has ``doc_id, mark, copies``: how many rows of ``docs`` share both.
    Only rows that do share them are shuffled to choose one.
    """
    name = f"mark_{uuid.uuid4().hex}"
    marked = docs.withColumn(name, mark)

    def rows(wanted: DataFrame) -> DataFrame:
        wanted = wanted.select(F.col("doc_id").alias("kept_id"), F.col("mark").alias("kept_mark"))
        return marked.join(wanted, marked["doc_id"].eqNullSafe(wanted["kept_id"]) & (marked[name] == wanted["kept_mark"]), "left_semi")

    several = kept.filter("copies > 1")
    found = rows(kept.filter("copies = 1"))
    if not several.isEmpty():
        found = found.unionByName(rows(several).dropDuplicates(["doc_id", name]))
    return found.drop(name)
