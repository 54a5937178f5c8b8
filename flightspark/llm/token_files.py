"""Documents and their token counts in flat, unindexed token files.

A file holds the token ids of many documents one after another, each ended by
the end-of-document id.  Files are read in blocks; a vectorised search finds
the separators of a block, and a running maximum over the blocks of a file
gives each block the last separator before it, so documents that cross blocks
are put together without reading anything twice.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

BLOCK_TOKENS = 8 << 20


def scan_documents(spark: SparkSession, folder: str, end_of_document: int, token_type: str = "<u2",
                   block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """``file, start, n_tokens, closed`` of each document in the ``.bin`` files of ``folder``.

    ``start`` is the document's first token, counted from 0 in its file; the
    separator is not counted.  Two separators in a row enclose an empty
    document.  Tokens after the last separator form a document that is not
    closed.  Empty files hold none.
    """
    width = np.dtype(token_type).itemsize
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.bin").load(folder).select(
        F.col("path").alias("file"), F.floor(F.col("length") / width).alias("tokens")).filter("tokens > 0")
    blocks = files.select("file", "tokens", F.explode(F.sequence(F.lit(0), F.col("tokens") - 1, F.lit(block_tokens))).alias("first"))

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for file, tokens, first in batch.itertuples(index=False):
                store, path = fs.FileSystem.from_uri(file)
                with store.open_input_file(path) as source:
                    ids = np.frombuffer(source.read_at(min(block_tokens, tokens - first) * width, first * width), token_type)
                ends = np.flatnonzero(ids == end_of_document) + first
                yield pd.DataFrame({"file": [file], "tokens": [tokens], "first": [first], "ends": [ends]})

    found = blocks.repartition("file", "first").mapInPandas(search, "file string, tokens long, first long, ends array<long>")
    before = Window.partitionBy("file").orderBy("first").rowsBetween(Window.unboundedPreceding, -1)
    summary = found.withColumn("open", F.coalesce(F.max(F.array_max("ends")).over(before), F.lit(-1)) + 1)
    at_end = F.col("first") + block_tokens >= F.col("tokens")
    tail = F.when(at_end & (F.coalesce(F.array_max("ends") + 1, F.col("open")) < F.col("tokens")), F.array("tokens"))
    ends = F.concat("ends", F.coalesce(tail, F.array().cast("array<long>")))
    documents = summary.select("file", "tokens", "open", "ends", F.posexplode(ends).alias("i", "end"))
    start = F.when(F.col("i") == 0, F.col("open")).otherwise(F.get("ends", F.col("i") - 1) + 1)
    return documents.select("file", start.alias("start"), (F.col("end") - start).alias("n_tokens"),
                            (F.col("end") < F.col("tokens")).alias("closed"))
