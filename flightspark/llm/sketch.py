"""Sums of fixed-size count arrays over all partitions of a table."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

PARTS = 64


def summed_counts(rows: DataFrame, add: Callable[[pd.DataFrame, np.ndarray], None], cells: int) -> np.ndarray:
    """``cells`` counters that ``add`` raises for each batch of ``rows``.

    Each task sends one array, cut into parts that are summed by many tasks, so
    what reaches the driver has a fixed size.
    """
    part = -(-cells // PARTS)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(PARTS * part, np.int32)
        for batch in batches:
            add(batch, total)
        if total.any():
            yield pd.DataFrame({"part": range(PARTS), "counts": [
                total[i * part:(i + 1) * part].tobytes() for i in range(PARTS)]})

    def merge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for i, counts in zip(batch["part"], batch["counts"]):
                sums[i] = sums.get(i, 0) + np.frombuffer(counts, np.int32).astype(np.int64)
        yield pd.DataFrame({"part": list(sums), "counts": [s.tobytes() for s in sums.values()]})

    schema, total = "part int, counts binary", np.zeros(PARTS * part, np.int64)
    for row in rows.mapInPandas(count, schema).repartition(PARTS, "part").mapInPandas(merge, schema).collect():
        total[row.part * part:(row.part + 1) * part] = np.frombuffer(row.counts, np.int64)
    return total[:cells]
