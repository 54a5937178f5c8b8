"""Starting streaming queries whose micro-batches are loads of existing tables."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from concurrent.futures import Future
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery


@contextmanager
def setting(spark: SparkSession, name: str, value: str | int | None) -> Iterator[None]:
    """Give a session setting another value for a while; None leaves it as it is."""
    if value is None:
        yield
        return
    before = spark.conf.get(name)
    spark.conf.set(name, str(value))
    try:
        yield
    finally:
        spark.conf.set(name, before)


def start_loads(stream: DataFrame, write: Callable[[DataFrame, str], None], checkpoint: str, name: str,
                available_now: bool = True, mode: str = "append") -> StreamingQuery:
    """Start a query that hands each micro-batch to ``write`` with the id of its load.

    The id joins the query's own id, which its checkpoint keeps, and the batch's
    number.  A batch that is run again after a failure has the same id and can
    replace what it left; a new checkpoint gets new ids, also at a path that was
    used before.
    """
    started: Future[str] = Future()

    def load(batch: DataFrame, number: int) -> None:
        write(batch, f"{started.result()}-{number:09d}")

    writer = stream.writeStream.outputMode(mode).option("checkpointLocation", checkpoint).queryName(name).foreachBatch(load)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="0 seconds")
    try:
        query = writer.start()
    except BaseException as error:
        started.set_exception(error)
        raise
    started.set_result(query.id)
    return query
