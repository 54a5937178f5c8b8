"""Delay statistics of the windows that each micro-batch closes.

A message counts in a dozen sliding windows, but is stored once: every micro-batch
adds the few fields that the statistics need to a folder, and then counts the windows
that its latest event time closes from what is stored.  Nothing else is kept between
micro-batches, and messages whose windows have all closed are not read again.

The watermark is the latest event time seen, less a delay.  A window is written by the
micro-batch that moves the watermark to its end or beyond, and never again, so messages
that come later no longer count in it.

Every attempt at a micro-batch writes new folders.  The next one goes on from a small
record of the one before, which also names the folders that count.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flightspark.operators import feeds
from flightspark.operators.delays import STAT_COLUMNS, keyed_by_airport, sliding_windows, statistics
from flightspark.sinks.tables import replace_load

# With more folders of open windows than this, they are written together as one.
MOST_FOLDERS = 32
_EVENTS = "message_id bigint, event_ts timestamp, decoded boolean, airport string, event_type string, " \
          "arr_delay bigint, dep_delay bigint, event_time timestamp"
# Times are in microseconds.  A folder is read until the watermark reaches the end of its last window.
_PROGRESS = "watermark bigint, open array<struct<folder: string, until: bigint>>"


def _time(micros: int) -> Column:
    return F.timestamp_micros(F.lit(micros).cast("long"))


def _progress_before(spark: SparkSession, folder: str, load: str) -> tuple[int | None, list[tuple[str, int]]]:
    """The watermark after the micro-batch before this load, and the folders with open windows."""
    query, number = load.rsplit("-", 1)
    if int(number) == 0:
        return None, []
    found = spark.read.schema(_PROGRESS).json(f"{folder}/progress/{query}-{int(number) - 1:09d}/*").first()
    return found.watermark, [(part.folder, part.until) for part in found.open]


def add_closed_windows(batch: DataFrame, table: str, load: str, folder: str, delay: str, size: str, slide: str) -> None:
    """Store a micro-batch of feed messages and write the windows it closes as one load of ``table``.

    ``folder`` belongs to the stream.  Where the table has the columns ``window_start`` and
    ``window_end``, they are filled too.  Messages without event time are left out, and those
    that cannot be decoded only move the watermark.
    """
    spark, attempt = batch.sparkSession, uuid.uuid4().hex
    (closed, opened), new = _progress_before(spark, folder, load), f"{folder}/messages/{load}/{attempt}"
    timed = feeds.with_event_time(batch).filter("event_ts IS NOT NULL")
    read = keyed_by_airport(feeds.read_bodies(timed, "value", ["message_id", "event_ts"]))
    read.selectExpr(*[column.split()[0] for column in _EVENTS.split(", ")]).write.parquet(new)

    last, length = F.max("event_ts"), F.expr(f"INTERVAL {size}")
    reached, until = spark.read.schema(_EVENTS).parquet(new).agg(
        F.unix_micros(last - F.expr(f"INTERVAL {delay}")), F.unix_micros(last + length)).first()
    watermark = max((time for time in (closed, reached) if time is not None), default=None)
    if until is not None:
        opened.append((new, until))
    if watermark != closed:
        events, ends = spark.read.schema(_EVENTS).parquet(*[path for path, _ in opened]), F.col("window.end")
        due = events.filter(F.col("decoded") & (F.col("event_ts") < _time(watermark)))
        if closed is not None:
            due = due.filter(F.col("event_ts") >= _time(closed) - length)
        due = sliding_windows(feeds.one_per_message(due), "event_ts", size, slide).filter(ends <= _time(watermark))
        if closed is not None:
            due = due.filter(ends > _time(closed))
        stats = due.groupBy("window", "airport").agg(*statistics())
        replace_load(stats.select(F.col("window.start").alias("window_start"), ends.alias("window_end"), *STAT_COLUMNS), table, load)
        opened = [(path, until) for path, until in opened if until > watermark]
        if len(opened) > MOST_FOLDERS:
            events = spark.read.schema(_EVENTS).parquet(*[path for path, _ in opened])
            events.filter(F.col("event_ts") + length > _time(watermark)).write.parquet(f"{new}-open")
            opened = [(f"{new}-open", max(until for _, until in opened))]
    parts = F.array(*[F.struct(F.lit(path).alias("folder"), F.lit(until).cast("long").alias("until")) for path, until in opened])
    spark.range(0, 1, 1, 1).select(F.lit(watermark).cast("long").alias("watermark"), parts.alias("open")).write.json(
        f"{folder}/progress/{load}/{attempt}")
