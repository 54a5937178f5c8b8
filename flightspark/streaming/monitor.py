"""The streaming delay monitor.

Reads the ``departed`` and ``arrived`` feeds (folders of messages, or any
streaming DataFrames), takes event time from each message's ``event_ts``
attribute and runs three queries that append to existing tables.  Each
micro-batch is one load of its table: written again after a failure, it
replaces itself, and all earlier rows stay.

* the **archive**: every decoded event, late ones included, once per message;
* the **quarantine**: messages whose body is not a JSON object, kept apart
  instead of failing the stream;
* the **delay statistics**: one row per airport and sliding window, emitted
  once when the watermark passes the window's end.

Repeated deliveries of a message are identical rows that arrive close together.
The archive and the quarantine drop them with state that is kept for a while
after the message was read, so a message counts however late it was
published.  The statistics store each message once while its windows are open
and drop copies when a window closes (see :mod:`flightspark.streaming.closing`).
A late event still counts in every window it belongs to that has not closed.

Each feed's event time comes from its own attribute; the merged stream has
one watermark, the largest event time seen on any feed minus a delay.  A
message can be left out of a window only when that window had closed by
the watermark in force before the message arrived.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from flightspark.operators import feeds
from flightspark.operators.delays import WINDOW_SIZE, WINDOW_SLIDE
from flightspark.schemas import EVENT_SCHEMA, FEED_SCHEMA
from flightspark.sinks.tables import replace_load, require_table
from flightspark.session import use_utc
from flightspark.streaming.closing import add_closed_windows
from flightspark.streaming.loads import setting, start_loads

DEFAULT_DELAY = "10 minutes"
# How long after reading a message its copies are recognised.
DEFAULT_COPY_HORIZON = "1 hour"
# By event type, a folder of messages or a stream of them with the feed columns.
Feeds = dict[str, str | DataFrame]
QUARANTINE_COLUMNS = ["message_id", "topic", "publish_ts", "body"]


@dataclass
class MonitorTargets:
    """Where the monitor writes: three existing tables and a checkpoint root."""

    archive_table: str
    delays_table: str
    quarantine_table: str
    checkpoint_root: str

    def checkpoint(self, query: str) -> str:
        return f"{self.checkpoint_root.rstrip('/')}/{query}"


def read_feed(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the messages of one feed folder (new files in arrival order)."""
    reader = spark.readStream.schema(FEED_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def _topic_streams(spark: SparkSession, feed_paths: Feeds, max_files: int | None) -> dict[str, DataFrame]:
    return {
        topic: (feed if isinstance(feed, DataFrame) else read_feed(spark, feed, max_files)).withColumn("topic", F.lit(topic))
        for topic, feed in feed_paths.items()
    }


def merged_feeds(spark: SparkSession, feed_paths: Feeds, max_files: int | None = None) -> DataFrame:
    """The messages of all feeds as one stream, with their ``topic``."""
    first, *others = _topic_streams(spark, feed_paths, max_files).values()
    for stream in others:
        first = first.unionByName(stream)
    return first


def without_copies(stream: DataFrame, horizon: str = DEFAULT_COPY_HORIZON) -> DataFrame:
    """One row per message; copies are recognised for a while after the message was read."""
    read = stream.withColumn("read_at", F.current_timestamp()).withWatermark("read_at", horizon)
    return read.dropDuplicatesWithinWatermark(["message_id"]).drop("read_at")


def decoded_archive_stream(spark: SparkSession, feed_paths: Feeds,
                           max_files: int | None = None, horizon: str = DEFAULT_COPY_HORIZON) -> DataFrame:
    """Decoded events of all feeds, one per message, late events kept."""
    parts = [without_copies(s, horizon) for s in _topic_streams(spark, feed_paths, max_files).values()]
    merged = parts[0]
    for p in parts[1:]:
        merged = merged.unionByName(p)
    return feeds.decode_messages(merged, body="value")


def quarantine_stream(spark: SparkSession, feed_paths: Feeds,
                      max_files: int | None = None, horizon: str = DEFAULT_COPY_HORIZON) -> DataFrame:
    """Messages of all feeds whose body is not a JSON object, once each.

    Only these are shuffled and remembered to recognise copies.
    """
    streams = _topic_streams(spark, feed_paths, max_files).values()
    parts = [without_copies(feeds.undecodable(s, body="value"), horizon) for s in streams]
    merged = parts[0]
    for p in parts[1:]:
        merged = merged.unionByName(p)
    return merged.select("message_id", "topic", "publish_ts", F.col("value").alias("body"))


def start_delays(spark: SparkSession, feed_paths: Feeds, table: str, checkpoint: str, name: str, delay: str = DEFAULT_DELAY,
                 max_files: int | None = None, available_now: bool = True, size: str = WINDOW_SIZE,
                 slide: str = WINDOW_SLIDE) -> StreamingQuery:
    """Start the stream that adds each window's delay statistics to an existing table when the window closes.

    The messages of open windows are kept in the folder ``open-windows`` of the checkpoint.
    """
    require_table(spark, table)

    def add(batch: DataFrame, load: str) -> None:
        add_closed_windows(batch, table, load, f"{checkpoint}/open-windows", delay, size, slide)

    return start_loads(merged_feeds(spark, feed_paths, max_files), add, checkpoint, name, available_now)


def _start(df: DataFrame, table: str, checkpoint: str, available_now: bool, name: str) -> StreamingQuery:
    require_table(df.sparkSession, table)
    return start_loads(df, lambda batch, load: replace_load(batch, table, load), checkpoint, name, available_now)


def start_monitor(
    spark: SparkSession,
    feed_paths: Feeds,
    targets: MonitorTargets,
    delay: str = DEFAULT_DELAY,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    queries: tuple[str, ...] = ("archive", "quarantine", "delays"),
    state_partitions: int | None = None,
    size: str = WINDOW_SIZE,
    slide: str = WINDOW_SLIDE,
) -> list[StreamingQuery]:
    """Start the monitor's queries and return them.

    ``feed_paths`` maps each subscribed event type to its feed, a folder or a
    streaming DataFrame; only ``departed`` and ``arrived`` are read.  The three
    target tables must already exist, partitioned by a last column ``load_id``;
    they are appended to and never created.  ``size`` and ``slide`` set the
    windows of the statistics.  With
    ``available_now`` the queries process what is there and stop.

    ``state_partitions`` sets how many partitions the queries' state is
    split into when they first start (later restarts keep the number their
    checkpoint recorded); by default the session's shuffle partitions.
    Every micro-batch runs one task per state partition and operator, so
    size it to the stream's rate, not to the batch jobs.
    """
    use_utc(spark)
    with setting(spark, "spark.sql.shuffle.partitions", state_partitions):
        return _start_all(spark, feed_paths, targets, delay, max_files_per_trigger, available_now, queries, size, slide)


def _start_all(spark, feed_paths, targets, delay, max_files_per_trigger, available_now, queries, size, slide):
    paths = {t: p for t, p in feed_paths.items() if t in feeds.SUBSCRIBED}
    started = []
    if "archive" in queries:
        archive = decoded_archive_stream(spark, paths, max_files_per_trigger)
        archive = archive.select(*[f.name for f in EVENT_SCHEMA.fields])
        started.append(_start(archive, targets.archive_table, targets.checkpoint("archive"), available_now,
                              f"archive_{id(targets)}"))
    if "quarantine" in queries:
        bad = quarantine_stream(spark, paths, max_files_per_trigger)
        started.append(_start(bad, targets.quarantine_table, targets.checkpoint("quarantine"), available_now,
                              f"quarantine_{id(targets)}"))
    if "delays" in queries:
        started.append(start_delays(spark, paths, targets.delays_table, targets.checkpoint("delays"), f"delays_{id(targets)}",
                                    delay, max_files_per_trigger, available_now, size, slide))
    return started


def run_monitor(spark: SparkSession, feed_paths: Feeds, targets: MonitorTargets,
                delay: str = DEFAULT_DELAY, max_files_per_trigger: int | None = None,
                state_partitions: int | None = None,
                queries: tuple[str, ...] = ("archive", "quarantine", "delays")) -> None:
    """Process everything the feeds hold now, then stop (an ``availableNow`` run)."""
    for query in start_monitor(spark, feed_paths, targets, delay, max_files_per_trigger, available_now=True,
                               queries=queries, state_partitions=state_partitions):
        query.awaitTermination()
