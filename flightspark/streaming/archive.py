"""A message archive that recognises copies at any distance.

A bus can go back and deliver its feeds again from an earlier time.  Copies of a
message carry the same publish time, so the archive is laid out by the hour of
publishing and serves as its own index: a micro-batch is compared only with the
message ids stored for the hours it touches.  No state is kept between
micro-batches, however long the archive grows.

The table holds every decoded field and the message's id and event time.  Its
partition columns are ``published`` (the hour, as ``2015-05-01-13``) and
``load_id``.  A micro-batch that runs again after a failure replaces its own load
and is not compared with it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from flightspark.operators import feeds
from flightspark.schemas import EVENT_SCHEMA
from flightspark.session import use_utc
from flightspark.sinks.tables import LOAD_COLUMN, replace_load, require_table
from flightspark.streaming.loads import setting, start_loads
from flightspark.streaming.monitor import Feeds, merged_feeds

HOUR_COLUMN = "published"
ARCHIVE_COLUMNS = ", ".join(
    ["message_id bigint", "event_ts timestamp", *[f"{f.name} {f.dataType.simpleString()}" for f in EVENT_SCHEMA.fields]])


def add_messages(messages: DataFrame, table: str, load: str) -> None:
    """Store the decodable messages that the archive lacks as one load of it.

    ``messages`` has the feed columns.  Copies among them count once, and messages
    whose body is no JSON object are left out.
    """
    hour = F.coalesce(F.date_format("publish_ts", "yyyy-MM-dd-HH"), F.lit("unknown"))
    messages = messages.withColumn(HOUR_COLUMN, hour)
    # As many values as hours; with them Spark opens only those partitions.
    hours = [row[0] for row in messages.select(HOUR_COLUMN).distinct().collect()]
    if not hours:
        return
    stored = messages.sparkSession.table(table).filter(F.col(HOUR_COLUMN).isin(hours) & (F.col(LOAD_COLUMN) != load))
    decoded = feeds.decode_messages(feeds.with_event_time(messages), body="value", keep=["message_id", "event_ts", HOUR_COLUMN])
    new = feeds.one_per_message(decoded).join(stored.select("message_id"), "message_id", "left_anti")
    replace_load(new, table, load)


def start_archive(spark: SparkSession, feed_paths: Feeds, table: str, checkpoint: str,
                  max_files_per_trigger: int | None = None, available_now: bool = True,
                  partitions: int | None = None) -> StreamingQuery:
    """Start the stream that adds the subscribed feeds' messages to an existing archive table.

    A new checkpoint reads its feeds from the start and adds only what is missing,
    so going back to an earlier time needs nothing but the feeds themselves.
    One stream should write to an archive at a time.
    """
    columns = [name for name, _ in require_table(use_utc(spark), table)]
    if columns[-2:] != [HOUR_COLUMN, LOAD_COLUMN]:
        raise ValueError(f"table {table} needs the partition columns {HOUR_COLUMN} and {LOAD_COLUMN}")
    paths = {topic: feed for topic, feed in feed_paths.items() if topic in feeds.SUBSCRIBED}
    with setting(spark, "spark.sql.shuffle.partitions", partitions):
        return start_loads(merged_feeds(spark, paths, max_files_per_trigger),
                           lambda batch, load: add_messages(batch, table, load), checkpoint, f"archive_{table}", available_now)
