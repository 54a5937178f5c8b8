"""Delay statistics that are published once and restated when messages come late.

One stream parses each message once and stores it.  Everything else is read from
what is stored: events, undecodable bodies, published statistics, late messages and
corrections.  No state is kept between micro-batches.

A message's ``mark`` is the latest event time among messages published before it,
less a delay.  Windows that end at or before the mark were published without the
message, which is late for them.  Marks follow from publish times alone, so the
results do not depend on how the stream is cut into micro-batches, as long as it
delivers messages in the order of publishing.
"""

from __future__ import annotations

from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from flightspark.operators import feeds
from flightspark.operators.delays import STAT_COLUMNS, WINDOW_SIZE, WINDOW_SLIDE, keyed_by_airport, sliding_windows, statistics
from flightspark.schemas import DELAY_STATS_SCHEMA, EVENT_SCHEMA
from flightspark.session import use_utc
from flightspark.sinks.tables import LOAD_COLUMN, replace_load, require_table
from flightspark.streaming.loads import setting, start_loads
from flightspark.streaming.monitor import DEFAULT_DELAY

HOUR_COLUMN = "happened"
_HOUR = "yyyy-MM-dd-HH"


def _columns(schema) -> list[str]:
    return [f"{f.name} {f.dataType.simpleString()}" for f in schema.fields]


# Columns of the four tables, without their partition columns: ``happened`` (the hour of the
# event) and ``load_id`` for the messages, ``load_id`` for the others.
MESSAGE_COLUMNS = ", ".join(["message_id bigint", "topic string", "publish_ts timestamp", "event_ts timestamp", "mark timestamp",
                             "decoded boolean", "body string", *_columns(EVENT_SCHEMA)])
LATE_COLUMNS = "message_id bigint, event_type string, event_ts timestamp, airport string, window_start timestamp, " \
               "window_end timestamp, mark timestamp"
PUBLISHED_COLUMNS = ", ".join(["window_start timestamp", "window_end timestamp", *_columns(DELAY_STATS_SCHEMA)])
PROGRESS_COLUMNS = "last_publish timestamp, before_last timestamp, up_to_last timestamp"


@dataclass(frozen=True)
class LedgerTables:
    """Existing tables: messages, late messages per window, published statistics, and how far the stream has come."""

    messages: str
    late: str
    published: str
    progress: str


def _progress(spark: SparkSession, table: str, load: str) -> Row:
    """The last publish time of other loads, and the latest event times before it and up to it."""
    last = F.max(F.struct("last_publish", "before_last", "up_to_last"))
    found = spark.table(table).filter(F.col(LOAD_COLUMN) != load).agg(last.alias("row"))
    return found.select(*[F.unix_micros(f"row.{name}").alias(name) for name in ("last_publish", "before_last", "up_to_last")]).first()


def _time(micros: int | None) -> Column:
    return F.timestamp_micros(F.lit(micros).cast("long"))


def _marks(messages: DataFrame, seen: Row, delay: Column) -> DataFrame:
    """``publish_ts, mark`` of each publish time; only one row per minute is ordered in a single task."""
    times = messages.groupBy("publish_ts").agg(F.max("event_ts").alias("latest")).withColumn("minute", F.date_trunc("minute", "publish_ts"))
    earlier = Window.orderBy("minute").rowsBetween(Window.unboundedPreceding, -1)
    minutes = times.groupBy("minute").agg(F.max("latest").alias("latest")).select("minute", F.max("latest").over(earlier).alias("carried"))
    within = Window.partitionBy("minute").orderBy("publish_ts").rowsBetween(Window.unboundedPreceding, -1)
    stored = F.when(F.col("publish_ts") > _time(seen.last_publish), _time(seen.up_to_last)).otherwise(_time(seen.before_last))
    return times.join(minutes, "minute").select(
        "publish_ts", (F.greatest(F.max("latest").over(within), "carried", stored) - delay).alias("mark"))


def _in_windows(events: DataFrame, size: str, slide: str) -> DataFrame:
    return sliding_windows(keyed_by_airport(events), "event_ts", size, slide)


def add_messages(batch: DataFrame, tables: LedgerTables, load: str, delay: str = DEFAULT_DELAY,
                 size: str = WINDOW_SIZE, slide: str = WINDOW_SLIDE) -> None:
    """Store a micro-batch as one load, with its late messages, and publish the windows it closes.

    ``batch`` has the feed columns and ``topic``.  A message that is delivered again
    is stored once.  Running a load again replaces what it wrote.
    """
    spark, wait = batch.sparkSession, F.expr(f"INTERVAL {delay}")
    timed = feeds.with_event_time(batch).withColumn(HOUR_COLUMN, F.coalesce(F.date_format("event_ts", _HOUR), F.lit("unknown")))
    # As many values as hours; with them Spark opens only those partitions.
    hours = [row[0] for row in timed.select(HOUR_COLUMN).distinct().collect()]
    if not hours:
        return
    seen, stored = _progress(spark, tables.progress, load), spark.table(tables.messages)
    known = stored.filter(F.col(HOUR_COLUMN).isin(hours) & (F.col(LOAD_COLUMN) != load)).select("message_id")
    new = feeds.one_per_message(timed).join(known, "message_id", "left_anti").join(_marks(timed, seen, wait), "publish_ts", "left")
    replace_load(feeds.read_bodies(new, "value", ["message_id", "topic", "publish_ts", "event_ts", "mark", HOUR_COLUMN]),
                 tables.messages, load)

    events = spark.table(tables.messages).filter("decoded AND event_ts IS NOT NULL")
    late = _in_windows(events.filter((F.col(LOAD_COLUMN) == load) & (F.col("event_ts") < F.col("mark"))), size, slide)
    replace_load(late.filter("window.end <= mark").select(
        "message_id", "event_type", "event_ts", "airport", F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"), "mark"), tables.late, load)

    last = F.greatest(F.lit(seen.last_publish).cast("long"), F.unix_micros(F.max("publish_ts")))
    last = timed.agg(last).first()[0]
    carried = seen.up_to_last if seen.last_publish is not None and (last or 0) > seen.last_publish else seen.before_last
    progress = timed.agg(
        _time(last).alias("last_publish"),
        F.greatest(_time(carried), F.max(F.when(F.col("publish_ts") < _time(last), F.col("event_ts")))).alias("before_last"),
        F.greatest(_time(seen.up_to_last), F.max("event_ts")).alias("up_to_last"))
    # Later messages have at least this mark, so these windows take no more of them.
    closing = progress.select(F.unix_micros(F.col("before_last") - wait)).first()[0]
    if closing is not None:
        # Null before anything was published.
        closed = _time(seen.before_last) - wait
        first = closed - F.expr(f"INTERVAL {size}")
        due = events.filter((F.col("event_ts") < _time(closing)) & F.coalesce(
            (F.col("event_ts") >= first) & (F.col(HOUR_COLUMN) >= F.date_format(first, _HOUR)), F.lit(seen.before_last is None)))
        ends = F.col("window.end")
        due = _in_windows(due, size, slide).filter(
            (ends <= _time(closing)) & F.coalesce(ends > closed, F.lit(True)) & F.coalesce(ends > F.col("mark"), F.lit(True)))
        stats = due.groupBy("window", "airport").agg(*statistics())
        replace_load(stats.select(F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), *STAT_COLUMNS),
                     tables.published, load)
    replace_load(progress, tables.progress, load)


def corrections(spark: SparkSession, tables: LedgerTables, size: str = WINDOW_SIZE, slide: str = WINDOW_SLIDE) -> DataFrame:
    """The full statistics of every airport and window with late messages, and their number as ``late_flights``.

    Only the hours that such windows touch are read.
    """
    hour = F.expr("INTERVAL 1 HOUR")
    touched = spark.table(tables.late).select("window_start", "window_end").distinct().select(F.explode(F.sequence(
        F.date_trunc("hour", "window_start"), F.date_trunc("hour", "window_end"), hour)).alias("hour"))
    touched = touched.select(F.date_format("hour", _HOUR).alias(HOUR_COLUMN)).distinct()
    events = spark.table(tables.messages).filter("decoded AND event_ts IS NOT NULL").join(touched, HOUR_COLUMN, "left_semi")
    late = F.count(F.when(F.col("window.end") <= F.col("mark"), 1)).alias("late_flights")
    restated = _in_windows(events, size, slide).groupBy("window", "airport").agg(late, *statistics()).filter("late_flights > 0")
    return restated.select(F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
                           "airport", "late_flights", *STAT_COLUMNS[1:])


def start_ledger(messages: DataFrame, tables: LedgerTables, checkpoint: str, delay: str = DEFAULT_DELAY,
                 available_now: bool = True, partitions: int | None = None) -> StreamingQuery:
    """Start the stream on the subscribed feeds among ``messages``, which come in the order of publishing.

    One stream should write to a ledger at a time; a new checkpoint goes on from what is stored.
    """
    spark = use_utc(messages.sparkSession)
    for table in astuple(tables):
        require_table(spark, table)
    with setting(spark, "spark.sql.shuffle.partitions", partitions):
        return start_loads(feeds.subscribed(messages), lambda batch, load: add_messages(batch, tables, load, delay), checkpoint,
                           f"ledger_{tables.messages}", available_now)
