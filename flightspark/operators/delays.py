"""Per-airport delay statistics over sliding event-time windows.

Events are grouped by airport and by every window of ``size`` that contains
their event time; windows start at multiples of ``slide`` since the epoch and
are half-open.  The same function serves tables and watermarked streams.

The aggregate is partial-then-final: each task combines its rows per
(window, airport) before the shuffle, so a busy hub airport sends one
partial row per window and task rather than its events.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightspark.operators.feeds import event_airport
from flightspark.schemas import ARRIVED, DEPARTED

WINDOW_SIZE = "1 hour"
WINDOW_SLIDE = "5 minutes"
# Panes meet in blocks of this many windows' length, so few of them belong to two blocks.
BLOCK_WINDOWS = 24
STAT_COLUMNS = ["airport", "avg_arr_delay", "avg_dep_delay", "num_flights", "start_time", "end_time"]


def keyed_by_airport(events: DataFrame) -> DataFrame:
    """Events with ``airport``: origin for departures, destination otherwise."""
    return events.withColumn(
        "airport", event_airport(F.col("event_type"), F.col("origin"), F.col("dest"))
    )


def sliding_windows(df: DataFrame, time_col: str, size: str = WINDOW_SIZE, slide: str = WINDOW_SLIDE) -> DataFrame:
    """One row per input row and window containing ``time_col``."""
    return df.select("*", F.window(F.col(time_col), size, slide).alias("window"))


def statistics() -> list[Column]:
    """The aggregates of one airport and window, as :func:`delay_stats` describes them."""
    return [
        F.avg(F.when(F.col("event_type") == ARRIVED, F.col("arr_delay"))).alias("avg_arr_delay"),
        F.avg(F.when(F.col("event_type") == DEPARTED, F.col("dep_delay"))).alias("avg_dep_delay"),
        F.count(F.lit(1)).alias("num_flights"),
        F.min("event_time").alias("start_time"),
        F.max("event_time").alias("end_time"),
    ]


def delay_stats(
    events: DataFrame,
    time_col: str = "event_ts",
    size: str = WINDOW_SIZE,
    slide: str = WINDOW_SLIDE,
    with_window: bool = False,
) -> DataFrame:
    """Delay statistics per (window, airport) with at least one event.

    ``avg_arr_delay`` averages ``arr_delay`` of arrivals and ``avg_dep_delay``
    ``dep_delay`` of departures, skipping NULLs; ``num_flights`` counts all
    events; ``start_time``/``end_time`` are the least and greatest
    ``event_time`` of the events (not the window bounds).
    """
    keyed = keyed_by_airport(events)
    grouped = keyed.groupBy(F.window(F.col(time_col), size, slide).alias("window"), "airport").agg(*statistics())
    bounds = [F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end")]
    return grouped.select(*(bounds if with_window else []), *STAT_COLUMNS)


def delay_stats_by_panes(
    events: DataFrame,
    time_col: str = "event_time",
    size_seconds: int = 3600,
    slide_seconds: int = 300,
) -> DataFrame:
    """Delay statistics with window bounds, built from pre-aggregated panes.

    Events are first combined per airport and pane (the ``slide``-long
    interval their time falls in); each pane then joins the ``size / slide``
    windows that contain it, and windows combine their panes' sums, counts,
    minima and maxima.  Window and pane bounds are multiples of the slide
    since the epoch, so a window is exactly its panes and the result equals
    :func:`delay_stats`.  The expansion then works on panes instead of
    events, which pays off when airports have many events per pane.
    """
    if size_seconds % slide_seconds:
        raise ValueError("the window size must be a multiple of the slide")
    keyed = keyed_by_airport(events)
    seconds = F.floor(F.unix_micros(F.col(time_col)) / 1_000_000).cast("long")
    pane = (seconds - F.pmod(seconds, F.lit(slide_seconds))).alias("pane")
    arrived = F.col("event_type") == ARRIVED
    departed = F.col("event_type") == DEPARTED
    panes = keyed.filter(F.col(time_col).isNotNull()).groupBy(pane, "airport").agg(
        F.sum(F.when(arrived, F.col("arr_delay"))).alias("arr_sum"),
        F.count(F.when(arrived, F.col("arr_delay"))).alias("arr_n"),
        F.sum(F.when(departed, F.col("dep_delay"))).alias("dep_sum"),
        F.count(F.when(departed, F.col("dep_delay"))).alias("dep_n"),
        F.count(F.lit(1)).alias("n"),
        F.min("event_time").alias("first"),
        F.max("event_time").alias("last"),
    )
    return windows_of_panes(panes, size_seconds, slide_seconds)


def windows_of_panes(panes: DataFrame, size_seconds: int = 3600, slide_seconds: int = 300) -> DataFrame:
    """Delay statistics with window bounds from sums per airport and pane.

    ``panes`` has ``airport``, ``pane`` (its start in seconds), the sums and counts
    of known delays ``arr_sum, arr_n, dep_sum, dep_n``, the events ``n`` and their
    ``first`` and ``last`` time.

    Panes are shuffled once, by airport and block of time, and spread over their
    windows afterwards, where they lie.
    """
    block_seconds = BLOCK_WINDOWS * size_seconds

    def block(start: Column) -> Column:
        return F.floor(start / block_seconds)

    earliest = F.col("pane") - (size_seconds - slide_seconds)
    blocks = panes.withColumn("block", F.explode(F.sequence(block(earliest), block(F.col("pane"))))).repartition("airport", "block")
    spread_out = blocks.withColumn("start", F.explode(F.sequence(earliest, F.col("pane"), F.lit(slide_seconds).cast("long"))))
    windows = spread_out.filter(block(F.col("start")) == F.col("block")).groupBy("airport", "block", "start").agg(
        (F.sum("arr_sum") / F.sum("arr_n")).alias("avg_arr_delay"),
        (F.sum("dep_sum") / F.sum("dep_n")).alias("avg_dep_delay"),
        F.sum("n").alias("num_flights"),
        F.min("first").alias("start_time"),
        F.max("last").alias("end_time"),
    )
    return windows.select(
        F.timestamp_seconds("start").alias("window_start"),
        F.timestamp_seconds(F.col("start") + size_seconds).alias("window_end"),
        "airport",
        F.when(F.col("avg_arr_delay").isNotNull(), F.col("avg_arr_delay").cast("double")).alias("avg_arr_delay"),
        F.col("avg_dep_delay").cast("double").alias("avg_dep_delay"),
        F.col("num_flights").cast("long").alias("num_flights"),
        "start_time",
        "end_time",
    )


# Reference SQL (DuckDB) over ``feed_messages``: delay statistics per window
# and airport, with the window bounds.  A message belongs to the 12 windows
# starting at the multiples of 300 s that are at most 3,600 s before it.
DELAY_WINDOWS_SQL = """
WITH feed_events AS (
  SELECT CAST(CAST(event_ts AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS TIMESTAMP) AS event_ts,
         body->>'$.event_type' AS event_type,
         CASE WHEN body->>'$.event_type' = 'departed' THEN body->>'$.origin' ELSE body->>'$.dest' END AS airport,
         TRY_CAST(body->>'$.dep_delay' AS DOUBLE) AS dep_delay,
         TRY_CAST(body->>'$.arr_delay' AS DOUBLE) AS arr_delay,
         TRY_CAST(NULLIF(body->>'$.event_time', '') AS TIMESTAMP) AS event_time
  FROM (SELECT DISTINCT ON (message_id) * FROM feed_messages WHERE topic IN ('departed', 'arrived'))
  WHERE CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END
), windowed AS (
  SELECT to_timestamp((epoch(event_ts)::BIGINT // 300 - i) * 300)::TIMESTAMP AS window_start, *
  FROM feed_events, range(12) AS t(i)
)
SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end, airport,
       avg(CASE WHEN event_type = 'arrived' THEN arr_delay END) AS avg_arr_delay,
       avg(CASE WHEN event_type = 'departed' THEN dep_delay END) AS avg_dep_delay,
       count(*) AS num_flights,
       min(event_time) AS start_time,
       max(event_time) AS end_time
FROM windowed
GROUP BY window_start, airport
"""

DELAY_STATS_SQL = (
    "SELECT airport, avg_arr_delay, avg_dep_delay, num_flights, start_time, end_time FROM ("
    + DELAY_WINDOWS_SQL + ")"
)
AVG_ARRIVAL_DELAY_SQL = "SELECT window_start, airport, avg_arr_delay FROM (" + DELAY_WINDOWS_SQL + ")"
AVG_DEPARTURE_DELAY_SQL = "SELECT window_start, airport, avg_dep_delay FROM (" + DELAY_WINDOWS_SQL + ")"
EVENT_COUNT_SQL = "SELECT window_start, airport, num_flights FROM (" + DELAY_WINDOWS_SQL + ")"
EVENT_SPAN_SQL = "SELECT window_start, airport, start_time, end_time FROM (" + DELAY_WINDOWS_SQL + ")"
