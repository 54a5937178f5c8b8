"""Batch reports over stored events and feed messages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightspark.functions.clocks import format_plain_time
from flightspark.operators import feeds
from flightspark.operators.delays import delay_stats, delay_stats_by_panes
from flightspark.schemas import ARRIVED, DEPARTED


def decoded_feed_events(messages: DataFrame) -> DataFrame:
    """Subscribed, deduplicated, decodable messages as typed events.

    Carries ``message_id`` and ``event_ts``, the event-time attribute read as
    an instant; messages without a readable attribute have no event time and
    are left out.  Repeated deliveries are dropped after decoding, so that only
    the columns a report uses are shuffled and not the bodies.
    """
    decoded = feeds.decode_messages(feeds.subscribed(messages), keep=["message_id", "event_ts"])
    timed = feeds.with_event_time(decoded).filter(F.col("event_ts").isNotNull())
    return feeds.one_per_message(timed)


def airport_delay_report(stored_events: DataFrame, by_panes: bool = True) -> DataFrame:
    """Delay statistics with window bounds from stored events of flown flights.

    Departed and arrived events of flights neither cancelled nor diverted,
    windowed by their own event time.  With ``by_panes`` events are first
    combined per airport and five-minute pane, so that an event is shuffled
    once and not for each of its windows; the rows are the same.
    """
    flown = stored_events.filter(
        F.col("event_type").isin(DEPARTED, ARRIVED)
        & (F.col("cancelled") == F.lit(False))
        & (F.col("diverted") == F.lit(False))
    )
    if by_panes:
        return delay_stats_by_panes(flown, "event_time")
    return delay_stats(flown, "event_time", with_window=True)


def time_texts(attrs: DataFrame, attr: str = "attr") -> DataFrame:
    """An RFC 3339 attribute, its instant and its plain, UTC-suffixed and RFC 3339 texts."""
    instant = feeds.rfc3339_instant(F.col(attr))
    plain = format_plain_time(instant)
    return attrs.select(
        F.col(attr),
        instant.alias("instant"),
        plain.alias("plain"),
        F.concat(plain, F.lit(" UTC")).alias("with_utc"),
        F.concat(F.date_format(instant, "yyyy-MM-dd'T'HH:mm:ss"), F.lit("+00:00")).alias("rfc3339"),
    )


def airport_daily_delays(corrected: DataFrame) -> DataFrame:
    """Per airport and UTC day: departures and arrivals with their mean delays.

    Each flight contributes its departure to the origin on the UTC day of
    ``dep_time`` and its arrival to the destination on the day of
    ``arr_time``; missing times contribute nothing.  One pass and one
    partial-then-final aggregate, so a hub airport sends one partial row per
    day and task.
    """
    ends = F.array(
        F.struct(F.col("origin").alias("airport"), F.to_date("dep_time").alias("day"),
                 F.lit(True).alias("is_dep"), F.col("dep_delay").alias("delay")),
        F.struct(F.col("dest").alias("airport"), F.to_date("arr_time").alias("day"),
                 F.lit(False).alias("is_dep"), F.col("arr_delay").alias("delay")),
    )
    rows = corrected.select(F.inline(F.filter(ends, lambda e: e["day"].isNotNull())))
    return rows.groupBy("airport", "day").agg(
        F.count(F.when(F.col("is_dep"), 1)).alias("departures"),
        F.avg(F.when(F.col("is_dep"), F.col("delay"))).alias("avg_dep_delay"),
        F.count(F.when(~F.col("is_dep"), 1)).alias("arrivals"),
        F.avg(F.when(~F.col("is_dep"), F.col("delay"))).alias("avg_arr_delay"),
    )
