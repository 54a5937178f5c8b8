"""Flight events: expansion, stored payloads, JSON encoding and extracts.

A corrected flight gives up to three events, ``departed`` at ``dep_time``,
``arrived`` at ``arr_time`` and ``wheelsoff`` at ``wheels_off``, each only when
that time is known.  The expansion is a generator over a three-element
array in the same task as the flight, so it adds no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flightspark.functions.clocks import format_plain_time
from flightspark.session import materialize
from flightspark.schemas import (
    ARRIVED,
    DATE_FORMAT,
    DEPARTED,
    EVENT_FIELDS,
    FLIGHT_FIELDS,
    TIME_FIELDS,
    WHEELSOFF,
)

EVENT_TIME_FIELD = {DEPARTED: "dep_time", ARRIVED: "arr_time", WHEELSOFF: "wheels_off"}
# Order in which a flight's events are listed.
EVENT_ORDER = [DEPARTED, ARRIVED, WHEELSOFF]


def flight_events(flights: DataFrame) -> DataFrame:
    """Each corrected flight's events with all 21 fields, ``event_type`` and ``event_time``.

    Cancelled and diverted flights are not filtered: they give events for
    whatever times they have.  Repeated flights give repeated events.
    """
    candidates = F.array(*[
        F.struct(F.lit(kind).alias("event_type"), F.col(EVENT_TIME_FIELD[kind]).alias("event_time"))
        for kind in EVENT_ORDER
    ])
    present = F.filter(candidates, lambda e: e["event_time"].isNotNull())
    return flights.select(*FLIGHT_FIELDS, F.inline(present))


def stored_payload(events: DataFrame) -> DataFrame:
    """Events with only their type's fields kept; the others are NULL."""
    def keep(field: str) -> Column:
        types = [kind for kind, fields in EVENT_FIELDS.items() if field in fields]
        if len(types) == len(EVENT_FIELDS):
            return F.col(field)
        return F.when(F.col("event_type").isin(*types), F.col(field))

    return events.select(*[keep(f).alias(f) for f in FLIGHT_FIELDS], "event_type", "event_time")


def _json_value(field: str) -> Column:
    """A field as it appears in event JSON: times and dates as text."""
    if field in TIME_FIELDS or field == "event_time":
        return F.coalesce(format_plain_time(F.col(field)), F.lit(""))
    if field == "fl_date":
        return F.date_format(F.col(field), DATE_FORMAT)
    return F.col(field)


def event_json(event_type: Column) -> Column:
    """``event_data``: the type's fields, ``event_type`` and ``event_time`` as JSON.

    Times are UTC text ``YYYY-MM-DD HH:MM:SS`` and empty text when NULL, the
    date is ``YYYY-MM-DD``, other NULLs are JSON null.
    """
    def encode(kind: str) -> Column:
        fields = EVENT_FIELDS[kind] + ["event_type", "event_time"]
        return F.to_json(
            F.struct(*[_json_value(f).alias(f) for f in fields]), {"ignoreNullFields": "false"}
        )

    out = None
    for kind in EVENT_ORDER:
        out = (F.when if out is None else out.when)(event_type == kind, encode(kind))
    return out


def stored_events(flights: DataFrame) -> DataFrame:
    """The event table's rows: payload fields, type, time and ``event_data``."""
    events = stored_payload(flight_events(flights))
    return events.withColumn("event_data", event_json(F.col("event_type")))


def flight_date_window(start: str, end: str) -> tuple[str, str]:
    """Flight dates that can have an event in ``[start, end)``, as ``(first, last)``.

    An event time is the flight date at 00:00 UTC plus a clock of at most 99
    hours 99 minutes, minus a standard offset within 16 hours either way,
    plus at most one day of rollover: less than six days after the date and
    less than one day before it.  Filtering flights on this window first
    lets the scan skip the other dates.
    """
    import datetime as dt

    first = dt.date.fromisoformat(start[:10]) - dt.timedelta(days=6)
    last = dt.date.fromisoformat(end[:10]) + dt.timedelta(days=1)
    return first.isoformat(), last.isoformat()


def range_extract(events: DataFrame, start: str, end: str) -> DataFrame:
    """Feed messages of stored events with ``start <= event_time < end``.

    Only flights neither cancelled nor diverted are kept.  ``start`` and
    ``end`` are UTC text; the filter reaches a Parquet scan of stored events.
    """
    t = F.col("event_time")
    return events.filter(
        (t >= F.to_timestamp(F.lit(start)))
        & (t < F.to_timestamp(F.lit(end)))
        & (F.col("cancelled") == F.lit(False))
        & (F.col("diverted") == F.lit(False))
    ).select("event_type", t.alias("notify_time"), "event_data")


def number_in_time_order(extract: DataFrame) -> DataFrame:
    """The extract with ``seq``, its 1-based position in ascending ``notify_time``.

    A range-partitioned sort gives the total order, and a hash as second key
    lets a busy minute spread over several partitions; each sorted partition is
    counted, the counts are turned into starting offsets (one small row per
    partition) and each row adds its position within the partition.  No step
    brings the rows into one task.
    """
    ordered = extract.repartitionByRange("notify_time", F.xxhash64("event_data")).sortWithinPartitions("notify_time").select(
        "*",
        F.spark_partition_id().alias("_part"),
        F.monotonically_increasing_id().alias("_mid"),
    )
    ordered = materialize(ordered)
    firsts = ordered.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first"))
    starts = firsts.select(
        "_part",
        "_first",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_before"),
    ).fillna({"_before": 0})
    return ordered.join(F.broadcast(starts), "_part").select(
        (F.col("_before") + F.col("_mid") - F.col("_first") + 1).alias("seq"),
        "event_type",
        "notify_time",
        "event_data",
    )
