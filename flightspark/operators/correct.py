"""Time correction of flights: airport lookup, UTC conversion and overnight repair.

The flights are never shuffled.  Airports and the offset calendar are small
lookup tables (their size does not grow with the flights), counted and then
broadcast, so each flight is looked up in four hash joins inside its own
task: origin airport, destination airport, and the calendar for each end.

Times are converted with the zone's *standard* offset all year: the local
clock on the flight date, minus the standard offset in force at local
midnight.  Summer times in zones with daylight saving therefore differ by an
hour from true UTC; ``civil_local_to_utc`` gives true UTC.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightspark.functions.clocks import clock_seconds, roll_past
from flightspark.operators.tzcalendar import known_zone, with_standard_offset
from flightspark.schemas import (
    ARRIVAL_CLOCKS,
    CLOCKS,
    DEPARTURE_CLOCKS,
    FLIGHT_FIELDS,
    RAW_FLIGHT_FIELDS,
    ROLLOVER_FIELDS,
)

INVALID, UNKNOWN_AIRPORT, UNKNOWN_ZONE = "invalid", "unknown_airport", "unknown_zone"


def attach_airports(flights: DataFrame, airports: DataFrame, how: str = "left") -> DataFrame:
    """Add ``origin_timezone``, ``dest_timezone`` and whether each airport is known.

    ``airports`` is ``(airport_seq_id, timezone)``, unique by id and already
    marked for broadcast when small.  With ``how="inner"`` flights with an
    unknown airport at either end leave the result.
    """
    origin = airports.select(
        F.col("airport_seq_id").alias("_o_id"),
        F.col("timezone").alias("origin_timezone"),
        F.lit(True).alias("origin_known"),
    )
    dest = airports.select(
        F.col("airport_seq_id").alias("_d_id"),
        F.col("timezone").alias("dest_timezone"),
        F.lit(True).alias("dest_known"),
    )
    joined = (
        flights.join(origin, F.col("origin_airport_seq_id") == F.col("_o_id"), how)
        .join(dest, F.col("dest_airport_seq_id") == F.col("_d_id"), how)
        .drop("_o_id", "_d_id")
    )
    return joined.withColumn("origin_known", F.coalesce("origin_known", F.lit(False))).withColumn(
        "dest_known", F.coalesce("dest_known", F.lit(False))
    )


def missing_end(origin_known: Column, dest_known: Column) -> Column:
    """``origin``, ``dest`` or ``both`` for a flight with an unknown airport."""
    return (
        F.when(~origin_known & ~dest_known, "both")
        .when(~origin_known, "origin")
        .when(~dest_known, "dest")
    )


def _any_clock(fields: list[str]) -> Column:
    out = F.lit(False)
    for f in fields:
        out = out | F.col(f"_s_{f}").isNotNull()
    return out


def _convert(conformed: DataFrame, airports: DataFrame, calendar: DataFrame):
    """Look up both ends and convert the six clocks; rollover not applied yet.

    Each clock is parsed once into seconds after midnight (NULL when not four
    digits).  Returns the joined rows, the converted clock columns and the
    condition that drops a flight for an unknown zone: a zone the tz database
    does not know, at an end with at least one four-digit clock.
    """
    parsed = conformed.select("*", *[clock_seconds(F.col(c)).alias(f"_s_{c}") for c in CLOCKS])
    df = attach_airports(parsed, airports, "left")
    df = with_standard_offset(df, calendar, "origin_timezone", "fl_date", "_dep_std")
    df = with_standard_offset(df, calendar, "dest_timezone", "fl_date", "_arr_std")
    midnight = F.unix_date(F.col("fl_date")).cast("long") * 86400

    def utc(clock: str, offset: str) -> Column:
        return F.timestamp_seconds(midnight + F.col(f"_s_{clock}") - F.col(offset))

    conv = {c: utc(c, "_dep_std") for c in DEPARTURE_CLOCKS}
    conv.update({c: utc(c, "_arr_std") for c in ARRIVAL_CLOCKS})
    zone_dropped = (
        (~known_zone("origin_timezone", "_dep_std") & _any_clock(DEPARTURE_CLOCKS))
        | (~known_zone("dest_timezone", "_arr_std") & _any_clock(ARRIVAL_CLOCKS))
    )
    return df, conv, zone_dropped


def correct_flights(conformed: DataFrame, airports: DataFrame, calendar: DataFrame,
                    keep: list[str] | None = None) -> DataFrame:
    """The 21 corrected fields plus ``reason`` for every conformed flight.

    ``conformed`` is the output of a conform front end (typed fields plus
    ``reason``).  ``reason`` stays NULL for a corrected flight; otherwise it is
    ``invalid``, ``unknown_airport`` or ``unknown_zone``, the first that
    applies.  ``keep`` names extra columns carried through unchanged.

    The departure offset is the origin's standard offset when ``wheels_off``
    converted and 0.0 otherwise; the arrival offset likewise with
    ``wheels_on``.  Then ``wheels_off``, ``crs_arr_time``, ``arr_time`` and
    ``wheels_on`` gain 24 hours, once, when earlier than the departure.
    """
    keep = keep or []
    df, conv, zone_dropped = _convert(conformed, airports, calendar)
    reason = (
        F.when(F.col("reason").isNotNull(), F.lit(INVALID))
        .when(~F.col("origin_known") | ~F.col("dest_known"), F.lit(UNKNOWN_AIRPORT))
        .when(zone_dropped, F.lit(UNKNOWN_ZONE))
    )
    dep_offset = F.when(conv["wheels_off"].isNotNull(), F.col("_dep_std")).otherwise(F.lit(0.0))
    arr_offset = F.when(conv["wheels_on"].isNotNull(), F.col("_arr_std")).otherwise(F.lit(0.0))
    staged = df.select(
        *[F.col(k) for k in keep],
        *[F.col(c) for c in RAW_FLIGHT_FIELDS if c not in conv],
        *[conv[c].alias(c) for c in conv],
        dep_offset.alias("dep_airport_tzoffset"),
        arr_offset.alias("arr_airport_tzoffset"),
        reason.alias("reason"),
    )
    rolled = {c: roll_past(F.col(c), F.col("dep_time")) for c in ROLLOVER_FIELDS}
    return staged.select(
        *[F.col(k) for k in keep],
        *[rolled.get(c, F.col(c)).alias(c) for c in FLIGHT_FIELDS],
        "reason",
    )


def converted_before_rollover(conformed: DataFrame, airports: DataFrame, calendar: DataFrame) -> DataFrame:
    """The converted times of corrected flights as they were before rollover."""
    df, conv, zone_dropped = _convert(conformed, airports, calendar)
    kept = F.col("reason").isNull() & F.col("origin_known") & F.col("dest_known") & ~zone_dropped
    return df.filter(kept).select(*[conv[c].alias(c) for c in conv])
