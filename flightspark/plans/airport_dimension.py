"""The airport dimension: US airport locations with their time zone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightspark.operators.airports import US_TEXT, airport_locations
from flightspark.operators.geo import zone_of_points
from flightspark.session import materialize


def build_airport_dimension(lines: DataFrame, polygons: DataFrame, text: str = US_TEXT) -> DataFrame:
    """``(airport_seq_id, latitude, longitude, timezone)``, one row per airport.

    Header lines are dropped, US lines kept, coordinates validated, one line
    per sequence id kept (the last in the file), then the zone found from the
    coordinates; NULL where no zone polygon contains the airport.
    """
    located = airport_locations(lines, text)
    zones = zone_of_points(located, polygons, key="airport_seq_id")
    return located.join(zones, "airport_seq_id", "left").select(
        "airport_seq_id", "latitude", "longitude", "timezone"
    )


def airport_lookup(dimension: DataFrame) -> DataFrame:
    """``(airport_seq_id, timezone)``, materialized for reuse by the lookups."""
    return materialize(dimension.select("airport_seq_id", "timezone"), reliable=False)


def zone_timezones(dimension: DataFrame) -> DataFrame:
    """The distinct zone names of the dimension."""
    return dimension.select("timezone").filter(F.col("timezone").isNotNull()).distinct()
