"""File outputs: corrected flights as JSON lines, locations as CSV, event feeds.

Every writer takes a destination folder that must not exist yet; existing
output is never removed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightspark.functions.clocks import format_plain_time
from flightspark.schemas import DATE_FORMAT, FLIGHT_FIELDS, TIME_FIELDS


# Files of JSON lines hold at most this many flights, as one task reads a compressed file.
LINES_PER_FILE = 1_000_000


def _json_field(name: str) -> Column:
    if name in TIME_FIELDS:
        return F.coalesce(format_plain_time(F.col(name)), F.lit(""))
    if name == "fl_date":
        return F.date_format(F.col(name), DATE_FORMAT)
    return F.col(name)


def flight_json_lines(flights: DataFrame) -> DataFrame:
    """One JSON object per corrected flight, as a ``line`` text column.

    The 21 fields are written with nulls; times are UTC text and empty when
    NULL, the date is ``YYYY-MM-DD``.
    """
    record = F.struct(*[_json_field(f).alias(f) for f in FLIGHT_FIELDS])
    return flights.select(F.to_json(record, {"ignoreNullFields": "false"}).alias("line"))


def write_flight_json_lines(flights: DataFrame, folder: str) -> None:
    """Write corrected flights as sharded, gzip-compressed JSON-lines files under ``folder``."""
    lines = flight_json_lines(flights).write.mode("errorifexists").option("maxRecordsPerFile", LINES_PER_FILE)
    lines.text(folder, compression="gzip")


def location_lines(locations: DataFrame) -> DataFrame:
    """``(airport_seq_id, line)``: headerless ``id,latitude,longitude,timezone``.

    Coordinates are written in the shortest form that reads back to the same
    double; a NULL zone is an empty field.
    """
    line = F.concat_ws(
        ",",
        F.col("airport_seq_id").cast("string"),
        F.col("latitude").cast("string"),
        F.col("longitude").cast("string"),
        F.coalesce(F.col("timezone"), F.lit("")),
    )
    return locations.select("airport_seq_id", line.alias("line"))


def write_locations(locations: DataFrame, folder: str) -> None:
    """Write locations as headerless four-column CSV text under ``folder``."""
    location_lines(locations).select("line").write.mode("errorifexists").text(folder)


def feed_messages(extract: DataFrame) -> DataFrame:
    """Feed messages of extracted events, one per event.

    ``value`` is the event data unchanged and ``event_ts`` the event time as
    RFC 3339 text; the message is published at its event time.  ``extract``
    must carry ``seq`` (see ``number_in_time_order``), which becomes the
    message id.
    """
    rfc3339 = F.concat(F.date_format("notify_time", "yyyy-MM-dd'T'HH:mm:ss"), F.lit("+00:00"))
    return extract.select(
        "event_type",
        F.col("seq").alias("message_id"),
        F.col("notify_time").alias("publish_ts"),
        rfc3339.alias("event_ts"),
        F.col("event_data").alias("value"),
    )


def write_feeds(extract: DataFrame, folder: str) -> None:
    """Route each extracted event to ``folder/event_type=<type>/``.

    Within a feed, files are range-partitioned by publish time.
    """
    messages = feed_messages(extract)
    (
        messages.repartitionByRange("event_type", "publish_ts")
        .sortWithinPartitions("publish_ts")
        .write.mode("errorifexists")
        .partitionBy("event_type")
        .parquet(folder)
    )


def feed_folder(folder: str, event_type: str) -> str:
    """The folder of one event type's feed under a feed root."""
    return f"{folder.rstrip('/')}/event_type={event_type}"
