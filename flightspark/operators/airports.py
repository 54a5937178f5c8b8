"""Filters and projections of the raw airport reference file.

The raw file is a DataFrame of ``(line_no, line)``: one row per text line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightspark.functions.csvline import field_at, split_csv_line
from flightspark.functions.numbers import decimal_text, integer_text
from flightspark.schemas import (
    AIRPORT_CSV_COLUMNS,
    AIRPORT_HEADER_PREFIX,
    LATITUDE_POS,
    LONGITUDE_POS,
    SEQ_ID_POS,
)

US_TEXT = "United States"


def is_header(line: Column) -> Column:
    """The line starts with the header's first column name, case-sensitive."""
    return line.startswith(AIRPORT_HEADER_PREFIX)


def mentions(line: Column, text: str = US_TEXT) -> Column:
    """The line contains ``text`` anywhere, case-sensitive."""
    return line.contains(text)


def parsed_coordinates(line: Column) -> tuple[Column, Column]:
    """Latitude and longitude of a raw line as finite doubles, else NULL."""
    fields = split_csv_line(line)
    return decimal_text(field_at(fields, LATITUDE_POS)), decimal_text(field_at(fields, LONGITUDE_POS))


def drop_header(lines: DataFrame) -> DataFrame:
    """Every line except header lines, wherever they occur."""
    return lines.filter(~is_header(F.col("line")))


def us_lines(lines: DataFrame, text: str = US_TEXT) -> DataFrame:
    """Lines that mention ``text`` anywhere: the country column or a name."""
    return lines.filter(mentions(F.col("line"), text))


def valid_coordinates(lines: DataFrame) -> DataFrame:
    """``(line_no, latitude, longitude)`` of lines whose coordinates are finite numbers.

    No range check is made; empty fields, NaN, infinities and missing fields fail.
    """
    lat, lon = parsed_coordinates(F.col("line"))
    return (
        lines.select("line_no", lat.alias("latitude"), lon.alias("longitude"))
        .filter(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    )


def us_airports(lines: DataFrame, text: str = US_TEXT) -> DataFrame:
    """Lines that are not headers, mention ``text`` and have valid coordinates.

    The cheap text tests run before the line is split.  Lines are unchanged.
    """
    line = F.col("line")
    lat, lon = parsed_coordinates(line)
    return lines.filter(
        ~is_header(line) & mentions(line, text) & lat.isNotNull() & lon.isNotNull()
    )


def split_airport_lines(lines: DataFrame) -> DataFrame:
    """``line_no`` and the 32 positional text fields of each line, NULL past its end."""
    fields = split_csv_line(F.col("line"))
    return lines.select(
        "line_no",
        *[field_at(fields, i).alias(name.lower()) for i, name in enumerate(AIRPORT_CSV_COLUMNS)],
    )


def airport_locations(lines: DataFrame, text: str = US_TEXT) -> DataFrame:
    """One ``(airport_seq_id, latitude, longitude)`` per sequence id of the US lines.

    The id is field 0 as an integer; lines without one are dropped.  When
    several lines share an id, the one with the largest ``line_no`` wins.  The
    grouping is a partial-then-final aggregate, so repeated ids are combined
    before the shuffle.
    """
    fields = split_csv_line(F.col("line"))
    located = us_airports(lines, text).select(
        "line_no",
        integer_text(field_at(fields, SEQ_ID_POS)).alias("airport_seq_id"),
        decimal_text(field_at(fields, LATITUDE_POS)).alias("latitude"),
        decimal_text(field_at(fields, LONGITUDE_POS)).alias("longitude"),
    ).filter(F.col("airport_seq_id").isNotNull())
    latest = F.max_by(F.struct("latitude", "longitude"), F.col("line_no"))
    return (
        located.groupBy("airport_seq_id")
        .agg(latest.alias("p"))
        .select("airport_seq_id", "p.latitude", "p.longitude")
    )


# Reference SQL (DuckDB) over the raw table ``airport_lines``, used to test
# the two line filters.
AIRPORT_LINES_WITHOUT_HEADER_SQL = """
SELECT line_no, line
FROM airport_lines
WHERE NOT starts_with(line, 'AIRPORT_SEQ_ID')
"""

AIRPORT_LINES_MENTIONING_US_SQL = """
SELECT line_no, line
FROM airport_lines
WHERE contains(line, 'United States')
"""
