"""Standard UTC offsets of time zones by date, as a small lookup table.

A zone's standard offset on a date is its UTC offset minus the daylight-saving
amount, both taken at local midnight starting that date.  Spark has no
function for it, so the offsets come from the tz database as packaged by
pytz: for each zone named in the data, a task builds the date ranges over
which the standard offset at local midnight stays the same.  The ranges are
split by calendar year, so a flight finds its range with an equi-join on
``(timezone, year)`` plus a date-range test against two or three candidates.

Zones that pytz does not know get no rows: a non-null zone without a match
is an unknown zone.
"""

from __future__ import annotations

import datetime as dt
import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType, IntegerType, StringType, StructField, StructType

# Years with their own buckets; earlier and later dates fall into the first
# and last bucket, whose ranges are open towards the past and the future.
FIRST_YEAR = 1900
LAST_YEAR = 2100
_MIN_DATE = dt.date(1, 1, 1)
_MAX_DATE = dt.date(9999, 12, 31)
# Transition dates are evaluated from this date on; earlier dates keep the
# zone's oldest offset.
_SCAN_FROM = dt.date(1800, 1, 2)

# The calendar is built in Python tasks; shipping this module's code with the
# task lets executors run it without the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

CALENDAR_SCHEMA = StructType([
    StructField("timezone", StringType()),
    StructField("year", IntegerType()),
    StructField("valid_from", DateType()),
    StructField("valid_to", DateType()),
    StructField("std_offset", DoubleType()),
])


def _zone(name: str):
    import pytz

    try:
        return pytz.timezone(name)
    except (pytz.UnknownTimeZoneError, ValueError, AttributeError):
        return None


def standard_offset(zone, day: dt.date) -> float:
    """Seconds of the zone's standard offset at local midnight of ``day``."""
    local = zone.localize(dt.datetime(day.year, day.month, day.day))
    return (local.utcoffset() - local.dst()).total_seconds()


def _candidate_days(zone) -> list[dt.date]:
    """Days around each transition: the only places the offset can change."""
    days = {_SCAN_FROM}
    times = getattr(zone, "_utc_transition_times", None) or []
    infos = getattr(zone, "_transition_info", None) or []
    for i, when in enumerate(times):
        if when.year < _SCAN_FROM.year:
            continue
        offsets = {infos[i][0]} | ({infos[i - 1][0]} if i > 0 else set())
        for off in offsets:
            local_day = (when + off).date()
            for shift in (-1, 0, 1):
                days.add(local_day + dt.timedelta(days=shift))
    return sorted(d for d in days if _SCAN_FROM <= d < _MAX_DATE)


def offset_ranges(name: str) -> list[tuple[dt.date, dt.date, float]]:
    """``(valid_from, valid_to, std_offset)`` ranges covering all dates, end exclusive."""
    zone = _zone(name)
    if zone is None:
        return []
    ranges: list[list] = []
    for day in _candidate_days(zone):
        value = standard_offset(zone, day)
        if not ranges:
            ranges.append([_MIN_DATE, None, value])
        elif value != ranges[-1][2]:
            ranges[-1][1] = day
            ranges.append([day, None, value])
    ranges[-1][1] = _MAX_DATE
    return [tuple(r) for r in ranges]


def _year_bounds(year: int) -> tuple[dt.date, dt.date]:
    start = _MIN_DATE if year == FIRST_YEAR else dt.date(year, 1, 1)
    end = _MAX_DATE if year == LAST_YEAR else dt.date(year + 1, 1, 1)
    return start, end


def zone_calendar_rows(name: str) -> list[tuple]:
    """The calendar rows of one zone, split by year bucket."""
    rows = []
    ranges = offset_ranges(name)
    for year in range(FIRST_YEAR, LAST_YEAR + 1):
        lo, hi = _year_bounds(year)
        for start, end, value in ranges:
            if start < hi and end > lo:
                rows.append((name, year, max(start, lo), min(end, hi), value))
    return rows


def _build(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    columns = [f.name for f in CALENDAR_SCHEMA.fields]
    for batch in batches:
        rows = []
        for name in batch["timezone"].dropna().unique():
            rows.extend(zone_calendar_rows(str(name)))
        yield pd.DataFrame(rows, columns=columns)


def offset_calendar(zones: DataFrame, column: str = "timezone") -> DataFrame:
    """The calendar of the distinct non-null zones in ``zones[column]``.

    Its size is bounded by the number of zones times the year buckets times
    the few ranges per year, whatever the number of flights.
    """
    names = zones.select(F.col(column).alias("timezone")).filter(F.col("timezone").isNotNull()).distinct()
    return names.mapInPandas(_build, CALENDAR_SCHEMA)


def year_bucket(day: Column) -> Column:
    """The calendar bucket of a date."""
    return F.least(F.greatest(F.year(day), F.lit(FIRST_YEAR)), F.lit(LAST_YEAR))


def with_standard_offset(
    df: DataFrame, calendar: DataFrame, zone_col: str, date_col: str, out_col: str
) -> DataFrame:
    """Add ``out_col``: the standard offset of ``zone_col`` on ``date_col``.

    A left join, so rows keep their place; the offset is NULL for a NULL zone
    and for a zone the tz database does not know.  ``calendar`` is expected to
    be marked for broadcast by the caller after a size check.
    """
    cal = calendar.select(
        F.col("timezone").alias(f"_{out_col}_tz"),
        F.col("year").alias(f"_{out_col}_year"),
        F.col("valid_from").alias(f"_{out_col}_from"),
        F.col("valid_to").alias(f"_{out_col}_to"),
        F.col("std_offset").alias(out_col),
    )
    day = F.col(date_col)
    cond = (
        (F.col(zone_col) == F.col(f"_{out_col}_tz"))
        & (year_bucket(day) == F.col(f"_{out_col}_year"))
        & (day >= F.col(f"_{out_col}_from"))
        & (day < F.col(f"_{out_col}_to"))
    )
    return df.join(cal, cond, "left").drop(
        f"_{out_col}_tz", f"_{out_col}_year", f"_{out_col}_from", f"_{out_col}_to"
    )


def known_zone(zone_col: str, offset_col: str) -> Column:
    """False only for a non-null zone that the calendar does not know."""
    return F.col(zone_col).isNull() | F.col(offset_col).isNotNull()
