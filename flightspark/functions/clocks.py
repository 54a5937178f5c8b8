"""Local ``hhmm`` clocks, UTC instants and overnight repair, as Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exactly four ASCII digits; \A and \z anchor the whole text (``$`` would also
# accept a trailing line break).
HHMM_PATTERN = r"\A[0-9]{4}\z"

# Date and time text as Python's "%Y-%m-%d %H:%M:%S" reads it: a four-digit
# year and one- or two-digit month, day, hour, minute and second.
DATETIME_PATTERN = r"\A([0-9]{4})-([0-9]{1,2})-([0-9]{1,2}) ([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})\z"


def valid_hhmm(clock: Column) -> Column:
    """True for exactly four ASCII digits; no range check, NULL is false."""
    return F.coalesce(clock.rlike(HHMM_PATTERN), F.lit(False))


def clock_seconds(clock: Column) -> Column:
    """Seconds after midnight of a valid clock: hours and minutes, unchecked.

    ``2400`` is the next midnight and ``9999`` is 99 hours and 99 minutes.
    """
    hours = F.substring(clock, 1, 2).cast("int")
    minutes = F.substring(clock, 3, 2).cast("int")
    return F.when(valid_hhmm(clock), hours * 3600 + minutes * 60)


def local_to_utc(fl_date: Column, clock: Column, offset_seconds: Column) -> Column:
    """The UTC instant of a local clock on ``fl_date`` at a fixed UTC offset.

    The flight date at 00:00 UTC, plus the clock's hours and minutes, minus the
    offset.  NULL when the clock is not four digits or the offset is unknown.
    """
    seconds = F.unix_date(fl_date).cast("long") * 86400 + clock_seconds(clock) - offset_seconds
    return F.when(
        valid_hhmm(clock) & offset_seconds.isNotNull() & fl_date.isNotNull(),
        F.timestamp_seconds(seconds),
    )


def roll_past(t: Column, dep: Column) -> Column:
    """``t`` plus 24 hours, once, when it is strictly before ``dep``; else ``t``."""
    return F.when(
        t.isNotNull() & dep.isNotNull() & (t < dep), F.timestamp_add("HOUR", F.lit(24), t)
    ).otherwise(t)


def valid_datetime(text: Column) -> Column:
    """True when ``text`` is a real date and time in ``YYYY-MM-DD HH:MM:SS`` form.

    Month, day, hour, minute and second may have one or two digits; the date
    must exist, hours run to 23, minutes to 59 and seconds to 61 (leap seconds
    are accepted as text).  NULL and empty text are false.
    """
    parts = [F.regexp_extract(text, DATETIME_PATTERN, i) for i in range(1, 7)]
    year, month, day, hour, minute, second = [F.when(p != "", p.cast("int")) for p in parts]
    date_text = F.format_string("%04d-%02d-%02d", year, month, day)
    date_ok = F.try_to_timestamp(date_text, F.lit("yyyy-MM-dd")).isNotNull() & (year >= 1)
    ok = (
        text.rlike(DATETIME_PATTERN)
        & date_ok
        & (hour <= 23)
        & (minute <= 59)
        & (second <= 61)
    )
    return F.coalesce(ok, F.lit(False))


def parse_plain_time(text: Column) -> Column:
    """Read UTC text ``YYYY-MM-DD HH:MM:SS``; empty or malformed text is NULL."""
    return F.try_to_timestamp(text, F.lit("yyyy-M-d H:m:s"))


def format_plain_time(ts: Column) -> Column:
    """UTC text ``YYYY-MM-DD HH:MM:SS`` of an instant; NULL stays NULL."""
    return F.date_format(ts, "yyyy-MM-dd HH:mm:ss")


def local_wall_time(fl_date: Column, clock: Column) -> Column:
    """The local wall time of a clock on ``fl_date``, held as a UTC-based timestamp."""
    return F.timestamp_seconds(F.unix_date(fl_date).cast("long") * 86400 + clock_seconds(clock))


def civil_local_to_utc(fl_date: Column, clock: Column, zone: Column) -> Column:
    """True UTC of a local clock: the instant whose civil time in ``zone`` it is.

    Daylight saving is included.  ``zone`` must be a name the tz database
    knows; callers pass NULL for other names, which gives NULL.
    """
    return F.when(zone.isNotNull(), F.to_utc_timestamp(local_wall_time(fl_date, clock), zone))


def seconds_between(later: Column, earlier: Column) -> Column:
    """Seconds from ``earlier`` to ``later`` as a double."""
    return (F.unix_micros(later) - F.unix_micros(earlier)).cast("double") / 1_000_000
