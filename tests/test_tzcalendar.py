import datetime as dt

import pytest
import pytz
from hypothesis import given, settings
from hypothesis import strategies as st

from flightspark.operators import tzcalendar as C

ZONES = ["America/Denver", "America/Chicago", "America/New_York", "America/Phoenix", "America/Adak",
         "America/Anchorage", "America/Metlakatla", "America/Indiana/Winamac", "Pacific/Honolulu",
         "Pacific/Guam", "America/Puerto_Rico", "America/Detroit", "Europe/London", "UTC"]


def lookup(rows, day):
    year = min(max(day.year, C.FIRST_YEAR), C.LAST_YEAR)
    found = [r[4] for r in rows if r[1] == year and r[2] <= day < r[3]]
    assert len(found) == 1
    return found[0]


@settings(max_examples=300, deadline=None)
@given(zone=st.sampled_from(ZONES), day=st.dates(dt.date(1880, 1, 1), dt.date(2120, 12, 31)))
def test_calendar_matches_tz_database(zone, day):
    rows = C.zone_calendar_rows(zone)
    assert lookup(rows, day) == C.standard_offset(pytz.timezone(zone), day)


def test_standard_offset_ignores_daylight_saving():
    rows = C.zone_calendar_rows("America/Denver")
    assert lookup(rows, dt.date(2015, 1, 15)) == -25200.0
    assert lookup(rows, dt.date(2015, 7, 15)) == -25200.0


def test_unknown_zone_has_no_rows():
    assert C.zone_calendar_rows("Nope/X") == []


@pytest.mark.parametrize("zone", ["America/Denver", "Pacific/Guam"])
def test_calendar_in_spark(spark, zone):
    zones = spark.createDataFrame([(zone,), (zone,), (None,), ("Nope/X",)], "timezone string")
    cal = C.offset_calendar(zones).collect()
    assert {r.timezone for r in cal} == {zone}
    assert len(cal) == len(C.zone_calendar_rows(zone))
