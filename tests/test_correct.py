import datetime as dt

import pytest
from pyspark.sql import functions as F

from flightspark.operators.tzcalendar import offset_calendar
from flightspark.plans import flight_correction as fc

import brute

D = dt.datetime
RAW = ("FL_DATE date, UNIQUE_CARRIER string, FL_NUM bigint, ORIGIN_AIRPORT_SEQ_ID bigint, ORIGIN string, "
       "DEST_AIRPORT_SEQ_ID bigint, DEST string, CRS_DEP_TIME string, DEP_TIME string, DEP_DELAY double, "
       "TAXI_OUT double, WHEELS_OFF string, WHEELS_ON string, TAXI_IN double, CRS_ARR_TIME string, "
       "ARR_TIME string, ARR_DELAY double, CANCELLED boolean, DIVERTED boolean, DISTANCE double")

# Airports of the cases below: made-up ids with zones.
AIRPORTS = [(1013603, "America/Chicago"), (1129803, "America/Chicago"), (2000001, "America/Denver"),
            (2000002, "America/Denver"), (3000001, None), (4000001, "Nope/X")]


def flight(day, origin, dest, crs_dep, dep, wheels_off, wheels_on, crs_arr, arr, dep_delay=0.0, arr_delay=0.0,
           cancelled=False, diverted=False, carrier="AA"):
    return (day, carrier, 1, origin, "ORG", dest, "DST", crs_dep, dep, dep_delay, 10.0, wheels_off, wheels_on,
            5.0, crs_arr, arr, arr_delay, cancelled, diverted, 500.0)


@pytest.fixture(scope="module")
def lookups(spark):
    airports = spark.createDataFrame(AIRPORTS, "airport_seq_id long, timezone string")
    return fc.Lookups(F.broadcast(airports), F.broadcast(offset_calendar(airports)))


def correct(spark, lookups, rows):
    flights = spark.createDataFrame(rows, RAW)
    return fc.corrected_with_reasons(flights, lookups).orderBy("crs_dep_time").collect()


def test_whole_flight_example(spark, lookups):
    (r,) = correct(spark, lookups, [flight(dt.date(2015, 3, 7), 1013603, 1129803, "1433", "1433", "1440",
                                           "1525", "1533", "1533")])
    assert r.reason is None
    assert (r.dep_time, r.arr_time, r.wheels_off) == (D(2015, 3, 7, 20, 33), D(2015, 3, 7, 21, 33),
                                                      D(2015, 3, 7, 20, 40))
    assert r.dep_airport_tzoffset == -21600.0 and r.arr_airport_tzoffset == -21600.0


@pytest.mark.parametrize("day, clock, zone_id, want", [
    (dt.date(2015, 1, 5), "0547", 1013603, D(2015, 1, 5, 11, 47)),
    (dt.date(2015, 11, 15), "1842", 1013603, D(2015, 11, 16, 0, 42)),
    (dt.date(2015, 5, 18), "0659", 1013603, D(2015, 5, 18, 12, 59)),
    (dt.date(2015, 1, 26), "0613", 2000001, D(2015, 1, 26, 13, 13)),
    (dt.date(2015, 3, 8), "1200", 2000001, D(2015, 3, 8, 19, 0)),
    (dt.date(2015, 11, 1), "1200", 2000001, D(2015, 11, 1, 19, 0)),
])
def test_departures_use_standard_offset(spark, lookups, day, clock, zone_id, want):
    (r,) = correct(spark, lookups, [flight(day, zone_id, zone_id, clock, clock, clock, clock, clock, clock)])
    assert r.dep_time == want


def test_missing_wheels_give_zero_offsets(spark, lookups):
    (r,) = correct(spark, lookups, [flight(dt.date(2015, 3, 7), 2000001, 2000002, "1200", "1200", None, None,
                                           "1300", "1300")])
    assert r.dep_time == D(2015, 3, 7, 19, 0)
    assert r.dep_airport_tzoffset == 0.0 and r.arr_airport_tzoffset == 0.0


@pytest.mark.parametrize("clock", ["930", "", "12a3", None])
def test_invalid_clock_is_null(spark, lookups, clock):
    (r,) = correct(spark, lookups, [flight(dt.date(2015, 3, 7), 2000001, 2000002, "1200", "1200", "1210",
                                           "1300", "1310", clock)])
    assert r.reason is None and r.arr_time is None


def test_overnight_rollover(spark, lookups):
    rows = [
        flight(dt.date(2015, 1, 5), 2000001, 2000002, "2300", "2330", "2340", "0100", "0050", "0110"),
        flight(dt.date(2015, 1, 5), 2000001, 2000002, "1000", "1200", "1210", "1250", "1100", "1300"),
    ]
    delayed, overnight = correct(spark, lookups, rows)
    assert overnight.dep_time == D(2015, 1, 6, 6, 30) and overnight.arr_time == D(2015, 1, 6, 8, 10)
    assert overnight.wheels_on == D(2015, 1, 6, 8, 0)
    # Leaving after the scheduled arrival pushes that arrival a day on.
    assert delayed.crs_arr_time == D(2015, 1, 6, 18, 0)
    assert delayed.crs_dep_time == D(2015, 1, 5, 17, 0)


def test_midnight_and_unchecked_clocks(spark, lookups):
    (r,) = correct(spark, lookups, [flight(dt.date(2015, 5, 18), 2000001, 2000002, "2400", "2400", "9999",
                                           "9999", "2400", "2400")])
    assert r.dep_time == D(2015, 5, 19, 7, 0) and r.wheels_off == D(2015, 5, 22, 11, 39)


def test_drops_and_reasons(spark, lookups):
    rows = [
        flight(dt.date(2015, 3, 7), 9999999, 2000002, "1200", "1200", "1210", "1300", "1310", "1310"),
        flight(dt.date(2015, 3, 7), 2000001, 4000001, "1200", "1200", "1210", "1300", "1310", "1310"),
        flight(dt.date(2015, 3, 7), 2000001, 4000001, "1201", "1201", "1211", "", "93", None),
        flight(dt.date(2015, 3, 7), 2000001, 3000001, "1202", "1202", "1212", "1300", "1310", "1310"),
        flight(dt.date(2015, 3, 7), 2000001, 2000002, "1203", "1203", "1213", "1300", "1310", "1310",
               dep_delay=5.5),
        flight(dt.date(2015, 3, 7), 2000001, 2000002, "1204", None, None, None, "1310", None, cancelled=True),
        flight(dt.date(2015, 3, 7), 2000001, 2000002, "1205", "1205", "1215", "1300", "1310", "1310",
               carrier=None),
    ]
    got = correct(spark, lookups, rows)
    reasons = [r.reason for r in got]
    assert reasons == ["unknown_airport", "unknown_zone", None, None, "invalid", None, "invalid"]
    assert got[3].arr_time is None and got[3].arr_airport_tzoffset == 0.0 and got[3].dep_time is not None
    assert got[5].dep_time is None


def test_rejects_keep_raw_values(spark, lookups):
    rows = [flight(dt.date(2015, 3, 7), 2000001, 2000002, "1203", "1203", "1213", "1300", "1310", "1310",
                   dep_delay=5.5)]
    (r,) = fc.flight_rejects(spark.createDataFrame(rows, RAW), lookups).collect()
    assert r.dep_delay == 5.5 and r.reason == "invalid" and r.crs_dep_time == "1203"


def test_correction_matches_brute_force(spark, data_root):
    root = f"{data_root}/sf0.001"
    lines = spark.read.parquet(f"{root}/airport_lines.parquet")
    polygons = spark.read.parquet(f"{root}/zone_polygons.parquet")
    airports = brute.airport_dimension([(r.line_no, r.line) for r in lines.collect()],
                                       [r.asDict(recursive=True) for r in polygons.collect()])
    lookups = fc.Lookups.build(lines, polygons)
    flights = spark.read.parquet(f"{root}/flights.parquet")
    raw = fc.flight_table_scan(flights).collect()
    expected = {}
    for r in raw:
        reason, out = brute.correct_row(r.asDict(), airports)
        key = (reason,) + ((r.fl_date, r.origin_airport_seq_id, out["dep_time"], out["arr_time"],
                            out["wheels_on"], out["dep_airport_tzoffset"], out["arr_airport_tzoffset"])
                           if out else (r.fl_date, r.origin_airport_seq_id))
        expected[key] = expected.get(key, 0) + 1
    got = {}
    for r in fc.corrected_with_reasons(flights, lookups).collect():
        key = (r.reason,) + ((r.fl_date, r.origin_airport_seq_id, r.dep_time, r.arr_time, r.wheels_on,
                              r.dep_airport_tzoffset, r.arr_airport_tzoffset)
                             if r.reason is None else (r.raw.fl_date, r.raw.origin_airport_seq_id))
        got[key] = got.get(key, 0) + 1
    assert got == expected


def test_sample_is_repeatable_and_sized(spark):
    rows = spark.range(200000).selectExpr("id", "id % 7 AS k")
    sample = fc.sample_flights(rows, 0.01)
    first = sorted(r.id for r in sample.collect())
    assert first == sorted(r.id for r in sample.collect())
    n, rate = 200000, 0.01
    assert abs(len(first) - n * rate) <= 5 * (n * rate * (1 - rate)) ** 0.5
    assert fc.sample_flights(rows, None) is rows
    assert fc.sample_flights(rows, 0.0).count() == 0
