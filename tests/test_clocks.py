import datetime as dt

import pytest
from pyspark.sql import functions as F

from flightspark.functions.clocks import (
    civil_local_to_utc,
    local_to_utc,
    roll_past,
    valid_datetime,
    valid_hhmm,
)


def one(spark, expr, schema, row):
    return spark.createDataFrame([row], schema).select(expr.alias("x")).first().x


@pytest.mark.parametrize(
    "clock, ok",
    [("0000", True), ("2400", True), ("9999", True), ("0930", True), ("930", False), ("", False),
     ("12a3", False), (" 123", False), ("1234\n", False), ("١٢٣٤", False), ("12345", False), (None, False)],
)
def test_valid_hhmm(spark, clock, ok):
    assert one(spark, valid_hhmm(F.col("c")), "c string", (clock,)) is ok


@pytest.mark.parametrize(
    "day, clock, offset, expected",
    [
        (dt.date(2015, 5, 18), "0000", -25200.0, dt.datetime(2015, 5, 18, 7, 0)),
        (dt.date(2015, 3, 7), "1433", -21600.0, dt.datetime(2015, 3, 7, 20, 33)),
        (dt.date(2015, 11, 15), "1842", -21600.0, dt.datetime(2015, 11, 16, 0, 42)),
        (dt.date(2015, 5, 18), "2400", -25200.0, dt.datetime(2015, 5, 19, 7, 0)),
        (dt.date(2015, 5, 18), "9999", -25200.0, dt.datetime(2015, 5, 22, 11, 39)),
        (dt.date(2015, 5, 18), "930", -25200.0, None),
        (dt.date(2015, 5, 18), "1200", None, None),
    ],
)
def test_local_to_utc(spark, day, clock, offset, expected):
    expr = local_to_utc(F.col("d"), F.col("c"), F.col("o"))
    assert one(spark, expr, "d date, c string, o double", (day, clock, offset)) == expected


def test_rollover(spark):
    rows = [
        (dt.datetime(2015, 1, 1, 9), dt.datetime(2015, 1, 2, 0), dt.datetime(2015, 1, 2, 9)),
        (dt.datetime(2015, 1, 2, 0), dt.datetime(2015, 1, 2, 0), dt.datetime(2015, 1, 2, 0)),
        (dt.datetime(2015, 1, 1, 9), None, dt.datetime(2015, 1, 1, 9)),
        (None, dt.datetime(2015, 1, 2, 0), None),
        # More than a day early still moves only one day.
        (dt.datetime(2014, 12, 30, 9), dt.datetime(2015, 1, 2, 0), dt.datetime(2014, 12, 31, 9)),
    ]
    df = spark.createDataFrame(rows, "t timestamp, dep timestamp, want timestamp")
    for r in df.select(roll_past(F.col("t"), F.col("dep")).alias("got"), "want").collect():
        assert r.got == r.want


@pytest.mark.parametrize(
    "text, ok",
    [("2015-05-01 10:00:00", True), ("2015-5-1 1:2:3", True), ("2015-02-29 00:00:00", False),
     ("2016-02-29 00:00:00", True), ("2015-05-01 24:00:00", False), ("2015-05-01 23:59:61", True),
     ("2015-05-01 23:59:62", False), ("2015-05-01T10:00:00", False), ("", False), (None, False),
     ("2015-05-01 10:00", False), ("15-05-01 10:00:00", False), ("2015-05-01  10:00:00", False)],
)
def test_valid_datetime(spark, text, ok):
    assert one(spark, valid_datetime(F.col("t")), "t string", (text,)) is ok


def test_civil_clock(spark):
    expr = civil_local_to_utc(F.col("d"), F.col("c"), F.col("z"))
    schema = "d date, c string, z string"
    assert one(spark, expr, schema, (dt.date(2015, 3, 8), "1200", "America/Denver")) == dt.datetime(2015, 3, 8, 18)
    assert one(spark, expr, schema, (dt.date(2015, 11, 1), "1200", "America/Denver")) == dt.datetime(2015, 11, 1, 19)
    assert one(spark, expr, schema, (dt.date(2015, 3, 8), "12a0", "America/Denver")) is None
