"""Stored months: replacing one, and replaying from them, on flights made up for the tests."""

import datetime as dt
import uuid

import pytest

from flightspark.operators.events import range_extract, stored_events
from flightspark.plans.months import reload_month, store_months, stored_range
from flightspark.schemas import CORRECTED_FLIGHT_SCHEMA, STORED_EVENT_SCHEMA
from flightspark.sinks.tables import MissingTableError


def flight(day, carrier, hour=12):
    at = [dt.datetime.combine(day, dt.time()) + dt.timedelta(hours=hour, minutes=10 * i) for i in range(6)]
    return (day, carrier, 1, "ORD", -21600.0, 2, "DFW", -21600.0, at[0], at[1], 10, 5, at[2], at[3], 5, at[4], at[5], 0, False, False, 800.0)


def flights(spark, *rows):
    return spark.createDataFrame([*rows], CORRECTED_FLIGHT_SCHEMA)


@pytest.fixture()
def tables(spark, scratch):
    names = []
    for schema in (CORRECTED_FLIGHT_SCHEMA, STORED_EVENT_SCHEMA):
        columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schema.fields)
        names.append(f"months_{uuid.uuid4().hex[:8]}")
        spark.sql(f"CREATE TABLE {names[-1]} ({columns}, flight_month string) USING parquet PARTITIONED BY (flight_month) "
                  f"LOCATION '{scratch}/{names[-1]}'")
    return names


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_a_month_is_replaced_whole(spark, tables):
    # The flight of 30 April has all its events on 1 May.
    april, old, new = flight(dt.date(2015, 4, 30), "AA", hour=25), flight(dt.date(2015, 5, 9), "OLD"), flight(dt.date(2015, 5, 31), "NEW")
    store_months(flights(spark, april, old, old), *tables)
    delivered = flights(spark, new, new, flight(dt.date(2015, 6, 1), "JUN"))
    for _ in range(2):
        reload_month(delivered, "2015-05", *tables)
        expected = flights(spark, april, new, new)
        assert rows(spark.table(tables[0]).drop("flight_month")) == rows(expected)
        assert rows(spark.table(tables[1]).drop("flight_month")) == rows(stored_events(expected))
    reload_month(flights(spark), "2015-05", *tables)
    assert rows(spark.table(tables[0]).drop("flight_month")) == rows(flights(spark, april))


def test_replay_reads_only_the_months_it_needs(spark, tables):
    store_months(flights(spark, *[flight(dt.date(2015, month, 20), "AA") for month in range(1, 13)]), *tables)
    events = spark.table(tables[1])
    found = stored_range(events, "2015-05-20 00:00:00", "2015-05-21 00:00:00")
    assert rows(found) == rows(range_extract(events, "2015-05-20 00:00:00", "2015-05-21 00:00:00")) and found.count() == 3
    assert {path.rsplit("/", 2)[1] for path in found.inputFiles()} == {"flight_month=2015-05"}


def test_missing_tables_and_bad_months(spark, tables):
    with pytest.raises(MissingTableError):
        reload_month(flights(spark), "2015-05", tables[0], "no_such_events")
    with pytest.raises(ValueError):
        reload_month(flights(spark), "2015-13", *tables)
