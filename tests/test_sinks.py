import datetime as dt
import json
import uuid

import pytest

from flightspark.schemas import CORRECTED_FLIGHT_SCHEMA
from flightspark.sinks import files
from flightspark.sinks.tables import MissingTableError, append_table, overwrite_table
from flightspark.sources.airports import read_airport_locations

D = dt.datetime


def corrected(spark):
    rows = [(dt.date(2015, 3, 7), "AA", 1, "ORD", -21600.0, 2, "DFW", 0.0, D(2015, 3, 7, 20, 30),
             D(2015, 3, 7, 20, 33), 3, 7, D(2015, 3, 7, 20, 40), None, None, D(2015, 3, 7, 21, 30), None, None,
             False, True, 800.0)]
    return spark.createDataFrame(rows, CORRECTED_FLIGHT_SCHEMA)


def test_json_lines_keep_nulls(spark, scratch):
    folder = f"{scratch}/jsonl"
    files.write_flight_json_lines(corrected(spark), folder)
    (line,) = [r.value for r in spark.read.text(folder).collect()]
    rec = json.loads(line)
    assert len(rec) == 21 and rec["wheels_on"] == "" and rec["taxi_in"] is None
    assert rec["fl_date"] == "2015-03-07" and rec["dep_time"] == "2015-03-07 20:33:00" and rec["diverted"] is True
    with pytest.raises(Exception):
        files.write_flight_json_lines(corrected(spark), folder)


def test_overwrite_needs_existing_table(spark, scratch):
    name = f"t_{uuid.uuid4().hex[:8]}"
    with pytest.raises(MissingTableError):
        overwrite_table(corrected(spark), name)
    assert not spark.catalog.tableExists(name)
    cols = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in reversed(CORRECTED_FLIGHT_SCHEMA.fields))
    spark.sql(f"CREATE TABLE {name} ({cols}) USING parquet LOCATION '{scratch}/{name}'")
    append_table(corrected(spark), name)
    append_table(corrected(spark), name)
    overwrite_table(corrected(spark), name)
    overwrite_table(corrected(spark), name)
    rows = spark.table(name).collect()
    assert len(rows) == 1 and rows[0].origin == "ORD" and rows[0].distance == 800.0


def test_location_round_trip(spark, scratch):
    locs = spark.createDataFrame([(1, 30.123456789, -97.5, "America/Chicago"), (2, 1e-7, -0.0, None),
                                  (3, 61.2, -149.9, "America/Anchorage")],
                                 "airport_seq_id long, latitude double, longitude double, timezone string")
    lines = {r.airport_seq_id: r.line for r in files.location_lines(locs).collect()}
    assert lines[2].endswith(",") and lines[2].count(",") == 3
    files.write_locations(locs, f"{scratch}/loc")
    back = read_airport_locations(spark, f"{scratch}/loc")
    assert sorted(back.collect()) == sorted(locs.collect())
    legacy = spark.createDataFrame([("4,1.5,2.5,None",)], "value string")
    legacy.write.text(f"{scratch}/legacy")
    assert read_airport_locations(spark, f"{scratch}/legacy").first().timezone is None


def test_feed_export(spark, scratch):
    extract = spark.createDataFrame(
        [(1, "departed", D(2015, 5, 1, 10), '{"a": 1}'), (2, "arrived", D(2015, 5, 1, 11), '{"b": 2}')],
        "seq long, event_type string, notify_time timestamp, event_data string")
    files.write_feeds(extract, f"{scratch}/feeds")
    dep = spark.read.parquet(files.feed_folder(f"{scratch}/feeds", "departed")).collect()
    assert [(r.message_id, r.event_ts, r.value) for r in dep] == [(1, "2015-05-01T10:00:00+00:00", '{"a": 1}')]
    everything = spark.read.parquet(f"{scratch}/feeds").select("event_type", "value").collect()
    assert sorted(everything) == sorted([("departed", '{"a": 1}'), ("arrived", '{"b": 2}')])


def test_json_lines_are_compressed_in_bounded_files(spark, scratch, monkeypatch):
    monkeypatch.setattr(files, "LINES_PER_FILE", 2)
    flights = corrected(spark)
    files.write_flight_json_lines(flights.union(flights).union(flights).coalesce(1), f"{scratch}/jsonl")
    written = spark.read.text(f"{scratch}/jsonl")
    assert written.count() == 3 and len(written.inputFiles()) == 2
    assert all(name.endswith(".gz") for name in written.inputFiles())
