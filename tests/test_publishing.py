"""Runs that are published whole or not at all."""

import datetime as dt
import uuid

import pytest

from flightspark.plans import publishing
from flightspark.schemas import CORRECTED_FLIGHT_SCHEMA, STORED_EVENT_SCHEMA
from flightspark.sinks.tables import MissingTableError
from tests.test_months import flight, flights


@pytest.fixture()
def targets(spark, scratch):
    names = []
    for schema in (CORRECTED_FLIGHT_SCHEMA, STORED_EVENT_SCHEMA):
        columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schema.fields)
        names.append(f"published_{uuid.uuid4().hex[:8]}")
        spark.sql(f"CREATE TABLE {names[-1]} ({columns}, load_id string) USING parquet PARTITIONED BY (load_id) "
                  f"LOCATION '{scratch}/{names[-1]}'")
    return publishing.PublishedTargets(f"{scratch}/json", *names, f"{scratch}/journal")


def carriers(spark, targets):
    run = publishing.read_published(spark, targets)
    return run and ({r.unique_carrier for r in run.flights.collect()}, {r.unique_carrier for r in run.events.collect()},
                    {r.line.split('"unique_carrier":"')[1][:2] for r in run.json_lines.collect()}, run.json_lines.count())


@pytest.mark.parametrize("breaks_at", ["write_flight_json_lines", "replace_load", "stored_events", "_latest"])
def test_a_failed_run_is_never_seen(spark, targets, monkeypatch, breaks_at):
    assert carriers(spark, targets) is None
    day = dt.date(2015, 5, 1)
    publishing.publish_run(flights(spark, flight(day, "AA")), targets)
    with monkeypatch.context() as broken:
        def fail(*_):
            raise InterruptedError
        broken.setattr(publishing, breaks_at, fail)
        with pytest.raises(InterruptedError):
            publishing.publish_run(flights(spark, flight(day, "BB")), targets)
    assert carriers(spark, targets) == ({"AA"}, {"AA"}, {"AA"}, 1)
    publishing.publish_run(flights(spark, flight(day, "BB"), flight(day, "BB")), targets)
    assert carriers(spark, targets) == ({"BB"}, {"BB"}, {"BB"}, 2)


def test_missing_table(spark, targets):
    with pytest.raises(MissingTableError):
        publishing.publish_run(flights(spark), publishing.PublishedTargets(targets.json_folder, targets.flights_table, "none", targets.journal))
    assert publishing.read_published(spark, targets) is None
