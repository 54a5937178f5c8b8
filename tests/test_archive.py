"""The archive that recognises copies at any distance, on feeds made up for the tests."""

import uuid

import pytest

from flightspark.sinks.tables import MissingTableError
from flightspark.streaming.archive import ARCHIVE_COLUMNS, add_messages, start_archive
from flightspark.schemas import FEED_SCHEMA
from tests.test_streaming import msg, publish


@pytest.fixture()
def table(spark, scratch):
    name = f"archive_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE TABLE {name} ({ARCHIVE_COLUMNS}, published string, load_id string) USING parquet "
              f"PARTITIONED BY (published, load_id) LOCATION '{scratch}/{name}'")
    return name


def stored(spark, table):
    return sorted((r.message_id, r.origin) for r in spark.table(table).collect())


def departures(days, origin="AAA"):
    return [("departed", msg(day, "departed", origin, f"2015-05-{day:02d} 12:00:00")) for day in days]


def test_feeds_delivered_again_add_only_what_is_missing(spark, scratch, table):
    first = publish(spark, f"{scratch}/1", [departures([1, 2]), departures([2, 3]) + [("arrived", msg(50, "arrived", "BBB", "2015-05-03 12:00:00"))]])
    start_archive(spark, first, table, f"{scratch}/ck1", max_files_per_trigger=1).awaitTermination()
    before = stored(spark, table)
    assert before == [(1, "AAA"), (2, "AAA"), (3, "AAA"), (50, "BBB")]
    loads = {r.load_id for r in spark.table(table).collect()}
    # From the second day on again, much later, with two new messages and one that is cut short.
    cut = ("departed", msg(9, "departed", "AAA", "2015-05-09 12:00:00", text='{"cut'))
    again = publish(spark, f"{scratch}/2", [departures([2, 3, 4]), departures([3, 5]) + [cut]])
    for checkpoint in ("ck2", "ck3"):
        start_archive(spark, again, table, f"{scratch}/{checkpoint}", max_files_per_trigger=1).awaitTermination()
        assert stored(spark, table) == sorted([*before, (4, "AAA"), (5, "AAA")])
    assert {r.message_id for r in spark.table(table).collect() if r.load_id not in loads} == {4, 5}


def test_a_load_that_runs_again_replaces_itself(spark, table):
    messages = spark.createDataFrame([m for _, m in departures([1, 2, 2])], FEED_SCHEMA)
    for load in ("a", "a", "b"):
        add_messages(messages, table, load)
    assert stored(spark, table) == [(1, "AAA"), (2, "AAA")]
    assert {r.load_id for r in spark.table(table).collect()} == {"a"}


def test_missing_table(spark, scratch):
    with pytest.raises(MissingTableError):
        start_archive(spark, {}, "no_such_archive", f"{scratch}/ck")
