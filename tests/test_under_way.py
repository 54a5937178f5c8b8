"""The live board, on feeds made up for the tests."""

import datetime as dt
import time
import uuid

import pytest

from flightspark.sinks.tables import MissingTableError
from flightspark.streaming.under_way import CHANGES, flights_under_way, start_board
from tests.test_streaming import msg, publish

NOON, EVENING = "2015-05-01 12:00:00", "2015-05-01 18:00:00"


def board_table(spark, base):
    name = f"board_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE TABLE {name} ({CHANGES}, load_id string) USING parquet PARTITIONED BY (load_id) LOCATION '{base}/{name}'")
    return name


def on_board(spark, table):
    return {r.message_id: (r.origin, r.overdue) for r in flights_under_way(spark.table(table)).collect()}


def test_arrivals_remove_flights_in_either_order(spark, scratch):
    departed = msg(1, "departed", "AAA", NOON)
    batches = [
        [("departed", departed), ("departed", msg(2, "departed", "BBB", NOON)), ("arrived", msg(13, "arrived", "CCC", NOON))],
        # An arrival, the departure of an earlier one, and a flight whose messages come together.
        [("arrived", msg(11, "arrived", "AAA", NOON)), ("departed", msg(3, "departed", "CCC", NOON)),
         ("departed", msg(4, "departed", "DDD", NOON)), ("arrived", msg(14, "arrived", "DDD", NOON))],
        # Copies of messages after and before their arrival, a second departure of the same flight, and a cut body.
        [("departed", departed), ("departed", msg(2, "departed", "BBB", NOON)), ("departed", msg(5, "departed", "BBB", NOON)),
         ("departed", msg(6, "departed", "EEE", EVENING)), ("departed", msg(7, "departed", "FFF", NOON, text='{"cut'))],
    ]
    table = board_table(spark, scratch)
    start_board(spark, publish(spark, scratch, batches), table, f"{scratch}/ck", max_files_per_trigger=1).awaitTermination()
    assert on_board(spark, table) == {2: ("BBB", True), 5: ("BBB", True), 6: ("EEE", False)}


def test_restart_neither_loses_nor_repeats_flights(spark, scratch):
    batches = [[("departed", msg(i, "departed", f"A{i}", f"2015-05-01 {i:02d}:00:00"))] for i in range(8)]
    for i in (3, 5, 7):
        batches[i].append(("arrived", msg(100 + i, "arrived", f"A{i - 3}", f"2015-05-01 {i - 3:02d}:00:00")))
    paths, table = publish(spark, scratch, batches), board_table(spark, scratch)
    first = start_board(spark, paths, table, f"{scratch}/ck", max_files_per_trigger=1, available_now=False)
    deadline = time.time() + 60
    while time.time() < deadline and (first.lastProgress or {}).get("batchId", -1) < 2:
        time.sleep(0.1)
    first.stop()
    start_board(spark, paths, table, f"{scratch}/ck", max_files_per_trigger=1).awaitTermination()
    rows = flights_under_way(spark.table(table)).collect()
    assert sorted(r.message_id for r in rows) == [1, 3, 5, 6, 7]
    assert {r.dep_time for r in rows if r.message_id == 5} == {dt.datetime(2015, 5, 1, 5)}


def test_missing_table(spark, scratch):
    with pytest.raises(MissingTableError):
        start_board(spark, {}, "no_such_board", f"{scratch}/ck")


def test_flights_of_an_hour_are_followed_together(spark, scratch):
    def planned(message, kind, minute):
        return msg(message, kind, "AAA", f"2015-05-01 12:{minute:02d}:00")

    batches = [[("departed", planned(i, "departed", i)) for i in range(1, 9)] + [("arrived", planned(19, "arrived", 9))],
               [("arrived", planned(10 + i, "arrived", i)) for i in (2, 4)] + [("departed", planned(9, "departed", 9))]]
    table = board_table(spark, scratch)
    query = start_board(spark, publish(spark, scratch, batches), table, f"{scratch}/ck", max_files_per_trigger=1)
    query.awaitTermination()
    assert sorted(on_board(spark, table)) == [1, 3, 5, 6, 7, 8]
    assert query.lastProgress["stateOperators"][0]["numRowsTotal"] == 1
