import datetime as dt
import json
import os
import uuid

import pytest
from pyspark.sql import functions as F

from flightspark.operators.delays import delay_stats
from flightspark.plans.reports import decoded_feed_events
from flightspark.schemas import DELAY_STATS_SCHEMA, EVENT_SCHEMA, FEED_SCHEMA
from flightspark.streaming import monitor

D = dt.datetime


def body(kind, airport, when, delay):
    """A made-up event body in the feed format."""
    b = {"fl_date": when[:10], "unique_carrier": "AA", "origin_airport_seq_id": 1, "origin": airport,
         "dep_airport_tzoffset": -21600.0, "dest_airport_seq_id": 2, "dest": airport,
         "arr_airport_tzoffset": -21600.0, "crs_dep_time": when, "dep_time": when, "dep_delay": delay,
         "crs_arr_time": when, "cancelled": False, "diverted": False, "event_type": kind, "event_time": when}
    if kind == "arrived":
        b.update({"taxi_out": 1, "wheels_off": when, "wheels_on": when, "taxi_in": 1, "arr_time": when,
                  "arr_delay": delay, "distance": 10.0})
    return json.dumps(b)


def msg(mid, kind, airport, when, delay=1, publish=None, text=None):
    attr = when.replace(" ", "T") + "+00:00"
    return (mid, publish or D.fromisoformat(when), attr, text if text is not None else body(kind, airport, when, delay))


def ddl(schema):
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def make_targets(spark, base):
    tag = uuid.uuid4().hex[:8]
    names = {}
    for label, schema in (("archive", ddl(EVENT_SCHEMA)), ("delays", ddl(DELAY_STATS_SCHEMA)),
                          ("quarantine", "message_id bigint, topic string, publish_ts timestamp, body string")):
        names[label] = f"{label}_{tag}"
        spark.sql(f"CREATE TABLE {names[label]} ({schema}, load_id string) USING parquet "
                  f"PARTITIONED BY (load_id) LOCATION '{base}/{label}'")
    return monitor.MonitorTargets(names["archive"], names["delays"], names["quarantine"], f"{base}/ck")


def publish(spark, base, batches):
    """Write each batch of (topic, message) as its own files, in order."""
    for i, batch in enumerate(batches):
        for topic in ("departed", "arrived"):
            rows = [m for t, m in batch if t == topic]
            spark.createDataFrame(rows, FEED_SCHEMA).coalesce(1).write.parquet(f"{base}/feeds/{topic}/b{i:04d}")
    return {t: f"{base}/feeds/{t}/b*" for t in ("departed", "arrived")}


def batch_result(spark, batches):
    rows = [(m[0], t, m[1], m[2], m[3]) for batch in batches for t, m in batch]
    msgs = spark.createDataFrame(rows, "message_id long, topic string, publish_ts timestamp, event_ts string, body string")
    return msgs


def as_sorted(rows):
    return sorted(rows, key=lambda r: tuple((v is None, v) for v in r))


def test_late_rows_count_only_in_open_windows(spark, scratch):
    # Rows are tested against the watermark of the batch before, so one batch
    # lies between the one that moves the watermark to 12:00 and the late rows.
    batches = [
        [("departed", msg(1, "departed", "AAA", "2015-05-01 12:00:00")),
         ("arrived", msg(8, "arrived", "AAA", "2015-05-01 12:00:00"))],
        [("departed", msg(2, "departed", "BBB", "2015-05-01 12:00:00")),
         ("arrived", msg(3, "arrived", "BBB", "2015-05-01 12:00:00"))],
        [("departed", msg(4, "departed", "CCC", "2015-05-01 09:00:00", publish=D(2015, 5, 1, 12, 1))),
         ("departed", msg(5, "departed", "DDD", "2015-05-01 11:30:00", publish=D(2015, 5, 1, 12, 1)))],
        [("departed", msg(6, "departed", "EEE", "2015-05-01 14:00:00")),
         ("arrived", msg(7, "arrived", "EEE", "2015-05-01 14:00:00"))],
    ]
    paths = publish(spark, scratch, batches)
    targets = make_targets(spark, scratch)
    monitor.run_monitor(spark, paths, targets, delay="0 seconds", max_files_per_trigger=1)
    rows = spark.table(targets.delays_table).collect()
    per_airport = {}
    for r in rows:
        per_airport[r.airport] = per_airport.get(r.airport, 0) + 1
    assert per_airport.get("CCC", 0) == 0
    assert per_airport["DDD"] == 6
    assert per_airport["AAA"] == 12 and per_airport["BBB"] == 12
    archive = spark.table(targets.archive_table).collect()
    assert sorted(r.origin for r in archive) == ["AAA", "AAA", "BBB", "BBB", "CCC", "DDD", "EEE", "EEE"]


def test_stream_equals_batch_on_closed_windows(spark, scratch):
    batches = []
    mid = 0
    for hour in range(8):
        batch = []
        for k in range(6):
            mid += 1
            when = f"2015-05-01 {hour:02d}:{k * 9:02d}:00"
            kind = "departed" if k % 2 else "arrived"
            batch.append((kind, msg(mid, kind, "HUB" if k < 4 else f"A{k}", when, delay=k - 2)))
        # A copy of the previous message, delivered again in the next batch.
        if batches:
            batch.append(batches[-1][-1])
        batches.append(batch)
    bad = (999, D(2015, 5, 1, 7, 59), "2015-05-01T07:59:00+00:00", '{"cut": ')
    batches[-1].append(("arrived", bad))
    paths = publish(spark, scratch, batches)
    targets = make_targets(spark, scratch)
    delay = "10 minutes"
    monitor.run_monitor(spark, paths, targets, delay=delay, max_files_per_trigger=1)

    msgs = batch_result(spark, batches)
    expected = delay_stats(decoded_feed_events(msgs), with_window=True)
    last = max(m[1] for b in batches for _, m in b)
    cutoff = last - dt.timedelta(minutes=10)
    closed = expected.filter(F.col("window_end") <= F.lit(cutoff)).drop("window_start", "window_end")
    got = spark.table(targets.delays_table).drop("load_id")
    g, c = as_sorted(got.collect()), as_sorted(closed.collect())
    missing = [r for r in c if r not in g]
    extra = [r for r in g if r not in c]
    assert (len(g), len(c), missing[:3], extra[:3]) == (len(c), len(c), [], [])
    archive = spark.table(targets.archive_table)
    assert archive.count() == mid
    quarantine = spark.table(targets.quarantine_table).collect()
    assert [r.message_id for r in quarantine] == [999]


def test_restart_neither_loses_nor_repeats(spark, scratch):
    batches = [[("departed", msg(10 * h + k, "departed", "HUB", f"2015-05-01 {h:02d}:{k * 5:02d}:00"))
                for k in range(4)] for h in range(10)]
    paths = publish(spark, scratch, batches)
    targets = make_targets(spark, scratch)
    first = monitor.start_monitor(spark, paths, targets, max_files_per_trigger=1, available_now=False,
                                  queries=("archive", "delays"))
    import time

    deadline = time.time() + 60
    while time.time() < deadline and any((q.lastProgress or {}).get("batchId", -1) < 2 for q in first):
        time.sleep(0.1)
    for q in first:
        q.stop()
    monitor.run_monitor(spark, paths, targets, max_files_per_trigger=1)
    archive = spark.table(targets.archive_table).collect()
    assert sorted(r.dep_time for r in archive) == sorted(D.fromisoformat(m[2][:19].replace("T", " "))
                                                        for b in batches for _, m in b)
    delays = spark.table(targets.delays_table).collect()
    windows = [(r.start_time, r.end_time, r.num_flights) for r in delays]
    expected = delay_stats(decoded_feed_events(batch_result(spark, batches)), with_window=True)
    cutoff = D(2015, 5, 1, 9, 15) - dt.timedelta(minutes=10)
    closed = expected.filter(F.col("window_end") <= F.lit(cutoff)).collect()
    assert sorted(windows) == sorted((r.start_time, r.end_time, r.num_flights) for r in closed)


def test_missing_table_is_an_error(spark, scratch):
    paths = publish(spark, scratch, [[("departed", msg(1, "departed", "AAA", "2015-05-01 12:00:00"))]])
    targets = monitor.MonitorTargets("nope_a", "nope_b", "nope_c", f"{scratch}/ck")
    with pytest.raises(Exception):
        monitor.start_monitor(spark, paths, targets)
    assert not spark.catalog.tableExists("nope_a")


def test_tables_keep_their_rows_and_late_publishes(spark, scratch):
    first = [[("departed", msg(1, "departed", "AAA", "2015-05-01 12:00:00"))],
             [("departed", msg(2, "departed", "BBB", "2015-05-01 10:00:00", publish=D(2015, 5, 1, 10)))]]
    targets = make_targets(spark, scratch)
    paths = publish(spark, scratch, first)
    monitor.run_monitor(spark, paths, targets, max_files_per_trigger=1, queries=("archive",))
    assert sorted(r.origin for r in spark.table(targets.archive_table).collect()) == ["AAA", "BBB"]
    again = monitor.MonitorTargets(targets.archive_table, targets.delays_table, targets.quarantine_table, f"{scratch}/ck2")
    monitor.run_monitor(spark, paths, again, queries=("archive",))
    assert sorted(r.origin for r in spark.table(targets.archive_table).collect()) == ["AAA", "AAA", "BBB", "BBB"]


def test_streams_and_windows_can_be_given(spark, scratch):
    batches = [[("departed", msg(1, "departed", "AAA", "2015-05-01 12:00:00"))],
               [("departed", msg(2, "departed", "AAA", "2015-05-01 18:00:00"))]]
    feeds = {t: monitor.read_feed(spark, p, 1) for t, p in publish(spark, scratch, batches).items()}
    targets = make_targets(spark, scratch)
    for query in monitor.start_monitor(spark, feeds, targets, queries=("delays",), size="2 hours", slide="1 hour"):
        query.awaitTermination()
    assert [r.num_flights for r in spark.table(targets.delays_table).collect()] == [1, 1]


def test_new_checkpoint_at_a_used_path_keeps_all_rows(spark, scratch):
    targets = make_targets(spark, scratch)
    for run, origin in enumerate(("AAA", "BBB")):
        paths = publish(spark, f"{scratch}/{run}", [[("departed", msg(run, "departed", origin, "2015-05-01 12:00:00"))]])
        monitor.run_monitor(spark, paths, targets, queries=("archive",))
        if run == 0:
            # What someone does who starts again from nothing at the same place.
            os.rename(targets.checkpoint_root, f"{scratch}/set-aside")
    assert sorted(r.origin for r in spark.table(targets.archive_table).collect()) == ["AAA", "BBB"]


def test_the_quarantine_remembers_only_bad_messages(spark, scratch):
    # Made-up messages; one is cut short and comes twice.
    bad = ("departed", msg(9, "departed", "AAA", "2015-05-01 12:00:00", text='{"cut": '))
    good = [("departed", msg(i, "departed", "AAA", "2015-05-01 12:00:00")) for i in range(5)]
    paths, targets = publish(spark, scratch, [[*good, bad, bad]]), make_targets(spark, scratch)
    (query,) = monitor.start_monitor(spark, paths, targets, queries=("quarantine",), state_partitions=2)
    query.awaitTermination()
    assert sum(operator["numRowsUpdated"] for operator in query.recentProgress[0]["stateOperators"]) == 1
    assert [row.message_id for row in spark.table(targets.quarantine_table).collect()] == [9]
