import datetime as dt
import json

from pyspark.sql import functions as F

from flightspark.operators import feeds
from flightspark.operators.delays import delay_stats
from flightspark.plans.reports import decoded_feed_events, time_texts

import brute

D = dt.datetime
SCHEMA = "message_id long, topic string, publish_ts timestamp, event_ts string, body string"


def body(kind, origin, dest, when, dep_delay=None, arr_delay=None):
    """A made-up event body in the feed format."""
    b = {"fl_date": "2015-05-01", "unique_carrier": "AA", "origin_airport_seq_id": 1, "origin": origin,
         "dep_airport_tzoffset": -21600.0, "dest_airport_seq_id": 2, "dest": dest,
         "arr_airport_tzoffset": -18000.0, "crs_dep_time": "2015-05-01 09:00:00", "dep_time": when,
         "dep_delay": dep_delay, "crs_arr_time": "", "cancelled": False, "diverted": False,
         "event_type": kind, "event_time": when}
    if kind == "arrived":
        b.update({"taxi_out": 5, "wheels_off": "", "wheels_on": "", "taxi_in": 3, "arr_time": when,
                  "arr_delay": arr_delay, "distance": 100.0})
    return json.dumps(b)


def message(mid, kind, origin, dest, when, **delays):
    return (mid, kind, D(2015, 5, 1, 12), when.replace(" ", "T") + "+00:00",
            body(kind, origin, dest, when, **delays))


def test_decode_and_rejects(spark):
    rows = [message(1, "departed", "ORD", "DFW", "2015-05-01 10:00:00", dep_delay=4),
            (2, "arrived", D(2015, 5, 1, 12), "2015-05-01T10:00:00+00:00", '{"fl_date": "2015-05-01", "orig'),
            (3, "departed", D(2015, 5, 1, 12), "2015-05-01T10:00:00+00:00", ""),
            (4, "wheelsoff", D(2015, 5, 1, 12), "2015-05-01T10:00:00+00:00", "not json")]
    msgs = spark.createDataFrame(rows, SCHEMA)
    decoded = feeds.decode_messages(msgs, keep=["message_id"]).collect()
    assert [r.message_id for r in decoded] == [1]
    assert decoded[0].dep_time == D(2015, 5, 1, 10) and decoded[0].crs_arr_time is None
    assert decoded[0].dep_delay == 4 and decoded[0].dep_airport_tzoffset == -21600.0
    bad = feeds.undecodable(feeds.subscribed(msgs)).collect()
    assert sorted(r.message_id for r in bad) == [2, 3]


def test_airport_key_and_stats(spark):
    rows = [
        message(1, "arrived", "ORD", "DFW", "2015-05-01 10:00:00", arr_delay=10),
        message(2, "arrived", "ORD", "DFW", "2015-05-01 10:01:00", arr_delay=None),
        message(3, "arrived", "ORD", "DFW", "2015-05-01 10:02:00", arr_delay=20),
        message(3, "arrived", "ORD", "DFW", "2015-05-01 10:02:00", arr_delay=20),
        message(4, "departed", "DFW", "ORD", "2015-05-01 10:03:00", dep_delay=6),
        message(5, "departed", "ORD", "DFW", "2015-05-01 11:00:00", dep_delay=2),
    ]
    msgs = spark.createDataFrame(rows, SCHEMA)
    stats = delay_stats(decoded_feed_events(msgs), with_window=True)
    at = {(r.window_start, r.airport): r for r in stats.collect()}
    dfw = at[(D(2015, 5, 1, 9, 5), "DFW")]
    assert dfw.avg_arr_delay == 15.0 and dfw.num_flights == 4 and dfw.avg_dep_delay == 6.0
    assert dfw.start_time == D(2015, 5, 1, 10, 0) and dfw.end_time == D(2015, 5, 1, 10, 3)
    ord_rows = [r for (w, a), r in at.items() if a == "ORD"]
    assert len(ord_rows) == 12 and all(r.avg_arr_delay is None and r.num_flights == 1 for r in ord_rows)
    assert min(r.window_start for r in ord_rows) == D(2015, 5, 1, 10, 5)
    assert max(r.window_start for r in ord_rows) == D(2015, 5, 1, 11, 0)


def test_stats_match_brute_force(spark, data_root):
    msgs = spark.read.parquet(f"{data_root}/sf0.001/feed_messages.parquet")
    expected = brute.delay_stats([r.asDict() for r in msgs.collect()])
    rows = delay_stats(decoded_feed_events(msgs), with_window=True).collect()

    def text(t):
        return None if t is None else t.strftime("%Y-%m-%d %H:%M:%S")

    got = {}
    for r in rows:
        key = (r.window_start, r.airport, None if r.avg_arr_delay is None else round(r.avg_arr_delay, 6),
               None if r.avg_dep_delay is None else round(r.avg_dep_delay, 6), r.num_flights,
               text(r.start_time), text(r.end_time))
        got[key] = got.get(key, 0) + 1
    assert got == dict(expected)


def test_time_texts_round_trip(spark):
    attrs = spark.createDataFrame([("2015-05-01T10:00:00+00:00",), ("2015-05-01T12:30:00+02:00",),
                                   ("2015-05-01T10:00:00Z",)], "attr string")
    rows = time_texts(attrs).collect()
    for r in rows:
        for text in (r.plain, r.with_utc[:-4], r.rfc3339):
            back = spark.createDataFrame([(text,)], "t string").select(
                F.coalesce(feeds.rfc3339_instant(F.col("t")), F.to_timestamp("t")).alias("x")).first().x
            assert back == r.instant
    assert rows[1].plain == "2015-05-01 10:30:00" and rows[1].rfc3339 == "2015-05-01T10:30:00+00:00"
    assert rows[0].with_utc == "2015-05-01 10:00:00 UTC"


def test_pane_statistics_equal_direct_statistics(spark, data_root):
    from flightspark.operators.delays import delay_stats_by_panes

    events = decoded_feed_events(spark.read.parquet(f"{data_root}/sf0.001/feed_messages.parquet"))

    def rounded(df):
        return sorted(
            (tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in df.collect()),
            key=lambda r: tuple((v is None, str(v)) for v in r),
        )

    direct = delay_stats(events, "event_ts", with_window=True)
    panes = delay_stats_by_panes(events, "event_ts")
    assert direct.schema.simpleString() == panes.schema.simpleString()
    assert rounded(direct) == rounded(panes)


def test_panes_are_shuffled_before_they_are_spread_over_windows(spark):
    from flightspark.operators.delays import windows_of_panes

    # The second pane is the first of a day: its windows lie in two blocks.
    panes = spark.createDataFrame([("AAA", 86400 * 5 + 600, 4, 2, None, 0, 3), ("AAA", 86400 * 6, 6, 1, 1, 1, 2)],
                                  "airport string, pane long, arr_sum long, arr_n long, dep_sum long, dep_n long, n long")
    panes = panes.selectExpr("*", "timestamp_seconds(pane) AS first", "timestamp_seconds(pane + 60) AS last")
    windows = windows_of_panes(panes)
    plan = windows._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1
    rows = {int(r.start): (r.airport, r.avg_arr_delay, r.avg_dep_delay, r.num_flights)
            for r in windows.selectExpr("unix_seconds(window_start) AS start", "*").collect()}
    expected = {86400 * 5 + 600 - 300 * k: ("AAA", 2.0, None, 3) for k in range(12)}
    expected |= {86400 * 6 - 300 * k: ("AAA", 6.0, 1.0, 2) for k in range(12)}
    assert rows == expected
