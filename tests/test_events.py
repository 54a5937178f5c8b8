import datetime as dt
import json

from flightspark.operators import events as ev
from flightspark.schemas import CORRECTED_FLIGHT_SCHEMA

D = dt.datetime


def flight(dep, wheels_off, wheels_on, arr, cancelled=False, diverted=False, dep_delay=5, arr_delay=7):
    return (dt.date(2015, 3, 7), "AA", 1013603, "ORD", -21600.0, 1129803, "DFW", -21600.0,
            D(2015, 3, 7, 20, 30), dep, dep_delay, 7, wheels_off, wheels_on, 4, D(2015, 3, 7, 21, 30), arr,
            arr_delay, cancelled, diverted, 800.0)


def flights(spark, rows):
    return spark.createDataFrame(rows, CORRECTED_FLIGHT_SCHEMA)


def test_events_per_flight(spark):
    rows = [
        flight(D(2015, 3, 7, 20, 33), D(2015, 3, 7, 20, 40), D(2015, 3, 7, 21, 20), D(2015, 3, 7, 21, 33)),
        flight(D(2015, 3, 7, 20, 33), D(2015, 3, 7, 20, 40), None, None, diverted=True),
        flight(None, None, None, None, cancelled=True),
    ]
    got = ev.flight_events(flights(spark, rows)).collect()
    kinds = [(r.event_type, r.event_time) for r in got]
    assert kinds == [("departed", D(2015, 3, 7, 20, 33)), ("arrived", D(2015, 3, 7, 21, 33)),
                     ("wheelsoff", D(2015, 3, 7, 20, 40)), ("departed", D(2015, 3, 7, 20, 33)),
                     ("wheelsoff", D(2015, 3, 7, 20, 40))]
    assert all(r.distance == 800.0 for r in got)


def test_payloads_and_json(spark):
    rows = [flight(D(2015, 3, 7, 20, 33), D(2015, 3, 7, 20, 40), D(2015, 3, 7, 21, 20), D(2015, 3, 7, 21, 33),
                   arr_delay=None)]
    stored = {r.event_type: r for r in ev.stored_events(flights(spark, rows)).collect()}
    dep, off, arr = stored["departed"], stored["wheelsoff"], stored["arrived"]
    assert dep.taxi_out is None and dep.wheels_off is None and dep.distance is None and dep.dep_delay == 5
    assert off.taxi_out == 7 and off.wheels_off is not None and off.wheels_on is None
    assert arr.distance == 800.0 and arr.arr_delay is None
    data = {k: json.loads(r.event_data) for k, r in stored.items()}
    assert (len(data["departed"]), len(data["wheelsoff"]), len(data["arrived"])) == (16, 18, 23)
    assert data["arrived"]["arr_delay"] is None and data["arrived"]["arr_time"] == "2015-03-07 21:33:00"
    assert data["departed"]["fl_date"] == "2015-03-07" and data["departed"]["dep_airport_tzoffset"] == -21600.0
    assert data["wheelsoff"]["event_type"] == "wheelsoff" and data["wheelsoff"]["event_time"] == "2015-03-07 20:40:00"
    assert "event_data" not in data["arrived"]


def test_range_extract_is_half_open(spark):
    rows = [
        flight(D(2015, 5, 1, 0, 0), None, None, D(2015, 5, 4, 0, 0)),
        flight(D(2015, 5, 2, 0, 0), None, None, None, diverted=True),
        flight(D(2015, 5, 2, 0, 0), None, None, None, cancelled=True),
    ]
    stored = ev.stored_events(flights(spark, rows))
    got = ev.range_extract(stored, "2015-05-01 00:00:00", "2015-05-04 00:00:00").collect()
    assert [(r.event_type, r.notify_time) for r in got] == [("departed", D(2015, 5, 1))]


def test_time_order_numbering(spark):
    times = [D(2015, 5, 1, h % 24, (h * 7) % 60) for h in range(200)] + [D(2015, 5, 1, 3, 0)] * 5
    extract = spark.createDataFrame([("departed", t, "{}") for t in times],
                                    "event_type string, notify_time timestamp, event_data string").repartition(7)
    got = ev.number_in_time_order(extract).orderBy("seq").collect()
    assert [r.seq for r in got] == list(range(1, len(times) + 1))
    assert [r.notify_time for r in got] == sorted(times)


def test_flight_date_window_covers_extremes():
    first, last = ev.flight_date_window("2015-05-01 00:00:00", "2015-05-04 00:00:00")
    assert (first, last) == ("2015-04-25", "2015-05-05")


def test_airport_daily_delays(spark):
    from flightspark.plans.reports import airport_daily_delays

    rows = [
        flight(D(2015, 3, 7, 20, 33), None, None, D(2015, 3, 8, 1, 0), dep_delay=10, arr_delay=20),
        flight(D(2015, 3, 7, 21, 0), None, None, None, dep_delay=None, arr_delay=None, diverted=True),
        flight(None, None, None, None, cancelled=True),
    ]
    got = {(r.airport, r.day): r for r in airport_daily_delays(flights(spark, rows)).collect()}
    assert set(got) == {("ORD", dt.date(2015, 3, 7)), ("DFW", dt.date(2015, 3, 8))}
    ord_day = got[("ORD", dt.date(2015, 3, 7))]
    assert (ord_day.departures, ord_day.avg_dep_delay, ord_day.arrivals) == (2, 10.0, 0)
    dfw_day = got[("DFW", dt.date(2015, 3, 8))]
    assert (dfw_day.arrivals, dfw_day.avg_arr_delay, dfw_day.departures) == (1, 20.0, 0)
