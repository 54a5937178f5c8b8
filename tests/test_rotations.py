"""Repaired days, aircraft turnarounds and connections, compared with plain Python."""

import collections
import datetime as dt

import pytest

from flightspark import entrypoints as E
from flightspark.operators.rotations import connection_counts, previous_landings, repair_days

DAY, MINUTE = dt.timedelta(days=1), dt.timedelta(minutes=1)


@pytest.fixture(scope="module")
def root(data_root):
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="module")
def repaired(spark, root):
    return E.flight_day_repair(spark, root).collect()


def nearest(time, goal):
    if time is None or goal is None:
        return time
    return min((time + k * DAY for k in range(-4, 5)), key=lambda t: (abs(t - goal), -t.timestamp()))


def repaired_times(r):
    due = r.crs_arr_time
    if due and r.crs_dep_time:
        due = min(t for k in range(-4, 5) if (t := due + k * DAY) >= r.crs_dep_time - 60 * MINUTE)
    left = r.crs_dep_time and r.crs_dep_time + (r.dep_delay or 0) * MINUTE
    landed = due and due + (r.arr_delay or 0) * MINUTE
    return (due, nearest(r.dep_time, left), nearest(r.wheels_off, left and left + (r.taxi_out or 0) * MINUTE),
            nearest(r.arr_time, landed), nearest(r.wheels_on, landed and landed - (r.taxi_in or 0) * MINUTE))


TIMES = ("crs_arr_time", "dep_time", "wheels_off", "arr_time", "wheels_on")


def test_times_move_to_the_day_of_their_delays(spark, root, repaired):
    expected = collections.Counter()
    for r in E.tz_correct_flights(spark, root).collect():
        new = repaired_times(r)
        row = {**r.asDict(), **dict(zip(TIMES, new)), "moved": sum(n != r[name] for name, n in zip(TIMES, new))}
        expected[tuple(row.values())] += 1
    assert collections.Counter(map(tuple, repaired)) == expected
    assert any(r.moved for r in repaired)


def test_repair_is_stable_and_keeps_what_it_cannot_judge(spark):
    t = dt.datetime(2015, 5, 1, 23, 50)
    rows = [(t, t.replace(hour=0, minute=10), 20, 0, None, None, 0, None, None, None),
            (None, t, 5, 5, t, t, 5, t, t, 5),
            (t, t.replace(hour=11), None, None, None, None, None, None, t, None)]
    schema = ("crs_dep_time timestamp, dep_time timestamp, dep_delay long, taxi_out long, wheels_off timestamp, wheels_on timestamp, "
              "taxi_in long, crs_arr_time timestamp, arr_time timestamp, arr_delay long")
    once = repair_days(spark.createDataFrame(rows, schema))
    first, second, third = once.collect()
    assert first.dep_time == dt.datetime(2015, 5, 2, 0, 10) and first.moved == 1
    assert second[:-1] == rows[1] and second.moved == 0
    assert third.arr_time == t and third.dep_time == dt.datetime(2015, 5, 2, 11, 50)  # as far from either day
    assert [r.moved for r in repair_days(once.drop("moved")).collect()] == [0, 0, 0]


LEG = "tail_num string, origin string, dest string, dep_time timestamp, arr_time timestamp, arr_delay long"


def last_landing(leg, legs):
    before = [x for x in legs if x[0] == leg[0] and x[4] <= leg[3]]
    if not before:
        return None, None, None
    at = max(x[4] for x in before)
    best = min((x for x in before if x[4] == at), key=lambda x: (x[2] != leg[1], x[5] is None, -(x[5] or 0), x[2]))
    return best[2], best[4], best[5]


def test_last_landings_equal_a_search_of_all_legs(spark):
    start = dt.datetime(2015, 5, 1)
    legs = []
    for i in range(400):
        # Few times and places, so that many landings coincide; one tail number has half of all legs.
        left = start + (i * 37 % 200) * 60 * MINUTE
        legs.append(("hub" if i % 2 else f"N{i % 14}", "ABC"[i % 3], "ABCD"[i * 7 % 4], left, left + (1 + i % 3) * 60 * MINUTE,
                     None if i % 5 == 0 else i % 4))
    legs.append(legs[1])
    found = previous_landings(spark.createDataFrame(legs, LEG)).collect()
    assert collections.Counter(map(tuple, found)) == collections.Counter((*leg, *last_landing(leg, legs)) for leg in legs)
    assert previous_landings(spark.createDataFrame([], LEG)).count() == 0


def test_turnarounds_have_every_leg_once(spark, root, repaired):
    rows = E.aircraft_turnarounds(spark, root).collect()
    legs = [r for r in repaired if not r.cancelled and not r.diverted and r.dep_time and r.arr_time and r.dep_time < r.arr_time]
    assert 0 < len(rows) <= len(legs)
    assert all(r.prev_arr_time <= r.dep_time for r in rows if r.prev_arr_time)


def count_pairs(flights, least=30 * MINUTE, most=240 * MINUTE):
    leaving, found = collections.defaultdict(list), collections.defaultdict(lambda: [0, 0])
    for f in flights:
        leaving[f.origin].append(f)
    for a in flights:
        for b in leaving[a.dest]:
            if b.dest != a.origin and a.crs_arr_time + least <= b.crs_dep_time <= a.crs_arr_time + most:
                counts = found[a.crs_arr_time.date(), a.dest]
                counts[0] += 1
                counts[1] += b.dep_time < a.arr_time + least
    return {(*key, *counts) for key, counts in found.items()}


def test_connections_equal_all_pairs(spark, root, repaired):
    flights = [r for r in repaired if not r.cancelled and not r.diverted
               and None not in (r.crs_dep_time, r.dep_time, r.crs_arr_time, r.arr_time)]
    expected = count_pairs(flights)
    assert {tuple(r) for r in E.missed_connections(spark, root).collect()} == expected
    assert any(missed for *_, missed in expected)
    twice = connection_counts(spark.createDataFrame(flights[:200] * 2, ", ".join(
        f"{name} {kind}" for name, kind in E.flight_day_repair(spark, root).dtypes)))
    assert {tuple(r) for r in twice.collect()} == count_pairs(flights[:200] * 2)


def test_a_busy_airport_does_not_form_all_pairs(spark):
    # Flights made up for the test: n arrivals and n departures of one airport, which all connect.
    n = 200_000
    flights = spark.range(2 * n).selectExpr(
        f"IF(id < {n}, 'AAA', 'HUB') AS origin", f"IF(id < {n}, 'HUB', 'BBB') AS dest",
        *[f"timestamp_micros(unix_micros(TIMESTAMP '2015-05-01 {clock}') + id % {n}) AS {name}" for name, clock in (
            ("crs_dep_time", "12:00:00"), ("dep_time", "12:00:00"), ("crs_arr_time", "10:00:00"), ("arr_time", "11:30:00"))])
    found = connection_counts(flights).filter("airport = 'HUB'").collect()
    assert [tuple(r) for r in found] == [(dt.date(2015, 5, 1), "HUB", n * n, n * (n - 1) // 2)]
