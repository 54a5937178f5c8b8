"""Jobs over the flights tables, compared with plain Python over the same rows."""

import collections
import datetime as dt

import pytest

from flightspark import entrypoints as E

import test_plans

HOUR = dt.timedelta(hours=1)


@pytest.fixture(scope="module")
def root(data_root):
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="module")
def corrected(spark, root):
    return E.tz_correct_flights(spark, root).collect()


@pytest.fixture(scope="module")
def zones(spark, root):
    return {r.airport_seq_id: r.timezone for r in E.airport_dimension(spark, root).collect()}


def mean(values):
    known = [v for v in values if v is not None]
    return sum(known) / len(known) if known else None


def flown(rows):
    return [r for r in rows if r.cancelled is False and r.diverted is False]


def test_recent_delays_at_both_airports(spark, root, corrected):
    leaving, landing = collections.defaultdict(list), collections.defaultdict(list)
    for r in flown(corrected):
        if r.dep_time:
            leaving[r.origin].append((r.dep_time, r.dep_delay))
        if r.arr_time:
            landing[r.dest].append((r.arr_time, r.arr_delay))

    def recent(rows, now):
        return mean(delay for at, delay in rows if now - HOUR <= at < now)

    wanted = collections.Counter(
        (r.fl_date, r.unique_carrier, r.origin, r.dest, r.dep_time, r.dep_delay, r.arr_delay,
         recent(leaving[r.origin], r.dep_time), recent(landing[r.dest], r.dep_time))
        for r in flown(corrected) if r.dep_time)
    assert any(key[-1] is not None for key in wanted)
    assert collections.Counter(map(tuple, E.flight_delay_outlook(spark, root).collect())) == wanted


def test_most_delayed_airports(spark, root, corrected):
    days = collections.defaultdict(lambda: collections.defaultdict(list))
    for r in flown(corrected):
        if r.dep_time and r.dep_delay is not None:
            days[r.dep_time.date()][r.origin].append(r.dep_delay)
    wanted = set()
    for day, airports in days.items():
        ranked = sorted((-mean(delays), code, len(delays)) for code, delays in airports.items())[:3]
        wanted |= {(day, i + 1, code, -late, n) for i, (late, code, n) in enumerate(ranked)}
    assert set(map(tuple, E.airport_delay_top_k(spark, root, 3).collect())) == wanted


def test_contradicting_times(spark, root, corrected):
    def gap(later, earlier, minutes):
        if None not in (later, earlier, minutes):
            return (later - earlier) // dt.timedelta(minutes=1) - minutes

    wanted = collections.Counter()
    for r in corrected:
        gaps = (gap(r.dep_time, r.crs_dep_time, r.dep_delay), gap(r.wheels_off, r.dep_time, r.taxi_out),
                gap(r.arr_time, r.wheels_on, r.taxi_in), gap(r.arr_time, r.crs_arr_time, r.arr_delay))
        if any(gaps):
            wanted[tuple(r) + gaps] += 1
    assert wanted and collections.Counter(map(tuple, E.flight_time_audit(spark, root).collect())) == wanted


def test_documents_are_loaded_or_counted_as_rejects(spark, root):
    reasons = {r.reason: r.documents for r in E.flight_json_reject_reasons(spark, root).collect()}
    assert set(reasons) <= {"invalid", "unknown_airport", "unknown_zone"} and "invalid" in reasons
    documents = spark.read.parquet(f"{root}/flight_json.parquet").count()
    assert sum(reasons.values()) + E.flight_json_load(spark, root).count() == documents


def test_flights_join_both_airports_or_name_the_missing_end(spark, root, zones):
    flights = E.flight_table_scan(spark, root).collect()
    known = [(r.origin_airport_seq_id in zones, r.dest_airport_seq_id in zones) for r in flights]
    joined = E.flight_airport_join(spark, root).collect()
    assert len(joined) == known.count((True, True)) > 0
    assert all((r.origin_timezone, r.dest_timezone) == (zones[r.origin_airport_seq_id], zones[r.dest_airport_seq_id])
               for r in joined)
    ends = collections.Counter(r.missing_end for r in E.unknown_airport_flights(spark, root).collect())
    assert ends == +collections.Counter(
        origin=known.count((False, True)), dest=known.count((True, False)), both=known.count((False, False)))


def test_clocks_use_the_standard_or_the_civil_offset(spark, root):
    standard = {(r.timezone, r.fl_date): r.std_offset for r in E.standard_utc_offset(spark, root).collect()}
    summer = dt.date(2015, 5, 1), dt.date(2015, 9, 30)
    chicago = {v for (zone, day), v in standard.items() if zone == "America/Chicago"}
    assert chicago == {-21600.0}
    for rows, offset in (E.local_to_utc_times(spark, root), -21600.0), (E.civil_clock_utc(spark, root), -18000.0):
        found = {r.offset for r in rows.filter("timezone = 'America/Chicago' AND utc_time IS NOT NULL").collect()
                 if summer[0] <= r.fl_date <= summer[1]}
        assert found == {offset}


def test_rollover_moves_only_times_before_the_departure_in_one_scan(spark, root):
    pairs = E.overnight_rollover(spark, root)
    rows = pairs.collect()
    assert len(rows) == len({(r.t, r.dep) for r in rows})
    moved = [r for r in rows if r.rolled != r.t]
    assert moved and all(r.rolled - r.t == dt.timedelta(days=1) for r in moved)
    assert all((r.rolled != r.t) == (None not in (r.t, r.dep) and r.t < r.dep) for r in rows)
    assert sum(line.startswith("Scan parquet") for line in test_plans.plan(pairs).splitlines()) == 1


def test_bodies_stay_out_of_the_shuffle(spark, root):
    aggregates = [line for line in test_plans.plan(E.airport_delay_stats(spark, root)).splitlines()
                  if line.startswith(("HashAggregate", "SortAggregate", "ObjectHashAggregate"))]
    assert aggregates and not any("body" in line for line in aggregates)
