"""Queries compared with their reference SQL run by DuckDB over the same tables."""

import datetime as dt
import glob
import math
import os

import duckdb
import pytest

from flightspark import entrypoints as E
from flightspark.operators import airports, delays, feeds
from flightspark.sources import flights

CASES = [
    (E.airport_drop_header, airports.AIRPORT_LINES_WITHOUT_HEADER_SQL),
    (E.airport_us_filter, airports.AIRPORT_LINES_MENTIONING_US_SQL),
    (E.flight_table_scan, flights.FLIGHT_COLUMNS_SQL),
    (E.valid_hhmm_clocks, flights.CLOCK_VALIDITY_SQL),
    (E.event_airport_key, feeds.EVENT_AIRPORT_SQL),
    (E.stream_event_time, feeds.STREAM_EVENT_TIME_SQL),
    (E.stream_sliding_window, feeds.SLIDING_WINDOW_MEMBERSHIP_SQL),
    (E.feed_decode_rejects, feeds.UNDECODABLE_MESSAGES_SQL),
    (E.event_stream_source, feeds.SUBSCRIBED_MESSAGES_SQL),
    (E.event_stream_union, feeds.MERGED_FEEDS_SQL),
    (E.event_time_format, feeds.EVENT_TIME_TEXTS_SQL),
    (E.airport_delay_windows, delays.DELAY_WINDOWS_SQL),
    (E.airport_delay_stats, delays.DELAY_STATS_SQL),
    (E.avg_arrival_delay, delays.AVG_ARRIVAL_DELAY_SQL),
    (E.avg_departure_delay, delays.AVG_DEPARTURE_DELAY_SQL),
    (E.airport_event_count, delays.EVENT_COUNT_SQL),
    (E.airport_event_span, delays.EVENT_SPAN_SQL),
]


def normal(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.replace(microsecond=v.microsecond)
    if hasattr(v, "to_pydatetime"):
        return normal(v.to_pydatetime())
    return v


def rows_key(rows):
    return sorted((tuple(normal(v) for v in r) for r in rows), key=lambda r: tuple((x is None, str(x)) for x in r))


def duck(folder, sql):
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for path in glob.glob(f"{folder}/*.parquet"):
        name = os.path.basename(path)[: -len(".parquet")]
        con.sql(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


@pytest.mark.parametrize("query, sql", CASES, ids=[q.__name__ for q, _ in CASES])
@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_query_matches_reference_sql(spark, data_root, tables, query, sql):
    folder = f"{data_root}/{tables}"
    if not os.path.isdir(folder):
        pytest.skip(f"no {tables} tables")
    cols, expected = duck(folder, sql)
    df = query(spark, folder)
    assert df.columns == cols
    got = [tuple(r) for r in df.collect()]
    assert len(got) == len(expected)
    assert rows_key(got) == rows_key(expected)
