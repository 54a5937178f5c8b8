"""Forecasts of arrival delays, held against flights they were not learnt from."""

import math
import uuid

import pytest
from pyspark.sql import functions as F

from flightspark import entrypoints as E
from flightspark.operators.feeds import decode_messages
from flightspark.schemas import FEED_SCHEMA, WHEELSOFF_FIELDS
from flightspark.streaming import forecast
from flightspark.tables import read_table

BEFORE = "2015-05-01 00:00:00"


@pytest.fixture(scope="module")
def root(data_root):
    return f"{data_root}/sf0.01"


def test_stream_beats_the_departure_delay(spark, root, scratch):
    forecast.learn(E.tz_correct_flights(spark, root), f"{scratch}/learnt", BEFORE)
    feed = read_table(spark, root, "feed_messages")
    messages = feed.filter("topic = 'wheelsoff'").withColumn("value", F.col("body")).select(*FEED_SCHEMA.names)
    messages.repartition(2).write.parquet(f"{scratch}/feed")
    table = f"forecasts_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE TABLE {table} ({forecast.FORECAST_COLUMNS}, load_id string) USING parquet PARTITIONED BY (load_id) "
              f"LOCATION '{scratch}/{table}'")
    stream = spark.readStream.schema(FEED_SCHEMA).parquet(f"{scratch}/feed")
    forecast.start_forecasts(stream, f"{scratch}/learnt", table, f"{scratch}/checkpoint").awaitTermination()
    rows = spark.table(table)
    wanted = decode_messages(messages, body="value", keep=["message_id"]).select("message_id").distinct().count()
    assert rows.count() == rows.select("message_id").distinct().count() == wanted
    assert all(math.isfinite(r[0]) for r in rows.select(F.coalesce("arr_delay_forecast", F.lit(math.nan))).collect())
    errors = forecast.forecast_errors(rows, decode_messages(feed.filter("topic = 'arrived'"))).first()
    assert errors.flights > 100
    assert errors.forecast_error < 0.85 * errors.dep_delay_error


def test_forecast_without_history_or_fields(spark, root, scratch):
    flights = E.tz_correct_flights(spark, root)
    forecast.learn(flights.limit(0), f"{scratch}/nothing", BEFORE)
    forecast.learn(flights.limit(500), f"{scratch}/little", "2016-01-01 00:00:00")
    empty = spark.createDataFrame([(1,)], "message_id long").select(
        "message_id", *[F.lit(None).cast(flights.schema[name].dataType).alias(name) for name in WHEELSOFF_FIELDS])
    for folder in ("nothing", "little"):
        assert math.isfinite(forecast.forecast(empty, f"{scratch}/{folder}").first().arr_delay_forecast)


def test_flights_are_computed_once_for_all_lessons(spark, scratch):
    read = spark.sparkContext.accumulator(0)

    def counted(parts):
        for part in parts:
            read.add(len(part))
            yield part

    # Flights made up for the test.
    flights = spark.range(40).selectExpr(
        "'AA' AS unique_carrier", "'ORD' AS origin", "'DFW' AS dest", "10 + id % 5 AS taxi_out", "id AS dep_delay", "2 * id AS arr_delay",
        "timestamp'2015-03-07 12:00:00' AS arr_time", "false AS cancelled", "false AS diverted")
    forecast.learn(flights.mapInPandas(counted, flights.schema), f"{scratch}/learnt", "2015-05-01 00:00:00")
    assert spark.read.parquet(f"{scratch}/learnt/routes").count() == 1
    assert read.value == 40
