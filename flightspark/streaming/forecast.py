"""Arrival delays forecast at take-off, from what past flights made up or lost on the way.

A flight's arrival delay is its departure delay plus what it gains or loses until it
lands.  That part grows with its taxi time and differs between carriers and routes.
It is learnt once from past flights and stored; the stream of take-offs reuses it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from flightspark.operators import feeds
from flightspark.operators.rotations import flown
from flightspark.schemas import DEPARTED_FIELDS, EVENT_SCHEMA, WHEELSOFF_FIELDS
from flightspark.session import materialize, use_utc, with_known_size
from flightspark.sinks.tables import replace_load, require_table
from flightspark.streaming.loads import setting, start_loads
from flightspark.streaming.monitor import without_copies

# Flights that count as much as the assumption that a carrier or route is like all others.
PRIOR_FLIGHTS = 50
ROUTE = ["origin", "dest"]
# Columns of a table for forecasts, without its partition column ``load_id``.
FORECAST_COLUMNS = ", ".join([
    "message_id bigint", *[f"{name} {EVENT_SCHEMA[name].dataType.simpleString()}" for name in WHEELSOFF_FIELDS],
    "arr_delay_forecast double"])


def learn(flights: DataFrame, folder: str, before: str) -> None:
    """Store what corrected flights that landed before a time tell about later ones, in a new folder.

    Cancelled and diverted flights and those without both delays tell nothing.
    """
    lost = F.col("arr_delay") - F.col("dep_delay")
    past = flights.filter(flown(flights) & lost.isNotNull() & (F.col("arr_time") < F.lit(before).cast("timestamp"))).select(
        "unique_carrier", *ROUTE, "taxi_out", "dep_delay", lost.alias("lost"))
    # Three passes follow, and flights are costly to correct.
    past = materialize(past)
    totals = past.agg(
        F.coalesce(F.avg("lost"), F.lit(0.0)).alias("usual_loss"), F.coalesce(F.avg("taxi_out"), F.lit(0.0)).alias("usual_taxi"),
        F.coalesce(F.avg("dep_delay"), F.lit(0.0)).alias("usual_delay"),
        F.coalesce(F.regr_slope("lost", "taxi_out"), F.lit(0.0)).alias("per_taxi_minute"))
    totals.write.parquet(f"{folder}/totals")
    totals = flights.sparkSession.read.parquet(f"{folder}/totals").first()

    def effect(rest: Column) -> Column:
        return (F.sum(rest) / (F.count("*") + PRIOR_FLIGHTS)).alias("effect")

    past = past.withColumn("rest", F.col("lost") - _common(totals))
    past.groupBy("unique_carrier").agg(effect(F.col("rest"))).write.parquet(f"{folder}/carriers")
    carriers = with_known_size(flights.sparkSession.read.parquet(f"{folder}/carriers"))
    past.join(carriers, "unique_carrier").groupBy(*ROUTE).agg(effect(F.col("rest") - F.col("effect"))).write.parquet(f"{folder}/routes")


def _common(totals) -> Column:
    """What a flight with this taxi time loses on any route."""
    return totals.usual_loss + totals.per_taxi_minute * (F.coalesce("taxi_out", F.lit(totals.usual_taxi)) - totals.usual_taxi)


def forecast(take_offs: DataFrame, folder: str) -> DataFrame:
    """Take-offs, a table or a stream, with ``arr_delay_forecast`` in minutes.

    Missing delays and taxi times count as the usual ones, and unknown carriers and
    routes as average, so there is always a forecast.
    """
    stored = take_offs.sparkSession.read
    totals = stored.parquet(f"{folder}/totals").first()
    carriers = stored.parquet(f"{folder}/carriers").withColumnRenamed("effect", "of_carrier")
    routes = stored.parquet(f"{folder}/routes").withColumnRenamed("effect", "of_route")
    known = take_offs.join(carriers, "unique_carrier", "left").join(routes, ROUTE, "left")
    delay = F.coalesce("dep_delay", F.lit(totals.usual_delay)) + _common(totals)
    effects = F.coalesce("of_carrier", F.lit(0.0)) + F.coalesce("of_route", F.lit(0.0))
    return known.withColumn("arr_delay_forecast", delay + effects).select(*take_offs.columns, "arr_delay_forecast")


def start_forecasts(messages: DataFrame, folder: str, table: str, checkpoint: str, available_now: bool = True,
                    partitions: int | None = None) -> StreamingQuery:
    """Start the stream that adds a forecast for each message of the ``wheelsoff`` feed to an existing table.

    ``folder`` holds what :func:`learn` stored.  Messages that cannot be decoded are left out.
    """
    require_table(use_utc(messages.sparkSession), table)
    take_offs = feeds.decode_messages(without_copies(messages), body="value", keep=["message_id"])
    rows = forecast(take_offs.select("message_id", *WHEELSOFF_FIELDS), folder)
    with setting(messages.sparkSession, "spark.sql.shuffle.partitions", partitions):
        return start_loads(rows, lambda batch, load: replace_load(batch, table, load), checkpoint, f"forecasts_{table}", available_now)


def forecast_errors(forecasts: DataFrame, arrivals: DataFrame) -> DataFrame:
    """``flights, forecast_error, dep_delay_error`` over flights that have arrived: mean absolute errors in minutes.

    The second is the error of taking the departure delay as forecast.  ``arrivals`` are
    decoded events; an arrival belongs to the take-off that agrees with it in all fields
    known at departure.
    """
    landed = arrivals.filter(F.col("arr_delay").isNotNull()).select(F.struct(*DEPARTED_FIELDS).alias("flight"), "arr_delay").distinct()
    guessed = forecasts.filter(F.col("dep_delay").isNotNull()).withColumn("flight", F.struct(*DEPARTED_FIELDS))
    # Texts in place of the structs, as fields may be null on both sides.
    both = guessed.withColumn("key", F.to_json("flight")).join(landed.select(F.to_json("flight").alias("key"), "arr_delay"), "key")
    return both.agg(F.count("*").alias("flights"), F.avg(F.abs(F.col("arr_delay_forecast") - F.col("arr_delay"))).alias("forecast_error"),
                    F.avg(F.abs(F.col("dep_delay") - F.col("arr_delay"))).alias("dep_delay_error"))
