"""The batch job: correct flights once and write three outputs.

Flights are read (19 columns), conformed, optionally sampled, and
time-corrected.  The corrected rows are materialized once, the raw fields only
of those left out, so the JSON-lines
folder, the corrected-flights table and the event table all reflect the same
rows, the same sample included.  Left-out rows go to a reject folder with
their reason.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightspark.operators.events import stored_events
from flightspark.plans.flight_correction import Lookups, corrected_with_reasons, sample_flights
from flightspark.schemas import FLIGHT_FIELDS
from flightspark.session import materialize
from flightspark.sinks.files import write_flight_json_lines
from flightspark.sinks.tables import overwrite_table, require_table
from flightspark.sources.flights import flight_table_scan


@dataclass
class BatchTargets:
    """Destinations of one run: a new JSON-lines folder and two existing tables."""

    json_folder: str
    flights_table: str
    events_table: str
    rejects_folder: str | None = None


def run_batch_etl(flights: DataFrame, lookups: Lookups, targets: BatchTargets,
                  sample_rate: float | None = None) -> DataFrame:
    """Run the batch job and return the corrected flights it wrote.

    Both tables must exist before anything is written; a missing one is an
    error and nothing is created.
    """
    spark = flights.sparkSession
    require_table(spark, targets.flights_table)
    require_table(spark, targets.events_table)
    scanned = sample_flights(flight_table_scan(flights), sample_rate)
    left_out = F.when(F.col("reason").isNotNull(), F.col("raw"))
    everything = materialize(corrected_with_reasons(scanned, lookups).withColumn("raw", left_out))
    corrected = everything.filter(F.col("reason").isNull()).select(*FLIGHT_FIELDS)
    write_flight_json_lines(corrected, targets.json_folder)
    overwrite_table(corrected, targets.flights_table)
    overwrite_table(stored_events(corrected), targets.events_table)
    if targets.rejects_folder:
        rejects = everything.filter(F.col("reason").isNotNull()).select("raw.*", "reason")
        rejects.write.mode("errorifexists").parquet(targets.rejects_folder)
    return corrected
