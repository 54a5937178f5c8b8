"""Time correction of the flights table and of flight JSON documents."""

from __future__ import annotations

import random
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightspark.operators.conform import conform_documents, conform_rows, lowercase_columns
from flightspark.operators.correct import converted_before_rollover, correct_flights
from flightspark.operators.tzcalendar import offset_calendar
from flightspark.plans.airport_dimension import airport_lookup, build_airport_dimension
from flightspark.schemas import FLIGHT_FIELDS, RAW_FLIGHT_FIELDS
from flightspark.session import with_known_size
from flightspark.sources.flights import flight_table_scan


@dataclass
class Lookups:
    """The broadcast-ready airport table and offset calendar of one run."""

    airports: DataFrame
    calendar: DataFrame

    @classmethod
    def build(cls, lines: DataFrame, polygons: DataFrame) -> "Lookups":
        dimension = build_airport_dimension(lines, polygons)
        airports = airport_lookup(dimension)
        calendar = offset_calendar(airports)
        return cls(with_known_size(airports), with_known_size(calendar))


def corrected_with_reasons(flights: DataFrame, lookups: Lookups) -> DataFrame:
    """Every flights row: the 21 corrected fields, ``reason`` and the raw row.

    ``reason`` is NULL for a corrected flight.  ``raw`` holds the 19 fields
    as read, for the report of left-out rows; it is pruned when unused.
    """
    scanned = flight_table_scan(flights)
    with_raw = scanned.select(F.struct(*RAW_FLIGHT_FIELDS).alias("raw"), *RAW_FLIGHT_FIELDS)
    conformed = conform_rows(with_raw, keep=["raw"])
    return correct_flights(conformed, lookups.airports, lookups.calendar, keep=["raw"])


def tz_correct_flights(flights: DataFrame, lookups: Lookups) -> DataFrame:
    """The corrected flights: valid rows whose airports and zones are known."""
    return corrected_with_reasons(flights, lookups).filter(F.col("reason").isNull()).select(*FLIGHT_FIELDS)


def tracked_flights(flights: DataFrame, lookups: Lookups) -> DataFrame:
    """The corrected flights with the ``tail_num`` of their aircraft."""
    conformed = conform_rows(lowercase_columns(flights).select("tail_num", *RAW_FLIGHT_FIELDS), keep=["tail_num"])
    corrected = correct_flights(conformed, lookups.airports, lookups.calendar, keep=["tail_num"])
    return corrected.filter(F.col("reason").isNull()).select("tail_num", *FLIGHT_FIELDS)


def flight_rejects(flights: DataFrame, lookups: Lookups) -> DataFrame:
    """Every flights row left out of the correction, raw, with its reason."""
    return (
        corrected_with_reasons(flights, lookups)
        .filter(F.col("reason").isNotNull())
        .select("raw.*", "reason")
    )


def times_before_rollover(flights: DataFrame, lookups: Lookups) -> DataFrame:
    """Converted times of the corrected flights before the overnight repair."""
    conformed = conform_rows(flight_table_scan(flights))
    return converted_before_rollover(conformed, lookups.airports, lookups.calendar)


def load_flight_documents(docs: DataFrame, lookups: Lookups) -> tuple[DataFrame, DataFrame]:
    """Correct flights delivered as JSON lines.

    Returns the corrected flights with their ``doc_id`` and, apart, the
    ``(doc_id, reason)`` of invalid documents and of dropped flights.
    """
    conformed = conform_documents(docs).withColumn("detail", F.col("reason"))
    corrected = correct_flights(conformed, lookups.airports, lookups.calendar, keep=["doc_id", "detail"])
    good = corrected.filter(F.col("reason").isNull()).select("doc_id", *FLIGHT_FIELDS)
    bad = corrected.filter(F.col("reason").isNotNull()).select(
        "doc_id",
        F.when(F.col("reason") == "invalid", F.concat(F.lit("invalid: "), F.col("detail")))
        .otherwise(F.col("reason"))
        .alias("reason"),
    )
    return good, bad


def sample_flights(flights: DataFrame, rate: float | None, seed: int | None = None) -> DataFrame:
    """Each row kept independently with probability ``rate``.

    No rate keeps every row and 0.0 keeps none.  The sample is drawn where
    the rows are read, so it costs no shuffle.  The seed is fixed when the
    plan is built (a fresh one per call unless given), so a task recomputed
    after the loss of an executor draws the same rows again.
    """
    if rate is None:
        return flights
    if rate <= 0.0:
        return flights.filter(F.lit(False))
    if rate >= 1.0:
        return flights
    if seed is None:
        seed = random.SystemRandom().randrange(1 << 62)
    return flights.sample(withReplacement=False, fraction=float(rate), seed=seed)
