"""What ties flights together: consistent days, aircraft that fly on, and connections.

The corrected times have the right clock but can lie a day off, as the source only
reports clocks.  Delays and taxi times tell the right day.  On repaired times, the
flights of one aircraft form a chain, and flights of any carriers form connections.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Executors get the functions of this module with the tasks and need not have it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

DAY = 86_400
# Minutes that an early arrival may be scheduled before its own departure.
EARLY_ARRIVAL = 60
MIN_CONNECTION = "30 minutes"
MAX_CONNECTION = "4 hours"
# Connections are counted for about so many flights at a time.
FLIGHTS_AT_ONCE = 50_000


def _moved_days(time: Column, days: Column) -> Column:
    """``time`` some whole days on; unchanged where the number of days is unknown."""
    return F.timestamp_micros(F.unix_micros(time) + F.coalesce(days, F.lit(0)).cast("long") * DAY * 1_000_000)


def _nearest(time: Column, goal: Column) -> Column:
    """``time`` on the day that brings it nearest to ``goal`` (epoch seconds); of two equally near, the later."""
    return _moved_days(time, F.floor((goal - F.unix_seconds(time) + DAY // 2) / DAY))


def repair_days(flights: DataFrame) -> DataFrame:
    """Corrected flights with each time on the day that fits the reported delays, and ``moved``.

    Other columns are kept.  A missing delay or taxi time counts as 0; a time stays
    where the scheduled time it goes by is missing.  ``moved`` counts the changed
    times of a flight.  Repairing again changes nothing.
    """
    def minutes(name: str) -> Column:
        return F.coalesce(F.col(name), F.lit(0)) * 60

    early = F.unix_seconds("crs_dep_time") - EARLY_ARRIVAL * 60
    landing = _moved_days(F.col("crs_arr_time"), F.ceil((early - F.unix_seconds("crs_arr_time")) / DAY))
    staged = flights.withColumn("_due", landing)
    left = F.unix_seconds("crs_dep_time") + minutes("dep_delay")
    landed = F.unix_seconds("_due") + minutes("arr_delay")
    repaired = {
        "crs_arr_time": F.col("_due"),
        "dep_time": _nearest(F.col("dep_time"), left),
        "wheels_off": _nearest(F.col("wheels_off"), left + minutes("taxi_out")),
        "arr_time": _nearest(F.col("arr_time"), landed),
        "wheels_on": _nearest(F.col("wheels_on"), landed - minutes("taxi_in")),
    }
    moved = sum((F.coalesce(time != F.col(name), F.lit(False)).cast("long") for name, time in repaired.items()), F.lit(0).cast("long"))
    return staged.withColumns({**repaired, "moved": moved}).drop("_due")


def previous_landings(legs: DataFrame) -> DataFrame:
    """Every leg with the last landing of its aircraft at or before its departure.

    ``legs`` has ``tail_num`` and the corrected fields; ``prev_dest, prev_arr_time,
    prev_arr_delay`` are NULL for an aircraft's first leg.  Of landings at the same
    time, one at the leg's origin comes first, then the most delayed, then the lower
    code.

    Landings are looked up within the day first.  Only one row per aircraft and day
    passes on what earlier days left, so a tail number that many flights share is
    spread over its days.
    """
    spots = legs.groupBy("tail_num", F.col("arr_time").alias("at"), "dest").agg(F.max("arr_delay").alias("delay"))
    order = F.struct(F.col("delay").isNull().alias("unknown"), (-F.col("delay")).alias("early"), F.col("dest").alias("dest"))
    landings = spots.groupBy("tail_num", "at").agg(F.struct("at", F.sort_array(F.collect_list(order)).alias("spots")).alias("landing"))
    leg = F.struct(*[c for c in legs.columns if c != "tail_num"]).alias("leg")
    moments = legs.select("tail_num", F.col("dep_time").alias("at"), leg).unionByName(landings, allowMissingColumns=True)
    moments = moments.withColumn("day", F.to_date("at"))

    days = moments.groupBy("tail_num", "day").agg(F.max("landing").alias("last"))
    before = Window.partitionBy("tail_num").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    carried = days.select("tail_num", "day", F.last("last", ignorenulls=True).over(before).alias("carried"))
    within = Window.partitionBy("tail_num", "day").orderBy("at")
    found = moments.withColumn("found", F.last("landing", ignorenulls=True).over(within)).filter("leg IS NOT NULL")
    found = found.join(carried, ["tail_num", "day"]).withColumn("found", F.coalesce("found", "carried"))
    here = F.get(F.filter("found.spots", lambda spot: spot["dest"] == F.col("leg.origin")), 0)
    return found.withColumn("spot", F.coalesce(here, F.get("found.spots", 0))).select(
        "tail_num", "leg.*", F.col("spot.dest").alias("prev_dest"), F.col("found.at").alias("prev_arr_time"),
        (-F.col("spot.early")).alias("prev_arr_delay"))


def flown(flights: DataFrame) -> Column:
    """Flights that were neither cancelled nor diverted."""
    return ~F.coalesce(flights["cancelled"], F.lit(False)) & ~F.coalesce(flights["diverted"], F.lit(False))


def _earlier(values: np.ndarray, ends: np.ndarray, limits: np.ndarray) -> np.ndarray:
    """How many of ``values[:end]`` are below ``limit``, for each pair of the two.

    Each beginning is put together from sorted blocks of 1, 2, 4, ... values.
    """
    ranked = np.unique(values)
    ranks, below, size = np.searchsorted(ranked, values), np.searchsorted(ranked, limits), len(ranked) + 1
    places, found = np.arange(len(values)), np.zeros(len(ends), np.int64)
    for bits in range(len(values).bit_length()):
        blocks = np.sort((places >> bits) * size + ranks)
        used = np.flatnonzero(ends >> bits & 1)
        block = (ends[used] >> bits) - 1
        found[used] += np.searchsorted(blocks, block * size + below[used]) - (block << bits)
    return found


def _onward(arrivals: pd.DataFrame, departures: pd.DataFrame, group: str) -> tuple[np.ndarray, np.ndarray]:
    """For each arrival the departures of its ``group`` planned within its reach, and those of them that leave too early."""
    planned = np.unique(departures["since"])
    size = len(planned) + 1
    keys = departures[group].to_numpy() * size + np.searchsorted(planned, departures["since"])
    order, start = np.argsort(keys), arrivals[group].to_numpy() * size
    first = np.searchsorted(keys[order], start + np.searchsorted(planned, arrivals["since"]))
    end = np.searchsorted(keys[order], start + np.searchsorted(planned, arrivals["until"], "right"))
    left, ready = departures["at"].to_numpy()[order], arrivals["at"].to_numpy()
    return end - first, _earlier(left, end, ready) - _earlier(left, first, ready)


def _count_onward(moves: pd.DataFrame) -> pd.DataFrame:
    """``day, airport, connections, missed`` of whole airports and days."""
    moves["place"] = moves.groupby(["airport", "day"]).ngroup().astype("int64")
    other = pd.factorize(moves["other"])[0].astype("int64") + 1
    moves["route"] = moves["place"] * (other.max() + 1) + other
    arrivals, departures = moves[moves["arriving"]].copy(), moves[~moves["arriving"]]
    (everywhere, early), (back, early_back) = (_onward(arrivals, departures, group) for group in ("place", "route"))
    arrivals["connections"], arrivals["missed"] = everywhere - back, early - early_back
    return arrivals.groupby(["day", "airport"], as_index=False)[["connections", "missed"]].sum()


def connection_counts(flights: DataFrame, shortest: str = MIN_CONNECTION, longest: str = MAX_CONNECTION) -> DataFrame:
    """``day, airport, connections, missed``: planned connections, and those the first flight's delay broke.

    Pairs are counted and never formed: sorted departures tell how many of them lie
    within an arrival's reach, and how many of these go back to where it came from.
    The work thus grows with the flights, however busy an airport is.  A task
    holds some airports' flights of a day at a time.
    """
    least, most = (F.expr(f"INTERVAL {length}") for length in (shortest, longest))

    def moves(airport: str, other: str, arriving: bool, day: Column, *times: Column) -> DataFrame:
        return flights.filter(F.col(airport).isNotNull()).select(
            F.col(airport).alias("airport"), F.col(other).alias("other"), F.lit(arriving).alias("arriving"), day.alias("day"),
            *[F.unix_micros(time).alias(name) for name, time in zip(("since", "until", "at"), times)])

    planned, due = F.col("crs_dep_time"), F.col("crs_arr_time")
    # A departure can be reached from arrivals of these days.
    days = F.explode(F.sequence(F.to_date(planned - most), F.to_date(planned - least)))
    both = moves("dest", "origin", True, F.to_date(due), due + least, due + most, F.col("arr_time") + least).unionByName(
        moves("origin", "dest", False, days, planned, planned, F.col("dep_time")))
    parts = flights.count() // FLIGHTS_AT_ONCE + 1
    part = F.pmod(F.xxhash64("airport", "day"), F.lit(parts))
    counted = both.withColumn("day", F.unix_date("day")).groupBy(part.alias("part")).applyInPandas(
        _count_onward, "day int, airport string, connections long, missed long")
    return counted.filter("connections > 0").withColumn("day", F.date_from_unix_date("day"))
