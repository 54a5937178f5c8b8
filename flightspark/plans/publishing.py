"""Publishing the batch job's three outputs together.

Every attempt writes its JSON lines, corrected flights and events as loads of
their own, which no reader looks at yet.  One small record, appended to a
journal by a single rename, then names the load that counts.  Readers follow the
journal, so they see all three outputs of a run or none of them, and the last
good run stays readable while the next one is written.

An attempt that failed needs no repair: its load is never named, and the next
attempt has another one.  Loads that are no longer wanted can be dropped as
partitions of their table.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightspark.operators.events import stored_events
from flightspark.session import materialize
from flightspark.sinks.files import write_flight_json_lines
from flightspark.sinks.tables import LOAD_COLUMN, replace_load, require_table

_JOURNAL = "number bigint, load_id string"


@dataclass(frozen=True)
class PublishedTargets:
    """Two existing tables with the partition column ``load_id``, and folders for JSON lines and the journal."""

    json_folder: str
    flights_table: str
    events_table: str
    journal: str


@dataclass(frozen=True)
class Publication:
    """What readers find: the three outputs of one run."""

    json_lines: DataFrame
    flights: DataFrame
    events: DataFrame


def _json_folder(targets: PublishedTargets, load: str) -> str:
    return f"{targets.json_folder.rstrip('/')}/{LOAD_COLUMN}={load}"


def _latest(spark: SparkSession, journal: str) -> tuple[int, str | None]:
    """Number and load of the run that counts; 0 and None before the first one."""
    # A pattern that matches nothing reads as an empty table only where the folder exists.
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(journal)
    if not path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path):
        return 0, None
    entry = spark.read.schema(_JOURNAL).json(journal).orderBy(F.desc("number"), F.desc(LOAD_COLUMN)).first()
    return (entry.number, entry.load_id) if entry else (0, None)


def publish_run(corrected: DataFrame, targets: PublishedTargets) -> None:
    """Write the three outputs of these corrected flights and then show them together.

    Both tables must exist before anything is written.
    """
    spark = corrected.sparkSession
    for table in (targets.flights_table, targets.events_table):
        require_table(spark, table)
    load = uuid.uuid4().hex
    corrected = materialize(corrected)
    write_flight_json_lines(corrected, _json_folder(targets, load))
    replace_load(corrected, targets.flights_table, load)
    replace_load(stored_events(corrected), targets.events_table, load)
    number = _latest(spark, targets.journal)[0] + 1
    # One row makes one file, which appears whole or not at all.
    spark.createDataFrame([(number, load)], _JOURNAL).coalesce(1).write.mode("append").json(targets.journal)


def read_published(spark: SparkSession, targets: PublishedTargets) -> Publication | None:
    """The outputs of the last run that succeeded, or None before the first one."""
    load = _latest(spark, targets.journal)[1]
    if load is None:
        return None
    flights, events = (spark.table(table).filter(F.col(LOAD_COLUMN) == load).drop(LOAD_COLUMN)
                       for table in (targets.flights_table, targets.events_table))
    return Publication(spark.read.text(_json_folder(targets, load)).withColumnRenamed("value", "line"), flights, events)
