"""Corrected flights and their events stored by month, so that one month can be delivered again.

Both tables have the partition column ``flight_month`` (``yyyy-MM``, of the
flight's date) as their last one.  A month is replaced by naming its partition,
which leaves the files of all other months alone and can be repeated.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightspark.operators.events import flight_date_window, range_extract, stored_events
from flightspark.session import materialize
from flightspark.sinks.tables import overwrite_table, require_table

MONTH_COLUMN = "flight_month"


def with_month(rows: DataFrame) -> DataFrame:
    return rows.withColumn(MONTH_COLUMN, F.date_format("fl_date", "yyyy-MM"))


def _require_months(spark: SparkSession, *tables: str) -> list[list[str]]:
    """The columns of tables that exist and are laid out by month."""
    found = [[name for name, _ in require_table(spark, table)] for table in tables]
    for table, columns in zip(tables, found):
        if columns[-1] != MONTH_COLUMN:
            raise ValueError(f"table {table} needs {MONTH_COLUMN} as its partition column")
    return found


def store_months(corrected: DataFrame, flights_table: str, events_table: str) -> None:
    """Replace the whole contents of both tables by these flights and their events."""
    _require_months(corrected.sparkSession, flights_table, events_table)
    corrected = materialize(corrected)
    overwrite_table(with_month(corrected), flights_table)
    overwrite_table(with_month(stored_events(corrected)), events_table)


def _replace_month(rows: DataFrame, table: str, columns: list[str], month: str) -> None:
    view = f"month_{uuid.uuid4().hex}"
    rows.createOrReplaceTempView(view)
    try:
        # Naming the partition empties it even when no row is delivered.
        rows.sparkSession.sql(f"INSERT OVERWRITE TABLE {table} PARTITION ({MONTH_COLUMN} = '{month}') "
                              f"SELECT {', '.join(f'`{name}`' for name in columns[:-1])} FROM {view}")
    finally:
        rows.sparkSession.catalog.dropTempView(view)


def reload_month(corrected: DataFrame, month: str, flights_table: str, events_table: str) -> None:
    """Replace one month (``yyyy-MM``) in both tables by the delivered flights of that month.

    Flights of other months are ignored.  A month goes by the flights' date, so
    an event keeps to its flight's month even when it falls into the next one.
    If the second table fails, running the same reload again completes it.
    """
    if not re.fullmatch(r"[0-9]{4}-(0[1-9]|1[0-2])", month):
        raise ValueError(f"{month!r} is no month; write it as 2015-05")
    flight_columns, event_columns = _require_months(corrected.sparkSession, flights_table, events_table)
    delivered = materialize(corrected.filter(F.date_format("fl_date", "yyyy-MM") == month))
    _replace_month(delivered, flights_table, flight_columns, month)
    _replace_month(stored_events(delivered), events_table, event_columns, month)


def stored_range(events: DataFrame, start: str, end: str) -> DataFrame:
    """Feed messages of stored events in ``[start, end)``, read from the months that can hold them.

    Nothing is corrected again, and the files of other months are not opened.
    """
    first, last = flight_date_window(start, end)
    return range_extract(events.filter(F.col(MONTH_COLUMN).between(first[:7], last[:7])), start, end)
