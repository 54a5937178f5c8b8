"""Event replay: pick stored events in a time range, in time order, as feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame

from flightspark.operators.events import number_in_time_order, range_extract
from flightspark.session import materialize
from flightspark.sinks.files import write_feeds


def replay_export(stored: DataFrame, folder: str, start: str, end: str) -> DataFrame:
    """Write the events in ``[start, end)`` of flown flights as one feed per type.

    Returns the extract in ascending event time.  Each message's id is its
    position in that order and it is published at its event time.
    """
    numbered = materialize(number_in_time_order(range_extract(stored, start, end)))
    write_feeds(numbered, folder)
    return numbered.orderBy("seq").select("event_type", "notify_time", "event_data")
