"""Flight sources: the warehouse flights table and flights as JSON lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightspark.operators.conform import conform_documents, lowercase_columns
from flightspark.schemas import RAW_FLIGHT_FIELDS


def flight_table_scan(flights: DataFrame) -> DataFrame:
    """The 19 used flight columns under lower-case names, values unchanged.

    Only these columns are read from the scan; names are matched without
    regard to case, and of two names that collide the later one wins.
    """
    return lowercase_columns(flights).select(*RAW_FLIGHT_FIELDS)


def flight_json_scan(docs: DataFrame) -> DataFrame:
    """Typed flights of the valid documents of ``(doc_id, doc)`` JSON lines.

    Keys may come in any case; missing optional fields are NULL and a
    missing ``dep_time`` is empty text.  Invalid documents are left out; see
    :func:`flightspark.operators.conform.conform_documents` for them.
    """
    return conform_documents(docs).filter(F.col("reason").isNull()).drop("reason")


# Reference SQL (DuckDB) over the raw table ``flights``: the 19 used columns
# under lower-case names, and every distinct clock text with its validity.
FLIGHT_COLUMNS_SQL = """
SELECT FL_DATE AS fl_date, UNIQUE_CARRIER AS unique_carrier,
       ORIGIN_AIRPORT_SEQ_ID AS origin_airport_seq_id, ORIGIN AS origin,
       DEST_AIRPORT_SEQ_ID AS dest_airport_seq_id, DEST AS dest,
       CRS_DEP_TIME AS crs_dep_time, DEP_TIME AS dep_time, DEP_DELAY AS dep_delay,
       TAXI_OUT AS taxi_out, WHEELS_OFF AS wheels_off, WHEELS_ON AS wheels_on,
       TAXI_IN AS taxi_in, CRS_ARR_TIME AS crs_arr_time, ARR_TIME AS arr_time,
       ARR_DELAY AS arr_delay, CANCELLED AS cancelled, DIVERTED AS diverted,
       DISTANCE AS distance
FROM flights
"""

CLOCK_VALIDITY_SQL = """
SELECT DISTINCT clock, coalesce(regexp_full_match(clock, '[0-9]{4}'), false) AS valid
FROM (
  SELECT unnest([CRS_DEP_TIME, DEP_TIME, WHEELS_OFF, WHEELS_ON, CRS_ARR_TIME, ARR_TIME]) AS clock
  FROM flights
)
"""
