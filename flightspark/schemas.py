"""Field lists and schemas of the records the jobs read and write."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# The 32 positional columns of the raw airport reference file, in file order.
AIRPORT_CSV_COLUMNS = [
    "AIRPORT_SEQ_ID", "AIRPORT_ID", "AIRPORT", "DISPLAY_AIRPORT_NAME",
    "DISPLAY_AIRPORT_CITY_NAME_FULL", "AIRPORT_WAC_SEQ_ID2", "AIRPORT_WAC",
    "AIRPORT_COUNTRY_NAME", "AIRPORT_COUNTRY_CODE_ISO", "AIRPORT_STATE_NAME",
    "AIRPORT_STATE_CODE", "AIRPORT_STATE_FIPS", "CITY_MARKET_SEQ_ID", "CITY_MARKET_ID",
    "DISPLAY_CITY_MARKET_NAME_FULL", "CITY_MARKET_WAC_SEQ_ID2", "CITY_MARKET_WAC",
    "LAT_DEGREES", "LAT_HEMISPHERE", "LAT_MINUTES", "LAT_SECONDS", "LATITUDE",
    "LON_DEGREES", "LON_HEMISPHERE", "LON_MINUTES", "LON_SECONDS", "LONGITUDE",
    "UTC_LOCAL_TIME_VARIATION", "AIRPORT_START_DATE", "AIRPORT_THRU_DATE",
    "AIRPORT_IS_CLOSED", "AIRPORT_IS_LATEST",
]
AIRPORT_HEADER_PREFIX = "AIRPORT_SEQ_ID"
SEQ_ID_POS, LATITUDE_POS, LONGITUDE_POS = 0, 21, 26

AIRPORT_LOCATION_SCHEMA = StructType([
    StructField("airport_seq_id", LongType()),
    StructField("latitude", DoubleType()),
    StructField("longitude", DoubleType()),
    StructField("timezone", StringType()),
])

# Clock fields converted in the origin's zone, then in the destination's.
DEPARTURE_CLOCKS = ["crs_dep_time", "dep_time", "wheels_off"]
ARRIVAL_CLOCKS = ["crs_arr_time", "arr_time", "wheels_on"]
CLOCKS = ["crs_dep_time", "dep_time", "wheels_off", "wheels_on", "crs_arr_time", "arr_time"]
# Converted times that move a day on when they fall before the departure.
ROLLOVER_FIELDS = ["wheels_off", "crs_arr_time", "arr_time", "wheels_on"]

# The 19 raw flight fields the jobs read, in declared order.
RAW_FLIGHT_FIELDS = [
    "fl_date", "unique_carrier", "origin_airport_seq_id", "origin",
    "dest_airport_seq_id", "dest", "crs_dep_time", "dep_time", "dep_delay",
    "taxi_out", "wheels_off", "wheels_on", "taxi_in", "crs_arr_time", "arr_time",
    "arr_delay", "cancelled", "diverted", "distance",
]
# The 21 corrected flight fields, in declared order.
FLIGHT_FIELDS = [
    "fl_date", "unique_carrier", "origin_airport_seq_id", "origin",
    "dep_airport_tzoffset", "dest_airport_seq_id", "dest", "arr_airport_tzoffset",
    "crs_dep_time", "dep_time", "dep_delay", "taxi_out", "wheels_off", "wheels_on",
    "taxi_in", "crs_arr_time", "arr_time", "arr_delay", "cancelled", "diverted",
    "distance",
]
REQUIRED_FIELDS = [
    "fl_date", "unique_carrier", "origin_airport_seq_id", "origin",
    "dest_airport_seq_id", "dest", "crs_dep_time", "crs_arr_time", "cancelled",
    "diverted",
]
TEXT_FIELDS = ["unique_carrier", "origin", "dest"]
ID_FIELDS = ["origin_airport_seq_id", "dest_airport_seq_id"]
WHOLE_NUMBER_FIELDS = ["dep_delay", "taxi_out", "taxi_in", "arr_delay"]
FLAG_FIELDS = ["cancelled", "diverted"]
TIME_FIELDS = CLOCKS
OFFSET_FIELDS = ["dep_airport_tzoffset", "arr_airport_tzoffset"]

_FLIGHT_TYPES = {
    "fl_date": DateType(),
    "unique_carrier": StringType(), "origin": StringType(), "dest": StringType(),
    "origin_airport_seq_id": LongType(), "dest_airport_seq_id": LongType(),
    "dep_airport_tzoffset": DoubleType(), "arr_airport_tzoffset": DoubleType(),
    "dep_delay": LongType(), "taxi_out": LongType(), "taxi_in": LongType(),
    "arr_delay": LongType(), "cancelled": BooleanType(), "diverted": BooleanType(),
    "distance": DoubleType(),
}
for _t in TIME_FIELDS:
    _FLIGHT_TYPES[_t] = TimestampType()

CORRECTED_FLIGHT_SCHEMA = StructType([StructField(f, _FLIGHT_TYPES[f]) for f in FLIGHT_FIELDS])

# The event types and the flight fields each one carries, in declared order.
DEPARTED, ARRIVED, WHEELSOFF = "departed", "arrived", "wheelsoff"
DEPARTED_FIELDS = [
    "fl_date", "unique_carrier", "origin_airport_seq_id", "origin",
    "dep_airport_tzoffset", "dest_airport_seq_id", "dest", "arr_airport_tzoffset",
    "crs_dep_time", "dep_time", "dep_delay", "crs_arr_time", "cancelled", "diverted",
]
WHEELSOFF_FIELDS = DEPARTED_FIELDS + ["taxi_out", "wheels_off"]
ARRIVED_FIELDS = DEPARTED_FIELDS + [
    "taxi_out", "wheels_off", "wheels_on", "taxi_in", "arr_time", "arr_delay", "distance",
]
EVENT_FIELDS = {DEPARTED: DEPARTED_FIELDS, WHEELSOFF: WHEELSOFF_FIELDS, ARRIVED: ARRIVED_FIELDS}

EVENT_SCHEMA = StructType(
    CORRECTED_FLIGHT_SCHEMA.fields
    + [StructField("event_type", StringType()), StructField("event_time", TimestampType())]
)
STORED_EVENT_SCHEMA = StructType(EVENT_SCHEMA.fields + [StructField("event_data", StringType())])

DELAY_STATS_SCHEMA = StructType([
    StructField("airport", StringType()),
    StructField("avg_arr_delay", DoubleType()),
    StructField("avg_dep_delay", DoubleType()),
    StructField("num_flights", LongType()),
    StructField("start_time", TimestampType()),
    StructField("end_time", TimestampType()),
])

ZONE_POLYGON_SCHEMA = StructType([
    StructField("polygon_id", LongType()),
    StructField("timezone", StringType()),
    StructField("rings", ArrayType(ArrayType(StructType([
        StructField("lon", DoubleType()), StructField("lat", DoubleType()),
    ])))),
])

# A feed folder holds one message per row: the bus id, when the bus received
# it, the event-time attribute as RFC 3339 text and the body.
FEED_SCHEMA = StructType([
    StructField("message_id", LongType()),
    StructField("publish_ts", TimestampType()),
    StructField("event_ts", StringType()),
    StructField("value", StringType()),
])

PLAIN_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
DATE_FORMAT = "yyyy-MM-dd"
