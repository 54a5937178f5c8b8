"""Named jobs over a data folder.

Each function takes a Spark session and the folder holding the source
tables (``<root>/<name>.parquet``) and returns the job's result as a
DataFrame, without collecting it.  They are thin: the work is done by the
operators and plans they call, on whole tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightspark.functions.clocks import (
    civil_local_to_utc,
    local_to_utc,
    local_wall_time,
    roll_past,
    seconds_between,
    valid_datetime,
    valid_hhmm,
)
from flightspark.operators import airports as ap
from flightspark.operators import conform, events, feeds
from flightspark.operators.correct import attach_airports, missing_end
from flightspark.operators.delays import delay_stats, sliding_windows
from flightspark.operators.geo import zone_of_points
from flightspark.operators.rotations import connection_counts, flown, previous_landings, repair_days
from flightspark.operators.tzcalendar import with_standard_offset
from flightspark.plans import flight_correction as fc
from flightspark.plans.airport_dimension import build_airport_dimension
from flightspark.plans.reports import airport_daily_delays as daily_delays
from flightspark.plans.reports import airport_delay_report, decoded_feed_events, time_texts
from flightspark.plans.timeliness import delay_outlook, most_delayed_airports, time_contradictions
from flightspark.schemas import CLOCKS, FLIGHT_FIELDS, RAW_FLIGHT_FIELDS
from flightspark.session import materialize, use_utc
from flightspark.sources.airports import airport_csv_scan as split_lines
from flightspark.sources.flights import flight_json_scan as typed_documents
from flightspark.sources.flights import flight_table_scan as scan_flights
from flightspark.tables import read_table

SPOT_CHECK_RATE = 0.001
DEFAULT_RANGE = ("2015-05-01 00:00:00", "2015-05-04 00:00:00")


def _lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(use_utc(spark), root, "airport_lines")


def _lookups(spark: SparkSession, root: str) -> fc.Lookups:
    return fc.Lookups.build(_lines(spark, root), read_table(spark, root, "zone_polygons"))


def _flights(spark: SparkSession, root: str) -> DataFrame:
    return read_table(use_utc(spark), root, "flights")


def _feed(spark: SparkSession, root: str) -> DataFrame:
    return read_table(use_utc(spark), root, "feed_messages")


# ---------------------------------------------------------------------------
# Airports


def airport_csv_scan(spark: SparkSession, root: str) -> DataFrame:
    """Every raw airport line split into its 32 positional text fields."""
    return split_lines(_lines(spark, root))


def airport_drop_header(spark: SparkSession, root: str) -> DataFrame:
    """Raw airport lines without the header lines, wherever they occur."""
    return ap.drop_header(_lines(spark, root))


def airport_us_filter(spark: SparkSession, root: str) -> DataFrame:
    """Raw airport lines that mention United States anywhere."""
    return ap.us_lines(_lines(spark, root))


def airport_valid_coordinates(spark: SparkSession, root: str) -> DataFrame:
    """Raw airport lines whose coordinates are finite numbers, with the values."""
    return ap.valid_coordinates(_lines(spark, root))


def us_airports(spark: SparkSession, root: str) -> DataFrame:
    """Raw lines that are US airports with valid coordinates, unchanged."""
    return ap.us_airports(_lines(spark, root))


def airport_locations(spark: SparkSession, root: str) -> DataFrame:
    """One typed location per US airport sequence id, the last line winning."""
    return ap.airport_locations(_lines(spark, root))


def timezone_spatial_join(spark: SparkSession, root: str) -> DataFrame:
    """The zone containing each valid airport coordinate, of any country."""
    points = ap.valid_coordinates(_lines(spark, root))
    return zone_of_points(points, read_table(spark, root, "zone_polygons"), key="line_no")


def airport_dimension(spark: SparkSession, root: str) -> DataFrame:
    """US airport locations keyed by sequence id, with their time zone."""
    return build_airport_dimension(_lines(spark, root), read_table(spark, root, "zone_polygons"))


# ---------------------------------------------------------------------------
# Flights


def flight_table_scan(spark: SparkSession, root: str) -> DataFrame:
    """The 19 flight columns the jobs use, under lower-case names."""
    return scan_flights(_flights(spark, root))


def flight_sample(spark: SparkSession, root: str, rate: float | None = None) -> DataFrame:
    """A Bernoulli sample of the scanned flights; no rate keeps every row."""
    return fc.sample_flights(scan_flights(_flights(spark, root)), rate)


def flight_spot_check(spark: SparkSession, root: str) -> DataFrame:
    """About one flight in a thousand, to try a correction on before a full run."""
    return flight_sample(spark, root, SPOT_CHECK_RATE)


def normalize_columns(spark: SparkSession, root: str) -> DataFrame:
    """Lower-cased keys of flight JSON documents, the later of colliding keys winning."""
    return conform.normalize_document_keys(read_table(use_utc(spark), root, "flight_json"))


def conform_flights(spark: SparkSession, root: str) -> DataFrame:
    """Whether each flight JSON document fits the flight schema, and why not."""
    docs = read_table(use_utc(spark), root, "flight_json")
    return conform.flag_validity(conform.conform_documents(docs), "doc_id")


def flight_json_scan(spark: SparkSession, root: str) -> DataFrame:
    """Typed flights of the valid flight JSON documents."""
    return typed_documents(read_table(use_utc(spark), root, "flight_json"))


def flight_json_load(spark: SparkSession, root: str) -> DataFrame:
    """Valid flight JSON documents, time-corrected like the flights table."""
    docs = read_table(use_utc(spark), root, "flight_json")
    good, _ = fc.load_flight_documents(docs, _lookups(spark, root))
    return good


def flight_json_load_rejects(spark: SparkSession, root: str) -> DataFrame:
    """The flight JSON documents left out of the load, with the reason."""
    docs = read_table(use_utc(spark), root, "flight_json")
    _, bad = fc.load_flight_documents(docs, _lookups(spark, root))
    return bad


def flight_json_reject_reasons(spark: SparkSession, root: str) -> DataFrame:
    """How many flight JSON documents the load leaves out for each reason."""
    reason = F.substring_index("reason", ":", 1).alias("reason")
    return flight_json_load_rejects(spark, root).groupBy(reason).agg(F.count("*").alias("documents"))


def flight_airport_join(spark: SparkSession, root: str) -> DataFrame:
    """Scanned flights whose airports are both known, with both zones."""
    lookups = _lookups(spark, root)
    joined = attach_airports(scan_flights(_flights(spark, root)), lookups.airports, "inner")
    return joined.select(*RAW_FLIGHT_FIELDS, "origin_timezone", "dest_timezone")


def unknown_airport_flights(spark: SparkSession, root: str) -> DataFrame:
    """Scanned flights with an unknown airport, and which end is unknown."""
    lookups = _lookups(spark, root)
    joined = attach_airports(scan_flights(_flights(spark, root)), lookups.airports, "left")
    return joined.filter(~F.col("origin_known") | ~F.col("dest_known")).select(
        *RAW_FLIGHT_FIELDS, missing_end(F.col("origin_known"), F.col("dest_known")).alias("missing_end")
    )


def tz_correct_flights(spark: SparkSession, root: str) -> DataFrame:
    """Every valid flight with known airports and zones, on the UTC timeline."""
    return fc.tz_correct_flights(_flights(spark, root), _lookups(spark, root))


def flight_reject_report(spark: SparkSession, root: str) -> DataFrame:
    """Every flights row the correction leaves out, raw, with the reason."""
    return fc.flight_rejects(_flights(spark, root), _lookups(spark, root))


def _origin_triples(spark: SparkSession, root: str, lookups: fc.Lookups) -> DataFrame:
    """Distinct (date, scheduled departure clock, origin zone) of known origins."""
    flights = scan_flights(_flights(spark, root))
    joined = flights.join(
        lookups.airports.select(F.col("airport_seq_id").alias("origin_airport_seq_id"), "timezone"),
        "origin_airport_seq_id",
    )
    triples = joined.select("fl_date", F.col("crs_dep_time").alias("clock"), "timezone").distinct()
    return with_standard_offset(triples, lookups.calendar, "timezone", "fl_date", "std_offset").filter(
        F.col("timezone").isNull() | F.col("std_offset").isNotNull()
    )


def local_to_utc_times(spark: SparkSession, root: str) -> DataFrame:
    """UTC instants of scheduled departures at the zone's standard offset."""
    triples = _origin_triples(spark, root, _lookups(spark, root))
    utc = local_to_utc(F.col("fl_date"), F.col("clock"), F.col("std_offset"))
    return triples.select(
        "fl_date", "clock", "timezone", utc.alias("utc_time"),
        F.when(utc.isNotNull(), F.col("std_offset")).otherwise(F.lit(0.0)).alias("offset"),
    )


def civil_clock_utc(spark: SparkSession, root: str) -> DataFrame:
    """True UTC instants of scheduled departures, daylight saving included."""
    triples = _origin_triples(spark, root, _lookups(spark, root))
    zone = F.when(F.col("std_offset").isNotNull(), F.col("timezone"))
    utc = civil_local_to_utc(F.col("fl_date"), F.col("clock"), zone)
    wall = local_wall_time(F.col("fl_date"), F.col("clock"))
    return triples.select(
        "fl_date", "clock", "timezone", utc.alias("utc_time"),
        F.when(utc.isNotNull(), seconds_between(wall, utc)).otherwise(F.lit(0.0)).alias("offset"),
    )


def standard_utc_offset(spark: SparkSession, root: str) -> DataFrame:
    """The standard offset of each zone on each flight date it is used."""
    lookups = _lookups(spark, root)
    flights = scan_flights(_flights(spark, root))
    ids = flights.select("fl_date", F.col("origin_airport_seq_id").alias("airport_seq_id")).unionByName(
        flights.select("fl_date", F.col("dest_airport_seq_id").alias("airport_seq_id"))
    )
    pairs = ids.join(lookups.airports, "airport_seq_id").select("timezone", "fl_date").filter(
        F.col("timezone").isNotNull()
    ).distinct()
    return with_standard_offset(pairs, lookups.calendar, "timezone", "fl_date", "std_offset").filter(
        F.col("std_offset").isNotNull()
    )


def overnight_rollover(spark: SparkSession, root: str) -> DataFrame:
    """Distinct (time, departure) pairs before rollover and the repaired time."""
    times = fc.times_before_rollover(_flights(spark, root), _lookups(spark, root))
    later = F.explode(F.array("wheels_off", "crs_arr_time", "arr_time", "wheels_on"))
    pairs = times.select(later.alias("t"), F.col("dep_time").alias("dep")).distinct()
    return pairs.select("t", "dep", roll_past(F.col("t"), F.col("dep")).alias("rolled"))


def valid_hhmm_clocks(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct clock text of the flights table and whether it is usable."""
    flights = scan_flights(_flights(spark, root))
    clocks = flights.select(F.explode(F.array(*[F.col(c) for c in CLOCKS])).alias("clock")).distinct()
    return clocks.select("clock", valid_hhmm(F.col("clock")).alias("valid"))


# ---------------------------------------------------------------------------
# Events of corrected flights


def _corrected(spark: SparkSession, root: str) -> DataFrame:
    return fc.tz_correct_flights(_flights(spark, root), _lookups(spark, root))


def flight_events(spark: SparkSession, root: str) -> DataFrame:
    """Departed, arrived and wheelsoff events of every corrected flight."""
    return events.flight_events(_corrected(spark, root))


def _payload(spark: SparkSession, root: str, kind: str) -> DataFrame:
    stored = events.stored_payload(events.flight_events(_corrected(spark, root)))
    return stored.filter(F.col("event_type") == kind)


def departed_payload(spark: SparkSession, root: str) -> DataFrame:
    """Departed events with only the fields known at departure."""
    return _payload(spark, root, "departed")


def wheelsoff_payload(spark: SparkSession, root: str) -> DataFrame:
    """Wheelsoff events with only the fields known at take-off."""
    return _payload(spark, root, "wheelsoff")


def arrived_payload(spark: SparkSession, root: str) -> DataFrame:
    """Arrived events with all flight fields."""
    return _payload(spark, root, "arrived")


def event_json_encode(spark: SparkSession, root: str) -> DataFrame:
    """Each event's JSON data: its type's fields, type and time."""
    ev = events.flight_events(_corrected(spark, root))
    return ev.select("event_type", "event_time", events.event_json(F.col("event_type")).alias("event_data"))


def stored_flight_events(spark: SparkSession, root: str) -> DataFrame:
    """The rows the event table holds for this run's flights."""
    return events.stored_events(_corrected(spark, root))


def stored_events_near(spark: SparkSession, root: str, start: str = DEFAULT_RANGE[0],
                       end: str = DEFAULT_RANGE[1]) -> DataFrame:
    """Stored events of the flights whose dates can reach ``[start, end)``.

    The date filter reaches the flights scan; the events themselves are
    filtered by the extract.
    """
    first, last = events.flight_date_window(start, end)
    flights = scan_flights(_flights(spark, root)).filter(F.col("fl_date").between(first, last))
    return events.stored_events(fc.tz_correct_flights(flights, _lookups(spark, root)))


def event_range_extract(spark: SparkSession, root: str, start: str = DEFAULT_RANGE[0],
                        end: str = DEFAULT_RANGE[1]) -> DataFrame:
    """Feed messages of events in ``[start, end)`` of flights neither cancelled nor diverted."""
    return events.range_extract(stored_events_near(spark, root, start, end), start, end)


def events_in_time_order(spark: SparkSession, root: str) -> DataFrame:
    """The extract numbered in ascending event time."""
    return events.number_in_time_order(event_range_extract(spark, root))


def airport_daily_delays(spark: SparkSession, root: str) -> DataFrame:
    """Departures and arrivals per airport and UTC day, with mean delays."""
    return daily_delays(_corrected(spark, root))


def airport_delay_report_job(spark: SparkSession, root: str) -> DataFrame:
    """Per-airport delay statistics over sliding windows from the flights table."""
    return airport_delay_report(stored_flight_events(spark, root))


def airport_delay_top_k(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` airports with the highest mean departure delay of each UTC day."""
    return most_delayed_airports(_corrected(spark, root), k)


def flight_time_audit(spark: SparkSession, root: str) -> DataFrame:
    """Corrected flights whose times contradict their reported delays and taxi times."""
    return time_contradictions(_corrected(spark, root))


def flight_delay_outlook(spark: SparkSession, root: str) -> DataFrame:
    """How late flights ran at both airports in the hour before each departure."""
    return delay_outlook(_corrected(spark, root))


# ---------------------------------------------------------------------------
# Feed messages


def event_json_decode(spark: SparkSession, root: str) -> DataFrame:
    """Typed events of every distinct message whose body is a JSON object."""
    msgs = feeds.one_per_message(_feed(spark, root))
    return feeds.decode_messages(msgs, keep=["message_id"])


def feed_decode_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Subscribed messages whose body is not a JSON object."""
    msgs = feeds.one_per_message(feeds.subscribed(_feed(spark, root)))
    return feeds.undecodable(msgs).select("message_id", "topic", "publish_ts", "body")


def event_airport_key(spark: SparkSession, root: str) -> DataFrame:
    """The airport each decodable message counts at."""
    msgs = feeds.one_per_message(_feed(spark, root))
    decoded = feeds.decode_messages(msgs, keep=["message_id"])
    return decoded.select(
        "message_id", "event_type",
        feeds.event_airport(F.col("event_type"), F.col("origin"), F.col("dest")).alias("airport"),
    )


def event_time_format(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct event-time attribute in its three text forms."""
    attrs = _feed(spark, root).select(F.col("event_ts").alias("attr")).distinct()
    return time_texts(attrs)


def valid_datetime_texts(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct time text in decodable bodies and whether it is valid."""
    msgs = _feed(spark, root)
    parsed = feeds.parse_body(F.col("body"))
    good = msgs.select(parsed.alias("p"), "body").filter(feeds.body_is_object(F.col("p"), F.col("body")))
    fields = CLOCKS + ["event_time"]
    texts = good.select(F.explode(F.array(*[F.col("p")[f] for f in fields])).alias("text"))
    texts = texts.filter(F.col("text").isNotNull()).distinct()
    return texts.select("text", valid_datetime(F.col("text")).alias("valid"))


def stream_event_time(spark: SparkSession, root: str) -> DataFrame:
    """The event time each decodable subscribed message is windowed by."""
    return decoded_feed_events(_feed(spark, root)).select("message_id", "event_ts")


def event_stream_source(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct subscribed message: its body and event-time instant."""
    msgs = feeds.one_per_message(feeds.subscribed(_feed(spark, root)))
    return feeds.with_event_time(msgs).select("message_id", "topic", F.col("body").alias("value"), "event_ts")


def event_stream_union(spark: SparkSession, root: str) -> DataFrame:
    """The departed and arrived feeds, each with its event time, merged."""
    source = event_stream_source(spark, root)
    departed = source.filter(F.col("topic") == "departed")
    arrived = source.filter(F.col("topic") == "arrived")
    return departed.unionByName(arrived).select("message_id", "topic", "event_ts")


def stream_sliding_window(spark: SparkSession, root: str) -> DataFrame:
    """Each decodable subscribed message in every window containing its event time."""
    ev = decoded_feed_events(_feed(spark, root)).select("message_id", "event_ts")
    return sliding_windows(ev, "event_ts").select(
        "message_id", F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end")
    )


def _stats(spark: SparkSession, root: str, with_window: bool) -> DataFrame:
    return delay_stats(decoded_feed_events(_feed(spark, root)), "event_ts", with_window=with_window)


def airport_delay_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per airport and sliding window: delays, event count and event-time span."""
    return _stats(spark, root, with_window=False)


def airport_delay_windows(spark: SparkSession, root: str) -> DataFrame:
    """The per-airport delay statistics with their window bounds."""
    return _stats(spark, root, with_window=True)


def avg_arrival_delay(spark: SparkSession, root: str) -> DataFrame:
    """Mean arrival delay of arrivals per window and airport."""
    return _stats(spark, root, True).select("window_start", "airport", "avg_arr_delay")


def avg_departure_delay(spark: SparkSession, root: str) -> DataFrame:
    """Mean departure delay of departures per window and airport."""
    return _stats(spark, root, True).select("window_start", "airport", "avg_dep_delay")


def airport_event_count(spark: SparkSession, root: str) -> DataFrame:
    """Number of events of either type per window and airport."""
    return _stats(spark, root, True).select("window_start", "airport", "num_flights")


def airport_event_span(spark: SparkSession, root: str) -> DataFrame:
    """Earliest and latest body event time per window and airport."""
    return _stats(spark, root, True).select("window_start", "airport", "start_time", "end_time")


def flight_day_repair(spark: SparkSession, root: str) -> DataFrame:
    """Corrected flights with every time on the day that fits the reported delays."""
    return repair_days(_corrected(spark, root)).select(*FLIGHT_FIELDS, "moved")


def aircraft_turnarounds(spark: SparkSession, root: str) -> DataFrame:
    """Where and how late the aircraft of each flight last landed."""
    legs = repair_days(fc.tracked_flights(_flights(spark, root), _lookups(spark, root)))
    legs = legs.filter(flown(legs) & (F.col("dep_time") < F.col("arr_time")) & F.col("tail_num").isNotNull())
    return previous_landings(materialize(legs.select(
        "tail_num", "fl_date", "unique_carrier", "origin", "dest", "dep_time", "dep_delay", "arr_time", "arr_delay",
    ))).drop("arr_time", "arr_delay")


def missed_connections(spark: SparkSession, root: str) -> DataFrame:
    """Planned and missed connections per airport and day."""
    flights = repair_days(_corrected(spark, root))
    timed = flights.filter(flown(flights)).select("origin", "dest", "crs_dep_time", "dep_time", "crs_arr_time", "arr_time")
    return connection_counts(materialize(timed.dropna(subset=["crs_dep_time", "dep_time", "crs_arr_time", "arr_time"])))
