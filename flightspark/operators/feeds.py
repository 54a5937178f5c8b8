"""Feed messages: event-time attributes, body decoding and airport keys.

A feed message has a bus ``message_id``, the ``publish_ts`` at which the bus
received it, an ``event_ts`` attribute (RFC 3339 text) and a JSON body.
Event time always comes from the attribute, never from the body.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flightspark.functions.documents import is_json_object
from flightspark.functions.clocks import parse_plain_time
from flightspark.schemas import DEPARTED, EVENT_SCHEMA, TIME_FIELDS

SUBSCRIBED = [DEPARTED, "arrived"]
_CORRUPT = "_corrupt_record"

# Bodies are read field by field as text, so that a value of an unexpected
# type makes only that field NULL instead of marking the body malformed.
_BODY_SCHEMA = T.StructType(
    [T.StructField(f.name, T.StringType()) for f in EVENT_SCHEMA.fields]
    + [T.StructField(_CORRUPT, T.StringType())]
)


def rfc3339_instant(text: Column) -> Column:
    """The instant of RFC 3339 text such as ``2015-05-01T10:00:00+00:00``.

    The offset is applied; fractional seconds and ``Z`` are accepted.
    """
    return F.coalesce(
        F.try_to_timestamp(text, F.lit("yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX")),
        F.try_to_timestamp(text, F.lit("yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]")),
    )


def with_event_time(messages: DataFrame, attr: str = "event_ts") -> DataFrame:
    """Replace the event-time attribute text by its instant."""
    return messages.withColumn(attr, rfc3339_instant(F.col(attr)))


def parse_body(body: Column) -> Column:
    """The body as a struct of text fields plus the malformed-record column."""
    return F.from_json(body, _BODY_SCHEMA, {"columnNameOfCorruptRecord": _CORRUPT, "mode": "PERMISSIVE"})


def body_is_object(parsed: Column, body: Column) -> Column:
    """True when the body parsed as one JSON object."""
    return parsed.isNotNull() & parsed[_CORRUPT].isNull() & is_json_object(body)


def _typed(parsed: Column, field: T.StructField) -> Column:
    text = parsed[field.name]
    if field.name in TIME_FIELDS or field.name == "event_time":
        return parse_plain_time(text)
    if isinstance(field.dataType, T.DateType):
        return F.try_to_date(text, "yyyy-M-d")
    if isinstance(field.dataType, T.LongType):
        num = text.try_cast("decimal(38,18)")
        return F.when(num == F.floor(num), num.try_cast("long"))
    if isinstance(field.dataType, T.DoubleType):
        return text.try_cast("double")
    if isinstance(field.dataType, T.BooleanType):
        return F.lower(text).try_cast("boolean")
    return text


def decode_messages(messages: DataFrame, body: str = "body", keep: list[str] | None = None,
                    time_col: str | None = None) -> DataFrame:
    """Typed stream events of the messages whose body is a JSON object.

    Each of the 21 flight fields, ``event_type`` and ``event_time`` takes the
    body's value under that lower-case key (keys are case-sensitive), NULL
    when absent or null.  ``keep`` names message columns carried along.

    With ``time_col`` (a watermarked event-time column in ``keep``), the test
    of the body is tied to that column, so the optimizer keeps it above the
    watermark and undecodable messages still move the watermark.
    """
    parsed = parse_body(F.col(body))
    staged = messages.select(*(keep or []), F.col(body).alias("_body"), parsed.alias("_p"))
    ok = body_is_object(F.col("_p"), F.col("_body"))
    if time_col:
        ok = F.when(F.col(time_col).isNotNull(), ok).otherwise(F.lit(False))
    good = staged.filter(ok)
    return good.select(
        *(keep or []),
        *[_typed(F.col("_p"), f).alias(f.name) for f in EVENT_SCHEMA.fields],
    )


def read_bodies(messages: DataFrame, body: str, keep: list[str]) -> DataFrame:
    """All messages with their typed event fields, each body parsed once.

    ``decoded`` tells whether the body is a JSON object; only other bodies are kept, as ``body``.
    """
    staged = messages.select(*keep, F.col(body).alias("_body"), parse_body(F.col(body)).alias("_p"))
    staged = staged.withColumn("decoded", F.coalesce(body_is_object(F.col("_p"), F.col("_body")), F.lit(False)))
    fields = [F.when(F.col("decoded"), _typed(F.col("_p"), f)).alias(f.name) for f in EVENT_SCHEMA.fields]
    return staged.select(*keep, "decoded", F.when(~F.col("decoded"), F.col("_body")).alias("body"), *fields)


def undecodable(messages: DataFrame, body: str = "body") -> DataFrame:
    """The messages whose body is not a JSON object (cut short, empty, other text)."""
    parsed = parse_body(F.col(body))
    return messages.filter(~body_is_object(parsed, F.col(body)))


def one_per_message(messages: DataFrame) -> DataFrame:
    """One row per ``message_id``: repeated deliveries are copies of one message.

    A hash shuffle on the id; ids are spread evenly, so no task gets a hot key.
    """
    return messages.dropDuplicates(["message_id"])


def subscribed(messages: DataFrame, topic: str = "topic", topics: list[str] | None = None) -> DataFrame:
    """Messages of the subscribed feeds (departed and arrived by default)."""
    return messages.filter(F.col(topic).isin(*(topics or SUBSCRIBED)))


def event_airport(event_type: Column, origin: Column, dest: Column) -> Column:
    """The origin for departures, the destination for every other type."""
    return F.when(event_type == DEPARTED, origin).otherwise(dest)


# Reference SQL (DuckDB) over the raw table ``feed_messages``.  ``feed_events``
# keeps one row per subscribed message whose body is a JSON object, with the
# event-time attribute as a UTC timestamp; the statements below build on it.
_FEED_EVENTS_SQL = """
WITH feed_events AS (
  SELECT message_id, topic, publish_ts, body,
         CAST(CAST(event_ts AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS TIMESTAMP) AS event_ts,
         body->>'$.event_type' AS event_type,
         body->>'$.origin' AS origin,
         body->>'$.dest' AS dest,
         TRY_CAST(body->>'$.dep_delay' AS DOUBLE) AS dep_delay,
         TRY_CAST(body->>'$.arr_delay' AS DOUBLE) AS arr_delay,
         TRY_CAST(NULLIF(body->>'$.event_time', '') AS TIMESTAMP) AS event_time
  FROM (SELECT DISTINCT ON (message_id) * FROM feed_messages WHERE topic IN ('departed', 'arrived'))
  WHERE CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END
)
"""

EVENT_AIRPORT_SQL = """
WITH objects AS (
  SELECT DISTINCT ON (message_id) message_id, body FROM feed_messages
), valid AS (
  SELECT * FROM objects WHERE CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END
)
SELECT message_id, body->>'$.event_type' AS event_type,
       CASE WHEN body->>'$.event_type' = 'departed' THEN body->>'$.origin' ELSE body->>'$.dest' END AS airport
FROM valid
"""

STREAM_EVENT_TIME_SQL = _FEED_EVENTS_SQL + """
SELECT message_id, event_ts FROM feed_events
"""

SLIDING_WINDOW_MEMBERSHIP_SQL = _FEED_EVENTS_SQL + """
SELECT message_id,
       to_timestamp((epoch(event_ts)::BIGINT // 300 - i) * 300)::TIMESTAMP AS window_start,
       to_timestamp((epoch(event_ts)::BIGINT // 300 - i) * 300 + 3600)::TIMESTAMP AS window_end
FROM feed_events, range(12) AS t(i)
"""

UNDECODABLE_MESSAGES_SQL = """
SELECT message_id, topic, publish_ts, body
FROM (SELECT DISTINCT ON (message_id) * FROM feed_messages WHERE topic IN ('departed', 'arrived'))
WHERE NOT CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END
"""

SUBSCRIBED_MESSAGES_SQL = """
SELECT message_id, topic, body AS value,
       CAST(CAST(event_ts AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS TIMESTAMP) AS event_ts
FROM (SELECT DISTINCT ON (message_id) * FROM feed_messages WHERE topic IN ('departed', 'arrived'))
"""

MERGED_FEEDS_SQL = """
SELECT message_id, topic,
       CAST(CAST(event_ts AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS TIMESTAMP) AS event_ts
FROM (SELECT DISTINCT ON (message_id) * FROM feed_messages WHERE topic IN ('departed', 'arrived'))
"""

EVENT_TIME_TEXTS_SQL = """
SELECT attr, instant, strftime(instant, '%Y-%m-%d %H:%M:%S') AS plain,
       strftime(instant, '%Y-%m-%d %H:%M:%S') || ' UTC' AS with_utc,
       strftime(instant, '%Y-%m-%dT%H:%M:%S') || '+00:00' AS rfc3339
FROM (
  SELECT DISTINCT event_ts AS attr,
         CAST(CAST(event_ts AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS TIMESTAMP) AS instant
  FROM feed_messages
)
"""
