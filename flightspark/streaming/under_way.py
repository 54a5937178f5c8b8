"""The live board of flights that have departed but not arrived.

The departed and arrived feeds are one stream.  A flight's departure and arrival
share 14 fields, and flights are followed together that are planned to leave the
same airport in the same hour, so the work per key is shared by many flights.  A
key's state holds the departures that wait for their arrival.  The arrival takes
them off the board and leaves only a mark, by which a departure delivered later,
or again, is recognised.

The board is kept as a table of changes, to which each micro-batch adds one
load: flights that came on, flights that left and the latest event time.  A
flight whose two messages come in the same micro-batch causes no change.

State of long streams is best kept outside the JVM's heap: set
``spark.sql.streaming.stateStore.providerClass`` to Spark's RocksDB provider.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from flightspark.operators import feeds
from flightspark.schemas import ARRIVED, DEPARTED, DEPARTED_FIELDS
from flightspark.session import use_utc
from flightspark.sinks.tables import replace_load, require_table
from flightspark.streaming.loads import setting, start_loads
from flightspark.streaming.monitor import Feeds, merged_feeds

SHOWN = "fl_date date, unique_carrier string, origin string, dest string, dep_time timestamp, dep_delay bigint, crs_arr_time timestamp"
# Columns of the table of changes, before its partition column ``load_id``.
CHANGES = f"message_id bigint, {SHOWN}, left_board boolean, latest timestamp"
_TIMES = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}


def _follow_flights(key: tuple, batches: Iterable[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """The changes among the flights of a key: ``change`` is 1 when one comes on the board, -1 when it leaves, else 0."""
    landed, flights, messages = state.get if state.exists else ([], [], [])
    landed, waiting, arrived, departed, latest = set(landed), dict(zip(messages, flights)), set(), {}, 0
    for batch in batches:
        latest = max(latest, int(batch["at"].max()))
        arrived.update(batch["flight"][batch["arrived"]])
        left = batch[~batch["arrived"]]
        departed |= dict(zip(left["message_id"].tolist(), zip(left["flight"], left["shown"])))
    changes = [(message, "", -1) for message, flight in waiting.items() if flight in arrived]
    landed |= arrived
    new = {message: found for message, found in departed.items() if found[0] not in landed and message not in waiting}
    changes += [(message, shown, 1) for message, (_, shown) in new.items()]
    waiting = {message: flight for message, flight in waiting.items() if flight not in arrived}
    waiting |= {message: flight for message, (flight, _) in new.items()}
    state.update((sorted(landed), list(waiting.values()), list(waiting)))
    yield pd.DataFrame([*changes, (0, "", 0)], columns=["message_id", "flight", "change"]).assign(latest=latest)


def start_board(spark: SparkSession, feed_paths: Feeds, changes_table: str, checkpoint: str,
                max_files_per_trigger: int | None = None, available_now: bool = True,
                state_partitions: int | None = None) -> StreamingQuery:
    """Start the stream that keeps the board's table of changes.

    ``feed_paths`` maps event types to feeds as for the delay monitor.  The table
    must exist with the columns ``CHANGES`` and the partition column ``load_id``.
    A message delivered again changes nothing, however late.  Bodies that are no
    JSON objects are left out.
    """
    require_table(use_utc(spark), changes_table)
    paths = {topic: feed for topic, feed in feed_paths.items() if topic in (DEPARTED, ARRIVED)}
    events = feeds.decode_messages(feeds.with_event_time(merged_feeds(spark, paths, max_files_per_trigger)), body="value",
                                   keep=["message_id", "topic", "event_ts"])
    shown = [column.split()[0] for column in SHOWN.split(", ")]
    keyed = events.select(
        "origin", F.floor(F.unix_seconds("crs_dep_time") / 3600).alias("hour"), "message_id",
        F.left(F.sha2(F.to_json(F.struct(*DEPARTED_FIELDS), _TIMES), 256), F.lit(32)).alias("flight"),
        (F.col("topic") == ARRIVED).alias("arrived"), F.to_json(F.struct(*shown), _TIMES).alias("shown"),
        F.coalesce(F.unix_micros("event_ts"), F.lit(0)).alias("at"))
    followed = keyed.groupBy("origin", "hour").applyInPandasWithState(
        _follow_flights, "message_id bigint, flight string, change int, latest bigint",
        "landed array<string>, flights array<string>, messages array<bigint>", "append", GroupStateTimeout.NoTimeout)

    def write(batch: DataFrame, load: str) -> None:
        # Held for the two uses below: a stateful result must not be computed twice.
        batch = batch.persist()
        changes = batch.filter("change != 0").select(
            "message_id", F.from_json("flight", SHOWN, _TIMES).alias("flight"), (F.col("change") < 0).alias("left_board"))
        changes = changes.select("message_id", "flight.*", "left_board")
        latest = batch.agg(F.timestamp_micros(F.nullif(F.max("latest"), F.lit(0))).alias("latest"))
        replace_load(changes.unionByName(latest, allowMissingColumns=True), changes_table, load)
        batch.unpersist()

    with setting(spark, "spark.sql.shuffle.partitions", state_partitions):
        return start_loads(followed, write, checkpoint, f"board_{changes_table}", available_now)


def flights_under_way(changes: DataFrame) -> DataFrame:
    """The board: one row per departure whose arrival has not been delivered.

    ``overdue`` tells whether the scheduled arrival lies before the latest event
    time of either feed; it is NULL without a scheduled arrival.
    """
    gone = changes.filter("left_board").select("message_id")
    latest = changes.agg(F.max("latest").alias("now"))
    board = changes.filter("NOT left_board").join(gone, "message_id", "left_anti").crossJoin(F.broadcast(latest))
    shown = [column.split()[0] for column in SHOWN.split(", ")]
    return board.select("message_id", *shown, (F.col("crs_arr_time") < F.col("now")).alias("overdue"))
