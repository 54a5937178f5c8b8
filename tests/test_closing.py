"""Windows that micro-batches close, on feed messages made up for the tests."""

import glob
import uuid

from flightspark.schemas import FEED_SCHEMA
from flightspark.streaming import closing
from flightspark.streaming.ledger import PUBLISHED_COLUMNS
from tests.test_streaming import msg


def test_messages_are_stored_once_and_windows_written_once(spark, scratch, monkeypatch):
    monkeypatch.setattr(closing, "MOST_FOLDERS", 1)
    table = f"windows_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE TABLE {table} ({PUBLISHED_COLUMNS}, load_id string) USING parquet PARTITIONED BY (load_id) LOCATION '{scratch}/t'")

    def deliver(number, *messages):
        batch = spark.createDataFrame([msg(n, "departed", "AAA", f"2015-05-01 {clock}:00") for n, clock in messages], FEED_SCHEMA)
        closing.add_closed_windows(batch, table, f"q-{number:09d}", f"{scratch}/open", "0 minutes", "1 hour", "5 minutes")

    deliver(0, (1, "10:00"), (2, "10:31"))
    stored = glob.glob(f"{scratch}/open/messages/q-000000000/*")
    assert spark.read.parquet(*stored).count() == 2
    # A copy, an earlier message and one that closes the first windows; then the same again, as after a failure.
    for _ in range(2):
        deliver(1, (2, "10:31"), (3, "09:58"), (4, "10:40"))
    deliver(2, (5, "09:59"), (6, "12:00"))
    deliver(3, (7, "11:59"), (8, "15:00"))
    rows = spark.table(table).collect()
    counts = {f"{r.window_end:%H:%M}": r.num_flights for r in rows}
    assert len(rows) == len(counts)
    # Message 3 misses the windows closed at 10:30, message 5 those closed at 10:40 and message 7 that of 12:00.
    wanted = {"10:05": 1, "10:30": 1, "10:35": 3, "10:40": 3, "10:45": 5, "11:00": 3, "11:35": 1, "12:00": None, "12:05": 2, "13:00": 1}
    assert {end: counts.get(end) for end in wanted} == wanted
