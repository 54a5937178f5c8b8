"""Published and restated delay statistics, on messages made up for the tests."""

import datetime as dt
import random
import uuid

import pytest

from flightspark.sinks.tables import MissingTableError
from flightspark.streaming import ledger
from tests.test_streaming import msg

SCHEMA = "message_id long, topic string, publish_ts timestamp, event_ts string, value string"
MINUTE = dt.timedelta(minutes=1)


def make_tables(spark, base):
    names = []
    for label, columns, by in (("messages", ledger.MESSAGE_COLUMNS, "happened string, "), ("late", ledger.LATE_COLUMNS, ""),
                               ("published", ledger.PUBLISHED_COLUMNS, ""), ("progress", ledger.PROGRESS_COLUMNS, "")):
        names.append(f"{label}_{uuid.uuid4().hex[:8]}")
        parts = "happened, load_id" if by else "load_id"
        spark.sql(f"CREATE TABLE {names[-1]} ({columns}, {by}load_id string) USING parquet PARTITIONED BY ({parts}) "
                  f"LOCATION '{base}/{names[-1]}'")
    return ledger.LedgerTables(*names)


def made_up_messages(count=160):
    """Departures in the order of publishing; some come hours late, some twice, some cut short, some at the same moment."""
    draw, rows = random.Random(7), []
    for i in range(count):
        publish = dt.datetime(2015, 5, 1, 6) + (i // 2) * 5 * MINUTE
        when = publish - draw.choice([0, 1, 7, 20, 90, 200]) * MINUTE
        text = '{"cut' if i % 11 == 0 else None
        mid, publish, attr, value = msg(i, "departed", "AB"[i % 2], str(when), delay=i % 9, publish=publish, text=text)
        rows += [(mid, "departed", publish, "no time" if i == 17 else attr, value)] * (2 if i % 13 == 0 else 1)
    return rows


def expected(rows, delay=10 * MINUTE):
    """``{(window start, airport): (late, all)}`` of closed windows by their definition."""
    once = {r[0]: r for r in rows}.values()
    timed = [(r[2], dt.datetime.fromisoformat(r[3][:19]), r) for r in once if r[3] != "no time"]
    found = {}
    for publish, when, row in timed:
        if row[4] == '{"cut':
            continue
        mark = max((w for p, w, _ in timed if p < publish), default=dt.datetime.min + delay) - delay
        start = when.replace(minute=when.minute // 5 * 5, second=0)
        for k in range(12):
            late, total = found.get((start - 5 * k * MINUTE, "AB"[row[0] % 2]), (0, 0))
            found[start - 5 * k * MINUTE, "AB"[row[0] % 2]] = (late + (start + (60 - 5 * k) * MINUTE <= mark), total + 1)
    return found


@pytest.mark.parametrize("cuts", [[160], [41, 90, 91]])
def test_corrections_do_not_depend_on_the_batches(spark, scratch, cuts):
    rows, tables = made_up_messages(), make_tables(spark, scratch)
    for load, (low, high) in enumerate(zip([0, *cuts], [*cuts, len(rows)])):
        batch = spark.createDataFrame(rows[low:high], SCHEMA)
        for _ in range(2 if load == 1 else 1):  # one load runs again, as after a failure
            ledger.add_messages(batch, tables, f"load-{load}")
    wanted = expected(rows)
    found = ledger.corrections(spark, tables).collect()
    assert {(r.window_start, r.airport): (r.late_flights, r.num_flights) for r in found} == {k: v for k, v in wanted.items() if v[0]}
    published = spark.table(tables.published).collect()
    counts = {(r.window_start, r.airport): r.num_flights for r in published}
    assert len(counts) == len(published)
    closed = max(r.window_end for r in published)
    assert counts == {k: total - late for k, (late, total) in wanted.items() if total > late and k[0] + 60 * MINUTE <= closed}
    kept = spark.table(tables.messages)
    assert kept.count() == 160 and kept.filter("NOT decoded").count() == sum(i % 11 == 0 for i in range(160))


def test_stream_and_missing_tables(spark, scratch):
    rows, tables = made_up_messages(40), make_tables(spark, scratch)
    for part in range(2):
        spark.createDataFrame(rows[part * 20:][:20 if part == 0 else None], SCHEMA).coalesce(1).write.parquet(f"{scratch}/feed/{part}")
    feed = spark.readStream.schema(SCHEMA).option("maxFilesPerTrigger", 1).parquet(f"{scratch}/feed/*")
    ledger.start_ledger(feed, tables, f"{scratch}/checkpoint").awaitTermination()
    assert spark.table(tables.messages).count() == 40
    found = {(r.window_start, r.airport): (r.late_flights, r.num_flights) for r in ledger.corrections(spark, tables).collect()}
    assert found == {k: v for k, v in expected(rows).items() if v[0]}
    with pytest.raises(MissingTableError):
        ledger.start_ledger(feed, ledger.LedgerTables("no_a", "no_b", "no_c", "no_d"), f"{scratch}/other")
