import datetime as dt
import uuid

from pyspark.sql import functions as F

from flightspark.plans import batch_etl
from flightspark.schemas import CORRECTED_FLIGHT_SCHEMA, RAW_FLIGHT_FIELDS, STORED_EVENT_SCHEMA


def test_raw_fields_are_kept_only_for_rows_left_out(spark, scratch, monkeypatch):
    names, kept = [], []
    for schema in (CORRECTED_FLIGHT_SCHEMA, STORED_EVENT_SCHEMA):
        columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schema.fields)
        names.append(f"batch_{uuid.uuid4().hex[:8]}")
        spark.sql(f"CREATE TABLE {names[-1]} ({columns}) USING parquet LOCATION '{scratch}/{names[-1]}'")
    at = dt.datetime(2015, 5, 1, 12)
    flight = (at.date(), "AA", 1, "ORD", -21600.0, 2, "DFW", -21600.0, at, at, 0, 5, at, at, 5, at, at, 0, False, False, 800.0)
    raw = F.struct(*[F.lit("as read").alias(name) for name in RAW_FLIGHT_FIELDS])
    good = spark.createDataFrame([flight] * 3, CORRECTED_FLIGHT_SCHEMA).select("*", F.lit(None).cast("string").alias("reason"), raw.alias("raw"))
    everything = good.union(good.limit(1).withColumn("reason", F.lit("invalid")))
    keep = batch_etl.materialize
    monkeypatch.setattr(batch_etl, "corrected_with_reasons", lambda flights, lookups: everything)
    monkeypatch.setattr(batch_etl, "materialize", lambda rows: kept.append(keep(rows)) or kept[-1])
    flights = spark.createDataFrame([], ", ".join(f"{name} string" for name in RAW_FLIGHT_FIELDS))
    batch_etl.run_batch_etl(flights, None, batch_etl.BatchTargets(f"{scratch}/json", *names, f"{scratch}/rejects"))
    assert [row.reason for row in kept[0].filter("raw IS NOT NULL").collect()] == ["invalid"]
    assert [tuple(row) for row in spark.read.parquet(f"{scratch}/rejects").collect()] == [("as read",) * len(RAW_FLIGHT_FIELDS) + ("invalid",)]
    assert spark.table(names[0]).count() == 3 and spark.table(names[1]).count() == 9
