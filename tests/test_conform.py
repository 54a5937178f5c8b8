import pytest
import json

from pyspark.sql import functions as F

from flightspark.functions.documents import is_json_object
from flightspark.operators.conform import conform_documents, normalize_document_keys, normalized_entries

import brute

# Made-up flight documents for the tests.
BASE = {"fl_date": "2015-05-08", "unique_carrier": "QX", "origin_airport_seq_id": 1319901, "origin": "PED",
        "dest_airport_seq_id": 1541102, "dest": "IYB", "crs_dep_time": "2025", "dep_time": "2015",
        "dep_delay": -10.0, "taxi_out": 26, "wheels_off": "2041", "wheels_on": "2143", "taxi_in": 18,
        "crs_arr_time": "2143", "arr_time": "2201", "arr_delay": 18, "cancelled": False, "diverted": False,
        "distance": 778.0}


def doc(**changes):
    d = dict(BASE)
    for k, v in changes.items():
        if v is ...:
            d.pop(k)
        else:
            d[k] = v
    return json.dumps(d)


CASES = [
    (1, doc(), True),
    (2, doc(origin=None), False),
    (3, doc(dep_delay=5.5), False),
    (4, doc(dep_delay="5.00"), True),
    (5, doc(dep_time=None), True),
    (6, doc(dep_time=...), True),
    (7, doc(crs_dep_time=1200), False),
    (8, doc(cancelled="TRUE"), True),
    (9, doc(cancelled=1), True),
    (10, doc(cancelled=2), False),
    (11, doc(fl_date="2015-02-30"), False),
    (12, doc(distance="12.5"), True),
    (13, doc(distance="far"), False),
    (14, doc()[:-5], False),
    (15, "[1, 2]", False),
    (16, doc(wheels_on=...), True),
    (17, '{"FL_DATE": "2015-05-08", "Unique_Carrier": "QX", "origin_airport_seq_id": 1, "ORIGIN": "A",'
         ' "dest_airport_seq_id": 2, "dest": "B", "crs_dep_time": "1000", "crs_arr_time": "1100",'
         ' "cancelled": false, "diverted": false, "origin": null}', False),
    (18, '{"fl_date": "2015-05-08", "unique_carrier": "QX", "origin_airport_seq_id": 1, "origin": null,'
         ' "dest_airport_seq_id": 2, "dest": "B", "crs_dep_time": "1000", "crs_arr_time": "1100",'
         ' "cancelled": false, "diverted": false, "ORIGIN": "A", "tail_num": "N1", "remarks": "x"}', True),
]


def test_conform_cases(spark):
    docs = spark.createDataFrame([(i, d) for i, d, _ in CASES], "doc_id long, doc string")
    got = {r.doc_id: r for r in conform_documents(docs).collect()}
    for i, d, ok in CASES:
        assert (got[i].reason is None) is ok, (i, got[i].reason)
        assert (brute.conform_doc(d) is None) is ok, i
    assert got[4].dep_delay == 5 and got[5].dep_time == "" and got[6].dep_time == ""
    assert got[8].cancelled is True and got[9].cancelled is True and got[12].distance == 12.5
    assert got[18].origin == "A" and got[16].wheels_on is None


def test_last_colliding_key_wins(spark):
    docs = spark.createDataFrame([(1, '{"a": 1, "A": 2, "b": 3, "a": {"x": null}}'), (2, "{}"), (3, "no")],
                                 "doc_id long, doc string")
    rows = normalize_document_keys(docs).collect()
    assert {(r.doc_id, r.key): json.loads(r.value) for r in rows} == {(1, "a"): {"x": None}, (1, "b"): 3}
    keys = [[e.key for e in (r.e or [])] for r in docs.select(normalized_entries(F.col("doc")).alias("e")).collect()]
    assert keys == [["a", "b"], [], []]


def test_conform_matches_brute_force(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/flight_json.parquet")
    got = {r.doc_id: r.reason is None for r in conform_documents(docs).collect()}
    expected = {r.doc_id: brute.conform_doc(r.doc) is None for r in docs.collect()}
    assert got == expected
    assert 0 < sum(got.values()) < len(got)


@pytest.mark.parametrize("text, want", [
    ('{"a": 1}', True), ('\t{"a": 1}\n', True), ("{'a': 1}", False), ('{"a": 1} {"a": 2}', False),
    ('{"a": 1} x}', False), ('[{"a": 1}]', False), ('{"a": ', False), ("", False), (None, False), ('{"a": 1}, {"b": 2}', False),
])
def test_one_json_object(spark, text, want):
    row = spark.createDataFrame([(text,)], "doc string").select(is_json_object(F.col("doc")).alias("ok")).first()
    assert row.ok is want
