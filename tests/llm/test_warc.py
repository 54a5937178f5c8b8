"""Web archives: round trips through small blocks, with payloads made up to look like records."""

import glob
import hashlib

import pytest

from flightspark.llm.warc import read_archives, write_archives

FAKE = "WARC/1.1\r\nWARC-Type: response\r\nContent-Length: {}\r\n\r\n"
LONG = "<p>The same page at several addresses.</p>" * 40
PAGES = [
    (1, "http://a.com/", LONG), (2, "http://b.com/", LONG), (9, "http://c.com/", LONG), (9, "http://c.com/", LONG),
    (3, None, None), (4, "http://a.com/x y\r\nWARC-Type: revisit", ""), (5, "", "short"), (6, "http://é.fr/", "short"),
    (7, "u" * 100_000, "é" * 100_000), (None, "http://n.com/", "no id"),
    # Text inside a payload that leads into later records, past the end, or nowhere.
    *[(100 + i, "http://trap.com/", "x" * i + FAKE.format(i * 37) + "WARC/1.0\r\n" + FAKE.format(10**17) + "\r\n\r\n" * i) for i in range(60)],
]


def expected(pages):
    kept = {}
    for page, _, html in pages:
        if len((html or "").encode()) >= 1000:
            kept[html] = max(kept.get(html, -1), page)
    for page, _, html in pages:
        data = (html or "").encode()
        other = kept.get(html, page)
        again = other != page
        yield (page and str(page), "revisit" if again else "response", str(other) if again else None, len(data),
               hashlib.sha1(data).hexdigest(), b"" if again else data)


@pytest.mark.parametrize("block_bytes", [4000, 1 << 25])
def test_round_trip(spark, scratch, block_bytes):
    rows = spark.createDataFrame([(*page, "x") for page in PAGES], "page_id long, url string, html string, payload string")
    write_archives(rows.repartition(3), f"{scratch}/archives")
    got = read_archives(spark, f"{scratch}/archives", block_bytes=block_bytes).collect()
    found = [(r.page_id, r.record_type, r.refers_to, r.payload_bytes, r.payload_digest, bytes(r.payload)) for r in got]
    assert sorted(found, key=str) == sorted(expected(PAGES), key=str)
    urls = {r.page_id: r.url for r in got}
    assert urls["3"] is None and urls["4"] == "http://a.com/x%20y%0D%0AWARC-Type:%20revisit" and urls["6"] == "http://é.fr/"


def test_cut_off_archive_keeps_its_whole_records(spark, scratch):
    rows = spark.createDataFrame([(i, "u", "text " * i) for i in range(50)], "page_id long, url string, html string")
    write_archives(rows.coalesce(1), f"{scratch}/whole")
    path, = glob.glob(f"{scratch}/whole/*.warc")
    with open(path, "rb") as source, open(f"{scratch}/cut.warc", "wb") as out:
        out.write(source.read()[:-10])
    with open(f"{scratch}/empty.warc", "wb"):
        pass
    for block_bytes in (2000, 1 << 25):
        found = {int(r.page_id) for r in read_archives(spark, f"{scratch}/*.warc", block_bytes=block_bytes).collect()}
        assert found == set(range(49))


def test_no_pages(spark, scratch):
    write_archives(spark.createDataFrame([], "page_id long, url string, html string"), f"{scratch}/none")
    assert read_archives(spark, f"{scratch}/none").count() == 0
