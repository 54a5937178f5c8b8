"""Web archives (WARC) of pages: writing them, and finding their records again from any block.

An archive is a chain of records, each telling by its length where the next one
starts.  To read one in parallel, tasks look for record headers in blocks of the
file.  A payload may hold text that looks like a header, so these are candidates
only: every candidate is followed to the first one outside its block, and
pointer jumping from the start of the file then tells which places between
blocks the chain really passes.  Reading starts from those places alone.

Payloads that several pages share are stored once; the other records refer to it.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import re
from collections.abc import Iterator

import pandas as pd
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightspark.llm.storage import shared_folder

BLOCK_BYTES = 32 << 20
# Shorter payloads are stored again each time.
SHARED_FROM = 1000
HEADER_BYTES = 1 << 16
MOST_TASKS = 50_000

_VERSION = b"WARC/1."
_RECORD = re.compile(rb"WARC/1\.[01]\r\n((?:[!-9;-~]+:[^\r\n]*\r\n)+)\r\n")
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _store(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path if re.match(r"[a-z0-9]+:", path) else f"file://{path}")


def _record(page: str | None, url: str | None, size: int, digest: str, refers_to: str | None, payload: bytes, date: str) -> bytes:
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    fields = {"WARC-Type": "response" if refers_to is None else "revisit", "WARC-Record-ID": f"<urn:page:{page or ''}>", "WARC-Date": date,
              "WARC-Payload-Digest": f"sha1:{digest}", "Content-Type": "application/http; msgtype=response",
              "Content-Length": len(http) + len(payload)}
    if url is not None:
        # Characters that would end or break the field are written as URIs write them.
        fields["WARC-Target-URI"] = re.sub(r"[\x00-\x20\x7f]", lambda c: f"%{ord(c[0]):02X}", url)
    if refers_to is not None:
        fields |= {"WARC-Refers-To": f"<urn:page:{refers_to}>", "WARC-Profile": _PROFILE}
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    return b"WARC/1.1\r\n" + head.encode("utf-8", "surrogatepass") + b"\r\n" + http + payload + b"\r\n\r\n"


def write_archives(pages: DataFrame, folder: str, shared_from: int = SHARED_FROM) -> None:
    """Write one record per page, one archive per partition of ``pages``.

    ``pages`` has ``page_id, url, html``; other columns are ignored.  The payload
    is the html in UTF-8, empty for null.  Of pages with equal payloads of at
    least ``shared_from`` bytes, the one with the largest id (all of its rows, if
    it is repeated) is stored as a response and the others as revisits of it.
    A repeated task writes its archive anew and replaces the earlier one.
    """
    spark = pages.sparkSession
    rows = pages.select("page_id", "url", F.coalesce("html", F.lit("")).cast("binary").alias("payload"))
    rows = rows.withColumn("size", F.octet_length("payload"))
    key = F.when(F.col("size") >= shared_from, F.sha2("payload", 256))
    # Only payloads that really occur again are looked up, so this table is mostly short; written
    # out, its size is known and Spark broadcasts it or shuffles by it accordingly.
    shared = rows.select("page_id", key.alias("key")).filter("key IS NOT NULL").groupBy("key").agg(
        F.max("page_id").alias("kept"), F.min("page_id").alias("other")).filter("kept != other").drop("other")
    copies = shared_folder(spark, "payloads")
    shared.write.parquet(copies)
    told = rows.withColumn("key", key).join(spark.read.parquet(copies), "key", "left").select(
        F.col("page_id").cast("string").alias("page"), "url", "size",
        F.when(F.col("kept") != F.col("page_id"), F.col("kept")).cast("string").alias("refers_to"), "payload")
    date = dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, path = _store(folder)
        store.create_dir(path)
        task = TaskContext.get()
        part = f"{path}/{task.partitionId():05d}-{task.taskAttemptId()}.tmp"
        with store.open_output_stream(part, buffer_size=1 << 20) as out:
            for batch in batches:
                for page, url, size, refers_to, payload in batch.itertuples(index=False):
                    digest = hashlib.sha1(payload).hexdigest()
                    out.write(_record(page, url, size, digest, refers_to, b"" if refers_to else payload, date))
        store.move(part, f"{path}/{task.partitionId():05d}.warc")
        yield pd.DataFrame({"written": [1]})

    told.mapInPandas(write, "written int").agg(F.count("*")).collect()


class _Block:
    """The records that start in one block of an archive."""

    def __init__(self, file: str, length: int, start: int, size: int) -> None:
        self.length, self.start, self.end = length, start, min(start + size, length)
        store, path = _store(file)
        self.source = store.open_input_file(path)
        self.data = self.source.read_at(min(self.end + HEADER_BYTES, length) - start, start)

    def read(self, at: int, size: int) -> bytes:
        inside = self.data[at - self.start:at - self.start + size]
        return inside if len(inside) == size else self.source.read_at(size, at)

    def header(self, at: int) -> tuple[dict[str, str], int, int] | None:
        """The fields of the record at a place, where its content starts and where the next record does."""
        place = at - self.start
        while (end := self.data.find(b"\r\n\r\n", place)) < 0 and self.start + len(self.data) < self.length:
            self.data += self.source.read_at(len(self.data), self.start + len(self.data))
        found = _RECORD.match(self.data, place, end + 4) if end >= 0 else None
        if not found:
            return None
        lines = found[1].decode("utf-8", "surrogatepass").split("\r\n")[:-1]
        fields = {name.lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}
        if not re.fullmatch("[0-9]{1,18}", fields.get("content-length", "")):
            return None
        content = self.start + end + 4
        after = content + int(fields["content-length"]) + 4
        return (fields, content, after) if after <= self.length else None

    def links(self) -> Iterator[tuple[int, int]]:
        """Each candidate of the block with the first place outside the block that it leads to."""
        places, at = [], self.data.find(_VERSION)
        while 0 <= at < self.end - self.start:
            places.append(at + self.start)
            at = self.data.find(_VERSION, at + 1)
        leads: dict[int, int] = {}
        for at in reversed(places):
            found = self.header(at)
            after = found[2] if found else None
            if after is not None and after < self.end:
                after = leads.get(after)
            if after is not None:
                leads[at] = after
        yield from leads.items()


def _reachable(links: DataFrame, start: DataFrame) -> DataFrame:
    """``file, at`` of the starts, and of the places between blocks that the chains from them pass.

    Every round doubles the distance that all pointers jump, so the rounds grow
    with the logarithm of the blocks of a file.
    """
    entries = links.select("file", F.col("after").alias("at")).distinct()
    jumps = links.join(entries.unionByName(start).distinct(), ["file", "at"], "left_semi").checkpoint()
    reached, known = start, 0
    while True:
        onward = reached.join(jumps, ["file", "at"]).select("file", F.col("after").alias("at"))
        reached = reached.unionByName(onward).distinct().checkpoint()
        before, known = known, reached.count()
        if known == before:
            return reached
        further = jumps.select("file", F.col("at").alias("first"), F.col("after").alias("at"))
        jumps = further.join(jumps, ["file", "at"]).select("file", F.col("first").alias("at"), "after").checkpoint()


def read_archives(spark: SparkSession, folder: str, payloads: bool = True, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """The records of all ``.warc`` files below ``folder``.

    ``page_id`` (text), ``url``, ``record_type``, ``refers_to``, ``payload_bytes``,
    ``payload_digest`` (bare hexadecimal SHA-1) and ``payload``; a revisit has no
    payload of its own, and its size and digest are those of the full one.
    Without ``payloads`` that column is null.  A file that is cut off yields its
    whole records; an empty one none.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.warc").load(folder).select(
        F.col("path").alias("file"), "length").filter("length > 0")
    blocks = files.select("file", "length", F.explode(F.sequence(F.lit(0), F.col("length") - 1, F.lit(block_bytes))).alias("start"))
    # A fixed number of tasks: rows that name blocks are so short that Spark would put them all into one.
    tasks = min(max(blocks.count(), 1), MOST_TASKS)

    def follow(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for file, length, start in batch.itertuples(index=False):
                found = pd.DataFrame(_Block(file, length, start, block_bytes).links(), columns=["at", "after"])
                yield found.assign(file=file)[["file", "at", "after"]]

    links = blocks.repartition(tasks, "file", "start").mapInPandas(follow, "file string, at long, after long").checkpoint()
    passed = _reachable(links, files.select("file", F.lit(0).cast("long").alias("at"))).join(files, "file").filter("at < length")

    def records(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for file, at, length in batch[["file", "at", "length"]].itertuples(index=False):
                block, found, held = _Block(file, length, at, block_bytes - at % block_bytes), [], 0
                while at < block.end and (header := block.header(at)):
                    fields, content, at = header
                    http, _, payload = block.read(content, at - 4 - content).partition(b"\r\n\r\n")
                    size, digest = len(payload), None
                    if fields["warc-type"] == "revisit":
                        size = int(re.search(rb"(?i)\r\ncontent-length: *([0-9]+)", http)[1])
                        digest = fields["warc-payload-digest"].removeprefix("sha1:")
                    name, other = (fields.get(key, "")[len("<urn:page:"):-1] or None for key in ("warc-record-id", "warc-refers-to"))
                    found.append((name, fields.get("warc-target-uri"), fields["warc-type"], other, size,
                                  digest or hashlib.sha1(payload).hexdigest(), payload if payloads else None))
                    held += len(payload)
                    if held > 4 << 20:
                        yield pd.DataFrame(found)
                        found, held = [], 0
                yield pd.DataFrame(found, columns=range(7))

    return passed.repartition(tasks, "file", "at").mapInPandas(
        records, "page_id string, url string, record_type string, refers_to string, payload_bytes long, "
                 "payload_digest string, payload binary")
