"""Exact deduplication through an extendible-hash index.

Texts are fingerprinted where they are read, so only short rows move.  Copies
are combined before the shuffle, which leaves one index entry per distinct
text and no hot key.  A directory of hash prefixes doubles until no bucket
holds more than ``BUCKET_ENTRIES``; each bucket is a range of keys that one
task owns, sorts and chains: entries with the same 64-bit key but other bytes
(the SHA-256 digest and the length stand for the text) stay apart.  Index and
fingerprints are checkpointed to the shared folder, so lost executors cost no
second pass over the texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flightspark.llm.rows import keep_marked

WHITE_SPACE = r"[\x20\x09-\x0D]+"
BUCKET_ENTRIES = 10_000
MAX_DEPTH = 14


def normal_text(text: Column) -> Column:
    """Each run of white space as one space; null as the empty text."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), WHITE_SPACE, " ")


def fingerprints(docs: DataFrame) -> DataFrame:
    """``doc_id, key, digest, n_bytes`` of each normalised text."""
    texts = docs.select("doc_id", normal_text(F.col("text")).alias("normal"))
    return texts.select(
        "doc_id", F.xxhash64("normal").alias("key"), F.unhex(F.sha2("normal", 256)).alias("digest"),
        F.octet_length("normal").alias("n_bytes"),
    )


def split_directory(counts: dict[int, int], depth: int, bucket_entries: int) -> list[int]:
    """Bucket of each of the ``2 ** depth`` key prefixes.

    Starts from one bucket over all prefixes and halves every bucket with more
    than ``bucket_entries`` entries, as far as ``depth`` allows.
    """
    bounds, open_ranges = [], [(0, 1 << depth)]
    while open_ranges:
        low, high = open_ranges.pop()
        if high - low > 1 and sum(counts.get(p, 0) for p in range(low, high)) > bucket_entries:
            middle = (low + high) // 2
            open_ranges += [(middle, high), (low, middle)]
        else:
            bounds.append((low, high))
    return [bucket for bucket, (low, high) in enumerate(bounds) for _ in range(low, high)]


def build_index(marks: DataFrame, bucket_entries: int = BUCKET_ENTRIES, max_depth: int = MAX_DEPTH) -> DataFrame:
    """One stored entry per distinct text: ``bucket, chain, key, digest, n_bytes,
    keep_id, group_size``; ``chain`` counts the entries that share a key."""
    entries = marks.groupBy("key", "digest", "n_bytes").agg(
        F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size"),
        F.first(F.shiftrightunsigned("key", 64 - max_depth)).alias("prefix")).checkpoint()
    counts = {r[0]: r[1] for r in entries.groupBy("prefix").count().collect()}  # 2 ** max_depth rows at most
    buckets = split_directory(counts, max_depth, bucket_entries)
    directory = marks.sparkSession.createDataFrame(list(enumerate(buckets)), "prefix long, bucket int")
    owned = entries.join(F.broadcast(directory), "prefix").repartition(buckets[-1] + 1, "bucket")
    chain = F.row_number().over(Window.partitionBy("bucket", "key").orderBy("digest", "n_bytes"))
    return owned.select("bucket", chain.alias("chain"), "key", "digest", "n_bytes", "keep_id", "group_size").checkpoint()


def duplicate_groups(docs: DataFrame, bucket_entries: int = BUCKET_ENTRIES) -> DataFrame:
    """Every document with the row that stays of its group of equal texts.

    Returns ``doc_id, keep_id, group_size, kept, digest``.  The smallest
    ``doc_id`` of a group stays; null ids sort after all others.  Null texts
    count as empty, so they form one group with empty and blank-free ones.
    Rows that repeat an id with the same text are all marked kept.
    """
    marks = fingerprints(docs).checkpoint()
    index = build_index(marks, bucket_entries).select("key", "digest", "n_bytes", "keep_id", "group_size")
    return marks.join(index, ["key", "digest", "n_bytes"]).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "digest")


def drop_duplicates(docs: DataFrame) -> DataFrame:
    """The documents that stay, all columns kept, one row of each text; also where ids or whole rows repeat."""
    kept = duplicate_groups(docs).filter("kept").groupBy("doc_id", F.col("digest").alias("mark")).agg(F.count("*").alias("copies"))
    return keep_marked(docs, kept.checkpoint(), F.unhex(F.sha2(normal_text(F.col("text")), 256)))
