"""Removal of benchmark passages from training documents.

Every run of ten consecutive words of a benchmark item is a window.  The
distinct windows are broadcast as a hash set, in blocks of bounded size.  One
scan of the training texts per block looks up each of their own runs of five
words; the runs found are paired up and verified as whole windows.  Only what
the scan finds is shuffled.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flightspark.llm.words import lower_ascii, split_words

WINDOW = 10

# Everything but digits, letters and characters beyond ASCII; A-Z are lower-cased later.
NOT_A_WORD = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
A_WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

# Rows of one broadcast block: about 100 bytes each.
BLOCK_ROWS = 500_000


def raw_words(text: Column) -> Column:
    return split_words(F.coalesce(text, F.lit("")), NOT_A_WORD)


def word_hash(word: Column) -> Column:
    return F.xxhash64(F.when(word.rlike("[A-Z]"), lower_ascii(word)).otherwise(word))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is computed once however often it is used."""
    return F.transform(F.array(value), body)[0]


def run_hashes(words: Column, n: int) -> Column:
    """A hash of each run of ``n`` words, in text order."""
    def runs(hashed: Column) -> Column:
        whole = F.slice(hashed, 1, F.greatest(F.size(hashed) - n + 1, F.lit(0)))
        return F.transform(whole, lambda w, i: F.xxhash64(w, *[F.get(hashed, i + k) for k in range(1, n)]))

    return let(F.transform(words, word_hash), runs)


def half_runs(rows: DataFrame, n: int) -> DataFrame:
    """One row per run of half of ``n`` words, rounded up: the columns but
    ``text``, ``start`` from 0 and ``half``, the run's hash."""
    kept = [c for c in rows.columns if c != "text"]
    return rows.select(*kept, F.posexplode(run_hashes(raw_words(F.col("text")), -(-n // 2))).alias("start", "half"))


def whole_runs(halves: DataFrame, key: str, n: int) -> DataFrame:
    """Runs of ``n`` words as ``first, last``: the half run at ``start`` and the
    one that ends the run, 128 bits together."""
    ahead = n - -(-n // 2)
    in_text = Window.partitionBy(key).orderBy("start").rangeBetween(ahead, ahead)
    return halves.withColumn("last", F.max("half").over(in_text)).withColumnRenamed("half", "first").filter(
        F.col("last").isNotNull())


def benchmark_windows(benchmark: DataFrame, n: int, whole_items: bool) -> DataFrame:
    """Distinct runs of ``n`` words, with the ids of the items that hold them.

    With ``whole_items`` only items of exactly ``n`` words count.  Returns
    ``first, last, items``.
    """
    items = benchmark.select(F.col("item_id").cast("string").alias("item"), "text", F.xxhash64("text").alias("key"))
    if whole_items:
        items = items.filter(F.size(raw_words(F.col("text"))) == n)
    return whole_runs(half_runs(items, n), "key", n).groupBy("first", "last").agg(F.collect_set("item").alias("items"))


def find_hits(docs: DataFrame, windows: DataFrame, n: int) -> DataFrame:
    """One row per occurrence of an ``n``-word window: ``row_key, start, n, items``.

    ``windows`` is broadcast, so its size must be bounded.  Texts are scanned
    for halves of windows; only what is found moves and is put together.
    """
    halves = windows.select(F.explode(F.array("first", "last")).alias("half")).distinct()
    found = half_runs(docs.select(_row_key().alias("row_key"), "text"), n).join(
        F.broadcast(halves), "half", "left_semi")
    return whole_runs(found, "row_key", n).join(F.broadcast(windows), ["first", "last"]).select(
        "row_key", "start", F.lit(n).alias("n"), "items")


def _covered(hits: Column) -> Column:
    """Words covered by sorted ``(start, n)`` hits, each word counted once."""
    start = F.struct(F.lit(0).alias("words"), F.lit(0).alias("end"))

    def add(done: Column, hit: Column) -> Column:
        end = F.greatest(done["end"], hit["start"] + hit["n"])
        return F.struct((done["words"] + end - F.greatest(done["end"], hit["start"])).alias("words"), end.alias("end"))

    return F.aggregate(hits, start, add, lambda done: done["words"])


def contamination(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Per document, the words that lie inside benchmark windows and their items.

    Returns ``doc_id, n_words, n_hit, items, spans``: ``items`` holds the sorted
    ids, as text, of the benchmark items found, and ``spans`` the ``(start, n)``
    word runs that matched.  Null and empty texts have no words and no hits;
    repeated rows each get their own result; other columns are ignored.
    """
    return _measured(docs, benchmark, window).drop("row_key")


def _row_key() -> Column:
    """Tells rows apart that share an id."""
    return F.xxhash64("doc_id", "text")


def _measured(docs: DataFrame, benchmark: DataFrame, window: int) -> DataFrame:
    lengths = benchmark.select(F.least(F.size(raw_words(F.col("text"))), F.lit(window)).alias("n")).distinct()
    found = []
    for n in sorted(r.n for r in lengths.filter("n > 0").collect()):  # at most ``window`` lengths
        windows = benchmark_windows(benchmark, n, whole_items=n < window).checkpoint()
        blocks = -(-windows.count() // BLOCK_ROWS)
        for block in range(blocks):
            found.append(find_hits(docs, windows.filter(F.pmod("first", F.lit(blocks)) == block), n))
    rows = docs.select(
        "doc_id", _row_key().alias("row_key"),
        F.regexp_count(F.coalesce("text", F.lit("")), F.lit(A_WORD)).cast("long").alias("n_words"),
    )
    no_items, no_spans = F.array().cast("array<string>"), F.array().cast("array<struct<start:int,n:int>>")
    if not found:
        return rows.select("row_key", "doc_id", "n_words", F.lit(0).cast("long").alias("n_hit"),
                           no_items.alias("items"), no_spans.alias("spans"))
    hits = reduce(DataFrame.unionByName, found).groupBy("row_key").agg(
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"),
        F.array_sort(F.collect_set(F.struct("start", "n"))).alias("spans"),
    )
    return rows.join(hits, "row_key", "left").select(
        "row_key", "doc_id", "n_words", F.coalesce(_covered(F.col("spans")), F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("items", no_items).alias("items"), F.coalesce("spans", no_spans).alias("spans"),
    )


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """The documents without any benchmark window, all columns kept."""
    dirty = _measured(docs, benchmark, window).filter("n_hit > 0").select("row_key").distinct()
    return docs.join(dirty, _row_key() == dirty["row_key"], "left_anti")
