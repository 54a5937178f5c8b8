"""Phrases whose words occur together far more often than apart.

Texts are cut into blocks of word numbers.  Each block counts its phrases in a
counting quotient filter: a phrase's packed word numbers are permuted, which can
be undone; the first bits (the quotient) choose a slot, and the slot keeps the
other bits (the remainder) in full next to the count.  So a filter is sorted,
short and without loss.  Filters of many blocks are merged for each range of
slots, until the counts of the whole corpus are known.

A phrase can be frequent only if its words and word pairs are.  Rare words
therefore get no number, and longer phrases are counted only where their pairs
are found in a bitmap of the frequent ones.  The bitmap has a fixed size: a full
one lets more phrases through, but no count depends on it.
"""

from __future__ import annotations

import string
from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flightspark.llm.lm_scoring import pack, unpack
from flightspark.llm.storage import shared_folder

LONGEST = 4
BLOCK_WORDS = 1 << 20
# Entries of the merged filter of one range of slots.
RANGE_ENTRIES = 1 << 22
# A merge takes in up to this many filters at a time, as a power of two.
FAN_BITS = 10
QUOTIENT_BITS = 20
BITMAP_BITS = 27

_LOWER = bytes.maketrans(string.ascii_uppercase.encode() + b".,;:!?\x0b\x0c\r\t", string.ascii_lowercase.encode() + b"\n" * 9 + b" ")
# This byte is in no text; it stands between pieces, which phrases do not cross.
_BREAK = b"\xff"


def _blocks(docs: DataFrame, block_words: int) -> DataFrame:
    """``block, lang, words, counts, places``: the distinct words of a block, how often they occur, and its
    texts as places in ``words``; place 0 stands between pieces."""
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        number, size = TaskContext.get().partitionId() << 32, 0
        seen: dict[str, defaultdict] = {}
        found: dict[str, list] = {}

        def flush() -> Iterator[pd.DataFrame]:
            for lang, words in seen.items():
                places = np.concatenate(found[lang])
                yield pd.DataFrame({"block": [number], "lang": [lang], "words": [list(words)], "places": [pack(places)],
                                    "counts": [np.bincount(places, minlength=len(words))]})
            seen.clear()
            found.clear()

        for batch in batches:
            for lang, text in zip(batch["lang"], batch["text"]):
                words = (text.translate(_LOWER).replace(b"\n", b" \xff ") + b" \xff").split()
                if lang not in seen:
                    seen[lang] = defaultdict()
                    seen[lang].default_factory = seen[lang].__len__
                    found[lang] = [np.array([seen[lang][_BREAK]])]
                found[lang].append(np.fromiter(map(seen[lang].__getitem__, words), np.int64, len(words)))
                size += len(words)
                if size >= block_words:
                    yield from flush()
                    number, size = number + 1, 0
        yield from flush()

    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    return texts.mapInPandas(cut, "block long, lang string, words array<binary>, counts array<long>, places binary")


def _mixed(numbers: np.ndarray, bits: int) -> np.ndarray:
    numbers = (numbers ^ (numbers >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    numbers = (numbers ^ (numbers >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
    return numbers >> np.uint64(64 - bits)


@dataclass(frozen=True)
class Phrases:
    """How phrases of ``size`` words are packed: numbers of ``width`` bits in two halves, then permuted."""
    size: int
    width: int

    @property
    def bits(self) -> tuple[int, int]:
        first = (self.size + 1) // 2
        return first * self.width, (self.size - first) * self.width

    def permute(self, high: np.ndarray, low: np.ndarray, back: bool = False) -> tuple[np.ndarray, np.ndarray]:
        """Change the halves in turn by a hash of the other one; the same steps backwards undo it."""
        for _ in range(3):
            if back:
                high = high ^ _mixed(low + np.uint64(1), self.bits[0])
                low = low ^ _mixed(high, self.bits[1])
            else:
                low = low ^ _mixed(high, self.bits[1])
                high = high ^ _mixed(low + np.uint64(1), self.bits[0])
        return high, low

    def pack(self, words: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        halves = []
        for part in (words[:(self.size + 1) // 2], words[(self.size + 1) // 2:]):
            half = part[0].astype(np.uint64)
            for word in part[1:]:
                half = half << np.uint64(self.width) | word.astype(np.uint64)
            halves.append(half)
        return self.permute(*halves)

    def unpack(self, high: np.ndarray, low: np.ndarray) -> np.ndarray:
        """One row of word numbers per phrase."""
        words, mask = [], np.uint64((1 << self.width) - 1)
        for half, bits in zip(self.permute(high, low, back=True), self.bits):
            words += [half >> np.uint64(shift) & mask for shift in range(bits - self.width, -1, -self.width)]
        return np.stack(words, axis=1).astype(np.int64)


@dataclass(frozen=True)
class QuotientFilter:
    """Permuted phrases in order, each once, with their counts."""
    high: np.ndarray
    low: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, high: np.ndarray, low: np.ndarray, counts: np.ndarray | None = None) -> QuotientFilter:
        """Sort and add up; parts that are sorted already are merged."""
        order = np.lexsort((low, high))
        high, low = high[order], low[order]
        new = np.ones(len(order), bool)
        new[1:] = (high[1:] != high[:-1]) | (low[1:] != low[:-1])
        first = np.flatnonzero(new)
        if counts is None:
            sums = np.diff(first, append=len(order))
        else:
            sums = np.add.reduceat(counts[order], first) if len(first) else counts
        return cls(high[first], low[first], sums)

    def split(self, phrases: Phrases, bits: int) -> pd.DataFrame:
        """Its slots cut into ranges by their first ``bits`` bits.

        A range keeps how many phrases each slot has, their remainders and their counts.
        """
        rest = np.uint64(phrases.bits[0] - QUOTIENT_BITS)
        slots = (self.high >> rest).astype(np.int64)
        ranges, starts = np.unique(slots >> (QUOTIENT_BITS - bits), return_index=True)
        rows = []
        for name, a, b in zip(ranges, starts, [*starts[1:], len(slots)]):
            used = np.bincount(slots[a:b] - (name << (QUOTIENT_BITS - bits)), minlength=1 << (QUOTIENT_BITS - bits))
            rows.append((phrases.size, name, pack(used), pack(self.high[a:b] & ((np.uint64(1) << rest) - np.uint64(1))),
                         pack(self.low[a:b]), pack(self.counts[a:b])))
        return pd.DataFrame(rows, columns=["size", "range", "used", "high", "low", "counts"])

    @classmethod
    def merged(cls, parts: pd.DataFrame, phrases: Phrases, bits: int) -> QuotientFilter:
        rest, high = np.uint64(phrases.bits[0] - QUOTIENT_BITS), []
        for name, used, remainders in zip(parts["range"], parts["used"], parts["high"]):
            used = unpack(used)
            slots = np.repeat(np.arange(len(used), dtype=np.uint64), used.astype(np.int64)) + np.uint64(name << (QUOTIENT_BITS - bits))
            high.append(slots << rest | unpack(remainders))
        low, counts = (np.concatenate([unpack(x) for x in parts[name]]) for name in ("low", "counts"))
        return cls.of(np.concatenate(high), low, counts.astype(np.int64))


def _bitmap_place(high: np.ndarray, low: np.ndarray, bits: int) -> np.ndarray:
    return _mixed(high * np.uint64(0x9E3779B97F4A7C15) + low, bits).astype(np.int64)


_PARTS = "lang string, size int, range long, part long, used binary, high binary, low binary, counts binary"


def _corpus_counts(filters: DataFrame, width: int, blocks: int, bits: int, least: int, fan_bits: int) -> DataFrame:
    """``lang, size, words, n, place`` of all phrases that occur at least ``least`` times.

    ``filters`` are cut by up to ``fan_bits`` bits.  Where more are needed, groups of filters are
    merged and cut again first, so that the parts do not grow in number with the square of the corpus.
    """
    def merge(done: int, further: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
        def again(parts: pd.DataFrame) -> pd.DataFrame:
            phrases = Phrases(int(parts["size"].iloc[0]), width)
            cut = QuotientFilter.merged(parts, phrases, done).split(phrases, further)
            return cut.assign(lang=parts["lang"].iloc[0], part=parts["part"].iloc[0])[_names(_PARTS)]
        return again

    done = min(fan_bits, bits)
    while done < bits:
        further, blocks = min(done + fan_bits, bits), max(1, blocks >> fan_bits)
        groups = filters.withColumn("part", F.pmod(F.xxhash64("part"), F.lit(blocks))).groupBy("lang", "size", "range", "part")
        filters, done = groups.applyInPandas(merge(done, further), _PARTS), further

    def total(parts: pd.DataFrame) -> pd.DataFrame:
        phrases = Phrases(int(parts["size"].iloc[0]), width)
        merged = QuotientFilter.merged(parts, phrases, bits)
        often = merged.counts >= least
        high, low = merged.high[often], merged.low[often]
        return pd.DataFrame({"lang": parts["lang"].iloc[0], "size": phrases.size, "words": pd.Series(list(phrases.unpack(high, low)), dtype=object),
                             "n": merged.counts[often], "place": _bitmap_place(high, low, BITMAP_BITS)})

    return filters.groupBy("lang", "size", "range").applyInPandas(total, "lang string, size int, words array<long>, n long, place long")


def _names(schema: str) -> list[str]:
    return [column.split()[0] for column in schema.split(", ")]


def frequent_phrases(docs: DataFrame, least: int, block_words: int = BLOCK_WORDS, range_entries: int = RANGE_ENTRIES,
                     fan_bits: int = FAN_BITS) -> tuple[DataFrame, DataFrame]:
    """All phrases of up to four words that occur at least ``least`` times in a language, and its number of words.

    Returns ``lang, phrase, size, n`` (words joined by spaces) and ``lang, n_words``.
    """
    spark, folder = docs.sparkSession, shared_folder(docs.sparkSession, "phrases")
    _blocks(docs, block_words).write.parquet(f"{folder}/blocks")
    blocks = spark.read.parquet(f"{folder}/blocks")
    words = blocks.select("block", "lang", F.posexplode(F.arrays_zip("words", "counts")).alias("place", "word")).select(
        "block", "lang", "place", F.col("word.words").alias("word"), F.col("word.counts").alias("n")).filter("place > 0")
    totals = words.groupBy("lang", "word").agg(F.sum("n").alias("n"))
    totals.filter(F.col("n") >= least).withColumn("row", F.monotonically_increasing_id()).write.parquet(f"{folder}/words")
    known = spark.read.parquet(f"{folder}/words")
    # Row numbers leave gaps between partitions; dealing the numbers out in turn closes them.
    task, row = F.shiftright("row", 33), F.col("row").bitwiseAND((1 << 33) - 1)
    tasks, highest = known.agg(F.max(task), F.max(row)).first()
    n_blocks, n_words = blocks.agg(F.count("*"), F.sum(F.expr("aggregate(counts, 0L, (a, b) -> a + b)"))).first()
    known = known.select("lang", "word", "n", (row * ((tasks or 0) + 1) + task + 1).alias("number"))
    width = max(QUOTIENT_BITS, (((highest or 0) + 1) * ((tasks or 0) + 1) + 1).bit_length())
    if width > 32:
        raise ValueError("more than four billion frequent words")
    bits = min(QUOTIENT_BITS, max(3, ((n_words or 0) // range_entries).bit_length()))

    numbers = words.join(known.select("lang", "word", "number"), ["lang", "word"]).groupBy("block", "lang").agg(
        F.collect_list("place").alias("at"), F.collect_list("number").alias("numbers"))

    def number(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for block, lang, size, places, at, numbers in batch.itertuples(index=False):
                table = np.zeros(size, np.int64)
                table[at] = numbers
                yield pd.DataFrame({"block": [block], "lang": [lang], "numbers": [pack(table[unpack(places).astype(np.int64)])]})

    texts = blocks.select("block", "lang", F.size("words").alias("size"), "places").join(numbers, ["block", "lang"])
    texts.mapInPandas(number, "block long, lang string, numbers binary").write.parquet(f"{folder}/numbers")
    texts = spark.read.parquet(f"{folder}/numbers")

    def filters(sizes: range, bitmap=None) -> DataFrame:
        cut = min(fan_bits, bits)

        def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                for block, lang, packed in batch.itertuples(index=False):
                    numbers = unpack(packed)
                    pair = (numbers[:-1] > 0) & (numbers[1:] > 0)
                    if bitmap:
                        at = np.flatnonzero(pair)
                        place = _bitmap_place(*Phrases(2, width).pack([numbers[at], numbers[at + 1]]), BITMAP_BITS)
                        pair[at] = bitmap.value[place >> 3] >> (place & 7) & 1
                    for size in sizes:
                        whole = np.ones(max(len(numbers) - size + 1, 0), bool)
                        for i in range(size - 1):
                            whole &= pair[i:i + len(whole)]
                        at, phrases = np.flatnonzero(whole), Phrases(size, width)
                        found = QuotientFilter.of(*phrases.pack([numbers[at + i] for i in range(size)]))
                        yield found.split(phrases, cut).assign(lang=lang, part=block)[_names(_PARTS)]

        return texts.mapInPandas(count, _PARTS)

    pairs_at = f"{folder}/pairs"
    _corpus_counts(filters(range(2, 3)), width, n_blocks, bits, least, fan_bits).write.parquet(pairs_at)
    pairs = spark.read.parquet(pairs_at)
    bitmap = np.zeros(1 << (BITMAP_BITS - 3), np.uint8)
    parts = pairs.groupBy(F.shiftright("place", 15).alias("part")).agg(
        F.expr("bitmap_construct_agg(place & 32767)").alias("bits"))
    for row in parts.toLocalIterator():
        bitmap[row.part << 12:(row.part + 1) << 12] = np.frombuffer(row.bits, np.uint8)
    longer = _corpus_counts(filters(range(3, LONGEST + 1), spark.sparkContext.broadcast(bitmap)), width, n_blocks, bits, least, fan_bits)
    longer.write.parquet(f"{folder}/longer")

    numbered = pairs.unionByName(spark.read.parquet(f"{folder}/longer"))
    spelled = numbered.select("lang", "words", "n", F.posexplode("words").alias("i", "number")).join(
        known.select("number", F.col("word").cast("string").alias("word")), "number").groupBy("lang", "words", "n").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("i", "word"))), lambda w: w["word"]), " ").alias("phrase"),
        F.count("*").cast("int").alias("size"))
    single = known.select("lang", F.col("word").cast("string").alias("phrase"), F.lit(1).alias("size"), "n")
    return (single.unionByName(spelled.select("lang", "phrase", "size", "n")),
            totals.groupBy("lang").agg(F.sum("n").alias("n_words")))


def _part(first: Column | int, size: Column | int) -> Column:
    return F.array_join(F.slice(F.split("phrase", " "), first, size), " ")


def collocations(docs: DataFrame, least: int = 30, inside_percent: int = 80, top: int = 2000, **sizes: int) -> DataFrame:
    """The ``top`` collocations of each language: ``lang, rank, phrase, a, l, r, n, score``.

    ``docs`` has ``lang`` (null: ``und``) and ``text`` (null: empty); other columns are ignored and repeated rows
    count each time.  A-Z are lower-cased.  Phrases have two to four words, lie between the marks ``.,;:!?`` and
    line breaks, and occur ``a >= least`` times.  A phrase is cut in two where that scores lowest; ``l`` and ``r``
    are the counts of its parts, ``n`` that of all words, and the score is ``2,000,000 a / (l + r)``, rounded down.
    Phrases that lie inside a longer one at least ``inside_percent`` of the time are left out.  Equal scores rank by
    ``a`` and then by the phrase's bytes.
    """
    spark = docs.sparkSession
    counted, totals = frequent_phrases(docs, least, **sizes)
    path = shared_folder(spark, "counted")
    counted.write.parquet(path)
    counted = spark.read.parquet(path)
    phrases = counted.filter("size > 1")
    count = counted.select("lang", "phrase", "n")
    wide = "decimal(38,0)"

    cuts = phrases.select("lang", "phrase", F.col("n").alias("a"), F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k"), "size")
    cuts = cuts.withColumn("left", _part(1, F.col("k"))).withColumn("right", _part(F.col("k") + 1, F.col("size") - F.col("k")))
    cuts = cuts.join(count.toDF("lang", "left", "l"), ["lang", "left"]).join(count.toDF("lang", "right", "r"), ["lang", "right"])
    score = F.expr(f"CAST(a AS {wide}) * 2000000 DIV (CAST(l AS {wide}) + r)").alias("score")
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score, "k", "l", "r")).alias("cut")).select(
        "lang", "phrase", "a", "cut.l", "cut.r", "cut.score")

    inner = phrases.filter("size > 2").select(
        "lang", "phrase", "n", "size", F.explode(F.sequence(F.lit(2), F.col("size") - 1)).alias("m")).select(
        "*", F.explode(F.sequence(F.lit(1), F.col("size") - F.col("m") + 1)).alias("first"))
    longest = inner.select("lang", _part(F.col("first"), F.col("m")).alias("phrase"), "n").groupBy("lang", "phrase").agg(F.max("n").alias("inside"))
    kept = scored.join(longest, ["lang", "phrase"], "left").filter(
        F.expr(f"inside IS NULL OR CAST(inside AS {wide}) * 100 < CAST(a AS {wide}) * {inside_percent}"))

    # The best of many small shares first, so that no task ranks a whole language.
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    share = F.pmod(F.xxhash64("phrase"), F.lit(int(spark.conf.get("spark.sql.shuffle.partitions"))))
    best = kept.withColumn("share", share).withColumn(
        "rank", F.row_number().over(Window.partitionBy("lang", "share").orderBy(*order))).filter(F.col("rank") <= top)
    best = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).filter(F.col("rank") <= top)
    return best.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r",
                                            F.col("n_words").alias("n"), "score")
