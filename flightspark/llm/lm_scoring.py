"""Cross-entropy difference between a target and a background language model.

Both models are interpolated bigram models over one shared vocabulary, with a
count of their own for every word and word pair of their corpus.  A document's
score is the mean over its words of the target model's loss minus the
background model's: the lower, the more it resembles the target corpus.  Each
document is judged by the other ones: its own counts are taken off before it is
scored, so a document of the target scores like an equal one outside it.

Texts are cut into blocks.  A block asks once for each of its distinct words
and pairs, so a frequent one makes no more rows than there are blocks.  The
questions are dealt out by ranges of 63-bit hashes; each range adds up its
counts over all blocks and answers every block in the order it asked.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightspark.llm.storage import shared_folder

BLOCK_WORDS = 1 << 20
# Words of the corpora for each range of hashes.
RANGE_WORDS = 1 << 21
BIGRAM_WEIGHT = 0.6

# Words have odd keys; pairs and the start of a text have even ones.
_ODD = np.uint64(1)
_START = np.uint64(0x9E3779B97F4A7C14)


def pack(numbers: np.ndarray) -> bytes:
    """Whole numbers as planes of their bytes, without the leading zeros that all have."""
    width = max(1, -(-int(numbers.max(initial=0)).bit_length() // 8))
    return bytes([width]) + numbers.astype("<u8").view(np.uint8).reshape(-1, 8).T[:width].tobytes()


def unpack(data: bytes) -> np.ndarray:
    planes = np.frombuffer(data, np.uint8, offset=1).reshape(data[0], -1)
    numbers = np.zeros((planes.shape[1], 8), np.uint8)
    numbers[:, :data[0]] = planes.T
    return numbers.view("<u8").ravel()


def pair_keys(before: np.ndarray, words: np.ndarray) -> np.ndarray:
    mixed = (before ^ (before >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9) + words
    mixed = (mixed ^ (mixed >> np.uint64(30))) * np.uint64(0x94D049BB133111EB)
    return (mixed ^ (mixed >> np.uint64(32))) & ~_ODD


@dataclass(frozen=True)
class Ngrams:
    """The distinct words of a block, the start of a text, and the distinct pairs."""
    keys: np.ndarray
    counts: np.ndarray
    # Of each pair: the places of its two words in ``keys``.
    before: np.ndarray
    word: np.ndarray
    # The pair that each word of the texts ends.
    pairs: np.ndarray

    @classmethod
    def of(cls, sizes: np.ndarray, words: bytes, places: bytes) -> Ngrams:
        singles, after = np.append(np.frombuffer(words, np.uint64), _START), unpack(places).astype(np.int64)
        first = (np.cumsum(sizes) - sizes)[np.asarray(sizes) > 0]
        before = np.roll(after, 1)
        before[first] = len(singles) - 1
        pairs, at, n = np.unique(before * len(singles) + after, return_inverse=True, return_counts=True)
        before, word = np.divmod(pairs, len(singles))
        counts = np.bincount(after, minlength=len(singles))
        counts[-1] = len(first)
        return cls(np.concatenate([singles, pair_keys(singles[before], singles[word])]), np.concatenate([counts, n]), before, word, at)

    def own_counts(self, text: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """How often the text of each word has this word, the one before it, and the pair of both."""
        word, before, width = self.word[self.pairs], self.before[self.pairs], len(self.keys)
        words, at, n = np.unique(text * width + word, return_inverse=True, return_counts=True)
        # The start of a text occurs once and is none of its words.
        place = np.minimum(np.searchsorted(words, text * width + before), len(words) - 1)
        leading = np.where(words[place] == text * width + before, n[place], 1) if len(words) else n
        _, pair, both = np.unique(text * len(self.word) + self.pairs, return_inverse=True, return_counts=True)
        return n[at], leading, both[pair]

    def losses(self, counts: np.ndarray, words: np.ndarray, vocabulary: int, own: tuple[np.ndarray, ...]) -> np.ndarray:
        """Negative log probability of each word after the one before it, by the counts less the text's ``own``.

        ``words`` is the size of the corpus without the text.
        """
        word, before, pair = (np.maximum(all_ - mine, 0) for all_, mine in zip(
            (counts[self.word[self.pairs]], counts[self.before[self.pairs]], counts[len(counts) - len(self.word):][self.pairs]), own))
        alone = (word + 1) / np.maximum(words + vocabulary, 1)
        after = np.minimum(pair / np.maximum(before, 1), 1.0)
        return -np.log(BIGRAM_WEIGHT * after + (1 - BIGRAM_WEIGHT) * alone)


def text_blocks(texts: DataFrame, block_words: int) -> DataFrame:
    """``block, ids, sizes, n_words, words, places`` of ``id, text`` rows.

    ``words`` are the keys of a block's distinct words, and ``places`` tells
    for each word of its texts, one text after the other, which one it is.
    """
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        number = TaskContext.get().partitionId() << 32
        ids, found, seen = [], [], defaultdict()
        seen.default_factory = seen.__len__

        def block() -> pd.DataFrame:
            sizes = [len(x) for x in found]
            keys = np.fromiter(map(xxhash.xxh3_64_intdigest, seen), np.uint64, len(seen)) | _ODD
            return pd.DataFrame({"block": [number], "ids": [ids], "sizes": [sizes], "n_words": [sum(sizes)],
                                 "words": [keys.tobytes()], "places": [pack(np.concatenate(found))]})

        size = 0
        for batch in batches:
            for name, text in zip(batch["id"], batch["text"]):
                words = (text or "").lower().split()
                ids.append(name)
                found.append(np.fromiter(map(seen.__getitem__, words), np.int32, len(words)))
                size += len(words)
                if size >= block_words:
                    yield block()
                    number, size = number + 1, 0
                    ids, found = [], []
                    seen.clear()
        if ids:
            yield block()

    return texts.mapInPandas(cut, "block long, ids array<string>, sizes array<int>, n_words long, words binary, places binary")


def questions(blocks: DataFrame, bits: int) -> DataFrame:
    """``range, block, target, keys, first, counts``: the n-grams of each block by the first ``bits`` of their keys."""
    def ask(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                ngrams = Ngrams.of(row.sizes, row.words, row.places)
                order = np.argsort(ngrams.keys, kind="stable")
                keys, counts = ngrams.keys[order], ngrams.counts[order]
                ranges, starts = np.unique(keys >> np.uint64(64 - bits), return_index=True)
                ends = [*starts[1:], len(keys)]
                yield pd.DataFrame({
                    "range": ranges.astype(np.int64), "block": row.block, "target": row.target,
                    # Sorted keys are kept as their distances, which are shorter.
                    "keys": [pack(np.diff(keys[a:b], prepend=np.uint64(0))[1:]) for a, b in zip(starts, ends)],
                    "first": keys[starts].view(np.int64), "counts": [pack(counts[a:b]) for a, b in zip(starts, ends)]})

    return blocks.select("block", "target", "sizes", "words", "places").mapInPandas(
        ask, "range long, block long, target boolean, keys binary, first long, counts binary")


def answers(asked: pd.DataFrame) -> pd.DataFrame:
    """The counts in both corpora of all n-grams that background blocks asked for in one range.

    One more row, of block -1, has the number of distinct words.
    """
    keys = [np.cumsum(np.append(np.int64(first).view(np.uint64), unpack(gaps)), dtype=np.uint64)
            for first, gaps in zip(asked["first"], asked["keys"])]
    sizes = [len(x) for x in keys]
    distinct, at = np.unique(np.concatenate(keys), return_inverse=True)
    counts, target = np.concatenate([unpack(x) for x in asked["counts"]]), np.repeat(asked["target"].to_numpy(bool), sizes)
    sums = [np.bincount(at[own], counts[own], len(distinct)).astype(np.int64) for own in (~target, target)]
    rows, end = [(-1, asked["range"].iloc[0], int((distinct & _ODD).sum()), b"", b"")], 0
    for block, wanted, size in zip(asked["block"], asked["target"], sizes):
        own, end = at[end:end + size], end + size
        if not wanted:
            rows.append((block, asked["range"].iloc[0], 0, pack(sums[0][own]), pack(sums[1][own])))
    return pd.DataFrame(rows, columns=["block", "range", "vocabulary", "background", "target"])


def cross_entropy_difference(docs: DataFrame, target: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """``doc_id, n_words, target_loss, background_loss, score`` of every document.

    All of ``docs`` is the background corpus.  A ``target`` with the column
    ``doc_id`` names the documents that are part of it; their own counts are left
    out of the target model too.  Texts without words have losses
    and a score of 0.  An empty target gives every word the same target loss.
    """
    spark, folder = docs.sparkSession, shared_folder(docs.sparkSession, "ngrams")
    texts = docs.select(F.col("doc_id").cast("string").alias("id"), "text")
    wanted = target.select(F.lit(None).cast("string").alias("id"), "text")
    for name, rows in (("background", texts), ("target", wanted)):
        text_blocks(rows, block_words).withColumn("target", F.lit(name == "target")).write.parquet(f"{folder}/{name}")
    blocks, wanted = (spark.read.parquet(f"{folder}/{name}") for name in ("background", "target"))
    words = [rows.agg(F.sum("n_words")).first()[0] or 0 for rows in (blocks, wanted)]
    bits = max(3, (sum(words) // RANGE_WORDS).bit_length())
    questions(blocks.unionByName(wanted), bits).groupBy("range").applyInPandas(
        answers, "block long, range long, vocabulary long, background binary, target binary").write.parquet(f"{folder}/answers")
    answered = spark.read.parquet(f"{folder}/answers")
    vocabulary = answered.agg(F.sum("vocabulary")).first()[0] or 0

    # The places of target documents in their blocks.
    names = target.select(F.col("doc_id").cast("string").alias("id")).distinct() if "doc_id" in target.columns else texts.select("id").limit(0)
    members = blocks.select("block", F.posexplode("ids").alias("place", "id")).join(names, "id").groupBy("block").agg(
        F.collect_list("place").alias("members"))

    def score(block: pd.DataFrame, found: pd.DataFrame) -> pd.DataFrame:
        row, found = block.iloc[0], found.sort_values("range")
        ngrams = Ngrams.of(row["sizes"], row["words"], row["places"])
        order, sizes = np.argsort(ngrams.keys, kind="stable"), np.asarray(row["sizes"])
        text, out = np.repeat(np.arange(len(sizes)), sizes), {"id": row["ids"], "n_words": sizes}
        own, inside = ngrams.own_counts(text), np.zeros(len(sizes), np.int64)
        if row["members"] is not None:
            inside[row["members"]] = 1
        for name, total, part in zip(("background", "target"), words, (np.ones_like(inside), inside)):
            counts = np.empty(len(order), np.int64)
            counts[order] = np.concatenate([unpack(x) for x in found[name]])
            losses = ngrams.losses(counts, total - (sizes * part)[text], vocabulary, tuple(n * part[text] for n in own))
            out[f"{name}_loss"] = np.bincount(text, losses, len(sizes)) / np.maximum(sizes, 1)
        return pd.DataFrame(out)

    scored = blocks.drop("target").join(members, "block", "left").groupBy("block").cogroup(answered.filter("block >= 0").groupBy("block")).applyInPandas(
        score, "id string, n_words long, background_loss double, target_loss double")
    return scored.select(F.col("id").cast(docs.schema["doc_id"].dataType).alias("doc_id"), "n_words", "target_loss",
                         "background_loss", (F.col("target_loss") - F.col("background_loss")).alias("score"))
