"""Byte-level BPE encoding and decoding of whole texts.

A text is cut into pieces by the tokenizer's split pattern.  Each distinct
piece of a task is encoded once, by folding the ranked merges over its bytes,
and every later occurrence reuses the result.  Token ids travel as packed
little-endian unsigned 32-bit integers, the layout of flat token files.
Decoding concatenates the bytes of each id.
"""

from __future__ import annotations

import base64
import heapq
import os
from collections.abc import Iterator
from struct import pack

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from flightspark.llm.storage import use_short_batches

SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

# Pieces longer than this many bytes are merged with a heap, so that a long
# run without spaces takes n log n steps.
LONG_PIECE = 128

# A task forgets its encoded pieces and starts again at this many.
REMEMBERED_PIECES = 200_000

_NO_MERGE = 1 << 60


def read_ranks(path: str | None = None) -> dict[bytes, int]:
    """The rank of each token, from a file of base64 tokens and ranks.

    ``path`` defaults to ``byte_bpe_50k.tiktoken`` in the folder that the
    environment variable TOKENIZER_DIR names.
    """
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def merge_short(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Merge the adjacent pair of lowest rank, leftmost first, until none is left."""
    parts = [piece[i:i + 1] for i in range(len(piece))]
    pairs = [ranks.get(piece[i:i + 2], _NO_MERGE) for i in range(len(piece) - 1)]
    while pairs:
        best = min(pairs)
        if best == _NO_MERGE:
            break
        at = pairs.index(best)
        parts[at:at + 2] = [parts[at] + parts[at + 1]]
        del pairs[at]
        if at:
            pairs[at - 1] = ranks.get(parts[at - 1] + parts[at], _NO_MERGE)
        if at < len(pairs):
            pairs[at] = ranks.get(parts[at] + parts[at + 1], _NO_MERGE)
    return [ranks[part] for part in parts]


def merge_long(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """The same merges in the same order, with a heap of candidate pairs."""
    n = len(piece)
    end = list(range(1, n + 1))  # where the part that starts here ends; 0 once merged away
    before = list(range(-1, n - 1))

    def candidate(start: int) -> tuple[int, int, int] | None:
        middle = end[start]
        if middle >= n:
            return None
        rank = ranks.get(piece[start:end[middle]])
        return None if rank is None else (rank, start, end[middle])

    heap = [c for c in map(candidate, range(n - 1)) if c]
    heapq.heapify(heap)
    while heap:
        found = heapq.heappop(heap)
        start = found[1]
        if not end[start] or candidate(start) != found:
            continue
        middle = end[start]
        end[start], end[middle] = end[middle], 0
        if end[start] < n:
            before[end[start]] = start
        for at in (before[start], start):
            if at >= 0 and (c := candidate(at)):
                heapq.heappush(heap, c)
    ids, at = [], 0
    while at < n:
        ids.append(ranks[piece[at:end[at]]])
        at = end[at]
    return ids


class EncodedPieces(dict):
    """Packed token ids by piece; a piece is encoded when it is first looked up."""

    def __init__(self, ranks: dict[bytes, int]):
        super().__init__()
        self.ranks = ranks

    def __missing__(self, piece: str) -> bytes:
        raw = piece.encode()
        whole = self.ranks.get(raw)
        if whole is not None:
            ids = [whole]
        else:
            ids = (merge_short if len(raw) <= LONG_PIECE else merge_long)(raw, self.ranks)
        packed = pack(f"<{len(ids)}I", *ids)
        if len(self) >= REMEMBERED_PIECES:
            self.clear()
        self[piece] = packed
        return packed


def encode_text(text: Column, ranks: dict[bytes, int]) -> Column:
    """Token ids of each whole text as packed little-endian uint32; null and
    empty texts give an empty value."""
    spark = SparkSession.active()
    use_short_batches(spark)
    shared = spark.sparkContext.broadcast(ranks)

    @F.pandas_udf("binary")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        pieces = regex.compile(SPLIT_PATTERN).findall
        encoded = EncodedPieces(shared.value).__getitem__
        for texts in batches:
            yield pd.Series([b"".join(map(encoded, pieces(text or ""))) for text in texts], dtype=object)

    return encode(text)


def decode_tokens(token_ids: Column, ranks: dict[bytes, int]) -> Column:
    """The bytes that packed token ids stand for; null gives an empty value."""
    spark = SparkSession.active()
    use_short_batches(spark)
    shared = spark.sparkContext.broadcast(ranks)

    @F.pandas_udf("binary")
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        token = {rank: piece for piece, rank in shared.value.items()}.__getitem__
        for rows in batches:
            yield pd.Series(
                [b"".join(map(token, np.frombuffer(ids or b"", "<u4").tolist())) for ids in rows], dtype=object)

    return decode(token_ids)


def token_count(token_ids: Column) -> Column:
    return (F.octet_length(token_ids) / 4).cast("long")
