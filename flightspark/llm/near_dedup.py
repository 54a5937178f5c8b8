"""Similarity join of documents on the Jaccard overlap of their word shingles.

Two documents that share 90 % of their shingles must share the first few of
them in any common order.  Shingles are ordered from rare to frequent by a
sketch of their document counts, and each document is indexed under the rare
shingles of that prefix one by one and under its frequent ones in pairs, from
a prefix that is one longer; so a passage that many documents share makes no
candidates by itself.  A key comes with the number of shingles from there on:
two documents are compared only where enough are left in both to link them.

Documents with equal shingle sets are one class and are compared once.  The
classes of an index key are first compared with the most typical one among
them, which links most of a large group by one comparison each.  What is left
are the pairs with a class that is not connected with that leader.  In a key of
few classes they are compared one by one.  In a crowded key both sets are taken
as their differences from the leader: if one of them is not linked with the
leader, the two can only link when they share more than half of the other's
differences, so they are found by the rarest of these.  No link between
components is lost, and a group is never expanded into all of its pairs.  A parity bitmap of each set bounds the difference of two
sets from below; only pairs that it cannot rule out are compared in full.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightspark.llm.components import connected_components
from flightspark.llm.rows import keep_marked
from flightspark.llm.sketch import summed_counts
from flightspark.llm.storage import broadcast_if_small, shared_folder, stored, use_short_batches

SHINGLE_WORDS = 3
MIN_PERCENT = 90
SKETCH_CELLS = 1 << 20
PARITY_BITS = 2048

# A shingle counts as frequent from this many documents, from one in so many of
# them, and from four times the mean count of a sketch cell.  The share makes the
# index grow in proportion to the documents.
FREQUENT = 300
FREQUENT_SHARE = 100

# Keys with more classes than this are searched by differences from their leader.
CROWDED = 32

# The number of a class takes this many bits, below the 13 that tell how typical it is.
NUMBER_BITS = 50


def _mixed(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def shingle_set(text: str | None, size: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted hashes of the distinct ``size``-word shingles.

    Words lie between ASCII white space, with A-Z in lower case.  A text with
    fewer words is one shingle; one without words has none.
    """
    words = (text or "").encode().lower().split()
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    if not words:
        return hashes
    size = min(size, len(words))
    shingles = np.full(len(words) - size + 1, size, np.uint64)
    for k in range(size):
        shingles = _mixed(shingles + hashes[k:len(words) - size + 1 + k])
    return np.unique(shingles)


def text_mark(text: Column) -> Column:
    """Tells texts apart that share an id."""
    return F.xxhash64(F.coalesce(text, F.lit("")))


def count_sketch(docs: DataFrame, size: int, cells: int = SKETCH_CELLS) -> np.ndarray:
    """Documents per cell of hashed shingles: a summary of fixed size over all texts."""
    def add(batch: pd.DataFrame, total: np.ndarray) -> None:
        for text in batch["text"]:
            total[(shingle_set(text, size) % np.uint64(cells)).astype(np.int64)] += 1

    return np.minimum(summed_counts(docs.select("text"), add, cells), np.iinfo(np.int32).max).astype(np.int32)


def index_keys(shingles: np.ndarray, counts: np.ndarray, frequent: int, min_percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys that two sets with at least ``min_percent`` overlap have in common.

    With each key comes its reach: the number of elements from its first
    shingle to the end of the order.
    """
    n = len(shingles)
    prefix = n - -(-min_percent * n // 100) + 1
    order = np.lexsort((shingles, counts))[:prefix + 1]
    rare = counts[order] < frequent
    common, places = shingles[order[~rare]], np.flatnonzero(~rare)
    first, second = np.triu_indices(len(common), 1)
    single = np.flatnonzero(rare[:prefix])
    keys = np.concatenate([shingles[order[single]], _mixed(common[first] * np.uint64(3) + _mixed(common[second]))])
    return keys, (n - np.concatenate([single, places[first]])).astype(np.int32)


def difference_keys(own: np.ndarray, leader: np.ndarray, counts: np.ndarray,
                    min_percent: int) -> tuple[np.ndarray, np.ndarray]:
    """The rarest differences of a set from its leader, as ``(few, many)``.

    Let ``a`` not be linked with the leader and ``x`` be any other set.  Both
    differ from each other in ``|da| + |dx| - 2 * shared`` elements, and ``a``
    alone differs from the leader in too many.  So a link needs more than about
    half of ``dx`` to be shared, and one of the ``few`` of ``x`` is among the
    ``many`` of ``a``.
    """
    found = np.setxor1d(own, leader, assume_unique=True)
    found = found[np.lexsort((found, counts[(found % np.uint64(len(counts))).astype(np.int64)]))]
    n, more, over, under = len(found), len(own) - len(leader), 100 + min_percent, 100 - min_percent
    shared = (over * n - under * more) // (2 * over) + 1
    least = max(1, -(-(min_percent * (n + 1) - under * len(own)) // (2 * min_percent)))
    return found[:n - shared + 1], found[:n - least + 1]


def index_documents(docs: DataFrame, counts: np.ndarray, size: int, min_percent: int) -> DataFrame:
    """``doc_id, mark, n_shingles, class, typical, parity, keys, reach``: ``mark`` hashes the text,
    ``class`` is equal for equal sets, and ``typical`` (0 to 8191) is higher the more of a set is
    found elsewhere."""
    frequent = max(FREQUENT, docs.count() // FREQUENT_SHARE, 4 * int(counts.mean()))
    shared = docs.sparkSession.sparkContext.broadcast(counts)

    def index(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text in batch["text"]:
                found = shingle_set(text, size)
                own = shared.value[(found % np.uint64(SKETCH_CELLS)).astype(np.int64)]
                parity = np.bincount((found >> np.uint64(40)).astype(np.int64) % PARITY_BITS, minlength=PARITY_BITS) & 1
                keys, reach = index_keys(found, own, frequent, min_percent)
                rows.append((
                    len(found), xxhash.xxh3_128_digest(found.tobytes()),
                    min(8191, int(400 * np.log1p(own).mean())) if len(own) else 0, np.packbits(parity.astype(np.uint8)).tobytes(),
                    keys.view(np.int64), reach))
            out = pd.DataFrame(rows, columns=["n_shingles", "class", "typical", "parity", "keys", "reach"])
            yield pd.concat([batch[["doc_id", "mark"]].reset_index(drop=True), out], axis=1)

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", text_mark(F.col("text")).alias("mark"), "text").mapInPandas(
        index, f"doc_id {id_type}, mark long, n_shingles long, class binary, typical long, parity binary, keys array<long>, reach array<int>")


def may_start_here(min_percent: int) -> Column:
    """False only for pairs ``a, b`` whose first common shingle cannot be that of their key.

    All they share then lies within the shorter reach, which must hold the
    least overlap that links.  Linked pairs pass under their first common key.
    """
    return F.least("a_reach", "b_reach") * (100 + min_percent) >= (F.col("a_n") + F.col("b_n")) * min_percent


def may_overlap(min_percent: int) -> Callable[..., Column]:
    """False only for pairs of sets whose parity differs too much.

    Each element in one set only flips one bit, so the bitmaps never differ in
    more bits than the sets have elements apart.
    """
    @F.pandas_udf("boolean")
    def possible(n: pd.Series, m: pd.Series, left: pd.Series, right: pd.Series) -> pd.Series:
        if not len(n):
            return pd.Series([], dtype=bool)
        rows = [np.frombuffer(b"".join(side), np.uint64).reshape(len(n), -1) for side in (left, right)]
        apart = np.bitwise_count(rows[0] ^ rows[1]).sum(axis=1).astype(np.int64)
        # |a xor b| = |a| + |b| - 2 |a and b|, at the least overlap that links.
        return (100 + min_percent) * apart <= (100 - min_percent) * (n + m)

    return possible


def overlap_test(min_percent: int) -> Callable[[Column, Column], Column]:
    @F.pandas_udf("boolean")
    def alike(left: pd.Series, right: pd.Series) -> pd.Series:
        def test(a: bytes, b: bytes) -> bool:
            shared = len(np.intersect1d(np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64), assume_unique=True))
            return 100 * shared >= min_percent * ((len(a) + len(b)) // 8 - shared)

        return pd.Series([test(a, b) for a, b in zip(left, right)], dtype=bool)

    return alike


def differences_from(counts: np.ndarray, min_percent: int, docs: DataFrame) -> Callable[..., Column]:
    shared = docs.sparkSession.sparkContext.broadcast(counts)

    @F.pandas_udf("few array<long>, many array<long>")
    def keys(own: pd.Series, leader: pd.Series) -> pd.DataFrame:
        rows = [difference_keys(np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64), shared.value, min_percent)
                for a, b in zip(own, leader)]
        return pd.DataFrame({"few": [few.view(np.int64) for few, _ in rows], "many": [many.view(np.int64) for _, many in rows]})

    return keys


def sets_of(docs: DataFrame, wanted: DataFrame, size: int) -> DataFrame:
    """``number, shingles`` of the wanted ``doc_id, number`` documents."""
    @F.pandas_udf("binary")
    def packed(texts: pd.Series) -> pd.Series:
        return pd.Series([shingle_set(text, size).tobytes() for text in texts], dtype=object)

    return docs.select("doc_id", "text").join(broadcast_if_small(wanted), "doc_id").select(
        "number", packed("text").alias("shingles"))


def similar_groups(docs: DataFrame, size: int = SHINGLE_WORDS, min_percent: int = MIN_PERCENT) -> DataFrame:
    """Every document with its group of linked documents.

    Returns ``doc_id, n_shingles, component_id, mark, group``: the smallest ``doc_id`` that
    links lead to, itself included.  Null texts and texts without words have
    no shingles and no links.  ``doc_id`` should be unique; rows that repeat an
    id with another text may link through either text.  Rows without an id get
    the smallest id of the same text's group, if it has one.  ``mark`` hashes the
    text, and ``group`` numbers the groups (null without shingles).  Other columns are ignored.
    """
    use_short_batches(docs.sparkSession)
    counts = count_sketch(docs, size)
    indexed = stored(index_documents(docs, counts, size, min_percent).withColumn("number", F.monotonically_increasing_id()))
    # One document stands for its class.  Only numbers are shuffled to choose it; the others' numbers are
    # written out, so that Spark knows their size and broadcasts them where they are few.
    traits = indexed.filter("n_shingles > 0").groupBy("class").agg(
        F.min("doc_id").alias("id"), F.min("number").alias("number"), F.first("n_shingles").alias("n"), F.count("*").alias("copies")
    ).checkpoint()
    known = F.when(F.col("id").isNotNull(), F.col("number"))
    others = indexed.select("class", "number").join(
        traits.filter("copies > 1 OR id IS NULL").select("class", known.alias("first")), "class").filter("NOT (number <=> first)")
    others_at = shared_folder(docs.sparkSession, "copies")
    others.select("number").write.parquet(others_at)
    named = indexed.filter("n_shingles > 0").join(docs.sparkSession.read.parquet(others_at), "number", "left_anti")

    # A class in the index is one number, so that the many short rows stay short.
    seat = F.shiftleft("typical", NUMBER_BITS).bitwiseOR(F.col("number"))
    number = (1 << NUMBER_BITS) - 1
    # Most keys belong to one class; counting the bare keys first keeps the longer rows of those out.
    shared = named.select(F.explode("keys").alias("key")).groupBy("key").count().filter("count > 1").select("key").checkpoint()
    postings = named.select(
        seat.alias("seat"), F.col("n_shingles").alias("a_n"), F.inline(F.arrays_zip("keys", "reach")).alias("key", "a_reach")
    ).join(shared, "key", "left_semi")
    leaders = postings.groupBy("key").agg(
        F.max("seat").alias("top"), F.max_by("a_n", "seat").alias("b_n"), F.max_by("a_reach", "seat").alias("b_reach"),
        (F.count("*") > CROWDED).alias("crowded"))
    postings = stored(postings.join(leaders, "key").filter("seat != top").select(
        "key", F.col("seat").bitwiseAND(F.lit(number)).alias("a"), F.col("top").bitwiseAND(F.lit(number)).alias("b"), "crowded",
        "a_n", "a_reach", may_start_here(min_percent).alias("near_leader")))
    possible, alike = may_overlap(min_percent), overlap_test(min_percent)

    def side(rows: DataFrame, name: str) -> DataFrame:
        return rows.select(*[F.col(c).alias(name if c == "number" else f"{name}_{c}") for c in rows.columns])

    def linked(pairs: DataFrame) -> DataFrame:
        """The ``(a, b)`` pairs that reach the overlap."""
        sized, parity = traits.select("number", "id", "n"), indexed.select("number", "parity")
        of_size = pairs.distinct().join(side(sized, "a"), "a").join(side(sized, "b"), "b").filter(
            F.least("a_n", "b_n") * 100 >= F.greatest("a_n", "b_n") * min_percent)
        near = of_size.join(side(parity, "a"), "a").join(side(parity, "b"), "b").filter(
            possible("a_n", "b_n", "a_parity", "b_parity")).select("a", "b", "a_id", "b_id").checkpoint()
        wanted = near.select(F.col("a_id").alias("doc_id"), F.col("a").alias("number")).union(near.select("b_id", "b"))
        sets = sets_of(docs, wanted.distinct().checkpoint(), size)
        return near.select("a", "b").join(side(sets, "a"), "a").join(side(sets, "b"), "b").filter(
            alike("a_shingles", "b_shingles")).select("a", "b").distinct().checkpoint()

    first = linked(postings.filter("near_leader").select("a", "b"))
    joined = connected_components(first).checkpoint()

    def with_component(rows: DataFrame, vertex: str, name: str) -> DataFrame:
        found = joined.select(F.col("vertex").alias(vertex), F.col("component").alias(name))
        return rows.join(found, vertex, "left").withColumn(name, F.coalesce(name, vertex))

    # The leader itself is not among them: it has been compared with all classes of its key.
    placed = with_component(with_component(postings, "a", "own"), "b", "main")
    sparse = placed.filter(~F.col("crowded")).select("key", "a", "own", "main", "a_n", "a_reach")
    members = placed.filter("crowded").select("a", "b", "own", (F.col("own") != F.col("main")).alias("apart")).distinct()
    # A leader with which all are connected has nothing left to find.
    members = members.join(members.filter("apart").select("b").distinct(), "b", "left_semi").checkpoint()
    wanted = members.select(F.col("a").alias("number")).union(members.select("b")).distinct()
    sets = sets_of(docs, traits.join(wanted, "number").select(F.col("id").alias("doc_id"), "number").checkpoint(), size)
    differences = members.join(side(sets, "a"), "a").join(side(sets, "b"), "b").select(
        "a", "b", "own", "apart", differences_from(counts, min_percent, docs)("a_shingles", "b_shingles").alias("keys"))
    differences = stored(differences)
    many = differences.filter("apart").select(F.explode("keys.many").alias("key"), "b", "a", "own")
    few = differences.select(F.explode("keys.few").alias("key"), "b", F.col("a").alias("x"), F.col("own").alias("x_own"))
    crowded = many.join(few, ["b", "key"]).filter("own != x_own").select("a", F.col("x").alias("b"))

    others = sparse.select("key", F.col("a").alias("b"), F.col("own").alias("b_own"),
                           F.col("a_n").alias("b_n"), F.col("a_reach").alias("b_reach"))
    rest = sparse.filter("own != main").join(others, "key").filter(
        may_start_here(min_percent) & (F.col("own") != F.col("b_own")) & ((F.col("a") < F.col("b")) | (F.col("b_own") == F.col("main")))
    ).select("a", "b").unionByName(crowded)
    second = linked(rest.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")))
    groups = connected_components(first.unionByName(second)).withColumnRenamed("vertex", "number")
    placed = traits.join(groups, "number", "left").select("number", "id", F.coalesce("component", "number").alias("component"))
    smallest = placed.groupBy("component").agg(F.min("id").alias("component_id"))
    placed = traits.select("class", "number").join(placed.join(smallest, "component"), "number").select(
        "class", "component_id", F.col("component").alias("group"))
    return indexed.select("doc_id", "mark", "n_shingles", "class").join(placed, "class", "left").select(
        "doc_id", "n_shingles",
        F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"), "mark", "group")


def drop_near_duplicates(docs: DataFrame, size: int = SHINGLE_WORDS, min_percent: int = MIN_PERCENT) -> DataFrame:
    """One document of each group, that with the smallest id, all columns kept.

    Where rows repeat that id, one of them stays.  Texts without words have no
    group; of these, one row stays for each id and text.
    """
    groups = similar_groups(docs, size, min_percent).groupBy("group", "doc_id", "mark", "component_id").agg(
        F.count("*").alias("copies")).filter(F.col("doc_id").eqNullSafe(F.col("component_id")))
    lone = groups.filter("group IS NULL").select("doc_id", "mark", "copies")
    first = groups.filter("group IS NOT NULL").groupBy("group").agg(F.min(F.struct("doc_id", "mark", "copies")).alias("row"))
    return keep_marked(docs, lone.unionByName(first.select("row.*")).checkpoint(), text_mark(F.col("text")))
