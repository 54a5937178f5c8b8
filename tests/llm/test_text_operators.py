"""Operators on documents against plain Python versions, on small made-up rows."""

import collections
import random
import re
import zlib

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

import corpus_pipeline
from flightspark.llm import bpe, decontaminate, exact_dedup, lm_scoring, near_dedup, quality, toxicity

SCHEMA = "doc_id long, text string, keep_id long, key string, n int"
WORDS = "The quick brown fox jumps over a lazy dog while Zoë's été naïve 北京 12 o'clock -- rain fell".split()


@pytest.fixture(scope="module")
def rows():
    """Made-up texts: copies, near copies, empty, null and long ones."""
    chance = random.Random(3)
    texts = [None, "", "  ", "one", "ONE", "two words", "a\tb\n c", "a b c", "x" * 3000, "é" * 500 + " !?  \n\n end "]
    base = [chance.choice(WORDS) + str(i) for i in range(120)]
    texts += [" ".join(base), "  ".join(base), " ".join(base[:-1] + ["changed"]), " ".join(base[::-1])]
    texts += [" ".join(chance.choices(WORDS, k=chance.randint(1, 60))) for _ in range(40)]
    return list(enumerate(texts))


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame([(i, t, 0, "extra", 1) for i, t in rows], SCHEMA)


def test_encoding_equals_the_library_and_decodes(docs, rows):
    ranks = bpe.read_ranks()
    library = tiktoken.Encoding("own", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    found = docs.select("doc_id", bpe.encode_text(F.col("text"), ranks).alias("ids")).select(
        "doc_id", "ids", bpe.decode_tokens(F.col("ids"), ranks).alias("bytes")).collect()
    texts = dict(rows)
    for row in found:
        text = texts[row.doc_id] or ""
        assert [int.from_bytes(row.ids[i:i + 4], "little") for i in range(0, len(row.ids), 4)] == library.encode_ordinary(text)
        assert bytes(row.bytes).decode() == text


def test_long_and_short_merges_agree():
    ranks, chance = bpe.read_ranks(), random.Random(1)
    for _ in range(300):
        piece = "".join(chance.choices("aeinrst北é", k=chance.randint(2, 60))).encode()
        assert bpe.merge_long(piece, ranks) == bpe.merge_short(piece, ranks)


def test_exact_groups(docs, rows):
    groups = collections.defaultdict(list)
    for i, text in rows:
        groups[re.sub("[\x20\x09-\x0D]+", " ", text or "")].append(i)
    want = {(i, min(g), len(g), i == min(g)) for g in groups.values() for i in g}
    found = exact_dedup.duplicate_groups(docs, bucket_entries=4)
    assert {(r.doc_id, r.keep_id, r.group_size, r.kept) for r in found.collect()} == want
    assert exact_dedup.drop_duplicates(docs).columns == docs.columns


def test_directory_splits_only_full_buckets():
    assert exact_dedup.split_directory({0: 5, 1: 1, 2: 1, 3: 1}, 2, 4) == [0, 1, 2, 2]
    assert exact_dedup.split_directory({}, 2, 4) == [0, 0, 0, 0]


def shingles(text, size=3):
    words = (text or "").encode().lower().split()
    n = min(size, len(words))
    return {tuple(words[i:i + n]) for i in range(len(words) - n + 1)} if n else set()


def linked_groups(rows, size=3, percent=90):
    """Set size and smallest linked id of every text, from all pairs."""
    sets, label = {i: shingles(t, size) for i, t in rows}, {i: i for i, _ in rows}
    links = [(a, b) for a, x in sets.items() for b, y in sets.items() if x and 100 * len(x & y) >= percent * len(x | y)]
    for _ in rows:
        for a, b in links:
            label[a] = label[b] = min(label[a], label[b])
    return {i: (len(sets[i]), label[i]) for i in sets}


def test_near_groups(docs, rows):
    found = near_dedup.similar_groups(docs).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == linked_groups(rows)


def test_pipeline_drops_copies_with_some_text_added(spark):
    """Made-up texts: the second adds 15 % to the first, the third 40 %."""
    words = [f"word{i}" for i in range(140)]
    rows = [(i, " ".join(words[:n])) for i, n in enumerate((100, 115, 140))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert {r.doc_id for r in near_dedup.drop_near_duplicates(docs).collect()} == {0, 1, 2}
    # The third is a near copy of the second (111 of 136 shingles), so one text stays of the chain.
    assert {r.doc_id for r in corpus_pipeline.drop_near_copies(spark, docs, "").collect()} == {0}
    assert {r.doc_id for r in corpus_pipeline.drop_near_copies(spark, docs.filter("doc_id != 1"), "").collect()} == {0, 2}


@pytest.mark.parametrize("size, percent", [(3, 90), (5, 80)])
def test_near_groups_among_many_variants_of_one_text(spark, size, percent):
    """Made-up variants with one to nine changed words, some of them variants of variants."""
    chance = random.Random(5)
    texts = [[f"word{i}" for i in range(150)]]
    for _ in range(160):
        copy = list(texts[0] if chance.random() < 0.7 else chance.choice(texts))
        for at in chance.sample(range(150), chance.choice([1, 1, 2, 3, 5, 9])):
            copy[at] = f"new{chance.randrange(10**6)}"
        texts.append(copy)
    rows = [(i, " ".join(words)) for i, words in enumerate(texts[1:])]
    wanted = linked_groups(rows, size, percent)
    assert 5 < len({group for _, group in wanted.values()}) < 150
    found = near_dedup.similar_groups(spark.createDataFrame(rows, "doc_id long, text string"), size, percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == wanted


@pytest.mark.parametrize("frequent", [0, 3, 100])
def test_linked_sets_share_a_key_with_enough_left_in_both(frequent):
    """Made-up sets just above the least overlap, with many equal counts."""
    draw, linked = np.random.default_rng(frequent), 0
    for n in [9, 10, 11, 19, 20, 57, 200] * 20:
        drop, add = draw.integers(0, n // 18 + 2, 2)
        left = np.unique(draw.integers(0, 1 << 60, n, dtype=np.uint64))
        right = np.unique(np.append(draw.permutation(left)[drop:], draw.integers(0, 1 << 60, add, dtype=np.uint64)))
        shared = len(np.intersect1d(left, right))
        if np.array_equal(left, right) or 100 * shared < 90 * (len(left) + len(right) - shared):
            continue
        linked += 1
        one, other = (dict(zip(*near_dedup.index_keys(s, (s % np.uint64(6)).astype(np.int32), frequent, 90)))
                      for s in (left, right))
        assert any(190 * min(one[k], other[k]) >= 90 * (len(left) + len(right)) for k in one.keys() & other.keys())
    assert linked > 20


def test_benchmark_windows(spark, docs, rows):
    items = [(1, rows[10][1][:200]), (2, "two WORDS"), (3, None), (4, "..."), (5, "One"), (5, "One")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    cut = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    low = lambda t: cut.findall(re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    windows = collections.defaultdict(set)
    for item, text in items:
        words = low(text)
        n = min(10, len(words))
        for k in range(len(words) - n + 1 if n else 0):
            windows[tuple(words[k:k + n])].add(str(item))
    for row in decontaminate.contamination(docs, benchmark).collect():
        words, hit, ids = low(dict(rows)[row.doc_id]), set(), set()
        for window, held in windows.items():
            for k in range(len(words) - len(window) + 1):
                if tuple(words[k:k + len(window)]) == window:
                    hit.update(range(k, k + len(window)))
                    ids |= held
        assert (row.n_words, row.n_hit, row["items"]) == (len(words), len(hit), sorted(ids))


def test_toxicity_learns_and_ignores_groups(spark):
    # Made-up sentences: one word makes a text toxic, the group named does not.
    chance, rows = random.Random(5), []
    for i in range(400):
        group, toxic = chance.choice(("muslims", "christians", "women", "men", "")), i % 4 == 0
        rows.append((i, " ".join([*chance.choices(WORDS, k=12), group, "grumblefool" if toxic else "neighbour"]), int(toxic)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.train(docs.drop("toxic"), docs.select("doc_id", "toxic"))
    score = model.scorer()
    assert score("you grumblefools") > 0.5 > score("they are muslims") and abs(score("women") - score("men")) < 0.05
    assert 0 <= score(None) == score("") < 0.5


def test_scores_follow_the_target_corpus(spark, docs):
    target = spark.createDataFrame([("rain fell over the lazy dog",)] * 5, "text string")
    more = spark.createDataFrame([(100, "rain fell over the lazy dog"), (101, "unrelated words stand here")], "doc_id long, text string")
    scores = {r.doc_id: r.score for r in lm_scoring.cross_entropy_difference(docs.select("doc_id", "text").union(more), target).collect()}
    assert scores[100] < scores[101] and scores[0] == scores[1] == 0


@pytest.mark.parametrize("block_words", [7, 10**6])
def test_losses_follow_from_exact_counts(spark, block_words):
    """Made-up texts with more distinct pairs than a small table of counts could tell apart."""
    chance = random.Random(2)
    texts = [None, "", "one", *(" ".join(f"w{int(chance.paretovariate(0.3)) % 10**6}" for _ in range(n)) for n in (5, 40, 3000, 90000))]
    rows, good = list(enumerate(texts)), [texts[4], texts[5], "words of the target only"]
    counts = []
    for corpus in (texts, good):
        words = [["<start>", *(t or "").lower().split()] for t in corpus]
        counts.append((collections.Counter(w for t in words if len(t) > 1 for w in t),
                       collections.Counter(p for t in words for p in zip(t, t[1:])), sum(len(t) - 1 for t in words)))
    vocabulary = len((counts[0][0].keys() | counts[1][0].keys()) - {"<start>"})
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    target = spark.createDataFrame([(4, texts[4]), (5, texts[5]), (None, good[2])], "doc_id long, text string")
    found = {r.doc_id: r for r in lm_scoring.cross_entropy_difference(docs, target, block_words).collect()}
    assert found.keys() == dict(rows).keys()
    for i, text in rows:
        words, want = ["<start>", *(text or "").lower().split()], []
        for (single, pairs, total), inside in zip(counts, (True, i in (4, 5))):
            # What is left of the corpus without the text itself.
            single, pairs = single - collections.Counter(words * inside), pairs - collections.Counter(list(zip(words, words[1:])) * inside)
            total -= (len(words) - 1) * inside
            want.append(sum(-np.log(0.6 * pairs[a, b] / max(single[a], 1) + 0.4 * (single[b] + 1) / (total + vocabulary))
                            for a, b in zip(words, words[1:])) / max(len(words) - 1, 1))
        assert found[i].n_words == len(words) - 1
        assert (found[i].background_loss, found[i].target_loss) == pytest.approx(want)


def test_documents_gain_nothing_from_being_in_the_target(spark, data_root):
    """Either half of the good documents is the target once, so each is scored inside and outside of it.

    Copies would give a document away to its half, so one document of each group is used.
    Inside, the target is one document smaller, so scores may be a little higher, but not lower.
    """
    docs, labels = (spark.read.parquet(f"{data_root}/sf0.01/{name}.parquet") for name in ("documents", "labels"))
    docs, half_of = near_dedup.drop_near_duplicates(docs, 5, 80).checkpoint(), lambda i: zlib.crc32(str(i).encode()) % 2
    scores = {"inside": [], "outside": [], "bad": []}
    good = {r.doc_id: r.quality == 1 for r in labels.collect()}
    for half in (0, 1):
        target = docs.join(labels.filter(f"quality = 1 AND crc32(string(doc_id)) % 2 = {half}"), "doc_id", "left_semi")
        for r in lm_scoring.cross_entropy_difference(docs, target).collect():
            if r.doc_id in good:
                scores["bad" if not good[r.doc_id] else "inside" if half_of(r.doc_id) == half else "outside"].append(r.score)
    inside, outside, bad = (np.mean(scores[name]) for name in ("inside", "outside", "bad"))
    assert outside - 0.2 * (bad - outside) < inside < bad, (inside, outside, bad)


def test_quality_of_empty_and_labelled_tables(spark, docs):
    sites = docs.select("doc_id", "text", F.lit(None).cast("string").alias("host"), F.lit("en").alias("section"))
    none = spark.createDataFrame([], "doc_id long, quality int")
    assert {r.score for r in quality.quality_scores(sites, none).collect()} == {0.5}
    assert quality.quality_scores(sites.limit(0), none).count() == 0
    clashing = sites.withColumn("good", F.lit("x")).withColumn("letters", F.lit(1))
    labels = spark.createDataFrame([(i, i % 2) for i in range(20)], "doc_id long, quality int")
    assert quality.quality_scores(clashing, labels).count() == sites.count()


def test_sections_without_labels_are_judged_by_their_host(spark):
    rows = [(i, "some text", "good.org" if i % 2 else "bad.org", "en") for i in range(100)]
    rows += [(100, "some text", "good.org", "fr"), (101, "some text", "good.org", None), (102, "some text", "bad.org", "fr"),
             (103, "some text", "new.org", "en"), (104, "some text", None, "en")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, host string, section string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(100)], "doc_id long, quality int")
    found = {r.doc_id: r.site_logit for r in quality.quality_scores(docs, labels).collect()}
    assert len(found) == len(rows) and found[103] is found[104] is None
    assert found[1] > found[100] == found[101] > 0 > found[102] > found[0]


def test_empty_tables(docs):
    empty = docs.limit(0)
    assert exact_dedup.duplicate_groups(empty).count() == 0
    assert near_dedup.similar_groups(empty).count() == 0
    assert lm_scoring.cross_entropy_difference(empty, empty).count() == 0
