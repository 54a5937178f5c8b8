"""Collocations against a plain count over all phrases, on invented texts."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from flightspark.llm.collocations import Phrases, QuotientFilter, collocations

SCHEMA = "lang string, text string, n long, phrase string"


def plain_collocations(rows, least, top):
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    counts, totals = {}, Counter()
    for lang, text in rows:
        lang = lang or "und"
        for piece in re.split("[.,;:!?\n\v\f\r]", (text or "").translate(lower)):
            words = [w for w in re.split("[ \t]+", piece) if w]
            totals[lang] += len(words)
            for n in range(1, 5):
                counts.setdefault(lang, Counter()).update(tuple(words[i:i + n]) for i in range(len(words) - n + 1))
    found = []
    for lang, f in counts.items():
        phrases = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inside = {p[i:j] for p, a in phrases.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1)
                  if j - i < len(p) and 100 * a >= 80 * f[p[i:j]]}
        ranked = []
        for p, a in phrases.items():
            if p not in inside:
                score, k = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
                ranked.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(ranked)[:top], 1):
            found.append((lang, rank, phrase.decode(), -a, l, r, totals[lang], -score))
    return sorted(found)


@pytest.fixture(scope="module")
def rows():
    draw = random.Random(3)
    words = ["the", "The", "a", "new", "york", "times", "é", "É", " x", "z\x00", "of"] + [f"w{i}" for i in range(40)]
    joints = [" ", " ", " ", "  ", "\t", ". ", "\n", ",", "!?"]
    made = [(draw.choice(["en", "en", "fr", None, "und"]),
             "".join(draw.choice(["new york times", "in spite of the", draw.choice(words)]) + draw.choice(joints) for _ in range(draw.choice([1, 5, 60]))))
            for _ in range(500)]
    return made + [("en", None), ("en", ""), (None, " . "), ("es", "word"), ("en", "so it goes " * 20_000)] + [made[0]] * 40


@pytest.mark.parametrize("sizes", [{}, {"block_words": 5000, "range_entries": 4000, "fan_bits": 2}])
def test_equals_the_plain_version(spark, rows, sizes):
    docs = spark.createDataFrame([(*row, 1, "x") for row in rows], SCHEMA).repartition(3)
    got = sorted(tuple(r) for r in collocations(docs, least=5, top=60, **sizes).collect())
    assert got == plain_collocations(rows, 5, 60)


def test_filters_lose_nothing():
    draw = np.random.default_rng(1)
    for size in (2, 3, 4):
        phrases = Phrases(size, 23)
        words = draw.integers(1, 1 << 23, (size, 5000))
        high, low = phrases.pack(list(words))
        assert (phrases.unpack(high, low) == words.T).all()
        whole = QuotientFilter.of(np.tile(high, 3), np.tile(low, 3))
        again = QuotientFilter.merged(whole.split(phrases, 4), phrases, 4)
        assert (again.high == whole.high).all() and (again.low == whole.low).all() and (again.counts == whole.counts).all()
        assert whole.counts.sum() == 15_000


def test_empty_and_rare(spark):
    assert collocations(spark.createDataFrame([], SCHEMA)).count() == 0
    assert collocations(spark.createDataFrame([("en", "a rare phrase", 1, "x")], SCHEMA)).count() == 0
