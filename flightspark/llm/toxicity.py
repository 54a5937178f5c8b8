"""A toxicity classifier that does not react to which group a text mentions.

The model is a logistic regression over the distinct words of a text and
their first letters, so that inflected and made-up forms of an insult count
too.  Labelled texts that mention a group are compared with copies in which
another group of the same kind takes its place; training penalises the squared
difference of the two scores, which keeps neutral mentions from raising one.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flightspark.llm.storage import use_short_batches

# Terms of one line are exchanged for each other.
IDENTITY_TERMS = (
    ("women", "men"),
    ("woman", "man"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists"),
    ("black", "white", "asian", "latino", "arab"),
    ("gay", "straight", "lesbian", "bisexual", "transgender"),
    ("african", "european", "american", "mexican", "chinese", "indian"),
    ("immigrants", "refugees", "natives"),
    ("old", "young"),
    ("disabled", "blind", "deaf"),
)

# Labelled texts that the fit reads at most, about; more are thinned out by a
# hash of their id.
TRAINING_TEXTS = 12_000
FEATURES = 3_000
MIN_TEXTS = 4
PREFIXES = (4, 5, 6)
# Words whose features a scorer remembers; those of others are found again each time.
KNOWN_WORDS = 150_000

_WORD = re.compile(r"[^\W\d_]+")


def word_features(word: str) -> list[str]:
    return [word, *(f"{word[:n]}-" for n in PREFIXES if len(word) >= n)]


@dataclass(frozen=True)
class ToxicityModel:
    weights: dict[str, float]
    bias: float

    def scorer(self):
        """A function from a text to its score between 0 and 1."""
        weights = self.weights

        class Known(dict):
            def __missing__(self, word: str) -> tuple[str, ...]:
                found = tuple(f for f in word_features(word) if f in weights)
                if len(self) < KNOWN_WORDS:
                    self[word] = found
                return found

        known = Known()

        def score(text: str | None) -> float:
            active: set[str] = set()
            for word in set(_WORD.findall((text or "").lower())):
                active.update(known[word])
            return float(1 / (1 + np.exp(-np.clip(self.bias + sum(weights[f] for f in active), -30, 30))))

        return score


def swapped(words: set[str]) -> set[str] | None:
    """The words with each identity term replaced by the next of its kind; None without any."""
    changes = {a: b for terms in IDENTITY_TERMS for a, b in zip(terms, terms[1:] + terms[:1]) if a in words}
    return {changes.get(word, word) for word in words} if changes else None


def fit(rows: np.ndarray, labels: np.ndarray, differences: np.ndarray, ridge: float = 1e-3,
        fairness: float = 1.0, steps: int = 400) -> np.ndarray:
    """Weights and, last, the bias.

    Minimises the mean log loss, ``ridge`` times the squared weights and
    ``fairness`` times the mean squared score difference of swapped texts, by
    accelerated gradient descent.  Both classes count alike.
    """
    n, k = rows.shape
    balance = np.where(labels > 0, 0.5 / max(labels.sum(), 1), 0.5 / max((1 - labels).sum(), 1)).astype(np.float32)
    step = 4.0 / max(1.0, float(balance @ np.einsum("ij,ij->i", rows, rows)) + 1)
    if len(differences):
        step = min(step, 1.0 / (fairness * float(np.einsum("ij,ij->i", differences, differences).max()) + 1))
    at = ahead = np.zeros(k + 1, np.float32)
    for t in range(steps):
        error = balance * (1 / (1 + np.exp(-np.clip(rows @ ahead[:k] + ahead[k], -30, 30))) - labels)
        slope = np.append(error @ rows + ridge * ahead[:k], error.sum())
        if len(differences):
            slope[:k] += fairness * ((differences @ ahead[:k]) @ differences) / len(differences)
        new = (ahead - step * slope).astype(np.float32)
        ahead = (new + t / (t + 3) * (new - at)).astype(np.float32)
        at = new
    return at


def train(docs: DataFrame, labels: DataFrame, texts: int = TRAINING_TEXTS, features: int = FEATURES) -> ToxicityModel:
    """Fit on about ``texts`` of the labelled documents at most.

    ``labels`` has ``doc_id`` and ``toxic``; rows with a null in either, and
    documents without a label, are not used.  Without labelled documents every
    score is 0, and with one class only it is that class.
    """
    use_short_batches(docs.sparkSession)
    labelled = labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")).dropna().dropDuplicates(["doc_id"])
    share = min(1.0, texts / max(1, labelled.count()))
    sample = labelled.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < int(share * (1 << 20)))

    @F.pandas_udf("array<string>")
    def words(batch: pd.Series) -> pd.Series:
        return pd.Series([sorted(set(_WORD.findall((text or "").lower()))) for text in batch], dtype=object)

    @F.pandas_udf("array<string>")
    def expanded(batch: pd.Series) -> pd.Series:
        return pd.Series([sorted({f for word in found for f in word_features(word)}) for found in batch], dtype=object)

    rows = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("toxic", words("text").alias("words"))
    rows = rows.checkpoint()
    counts = rows.select("toxic", F.explode(expanded("words")).alias("feature")).groupBy("feature").agg(
        F.sum("toxic").alias("toxic"), F.count("*").alias("n")).filter(F.col("n") >= MIN_TEXTS)
    total = rows.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    if total[1] in (0, total[0]):
        return ToxicityModel({}, 30.0 if total[1] else -30.0)
    expected = F.col("n") * (total[1] / total[0])
    surprise = (F.col("toxic") - expected) ** 2 / expected
    kept = [r.feature for r in counts.orderBy(surprise.desc(), "feature").limit(features).select("feature").collect()]
    terms = {f for group in IDENTITY_TERMS for term in group for f in word_features(term)}
    names = list(dict.fromkeys([*kept, *sorted(terms)]))
    index = {name: i for i, name in enumerate(names)}

    def positions(found: set[str]) -> list[int]:
        return sorted({index[f] for word in found for f in word_features(word) if f in index})

    def active(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [set(row) for row in batch["words"]]
            other = [swapped(row) for row in found]
            yield pd.DataFrame({"toxic": batch["toxic"], "active": [positions(row) for row in found],
                                "swapped": [None if row is None else positions(row) for row in other]})

    data = rows.mapInPandas(active, "toxic int, active array<int>, swapped array<int>").collect()  # ``texts`` rows
    matrix = np.zeros((len(data), len(names)), np.float32)
    for i, row in enumerate(data):
        matrix[i, row.active] = 1
    with_terms = [i for i, row in enumerate(data) if row.swapped is not None]
    changes = matrix[with_terms]
    for change, i in zip(changes, with_terms):
        change[data[i].swapped] -= 1
    toxic = np.array([row.toxic for row in data], np.float32)
    del data
    solved = fit(matrix, toxic, changes)
    return ToxicityModel({name: float(w) for name, w in zip(names, solved) if abs(w) > 1e-4}, float(solved[-1]))


def toxicity_score(text: Column, model: ToxicityModel) -> Column:
    """The score of each whole text, from 0 to 1; null and empty texts get the
    score of a text without known words."""
    spark = SparkSession.active()
    use_short_batches(spark)
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        one = shared.value.scorer()
        for texts in batches:
            yield pd.Series([one(text) for text in texts], dtype=float)

    return score(text)
