"""Main text of web pages, by gradient-boosted trees over their block elements.

The trees tell how likely an element holds some of the article.  Decoding then
picks the most likely labels of the whole page under the rule that an element
outside the article has no part of it inside.

No page comes with labels, so the trees learn from pages that are laid out
anew: paragraphs of a bounded sample of the real pages are put into article
and frame elements of many kinds, in random order and nesting.
"""

from __future__ import annotations

import html as markup
import random
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flightspark.llm.dom import FEATURES, MARKS, Page

SAMPLE_PAGES = 400
LAYOUTS = 1_200
TREES = 20
DEPTH = 5

# Elements around or inside an article: possible tags, index of their marks, kind of filling.
FRAME = (
    (("nav", "div", "ul"), 1, "links"), (("header", "div"), 2, "short"), (("footer", "div"), 3, "short"),
    (("aside", "div", "section"), 4, "mixed"), (("div", "section", "dialog"), 5, "text"), (("div", "aside", "section"), 6, "text"),
    (("section", "div", "ol"), 7, "text"), (("form", "div"), 8, "short"), (("div", "ul"), 9, "links"),
)


@dataclass(frozen=True)
class Trees:
    """Boosted regression trees as arrays; row ``t`` of each belongs to tree ``t``."""
    feature: np.ndarray
    threshold: np.ndarray  # at a leaf, its weighted prediction
    left: np.ndarray
    right: np.ndarray

    def log_odds(self, rows: np.ndarray) -> np.ndarray:
        total = np.zeros(len(rows))
        for feature, threshold, left, right in zip(self.feature, self.threshold, self.left, self.right):
            at = np.zeros(len(rows), np.int64)
            for _ in range(DEPTH):
                inner = feature[at] >= 0
                lower = rows[np.arange(len(rows)), np.maximum(feature[at], 0)] <= threshold[at]
                at = np.where(inner, np.where(lower, left[at], right[at]), at)
            total += threshold[at]
        return 2 * total


def read_trees(description: str) -> Trees:
    """Trees from the text form that Spark prints of a boosted model."""
    trees: list[list[list[float]]] = []
    waiting: list[tuple[int, int]] = []  # branches that have no node yet: node and side
    weight = 1.0

    def add(node: list[float]) -> int:
        trees[-1].append(node)
        if waiting:
            parent, side = waiting.pop()
            trees[-1][parent][side] = len(trees[-1]) - 1
        return len(trees[-1]) - 1

    for line in map(str.strip, description.splitlines()):
        if found := re.match(r"Tree \d+ \(weight ([\d.eE+-]+)\)", line):
            trees.append([])
            waiting, weight = [], float(found[1])
        elif found := re.match(r"If \(feature (\d+) <= ([\d.eE+-]+)\)", line):
            at = add([int(found[1]), float(found[2]), 0, 0])
            waiting += [(at, 3), (at, 2)]
        elif found := re.match(r"Predict: ([\d.eE+-]+)", line):
            add([-1, weight * float(found[1]), 0, 0])
    table = np.zeros((4, len(trees), max(map(len, trees))))
    for t, nodes in enumerate(trees):
        table[:, t, :len(nodes)] = np.array(nodes).T
    return Trees(table[0].astype(np.int64), table[1], table[2].astype(np.int64), table[3].astype(np.int64))


def lay_out(texts: list[str], chance: random.Random) -> str:
    """A made-up page; what is not part of its article carries ``data-outside``."""
    def text(most: int = 10_000) -> str:
        return markup.escape(chance.choice(texts)[:most])

    def links() -> str:
        return "".join(f'<li><a href="/">{text(chance.randint(4, 30))}</a></li>' for _ in range(chance.randint(2, 9)))

    def named(tag: str, mark: int, likely: float) -> str:
        if chance.random() > likely:
            return tag
        words = chance.choice(MARKS[mark].split())
        return f'{tag} {chance.choice(("class", "id", "class"))}="{words}{chance.choice(("", "-box", "-list", " wide", "-1"))}"'

    def frame() -> str:
        tags, mark, filling = chance.choice(FRAME)
        tag = chance.choice(tags)
        inside = {
            "links": lambda: f"<ul>{links()}</ul>", "short": lambda: text(chance.randint(10, 120)),
            "mixed": lambda: f"<h3>{text(30)}</h3>" + chance.choice((f"<ul>{links()}</ul>", f"<p>{text(300)}</p>")),
            "text": lambda: "".join(f"<{t}>{text(chance.choice((60, 400, 2000)))}</{t}>" for t in chance.choices(("p", "div"), k=chance.randint(1, 4))),
        }[filling]()
        inside = chance.choice((inside, inside, f"<div>{inside}</div>", text(200)))
        always = tag in ("div", "section", "ul", "ol", "dialog")
        return f"<{named(tag, mark, 1.0 if always else 0.4)} data-outside>{inside}</{tag}>"

    def part() -> str:
        kind = chance.random()
        if kind < 0.72:
            return f"<p>{text(chance.choice((25, 80, 400, 5000)))}</p>"
        if kind < 0.80:
            return f"<h2>{text(50)}</h2>"
        if kind < 0.86:
            return "<ul>" + "".join(f"<li>{text(120)}</li>" for _ in range(chance.randint(2, 6))) + "</ul>"
        if kind < 0.90:
            return f"<blockquote><p>{text(300)}</p></blockquote>"
        if kind < 0.93:
            return f"<table><tr><td>{text(30)}</td><td>{text(30)}</td></tr></table>"
        if kind < 0.96:
            return f"<div>{text(500)}</div>"
        return f"<pre>{text(200)}</pre>" if kind < 0.98 else f"<figure><figcaption>{text(80)}</figcaption></figure>"

    body = [f"<p>{text()}</p>", *(part() for _ in range(chance.choice((0, 2, 6, 14, 30))))]
    if chance.random() < 0.4:
        body.insert(chance.randint(0, len(body)), frame())
    tag = chance.choice(("article", "article", "main", "div", "div", "section"))
    title = f"<h1>{text(60)}</h1>" if chance.random() < 0.8 else ""
    if title and chance.random() < 0.2:
        title = f"<header>{title}</header>"
    article = f"<{named(tag, 0, 0.4 if tag in ('article', 'main') else 0.9)}>{title}{''.join(body)}</{tag}>"
    for _ in range(chance.choice((0, 0, 1, 2))):
        article = f"<{named(chance.choice(('div', 'main', 'section')), 0, 0.3)}>{article}{frame() if chance.random() < 0.3 else ''}</div>"
    before, after = ("".join(frame() for _ in range(chance.randint(0, 4))) for _ in range(2))
    return f"<html><body>{before}{article}{after}</body></html>"


def labelled_elements(page: Page) -> list[int]:
    """1 for each element with article text in it, else 0."""
    labels = [0] * len(page.parents)
    outside = list(page.outside)
    for e in range(1, len(outside)):
        outside[e] |= outside[page.parents[e]]
    for element, _ in page.blocks:
        while not outside[element] and element >= 0 and not labels[element]:
            labels[element] = 1
            element = page.parents[element]
            if element < 0:
                break
    return labels


def train(pages: DataFrame, sample: int = SAMPLE_PAGES, layouts: int = LAYOUTS) -> Trees:
    """Fit the trees on ``layouts`` pages laid out from the text of ``sample`` real ones."""
    found = pages.select("html").dropna().limit(sample).collect()
    texts = [text for row in found for _, text in Page(row.html).blocks if len(text) > 20]
    texts = texts or ["The quick brown fox jumps over the lazy dog. " * 5]
    spark = pages.sparkSession
    shared = spark.sparkContext.broadcast(texts)

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            made = [Page(lay_out(shared.value, random.Random(int(seed)))) for seed in batch["id"]]
            yield pd.DataFrame({"label": [float(x) for page in made for x in labelled_elements(page)],
                                "row": [row for page in made for row in page.features()]})

    data = spark.range(0, layouts, 1, 4).mapInPandas(rows, "label double, row array<double>").checkpoint()
    fitted = GBTClassifier(labelCol="label", featuresCol="features", maxIter=TREES, maxDepth=DEPTH, stepSize=0.3, seed=1).fit(
        data.select("label", array_to_vector("row").alias("features")))
    return read_trees(fitted._call_java("toDebugString"))


def article_elements(parents: list[int], log_odds: np.ndarray) -> list[bool]:
    """The likeliest labels under which every element of the article lies in one, too."""
    gain = [float(x) for x in log_odds]
    for e in range(len(parents) - 1, 0, -1):
        gain[parents[e]] += max(gain[e], 0.0)
    kept = [gain[0] > 0]
    for e in range(1, len(parents)):
        kept.append(kept[parents[e]] and gain[e] > 0)
    return kept


def main_text(html: Column, trees: Trees) -> Column:
    """The article of each page: white space in a block becomes one space, and
    blocks are joined by line breaks.  Null and empty pages give an empty text."""
    shared = SparkSession.active().sparkContext.broadcast(trees)

    @F.pandas_udf("string")
    def extract(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            texts = []
            for source in batch:
                page = Page(source or "")
                kept = article_elements(page.parents, shared.value.log_odds(np.array(page.features()).reshape(-1, FEATURES)))
                texts.append("\n".join(text for element, text in page.blocks if kept[element]))
            yield pd.Series(texts, dtype=object)

    return extract(html)
