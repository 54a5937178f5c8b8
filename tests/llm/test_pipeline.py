"""Row filters with repeated rows and ids, and the corpus pipeline from end to end, on made-up rows."""

import random

import pandas as pd
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from flightspark.llm import decontaminate, exact_dedup, near_dedup, toxicity
from flightspark.llm.storage import BATCH_BYTES

ITEM = "alpha beta gamma delta epsilon zeta eta theta iota kappa"
SCHEMA = "doc_id long, text string, lang string, source string, mark string"


def test_filters_keep_one_row_of_each_text(spark):
    rows = [(0, "b"), (1, "a"), (1, "b"), (2, "c"), (2, "c"), (3, "c  d"), (3, "c d"), (None, "e"), (None, "e"), (None, "a")]
    docs = spark.createDataFrame([(i, t, "en", None, "x") for i, t in rows], SCHEMA)
    left = exact_dedup.drop_duplicates(docs)
    assert left.columns == docs.columns
    got = [(r.doc_id, " ".join(r.text.split())) for r in left.collect()]
    assert sorted(got, key=str) == [(0, "b"), (1, "a"), (2, "c"), (3, "c d"), (None, "e")]
    got = [(r.doc_id, " ".join(r.text.split())) for r in near_dedup.drop_near_duplicates(docs).collect()]
    assert sorted(got, key=str) == [(0, "b"), (1, "a"), (2, "c"), (3, "c d"), (None, "e")]


def test_only_contaminated_rows_go(spark):
    docs = spark.createDataFrame([(1, "clean", "en", "s", "x"), (1, f"so {ITEM} it is", "en", "s", "x"), (2, None, "en", "s", "x")], SCHEMA)
    benchmark = spark.createDataFrame([(1, ITEM)], "item_id long, text string")
    assert [(r.doc_id, r.text) for r in decontaminate.remove_contaminated(docs, benchmark).orderBy("doc_id").collect()] == [
        (1, "clean"), (2, None)]


def test_long_texts_reach_python_in_short_batches(spark):
    limit = "spark.sql.execution.arrow.maxBytesPerBatch"
    spark.conf.unset(limit)
    toxicity.toxicity_score(F.col("text"), toxicity.ToxicityModel({}, 0.0))

    @F.pandas_udf("long")
    def together(texts: pd.Series) -> pd.Series:
        return pd.Series([texts.str.len().sum()] * len(texts))

    texts = spark.range(0, 40, 1, 1).select(F.repeat(F.lit("word "), 100_000).alias("text"))
    assert texts.select(together("text").alias("n")).agg(F.max("n")).first()[0] <= BATCH_BYTES + 500_000
    spark.conf.set(limit, "1000")
    toxicity.toxicity_score(F.col("text"), toxicity.ToxicityModel({}, 0.0))
    assert spark.conf.get(limit).rstrip("b") == "1000"
    spark.conf.unset(limit)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Tables of 400 invented texts, a quarter of them marked by one word, with copies and a benchmark passage."""
    draw, root = random.Random(1), str(tmp_path_factory.mktemp("corpus"))
    words = [f"word{i}" for i in range(500)]
    texts = [" ".join([*draw.choices(words, k=60), *(["grumblefool"] * 3 if i % 4 == 0 else [])]) for i in range(400)]
    base = texts[1]
    texts += [base.replace(" ", "  "), base + " and a bit more", f"{texts[2]} {ITEM}", None, "", "short"]
    rows = [(i, text, "en", f"s{i % 3}", len(text or "")) for i, text in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{root}/documents.parquet")
    labels = [(i, 1, int(i % 4 == 0)) for i in range(400)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{root}/labels.parquet")
    spark.createDataFrame([(7, ITEM)], "item_id long, text string").write.parquet(f"{root}/benchmark.parquet")
    return root


def test_all_stages(spark, folder):
    found = corpus_pipeline.run(spark, folder)
    # Toxic texts go; so do the copies of text 1 (400, 401), the passage (402) and one of the two empty texts.
    assert {r.doc_id for r in found.collect()} == {i for i in range(400) if i % 4} | {403, 405}
    assert found.filter(~F.col("lossless")).count() == 0 and found.agg(F.min("n_tokens")).first()[0] == 0


def test_no_documents(spark, folder, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        spark.read.parquet(f"{folder}/{name}.parquet").limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
