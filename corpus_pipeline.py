"""From raw documents to tokenised training data, stage by stage.

Each stage takes the documents that its predecessor kept, and its result is
written and read again, so a lost executor or a stopped run costs one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightspark.llm import bpe, decontaminate, exact_dedup, near_dedup, toxicity
from flightspark.llm.storage import shared_folder
from flightspark.tables import read_table

# Documents that score at least this are toxic.
TOXIC_FROM = 0.3

# Near copies share at least this percentage of their shingles of so many words.
NEAR_COPY_WORDS = 5
NEAR_COPY_PERCENT = 80


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that the classifier, learnt from all labels, finds toxic."""
    model = toxicity.train(docs, read_table(spark, sf_dir, "labels"))
    return docs.filter(toxicity.toxicity_score(F.col("text"), model) < TOXIC_FROM)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each text, whatever its white space."""
    return exact_dedup.drop_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return near_dedup.drop_near_duplicates(docs, NEAR_COPY_WORDS, NEAR_COPY_PERCENT)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that hold a passage of a benchmark item."""
    return decontaminate.remove_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every text, and whether they decode to the same bytes."""
    ranks = bpe.read_ranks()
    encoded = docs.select("doc_id", "lang", "source", "text", bpe.encode_text(F.col("text"), ranks).alias("token_ids"))
    same = bpe.decode_tokens(F.col("token_ids"), ranks) == F.coalesce("text", F.lit("")).cast("binary")
    return encoded.select("doc_id", "lang", "source", bpe.token_count(F.col("token_ids")).alias("n_tokens"),
                          "token_ids", same.alias("lossless"))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_exact_copies),
    ("near dedup", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("byte-level BPE", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = read_table(spark, sf_dir, "documents")
    folder = shared_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
