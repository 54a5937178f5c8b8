"""Named queries over a data folder: each applies one operator to its whole table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightspark.llm import (
    bpe,
    collocations,
    decontaminate,
    exact_dedup,
    html_text,
    lm_scoring,
    near_dedup,
    quality,
    toxicity,
    url_filter,
    warc,
)
from flightspark.llm.storage import broadcast_if_small, shared_folder
from flightspark.tables import read_table

# Scores from here on count as toxic.
TOXIC_FROM = 0.3


def benchmark_decontamination(spark: SparkSession, root: str) -> DataFrame:
    """How much of each document lies inside ten-word windows of benchmark items."""
    found = decontaminate.contamination(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )


def bpe_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Token counts and digests of each document's token ids and decoded bytes."""
    ranks = bpe.read_ranks()
    encoded = read_table(spark, root, "documents").select("doc_id", bpe.encode_text(F.col("text"), ranks).alias("ids"))
    return encoded.select(
        "doc_id", bpe.token_count(F.col("ids")).alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(bpe.decode_tokens(F.col("ids"), ranks), 256).alias("decoded_sha256"),
    )


def exact_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """The document that stays for every document, by its normalised text."""
    groups = exact_dedup.duplicate_groups(read_table(spark, root, "documents"))
    return groups.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """The group of linked near copies of every document, named by its smallest id."""
    groups = near_dedup.similar_groups(read_table(spark, root, "documents"))
    return groups.select("doc_id", "n_shingles", "component_id")


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, learnt from three quarters of the labels."""
    docs, labels = read_table(spark, root, "documents"), read_table(spark, root, "labels")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(4)) == 2
    model = toxicity.train(docs, labels.filter(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity.toxicity_score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int"))


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether each page's url is allowed, by rule or by its host's reputation."""
    pages = read_table(spark, root, "pages")
    return url_filter.judge_urls(pages, url_filter.page_outcomes(pages))


def good_text_likeness(spark: SparkSession, root: str) -> DataFrame:
    """How much more each document reads like those labelled good than like all documents."""
    docs = read_table(spark, root, "documents")
    good = read_table(spark, root, "labels").filter("quality = 1").select("doc_id")
    return lm_scoring.cross_entropy_difference(docs, docs.join(broadcast_if_small(good), "doc_id", "left_semi"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality of each document; its source is the host and its language the section."""
    docs = read_table(spark, root, "documents").select(
        "doc_id", "text", F.col("source").alias("host"), F.col("lang").alias("section"))
    return quality.quality_scores(docs, read_table(spark, root, "labels"))


def main_texts(spark: SparkSession, root: str) -> DataFrame:
    """The article text of every page."""
    pages = read_table(spark, root, "pages")
    model = html_text.train(pages)
    found = pages.select("page_id", "url", html_text.main_text(F.col("html"), model).alias("text"))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Every page as its record tells it after the pages were written to web archives and read back."""
    pages, folder = read_table(spark, root, "pages"), shared_folder(spark, "archives")
    warc.write_archives(pages, folder)
    records = warc.read_archives(spark, folder, payloads=False)
    page, kept = (F.col(name).cast(pages.schema["page_id"].dataType).alias(name) for name in ("page_id", "refers_to"))
    return records.select(page, "payload_bytes", "payload_digest", "record_type", kept)


def phrase_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The phrases of each language whose words occur together most of the time."""
    return collocations.collocations(read_table(spark, root, "documents"))
