"""Document quality from the text and from the reputation of its site.

A logistic regression over simple traits of the text gives each document's own
evidence.  Labelled documents also tell how good a host and each of its
sections is; both rates are shrunk, a section's towards its host's and a
host's towards the global one, so sparse sites say little.  The site's log odds
against the global ones are added to the document's.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightspark.llm.storage import broadcast_if_small

# Labelled documents that count as much as a prior.
PRIOR_WEIGHT = 20.0
# How far the site's log odds count beside the document's own.
SITE_WEIGHT = 0.5
KEEP_FROM = 0.5

TRAITS = ("log_chars", "letters", "signs", "digits", "capitals", "word_length", "line_length", "repeated_lines", "repeated_words")


def with_traits(docs: DataFrame) -> DataFrame:
    """Numeric traits of each whole text; null counts as empty."""
    text = F.coalesce("text", F.lit(""))
    size = F.greatest(F.length(text), F.lit(1))

    def share(pattern: str) -> Column:
        return (F.length(text) - F.length(F.regexp_replace(text, pattern, ""))) / size

    lines, words = F.split(text, "\n"), F.split(text, r"\s+")
    return docs.select(
        *docs.columns, F.log1p(F.length(text)).alias("log_chars"), share(r"\p{L}+").alias("letters"),
        share(r"[^\p{L}\p{N}\s.,]+").alias("signs"), share(r"\p{N}+").alias("digits"), share(r"\p{Lu}+").alias("capitals"),
        F.log1p(F.length(text) / F.size(words)).alias("word_length"), F.log1p(F.length(text) / F.size(lines)).alias("line_length"),
        (1 - F.size(F.array_distinct(lines)) / F.size(lines)).alias("repeated_lines"),
        (1 - F.size(F.array_distinct(words)) / F.size(words)).alias("repeated_words"),
    )


def site_evidence(labelled: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``host, section, section_logit`` and ``host, host_logit``: shrunk log odds of a good document, less the global ones."""
    sections = labelled.groupBy("host", "section").agg(F.sum("good").alias("good"), F.count("*").alias("n")).checkpoint()
    total = sections.agg((F.sum("good") + 1) / (F.sum("n") + 2)).first()[0] or 0.5

    def logit(rate: Column) -> Column:
        return F.log(rate / (1 - rate)) - F.log(F.lit(total / (1 - total)))

    host_rate = (F.sum("good") + PRIOR_WEIGHT * total) / (F.sum("n") + PRIOR_WEIGHT)
    hosts = sections.groupBy("host").agg(host_rate.alias("host_rate"))
    rate = (F.col("good") + PRIOR_WEIGHT * F.col("host_rate")) / (F.col("n") + PRIOR_WEIGHT)
    return (sections.join(hosts, "host").select("host", "section", logit(rate).alias("section_logit")),
            hosts.select("host", logit(F.col("host_rate")).alias("host_logit")))


def quality_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id, text_score, site_logit, score, keep`` of every document.

    ``docs`` has ``doc_id, text, host, section`` and ``labels`` has ``doc_id``
    and ``quality`` (1 for good).  A section without labels, or a null one, is
    judged by its host; unlabelled and null hosts add nothing.  Other columns are ignored.
    Labels of one class only, or none, leave the text score at their share.
    """
    good = labels.select("doc_id", F.col("quality").cast("double").alias("good")).dropna().dropDuplicates(["doc_id"])
    traits = with_traits(docs.select("doc_id", "text", "host", "section")).drop("text").checkpoint()
    labelled = traits.join(good, "doc_id").checkpoint()
    assemble = VectorAssembler(inputCols=list(TRAITS), outputCol="traits", handleInvalid="keep")
    share = labelled.agg(F.avg("good")).first()[0]
    if share in (None, 0.0, 1.0):
        scored = traits.withColumn("text_score", F.lit(0.5 if share is None else min(max(share, 1e-6), 1 - 1e-6)))
    else:
        model = LogisticRegression(featuresCol="traits", labelCol="good", regParam=1e-3).fit(assemble.transform(labelled))
        scored = model.transform(assemble.transform(traits)).withColumn(
            "text_score", F.least(F.greatest(vector_to_array("probability")[1], F.lit(1e-6)), F.lit(1 - 1e-6)))
    own = F.log(F.col("text_score") / (1 - F.col("text_score")))
    both = 1 / (1 + F.exp(-(own + SITE_WEIGHT * F.coalesce("site_logit", F.lit(0.0)))))
    sections, hosts = site_evidence(labelled)
    placed = scored.join(broadcast_if_small(sections), ["host", "section"], "left").join(broadcast_if_small(hosts), "host", "left")
    return placed.withColumn("site_logit", F.coalesce("section_logit", "host_logit")).select(
        "doc_id", "text_score", "site_logit", both.alias("score"), (both >= KEEP_FROM).alias("keep"))
