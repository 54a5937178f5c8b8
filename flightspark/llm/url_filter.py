"""URL filter by listed rules and, for all other pages, by the host's reputation.

Pages with a known outcome are counted by host, registered domain and suffix.
The rate of bad pages of each level is a beta-binomial posterior whose prior
is the posterior of the level above, so a host with few pages is judged mostly
by its domain, and a new domain by its suffix.  A host is blocked when the
lower bound of its posterior is above the accepted rate.
"""

from __future__ import annotations

from pathlib import Path

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightspark.llm.words import lower_ascii

# Verdict, host and path of each rule; the longest rule that fits wins.
RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)

ACCEPTED_BAD_RATE = 0.5
# Standard deviations between a posterior's mean and the bound that is judged.
BOUND_WIDTH = 1.645
LEAST_LETTERS = 0.6
LEAST_WORDS = 20

MARKUP = r"(?is)<script\b.*?</script\s*>|<style\b.*?</style\s*>|<!--.*?-->|<[^>]*>"


def url_host(url: Column) -> Column:
    """The part after the first ``://``, with A-Z in lower case; empty if there is none."""
    return lower_ascii(F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1))


def url_path(url: Column) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def fitting_rule(host: Column, path: Column, rules: tuple[tuple[str, str, str], ...]) -> Column:
    """``rule, verdict`` of the longest rule for the host or a parent of it; null without one.

    Of rules that are equally long, the last in order of text and verdict counts.
    """
    fits = [
        F.when(((host == name) | host.endswith(f".{name}")) & path.startswith(start), F.struct(
            F.lit(len(name + start)).alias("length"), F.lit(name + start).alias("rule"), F.lit(verdict).alias("verdict")))
        for verdict, name, start in rules
    ]
    none = F.lit(None).cast("struct<length:int,rule:string,verdict:string>")
    return F.greatest(none, none, *fits)


def page_outcomes(pages: DataFrame) -> DataFrame:
    """``host, bad``: a page is bad with few words or mostly other signs than letters."""
    text = F.trim(F.regexp_replace(F.regexp_replace(F.coalesce("html", F.lit("")), MARKUP, " "), r"\s+", " "))
    letters = F.length(F.regexp_replace(text, r"[^\p{L} ]", "")) / F.greatest(F.length(text), F.lit(1))
    words = F.size(F.split(text, " "))
    return pages.select(url_host(F.col("url")).alias("host"),
                        ((letters < LEAST_LETTERS) | (words < LEAST_WORDS)).cast("int").alias("bad"))


def read_suffixes() -> frozenset[str]:
    """The rules of several labels of the public suffix list, in Unicode and as they stand in encoded hosts."""
    lines = Path(__file__).with_name("public_suffixes.txt").read_text(encoding="utf-8").splitlines()
    rules = {line for line in lines if line and not line.startswith("//")}
    return frozenset(rules | {rule.encode("idna").decode() for rule in rules if not rule.isascii()})


def suffix_labels(labels: list[str], rules: frozenset[str]) -> int:
    """How many of a host's last labels are its public suffix: by an exception, else by the longest rule, else one."""
    for size in range(len(labels), 1, -1):
        name = ".".join(labels[-size:])
        if f"!{name}" in rules:
            return size - 1
        if name in rules or ".".join(["*", *labels[1 - size:]]) in rules:
            return size
    return 1


def with_domain(hosts: DataFrame) -> DataFrame:
    """Adds the public ``suffix`` of each host and its registered ``domain``, which has one label more."""
    rules = hosts.sparkSession.sparkContext.broadcast(read_suffixes())

    @F.pandas_udf("suffix string, domain string")
    def ends(names: pd.Series) -> pd.DataFrame:
        rows = []
        for name in names:
            labels = name.split(".")
            size = suffix_labels(labels, rules.value)
            rows.append((".".join(labels[-size:]), ".".join(labels[-size - 1:])))
        return pd.DataFrame(rows, columns=["suffix", "domain"], dtype=object)

    return hosts.withColumn("ends", ends("host")).select(*hosts.columns, "ends.suffix", "ends.domain")


def _shrunk(level: DataFrame, name: str, parent: Column) -> DataFrame:
    """Adds ``name``, the posterior mean, and ``strength``, the prior's weight in pages.

    The weight follows from how much the rates of the level differ beyond
    chance (method of moments).
    """
    rate = F.col("bad") / F.col("n")
    spread = level.agg(
        F.sum("bad").alias("bad"), F.sum("n").alias("n"), F.count("*").alias("groups"),
        (F.sum(F.col("n") * rate * rate) / F.sum("n")).alias("square")).select(
        (F.col("bad") / F.col("n")).alias("mean"), "square", (F.col("n") / F.col("groups")).alias("size")).first()
    mean = spread["mean"] or 0.0
    noise = mean * (1 - mean)
    between = max((spread["square"] or 0.0) - mean * mean - noise / max(spread["size"] or 1.0, 1.0), 1e-6)
    strength = min(max(noise / between - 1, 1.0), 1000.0)
    return level.withColumn("strength", F.lit(strength)).withColumn(
        name, (F.col("bad") + strength * parent) / (F.col("n") + strength))


def host_reputation(outcomes: DataFrame) -> DataFrame:
    """``host, bad_rate, lower_bound`` of every host with an outcome.

    ``outcomes`` has ``host`` and ``bad`` (0 or 1); rows with a null are ignored.
    """
    hosts = outcomes.dropna(subset=["host", "bad"]).groupBy("host").agg(F.sum("bad").alias("bad"), F.count("*").alias("n"))
    hosts = with_domain(hosts).checkpoint()
    total = hosts.agg((F.sum("bad") + 1) / (F.sum("n") + 2)).first()[0] or 0.5
    counted = [F.sum("bad").alias("bad"), F.sum("n").alias("n")]
    suffixes = _shrunk(hosts.groupBy("suffix").agg(*counted), "suffix_rate", F.lit(total)).select("suffix", "suffix_rate")
    domains = _shrunk(hosts.groupBy("domain", "suffix").agg(*counted).join(suffixes, "suffix"),
                      "domain_rate", F.col("suffix_rate")).select("domain", "domain_rate")
    judged = _shrunk(hosts.join(domains, "domain"), "bad_rate", F.col("domain_rate"))
    deviation = F.sqrt(F.col("bad_rate") * (1 - F.col("bad_rate")) / (F.col("n") + F.col("strength") + 1))
    return judged.select("host", "bad_rate", (F.col("bad_rate") - BOUND_WIDTH * deviation).alias("lower_bound"))


def judge_urls(pages: DataFrame, outcomes: DataFrame, rules: tuple[tuple[str, str, str], ...] = RULES) -> DataFrame:
    """``page_id, host, path, rule, verdict`` of every page.

    A null url or one without ``://`` has an empty host and path, which no rule
    fits.  Hosts without outcomes are allowed.
    """
    parts = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    found = parts.withColumn("found", fitting_rule(F.col("host"), F.col("path"), rules))
    blocked = F.coalesce(F.col("lower_bound") > ACCEPTED_BAD_RATE, F.lit(False))
    return found.join(host_reputation(outcomes), "host", "left").select(
        "page_id", "host", "path", F.col("found.rule").alias("rule"),
        F.coalesce("found.verdict", F.when(blocked, "block").otherwise("allow")).alias("verdict"), "bad_rate")
