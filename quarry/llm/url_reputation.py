"""URL verdicts: short hand-written rules first, then an empirical-Bayes reputation of the host.

Every fetched page has an outcome of its own: it is bad when little running text is left without
markup and navigation. Outcomes are counted for each host, registered domain and suffix. Every
level is a beta-binomial: its prior is centred on the level above, and is as strong as the spread of
outcomes at that level suggests. A host is blocked when the lower posterior bound of its share
of bad pages exceeds a limit, so that a few bad pages don't condemn it.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.shingles import WORD
from quarry.session import cut_lineage

Rules = list[tuple[str, str]]
_LEVELS = ("suffix", "domain", "host")
#: What is not running text: whole elements that hold none, comments and tags.
_MARKUP = r"(?is)<(script|style|nav|footer)\b.*?</\1\s*>|<!--.*?-->|<[^>]*>"
#: Labels that stand before a country code and register names below them, as in ``co.uk``.
_SECOND_LEVEL = ("ac", "co", "com", "edu", "gov", "net", "org")


def is_thin(html: Column, least: int = 50) -> Column:
    """1 for a page with under ``least`` words of running text, else 0; null for a null page."""
    return (F.regexp_count(F.regexp_replace(html, _MARKUP, " "), F.lit(WORD)) < least).cast("int")


def registered(host: Column) -> tuple[Column, Column]:
    """The registered domain of a host and the suffix below which it was registered; an address is both."""
    labels = F.split(host, r"\.")
    country = (F.length(F.element_at(labels, -1)) == 2) & F.try_element_at(labels, F.lit(-2)).isin(*_SECOND_LEVEL)
    below = F.when(F.coalesce(country, F.lit(False)), 2).otherwise(1)
    address = host.rlike(r"^[0-9.]+(:[0-9]+)?$|^\[")
    part = lambda n: F.when(address, host).otherwise(F.array_join(F.slice(labels, F.greatest(F.size(labels) - n + 1, F.lit(1)), n), "."))
    return part(below + 1), part(below)


def with_parts(pages: DataFrame) -> DataFrame:
    """``pages`` with ``host`` and ``path``; both are empty for a null url or one without ``://``."""
    whole = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    part = lambda i: F.coalesce(F.regexp_extract("url", whole, i), F.lit(""))
    return pages.withColumn("host", F.translate(part(1), string.ascii_uppercase, string.ascii_lowercase)).withColumn("path", part(2))


def ruled(host: Column, path: Column, rules: Rules) -> Column:
    """The longest fitting rule as ``struct(length, rule, verdict)``, or null.

    A rule ``net/es/`` fits the host ``net`` and its subdomains where the path starts with ``/es/``.
    ``rules`` is a short list of (verdict, rule) that is part of the plan.
    """
    fits = []
    for verdict, rule in rules:
        name, slash, rest = rule.partition("/")
        fit = ((host == name) | F.endswith(host, F.lit("." + name))) & F.startswith(path, F.lit(slash + rest))
        fits.append(F.when(fit, F.struct(F.lit(len(rule)).alias("length"), F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))))
    return F.array_max(F.array(*fits))


def host_reputation(outcomes: DataFrame, hosts: DataFrame, bound: float = 1.645) -> DataFrame:
    """``(host, bad_share, lower)`` for each row of ``hosts(host)`` from ``outcomes(host, bad)``.

    ``bad`` is 1 or 0. A host, domain or suffix without outcomes takes over what is known above it.
    """
    counted = outcomes.where("bad is not null").groupBy("host").agg(F.count("*").alias("n"), F.sum("bad").alias("k"))
    rows = hosts.join(counted, "host", "left").fillna(0, ["n", "k"])
    rows = cut_lineage(rows.withColumns(dict(zip(("domain", "suffix"), registered(F.col("host"))))))
    # Above the suffix stand all pages; without any, good and bad are equally likely.
    everything = rows.agg(((F.sum("k") + 1) / (F.sum("n") + 2)).alias("mean"), (F.sum("n") + 2.0).alias("weight"))
    level = rows.select("suffix").distinct().join(F.broadcast(everything))
    for name, parent in zip(_LEVELS, (None, "suffix", "domain")):
        counts = rows.groupBy(*([parent] if parent else []), name).agg(F.sum("n").alias("n"), F.sum("k").alias("k"))
        # What the level above knows from others: its own pages must not count for a group twice.
        others = F.col("weight") - F.col("n")
        counts = counts.join(level, parent or name).withColumns({
            "mean": F.least(F.greatest((F.col("mean") * F.col("weight") - F.col("k")) / others, F.lit(1e-6)), F.lit(1 - 1e-6)), "weight": others})
        # Moments: how far shares lie from their prior mean beyond what chance explains.
        gap = F.sum(F.when(F.col("n") > 1, F.pow(F.col("k") / F.col("n") - F.col("mean"), 2) * F.col("n")))
        noise = F.sum(F.when(F.col("n") > 1, F.col("mean") * (1 - F.col("mean"))))
        extra = F.sum(F.when(F.col("n") > 1, F.col("mean") * (1 - F.col("mean")) * (F.col("n") - 1)))
        spread = F.least(F.greatest((gap - noise) / extra, F.lit(0.001)), F.lit(1 / 3))
        strength = counts.agg(F.coalesce(1 / spread - 1, F.lit(1.0)).alias("strength"))
        # A prior is no surer than what is known of the level above.
        prior = 1 / (1 / F.col("strength") + 1 / F.col("weight"))
        total = F.col("n") + prior
        level = cut_lineage(counts.join(F.broadcast(strength)).select(
            name, ((F.col("k") + F.col("mean") * prior) / total).alias("mean"), total.alias("weight")))
    deviation = F.sqrt(F.col("mean") * (1 - F.col("mean")) / (F.col("weight") + 1))
    return level.select("host", F.col("mean").alias("bad_share"), (F.col("mean") - bound * deviation).alias("lower"))


def judge_urls(pages: DataFrame, rules: Rules, limit: float = 0.5) -> DataFrame:
    """``(page_id, host, path, rule, verdict, bad_share)`` for every row of ``pages(page_id, url, html)``.

    Where no rule fits, the host's reputation decides, earned by the text on its pages. A null
    url, or one without ``://``, has an empty host; all such pages share a reputation. Rows that
    repeat a page_id are judged, and count, each. Pages without html have no outcome.
    """
    split = with_parts(pages.select("page_id", "url", is_thin(F.col("html")).alias("bad")))
    split = cut_lineage(split.withColumn("by", ruled(F.col("host"), F.col("path"), rules)).drop("url"))
    known = cut_lineage(host_reputation(split.select("host", "bad"), split.select("host").distinct()))
    method = F.when(F.col("lower") > limit, "block").otherwise("allow")
    return split.join(known, "host", "left").select(
        "page_id", "host", "path", F.col("by.rule").alias("rule"), F.coalesce("by.verdict", method).alias("verdict"), "bad_share")
