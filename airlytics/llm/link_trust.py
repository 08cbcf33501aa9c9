"""URL filtering by rules, and by trust and distrust that spread over the link graph.

A rule allows or blocks a host with its subdomains under a path; the longest
rule that fits a URL decides. Hosts of URLs that no rule fits are judged by
their links: trust starts at hosts with allowed pages and follows links, for a
trusted host rarely links to a bad one. Distrust starts at hosts with blocked
pages and goes against the links, for who links to a bad host is suspect. Both
are personalised PageRank over the edges between hosts.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airlytics.llm.tables import written

# A link's target host in a page's HTML.
_LINK = r"""(?i)\b(?:href|src)\s*=\s*["']?\s*(?:https?:)?//([^/?#"'\s>]+)"""
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class Rule:
    """``verdict`` (allow or block) for ``host`` and its subdomains where the path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"


def host_of(url: Column) -> Column:
    return F.translate(F.coalesce(F.regexp_extract(url, r"://([^/?#]*)", 1), F.lit("")), _UPPER, _LOWER)


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, r"://[^/?#]*([^?#]*)", 1), F.lit(""))


def fitting_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """struct(rule, verdict) of the longest rule that fits, or null."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: (len(r.host + r.path), r.host, r.path)):
        fits = ((host == rule.host) | host.endswith(f".{rule.host}")) & path.startswith(rule.path)
        answer = F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict"))
        found = F.when(fits, answer).otherwise(found)
    return found


def host_edges(pages: DataFrame) -> DataFrame:
    """Links between different hosts (source, target) with the share of the source's links each takes."""
    linked = pages.where(F.col("html").contains("//")).select(
        F.col("host").alias("source"), F.explode(F.regexp_extract_all("html", F.lit(_LINK), F.lit(1))).alias("target")
    )
    edges = linked.select("source", F.translate("target", _UPPER, _LOWER).alias("target")).where("source <> target")
    edges = edges.where("source <> ''").groupBy("source", "target").agg(F.count("*").alias("links"))
    return edges


def spread(edges: DataFrame, seeds: DataFrame, damping: float = 0.85, least: float = 1e-6) -> DataFrame:
    """Personalised PageRank: host and rank, from ``seeds`` (host, weight) over ``edges`` (source, target, links).

    Only what is new moves on: each round passes the last round's mass to the
    targets, until less than ``least`` of the mass is on its way. ``damping`` is
    below 1 and takes its part of the mass in every round, so this ends.
    """
    out = edges.groupBy("source").agg(F.sum("links").alias("all_links"))
    shares = written(edges.join(out, "source").select("source", "target", (F.col("links") / F.col("all_links")).alias("share")))
    total = seeds.agg(F.sum("weight")).first()[0] or 1.0
    moving = written(seeds.select("host", (F.col("weight") / total).alias("mass")))
    ranks = moving
    while True:
        moving = (
            moving.join(shares, moving.host == shares.source)
            .groupBy(F.col("target").alias("host"))
            .agg((damping * F.sum(F.col("mass") * F.col("share"))).alias("mass"))
        )
        moving = written(moving)
        if (moving.agg(F.sum("mass")).first()[0] or 0.0) < least:
            break
        ranks = written(ranks.unionByName(moving).groupBy("host").agg(F.sum("mass").alias("mass")))
    return ranks.select("host", ((1 - damping) * F.col("mass")).alias("rank"))


def judge_urls(pages: DataFrame, rules: Sequence[Rule], most_distrust: float = 1.0) -> DataFrame:
    """Verdict on every page's URL: page_id, host, path, rule, verdict, trust, distrust.

    ``pages`` needs page_id, url and html; other columns are ignored. Where no
    rule fits, a host is blocked if its distrust is above ``most_distrust``
    times its trust; hosts that neither reaches are allowed. A null URL or one
    without ``://`` has an empty host and path and is allowed. Null HTML has no
    links; repeated rows are judged each; an empty table gives an empty result.
    """
    parsed = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"), "html")
    parsed = parsed.withColumn("fits", fitting_rule(F.col("host"), F.col("path"), rules))
    edges = written(host_edges(parsed))
    seeds = parsed.where("fits is not null").groupBy("host").agg(
        F.sum((F.col("fits.verdict") == "allow").cast("double")).alias("allowed"),
        F.sum((F.col("fits.verdict") == "block").cast("double")).alias("blocked"),
    )
    seeds = written(seeds)
    trust = spread(edges, seeds.where("allowed > 0").select("host", F.col("allowed").alias("weight")))
    backwards = edges.select(F.col("target").alias("source"), F.col("source").alias("target"), "links")
    distrust = spread(backwards, seeds.where("blocked > 0").select("host", F.col("blocked").alias("weight")))
    hosts = trust.withColumnRenamed("rank", "trust").join(distrust.withColumnRenamed("rank", "distrust"), "host", "full")
    judged = parsed.drop("html").join(written(hosts), "host", "left").fillna(0.0, ["trust", "distrust"])
    by_links = F.when((F.col("distrust") > most_distrust * F.col("trust")) & (F.col("host") != ""), "block").otherwise("allow")
    return judged.select(
        "page_id",
        "host",
        "path",
        F.col("fits.rule").alias("rule"),
        F.coalesce("fits.verdict", by_links).alias("verdict"),
        "trust",
        "distrust",
    )
