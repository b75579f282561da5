"""URL decisions by host rules, and by trust that spreads over links where no rule fits.

The share of allowed among a host's pages under rules seeds its trust, that of blocked its distrust.
Personalised PageRank carries trust along the links between hosts and distrust against them,
since a host is answerable for what it links to.  A host with clearly more distrust than trust is
blocked.  Everything is built-in DataFrame operations.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.common import Latest, saved

DAMPING = 0.85
TOLERANCE = 1e-6  # share of a host's rank that a round may still bring when ranks count as settled
THRESHOLD = 0.75  # share of distrust in a host's total from which on it is blocked


@dataclass(frozen=True)
class Rule:
    """Applies to a host and all its subdomains, on paths that start with ``path``."""

    allow: bool
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z lower-cased."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    capitals = "".join(map(chr, range(ord("A"), ord("Z") + 1)))
    return F.coalesce(F.translate(host, capitals, capitals.lower()), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: tuple[Rule, ...]) -> Column:
    """``struct(rule, allow)`` of the longest rule that fits, else null; of equally long ones the
    first."""
    found = F.lit(None)
    for rule in sorted(rules, key=lambda r: len(r.name)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        value = F.struct(F.lit(rule.name).alias("rule"), F.lit(rule.allow).alias("allow"))
        found = F.when(fits, value).otherwise(found)
    return found


def host_links(pages: DataFrame) -> DataFrame:
    """``(source, target, n)``: the number of links between each two different hosts.  ``pages`` has
    ``host`` and ``html``.  A link tag ends at the next ``<``, also if it is never closed."""
    urls = F.regexp_extract_all("html", F.lit(r"""(?i)<a\s[^<>]*?href\s*=\s*["']?((?:https?:)?//[^\s"'>]+)"""), 1)
    return (
        pages.select(F.col("host").alias("source"), F.explode(urls).alias("url"))
        .select("source", host_of(F.regexp_replace("url", "^(https?:)?//", "x://")).alias("target"))
        .where("source != '' AND target != '' AND source != target")
        .groupBy("source", "target")
        .agg(F.count("*").alias("n"))
    )


def spread(links: DataFrame, seeds: DataFrame, rounds: int | None = None) -> DataFrame:
    """Personalised PageRank ``(host, rank)`` from ``seeds(host, seed)`` over ``links``.

    A host hands its rank on in proportion to its links.  What a host has been brought and not handed on
    yet waits until it exceeds ``TOLERANCE`` of the host's own rank, so that hosts far from the seeds are
    as exact as near ones, and a round only follows the links of hosts that still change.  It ends when
    no host does, or after ``rounds``.  The last round's ranks are a table in the shared checkpoint folder."""
    start = F.col("seed") * (1 - DAMPING)
    ranks = seeds.select("host", start.alias("rank"), start.alias("brought"))
    totals = links.groupBy("source").agg(F.sum("n").alias("total"))
    weighted = saved(links.join(totals, "source").select("source", "target", F.expr("n / total AS weight")), "links")
    unsettled = F.col("brought") > TOLERANCE * F.col("rank")
    left, latest = 0 if weighted.isEmpty() else rounds, Latest("ranks")
    while left != 0 and not ranks.where(unsettled).isEmpty():
        share = F.col("brought") * F.col("weight") * DAMPING
        moved = ranks.where(unsettled).join(weighted, ranks["host"] == weighted["source"]).select(
            F.col("target").alias("host"), share.alias("rank"), share.alias("brought")
        )
        both = ranks.withColumn("brought", F.when(unsettled, 0.0).otherwise(F.col("brought"))).unionByName(moved)
        ranks = latest.save(both.groupBy("host").agg(F.sum("rank").alias("rank"), F.sum("brought").alias("brought")))
        left = None if left is None else left - 1
    return ranks.select("host", "rank")


def judge(pages: DataFrame, rules: tuple[Rule, ...], rounds: int | None = None) -> DataFrame:
    """``page_id, host, path, rule, verdict, trust, distrust`` for every row of ``pages``.

    A null url or one without ``://`` has an empty host and path, which no rule fits; such pages
    and hosts that neither trust nor distrust reaches are allowed.  A null html has no links.
    """
    found = pages.select(
        pages["page_id"], host_of(pages["url"]).alias("host"), path_of(pages["url"]).alias("path"),
        pages["html"].alias("html"),
    ).withColumn("found", matching_rule(F.col("host"), F.col("path"), rules))
    seeds = saved(
        found.where("host != '' AND found IS NOT NULL")
        .groupBy("host")
        .agg(F.avg(F.expr("IF(found.allow, 1.0D, 0.0D)")).alias("allowed")),
        "url-seeds",
    )
    links = saved(host_links(found.select("host", "html")), "url-links")
    back = links.select(F.col("target").alias("source"), F.col("source").alias("target"), "n")
    trust = spread(links, seeds.select("host", F.col("allowed").alias("seed")).where("seed > 0"), rounds)
    distrust = spread(back, seeds.select("host", (1 - F.col("allowed")).alias("seed")).where("seed > 0"), rounds)
    hosts = trust.select("host", F.col("rank").alias("trust")).join(
        distrust.select("host", F.col("rank").alias("distrust")), "host", "full"
    ).na.fill(0.0)
    blocked = F.col("distrust") > THRESHOLD * (F.col("trust") + F.col("distrust"))
    allow = F.coalesce("found.allow", ~blocked, F.lit(True))
    return found.select("page_id", "host", "path", "found").join(hosts, "host", "left").select(
        "page_id", "host", "path", F.col("found.rule").alias("rule"),
        F.when(allow, "allow").otherwise("block").alias("verdict"), "trust", "distrust",
    )
