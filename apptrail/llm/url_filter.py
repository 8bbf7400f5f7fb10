"""URL filters: explicit host and path rules, and trust spread over the links between hosts.

Pages that no rule covers are judged by their host. Trust starts at the hosts
of allowed pages and follows links; distrust starts at the hosts of blocked
pages and follows links backwards, because who links to bad hosts is suspect.
Trust is divided among the hosts that a host links to. Distrust is not divided:
each host takes it by the share of its own links that lead there, however many
others link there too. Both spread over the graph of hosts, so the work grows
with the number of distinct host pairs and not with the number of links. A host
is blocked if its distrust is above a floor and above its trust.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from apptrail.session import checkpoint_dir

#: (verdict, host and path). A rule fits a host and all its subdomains, for paths that start like its own.
RULES = [("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/")]
FOLLOW = 0.85
#: Least distrust that blocks a host, in shares of one seed host's start value.
FLOOR = 0.02
#: Ranks have settled when a step moves none by more than this.
SETTLED = FLOOR * (1 - FOLLOW) / 100

LINKED_HOST = r"""(?i)\shref\s*=\s*["']?\s*(?:[a-z][a-z0-9+.-]*:)?//([^/?#"'\s<>]+)"""
_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def url_host(url: Column) -> Column:
    """What follows the first `://`, up to `/`, `?` or `#`, with small letters; empty if there is none."""
    return F.translate(F.coalesce(F.regexp_extract(url, "://([^/?#]*)", 1), F.lit("")), _CAPITALS, _CAPITALS.lower())


def url_path(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: list[tuple[str, str]]) -> tuple[Column, Column]:
    """The longest fitting rule and its verdict; null where none fits."""
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for says, r in sorted(rules, key=lambda x: (len(x[1]), x[1])):
        domain, slash, rest = r.partition("/")
        fits = ((host == domain) | host.endswith("." + domain)) & path.startswith(slash + rest)
        rule, verdict = F.when(fits, r).otherwise(rule), F.when(fits, says).otherwise(verdict)
    return rule, verdict


def host_links(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """Links between different hosts: (src, dst, n), n the pages of src that link to dst."""
    found = F.array_distinct(F.transform(F.regexp_extract_all(html, F.lit(LINKED_HOST), 1),
                                         lambda h: F.translate(h, _CAPITALS, _CAPITALS.lower())))
    return (pages.where(F.col(html).contains("//")).select(url_host(F.col(url)).alias("src"), F.explode(found).alias("dst"))
            .where((F.col("src") != "") & (F.col("src") != F.col("dst"))).groupBy("src", "dst").agg(F.count("*").alias("n")))


def spread(seeds: DataFrame, links: DataFrame, steps: int | None = None, follow: float = FOLLOW, whole: str = "src") -> DataFrame:
    """Rank (host, rank) that hosts receive over links from src to dst, without a seed's own start value.

    A link's weight is its share of all links of its `whole` end: with "src" this
    is a personalised PageRank, with "dst" each host averages over its own links.
    A blocked path of a host therefore doesn't condemn the rest of the host by itself.
    Without a number of steps, ranks spread until they settle.
    """
    out = links.groupBy(whole).agg(F.sum("n").alias("total"))
    shares = links.join(out, whole).select("src", "dst", (F.lit(follow) * F.col("n") / F.col("total")).alias("share")).checkpoint()
    start = seeds.select("host", F.lit(1.0 - follow).alias("rank")).checkpoint()
    ranks, step = start, 0
    while True:
        step += 1
        moved = shares.join(ranks, shares.src == ranks.host).select(F.col("dst").alias("host"), (F.col("share") * F.col("rank")).alias("rank"))
        moved = moved.groupBy("host").agg(F.sum("rank").alias("rank")).checkpoint()
        if step == steps:
            return moved
        reached = moved.unionByName(start).groupBy("host").agg(F.sum("rank").alias("rank")).checkpoint()
        if steps is None:
            change = reached.unionByName(ranks.withColumn("rank", -F.col("rank"))).groupBy("host").agg(F.abs(F.sum("rank")).alias("change"))
            if (change.agg(F.max("change")).first()[0] or 0.0) <= SETTLED:
                return moved
        ranks = reached


def distrusted_hosts(judged: DataFrame, links: DataFrame) -> DataFrame:
    """Hosts (host) that the links make suspect, given pages with `host` and the `verdict` of their rules."""
    links = links.checkpoint()
    if links.isEmpty():
        return judged.select("host").where(F.lit(False))
    seeds = judged.where(F.col("verdict").isNotNull()).select("host", "verdict").distinct()
    trust = spread(seeds.where("verdict = 'allow'").select("host"), links).withColumnRenamed("rank", "trust")
    against = links.select(F.col("dst").alias("src"), F.col("src").alias("dst"), "n")
    distrust = spread(seeds.where("verdict = 'block'").select("host"), against, whole="dst").withColumnRenamed("rank", "distrust")
    return (distrust.join(trust, "host", "left")
            .where((F.col("distrust") >= FLOOR * (1 - FOLLOW)) & (F.col("distrust") > F.coalesce("trust", F.lit(0.0)))).select("host"))


def judge_urls(pages: DataFrame, rules: list[tuple[str, str]] = RULES, key: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """Host, path, rule and verdict per page.

    A null url and one without `://` have an empty host and path, fit no rule
    and are allowed. Null html has no links. Repeated rows give repeated rows.
    """
    checkpoint_dir(pages.sparkSession)
    host, path = url_host(F.col(url)), url_path(F.col(url))
    slim = pages.select(F.col(key), host.alias("host"), path.alias("path"))
    rule, verdict = matching_rule(F.col("host"), F.col("path"), rules)
    judged = slim.select(key, "host", "path", rule.alias("rule"), verdict.alias("verdict"))
    suspect = distrusted_hosts(judged, host_links(pages, url, html)).withColumn("suspect", F.lit(True)).checkpoint()
    by_host = F.when(F.col("suspect"), "block").otherwise("allow")
    return judged.join(suspect, "host", "left").select(key, "host", "path", "rule", F.coalesce("verdict", by_host).alias("verdict"))
