"""Seed discovery: developer seeds to stored listing pages and app links.

A seed is a store URL such as `https://play.example.org/store/apps/developer?id=NAME`;
its developer id becomes the statistics-site listing URL `base + id + '/'`.
The current snapshot of a URL is its latest fetch (ties: highest
snapshot_id), chosen on the slim (url, fetched_at, snapshot_id) columns. Pages are
parsed where they are read and joined afterwards, so no HTML is shuffled.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from apptrail import DEFAULT_BASE_URL
from apptrail.functions import columns as C
from apptrail.operators.extract import parse_listings
from apptrail.session import materialised

#: Snapshot ids that may be sent to every task, 8 bytes each.
MOST_SENT = 2_000_000


def filter_enabled_seeds(seeds: DataFrame) -> DataFrame:
    """Seeds marked exactly 'enable' (case and spaces matter), repeats kept."""
    return seeds.where(F.col("scrape") == "enable").select("batch_id", "url")


def resolve_seed_urls(seeds: DataFrame, base: str = DEFAULT_BASE_URL) -> DataFrame:
    dev = C.developer_id("url")
    r = seeds.select("batch_id", dev.alias("developer_id"))
    ok = F.col("developer_id").isNotNull()
    return r.select(
        "batch_id",
        F.when(ok, F.concat(F.lit(base), "developer_id", F.lit("/"))).alias("developer_url"),
        F.when(ok, C.developer_slug("developer_id")).alias("developer_slug"),
        ok.alias("ok"),
    )


def rejected_seeds(seeds: DataFrame) -> DataFrame:
    """Enabled seeds whose URL cannot be turned into a listing URL."""
    r = resolve_seed_urls(filter_enabled_seeds(seeds))
    return r.where(~F.col("ok")).select("batch_id", F.lit("seed url has no developer id").alias("reason"))


def latest_snapshot_per_url(snapshots: DataFrame) -> DataFrame:
    m = snapshots.groupBy("requested_url").agg(
        F.max(F.struct("fetched_at", "snapshot_id", "status_code")).alias("m"),
        F.count(F.lit(1)).alias("n_fetches"))
    return m.select("requested_url", "m.snapshot_id", "m.fetched_at", "m.status_code", "n_fetches")


def current_pages(parse: Callable[[DataFrame], DataFrame], snapshots: DataFrame, urls: DataFrame) -> DataFrame:
    """What `parse` makes of the current snapshot of each URL in `urls.url`.

    As long as the list of current snapshots is short enough to be sent to every
    task, others are dropped before parsing; beyond that, parsed rows are joined,
    so that no page text is shuffled.
    """
    wanted = urls.select(F.col("url").alias("requested_url")).distinct()
    slim = snapshots.select("requested_url", "fetched_at", "snapshot_id").join(wanted, "requested_url", "left_semi")
    ids = materialised(latest_snapshot_per_url(slim.withColumn("status_code", F.lit(0))).select("snapshot_id"), "current-snapshots")
    if ids.count() <= MOST_SENT:
        return parse(snapshots.join(F.broadcast(ids), "snapshot_id", "left_semi"))
    return parse(snapshots).join(ids, "snapshot_id", "left_semi")


def listing_seeds(seeds: DataFrame, base: str = DEFAULT_BASE_URL) -> DataFrame:
    """Enabled seeds with a usable URL and their listing URL."""
    enabled = filter_enabled_seeds(seeds)
    return (resolve_seed_urls(enabled, base).where("ok")
            .select("batch_id", F.col("developer_url").alias("listing_url")))


def seed_links(seeds: DataFrame, snapshots: DataFrame, base: str = DEFAULT_BASE_URL) -> DataFrame:
    """One row per enabled seed and app link of its current listing page."""
    ls = listing_seeds(seeds, base)
    # A listing URL begins with `base`, so no other page can be a seed's listing.
    listings = snapshots.where(F.col("requested_url").startswith(base))
    pages = current_pages(parse_listings, listings, ls.select(F.col("listing_url").alias("url")))
    parsed = pages.select(F.col("requested_url").alias("listing_url"), "links")
    return (ls.join(parsed, "listing_url")
            .select("batch_id", F.posexplode("links").alias("link_seq", "l"))
            .select("batch_id", "link_seq", F.col("l.app_url").alias("app_url")))


def developers_with_links(links: DataFrame) -> DataFrame:
    return links.groupBy("batch_id").agg(F.count(F.lit(1)).alias("n_links"),
                                         F.count_distinct("app_url").alias("n_distinct"))


def duplicate_link_report(links: DataFrame) -> DataFrame:
    return (links.groupBy("batch_id", "app_url").agg(F.count(F.lit(1)).alias("times"))
            .where(F.col("times") >= 2))


def missing_pages(seeds: DataFrame, snapshots: DataFrame, base: str = DEFAULT_BASE_URL) -> DataFrame:
    stored = snapshots.select(F.col("requested_url").alias("url")).distinct()
    listing = (listing_seeds(seeds, base).select("batch_id", F.col("listing_url").alias("url"))
               .join(stored, "url", "left_anti").withColumn("kind", F.lit("listing")))
    apps = (seed_links(seeds, snapshots, base).select("batch_id", F.col("app_url").alias("url"))
            .join(stored, "url", "left_anti").withColumn("kind", F.lit("app")))
    return listing.unionByName(apps).select("batch_id", "url", "kind").distinct()


def snapshot_change_detection(snapshots: DataFrame) -> DataFrame:
    """Whether each later fetch of a URL stored different HTML than the one
    before. Pages are compared by SHA-256 digest and length, so only 40 bytes
    per page cross the shuffle instead of the page."""
    d = snapshots.select("snapshot_id", "requested_url", "fetched_at",
                         F.when(F.col("html").isNotNull(),
                                F.struct(F.sha2("html", 256).alias("h"), F.length("html").alias("n"))).alias("digest"))
    w = Window.partitionBy("requested_url").orderBy("fetched_at", "snapshot_id")
    p = d.select("snapshot_id", "requested_url", "digest",
                 F.lag("snapshot_id").over(w).alias("prev_snapshot_id"),
                 F.lag("digest").over(w).alias("prev_digest"))
    return (p.where(F.col("prev_snapshot_id").isNotNull())
            .select("snapshot_id", "requested_url", "prev_snapshot_id",
                    (~F.col("digest").eqNullSafe(F.col("prev_digest"))).alias("changed")))


def crawl_coverage(snapshots: DataFrame) -> DataFrame:
    return snapshots.groupBy(F.to_date("fetched_at").alias("fetch_day"), "status_code").agg(
        F.count(F.lit(1)).alias("snapshots"),
        F.count_distinct("requested_url").alias("urls"),
        F.sum(F.coalesce(F.char_length("html"), F.lit(0))).cast("bigint").alias("html_chars"),
        F.count_if(F.coalesce(F.col("final_url").contains("mature-warning"), F.lit(False))).alias("interstitials"),
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) over `developer_list` and `page_snapshots`.
# ---------------------------------------------------------------------------

FILTER_ENABLED_SEEDS_SQL = """
SELECT batch_id, url FROM developer_list WHERE scrape = 'enable'"""

RESOLVE_SEED_URLS_SQL = r"""
WITH q AS (
  SELECT batch_id,
    CASE WHEN regexp_matches(url, '^[^?#]*\?') THEN regexp_extract(url, '^[^?#]*\?([^#]*)', 1) END AS query
  FROM developer_list
), d AS (
  SELECT batch_id, rtrim(string_split(query, '=')[2], chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || ' ' || chr(160)) AS dev_id
  FROM q
)
SELECT batch_id,
  CASE WHEN dev_id IS NOT NULL THEN 'https://stats.example.net/dev/' || dev_id || '/' END AS developer_url,
  CASE WHEN dev_id IS NOT NULL THEN replace(replace(dev_id, '+', ''), '%20', '') END AS developer_slug,
  dev_id IS NOT NULL AS ok
FROM d"""

LATEST_SNAPSHOT_PER_URL_SQL = """
SELECT requested_url, arg_max(snapshot_id, (fetched_at, snapshot_id)) AS snapshot_id, max(fetched_at) AS fetched_at,
       arg_max(status_code, (fetched_at, snapshot_id)) AS status_code, count(*) AS n_fetches
FROM page_snapshots GROUP BY requested_url"""

SNAPSHOT_CHANGE_DETECTION_SQL = """
WITH o AS (
  SELECT snapshot_id, requested_url, html,
    lag(snapshot_id) OVER w AS prev_snapshot_id, lag(html) OVER w AS prev_html
  FROM page_snapshots WINDOW w AS (PARTITION BY requested_url ORDER BY fetched_at, snapshot_id)
)
SELECT snapshot_id, requested_url, prev_snapshot_id, html IS DISTINCT FROM prev_html AS changed
FROM o WHERE prev_snapshot_id IS NOT NULL"""

CRAWL_COVERAGE_SQL = """
SELECT CAST(fetched_at AS DATE) AS fetch_day, status_code, count(*) AS snapshots, count(DISTINCT requested_url) AS urls,
       CAST(sum(coalesce(length(html), 0)) AS BIGINT) AS html_chars,
       count(*) FILTER (WHERE coalesce(contains(final_url, 'mature-warning'), false)) AS interstitials
FROM page_snapshots GROUP BY ALL"""
