"""Analytics over the classified changelog and the per-app summaries.

Every job here is an aggregation that Spark combines partially on the map
side, so an app or developer holding a large share of all rows costs one
partial row per task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from apptrail.functions import columns as C
from apptrail.operators.attributes import app_tile_profile, star_vote_summary
from apptrail.operators.changelog import CHANGELOG_KEPT_SQL, K, _SUMMARY_CTES, first_release, install_milestones, ts_literal
from apptrail.operators.loads import latest_rating_per_app
from apptrail import DEFAULT_RUN_TS
from apptrail.session import materialised




def developer_portfolio(kept: DataFrame) -> DataFrame:
    return kept.groupBy("batch_id").agg(
        F.count_distinct("app_name").alias("apps"),
        F.count_distinct(F.when(F.col("update").isNotNull(), F.col("app_name"))).alias("released_apps"),
        F.count(F.lit(1)).alias("entries"),
        F.min("date_ts").alias("first_date"),
        F.max("date_ts").alias("last_date"),
    )


def install_bucket_distribution(milestones: DataFrame) -> DataFrame:
    return (milestones.groupBy("latest_installs").agg(F.count(F.lit(1)).alias("apps"))
            .select("latest_installs", C.digits_floor("latest_installs").alias("installs_floor"), "apps"))


def category_release_counts(releases: DataFrame) -> DataFrame:
    return releases.groupBy("app_category", "release_year").agg(
        F.count(F.lit(1)).alias("releases"), F.count_distinct("app_name").alias("distinct_apps"))


def milestone_growth(milestones: DataFrame) -> DataFrame:
    prev_floor = C.digits_floor("previous_installs")
    last_floor = C.digits_floor("latest_installs")
    return milestones.where("two_milestones").select(
        *K, "previous_installs", "latest_installs",
        C.whole_days("previous_date", "latest_date").alias("days"),
        F.when(prev_floor != 0, last_floor.cast("double") / prev_floor.cast("double")).alias("ratio"),
    )


def update_frequency(kept: DataFrame) -> DataFrame:
    v = kept.where(F.col("update").isNotNull())
    agg = v.groupBy(*K).agg(
        F.count(F.lit(1)).alias("versions"), F.count("date_ts").alias("dated_versions"),
        F.min("date_ts").alias("first_version"), F.max("date_ts").alias("last_version"))
    gap = C.whole_days("first_version", "last_version").cast("double") / (F.col("dated_versions") - 1)
    return agg.withColumn("mean_gap_days", F.when(F.col("dated_versions") >= 2, gap))


def stale_apps(kept: DataFrame, run_ts=DEFAULT_RUN_TS, days: int = 365) -> DataFrame:
    last = kept.where(F.col("date_ts").isNotNull()).groupBy(*K).agg(F.max("date_ts").alias("last_date"))
    s = last.withColumn("days_since", C.whole_days("last_date", ts_literal(run_ts)))
    return s.where(F.col("days_since") > days)


def cross_developer_apps(entries: DataFrame) -> DataFrame:
    return (entries.groupBy("app_name")
            .agg(F.count_distinct("batch_id").alias("batches"), F.count(F.lit(1)).alias("entries"))
            .where(F.col("batches") >= 2))


def monthly_changelog_activity(kept: DataFrame) -> DataFrame:
    i, u = F.col("installs").isNotNull(), F.col("update").isNotNull()
    return (kept.where(F.col("date_ts").isNotNull())
            .groupBy(F.trunc(F.to_date("date_ts"), "month").alias("month"))
            .agg(F.count_if(i).alias("installs_events"), F.count_if(u).alias("version_events"),
                 F.count_if(~i & ~u).alias("other_events")))


def approx_distinct_apps_per_category(releases: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ distinct counts; rsd 0.01 keeps the 5% error bound at
    five standard deviations."""
    return (releases.where(F.col("app_category").isNotNull()).groupBy("app_category")
            .agg(F.approx_count_distinct("app_name", rsd).alias("approx_apps")))


def approx_install_floor_quantiles(milestones: DataFrame, accuracy: int = 10000) -> DataFrame:
    v = milestones.select(C.digits_floor("latest_installs").alias("f")).where(F.col("f").isNotNull())
    q = v.agg(F.percentile_approx("f", [0.25, 0.5, 0.75, 0.99], accuracy).alias("q"),
              F.count(F.lit(1)).alias("apps"))
    return q.select(*[F.col("q")[i].cast("bigint").alias(n) for i, n in enumerate(["p25", "p50", "p75", "p99"])],
                    "apps")


def installed_base_by_month(kept: DataFrame) -> DataFrame:
    """Apps and their installs reached by each month's end, per category.

    An app counts from its first milestone on with the greatest floor so far, in
    every category of its releases, or under null without one. Windows run over
    one row per app or category and month.
    """
    floor = C.digits_floor(C.strip(C.installs_bucket("installs")))
    reached = (kept.where(F.col("installs").isNotNull() & F.col("date_ts").isNotNull())
               .select("app_name", F.trunc("date_ts", "month").alias("month"), floor.alias("floor"))
               .where(F.col("floor").isNotNull())
               .groupBy("app_name", "month").agg(F.max("floor").alias("floor")))
    by_app = Window.partitionBy("app_name").orderBy("month")
    best = F.max("floor").over(by_app.rowsBetween(Window.unboundedPreceding, -1))
    steps = reached.select("app_name", "month", "floor", best.alias("before")).select(
        "app_name", "month", F.col("before").isNull().cast("int").alias("apps"),
        F.greatest(F.col("floor") - F.coalesce("before", F.lit(0)), F.lit(0)).alias("installs"))
    categories = first_release(kept).where(F.col("app_category").isNotNull()).select("app_name", "app_category").distinct()
    grown = (steps.join(categories, "app_name", "left").groupBy("app_category", "month")
             .agg(F.sum("apps").alias("apps"), F.sum("installs").alias("installs")))
    last = reached.agg(F.max("month").alias("last"))
    following = F.lead("month").over(Window.partitionBy("app_category").orderBy("month"))
    so_far = Window.partitionBy("app_category").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    held = grown.select("app_category", "month", following.alias("until"),
                        F.sum("apps").over(so_far).alias("apps"), F.sum("installs").over(so_far).alias("installs"))
    # Each total holds until the month before the category's next change; `last` is one row.
    end = F.coalesce(F.add_months("until", -1), F.col("last"))
    return held.join(F.broadcast(last)).select(
        "app_category", F.explode(F.sequence("month", end, F.expr("interval 1 month"))).alias("month"), "apps", "installs")


def app_catalogue(kept: DataFrame, entries: DataFrame, tiles: DataFrame, stars: DataFrame, loads: DataFrame) -> DataFrame:
    """One row per app and batch that any table knows, with what each of them tells.

    Store profile and votes come from the app's last page that has them; the current
    rating belongs to the app name, so every batch of the app shows it.
    """
    apps = entries.select(*K).union(tiles.select(*K)).union(stars.select(*K)).distinct()
    releases = first_release(kept).select(*K, "release_date", "app_category")
    milestones = install_milestones(kept).select(*K, "latest_date", "latest_installs")
    last = lambda pages, *columns: pages.groupBy(*K).agg(F.max_by(F.struct(*columns), "link_seq").alias("p")).select(*K, "p.*")
    out = (apps.join(releases, K, "left").join(milestones, K, "left")
           .join(last(app_tile_profile(tiles), "avg_rating", "size_mb", "category", "price"), K, "left")
           .join(last(star_vote_summary(stars), "total_votes", "avg_stars"), K, "left"))
    # Written, as all batches of an app meet in one row of it.
    ratings = materialised(latest_rating_per_app(loads).drop("inserted_at"), "latest-ratings")
    return out.join(ratings, "app_name", "left").select(
        *K, "release_date", "app_category", "latest_date", "latest_installs", "avg_rating", "size_mb", "category", "price",
        "total_votes", "avg_stars", "rating_history_date", "rating_moving_avg")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) over the `changelog_entries` view.
# ---------------------------------------------------------------------------

_FLOOR = "TRY_CAST(nullif(regexp_replace({x}, '[^0-9]', '', 'g'), '') AS BIGINT)"

DEVELOPER_PORTFOLIO_SQL = CHANGELOG_KEPT_SQL + """
SELECT batch_id, count(DISTINCT app_name) AS apps, count(DISTINCT CASE WHEN "update" IS NOT NULL THEN app_name END) AS released_apps,
       count(*) AS entries, min(date_ts) AS first_date, max(date_ts) AS last_date
FROM kept GROUP BY batch_id"""

INSTALL_BUCKET_DISTRIBUTION_SQL = _SUMMARY_CTES.replace("{run_ts}", DEFAULT_RUN_TS) + f"""
SELECT latest_installs, {_FLOOR.format(x='latest_installs')} AS installs_floor, count(*) AS apps
FROM milestones GROUP BY latest_installs"""

CATEGORY_RELEASE_COUNTS_SQL = _SUMMARY_CTES.replace("{run_ts}", DEFAULT_RUN_TS) + """
SELECT app_category, release_year, count(*) AS releases, count(DISTINCT app_name) AS distinct_apps
FROM rel2 GROUP BY ALL"""

MILESTONE_GROWTH_SQL = _SUMMARY_CTES.replace("{run_ts}", DEFAULT_RUN_TS) + f""",
f AS (
  SELECT *, {_FLOOR.format(x='previous_installs')} AS pf, {_FLOOR.format(x='latest_installs')} AS lf FROM milestones
)
SELECT batch_id, app_name, previous_installs, latest_installs,
       CAST(date_diff('day', previous_date, latest_date) AS INTEGER) AS days,
       CASE WHEN pf <> 0 THEN CAST(lf AS DOUBLE) / pf END AS ratio
FROM f WHERE two_milestones"""

UPDATE_FREQUENCY_SQL = CHANGELOG_KEPT_SQL + """
SELECT batch_id, app_name, count(*) AS versions, count(date_ts) AS dated_versions, min(date_ts) AS first_version,
       max(date_ts) AS last_version,
       CASE WHEN count(date_ts) >= 2 THEN date_diff('day', min(date_ts), max(date_ts)) / (count(date_ts) - 1) END AS mean_gap_days
FROM kept WHERE "update" IS NOT NULL GROUP BY ALL"""

STALE_APPS_SQL = CHANGELOG_KEPT_SQL + f""",
l AS (SELECT batch_id, app_name, max(date_ts) AS last_date FROM kept WHERE date_ts IS NOT NULL GROUP BY ALL)
SELECT *, CAST(date_diff('day', last_date, TIMESTAMP '{DEFAULT_RUN_TS}') AS INTEGER) AS days_since
FROM l WHERE date_diff('day', last_date, TIMESTAMP '{DEFAULT_RUN_TS}') > 365"""

CROSS_DEVELOPER_APPS_SQL = """
SELECT app_name, count(DISTINCT batch_id) AS batches, count(*) AS entries
FROM changelog_entries GROUP BY app_name HAVING count(DISTINCT batch_id) >= 2"""

MONTHLY_CHANGELOG_ACTIVITY_SQL = CHANGELOG_KEPT_SQL + """
SELECT CAST(date_trunc('month', date_ts) AS DATE) AS month,
       count(*) FILTER (WHERE installs IS NOT NULL) AS installs_events,
       count(*) FILTER (WHERE "update" IS NOT NULL) AS version_events,
       count(*) FILTER (WHERE installs IS NULL AND "update" IS NULL) AS other_events
FROM kept WHERE date_ts IS NOT NULL GROUP BY ALL"""


def approx_heavy_descriptions(entries: DataFrame, k: int = 20, counters: int = 10_000) -> DataFrame:
    """The k most frequent description texts, from mergeable summaries of up to
    `counters` texts each that are built in one pass."""
    top = entries.where(F.col("description").isNotNull()).agg(
        F.expr(f"approx_top_k(description, {int(k)}, {int(counters)})").alias("top"))
    return top.select(F.inline("top")).select(F.col("item").alias("description"), F.col("count").alias("approx_count"))

INSTALLED_BASE_BY_MONTH_SQL = _SUMMARY_CTES.replace("{run_ts}", DEFAULT_RUN_TS) + """,
ms AS (
  SELECT app_name, date_trunc('month', date_ts)::DATE AS month,
         TRY_CAST(nullif(regexp_replace(replace(installs, 'installs', ''), '[^0-9]', '', 'g'), '') AS BIGINT) AS floor
  FROM kept WHERE installs IS NOT NULL AND date_ts IS NOT NULL
), months AS (
  SELECT unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH))::DATE AS month FROM ms WHERE floor IS NOT NULL
), best AS (
  SELECT m.month, ms.app_name, max(ms.floor) AS floor FROM months m JOIN ms ON ms.month <= m.month WHERE ms.floor IS NOT NULL GROUP BY ALL
), cats AS (
  SELECT DISTINCT app_name, app_category FROM rel2 WHERE app_category IS NOT NULL
)
SELECT c.app_category, b.month, count(*) AS apps, CAST(sum(b.floor) AS BIGINT) AS installs
FROM best b LEFT JOIN cats c ON b.app_name = c.app_name GROUP BY ALL"""
