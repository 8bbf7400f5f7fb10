"""Histories read along time: tile values, ratings around versions, levels, absences.

No job sorts all rows of an app or page URL in one task. Rows are first reduced to
one per calendar day, which bounds what a window over an app sees by the length of
the calendar, or they get their position from `balanced_row_number`.
"""

from __future__ import annotations

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from apptrail.functions import columns as C
from apptrail.functions import level_cuts
from apptrail.operators.changelog import K, first_release
from apptrail.operators.loads import dedupe_rating_loads
from apptrail.operators.ranking import balanced_row_number
from apptrail.session import materialised

cloudpickle.register_pickle_by_value(level_cuts)


def rating_value() -> Column:
    """The rating of a load's row; NULL if it is no number."""
    return F.when(~F.isnan("rating_moving_avg"), F.col("rating_moving_avg"))


def tile_value_history(parsed: DataFrame) -> DataFrame:
    """Every value that a page's tile showed, with the time that it held.

    `parsed` holds parsed app pages. Each unbroken run of fetches with one value
    is a row; a value that comes back later is a new row, and a fetch without the
    tile ends the run. Pages without any tile are passed over.
    """
    tile = lambda t: F.struct(C.tile_key(t["tooltip"], prefix_fixed=False).alias("key"), C.tile_value(t["text"]).alias("value"))
    pages = parsed.where(F.col("html_ok") & (F.size("tiles") > 0)).select(
        "requested_url", "snapshot_id", "fetched_at", F.transform("tiles", tile).alias("tiles"))
    fetches = balanced_row_number(pages, ["requested_url"], [F.col("fetched_at"), F.col("snapshot_id")], "n")
    following = fetches.select("requested_url", (F.col("n") - 1).alias("n"), F.col("fetched_at").alias("next_at"))
    shown = (fetches.join(following, ["requested_url", "n"], "left")
             .select("requested_url", "n", "snapshot_id", "fetched_at", "next_at", F.posexplode("tiles").alias("seq", "tile"))
             .groupBy("requested_url", F.col("tile.key").alias("tile_key"), "n")
             .agg(F.max_by(F.struct("snapshot_id", "fetched_at", "next_at", "tile.value"), "seq").alias("t")))
    # Each value meets the one of the fetch before it in a group of their own.
    none = F.lit(None)
    here = F.struct(F.col("n"), F.struct("t.value", "t.snapshot_id", "t.fetched_at").alias("here"),
                    F.struct(none.cast("string").alias("value"), none.cast("timestamp_ntz").alias("next_at")).alias("before"))
    before = F.struct((F.col("n") + 1).alias("n"),
                      F.struct(none.cast("string").alias("value"), none.cast("bigint").alias("snapshot_id"), none.cast("timestamp_ntz").alias("fetched_at")).alias("here"),
                      F.struct("t.value", "t.next_at").alias("before"))
    met = (shown.select("requested_url", "tile_key", F.explode(F.array(here, before)).alias("s"))
           .groupBy("requested_url", "tile_key", "s.n").agg(F.max("s.here").alias("here"), F.max("s.before").alias("before"))
           .where(~F.col("here.value").eqNullSafe(F.col("before.value"))))
    # Ends and starts of runs take turns, so two neighbours in order make one run.
    end = F.struct(F.lit(0).alias("starts"), F.struct(none.cast("string").alias("value"), none.cast("bigint").alias("snapshot_id"), F.col("before.next_at").alias("at")).alias("e"))
    start = F.struct(F.lit(1).alias("starts"), F.struct("here.value", "here.snapshot_id", F.col("here.fetched_at").alias("at")).alias("e"))
    events = met.select("requested_url", "tile_key", "n", F.explode(F.filter(F.array(
        F.when(F.col("before.value").isNotNull(), end), F.when(F.col("here.value").isNotNull(), start)), lambda x: x.isNotNull())).alias("x"))
    events = balanced_row_number(events.select("requested_url", "tile_key", "n", "x.*"), ["requested_url", "tile_key"],
                                 [F.col("n"), F.col("starts")], "turn")
    runs = events.groupBy("requested_url", "tile_key", F.floor((F.col("turn") + 1) / 2).alias("run")).agg(
        F.max(F.when(F.col("starts") == 1, F.col("e"))).alias("first"), F.max(F.when(F.col("starts") == 0, F.col("e.at"))).alias("valid_to"))
    return runs.select("requested_url", "tile_key", F.col("first.snapshot_id").alias("from_snapshot_id"),
                       F.col("first.value").alias("tile_value"), F.col("first.at").alias("valid_from"), "valid_to")


def release_rating_impact(kept: DataFrame, loads: DataFrame, days: int = 28) -> DataFrame:
    """Each app's mean rating in the `days` before and after every day it shipped a version."""
    rated = (dedupe_rating_loads(loads).select("app_name", F.to_date("rating_history_date").alias("day"), rating_value().alias("rating"))
             .where(F.col("day").isNotNull() & F.col("rating").isNotNull()).distinct()
             .groupBy("app_name", "day").agg(F.avg("rating").alias("rating"), F.lit(False).alias("shipped")))
    versions = kept.where(F.col("update").isNotNull() & F.col("date_ts").isNotNull()).select(
        "app_name", F.to_date("date_ts").alias("day"), F.lit(None).cast("double").alias("rating"), F.lit(True).alias("shipped"))
    daily = (rated.unionByName(versions).groupBy("app_name", "day")
             .agg(F.max("rating").alias("rating"), F.bool_or("shipped").alias("shipped")))
    w = Window.partitionBy("app_name").orderBy(F.unix_date("day"))
    before, after = w.rangeBetween(-days, -1), w.rangeBetween(0, days - 1)
    measured = daily.select("app_name", F.col("day").alias("version_date"), "shipped",
                            F.count("rating").over(before).alias("before_days"), F.count("rating").over(after).alias("after_days"),
                            F.avg("rating").over(before).alias("before_mean"), F.avg("rating").over(after).alias("after_mean"))
    return measured.where(F.col("shipped") & (F.col("before_days") > 0) & (F.col("after_days") > 0)).drop("shipped")


def changelog_with_ratings(kept: DataFrame, loads: DataFrame) -> DataFrame:
    """Every changelog entry with its app's rating as it stood on that day.

    The rating in force is found once for each app and day that an entry has; the
    entries then join on app and day.
    """
    rated = (dedupe_rating_loads(loads).select("app_name", F.col("rating_history_date").alias("date"), rating_value().alias("rating"))
             .where(F.col("date").isNotNull() & F.col("rating").isNotNull()))
    asked = kept.where(F.col("date_ts").isNotNull()).select("app_name", F.col("date_ts").alias("date"), F.lit(None).cast("double").alias("rating"), F.lit(True).alias("asked"))
    days = (rated.withColumn("asked", F.lit(False)).unionByName(asked).groupBy("app_name", "date")
            .agg(F.max("rating").alias("rating"), F.bool_or("asked").alias("asked")))
    w = Window.partitionBy("app_name").orderBy("date")
    in_force = F.last(F.when(F.col("rating").isNotNull(), F.struct(F.col("date").alias("rating_date"), F.col("rating").alias("rating_moving_avg"))), ignorenulls=True)
    known = days.select("app_name", "date", "asked", in_force.over(w).alias("r")).where(F.col("asked") & F.col("r").isNotNull())
    entries = kept.select(*K, "link_seq", "entry_seq", F.col("date_ts").alias("date"), "description")
    return (entries.join(materialised(known.select("app_name", "date", "r.*"), "ratings-in-force"), ["app_name", "date"], "left")
            .select(*K, "link_seq", "entry_seq", "date", "description", "rating_date", "rating_moving_avg"))


def rating_level_shifts(loads: DataFrame, penalty: float = 0.1) -> DataFrame:
    """Each app's ratings cut into the levels that explain them best at a price of `penalty` for each level."""
    value = F.when(F.abs("rating_moving_avg") < float("inf"), F.col("rating_moving_avg"))
    daily = (dedupe_rating_loads(loads).groupBy("app_name", "rating_history_date").agg(F.max(value).alias("rating"))
             .where(F.col("rating_history_date").isNotNull() & F.col("rating").isNotNull()))
    # An app has one point for each date, so its series is an array; a task cuts many of them at a time.
    points = daily.groupBy("app_name").agg(F.array_sort(F.collect_list(F.struct("rating_history_date", "rating"))).alias("p"))
    cut = level_cuts.cut_batches
    found = points.select("app_name", F.col("p.rating_history_date").alias("dates"), F.col("p.rating").alias("ratings")).mapInArrow(
        lambda batches: cut(batches, penalty), "app_name string, dates array<timestamp_ntz>, starts array<int>, means array<double>")
    end = F.coalesce(F.get("starts", F.col("i") + 1), F.size("dates"))
    return found.select("*", F.posexplode("starts").alias("i", "start")).select(
        "app_name", F.get("dates", F.col("start")).alias("from_date"), F.get("dates", end - 1).alias("to_date"),
        (end - F.col("start")).cast("bigint").alias("points"), F.get("means", F.col("i")).alias("mean_rating"),
        (F.get("means", F.col("i")) - F.get("means", F.col("i") - 1)).alias("shift"))


def store_absences(kept: DataFrame, removed: str = "Removed from the store", back: str = "Back in the store") -> DataFrame:
    """The periods in which each app was off the store; those that ended on their first day are left out.

    Only a day's last event and whether it had a return decide what it changes,
    so each app's events are reduced to its days.
    """
    text = C.strip("description")
    events = kept.where(F.col("date_ts").isNotNull() & text.isin(removed, back)).select(
        *K, F.col("date_ts").alias("day"), F.struct("link_seq", (-F.col("entry_seq")).alias("later"), (text == removed).alias("off")).alias("e"))
    days = events.groupBy(*K, "day").agg(F.max("e")["off"].alias("off"), F.bool_or(~F.col("e.off")).alias("returned"))
    w = Window.partitionBy(*K).orderBy("day")
    was_off = F.coalesce(F.lag("off").over(w), F.lit(False))
    next_return = F.min(F.when(F.col("returned"), F.col("day"))).over(w.rowsBetween(1, Window.unboundedFollowing))
    opened = days.select(*K, F.col("day").alias("removed_date"), (F.col("off") & (~was_off | F.col("returned"))).alias("opens"),
                         next_return.alias("returned_date")).where("opens")
    return opened.select(*K, "removed_date", "returned_date", C.whole_days("removed_date", "returned_date").alias("days"))


def time_to_installs(kept: DataFrame) -> DataFrame:
    """Median days from release to each install level of a category, by the product-limit estimate.

    Apps that haven't reached a level count as waiting until their last entry.
    """
    releases = first_release(kept).where(F.col("release_date").isNotNull()).select(*K, "app_category", "release_date")
    floor = C.digits_floor(C.strip(C.installs_bucket("installs")))
    seen = kept.where(F.col("date_ts").isNotNull()).groupBy(*K).agg(F.max("date_ts").alias("last_date"))
    steps = (kept.where(F.col("date_ts").isNotNull()).select(*K, "date_ts", floor.alias("floor")).where(F.col("floor").isNotNull())
             .groupBy(*K, "floor").agg(F.min("date_ts").alias("on")).groupBy(*K).agg(F.collect_list(F.struct("floor", "on")).alias("steps")))
    apps = materialised(releases.join(seen, K).join(steps, K, "left"), "app-milestones")
    levels = apps.select("app_category", F.explode("steps.floor").alias("floor")).groupBy("app_category").agg(F.collect_set("floor").alias("levels"))
    asked = apps.join(levels.withColumnRenamed("app_category", "category"), F.col("app_category").eqNullSafe(F.col("category")))
    reached_on = F.array_min(F.transform(F.filter("steps", lambda s: s["floor"] >= F.col("installs_floor")), lambda s: s["on"]))
    waits = asked.select("app_category", "release_date", "last_date", "steps", F.explode("levels").alias("installs_floor")).withColumn("on", reached_on).select(
        "app_category", "installs_floor", F.col("on").isNotNull().alias("reached"),
        F.greatest(C.whole_days("release_date", F.coalesce("on", "last_date")), F.lit(0)).alias("wait"))
    level = ["app_category", "installs_floor"]
    days = waits.groupBy(*level, "wait").agg(F.count("*").alias("n"), F.count_if("reached").alias("got"))
    w = Window.partitionBy(*level)
    waiting = F.sum("n").over(w.orderBy(F.col("wait").desc()))
    left = F.product(1 - F.col("got") / F.col("waiting")).over(w.orderBy("wait"))
    return (days.withColumn("waiting", waiting).withColumn("left", left).groupBy(*level)
            .agg(F.sum("n").alias("apps"), F.sum("got").alias("reached"), F.min(F.when(F.col("left") <= 0.5 + 1e-9, F.col("wait"))).alias("median_days")))


def download_history_current(pages: DataFrame) -> DataFrame:
    """Every changelog entry that a page ever showed, once, with when it was seen first and last.

    `pages` holds good parsed pages. An entry is gone if the URL's last page lacks it.
    """
    seen = F.struct("fetched_at", "snapshot_id", "app_name")
    pages = materialised(pages.select("requested_url", seen.alias("seen"), "changelog"), "good-pages")
    last = materialised(pages.groupBy("requested_url").agg(F.max("seen").alias("newest")), "last-pages")
    entries = pages.select("requested_url", "seen", F.explode("changelog").alias("e")).groupBy(
        "requested_url", C.parse_date("e.date").alias("date"), F.col("e.description").alias("description")).agg(
        F.min("seen.fetched_at").alias("first_seen"), F.max("seen").alias("last"))
    return entries.join(last, "requested_url").select(
        "requested_url", "date", "description", "last.app_name", C.extract_installs("description").alias("installs"),
        C.extract_version("description").alias("update"), "first_seen", F.col("last.fetched_at").alias("last_seen"),
        (F.col("last.snapshot_id") != F.col("newest.snapshot_id")).alias("gone"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) over `changelog_entries` and `rating_loads`.
# ---------------------------------------------------------------------------

def _with_ratings(tail: str) -> str:
    from apptrail.operators.changelog import CHANGELOG_KEPT_SQL
    return CHANGELOG_KEPT_SQL + """,
latest AS (SELECT app_name, max(inserted_at) AS inserted_at FROM rating_loads GROUP BY app_name),
rated AS (
  SELECT DISTINCT r.app_name, r.rating_history_date AS day_rated, r.rating_moving_avg AS rating
  FROM rating_loads r JOIN latest l ON r.app_name = l.app_name AND r.inserted_at = l.inserted_at
  WHERE r.rating_history_date IS NOT NULL AND r.rating_moving_avg IS NOT NULL AND NOT isnan(r.rating_moving_avg)
)""" + tail


RELEASE_RATING_IMPACT_SQL = _with_ratings(""",
daily AS (SELECT app_name, CAST(day_rated AS DATE) AS day, avg(DISTINCT rating) AS rating FROM rated GROUP BY ALL),
versions AS (SELECT DISTINCT app_name, CAST(date_ts AS DATE) AS day FROM kept WHERE "update" IS NOT NULL AND date_ts IS NOT NULL)
SELECT v.app_name, v.day AS version_date,
       count(*) FILTER (WHERE d.day < v.day) AS before_days, count(*) FILTER (WHERE d.day >= v.day) AS after_days,
       avg(d.rating) FILTER (WHERE d.day < v.day) AS before_mean, avg(d.rating) FILTER (WHERE d.day >= v.day) AS after_mean
FROM versions v JOIN daily d ON d.app_name = v.app_name AND d.day BETWEEN v.day - 28 AND v.day + 27
GROUP BY ALL HAVING before_days > 0 AND after_days > 0""")

CHANGELOG_WITH_RATINGS_SQL = _with_ratings(""",
best AS (SELECT app_name, day_rated, max(rating) AS rating FROM rated GROUP BY ALL)
SELECT k.batch_id, k.app_name, k.link_seq, k.entry_seq, k.date_ts AS date, k.description, b.day_rated AS rating_date, b.rating AS rating_moving_avg
FROM kept k ASOF LEFT JOIN best b ON k.app_name = b.app_name AND k.date_ts >= b.day_rated""")
