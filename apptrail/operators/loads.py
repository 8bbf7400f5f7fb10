"""Jobs over the appended rating-history table (`rating_loads`).

Earlier runs append whole series again, so an app's rows repeat across load
times. Most jobs first keep each app's latest load with its exact repeats
removed. The latest load time per app is a partially aggregated `max`, joined
back to the rows (small side: one row per app, broadcast by the adaptive
planner when its measured size allows); windows only run over per-app daily
or per-load aggregates, never over an app's raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from apptrail.functions import columns as C
from apptrail.operators.partitioning import in_small_tasks
from apptrail.session import materialised

COLS = ["app_name", "rating_history_date", "rating_moving_avg", "rating_status", "inserted_at"]


def dedupe_rating_loads(loads: DataFrame) -> DataFrame:
    latest = loads.groupBy("app_name").agg(F.max("inserted_at").alias("inserted_at"))
    rows = in_small_tasks(loads.select(*COLS), "app_name", "inserted_at")
    # Not a semi join: Spark would move that to before the rows are dealt out.
    return rows.join(latest, ["app_name", "inserted_at"]).select(*COLS).distinct()


def _valid(d: DataFrame) -> DataFrame:
    return d.where(F.col("rating_moving_avg").isNotNull() & F.col("rating_history_date").isNotNull())


def latest_rating_per_app(loads: DataFrame) -> DataFrame:
    d = _valid(dedupe_rating_loads(loads))
    m = d.groupBy("app_name").agg(
        F.max(F.struct("rating_history_date", "rating_moving_avg", "inserted_at")).alias("m"))
    return m.select("app_name", "m.rating_history_date", "m.rating_moving_avg", "m.inserted_at")


def rating_monthly(loads: DataFrame) -> DataFrame:
    d = _valid(dedupe_rating_loads(loads))
    return (d.groupBy("app_name", F.trunc("rating_history_date", "month").alias("month"))
            .agg(F.avg("rating_moving_avg").alias("mean_rating"), F.min("rating_moving_avg").alias("min_rating"),
                 F.max("rating_moving_avg").alias("max_rating"), F.count(F.lit(1)).alias("points")))


def rating_change_events(loads: DataFrame, threshold: float = 0.1) -> DataFrame:
    d = _valid(dedupe_rating_loads(loads))
    daily = (d.select("app_name", "rating_history_date", "rating_moving_avg").distinct()
             .groupBy("app_name", "rating_history_date").agg(F.avg("rating_moving_avg").alias("value")))
    w = Window.partitionBy("app_name").orderBy("rating_history_date")
    ev = daily.select("app_name", "rating_history_date", "value",
                      F.lag("rating_history_date").over(w).alias("prev_date"),
                      F.lag("value").over(w).alias("prev_value"))
    change = F.col("value") - F.col("prev_value")
    return (ev.where(F.col("prev_date").isNotNull() & (F.abs(change) >= F.lit(threshold) - F.lit(1e-9)))
            .select("app_name", "rating_history_date", "prev_date", "prev_value", "value", change.alias("change")))


def annotation_events(loads: DataFrame) -> DataFrame:
    d = dedupe_rating_loads(loads).where(F.col("rating_status").isNotNull())
    return d.select("app_name", "rating_history_date", "rating_status", "rating_moving_avg").distinct()


def rating_load_audit(loads: DataFrame) -> DataFrame:
    per_load = loads.groupBy("app_name", "inserted_at").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(F.struct(*COLS)).alias("distinct_rows"),
        F.count_if(F.col("rating_moving_avg").isNull()).alias("null_ratings"),
    )
    # One row per (app, load): the window sees only an app's few load times.
    w = Window.partitionBy("app_name")
    return per_load.withColumn("is_latest", F.col("inserted_at") == F.max("inserted_at").over(w))


def rating_gaps(loads: DataFrame, min_days: int = 30) -> DataFrame:
    dates = (dedupe_rating_loads(loads).where(F.col("rating_history_date").isNotNull())
             .select("app_name", "rating_history_date").distinct())
    w = Window.partitionBy("app_name").orderBy("rating_history_date")
    g = dates.select("app_name", F.lag("rating_history_date").over(w).alias("gap_start"),
                     F.col("rating_history_date").alias("gap_end"))
    g = g.where(F.col("gap_start").isNotNull()).withColumn("gap_days", C.whole_days("gap_start", "gap_end"))
    return g.where(F.col("gap_days") > min_days)


def approx_rating_quantiles(loads: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per app, approximate p50 and p90 of the latest load's ratings; the rank
    error is at most points / accuracy."""
    d = dedupe_rating_loads(loads).where(F.col("rating_moving_avg").isNotNull())
    q = d.groupBy("app_name").agg(
        F.percentile_approx("rating_moving_avg", [0.5, 0.9], accuracy).alias("q"),
        F.count(F.lit(1)).alias("points"))
    return q.select("app_name", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), "points")


def category_rating_leaderboard(releases: DataFrame, loads: DataFrame) -> DataFrame:
    cats = (releases.where(F.col("app_category").isNotNull())
            .select("app_name", "app_category").distinct())
    r = latest_rating_per_app(loads).select("app_name", "rating_moving_avg")
    j = cats.join(r, "app_name")
    return j.groupBy("app_category").agg(F.count_distinct("app_name").alias("apps"),
                                         F.avg("rating_moving_avg").alias("avg_rating"))


def upsert_rating_history(existing: DataFrame, new_rows: DataFrame) -> DataFrame:
    """New rows plus every existing row of an app that has no new row."""
    new = new_rows.select(*COLS)
    kept = existing.select(*COLS).join(new.select("app_name").distinct(), "app_name", "left_anti")
    return new.unionByName(kept)


def rating_history_current(merged: DataFrame) -> DataFrame:
    """One row per app and point date of each app's latest load, its rows of that date made one."""
    latest = merged.groupBy("app_name").agg(F.max("inserted_at").alias("inserted_at"))
    points = merged.join(materialised(latest, "latest-loads"), ["app_name", "inserted_at"]).where(F.col("rating_history_date").isNotNull())
    return points.groupBy("app_name", "rating_history_date").agg(
        F.max(F.when(~F.isnan("rating_moving_avg"), F.col("rating_moving_avg"))).alias("rating_moving_avg"),
        F.max("rating_status").alias("rating_status"), F.max("inserted_at").alias("inserted_at"))


def rating_load_revisions(loads: DataFrame) -> DataFrame:
    """Points that each reload of an app added, removed or restated against the load before it.

    Every point is compared once as the new and once as the old side, grouped by
    app, load and date, so an app with very many points is spread over all tasks.
    """
    w = Window.partitionBy("app_name").orderBy("inserted_at")
    times = materialised(loads.select("app_name", "inserted_at").distinct().select(
        "app_name", "inserted_at", F.lag("inserted_at").over(w).alias("before"), F.lead("inserted_at").over(w).alias("after")), "load-times")
    rating = F.when(~F.isnan("rating_moving_avg"), F.col("rating_moving_avg"))
    points = (loads.where(F.col("rating_history_date").isNotNull())
              .groupBy("app_name", "inserted_at", "rating_history_date").agg(F.max(rating).alias("rating"))
              .join(times, ["app_name", "inserted_at"]))
    none = F.lit(None).cast("double")
    sides = F.array(
        F.struct(F.col("inserted_at").alias("load"), F.col("before").alias("prev"), F.lit(True).alias("new"), F.col("rating").alias("new_rating"), none.alias("old_rating")),
        F.struct(F.col("after").alias("load"), F.col("inserted_at").alias("prev"), F.lit(False).alias("new"), none.alias("new_rating"), F.col("rating").alias("old_rating")))
    both = (points.select("app_name", "rating_history_date", F.explode(sides).alias("s"))
            .where(F.col("s.load").isNotNull() & F.col("s.prev").isNotNull())
            .groupBy("app_name", F.col("s.load").alias("inserted_at"), "rating_history_date")
            .agg(F.max("s.prev").alias("prev_inserted_at"), F.bool_or("s.new").alias("now"), F.bool_and("s.new").alias("only_now"),
                 F.max("s.old_rating").alias("old_rating"), F.max("s.new_rating").alias("new_rating")))
    change = (F.when(F.col("only_now"), "added").when(~F.col("now"), "removed")
              .when(~F.col("old_rating").eqNullSafe(F.col("new_rating")), "changed"))
    return both.withColumn("change", change).where(F.col("change").isNotNull()).select(
        "app_name", "inserted_at", "rating_history_date", "prev_inserted_at", "change", "old_rating", "new_rating")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) over the `rating_loads` view.
# ---------------------------------------------------------------------------

_DEDUPED_CTE = """
WITH latest AS (SELECT app_name, max(inserted_at) AS inserted_at FROM rating_loads GROUP BY app_name),
d AS (
  SELECT DISTINCT r.app_name, r.rating_history_date, r.rating_moving_avg, r.rating_status, r.inserted_at
  FROM rating_loads r JOIN latest l ON r.app_name = l.app_name AND r.inserted_at = l.inserted_at
)"""

DEDUPE_RATING_LOADS_SQL = _DEDUPED_CTE + """
SELECT * FROM d"""

LATEST_RATING_PER_APP_SQL = _DEDUPED_CTE + """,
v AS (SELECT * FROM d WHERE rating_moving_avg IS NOT NULL AND rating_history_date IS NOT NULL),
md AS (SELECT app_name, max(rating_history_date) AS rating_history_date FROM v GROUP BY app_name)
SELECT v.app_name, v.rating_history_date, max(v.rating_moving_avg) AS rating_moving_avg, max(v.inserted_at) AS inserted_at
FROM v JOIN md USING (app_name, rating_history_date) GROUP BY v.app_name, v.rating_history_date"""

RATING_MONTHLY_SQL = _DEDUPED_CTE + """
SELECT app_name, CAST(date_trunc('month', rating_history_date) AS DATE) AS month, avg(rating_moving_avg) AS mean_rating,
       min(rating_moving_avg) AS min_rating, max(rating_moving_avg) AS max_rating, count(*) AS points
FROM d WHERE rating_moving_avg IS NOT NULL AND rating_history_date IS NOT NULL GROUP BY ALL"""

RATING_CHANGE_EVENTS_SQL = _DEDUPED_CTE + """,
daily AS (
  SELECT app_name, rating_history_date, avg(DISTINCT rating_moving_avg) AS value
  FROM d WHERE rating_moving_avg IS NOT NULL AND rating_history_date IS NOT NULL GROUP BY ALL
), ev AS (
  SELECT *, lag(rating_history_date) OVER w AS prev_date, lag(value) OVER w AS prev_value
  FROM daily WINDOW w AS (PARTITION BY app_name ORDER BY rating_history_date)
)
SELECT app_name, rating_history_date, prev_date, prev_value, value, value - prev_value AS change
FROM ev WHERE prev_date IS NOT NULL AND abs(value - prev_value) >= 0.1 - 1e-9"""

ANNOTATION_EVENTS_SQL = _DEDUPED_CTE + """
SELECT DISTINCT app_name, rating_history_date, rating_status, rating_moving_avg FROM d WHERE rating_status IS NOT NULL"""

RATING_LOAD_AUDIT_SQL = """
WITH a AS (
  SELECT app_name, inserted_at, count(*) AS rows,
         count(DISTINCT (rating_history_date, rating_moving_avg, rating_status)) AS distinct_rows,
         count(*) FILTER (WHERE rating_moving_avg IS NULL) AS null_ratings
  FROM rating_loads GROUP BY ALL
)
SELECT *, inserted_at = max(inserted_at) OVER (PARTITION BY app_name) AS is_latest FROM a"""

RATING_GAPS_SQL = _DEDUPED_CTE + """,
dd AS (SELECT DISTINCT app_name, rating_history_date FROM d WHERE rating_history_date IS NOT NULL),
g AS (
  SELECT app_name, lag(rating_history_date) OVER (PARTITION BY app_name ORDER BY rating_history_date) AS gap_start,
         rating_history_date AS gap_end FROM dd
)
SELECT app_name, gap_start, gap_end, CAST(date_diff('day', gap_start, gap_end) AS INTEGER) AS gap_days
FROM g WHERE gap_start IS NOT NULL AND date_diff('day', gap_start, gap_end) > 30"""

def category_rating_leaderboard_sql(first_release_sql: str) -> str:
    """Leaderboard SQL over a first-release statement and the rating loads."""
    return _DEDUPED_CTE + """,
v AS (SELECT * FROM d WHERE rating_moving_avg IS NOT NULL AND rating_history_date IS NOT NULL),
md AS (SELECT app_name, max(rating_history_date) AS rating_history_date FROM v GROUP BY app_name),
latest_rating AS (
  SELECT v.app_name, max(v.rating_moving_avg) AS rating_moving_avg
  FROM v JOIN md USING (app_name, rating_history_date) GROUP BY v.app_name
),
cats AS (SELECT DISTINCT app_name, app_category FROM (""" + first_release_sql + """) WHERE app_category IS NOT NULL)
SELECT c.app_category, count(DISTINCT c.app_name) AS apps, avg(r.rating_moving_avg) AS avg_rating
FROM cats c JOIN latest_rating r USING (app_name) GROUP BY c.app_category"""


def _leaderboard_sql() -> str:
    from apptrail.operators.changelog import FIRST_RELEASE_SQL
    return category_rating_leaderboard_sql(FIRST_RELEASE_SQL)


CATEGORY_RATING_LEADERBOARD_SQL = _leaderboard_sql()


RATING_LOAD_REVISIONS_SQL = """
WITH t AS (
  SELECT *, lag(inserted_at) OVER (PARTITION BY app_name ORDER BY inserted_at) AS prev
  FROM (SELECT DISTINCT app_name, inserted_at FROM rating_loads)
), p AS (
  SELECT app_name, inserted_at, rating_history_date AS d,
         max(CASE WHEN NOT isnan(rating_moving_avg) THEN rating_moving_avg END) AS r
  FROM rating_loads WHERE rating_history_date IS NOT NULL GROUP BY ALL
), n AS (
  SELECT t.app_name, t.inserted_at, t.prev, p.d, p.r FROM t JOIN p ON p.app_name = t.app_name AND p.inserted_at = t.inserted_at
  WHERE t.prev IS NOT NULL
), o AS (
  SELECT t.app_name, t.inserted_at, t.prev, p.d, p.r FROM t JOIN p ON p.app_name = t.app_name AND p.inserted_at = t.prev
)
SELECT coalesce(n.app_name, o.app_name) AS app_name, coalesce(n.inserted_at, o.inserted_at) AS inserted_at,
       coalesce(n.d, o.d) AS rating_history_date, coalesce(n.prev, o.prev) AS prev_inserted_at,
       CASE WHEN o.d IS NULL THEN 'added' WHEN n.d IS NULL THEN 'removed' ELSE 'changed' END AS change,
       o.r AS old_rating, n.r AS new_rating
FROM n FULL JOIN o ON n.app_name = o.app_name AND n.inserted_at = o.inserted_at AND n.d = o.d
WHERE n.d IS NULL OR o.d IS NULL OR n.r IS DISTINCT FROM o.r"""
