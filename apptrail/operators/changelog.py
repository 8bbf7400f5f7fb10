"""Changelog jobs: classify entries, parse dates, summarise each app.

Input rows: (batch_id, app_name, link_seq, entry_seq, date, status,
description), one per changelog item of an extracted app page. An app is
K = (batch_id, app_name); a page is (batch_id, app_name, link_seq).

Chronological order within K is: parsed date ascending with nulls last,
then link_seq, then entry_seq; exact repeated rows count separately.

Scale notes
-----------
* One app may hold a large share of all rows. Nothing here sorts a whole app
  in one task: the release is a `min` over a struct (partial aggregation on
  the map side), and the last two install rows come from a `row_number() <= 2`
  filter that Spark turns into a map-side `WindowGroupLimit`, so at most two
  rows per app and map task cross the shuffle.
* Positions within an app (`sort_changelog`, `install_history`) use a
  range-partitioned numbering instead of a window over the app.
* The per-app summary and the set of bad pages are written before they are
  joined to the rows, so Spark broadcasts them when they are small and
  otherwise splits the partitions of a hot app or page.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from apptrail import DEFAULT_RUN_TS
from apptrail.functions import columns as C
from apptrail.operators.ranking import balanced_row_number
from apptrail.session import materialised

K = ["batch_id", "app_name"]
PAGE = ["batch_id", "app_name", "link_seq"]


def ts_literal(run_ts) -> Column:
    """The load time of a run as a TIMESTAMP_NTZ literal."""
    return F.lit(str(run_ts)).cast("timestamp_ntz")


def classify_changelog(entries: DataFrame) -> DataFrame:
    """Add `installs` and `update`, the install-milestone and version parts of
    each description (NULL when absent; a row may have both)."""
    return entries.withColumns({
        "installs": C.extract_installs("description"),
        "update": C.extract_version("description"),
    })


def with_parsed_dates(entries: DataFrame) -> DataFrame:
    """Add `date_ts`, `status_ts` and `bad` (text that is no date)."""
    d, s = F.col("_date_text"), F.col("_status_text")
    return (entries
            .withColumns({"_date_text": C.strip_to_null("date"), "_status_text": C.strip_to_null("status")})
            .withColumns({"date_ts": C.parse_clean_date(d), "status_ts": C.parse_clean_date(s)})
            .withColumn("bad", (d.isNotNull() & F.col("date_ts").isNull())
                        | (s.isNotNull() & F.col("status_ts").isNull()))
            .drop("_date_text", "_status_text"))


def bad_pages(parsed: DataFrame) -> DataFrame:
    """Pages holding at least one row whose date or status is no date.

    A per-page `bool_or` (combined on the map side) computes the flag once per
    row; a plain filter would be pushed into the scan with the date parsing
    copied into the predicate.
    """
    flagged = parsed.groupBy(*PAGE).agg(F.bool_or("bad").alias("any_bad"))
    return materialised(flagged.where(F.col("any_bad")).drop("any_bad"), "bad-pages")


def parse_changelog_dates(entries: DataFrame) -> DataFrame:
    """Parsed dates of every row plus `bad_page` for every row of a bad page."""
    parsed = with_parsed_dates(entries)
    flagged = bad_pages(parsed).withColumn("bad_page", F.lit(True))
    return (parsed.join(flagged, PAGE, "left")
            .select("batch_id", "app_name", "link_seq", "entry_seq", "date_ts", "status_ts", "bad",
                    F.coalesce("bad_page", F.lit(False)).alias("bad_page")))


def kept_changelog(entries: DataFrame) -> DataFrame:
    """Rows of pages without bad dates, dates parsed and entries classified."""
    parsed = with_parsed_dates(entries)
    kept = parsed.join(bad_pages(parsed), PAGE, "left_anti")
    return classify_changelog(kept)


def rejected_changelog_pages(entries: DataFrame) -> DataFrame:
    """Pages left out of the download history, with the reason."""
    return (bad_pages(with_parsed_dates(entries))
            .withColumn("reason", F.lit("changelog date or status text is not a date")))


def _chrono_asc() -> list[Column]:
    return [F.col("date_ts").asc_nulls_last(), F.col("link_seq").asc(), F.col("entry_seq").asc()]


def _chrono_desc() -> list[Column]:
    return [F.col("date_ts").desc_nulls_first(), F.col("link_seq").desc(), F.col("entry_seq").desc()]


def first_release(kept: DataFrame, whole_word_category: bool = False) -> DataFrame:
    """Per app, its chronologically first version row taken as the release.

    `whole_word_category` reads the category with word boundaries and trims it.
    """
    first = (kept.where(F.col("update").isNotNull())
             .groupBy(*K)
             .agg(F.min(F.struct(F.col("date_ts").isNull().alias("undated"), "date_ts", "link_seq",
                                 "entry_seq", "description")).alias("r")))
    return first.select(
        *K,
        F.col("r.date_ts").alias("release_date"),
        F.col("r.description").alias("release_description"),
        C.extract_category("r.description", whole_word_category).alias("app_category"),
        F.year("r.date_ts").alias("release_year"),
    )


def install_milestones(kept: DataFrame) -> DataFrame:
    """Per app, the previous and latest of its last two install rows that carry
    a date; with one such row, latest copies previous."""
    w = Window.partitionBy(*K).orderBy(*_chrono_desc())
    last_two = (kept.where(F.col("installs").isNotNull())
                .select(*K, "date_ts", "link_seq", "entry_seq", "installs")
                .withColumn("rn", F.row_number().over(w))
                .where(F.col("rn") <= 2)
                .where(F.col("date_ts").isNotNull()))
    m = F.struct("date_ts", "link_seq", "entry_seq", C.installs_bucket("installs").alias("bucket"))
    agg = last_two.groupBy(*K).agg(F.min(m).alias("p"), F.max(m).alias("l"), F.count(F.lit(1)).alias("n"))
    return agg.select(
        *K,
        F.col("p.date_ts").alias("previous_date"),
        F.col("p.bucket").alias("previous_installs"),
        F.col("l.date_ts").alias("latest_date"),
        F.col("l.bucket").alias("latest_installs"),
        # previous and latest are two rows (not a single milestone copied)
        (F.col("n") == 2).alias("two_milestones"),
    )


SUMMARY_COLUMNS = ["release_date", "release_description", "latest_date", "latest_installs",
                   "previous_date", "previous_installs", "inserted_at", "app_category", "release_year"]


def app_summary(kept: DataFrame, run_ts, whole_word_category: bool = False) -> DataFrame:
    """One row per app with a version row: release, category, year and the
    last two install milestones, stamped with the run time."""
    rel = first_release(kept, whole_word_category)
    ms = install_milestones(kept).drop("two_milestones")
    return (rel.join(ms, K, "left")
            .withColumn("inserted_at", ts_literal(run_ts))
            .select(*K, *SUMMARY_COLUMNS))


def download_history(kept: DataFrame, run_ts, whole_word_category: bool = False) -> DataFrame:
    """Every kept changelog row with its app's summary (NULL where the app has
    no version row); the row count equals the kept input rows."""
    summary = materialised(app_summary(kept, run_ts, whole_word_category), "app-summary")
    rows = kept.select(*K, "link_seq", "entry_seq", F.col("date_ts").alias("date"),
                       F.col("status_ts").alias("status"), "description", "installs", "update")
    return rows.join(summary, K, "left").select(
        *K, "link_seq", "entry_seq", "date", "status", "description", "installs", "update",
        *SUMMARY_COLUMNS)


def sort_changelog(kept: DataFrame) -> DataFrame:
    """Position of every kept row in its app's chronological order (1, 2, ...).

    Positions come from a range-partitioned numbering, so an app holding a
    large share of the rows is spread over many tasks.
    """
    rows = kept.select(*K, "link_seq", "entry_seq", "date_ts")
    return balanced_row_number(rows, K, _chrono_asc(), "pos").select(
        *K, "link_seq", "entry_seq", "date_ts", "pos")


def install_history(kept: DataFrame) -> DataFrame:
    """Every dated install row with its numeric floor and the days since the
    app's previous dated install row.

    Rows are numbered per app with the balanced numbering, and the previous
    row is found by an equi-join on (app, number - 1), which spreads a hot
    app's rows over all tasks.
    """
    ev = (kept.where(F.col("installs").isNotNull() & F.col("date_ts").isNotNull())
          .select(*K, "link_seq", "entry_seq", F.col("date_ts").alias("date"),
                  C.strip(C.installs_bucket("installs")).alias("bucket")))
    ranked = balanced_row_number(ev, K, [F.col("date").asc(), F.col("link_seq").asc(), F.col("entry_seq").asc()], "n")
    prev = ranked.select(*K, (F.col("n") + 1).alias("n"), F.col("date").alias("prev_date"))
    return (ranked.join(prev, [*K, "n"], "left")
            .withColumn("installs_floor", C.digits_floor("bucket"))
            .withColumn("days_since_prev", C.whole_days("prev_date", "date"))
            .select(*K, "link_seq", "entry_seq", "date", "bucket", "installs_floor", "prev_date",
                    "days_since_prev"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) over the `changelog_entries` view, used by the tests
# as an independent statement of each result.
# ---------------------------------------------------------------------------

_WS_RE = r"[\s\x{0b}\x{1c}-\x{1f}\x{85}\pZ]"


def _sql_strip(x: str) -> str:
    return f"regexp_replace({x}, '^{_WS_RE}+|{_WS_RE}+$', '', 'g')"


def _sql_date(x: str) -> str:
    return (f"CAST(try_strptime(nullif({_sql_strip(x)}, ''), "
            f"['%b %d, %Y', '%B %d, %Y', '%m/%d/%Y', '%Y-%m-%d']) AS TIMESTAMP)")


def _sql_bad(x: str) -> str:
    return f"(nullif({_sql_strip(x)}, '') IS NOT NULL AND {_sql_date(x)} IS NULL)"


CHANGELOG_KEPT_SQL = f"""
WITH parsed AS (
  SELECT *, {_sql_date('date')} AS date_ts, {_sql_date('status')} AS status_ts,
         {_sql_bad('date')} OR {_sql_bad('status')} AS bad
  FROM changelog_entries
), badp AS (
  SELECT DISTINCT batch_id, app_name, link_seq FROM parsed WHERE bad
), kept AS (
  SELECT p.*,
    CASE WHEN regexp_matches(description, '.*installs') THEN regexp_extract(description, '.*installs') END AS installs,
    CASE WHEN regexp_matches(description, 'Version.*') THEN regexp_extract(description, 'Version.*') END AS "update"
  FROM parsed p
  WHERE NOT EXISTS (SELECT 1 FROM badp b WHERE b.batch_id = p.batch_id AND b.app_name = p.app_name AND b.link_seq = p.link_seq)
)"""

CLASSIFY_CHANGELOG_SQL = """
SELECT batch_id, app_name, link_seq, entry_seq, description,
  CASE WHEN regexp_matches(description, '.*installs') THEN regexp_extract(description, '.*installs') END AS installs,
  CASE WHEN regexp_matches(description, 'Version.*') THEN regexp_extract(description, 'Version.*') END AS "update"
FROM changelog_entries"""

PARSE_CHANGELOG_DATES_SQL = f"""
WITH parsed AS (
  SELECT batch_id, app_name, link_seq, entry_seq, {_sql_date('date')} AS date_ts, {_sql_date('status')} AS status_ts,
         {_sql_bad('date')} OR {_sql_bad('status')} AS bad
  FROM changelog_entries
)
SELECT *, bool_or(bad) OVER (PARTITION BY batch_id, app_name, link_seq) AS bad_page FROM parsed"""

SORT_CHANGELOG_SQL = CHANGELOG_KEPT_SQL + """
SELECT batch_id, app_name, link_seq, entry_seq, date_ts,
  row_number() OVER (PARTITION BY batch_id, app_name ORDER BY date_ts ASC NULLS LAST, link_seq, entry_seq) AS pos
FROM kept"""

# The release and the milestones written the way the original pandas job
# derives them: sort, take head/tail, rank, self-join, then join.
_SUMMARY_CTES = CHANGELOG_KEPT_SQL + """,
ordered AS (
  SELECT *, row_number() OVER (PARTITION BY batch_id, app_name ORDER BY date_ts ASC NULLS LAST, link_seq, entry_seq) AS pos
  FROM kept
), inst AS (
  SELECT *, row_number() OVER (PARTITION BY batch_id, app_name ORDER BY pos DESC) AS from_end
  FROM ordered WHERE installs IS NOT NULL
), last2 AS (
  SELECT *, CASE WHEN date_ts IS NOT NULL THEN row_number() OVER (PARTITION BY batch_id, app_name, date_ts IS NULL ORDER BY pos) END AS rnk
  FROM inst WHERE from_end <= 2
), prev AS (
  SELECT batch_id, app_name, date_ts AS previous_date, replace(installs, 'installs', '') AS previous_installs FROM last2 WHERE rnk = 1
), latest AS (
  SELECT batch_id, app_name, date_ts AS latest_date, replace(installs, 'installs', '') AS latest_installs FROM last2 WHERE rnk = 2
), milestones AS (
  SELECT p.batch_id, p.app_name, p.previous_date, p.previous_installs,
         coalesce(l.latest_date, p.previous_date) AS latest_date,
         coalesce(l.latest_installs, p.previous_installs) AS latest_installs,
         l.batch_id IS NOT NULL AS two_milestones
  FROM prev p LEFT JOIN latest l ON p.batch_id = l.batch_id AND p.app_name = l.app_name
), rel AS (
  SELECT batch_id, app_name, date_ts AS release_date, description AS release_description
  FROM (SELECT *, row_number() OVER (PARTITION BY batch_id, app_name ORDER BY pos) AS r FROM ordered WHERE "update" IS NOT NULL)
  WHERE r = 1
), rel2 AS (
  SELECT *,
    trim(CASE WHEN regexp_matches(release_description, 'in.*for') THEN regexp_extract(release_description, 'in(.*)for', 1) END, 'app_category') AS app_category,
    CAST(year(release_date) AS INTEGER) AS release_year
  FROM rel
), summary AS (
  SELECT r.batch_id, r.app_name, r.release_date, r.release_description, m.latest_date, m.latest_installs,
         m.previous_date, m.previous_installs, TIMESTAMP '{run_ts}' AS inserted_at, r.app_category, r.release_year
  FROM rel2 r LEFT JOIN milestones m ON r.batch_id = m.batch_id AND r.app_name = m.app_name
)"""


def summary_sql(run_ts: str) -> str:
    return _SUMMARY_CTES.replace("{run_ts}", str(run_ts))


FIRST_RELEASE_SQL = _SUMMARY_CTES + """
SELECT batch_id, app_name, release_date, release_description, app_category, release_year FROM rel2"""

INSTALL_MILESTONES_SQL = _SUMMARY_CTES + """
SELECT batch_id, app_name, previous_date, previous_installs, latest_date, latest_installs FROM milestones"""

INSTALL_HISTORY_SQL = CHANGELOG_KEPT_SQL + f""",
ev AS (
  SELECT batch_id, app_name, link_seq, entry_seq, date_ts AS date, {_sql_strip("replace(installs, 'installs', '')")} AS bucket
  FROM kept WHERE installs IS NOT NULL AND date_ts IS NOT NULL
)
SELECT *, TRY_CAST(nullif(regexp_replace(bucket, '[^0-9]', '', 'g'), '') AS BIGINT) AS installs_floor,
  lag(date) OVER w AS prev_date,
  CAST(date_diff('day', lag(date) OVER w, date) AS INTEGER) AS days_since_prev
FROM ev WINDOW w AS (PARTITION BY batch_id, app_name ORDER BY date, link_seq, entry_seq)"""

APP_SUMMARY_SQL = summary_sql(DEFAULT_RUN_TS) + """
SELECT * FROM summary"""

DOWNLOAD_HISTORY_BUILD_SQL = summary_sql(DEFAULT_RUN_TS) + """
SELECT k.batch_id, k.app_name, k.link_seq, k.entry_seq, k.date_ts AS date, k.status_ts AS status, k.description,
       k.installs, k."update", s.release_date, s.release_description, s.latest_date, s.latest_installs,
       s.previous_date, s.previous_installs, s.inserted_at, s.app_category, s.release_year
FROM kept k LEFT JOIN summary s ON k.batch_id = s.batch_id AND k.app_name = s.app_name"""
