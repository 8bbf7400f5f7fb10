"""Runnable jobs: each takes a SparkSession and the folder holding the input
tables and returns the result DataFrame.

These are the entry points a scheduler calls; the operators they compose live
in `apptrail.operators`, `apptrail.plans` and `apptrail.streaming`. Jobs that
write tables write them under the session's shared checkpoint folder
(`spark.checkpoint.dir`) unless an output folder is given.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from apptrail import DEFAULT_BASE_URL, DEFAULT_RUN_TS
from apptrail.operators import analytics as AN
from apptrail.operators import attributes as A
from apptrail.operators import changelog as CL
from apptrail.operators import components as CO
from apptrail.operators import discovery as D
from apptrail.operators import extract as X
from apptrail.operators import forecast as FC
from apptrail.operators import loads as L
from apptrail.operators import milestone_forecast as MF
from apptrail.operators import ratings as R
from apptrail.operators import recrawl as RC
from apptrail.operators import timelines as TL
from apptrail.operators.partitioning import ROW_KEYS, spread
from apptrail.plans import run as P
from apptrail.session import checkpoint_dir, materialised
from apptrail.sources import part_tables, sinks
from apptrail.sources.tables import SCHEMAS
from apptrail.sources.tables import read_table as _read

PAGE = ["batch_id", "app_name", "link_seq"]


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spread(_read(spark, root, name), ROW_KEYS.get(name))


def _out(spark: SparkSession, name: str, out: str | None) -> str:
    return out or f"{checkpoint_dir(spark)}/{name}-{uuid.uuid4().hex}"


def _entries(spark, root):
    return read_table(spark, root, "changelog_entries")


def _kept(spark: SparkSession, root: str) -> DataFrame:
    return CL.kept_changelog(_entries(spark, root))


def _snapshots(spark, root):
    return read_table(spark, root, "page_snapshots")


def _seeds(spark, root):
    return _read(spark, root, "developer_list")


def _loads(spark, root):
    return read_table(spark, root, "rating_loads")


def _payloads(spark, root):
    return read_table(spark, root, "series_payloads")


# --- changelog -------------------------------------------------------------

def classify_changelog(spark: SparkSession, root: str) -> DataFrame:
    return CL.classify_changelog(_entries(spark, root)).select(
        "batch_id", "app_name", "link_seq", "entry_seq", "description", "installs", "update")


def parse_changelog_dates(spark: SparkSession, root: str) -> DataFrame:
    return CL.parse_changelog_dates(_entries(spark, root))


def sort_changelog(spark: SparkSession, root: str) -> DataFrame:
    return CL.sort_changelog(_kept(spark, root))


def first_release(spark: SparkSession, root: str) -> DataFrame:
    return CL.first_release(_kept(spark, root))


def install_milestones(spark: SparkSession, root: str) -> DataFrame:
    return CL.install_milestones(_kept(spark, root)).drop("two_milestones", "n")


def install_history(spark: SparkSession, root: str) -> DataFrame:
    return CL.install_history(_kept(spark, root))


def app_summary(spark: SparkSession, root: str, run_ts: str = DEFAULT_RUN_TS) -> DataFrame:
    return CL.app_summary(_kept(spark, root), run_ts)


def download_history_build(spark: SparkSession, root: str, run_ts: str = DEFAULT_RUN_TS, out: str | None = None) -> DataFrame:
    """Append the download history of one run and the pages it leaves out; returns the history table."""
    entries, folder = _entries(spark, root), _out(spark, "download-history", out)
    sinks.append_table(CL.rejected_changelog_pages(entries).withColumn("inserted_at", CL.ts_literal(run_ts)), f"{folder}/rejected")
    history = sinks.declare_timestamps(CL.download_history(CL.kept_changelog(entries), run_ts), sinks.DOWNLOAD_HISTORY_TIMESTAMPS)
    return sinks.append_and_read(history, f"{folder}/download_history")


def download_history_wide(spark: SparkSession, root: str, run_ts: str = DEFAULT_RUN_TS) -> DataFrame:
    history = CL.download_history(_kept(spark, root), run_ts)
    tiles = A.pivot_info_tiles(read_table(spark, root, "info_tiles"))
    stars = A.pivot_star_votes(read_table(spark, root, "star_rows"))
    return P.download_history_wide(history, tiles, stars)


# --- changelog analytics -----------------------------------------------------

def developer_portfolio(spark: SparkSession, root: str) -> DataFrame:
    return AN.developer_portfolio(_kept(spark, root))


def install_bucket_distribution(spark: SparkSession, root: str) -> DataFrame:
    return AN.install_bucket_distribution(CL.install_milestones(_kept(spark, root)))


def category_release_counts(spark: SparkSession, root: str) -> DataFrame:
    return AN.category_release_counts(CL.first_release(_kept(spark, root)))


def milestone_growth(spark: SparkSession, root: str) -> DataFrame:
    return AN.milestone_growth(CL.install_milestones(_kept(spark, root)))


def update_frequency(spark: SparkSession, root: str) -> DataFrame:
    return AN.update_frequency(_kept(spark, root))


def stale_apps(spark: SparkSession, root: str, run_ts: str = DEFAULT_RUN_TS, days: int = 365) -> DataFrame:
    return AN.stale_apps(_kept(spark, root), run_ts, days)


def cross_developer_apps(spark: SparkSession, root: str) -> DataFrame:
    return AN.cross_developer_apps(_entries(spark, root))


def developer_app_components(spark: SparkSession, root: str) -> DataFrame:
    return CO.developer_app_components(_entries(spark, root))


def monthly_changelog_activity(spark: SparkSession, root: str) -> DataFrame:
    return AN.monthly_changelog_activity(_kept(spark, root))


def installed_base_by_month(spark: SparkSession, root: str) -> DataFrame:
    return AN.installed_base_by_month(_kept(spark, root))


def approx_distinct_apps_per_category(spark: SparkSession, root: str) -> DataFrame:
    return AN.approx_distinct_apps_per_category(CL.first_release(_kept(spark, root)))


def approx_heavy_descriptions(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    return AN.approx_heavy_descriptions(_entries(spark, root), k)


def approx_install_floor_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return AN.approx_install_floor_quantiles(CL.install_milestones(_kept(spark, root)))


def store_absences(spark: SparkSession, root: str) -> DataFrame:
    return TL.store_absences(_kept(spark, root))


def time_to_installs(spark: SparkSession, root: str) -> DataFrame:
    return TL.time_to_installs(_kept(spark, root))


def forecast_next_milestone(spark: SparkSession, root: str, cutoff: str = "2020-01-01 00:00:00", horizon: int = 365) -> DataFrame:
    """When each app will report its next install milestone, forecast from what came before the cutoff."""
    return MF.forecast_next_milestone(CL.install_history(_kept(spark, root)), cutoff, horizon)


def app_catalogue(spark: SparkSession, root: str) -> DataFrame:
    return AN.app_catalogue(_kept(spark, root), _entries(spark, root), read_table(spark, root, "info_tiles"),
                            read_table(spark, root, "star_rows"), _loads(spark, root))


# --- tiles and stars --------------------------------------------------------

def pivot_info_tiles(spark: SparkSession, root: str) -> DataFrame:
    return A.pivot_info_tiles(read_table(spark, root, "info_tiles"))


def tile_key_catalog(spark: SparkSession, root: str) -> DataFrame:
    return A.tile_key_catalog(read_table(spark, root, "info_tiles"))


def app_tile_profile(spark: SparkSession, root: str) -> DataFrame:
    return A.app_tile_profile(read_table(spark, root, "info_tiles"))


def star_pairs(spark: SparkSession, root: str) -> DataFrame:
    return A.star_pairs(read_table(spark, root, "star_rows"))


def pivot_star_votes(spark: SparkSession, root: str) -> DataFrame:
    return A.pivot_star_votes(read_table(spark, root, "star_rows"))


def star_vote_summary(spark: SparkSession, root: str) -> DataFrame:
    return A.star_vote_summary(read_table(spark, root, "star_rows"))


# --- rating series ----------------------------------------------------------

def decode_rating_series(spark: SparkSession, root: str) -> DataFrame:
    return R.decode_rating_series(_payloads(spark, root), PAGE)


def explode_series_items(spark: SparkSession, root: str) -> DataFrame:
    return R.explode_series_items(_payloads(spark, root), PAGE)


def carry_forward_series(spark: SparkSession, root: str) -> DataFrame:
    return R.carry_forward_series(_payloads(spark, root), PAGE)


def rating_history_build(spark: SparkSession, root: str, run_ts: str = DEFAULT_RUN_TS, out: str | None = None) -> DataFrame:
    """Append the rating history of one run and the payloads it rejects; returns the history table."""
    folder = _out(spark, "rating-history", out)
    checked = materialised(R.checked_series(_payloads(spark, root), PAGE), "rating-series")
    sinks.append_table(R.rejected_rows(checked, PAGE).withColumn("inserted_at", CL.ts_literal(run_ts)), f"{folder}/rejected")
    history = sinks.declare_timestamps(R.history_rows(checked, PAGE, run_ts).drop("point_seq"), sinks.RATING_HISTORY_TIMESTAMPS)
    return sinks.append_and_read(history, f"{folder}/rating_history")


def rating_points_last_row(spark: SparkSession, root: str, run_ts: str = DEFAULT_RUN_TS) -> DataFrame:
    return R.rating_points_last_row(_payloads(spark, root), PAGE, run_ts)


# --- rating loads -----------------------------------------------------------

def dedupe_rating_loads(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Each app's latest load without exact repeats, committed as a new version of the cleaned table."""
    path = _out(spark, "rating-loads", out)
    sinks.replace_table(L.dedupe_rating_loads(_loads(spark, root)), path)
    return sinks.read_current(spark, path)


def rating_load_revisions(spark: SparkSession, root: str) -> DataFrame:
    return L.rating_load_revisions(_loads(spark, root))


def latest_rating_per_app(spark: SparkSession, root: str) -> DataFrame:
    return L.latest_rating_per_app(_loads(spark, root))


def rating_monthly(spark: SparkSession, root: str) -> DataFrame:
    return L.rating_monthly(_loads(spark, root))


def rating_change_events(spark: SparkSession, root: str, threshold: float = 0.1) -> DataFrame:
    return L.rating_change_events(_loads(spark, root), threshold)


def annotation_events(spark: SparkSession, root: str) -> DataFrame:
    return L.annotation_events(_loads(spark, root))


def rating_load_audit(spark: SparkSession, root: str) -> DataFrame:
    return L.rating_load_audit(_loads(spark, root))


def rating_gaps(spark: SparkSession, root: str, min_days: int = 30) -> DataFrame:
    return L.rating_gaps(_loads(spark, root), min_days)


def approx_rating_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return L.approx_rating_quantiles(_loads(spark, root))


def category_rating_leaderboard(spark: SparkSession, root: str) -> DataFrame:
    return L.category_rating_leaderboard(CL.first_release(_kept(spark, root)), _loads(spark, root))


def upsert_rating_history(spark: SparkSession, root: str, run_ts: str = DEFAULT_RUN_TS,
                          table: str | None = None) -> DataFrame:
    """Merge this run's rating rows into the rating-history table and commit
    the merged table as a new version; returns the committed table."""
    new = R.rating_history(_payloads(spark, root), PAGE, run_ts)
    merged = L.upsert_rating_history(_loads(spark, root), new)
    path = _out(spark, "rating_history", table)
    sinks.replace_table(sinks.declare_timestamps(merged, sinks.RATING_HISTORY_TIMESTAMPS), path)
    return sinks.read_current(spark, path)


def rating_history_current(spark: SparkSession, root: str, run_ts: str = DEFAULT_RUN_TS, table: str | None = None) -> DataFrame:
    """Bring the keyed rating table up to date with this run; only buckets of rows that changed are written."""
    merged = L.upsert_rating_history(_loads(spark, root), R.rating_history(_payloads(spark, root), PAGE, run_ts))
    path = _out(spark, "rating-current", table)
    part_tables.replace_changed_buckets(L.rating_history_current(merged), path, ["app_name", "rating_history_date"])
    return part_tables.read_buckets(spark, path, SCHEMAS["rating_loads"])


def compact_rating_history(spark: SparkSession, root: str, target: int = 128 << 20, table: str | None = None) -> DataFrame:
    """Store the loads as parts of each load day, merge these into files near `target` bytes and read all back."""
    path = _out(spark, "rating-parts", table)
    part_tables.append_rows(_loads(spark, root).withColumn("load_day", F.to_date("inserted_at")), path, "load_day")
    part_tables.merge_small_files(spark, path, SCHEMAS["rating_loads"], target)
    return part_tables.read_rows(spark, path, SCHEMAS["rating_loads"])


def release_rating_impact(spark: SparkSession, root: str, days: int = 28) -> DataFrame:
    return TL.release_rating_impact(_kept(spark, root), _loads(spark, root), days)


def changelog_with_ratings(spark: SparkSession, root: str) -> DataFrame:
    return TL.changelog_with_ratings(_kept(spark, root), _loads(spark, root))


def rating_level_shifts(spark: SparkSession, root: str, penalty: float = 0.1) -> DataFrame:
    return TL.rating_level_shifts(_loads(spark, root), penalty)


def forecast_rating_trend(spark: SparkSession, root: str, horizon: int = 4) -> DataFrame:
    """Rating forecast `horizon` weeks after each app's latest rated week."""
    return FC.forecast_rating_trend(_loads(spark, root), _kept(spark, root), horizon)


# --- seeds, snapshots and pages ---------------------------------------------

def filter_enabled_seeds(spark: SparkSession, root: str) -> DataFrame:
    return D.filter_enabled_seeds(_seeds(spark, root))


def resolve_seed_urls(spark: SparkSession, root: str, base: str = DEFAULT_BASE_URL) -> DataFrame:
    return D.resolve_seed_urls(_seeds(spark, root), base)


def seed_discovery(spark: SparkSession, root: str, base: str = DEFAULT_BASE_URL) -> DataFrame:
    return D.seed_links(_seeds(spark, root), _snapshots(spark, root), base)


def developers_with_links(spark: SparkSession, root: str, base: str = DEFAULT_BASE_URL) -> DataFrame:
    return D.developers_with_links(seed_discovery(spark, root, base))


def duplicate_link_report(spark: SparkSession, root: str, base: str = DEFAULT_BASE_URL) -> DataFrame:
    return D.duplicate_link_report(seed_discovery(spark, root, base))


def missing_pages(spark: SparkSession, root: str, base: str = DEFAULT_BASE_URL) -> DataFrame:
    return D.missing_pages(_seeds(spark, root), _snapshots(spark, root), base)


def latest_snapshot_per_url(spark: SparkSession, root: str) -> DataFrame:
    return D.latest_snapshot_per_url(_snapshots(spark, root))


def snapshot_change_detection(spark: SparkSession, root: str) -> DataFrame:
    return D.snapshot_change_detection(_snapshots(spark, root))


def crawl_coverage(spark: SparkSession, root: str) -> DataFrame:
    return D.crawl_coverage(_snapshots(spark, root))


def extract_app_links(spark: SparkSession, root: str) -> DataFrame:
    return X.extract_app_links(_snapshots(spark, root))


def _details(spark, root):
    s = _snapshots(spark, root)
    return X.parse_details(s.where(X.is_detail_page() & F.col("html").isNotNull()))


def extract_changelog(spark: SparkSession, root: str) -> DataFrame:
    return X.extract_changelog(_details(spark, root))


def extract_change_type(spark: SparkSession, root: str) -> DataFrame:
    return X.extract_change_type(_details(spark, root))


def extract_info_tiles(spark: SparkSession, root: str) -> DataFrame:
    return X.extract_info_tiles(_details(spark, root))


def extract_star_votes(spark: SparkSession, root: str) -> DataFrame:
    return X.extract_star_votes(_details(spark, root))


def extract_script_payload(spark: SparkSession, root: str) -> DataFrame:
    return X.extract_script_payload(_details(spark, root))


def classify_snapshots(spark: SparkSession, root: str) -> DataFrame:
    return X.classify_snapshots(_snapshots(spark, root))


def parse_detail_pages(spark: SparkSession, root: str) -> DataFrame:
    return P.parse_detail_pages(_snapshots(spark, root))


def tile_value_history(spark: SparkSession, root: str) -> DataFrame:
    """What each app page's tiles showed over time, age warnings passed over."""
    return TL.tile_value_history(_details(spark, root).where(RC.not_warned()))


def download_history_current(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """Bring the keyed table of changelog entries up to date with all stored pages."""
    pages = P.page_reason(_details(spark, root).where(RC.not_warned())).where(F.col("reason").isNull())
    current, path = TL.download_history_current(pages), _out(spark, "download-current", table)
    part_tables.replace_changed_buckets(current, path, ["requested_url", "date", "description"])
    return part_tables.read_buckets(spark, path, current.schema)


def refetch_plan(spark: SparkSession, root: str, run_ts: str = "2020-11-01 00:00:00", mean_days: float = 14.0) -> DataFrame:
    return RC.refetch_plan(_snapshots(spark, root), run_ts, mean_days)


def markup_drift(spark: SparkSession, root: str) -> DataFrame:
    return RC.markup_drift(_snapshots(spark, root))


# --- runs -------------------------------------------------------------------

def scrape_run(spark: SparkSession, root: str, run_ts: str = DEFAULT_RUN_TS, out: str | None = None,
               base: str = DEFAULT_BASE_URL) -> DataFrame:
    """Run the pipeline once and report the rows it appended per batch."""
    paths = P.scrape_run(spark, _seeds(spark, root), _snapshots(spark, root), _out(spark, "scrape-run", out),
                         run_ts, base)
    return P.run_report(spark, paths)


def run_page_ledger(spark: SparkSession, root: str, base: str = DEFAULT_BASE_URL, out: str | None = None) -> DataFrame:
    """Account for every page a run needs; the URLs to fetch again are written as a table of their own."""
    folder = _out(spark, "page-ledger", out)
    ledger = sinks.append_and_read(P.run_page_ledger(_seeds(spark, root), _snapshots(spark, root), base), f"{folder}/ledger")
    sinks.append_table(ledger.where("refetch").select("url").distinct(), f"{folder}/refetch")
    return ledger


def load_histories(spark: SparkSession, root: str, run_ts: str = DEFAULT_RUN_TS,
                   out: str | None = None) -> DataFrame:
    """Append both history tables from the extracted tables; rows per batch."""
    paths = P.load_histories(spark, _entries(spark, root), _payloads(spark, root),
                             _out(spark, "histories", out), run_ts)
    return P.run_report(spark, paths)


def resume_scrape_run(spark: SparkSession, root: str, run_ts: str = DEFAULT_RUN_TS,
                      out: str | None = None) -> DataFrame:
    """Load (or finish loading) every enabled batch exactly once; rows per batch."""
    out = _out(spark, "resumable-load", out)
    P.resumable_load(spark, _seeds(spark, root), _entries(spark, root), _payloads(spark, root), out, run_ts)
    return P.loaded_counts(spark, _seeds(spark, root), out)
