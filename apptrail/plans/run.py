"""End-to-end runs: seeds and stored pages to the two history tables.

    seeds -> enabled -> listing URL -> current listing page -> app links
          -> current app page -> parse once -> quarantine bad pages
          -> changelog -> download history (widened with tiles and stars)
          -> series    -> rating history
          -> rejected pages and seeds, with the reason

Every app link of a developer is a page (batch_id, app_name, link_seq); an app
linked twice is loaded twice, as the crawl did. The app links and the parsed
pages are written once to the shared checkpoint folder (HTML dropped), which
cuts the lineage and lets every consumer read them without parsing again.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from apptrail import DEFAULT_BASE_URL, DEFAULT_RUN_TS
from apptrail.functions import columns as C
from apptrail.operators import attributes as A
from apptrail.operators import changelog as CL
from apptrail.operators import ratings as R
from apptrail.operators.discovery import current_pages, filter_enabled_seeds, listing_seeds, rejected_seeds, resolve_seed_urls, seed_links
from apptrail.operators.extract import (block_rows, changelog_items, has_missing_src, paired_cells,
                                        parse_details, tile_rows)
from apptrail.session import materialised
from apptrail.sources import sinks

PAGE = ["batch_id", "app_name", "link_seq"]


def page_reason(parsed: DataFrame) -> DataFrame:
    """Add `app_name` (from the final URL) and `reason` (NULL for a good page)
    to parsed app pages; the series columns of the decode are kept."""
    d = R.with_rejection(parsed)
    bad_date = F.exists("changelog", lambda c: C.is_bad_date(c["date"]) | C.is_bad_date(c["status"]))
    reason = (F.when(F.col("error").isNotNull(), F.concat(F.lit("page cannot be parsed: "), "error"))
              .when(~F.col("html_ok"), "page was not stored (failed fetch)")
              .when(~F.col("changelog_ok"), "changelog item without date or description")
              .when(F.exists("blocks", lambda b: has_missing_src(paired_cells(b["votes"], b["star_imgs"]))),
                    "star image without source")
              .when(F.col("payload").isNull(), "no rating series script")
              .when(F.col("reason").isNotNull(), F.concat(F.lit("rating series: "), F.col("reason")))
              .when(bad_date, "changelog date is not a date"))
    return (d.withColumn("app_name", C.app_name_from_url("final_url"))
            .withColumn("reason", reason))


def parse_detail_pages(snapshots: DataFrame) -> DataFrame:
    """One row per stored app page: ok, or the reason it is quarantined."""
    parsed = parse_details(snapshots.where(F.col("requested_url").contains("/app/")))
    r = page_reason(parsed)
    return r.select("snapshot_id", "app_name", F.col("reason").isNull().alias("ok"), "reason")


def download_history_wide(history: DataFrame, tiles_long: DataFrame, stars_long: DataFrame) -> DataFrame:
    """Download-history rows with one column per tile key and star_N key.

    The key list is the only thing brought to the driver: it is the table's
    column set, one short string per distinct key.
    """
    attrs = materialised(A.page_attributes(tiles_long, stars_long), "page-attributes")
    keys = [r.k for r in attrs.select(F.explode(F.map_keys("attrs")).alias("k")).distinct().collect()]
    level = {k: int(k.removeprefix("star_")) for k in keys if re.fullmatch("star_[0-9]+", k)}
    return A.widen(history, attrs, sorted(keys, key=lambda k: (k in level, level.get(k, 0), k)))


def scrape_run(spark: SparkSession, seeds: DataFrame, snapshots: DataFrame, out: str,
               run_ts: str = DEFAULT_RUN_TS, base: str = DEFAULT_BASE_URL,
               require_main_content: bool = False, whole_word_category: bool = False) -> dict[str, str]:
    """Run the whole pipeline for one run time and append to the tables in `out`.

    Pages without the info-tile container are parsed anyway unless
    `require_main_content` is set, which rejects them (for a refetch).
    Returns the paths of the download_history, rating_history and rejected tables.
    """
    # The links and the parsed, linked pages are written once; every later step reads them.
    links = materialised(seed_links(seeds, snapshots, base), "app-links")
    pages = current_pages(parse_details, snapshots, links.select(F.col("app_url").alias("url")))
    checked = page_reason(pages).drop("series", "points", "items")
    # An age warning was stored in place of the app page.
    checked = checked.withColumn("reason", F.when(
        F.coalesce(F.col("final_url").contains("mature-warning"), F.lit(False)), "age warning: fetch again").otherwise(F.col("reason")))
    if require_main_content:
        checked = checked.withColumn("reason", F.coalesce(
            "reason", F.when(~F.col("has_main_content"), F.lit("info-tile container missing"))))

    linked = materialised(links.join(checked.withColumnRenamed("requested_url", "app_url"), "app_url"), "parsed-pages")
    good = linked.where(F.col("reason").isNull())

    changelog = changelog_items(good, PAGE).drop("change_type")
    history = CL.download_history(CL.kept_changelog(changelog), run_ts, whole_word_category)
    tiles_long = A.pivot_info_tiles(tile_rows(good, PAGE))
    stars_long = A.pivot_star_votes(block_rows(good, PAGE))
    wide = sinks.declare_timestamps(download_history_wide(history, tiles_long, stars_long),
                                    sinks.DOWNLOAD_HISTORY_TIMESTAMPS)

    ratings = R.rating_history(good.select(*PAGE, "payload"), PAGE, run_ts).select(
        "batch_id", "app_name", "link_seq", "item_seq", "rating_history_date", "rating_moving_avg",
        "rating_status", "inserted_at")
    ratings = sinks.declare_timestamps(ratings, sinks.RATING_HISTORY_TIMESTAMPS)

    stored = snapshots.select(F.col("requested_url").alias("app_url")).distinct()
    unlisted = (listing_seeds(seeds, base).join(stored, F.col("listing_url") == F.col("app_url"), "left_anti")
                .select("batch_id", F.col("listing_url").alias("url"), F.lit("listing page not stored").alias("reason")))
    rejected = (linked.where(F.col("reason").isNotNull())
                .select("batch_id", F.col("app_url").alias("url"), "reason")
                .unionByName(links.join(stored, "app_url", "left_anti")
                             .select("batch_id", F.col("app_url").alias("url"),
                                     F.when(F.col("app_url").isNull(), "link cannot be resolved")
                                     .otherwise("app page not stored").alias("reason")))
                .unionByName(unlisted)
                .unionByName(rejected_seeds(seeds).withColumn("url", F.lit(None).cast("string"))))

    paths = {name: f"{out}/{name}" for name in ("download_history", "rating_history", "rejected")}
    sinks.append_table(wide, paths["download_history"])
    sinks.append_table(ratings, paths["rating_history"])
    sinks.append_table(rejected.withColumn("inserted_at", CL.ts_literal(run_ts)), paths["rejected"])
    return paths


def run_page_ledger(seeds: DataFrame, snapshots: DataFrame, base: str = DEFAULT_BASE_URL) -> DataFrame:
    """Every page that the enabled seeds need, with what became of it.

    A seed's listing page has link_seq -1; its links follow in page order. The
    outcome is the first that applies: bad_url, missing, failed, age_warning,
    no_links, rejected or ok. `refetch` marks the pages to be fetched again.
    """
    links = materialised(seed_links(seeds, snapshots, base), "app-links")
    listings = resolve_seed_urls(filter_enabled_seeds(seeds), base).select(
        "batch_id", F.lit(-1).alias("link_seq"), F.col("developer_url").alias("url"))
    listings = listings.join(links.groupBy("batch_id").agg(F.lit(True).alias("has_links")), "batch_id", "left")
    needed = materialised(listings.unionByName(links.select("batch_id", "link_seq", F.col("app_url").alias("url")),
                                               allowMissingColumns=True), "needed-pages")
    warned = F.coalesce(F.col("final_url").contains("mature-warning"), F.lit(False))
    pages = page_reason(current_pages(parse_details, snapshots, needed)).select(
        F.col("requested_url").alias("url"), "snapshot_id", "html_ok", warned.alias("warned"), F.col("reason").isNotNull().alias("bad"))
    linked = F.col("link_seq") >= 0
    outcome = (F.when(F.col("url").isNull(), "bad_url")
               .when(F.col("snapshot_id").isNull(), "missing")
               .when(~F.col("html_ok"), "failed")
               .when(linked & F.col("warned"), "age_warning")
               .when(~linked & F.col("has_links").isNull(), "no_links")
               .when(linked & F.col("bad"), "rejected")
               .otherwise("ok"))
    return (needed.join(materialised(pages, "page-states"), "url", "left")
            .select("batch_id", "link_seq", "url", "snapshot_id", outcome.alias("outcome"))
            .withColumn("refetch", F.col("outcome").isin("missing", "failed", "age_warning")))


def load_histories(spark: SparkSession, entries: DataFrame, payloads: DataFrame, out: str,
                   run_ts: str = DEFAULT_RUN_TS) -> dict[str, str]:
    """Append the download and rating history built from the extracted tables,
    both stamped with the same run time, and list what was left out.

    The tables have no key, so loading again appends again.
    """
    history = CL.download_history(CL.kept_changelog(entries), run_ts)
    checked = materialised(R.checked_series(payloads, PAGE), "rating-series")
    ratings = R.history_rows(checked, PAGE, run_ts).drop("point_seq")
    left_out = (CL.rejected_changelog_pages(entries).withColumn("table", F.lit("download_history"))
                .unionByName(R.rejected_rows(checked, PAGE).withColumn("table", F.lit("rating_history")))
                .withColumn("inserted_at", CL.ts_literal(run_ts)))
    paths = {name: f"{out}/{name}" for name in ("download_history", "rating_history", "rejected")}
    sinks.append_table(sinks.declare_timestamps(history, sinks.DOWNLOAD_HISTORY_TIMESTAMPS), paths["download_history"])
    sinks.append_table(sinks.declare_timestamps(ratings, sinks.RATING_HISTORY_TIMESTAMPS), paths["rating_history"])
    sinks.append_table(left_out, paths["rejected"])
    return paths


def run_report(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """Rows per batch in each table of a run."""
    counts = [sinks.read_appended(spark, p).groupBy("batch_id").agg(F.count(F.lit(1)).alias(f"{name}_rows"))
              for name, p in paths.items()]
    out = counts[0]
    for c in counts[1:]:
        out = out.join(c, "batch_id", "full")
    return out.na.fill(0)


# --- resumable load ------------------------------------------------------------

def _chunk_plan(spark: SparkSession, enabled: DataFrame, out: str, chunks: int) -> list[tuple[float, float]]:
    """Batch-id ranges of the load, fixed on the first run and reused on restart."""
    plan = f"{out}/_plan"
    text = sinks.read_marker(spark, plan)
    if text is None:
        probs = [i / chunks for i in range(1, chunks)]
        row = enabled.agg(F.percentile_approx("batch_id", probs, 10000).alias("q")).first()
        cuts = sorted(set(row["q"] or [])) if row else []
        text = ",".join(str(c) for c in cuts)
        sinks.write_marker(spark, plan, text)
    cuts = [int(c) for c in text.split(",") if c]
    bounds = [None] + cuts + [None]
    return [(bounds[i], bounds[i + 1]) for i in range(len(bounds) - 1)]


def _in_chunk(lo, hi) -> F.Column:
    c = F.lit(True)
    if lo is not None:
        c = c & (F.col("batch_id") > lo)
    if hi is not None:
        c = c & (F.col("batch_id") <= hi)
    return c


def resumable_load(spark: SparkSession, seeds: DataFrame, entries: DataFrame, payloads: DataFrame, out: str,
                   run_ts: str = DEFAULT_RUN_TS, chunks: int = 8, stop_after: int | None = None) -> None:
    """Load enabled batches chunk by chunk into `out`; safe to stop and rerun.

    Batches are split into contiguous batch-id ranges (so each chunk's scan
    can skip row groups by their min/max). A chunk's rows are written into
    their own part of each table, then a marker records it as done. A restart
    skips chunks with a marker and writes any other chunk anew, which
    supersedes what was left of it, so no batch is lost or loaded twice.
    """
    enabled = filter_enabled_seeds(seeds).select("batch_id").distinct()
    plan = _chunk_plan(spark, enabled, out, chunks)
    done_dir = f"{out}/_done"
    for i, (lo, hi) in enumerate(plan):
        if stop_after is not None and i >= stop_after:
            return
        if sinks.path_exists(spark, f"{done_dir}/chunk={i}"):
            continue
        cond = _in_chunk(lo, hi)
        batch = enabled.where(cond)
        e = entries.where(cond).join(batch, "batch_id", "left_semi")
        p = payloads.where(cond).join(batch, "batch_id", "left_semi")
        dh = CL.download_history(CL.kept_changelog(e), run_ts).withColumn("load_chunk", F.lit(i))
        rh = (R.rating_history(p, PAGE, run_ts).drop("point_seq").withColumn("load_chunk", F.lit(i)))
        sinks.replace_part(sinks.declare_timestamps(dh, sinks.DOWNLOAD_HISTORY_TIMESTAMPS), f"{out}/download_history", i)
        sinks.replace_part(sinks.declare_timestamps(rh, sinks.RATING_HISTORY_TIMESTAMPS), f"{out}/rating_history", i)
        sinks.write_marker(spark, f"{done_dir}/chunk={i}", run_ts)


def loaded_counts(spark: SparkSession, seeds: DataFrame, out: str) -> DataFrame:
    """Rows per enabled batch in the two tables of a resumable load (0 if none)."""
    enabled = filter_enabled_seeds(seeds).select("batch_id").distinct()

    def counts(name: str, col: str) -> DataFrame:
        table = sinks.read_parts(spark, f"{out}/{name}")
        if table is None:
            return spark.createDataFrame([], f"batch_id BIGINT, {col} BIGINT")
        return table.groupBy("batch_id").agg(F.count(F.lit(1)).alias(col))

    return (enabled.join(counts("download_history", "download_rows"), "batch_id", "left")
            .join(counts("rating_history", "rating_rows"), "batch_id", "left")
            .na.fill(0, ["download_rows", "rating_rows"]))
