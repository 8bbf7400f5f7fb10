"""Sinks, the end-to-end run, the resumable load and the rating-history merge."""

import os
import tempfile

from pyspark.sql import functions as F

from apptrail import jobs
from apptrail.operators import changelog as CL
from apptrail.operators import loads as L
from apptrail.operators import ratings as R
from apptrail.plans import run as P
from apptrail.sources import sinks
from apptrail.sources.tables import read_table

RUN_TS = "2024-02-01 00:00:00"
K = ["batch_id", "app_name", "link_seq"]


def fresh():
    return tempfile.mkdtemp(prefix="apptrail-test-")


def test_two_appends_double_rows_and_later_columns_merge(spark):
    out = fresh() + "/t"
    a = spark.createDataFrame([(1, "x")], "batch_id long, app_name string")
    sinks.append_table(a, out)
    sinks.append_table(a, out)
    sinks.append_table(a.withColumn("tile_price", F.lit("Free")), out)
    t = sinks.read_appended(spark, out)
    assert t.count() == 3 and "tile_price" in t.columns


def test_replace_table_switches_versions(spark):
    out = fresh() + "/r"
    sinks.replace_table(spark.createDataFrame([(1,)], "x int"), out)
    sinks.replace_table(spark.createDataFrame([(2,), (3,)], "x int"), out)
    assert sorted(r.x for r in sinks.read_current(spark, out).collect()) == [2, 3]


def test_scrape_run_writes_three_tables(spark, sf001):
    out = fresh()
    seeds = read_table(spark, sf001, "developer_list")
    snaps = read_table(spark, sf001, "page_snapshots")
    paths = P.scrape_run(spark, seeds, snaps, out, RUN_TS)
    dh = sinks.read_appended(spark, paths["download_history"])
    rh = sinks.read_appended(spark, paths["rating_history"])
    rej = sinks.read_appended(spark, paths["rejected"])
    assert dh.count() > 0 and rh.count() > 0 and rej.count() > 0
    assert {"avg_rating", "star_5", "installs", "release_date"} <= set(dh.columns)
    assert dict(dh.dtypes)["date"] == "timestamp_ntz" and dict(rh.dtypes)["rating_history_date"] == "timestamp_ntz"
    # ratings come from pages with a series; such a page may have no changelog, but each has its batch's seed
    enabled = {r.batch_id for r in seeds.where("scrape = 'enable'").collect()}
    assert {r.batch_id for r in dh.select("batch_id").distinct().collect()} <= enabled
    assert rej.where("url is not null and reason is null").isEmpty() and not rej.where("url is not null").isEmpty()
    # a second run appends again
    P.scrape_run(spark, seeds, snaps, out, RUN_TS)
    assert sinks.read_appended(spark, paths["download_history"]).count() == 2 * dh.count()


def test_resumed_load_equals_uninterrupted_load(spark, sf001):
    seeds = read_table(spark, sf001, "developer_list")
    e = read_table(spark, sf001, "changelog_entries")
    p = read_table(spark, sf001, "series_payloads")
    whole = fresh()
    P.resumable_load(spark, seeds, e, p, whole, RUN_TS, chunks=4)
    expected = {r.batch_id: (r.download_rows, r.rating_rows) for r in P.loaded_counts(spark, seeds, whole).collect()}

    broken = fresh()
    P.resumable_load(spark, seeds, e, p, broken, RUN_TS, chunks=4, stop_after=2)
    # simulate a crash in the middle of chunk 2: its rows written twice, no marker
    plan = P._chunk_plan(spark, seeds, broken, 4)
    lo, hi = plan[2]
    part = CL.download_history(CL.kept_changelog(e.where(P._in_chunk(lo, hi))), RUN_TS).withColumn("load_chunk", F.lit(2))
    sinks.replace_part(part.unionByName(part), broken + "/download_history", 2)
    P.resumable_load(spark, seeds, e, p, broken, RUN_TS, chunks=4)
    P.resumable_load(spark, seeds, e, p, broken, RUN_TS, chunks=4)
    got = {r.batch_id: (r.download_rows, r.rating_rows) for r in P.loaded_counts(spark, seeds, broken).collect()}
    assert got == expected
    enabled = seeds.where("scrape = 'enable'").select("batch_id").distinct().count()
    assert len(got) == enabled
    # batches of the load equal the one-shot builds
    kept = CL.kept_changelog(e).join(seeds.where("scrape = 'enable'").select("batch_id"), "batch_id", "left_semi")
    assert sum(v[0] for v in got.values()) == kept.count()


def test_merge_replaces_reloaded_apps(spark, sf001):
    loads = read_table(spark, sf001, "rating_loads")
    new = R.rating_history(read_table(spark, sf001, "series_payloads"), K, RUN_TS)
    merged = L.upsert_rating_history(loads, new)
    again = L.upsert_rating_history(merged, new)
    assert merged.exceptAll(again).count() == 0 and again.exceptAll(merged).count() == 0
    new_apps = new.select("app_name").distinct()
    old_only = loads.join(new_apps, "app_name", "left_anti")
    assert merged.count() == new.count() + old_only.count()
    assert merged.join(new_apps, "app_name").where(F.col("inserted_at") != F.lit(RUN_TS).cast("timestamp_ntz")).count() == 0


def test_upsert_job_commits_a_version(spark, sf0001):
    t = fresh() + "/rating_history"
    a = jobs.upsert_rating_history(spark, sf0001, RUN_TS, table=t)
    b = jobs.upsert_rating_history(spark, sf0001, RUN_TS, table=t)
    assert a.count() == b.count() > 0
    assert os.path.exists(os.path.join(t, f"{sinks.POINTER}-1"))


def test_union_by_name_fills_missing_columns(spark):
    a = spark.createDataFrame([(1, "4.5")], "batch_id long, avg_rating string")
    b = spark.createDataFrame([(2, "Free")], "batch_id long, price string")
    u = sinks.union_by_name(a, b)
    assert u.count() == 2 and set(u.columns) == {"batch_id", "avg_rating", "price"}
    assert u.where("batch_id = 2").first().avg_rating is None


def test_require_main_content_rejects_pages_without_tiles(spark, sf001):
    seeds = read_table(spark, sf001, "developer_list")
    snaps = read_table(spark, sf001, "page_snapshots")
    loose = P.run_report(spark, P.scrape_run(spark, seeds, snaps, fresh(), RUN_TS))
    strict_paths = P.scrape_run(spark, seeds, snaps, fresh(), RUN_TS, require_main_content=True)
    strict = sinks.read_appended(spark, strict_paths["rejected"])
    assert strict.where("reason = 'info-tile container missing'").count() > 0
    total = lambda df, c: df.agg(F.sum(c)).first()[0]
    assert total(P.run_report(spark, strict_paths), "download_history_rows") < total(loose, "download_history_rows")


def test_load_histories_appends_and_lists_left_out(spark, sf001):
    out = fresh()
    e = read_table(spark, sf001, "changelog_entries")
    p = read_table(spark, sf001, "series_payloads")
    paths = P.load_histories(spark, e, p, out, RUN_TS)
    dh = sinks.read_appended(spark, paths["download_history"])
    rh = sinks.read_appended(spark, paths["rating_history"])
    rej = sinks.read_appended(spark, paths["rejected"])
    assert dh.count() == CL.download_history(CL.kept_changelog(e), RUN_TS).count()
    assert rh.count() == R.rating_history(p, K, RUN_TS).count()
    assert rej.where("table = 'download_history'").count() == CL.rejected_changelog_pages(e).count() > 0
    assert rej.where("table = 'rating_history'").count() > 0
    assert {r.inserted_at for r in rh.select("inserted_at").distinct().collect()} == \
           {r.inserted_at for r in dh.where("inserted_at IS NOT NULL").select("inserted_at").distinct().collect()}
