"""Accounting for the pages a run needs, on pages made up for the test."""

from apptrail import jobs
from apptrail.plans.run import run_page_ledger

BASE = "https://stats.example.net/by/"
APP = "https://stats.example.net/app/x/"


def test_every_needed_page_has_an_outcome(spark):
    store = "https://play.example.org/store/apps/developer?id="
    seeds = spark.createDataFrame(
        [(1, store + "One", "enable"), (2, store + "Two", "enable"), (3, store + "Three", "enable"), (4, None, "enable"),
         (5, store + "Five", "disable"), (6, store + "One", "enable")], "batch_id bigint, url string, scrape string")
    links = "".join(f'<a class="dev-page-table-app-link" href="{u}">x</a>' for u in
                    (APP + "warned", APP + "absent", APP + "broken", APP + "failed", "http://[x/app"))
    pages = spark.createDataFrame(
        [(1, BASE + "One/", BASE + "One/", "2020-09-01", "<p>an older fetch without links</p>"),
         (2, BASE + "One/", BASE + "One/", "2020-09-02", links),
         (3, BASE + "Two/", BASE + "Two/", "2020-09-01", "<p>no links</p>"),
         (4, APP + "warned", "https://stats.example.net/mature-warning?next=x", "2020-09-01", "<p>warning</p>"),
         (5, APP + "broken", APP + "broken", "2020-09-01", "<p>no series</p>"),
         (6, APP + "failed", None, "2020-09-01", None)],
        "snapshot_id bigint, requested_url string, final_url string, fetched_at string, html string")
    pages = pages.withColumn("fetched_at", pages.fetched_at.cast("timestamp_ntz"))
    rows = {(r.batch_id, r.link_seq): (r.snapshot_id, r.outcome, r.refetch) for r in run_page_ledger(seeds, pages, BASE).collect()}
    linked = [(4, "age_warning", True), (None, "missing", True), (5, "rejected", False), (6, "failed", True), (None, "bad_url", False)]
    assert rows == {
        (1, -1): (2, "ok", False), (6, -1): (2, "ok", False), (2, -1): (3, "no_links", False),
        (3, -1): (None, "missing", True), (4, -1): (None, "bad_url", False),
    } | {(b, i): x for b in (1, 6) for i, x in enumerate(linked)}


def test_builds_append_and_list_what_they_leave_out(spark, sf001, tmp_path):
    out = str(tmp_path / "tables")
    once = jobs.download_history_build(spark, sf001, out=out).count()
    assert jobs.download_history_build(spark, sf001, out=out).count() == 2 * once
    assert spark.read.parquet(f"{out}/rejected").where("reason is null").count() == 0
    ratings = jobs.rating_history_build(spark, sf001, out=str(tmp_path / "ratings"))
    assert ratings.count() == spark.read.parquet(str(tmp_path / "ratings" / "rating_history")).count() > 0
    assert spark.read.parquet(str(tmp_path / "ratings" / "rejected")).count() > 0
