"""A whole run over a few pages made up for the test, its rows worked out by hand."""

import datetime as dt
import random

import pytest

from apptrail import jobs
from apptrail.operators import timelines
from apptrail.operators.extract import classify_snapshots
from apptrail.plans import run as P
from apptrail.sources import sinks
from apptrail.sources.tables import SCHEMAS

SITE, NOW = "https://stats.example.net", dt.datetime(2020, 10, 1)
STORE = "https://play.example.org/store/apps/developer?id="


def listing(*links):
    return "".join(f'<a class="dev-page-table-app-link" href="{x}">app</a>' for x in links)


def app(items, series="[{values:[['2020-01-01',4.5]]}]", price="Free"):
    spans = "".join(f'<li><span class="app-changelog-date">{d}</span><span class="app-changelog-description">{t}</span></li>' for d, t in items)
    return (f'<div id="main_content"><div class="infotiles"><div tooltip="Price">{price}</div></div></div><ul class="app-changelog">{spans}</ul>'
            f"<script>var ratingHistoryData = {series};</script>")


GOOD = app([("Jun 1, 2020", "10+ installs"), ("May 1, 2020", "Version 1.0 in Tools for Free")])
SEEDS = [(1, STORE + "Ann", "enable", None), (2, STORE + "Bob", "enable", None), (3, STORE + "Cyd", "disable", None), (4, "no query", "enable", None), (5, STORE + "Dee", "enable", None)]
PAGES = [
    ("dev/Ann/", 200, listing("/app/a/com.a", "/app/a/com.a", "/app/b/com.b", "/app/gone")), ("dev/Bob/", 200, listing()), ("dev/Cyd/", 200, listing("/app/a/com.a")),
    ("app/a/com.a", 200, app([("Yesterday", "x")])), ("app/a/com.a", 200, GOOD), ("app/b/com.b", 200, app([("Yesterday", "Version 2")])),
]


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    rows = [(i, f"{SITE}/{path}", f"{SITE}/{path}", NOW + dt.timedelta(hours=i), status, html) for i, (path, status, html) in enumerate(PAGES)]
    spark.createDataFrame(SEEDS, SCHEMAS["developer_list"]).write.parquet(f"{folder}/developer_list.parquet")
    spark.createDataFrame(rows, SCHEMAS["page_snapshots"]).write.parquet(f"{folder}/page_snapshots.parquet")
    return folder


def rows(frame, *columns):
    return sorted((tuple(r) for r in frame.select(*columns).collect()), key=repr)


def test_discovery(spark, root):
    a, b, gone = (f"{SITE}/{p}" for p in ("app/a/com.a", "app/b/com.b", "app/gone"))
    assert rows(jobs.seed_discovery(spark, root), "batch_id", "link_seq", "app_url") == [(1, 0, a), (1, 1, a), (1, 2, b), (1, 3, gone)]
    assert rows(jobs.developers_with_links(spark, root), "batch_id", "n_links", "n_distinct") == [(1, 4, 3)]
    assert rows(jobs.duplicate_link_report(spark, root), "batch_id", "app_url", "times") == [(1, a, 2)]
    assert rows(jobs.missing_pages(spark, root), "batch_id", "url", "kind") == [(1, gone, "app"), (5, f"{SITE}/dev/Dee/", "listing")]


def test_long_lists_of_current_pages_are_joined(spark, root, monkeypatch):
    want = rows(jobs.seed_discovery(spark, root), "*")
    monkeypatch.setattr("apptrail.operators.discovery.MOST_SENT", 0)
    assert rows(jobs.seed_discovery(spark, root), "*") == want


def test_snapshot_classes(spark):
    pages = [(1, "u", f"{SITE}/app/a/com.a", NOW, 200, GOOD), (2, "u", f"{SITE}/mature-warning", NOW, 200, "<p>"), (3, "u", None, NOW, 504, None)]
    got = classify_snapshots(spark.createDataFrame(pages, SCHEMAS["page_snapshots"]))
    assert rows(got, "*") == [(1, "com.a", False, True), (2, "mature-warning", True, False), (3, None, False, False)]


def test_run_writes_the_rows_of_good_pages(spark, root, tmp_path):
    read = lambda name: spark.read.parquet(f"{root}/{name}.parquet")
    paths = P.scrape_run(spark, read("developer_list"), read("page_snapshots"), str(tmp_path), "2020-11-01 00:00:00")
    table = lambda name: sinks.read_appended(spark, paths[name])
    june, may, day, run = (dt.datetime(2020, m, 1) for m in (6, 5, 1, 11))
    want = [(1, "com.a", seq, date, installs, update, may, june, "10+ ", "Free") for seq in (0, 1)
            for date, installs, update in ((june, "10+ installs", None), (may, None, "Version 1.0 in Tools for Free"))]
    assert rows(table("download_history"), "batch_id", "app_name", "link_seq", "date", "installs", "update", "release_date", "latest_date", "latest_installs", "price") == sorted(want, key=repr)
    assert rows(table("rating_history"), "app_name", "link_seq", "rating_history_date", "rating_moving_avg", "inserted_at") == sorted(
        [("com.a", seq, day, r, run) for seq in (0, 1) for r in (None, 4.5)], key=repr)
    assert rows(table("rejected"), "batch_id", "url", "reason") == sorted([
        (1, f"{SITE}/app/b/com.b", "changelog date is not a date"), (1, f"{SITE}/app/gone", "app page not stored"),
        (4, None, "seed url has no developer id"), (5, f"{SITE}/dev/Dee/", "listing page not stored")], key=repr)


def test_entries_are_kept_after_they_leave_their_page(spark, tmp_path):
    url, one, two = f"{SITE}/app/a/com.a", ("Jun 1, 2020", "10+ installs"), ("6/2/2020", "Version 2")
    pages = [(i, url, url, NOW + dt.timedelta(i), 200, html) for i, html in enumerate([app([one, one]), app([one, two]), app([("2020-06-02", "Version 2")]), "<p>not an app page"])]
    spark.createDataFrame(pages, SCHEMAS["page_snapshots"]).write.parquet(f"{tmp_path}/page_snapshots.parquet")
    table = f"{tmp_path}/table"
    got = jobs.download_history_current(spark, str(tmp_path), table)
    assert rows(got, "date", "description", "app_name", "installs", "update", "first_seen", "last_seen", "gone") == [
        (dt.datetime(2020, 6, 1), "10+ installs", "com.a", "10+ installs", None, NOW, NOW + dt.timedelta(1), True),
        (dt.datetime(2020, 6, 2), "Version 2", "com.a", None, "Version 2", NOW + dt.timedelta(1), NOW + dt.timedelta(2), False)]
    assert rows(jobs.download_history_current(spark, str(tmp_path), table), "*") == rows(got, "*")


def test_time_to_installs_counts_apps_on_their_way(spark):
    rng, entries, apps = random.Random(6), [], {}
    for i in range(40):
        start = dt.datetime(2020, 1, 1) + dt.timedelta(rng.randrange(30))
        category = rng.choice(["Tools", None])
        text = f"Version 1 in {category} for Free" if category else "Version 1"
        steps = [(start + dt.timedelta(rng.randrange(-2, 60)), 10 ** rng.randrange(1, 4)) for _ in range(rng.randrange(4))]
        entries += [(1, f"a{i}", 0, 9, start, text, None, text)] + [(1, f"a{i}", 0, j, d, f"{n}+ installs", f"{n}+ installs", None) for j, (d, n) in enumerate(steps)]
        last = max([start, *(d for d, _ in steps)])
        apps.setdefault(" Tools " if category else None, []).append((start, last, steps))
    want = []
    for category, members in apps.items():
        for level in {n for _, _, steps in members for _, n in steps}:
            waits = []
            for start, last, steps in members:
                on = min((d for d, n in steps if n >= level), default=None)
                waits.append((max(((on or last) - start).days, 0), on is not None))
            left, median = 1.0, None
            for day in sorted({w for w, _ in waits}):
                left *= 1 - sum(w == day and got for w, got in waits) / sum(w >= day for w, _ in waits)
                median = day if median is None and left <= 0.5 + 1e-9 else median
            want.append((category, level, len(members), sum(got for _, got in waits), median))
    kept = spark.createDataFrame(entries * 2, "batch_id bigint, app_name string, link_seq int, entry_seq bigint, date_ts timestamp_ntz, description string, installs string, update string")
    assert rows(timelines.time_to_installs(kept), "app_category", "installs_floor", "apps", "reached", "median_days") == sorted(want, key=repr)
