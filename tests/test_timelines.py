"""Jobs along time against plain Python versions of them, on rows made up for the test."""

import datetime as dt
import itertools
import math
import random

import numpy as np
import pytest

from apptrail import jobs
from apptrail.functions.level_cuts import best_cuts
from apptrail.functions.page_marks import page_marks
from apptrail.operators import changelog, milestone_forecast, recrawl, timelines
from apptrail.sources.tables import SCHEMAS

DAY = dt.datetime(2020, 1, 1)


def test_tile_values_hold_until_they_change(spark):
    rng, rows = random.Random(3), []
    for url in ("a", "b"):
        for i in range(40):
            tiles = [(k, rng.choice(["1", "2", ""])) for k in ("Price", " Price ", "Size") if rng.random() < 0.7]
            rows.append((i + 100 * (url == "b"), url, DAY + dt.timedelta(hours=rng.randrange(30)), True, tiles))
    rows.append((900, "c", DAY, False, []))
    want = set()
    for url in ("a", "b"):
        pages = sorted((r for r in rows if r[1] == url and r[4]), key=lambda r: (r[2], r[0]))
        seen = [{k.strip().lower(): v for k, v in r[4]} for r in pages]
        for key in ("price", "size"):
            for i, page in enumerate(pages):
                if key in seen[i] and (i == 0 or seen[i - 1].get(key) != seen[i][key]):
                    end = next((j for j in range(i + 1, len(pages)) if seen[j].get(key) != seen[i][key]), None)
                    want.add((url, key, page[0], seen[i][key], page[2], None if end is None else pages[end][2]))
    parsed = spark.createDataFrame(rows, "snapshot_id bigint, requested_url string, fetched_at timestamp_ntz, html_ok boolean, "
                                         "tiles array<struct<tooltip:string,text:string>>")
    got = [tuple(r) for r in timelines.tile_value_history(parsed).collect()]
    assert len(got) == len(want) and set(got) == want


@pytest.mark.parametrize("seed", range(6))
def test_best_cuts_are_the_cheapest(seed):
    rng = np.random.default_rng(seed)
    values = np.round(np.repeat(rng.uniform(3, 5, 3), 3) + rng.normal(0, 0.05, 9), 2) if seed else np.full(9, 4.0)
    cost = lambda cut: sum(((values[a:b] - values[a:b].mean()) ** 2).sum() + 0.1 for a, b in zip(cut, (*cut[1:], 9)))
    cuts = [(0, *c) for n in range(9) for c in itertools.combinations(range(1, 9), n)]
    least = min(map(cost, cuts))
    assert tuple(best_cuts(values, 0.1)) == min((c for c in cuts if cost(c) <= least + 1e-9), key=lambda c: (len(c), c))


def test_level_shift_is_found(spark):
    ratings = [3.0, None, float("nan"), 3.02, 3.0, 4.0, 4.01, 4.0]
    loads = [("x", DAY + dt.timedelta(i), r, None, DAY) for i, r in enumerate(ratings)] * 2 + [("empty", None, 4.0, None, DAY)]
    rows = timelines.rating_level_shifts(spark.createDataFrame(loads, SCHEMAS["rating_loads"])).orderBy("from_date").collect()
    assert [(r.from_date.day, r.to_date.day, r.points, r["shift"] is None) for r in rows] == [(1, 5, 3, True), (6, 8, 3, False)]
    assert abs(rows[1]["shift"] - 0.9967) < 1e-3


def test_many_apps_are_cut_at_a_time(spark):
    loads = [(f"app{i}", DAY + dt.timedelta(j), 3.0 + (j > i % 4), None, DAY) for i in range(40) for j in range(5)]
    shifts = timelines.rating_level_shifts(spark.createDataFrame(loads, SCHEMAS["rating_loads"]))
    assert {(r.app_name, r.points, r["shift"]) for r in shifts.collect()} == {
        x for i in range(40) for x in ((f"app{i}", i % 4 + 1, None), (f"app{i}", 4 - i % 4, 1.0))}
    # A data frame for each app takes far longer than cutting its few points.
    assert "FlatMapGroups" not in shifts._jdf.queryExecution().executedPlan().toString()


def test_absences_follow_the_order_of_events(spark):
    rng, rows, want = random.Random(5), [], set()
    for app in map(str, range(30)):
        events = [(DAY + dt.timedelta(rng.randrange(9)), rng.randrange(2), -i, rng.random() < 0.5) for i in range(rng.randrange(9))]
        rows += [(1, app, link, -later, day, " Removed from the store" if off else "Back in the store") for day, link, later, off in events]
        opened = None
        for day, _, _, off in sorted(events):
            if off and opened is None:
                opened = day
            elif not off and opened is not None:
                want |= {(1, app, opened, day, (day - opened).days)} if day > opened else set()
                opened = None
        want |= {(1, app, opened, None, None)} if opened else set()
    kept = spark.createDataFrame(rows * 2, "batch_id bigint, app_name string, link_seq int, entry_seq bigint, date_ts timestamp_ntz, description string")
    got = [tuple(r) for r in timelines.store_absences(kept).collect()]
    assert len(got) == len(want) and set(got) == want


def test_refetch_plan_ranks_fast_pages_first(spark):
    """The rates make what was seen most likely, and pages that change often come first."""
    rng, rows, n = random.Random(7), [], 0
    for url, chance in (("slow", 0.02), ("fast", 0.9), ("medium", 0.3)):
        at, version = DAY, 0
        for _ in range(30):
            rows.append((n, url, url, at, 200, f"{url}{version}"))
            n, days = n + 1, rng.choice([1, 1, 2, 5])
            at, version = at + dt.timedelta(days), version + (rng.random() < 1 - (1 - chance) ** days)
    rows += [(n, "once", None, DAY, 200, "x"), (n + 1, "once", "mature-warning", DAY, 200, "y"), (n + 2, "never", None, DAY, 504, None)]
    plan = {r.requested_url: r for r in recrawl.refetch_plan(spark.createDataFrame(rows, SCHEMAS["page_snapshots"]), "2020-03-20 00:00:00").collect()}
    assert set(plan) == {"slow", "fast", "medium", "once"} and sorted(r.priority for r in plan.values()) == [1, 2, 3, 4]
    assert plan["fast"].change_rate > plan["medium"].change_rate > plan["slow"].change_rate
    assert plan["once"].change_rate == pytest.approx(1 / 14) and plan["once"].fetches == 1
    for url in ("slow", "fast", "medium"):
        mine = [r for r in rows if r[1] == url]
        gaps = [((b[3] - a[3]).days, a[5] != b[5]) for a, b in zip(mine, mine[1:])]
        likelihood = lambda r: math.log(r) - 14 * r + sum(math.log(1 - math.exp(-r * t)) if c else -r * t for t, c in gaps)
        best, rate = likelihood(plan[url].change_rate), plan[url].change_rate
        assert plan[url].changes == sum(c for _, c in gaps)
        assert best >= likelihood(rate * 1.001) and best >= likelihood(rate * 0.999)


def test_marks_are_those_written():
    html = "<DIV class=' a  b '><p>x</p><!-- <i> --><script>'<b class=x>'</script><br/><p class>y"
    assert page_marks(html) == [("br", ""), ("div", "a"), ("div", "b"), ("p", ""), ("script", "")]


def test_new_markup_shows_in_its_week(spark):
    rows = [(i, f"https://s.test/app/{i}", None, DAY + dt.timedelta(7 * (i // 10)), 200, f"<div class='{'new' if i >= 20 else 'old'}'>{i}</div>") for i in range(30)]
    drift = recrawl.markup_drift(spark.createDataFrame(rows, SCHEMAS["page_snapshots"])).orderBy("css_class", "week").collect()
    assert [(r.css_class, r.pages, r.with_mark, r.change) for r in drift] == [
        ("new", 10, 0, None), ("new", 10, 0, 0.0), ("new", 10, 10, 1.0), ("old", 10, 10, None), ("old", 10, 10, 0.0), ("old", 10, 0, -1.0)]


def test_milestone_forecast_beats_the_best_single_date(spark, sf001):
    rows = jobs.forecast_next_milestone(spark, sf001).collect()
    cutoff = dt.datetime(2020, 1, 1)
    assert rows and all(r.last_date < cutoff <= r.predicted_date for r in rows)
    known = [r for r in rows if r.actual_date]
    days = lambda d: (d - cutoff).total_seconds() / 86400
    median = np.median([days(r.actual_date) for r in known])
    error = np.mean([abs(days(r.actual_date) - days(r.predicted_date)) for r in known])
    assert error < np.mean([abs(days(r.actual_date) - median) for r in known])


def test_milestone_forecast_ignores_what_came_later(spark):
    rng = random.Random(1)
    rows = [(1, f"a{i}", DAY + dt.timedelta(rng.randrange(-900, 200))) for i in range(20) for _ in range(8)]
    history = spark.createDataFrame(rows, "batch_id bigint, app_name string, date timestamp_ntz")
    forecast = lambda h: {r.app_name: r.predicted_date for r in milestone_forecast.forecast_next_milestone(h, str(DAY)).collect()}
    assert forecast(history) == forecast(history.where(f"date < timestamp_ntz'{DAY}'"))
    assert forecast(history.limit(0)) == {}


def test_catalogue_keeps_apps_that_one_table_knows(spark, sf0001):
    rows = jobs.app_catalogue(spark, sf0001).collect()
    tables = [jobs.read_table(spark, sf0001, t).select(*changelog.K) for t in ("changelog_entries", "info_tiles", "star_rows")]
    known = {tuple(r) for t in tables for r in t.distinct().collect()}
    assert len(rows) == len(known) and {(r.batch_id, r.app_name) for r in rows} == known
    releases = {(r.batch_id, r.app_name): r.release_date for r in jobs.first_release(spark, sf0001).collect()}
    latest = {r.app_name: r.rating_moving_avg for r in jobs.latest_rating_per_app(spark, sf0001).collect()}
    assert all(r.release_date == releases.get((r.batch_id, r.app_name)) and r.rating_moving_avg == latest.get(r.app_name) for r in rows)
