"""Tables of listed files: merging, loads that arrive meanwhile, and keyed buckets."""

import datetime as dt
from collections import Counter

from apptrail.operators import loads as L
from apptrail.sources import part_tables as P
from apptrail.sources.tables import SCHEMAS

SCHEMA = SCHEMAS["rating_loads"]
DAY = dt.datetime(2020, 6, 1)


def rows(app, n, load=DAY):
    values = [None, float("nan"), 4.5]
    return [(app, None if i % 7 == 0 else DAY - dt.timedelta(i), values[i % 3], "x" if i % 2 else None, load) for i in range(n)]


def content(df):
    return Counter(tuple(map(repr, r)) for r in df.collect())


def test_merge_keeps_every_row_and_is_done_once(spark, tmp_path):
    path, given = str(tmp_path / "t"), []
    for i in range(6):
        load = rows(f"a{i % 2}", 20, DAY + dt.timedelta(i)) * 2
        given += load
        P.append_rows(spark.createDataFrame(load, SCHEMA).coalesce(2), path)
    before = P.listed(spark, path)
    want = Counter(tuple(map(repr, r)) for r in given)
    assert len(before) == 12 and content(P.read_rows(spark, path, SCHEMA)) == want
    target = 5 * max(x["bytes"] for x in before.values())
    assert P.merge_small_files(spark, path, SCHEMA, target) == 12
    after = P.listed(spark, path)
    assert len(after) <= 4 and all(x["bytes"] <= target for x in after.values())
    assert content(P.read_rows(spark, path, SCHEMA)) == want
    assert P.merge_small_files(spark, path, SCHEMA, target) == 0 and P.listed(spark, path) == after


def test_load_during_a_merge_is_kept(spark, tmp_path, monkeypatch):
    path = str(tmp_path / "t")
    for app in "ab":
        P.append_rows(spark.createDataFrame(rows(app, 5), SCHEMA).coalesce(1), path)
    commit, late = P.commit, spark.createDataFrame(rows("late", 5), SCHEMA).coalesce(1)

    def overtaken(spark_, path_, change):
        monkeypatch.setattr(P, "commit", commit)
        P.append_rows(late, path)
        commit(spark_, path_, change)

    monkeypatch.setattr(P, "commit", overtaken)
    assert P.merge_small_files(spark, path, SCHEMA) == 2
    assert len(P.listed(spark, path)) == 2
    assert content(P.read_rows(spark, path, SCHEMA)) == content(spark.createDataFrame(rows("a", 5) + rows("b", 5) + rows("late", 5), SCHEMA))


def test_only_changed_buckets_are_written(spark, tmp_path):
    path, keys = str(tmp_path / "t"), ["app_name", "rating_history_date"]
    old, new = rows("a", 200), rows("a", 200, DAY + dt.timedelta(1))[:20]
    current = lambda given: L.rating_history_current(spark.createDataFrame(given, SCHEMA))
    assert P.replace_changed_buckets(current(old), path, keys, 16) == list(range(16))
    assert P.replace_changed_buckets(current(old[::-1] * 2), path, keys, 16) == []
    other = rows("b", 3)
    assert 1 <= len(P.replace_changed_buckets(current(old + other), path, keys, 16)) <= 2
    assert content(P.read_buckets(spark, path, SCHEMA).select(SCHEMA.names)) == content(current(old + other).select(SCHEMA.names))
    P.replace_changed_buckets(current(old + new), path, keys, 16)
    held = P.read_buckets(spark, path, SCHEMA).collect()
    assert len(held) == len({r.rating_history_date for r in held}) == 17
    P.replace_changed_buckets(current([]), path, keys, 16)
    assert P.read_buckets(spark, path, SCHEMA).count() == 0


def test_points_of_a_date_become_one(spark):
    day = DAY - dt.timedelta(1)
    given = [("a", day, None, None, DAY), ("a", day, 4.25, None, DAY), ("a", day, 4.25, "Update", DAY), ("a", None, 4.0, None, DAY),
             ("a", day, 4.9, "Zebra", DAY - dt.timedelta(9)), ("A", day, float("nan"), None, DAY)]
    got = {tuple(r) for r in L.rating_history_current(spark.createDataFrame(given, SCHEMA)).collect()}
    assert got == {("a", day, 4.25, "Update", DAY), ("A", day, None, None, DAY)}
