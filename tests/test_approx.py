"""Approximate jobs stay within their stated error bounds of the exact answer."""

import math
from collections import Counter

from pyspark.sql import functions as F

from apptrail import jobs
from apptrail.operators import changelog as CL
from apptrail.operators import loads as L
from apptrail.operators.components import connected_components
from apptrail.sources.tables import read_table


def test_distinct_apps_per_category(spark, sf001):
    exact = {r.app_category: r.n for r in CL.first_release(CL.kept_changelog(read_table(spark, sf001, "changelog_entries")))
             .where("app_category IS NOT NULL").groupBy("app_category").agg(F.count_distinct("app_name").alias("n")).collect()}
    got = {r.app_category: r.approx_apps for r in jobs.approx_distinct_apps_per_category(spark, sf001).collect()}
    assert set(got) == set(exact)
    for k, n in exact.items():
        assert abs(got[k] - n) <= max(1, math.ceil(0.05 * n))


def _rank_ok(values, v, q):
    s = sorted(values)
    n = len(s)
    target = math.ceil(q * n)
    ranks = [i + 1 for i, x in enumerate(s) if x == v]
    return any(abs(r - target) <= max(1, 0.01 * n) for r in ranks)


def test_rating_quantiles(spark, sf001):
    d = L.dedupe_rating_loads(read_table(spark, sf001, "rating_loads")).where("rating_moving_avg IS NOT NULL")
    vals = {}
    for r in d.select("app_name", "rating_moving_avg").collect():
        vals.setdefault(r.app_name, []).append(r.rating_moving_avg)
    got = jobs.approx_rating_quantiles(spark, sf001).collect()
    assert len(got) == len(vals)
    for r in got:
        assert r.points == len(vals[r.app_name])
        assert _rank_ok(vals[r.app_name], r.p50, 0.5) and _rank_ok(vals[r.app_name], r.p90, 0.9)


def test_install_floor_quantiles(spark, sf001):
    from apptrail.functions.columns import digits_floor
    ms = CL.install_milestones(CL.kept_changelog(read_table(spark, sf001, "changelog_entries")))
    vals = [r.f for r in ms.select(digits_floor("latest_installs").alias("f")).where("f IS NOT NULL").collect()]
    r = jobs.approx_install_floor_quantiles(spark, sf001).first()
    assert r.apps == len(vals)
    for q, v in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75), (0.99, r.p99)):
        assert _rank_ok(vals, v, q)


def test_heavy_descriptions(spark, sf001):
    descs = [r.description for r in read_table(spark, sf001, "changelog_entries")
             .where("description IS NOT NULL").select("description").collect()]
    exact = Counter(descs)
    n, k = len(descs), 20
    e = 0.001 * n
    kth = sorted(exact.values(), reverse=True)[k - 1]
    got = {r.description: r.approx_count for r in jobs.approx_heavy_descriptions(spark, sf001, k).collect()}
    assert len(got) <= k
    for d, c in got.items():
        assert abs(c - exact[d]) <= e and exact[d] >= kth - 2 * e
    for d, c in exact.items():
        if c > kth + 2 * e:
            assert d in got


def test_components_match_union_find(spark, sf001):
    pairs = {(r.app_name, r.batch_id) for r in read_table(spark, sf001, "changelog_entries")
             .select("app_name", "batch_id").distinct().collect()}
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_app = {}
    for app, b in pairs:
        find(b)
        by_app.setdefault(app, []).append(b)
    for bs in by_app.values():
        for b in bs[1:]:
            ra, rb = find(bs[0]), find(b)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    comp = {}
    for b in parent:
        comp.setdefault(find(b), []).append(b)
    want = {b: (min(m), len(m)) for m in comp.values() for b in m}
    got = {r.batch_id: (r.component_id, r.size) for r in jobs.developer_app_components(spark, sf001).collect()}
    assert got == want


def test_long_chain_is_one_component(spark):
    n = 300
    order = [(i * 77) % n for i in range(n)]  # neighbours in the chain have distant numbers
    edges = spark.createDataFrame(list(zip(order, order[1:], strict=False)) + [(900, 900), (None, 5), (950, 901)], "u bigint, v bigint")
    got = {r.id: r.component_id for r in connected_components(edges).collect()}
    assert got == {**dict.fromkeys(range(n), 0), 900: 900, 901: 901, 950: 901}
