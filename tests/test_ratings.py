"""Rating-series decoding and carried-forward rating rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from apptrail.operators import partitioning
from apptrail.operators import ratings as R
from apptrail.operators.loads import dedupe_rating_loads
from apptrail.sources.tables import SCHEMAS

K = ["batch_id", "app_name", "link_seq"]
RUN_TS = "2024-02-01 00:00:00"

GOLDEN = ("[{key:'avg',values:[['2020-01-01',4.5],['2020-01-02',4.25,{annotationText:'Update'}],"
          "['2020-01-03',0],['2020-01-04',null,{annotationText:''}],[3]]}]")


def payloads(spark, texts):
    return spark.createDataFrame([(i, f"app{i}", 0, t) for i, t in enumerate(texts)], SCHEMAS["series_payloads"])


def test_items_golden(spark):
    got = [(r.item_seq, r.kind) for r in R.explode_series_items(payloads(spark, [GOLDEN]), K).orderBy("item_seq").collect()]
    assert [k for _, k in got] == ["str", "num", "str", "num", "obj", "str", "num", "str", "other", "obj", "num"]


def test_rows_golden(spark):
    rows = R.rating_history(payloads(spark, [GOLDEN]), K, RUN_TS).orderBy("item_seq").collect()
    d1, d2, d3, d4 = (dt.datetime(2020, 1, i) for i in (1, 2, 3, 4))
    assert [(r.rating_history_date, r.rating_moving_avg, r.rating_status) for r in rows] == [
        (d1, None, None), (d1, 4.5, None), (d2, None, None), (d2, 4.25, None), (d2, 4.25, "Update"),
        (d3, None, None), (d3, None, None), (d4, None, None), (None, None, None), (None, None, None),
        (None, 3.0, None)]
    assert {r.inserted_at for r in rows} == {dt.datetime(2024, 2, 1)}


@pytest.mark.parametrize("text", ["[]", "[{values:[[4.5]]}]", "[{values:[['2020-01-01',{x:1}]]}]",
                                  "[{values:[['2020-01-01',4.3,{annotationText:'a", None,
                                  "[{values:[['Yesterday',4.5]]}]", "[{key:'x'}]", "{values:[]}"])
def test_rejected_payloads(spark, text):
    df = payloads(spark, [text])
    assert R.rating_history(df, K, RUN_TS).count() == 0
    assert R.rejected_rows(R.checked_series(df, K), K).count() == 1


def test_lenient_literals(spark):
    texts = ['[{key:"Rating",values:[["2019-01-22",3.91],],},]',
             "[{key:'Rating',values:[['2019-01-22',3.91]]},{key:'count',values:[['2020-01-01',12]]}]",
             "[{values:[['2019-01-22',true],['2019-01-23',false]]}]"]
    rows = R.rating_history(payloads(spark, texts), K, RUN_TS).orderBy("batch_id", "item_seq").collect()
    assert [(r.batch_id, r.rating_moving_avg) for r in rows] == [
        (0, None), (0, 3.91), (1, None), (1, 3.91), (2, None), (2, 1.0), (2, None), (2, None)]
    d = {r.batch_id: (r.ok, r.n_series, r.n_points, r.n_items) for r in R.decode_rating_series(payloads(spark, texts), K).collect()}
    assert d[1] == (True, 2, 1, 2)


def test_quoted_comma_bracket_is_kept(spark):
    text = "[{values:[['2020-01-01',4.5,{annotationText:'a,]b'}]]}]"
    rows = R.rating_history(payloads(spark, [text]), K, RUN_TS).orderBy("item_seq").collect()
    assert rows[-1].rating_status == "a,]b"


def test_last_row_per_point(spark):
    rows = R.rating_points_last_row(payloads(spark, [GOLDEN]), K, RUN_TS).orderBy("point_seq").collect()
    assert [(r.point_seq, r.rating_moving_avg, r.rating_status) for r in rows] == [
        (0, 4.5, None), (1, 4.25, "Update"), (2, None, None), (3, None, None), (4, 3.0, None)]


def test_carry_forward_keeps_raw_dates(spark):
    text = "[{values:[['Yesterday',4.5],[null],[2]]}]"
    rows = R.carry_forward_series(payloads(spark, [text]), K).orderBy("item_seq").collect()
    assert [(r.date, r.rating) for r in rows] == [("Yesterday", None), ("Yesterday", 4.5), (None, None), (None, 2.0)]


def test_stored_payloads_brute_force(spark, sf0001):
    """Carried state equals a direct item-by-item walk over the decoded items."""
    from apptrail.sources.tables import read_table
    p = read_table(spark, sf0001, "series_payloads")
    items = R.explode_series_items(p, K).collect()
    by_row = {}
    for it in items:
        by_row.setdefault((it.batch_id, it.app_name, it.link_seq), []).append(it)
    want = {}
    for key, its in by_row.items():
        date = rating = None
        for it in sorted(its, key=lambda x: x.item_seq):
            if it.kind == "str":
                date, rating, status = it.text_value, None, None
            elif it.kind == "num":
                rating, status = (it.num_value or None), None
            elif it.kind == "obj":
                status = it.annotation or None
            else:
                date = rating = status = None
            want[key + (it.item_seq,)] = (date, rating, status)
    got = {(r.batch_id, r.app_name, r.link_seq, r.item_seq): (r.date, r.rating, r.status)
           for r in R.carry_forward_series(p, K).collect()}
    assert got and all(want[k] == v for k, v in got.items())


def test_only_a_leading_value_is_rejected(spark):
    """A series that starts with a null has no date yet, but can be loaded."""
    df = payloads(spark, ["[{values:[[null,4.5],['2020-01-01',4.3]]}]", "[{values:[[4.5],['2020-01-01',4.3]]}]"])
    rows = R.rating_history(df, K, RUN_TS).orderBy("item_seq").collect()
    day = dt.datetime(2020, 1, 1)
    assert [(r.batch_id, r.rating_history_date, r.rating_moving_avg) for r in rows] == [
        (0, None, None), (0, None, 4.5), (0, day, None), (0, day, 4.3)]


def test_payloads_are_decoded_once(spark, sf0001, capsys):
    """Neither output of a load copies the decode into a filter."""
    from apptrail.sources.tables import read_table
    checked = R.checked_series(read_table(spark, sf0001, "series_payloads"), K)
    for frame in (R.rejected_rows(checked, K), R.history_rows(checked, K, RUN_TS)):
        frame.explain("simple")
        plan = capsys.readouterr().out
        assert plan.count("from_json") == 1, plan


def test_state_is_carried_without_moving_rows(spark):
    # A payload made up for the test.
    payloads = spark.createDataFrame([(1, "a", 0, "[{values:[['2020-01-01',4.5,{annotationText:'x'}],[4.6]]}]")],
                                     "batch_id long, app_name string, link_seq int, payload string")
    rows = R.rating_history(payloads, ["batch_id", "app_name", "link_seq"], "2020-11-01 00:00:00")
    assert [r.rating_moving_avg for r in rows.collect()] == [None, 4.5, 4.5, 4.6]
    plan = rows._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "Sort" not in plan and plan.count("from_json") <= 1, plan


def test_more_loads_take_more_tasks_not_larger_ones(spark, monkeypatch):
    monkeypatch.setattr(partitioning, "ROWS_PER_TASK", 10_000, raising=False)
    # Rows made up for the test compress to almost nothing.
    loads = spark.range(200_000).selectExpr(
        "concat('app', id % 5000) as app_name", "timestamp_ntz'2020-01-01' + make_interval(0, 0, 0, int(id / 5000)) as rating_history_date",
        "4.0D as rating_moving_avg", "string(null) as rating_status", "timestamp_ntz'2021-01-01' + make_interval(0, 0, 0, int(id % 5000 % 7)) as inserted_at")
    found = dedupe_rating_loads(loads).groupBy(F.spark_partition_id()).count().collect()
    assert sum(r["count"] for r in found) == 200_000 and max(r["count"] for r in found) <= 20_000
