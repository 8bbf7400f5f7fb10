"""Hand-worked app summaries: release, category, year and last two milestones."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from apptrail.operators import changelog as CL
from apptrail.sources.tables import SCHEMAS

RUN_TS = "2024-02-01 00:00:00"

# (app, date text, description) in page order; one batch, one page per app.
ENTRIES = [
    ("a", "Mar 5, 2020", "10,000+ installs"), ("a", "Feb 1, 2020", "Version 1.1"),
    ("a", "Jan 20, 2020", "5,000+ installs"), ("a", "Jan 2, 2020", "1,000+ installs"),
    ("a", "Dec 30, 2019", "Version 1.0 in Tools for Free"),
    ("b", "Apr 2, 2020", "100+ installs"), ("b", "Apr 1, 2020", "Version 2.0"),
    ("c", "May 1, 2020", "50+ installs"),
    ("d", "Jun 1, 2020", "Version 3.0 adds information"), ("d", "May 1, 2020", None),
    ("e", "Jul 1, 2020", "500+ installs"), ("e", "Jul 1, 2020", "100+ installs"),
    ("e", "Jul 1, 2020", "Version 1.0 minor fix for login"), ("e", "Jul 1, 2020", "Version 0.9"),
    ("f", None, "900+ installs"), ("f", "Aug 2, 2020", "20+ installs"), ("f", "Aug 1, 2020", "10+ installs"),
    ("f", None, "Version 1.0"),
]


def d(y, m, day):
    return dt.datetime(y, m, day)


@pytest.fixture(scope="module")
def entries(spark):
    rows = [(1, app, 0, i, date, date, desc) for i, (app, date, desc) in enumerate(ENTRIES)]
    return spark.createDataFrame(rows, SCHEMAS["changelog_entries"])


def test_summary_golden(entries):
    s = {r["app_name"]: r for r in CL.app_summary(CL.kept_changelog(entries), RUN_TS).collect()}
    assert set(s) == {"a", "b", "d", "e", "f"}
    a = s["a"]
    assert (a.release_date, a.previous_date, a.previous_installs, a.latest_date, a.latest_installs,
            a.app_category, a.release_year) == (d(2019, 12, 30), d(2020, 1, 20), "5,000+ ", d(2020, 3, 5),
                                                "10,000+ ", " Tools ", 2019)
    b = s["b"]
    assert (b.previous_date, b.previous_installs, b.latest_date, b.latest_installs, b.app_category) == (
        d(2020, 4, 2), "100+ ", d(2020, 4, 2), "100+ ", None)
    dd = s["d"]
    assert (dd.release_date, dd.previous_date, dd.latest_date, dd.app_category, dd.release_year) == (
        d(2020, 6, 1), None, None, "", 2020)
    e = s["e"]
    assert (e.release_date, e.previous_installs, e.latest_installs, e.app_category) == (
        d(2020, 7, 1), "500+ ", "100+ ", " fix ")
    f = s["f"]
    assert (f.release_date, f.release_description, f.previous_date, f.previous_installs, f.latest_date,
            f.latest_installs, f.app_category, f.release_year) == (
        None, "Version 1.0", d(2020, 8, 2), "20+ ", d(2020, 8, 2), "20+ ", None, None)
    assert all(r.inserted_at == d(2024, 2, 1) for r in s.values())


def test_download_history_keeps_every_row(entries):
    h = CL.download_history(CL.kept_changelog(entries), RUN_TS)
    assert h.count() == len(ENTRIES)
    c = h.where("app_name = 'c'").collect()
    assert len(c) == 1 and c[0].inserted_at is None and c[0].installs == "50+ installs"
    assert h.where("previous_date > latest_date").count() == 0


def test_status_repeats_the_date(entries):
    h = CL.download_history(CL.kept_changelog(entries), RUN_TS)
    assert h.where(~F.col("date").eqNullSafe(F.col("status"))).count() == 0


def test_bad_date_rejects_the_page(spark, entries):
    bad = spark.createDataFrame([(1, "b", 0, 99, "Yesterday", "Yesterday", "x")], SCHEMAS["changelog_entries"])
    kept = CL.kept_changelog(entries.unionByName(bad))
    assert kept.where("app_name = 'b'").count() == 0
    assert kept.count() == len(ENTRIES) - 2
    flags = CL.parse_changelog_dates(entries.unionByName(bad)).where("app_name = 'b'").collect()
    assert all(r.bad_page for r in flags) and sum(r.bad for r in flags) == 1


def test_repeated_link_doubles_rows(spark, entries):
    again = entries.where("app_name = 'b'").withColumn("link_seq", F.lit(1))
    h = CL.download_history(CL.kept_changelog(entries.unionByName(again)), RUN_TS)
    assert h.where("app_name = 'b'").count() == 4
    b = CL.install_milestones(CL.kept_changelog(entries.unionByName(again))).where("app_name = 'b'").first()
    assert b.two_milestones and b.previous_installs == "100+ " and b.latest_installs == "100+ "


def test_classification_rules(spark):
    rows = [(1, "x", 0, 0, None, None, "a\r\n10,000+ installs more installs\nx installs"),
            (1, "x", 0, 1, None, None, "Versión 2.1 INSTALLS"),
            (1, "x", 0, 2, None, None, "Reached 5,000+ installs\nVersion 3.12 notes")]
    c = CL.classify_changelog(spark.createDataFrame(rows, SCHEMAS["changelog_entries"])).orderBy("entry_seq").collect()
    assert c[0].installs == "10,000+ installs more installs" and c[0].update is None
    assert c[1].installs is None and c[1].update is None
    assert c[2].installs == "Reached 5,000+ installs" and c[2].update == "Version 3.12 notes"


def test_date_layouts(spark):
    from apptrail.functions.columns import is_bad_date, parse_date
    texts = ["Mar 5, 2020", "march 5, 2020", "3/5/2020", "2020-03-05", " May 5, 2020 ", "Yesterday", "31/31/2019",
             "", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [(r.d, r.b) for r in df.select(parse_date("t").alias("d"), is_bad_date("t").alias("b")).collect()]
    m5 = d(2020, 3, 5)
    assert got == [(m5, False), (m5, False), (m5, False), (m5, False), (d(2020, 5, 5), False),
                   (None, True), (None, True), (None, False), (None, False)]


def test_results_do_not_depend_on_partitioning(sf001, spark):
    from apptrail.sources.tables import read_table
    e = read_table(spark, sf001, "changelog_entries")
    one = CL.app_summary(CL.kept_changelog(e.repartition(1)), RUN_TS)
    many = CL.app_summary(CL.kept_changelog(e.repartition(7, "entry_seq")), RUN_TS)
    assert one.exceptAll(many).count() == 0 and many.exceptAll(one).count() == 0


def test_plan_sends_at_most_two_install_rows_per_app_and_task(sf001, spark):
    from apptrail.sources.tables import read_table
    plan = CL.install_milestones(CL.kept_changelog(read_table(spark, sf001, "changelog_entries")))
    text = plan._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in text and "Partial" in text
    assert "BatchEvalPython" not in text


def test_whole_word_category_option(spark):
    from apptrail.sources.tables import SCHEMAS as S
    rows = [(1, "g", 0, 0, "Jan 1, 2020", "Jan 1, 2020", "Version 1.0 in Tools for Free"),
            (1, "h", 0, 0, "Jan 1, 2020", "Jan 1, 2020", "Version 2.0 minor fix for login")]
    df = spark.createDataFrame(rows, S["changelog_entries"])
    plain = {r.app_name: r.app_category for r in CL.first_release(CL.kept_changelog(df)).collect()}
    strict = {r.app_name: r.app_category for r in CL.first_release(CL.kept_changelog(df), True).collect()}
    assert plain == {"g": " Tools ", "h": " fix "}
    assert strict == {"g": "Tools", "h": None}
