"""Page extraction: hand-worked pages, a render-and-parse round trip, bad pages."""

import datetime as dt
import os

import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from apptrail.functions import html_pages as H
from apptrail.operators import attributes as A
from apptrail.operators import extract as X
from apptrail.plans import run as P
from apptrail.sources.tables import SCHEMAS, read_table

DETAIL = """
<div id="main_content"><div class="infotiles">
  <div tooltip=" Avg. Rating ">4.5</div>
  <a tooltip="App size"><b>12</b>&#10;&#10;&#10;MB</a>
  <div tooltip="Avg Rating">4.6</div>
  <span tooltip="Ignored">x</span>
</div></div>
<ul class="app-changelog">
  <li><span class="app-changelog-date"> Apr 2, 2020 </span><span class="app-changelog-type">Installs</span>
      <span class="app-changelog-description">100+ installs</span></li>
  <li><span class="app-changelog-date">Apr 1, 2020</span><span class="app-changelog-type">Update</span>
      <span class="app-changelog-description">Version 2.0</span></li>
</ul>
<div id="ratinghistory"><div class="table-div">
  <div class="app-ratings-cell-stars"><img src="yellow.png"><img src="yellow.png"><img src="grey.png"></div>
  <div class="app-ratings-cell-votes"> 1,204 </div>
  <div class="app-ratings-cell-stars"><img src="yellow.png"></div>
  <div class="app-ratings-cell-votes">7</div>
  <div class="app-ratings-cell-votes">99</div>
</div></div>
<script>var ratingHistoryData = [{values:[['1999-01-01',1]]}];</script>
<script>var ratingHistoryData = [{values:[['2020-04-01',4.5]]}];</script>
"""

LISTING = """
<a class="x dev-page-table-app-link" href="/app/b/com.example.b">kept</a>
<a class="dev-page-table-app-link" href="../../app/a/com.example.a">kept</a>
<a class="dev-page-table-app-link">no href</a>
<a class="dev-page-table-app-link-2" href="/wrong-class">other class</a>
"""


def snapshots(spark, pages):
    rows = [(i, url, url, dt.datetime(2020, 9, 1), 200, html) for i, (url, html) in enumerate(pages)]
    return spark.createDataFrame(rows, SCHEMAS["page_snapshots"])


def test_detail_page_sections():
    d = H.parse_detail(DETAIL)
    assert [(c["date"], c["status"], c["description"], c["change_type"]) for c in d["changelog"]] == [
        ("Apr 2, 2020", "Apr 2, 2020", "100+ installs", "Installs"),
        ("Apr 1, 2020", "Apr 1, 2020", "Version 2.0", "Update")]
    assert d["changelog_ok"] and d["has_main_content"]
    assert [t["tooltip"] for t in d["tiles"]] == [" Avg. Rating ", "App size", "Avg Rating"]
    assert d["payload"] == "[{values:[['2020-04-01',4.5]]}]"
    assert d["blocks"][0]["votes"] == [" 1,204 ", "7", "99"]


def test_detail_page_jobs(spark):
    s = snapshots(spark, [("https://stats.example.com/app/b/com.example.b", DETAIL)])
    parsed = X.detail_pages(s)
    tiles = [(r.tile_seq, r.tile_key, r.tile_value) for r in X.extract_info_tiles(parsed).orderBy("tile_seq").collect()]
    assert tiles == [(0, "avg_rating", "4.5"), (1, "app_size", "12 MB"), (2, "avg_rating", "4.6")]
    stars = [(r.stars, r.vote) for r in X.extract_star_votes(parsed).orderBy("pair_seq").collect()]
    assert stars == [(2, "1,204"), (1, "7")]
    ok = P.parse_detail_pages(s).first()
    assert ok.ok and ok.app_name == "com.example.b" and ok.reason is None


def test_page_rejections(spark):
    no_script = DETAIL.replace("<script>", "<x>").replace("</script>", "</x>")
    no_desc = DETAIL.replace('class="app-changelog-description">Version 2.0', 'class="other">Version 2.0')
    no_src = DETAIL.replace('<img src="yellow.png"></div>', "<img></div>")
    junk_date = DETAIL.replace("Apr 1, 2020", "junk")
    pages = [(f"https://s/app/x/p{i}", h) for i, h in enumerate([no_script, no_desc, no_src, junk_date, DETAIL])]
    r = {x.app_name: x.ok for x in P.parse_detail_pages(snapshots(spark, pages)).collect()}
    assert r == {"p0": False, "p1": False, "p2": False, "p3": False, "p4": True}
    # without any list item the page is still good
    no_items = DETAIL.replace("<li>", "<x>").replace("</li>", "</x>")
    assert P.parse_detail_pages(snapshots(spark, [("https://s/app/x/q", no_items)])).first().ok


def test_listing_links(spark):
    s = snapshots(spark, [("https://stats.example.com/dev/AcmeApps/", LISTING)])
    got = [(r.link_seq, r.href, r.app_url) for r in X.extract_app_links(s).orderBy("link_seq").collect()]
    assert got == [(0, "/app/b/com.example.b", "https://stats.example.com/app/b/com.example.b"),
                   (1, "../../app/a/com.example.a", "https://stats.example.com/app/a/com.example.a")]


def test_unclosed_items_and_entities():
    html = ('<ul class="app-changelog"><li><span class="app-changelog-date">Mar 5, 2020</span>'
            '<span class="app-changelog-description">A &amp; B</span><li>'
            '<span class="app-changelog-date">Mar 4, 2020</span><span class="app-changelog-description">C</span></ul>')
    items, ok = H.changelog(H.parse_html(html))
    assert ok and [(i["date"], i["description"]) for i in items] == [("Mar 5, 2020", "A & B"), ("Mar 4, 2020", "C")]


def _esc(c):
    return F.replace(F.replace(F.replace(c, F.lit("&"), F.lit("&amp;")), F.lit("<"), F.lit("&lt;")),
                     F.lit(">"), F.lit("&gt;"))


def test_round_trip_from_tables(spark, sf0001):
    """Render app pages from the extracted tables and parse them back."""
    e = read_table(spark, sf0001, "changelog_entries").dropDuplicates()
    page = ["batch_id", "app_name", "link_seq"]
    items = (e.groupBy(*page).agg(F.array_sort(F.collect_list(F.struct(
        "entry_seq", F.concat(F.lit('<li><span class="app-changelog-date">'), F.coalesce(_esc(F.col("date")), F.lit("")),
                              F.lit('</span><span class="app-changelog-description">'),
                              F.coalesce(_esc(F.col("description")), F.lit("")), F.lit("</span></li>")).alias("h"))))
        .alias("li")))
    html = items.select(*page, F.concat(F.lit('<ul class="app-changelog">'),
                                        F.array_join(F.transform("li", lambda x: x["h"]), ""),
                                        F.lit("</ul>")).alias("html"))
    snaps = html.select(F.monotonically_increasing_id().alias("snapshot_id"),
                        F.concat(F.lit("https://s/app/"), F.col("batch_id").cast("string"), F.lit("/"),
                                 F.col("link_seq").cast("string"), F.lit("/"), "app_name").alias("requested_url"),
                        F.lit(None).cast("string").alias("final_url"),
                        F.lit(None).cast("timestamp_ntz").alias("fetched_at"),
                        F.lit(200).alias("status_code"), "html")
    out = X.extract_changelog(X.detail_pages(snaps)).join(snaps.select("snapshot_id", "requested_url"), "snapshot_id")
    got = out.select("requested_url", "entry_seq", "date", "description")
    from apptrail.functions.columns import strip_to_null
    from pyspark.sql import Window
    w = Window.partitionBy(*page).orderBy("entry_seq")
    want = e.select(F.concat(F.lit("https://s/app/"), F.col("batch_id").cast("string"), F.lit("/"),
                             F.col("link_seq").cast("string"), F.lit("/"), "app_name").alias("requested_url"),
                    (F.row_number().over(w) - 1).cast("int").alias("entry_seq"),
                    strip_to_null("date").alias("date"), strip_to_null("description").alias("description"))
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0


def test_tile_keys_of_stored_pages_are_clean(spark, sf001):
    pages = read_table(spark, sf001, "page_snapshots")
    tiles = X.extract_info_tiles(X.detail_pages(pages.where(F.col("html").isNotNull()))).collect()
    assert len(tiles) > 100 and all(t.tile_key == t.tooltip.strip().replace(".", "").replace(" ", "_").lower() for t in tiles)


def test_malformed_pages_are_rejected(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    pages = spark.read.parquet(os.path.join(root, "pages.parquet"))
    snaps = pages.select(F.col("page_id").alias("snapshot_id"),
                         F.concat(F.lit("https://s/app/"), F.col("page_id").cast("string")).alias("requested_url"),
                         F.col("url").alias("final_url"), F.lit(None).cast("timestamp_ntz").alias("fetched_at"),
                         F.lit(200).alias("status_code"), "html")
    r = P.parse_detail_pages(snaps)
    assert r.count() == pages.count()
    assert r.where("ok").count() == 0
    assert r.where("reason IS NULL").count() == 0


def test_star_pairs_page_rejection(spark):
    rows = [(1, "a", 0, 0, [" 10 ", "20", "30"], [["/img/star-yellow.png", "/img/star-grey.png"], []]),
            (1, "a", 0, 1, ["5"], [["/img/star-yellow.png"]]),
            (1, "b", 0, 0, ["1"], [[None]]),
            (1, "b", 0, 1, ["2"], [["/img/star-yellow.png"]])]
    df = spark.createDataFrame(rows, SCHEMAS["star_rows"])
    got = sorted((r.app_name, r.block_seq, r.pair_seq, r.stars, r.vote) for r in A.star_pairs(df).collect())
    assert got == [("a", 0, 0, 1, "10"), ("a", 0, 1, 0, "20"), ("a", 1, 0, 1, "5")]
    piv = {(r.star_key, r.vote) for r in A.pivot_star_votes(df).collect()}
    assert piv == {("star_1", "5"), ("star_0", "20")}


def test_pages_of_one_batch_are_parsed_a_few_at_a_time():
    # Pages made up for the test: large ones, one beyond the limit by itself, and one without HTML.
    script = "<script>" + "x" * 300_000 + "</script>"
    pages = [script] * 20 + [script * 8, None, ""]
    batch = pa.RecordBatch.from_pylist([{"snapshot_id": i, "requested_url": "u", "final_url": "u", "fetched_at": None, "html": h}
                                        for i, h in enumerate(pages)])
    for run, schema in ((H.detail_batches, X.DETAIL_SCHEMA), (H.listing_batches, X.LINK_SCHEMA)):
        out = list(run([batch], to_arrow_schema(schema)))
        assert [i for b in out for i in b.column("snapshot_id").to_pylist()] == list(range(len(pages)))
        assert max(b.num_rows for b in out) <= 3
        assert [b.num_rows for b in run([batch.slice(0, 0)], to_arrow_schema(schema))] == [0]
