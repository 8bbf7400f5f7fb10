"""Single bad records must not end a job or take others with them."""

from apptrail.functions import html_pages as H
from apptrail.operators import ratings as R
from apptrail.sources import sinks
from apptrail.sources.tables import scan_seed_list


def test_literals(spark):
    # Payloads made up for the test.
    long = "[{key:'R',values:[['2020-01-01',4.5,{annotationText:'" + "x," * 60_000 + "'}],]}]"
    payloads = [long, "[{key:'R',values:[['a',1]]}]", "[{values:[]}] junk", "[{values:[]}]]", "[{values:[]}]} x", None]
    df = spark.createDataFrame(list(enumerate(payloads)), "i int, payload string")
    assert [r.ok for r in R.with_decoded(df).orderBy("i").collect()] == [True, True, False, False, False, False]


def test_links_and_pages():
    base = "https://stats.example.net/dev/A/"
    links = {"http://[x/app": None, "..\\app\\b": "https://stats.example.net/dev/app/b", "../../app/c": "https://stats.example.net/app/c",
             "https://h.test/a/../b?x=/../y": "https://h.test/b?x=/../y", "//h.test": "https://h.test", "": base,
             "https://h.test//app/../y": "https://h.test//y", "?q=/../x": base + "?q=/../x", "a//b/./c": base + "a//b/c"}
    assert {k: H.resolve_link(base, k) for k in links} == links
    bad = H.parse_detail("<p>x</p><![foo]>")
    assert not bad["html_ok"] and bad["error"]
    cell = '<div id="main_content"><div class="infotiles"><table><tr><td></div></td></tr></table><a tooltip="T">v</a></div></div>'
    assert [t["tooltip"] for t in H.parse_detail(cell)["tiles"]] == ["T"]


def test_quoted_sheet_cells(spark, tmp_path):
    (tmp_path / "sheet.csv").write_text('batch_id,url,scrape,note\n1,u,enable,"said ""a, b"" twice\nand more"\n2,v,,x\n')
    rows = [tuple(r) for r in scan_seed_list(spark, str(tmp_path / "sheet.csv")).collect()]
    assert rows == [(1, "u", "enable", 'said "a, b" twice\nand more'), (2, "v", None, "x")]


def test_stopped_commit_keeps_the_old_version(spark, tmp_path):
    path = str(tmp_path / "t")
    assert sinks.read_current(spark, path) is None
    sinks.replace_table(spark.range(2), path)
    spark.range(9).write.parquet(f"{path}/v-unfinished")
    assert sinks.read_current(spark, path).count() == 2
    sinks.replace_table(spark.range(3), path)
    assert sinks.read_current(spark, path).count() == 3
