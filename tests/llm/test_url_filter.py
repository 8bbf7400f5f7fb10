from apptrail.llm import url_filter as uf


def page(*links):
    return "<p>" + "".join(f'<a class=x href="{x}">x</a>' for x in links)


# Pages made up for the test.
PAGES = [
    (1, "http://A.Example.NET/en/x?q=/de/", page("https://good.test/a", "/local", "//GOOD.test/b"), "allow", "example.net/en/"),
    (2, "https://shop.net/", page("http://good.test"), "block", "net/"),
    (3, "https://shop.net", None, "allow", None),
    (4, "x://example.com/de/1", page(), "block", "example.com/de/"),
    (5, "x://badexample.com/de/1", page(), "allow", None),
    (6, "http://good.test/", page(), "allow", None),
    (7, "http://farm.test/a#b", page("http://shop.net/1", "http://shop.net/2"), "block", None),
    (8, "http://farm.test?x", page(), "block", None),
    (9, None, page("http://shop.net/1"), "allow", None),
    (10, "no scheme", page(), "allow", None),
    (11, "http://w.org/fr/://x.net/", page(), "allow", "org/fr/"),
]


def test_rules_and_links_judge_pages(spark):
    rows = [p[:3] for p in PAGES] + [PAGES[1][:3]]
    pages = spark.createDataFrame([(*r, "x") for r in rows], "page_id bigint, url string, html string, host string")
    got = uf.judge_urls(pages).collect()
    assert sorted((r.page_id, r.verdict, r.rule) for r in got) == sorted((p[0], p[3], p[4]) for p in [*PAGES, PAGES[1]])
    places = {r.page_id: (r.host, r.path) for r in got}
    assert places[1] == ("a.example.net", "/en/x") and places[3] == ("shop.net", "") and places[9] == places[10] == ("", "")
    assert places[8] == ("farm.test", "") and places[11] == ("w.org", "/fr/://x.net/")
    assert uf.judge_urls(pages.limit(0)).count() == 0


def test_much_linked_blocked_host_condemns_all_that_link_to_it(spark):
    # Pages made up for the test: 300 hosts link to one blocked host only, another host mostly to others.
    rows = [(0, "http://bad.net/", None), (1, "http://list.test/", page("http://bad.net", *(f"http://h{i}.test" for i in range(99))))]
    rows += [(i, f"http://farm{i}.test/", page("http://bad.net/x")) for i in range(2, 302)]
    got = {r.page_id: r.verdict for r in uf.judge_urls(spark.createDataFrame(rows, "page_id bigint, url string, html string")).collect()}
    assert got == {i: "allow" if i == 1 else "block" for i in range(302)}


def test_ranks_equal_matrix_steps(spark):
    links = [("a", "b", 3), ("a", "c", 1), ("b", "a", 2), ("c", "c2", 5)]
    got = {r.host: r["rank"] for r in uf.spread(spark.createDataFrame([("a",)], "host string"),
                                                spark.createDataFrame(links, "src string, dst string, n int"), steps=3).collect()}
    ranks = {"a": 0.15}
    for step in range(3):
        new = {"a": 0.15} if step < 2 else {}
        for src, dst, n in links:
            total = sum(x[2] for x in links if x[0] == src)
            new[dst] = new.get(dst, 0) + 0.85 * ranks.get(src, 0) * n / total
        ranks = {h: r for h, r in new.items() if r}
    assert {h: round(r, 12) for h, r in got.items() if r} == {h: round(r, 12) for h, r in ranks.items()}


def test_distrust_reaches_the_end_of_a_chain(spark):
    # Pages made up for the test: each host links to the next one, the last to a blocked one.
    rows = [(i, f"http://h{i}.test/", page(f"http://h{i + 1}.test/" if i < 15 else "http://bad.net/")) for i in range(1, 16)]
    rows += [(0, "http://bad.net/", None), (99, "http://clean.test/", page("http://other.test/"))]
    got = {r.page_id: r.verdict for r in uf.judge_urls(spark.createDataFrame(rows, "page_id bigint, url string, html string")).collect()}
    assert got == {i: "block" for i in range(16)} | {99: "allow"}
