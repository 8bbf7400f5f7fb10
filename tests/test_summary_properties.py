"""App summaries on random changelogs equal a direct Python computation."""

import datetime as dt
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from apptrail.operators import changelog as CL
from apptrail.sources.tables import SCHEMAS

RUN_TS = "2024-02-01 00:00:00"
DATES = [None, "", "Mar 5, 2020", "March 6, 2020", "3/7/2020", "2020-03-08", "Mar 5, 2020", "Yesterday"]
DESCRIPTIONS = [None, "100+ installs", "1,000+ installs", "Version 1.0 in Tools for Free", "Version 2.0",
                "Reached 50+ installs\nVersion 3.1 in Games for Kids", "Price changed", "Versión 2.1"]

row = st.tuples(st.sampled_from(["a", "b"]), st.integers(0, 1), st.sampled_from(DATES), st.sampled_from(DESCRIPTIONS))


def parse(text):
    if text is None or not text.strip():
        return None, False
    for f in ("%b %d, %Y", "%B %d, %Y", "%m/%d/%Y", "%Y-%m-%d"):
        try:
            return dt.datetime.strptime(text.strip(), f), False
        except ValueError:
            pass
    return None, True


def brute(rows):
    bad_pages = {(a, l) for a, l, s, d, _ in rows if parse(d)[1]}
    kept = [(a, l, s, parse(d)[0], desc) for a, l, s, d, desc in rows if (a, l) not in bad_pages]
    out = {}
    for app in {r[0] for r in kept}:
        rs = sorted((r for r in kept if r[0] == app), key=lambda r: (r[3] is None, r[3] or dt.datetime.min, r[1], r[2]))
        inst = [r for r in rs if r[4] and re.search(r".*installs", r[4])]
        ver = [r for r in rs if r[4] and "Version" in r[4]]
        if not ver:
            continue
        ms = [r for r in inst[-2:] if r[3] is not None]
        bucket = lambda r: re.search(r".*installs", r[4]).group(0).replace("installs", "")
        prev = ms[0] if ms else None
        last = ms[-1] if ms else None
        out[app] = (ver[0][3], ver[0][4], prev and prev[3], prev and bucket(prev), last and last[3], last and bucket(last))
    return out, len(kept)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(row, min_size=1, max_size=14))
def test_summary_matches_brute_force(spark, raw):
    rows = [(a, l, i, d, desc) for i, (a, l, d, desc) in enumerate(raw)]
    rows = rows + rows[: len(rows) // 3]  # exact copies
    df = spark.createDataFrame([(1, a, l, s, d, d, desc) for a, l, s, d, desc in rows], SCHEMAS["changelog_entries"])
    kept = CL.kept_changelog(df)
    got = {r.app_name: (r.release_date, r.release_description, r.previous_date, r.previous_installs, r.latest_date,
                        r.latest_installs) for r in CL.app_summary(kept, RUN_TS).collect()}
    want, n_kept = brute(rows)
    assert got == want
    h = CL.download_history(kept, RUN_TS)
    assert h.count() == n_kept
    assert h.where("previous_date > latest_date").count() == 0
