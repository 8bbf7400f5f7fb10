"""Plan checks: no row-at-a-time Python in any job, pruned scans."""

import inspect

import pytest

from apptrail import jobs

WRITING = {"scrape_run", "resume_scrape_run", "upsert_rating_history", "developer_app_components",
           "download_history_wide", "forecast_rating_trend", "sort_changelog", "install_history"}
NAMES = sorted(n for n, f in vars(jobs).items()
               if inspect.isfunction(f) and f.__module__ == jobs.__name__ and not n.startswith("_")
               and n not in WRITING and n != "read_table")


@pytest.mark.parametrize("name", NAMES)
def test_no_row_at_a_time_python(spark, sf0001, name):
    plan = getattr(jobs, name)(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan


def test_html_is_read_only_by_parsing_jobs(spark, sf0001):
    for name in ("latest_snapshot_per_url", "resolve_seed_urls", "filter_enabled_seeds"):
        plan = getattr(jobs, name)(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
        assert "html" not in plan.split("ReadSchema")[-1]
