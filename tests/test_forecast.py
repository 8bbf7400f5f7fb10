"""The rating forecast, checked on held-out later weeks."""

from apptrail import jobs
from apptrail.operators import changelog as CL
from apptrail.operators import forecast as FC
from apptrail.sources.tables import read_table


def test_holdout_error_not_worse_than_no_change(spark, sf001):
    feats = FC.weekly_features(read_table(spark, sf001, "rating_loads"),
                               CL.kept_changelog(read_table(spark, sf001, "changelog_entries")))
    e = FC.holdout_errors(feats)
    assert e["n"] > 100
    assert e["model"] <= e["persistence"] * 1.05


def test_one_forecast_per_rated_app(spark, sf001):
    f = jobs.forecast_rating_trend(spark, sf001)
    apps = jobs.latest_rating_per_app(spark, sf001).select("app_name").distinct().count()
    assert f.count() == apps
    assert f.where("forecast_rating IS NULL OR forecast_week <= last_week").count() == 0


def test_ratings_are_not_read_again_for_each_use(spark, sf001):
    read = jobs.forecast_rating_trend(spark, sf001).inputFiles()
    assert read and not any("rating_loads" in path or "changelog_entries" in path for path in read)
