"""Every job that has a reference SQL statement returns exactly its rows."""

import os

import pytest

from apptrail import jobs
from apptrail.operators import analytics, attributes, changelog, components, discovery, loads, timelines
from conftest import duck, same_rows

CASES = {
    "classify_changelog": changelog.CLASSIFY_CHANGELOG_SQL,
    "parse_changelog_dates": changelog.PARSE_CHANGELOG_DATES_SQL,
    "sort_changelog": changelog.SORT_CHANGELOG_SQL,
    "first_release": changelog.FIRST_RELEASE_SQL,
    "install_milestones": changelog.INSTALL_MILESTONES_SQL,
    "install_history": changelog.INSTALL_HISTORY_SQL,
    "app_summary": changelog.APP_SUMMARY_SQL,
    "download_history_build": changelog.DOWNLOAD_HISTORY_BUILD_SQL,
    "developer_portfolio": analytics.DEVELOPER_PORTFOLIO_SQL,
    "install_bucket_distribution": analytics.INSTALL_BUCKET_DISTRIBUTION_SQL,
    "category_release_counts": analytics.CATEGORY_RELEASE_COUNTS_SQL,
    "milestone_growth": analytics.MILESTONE_GROWTH_SQL,
    "update_frequency": analytics.UPDATE_FREQUENCY_SQL,
    "stale_apps": analytics.STALE_APPS_SQL,
    "cross_developer_apps": analytics.CROSS_DEVELOPER_APPS_SQL,
    "monthly_changelog_activity": analytics.MONTHLY_CHANGELOG_ACTIVITY_SQL,
    "developer_app_components": components.DEVELOPER_APP_COMPONENTS_SQL,
    "pivot_info_tiles": attributes.PIVOT_INFO_TILES_SQL,
    "tile_key_catalog": attributes.TILE_KEY_CATALOG_SQL,
    "star_pairs": attributes.STAR_PAIRS_SQL,
    "pivot_star_votes": attributes.PIVOT_STAR_VOTES_SQL,
    "star_vote_summary": attributes.STAR_VOTE_SUMMARY_SQL,
    "app_tile_profile": attributes.APP_TILE_PROFILE_SQL,
    "category_rating_leaderboard": loads.CATEGORY_RATING_LEADERBOARD_SQL,
    "dedupe_rating_loads": loads.DEDUPE_RATING_LOADS_SQL,
    "latest_rating_per_app": loads.LATEST_RATING_PER_APP_SQL,
    "rating_monthly": loads.RATING_MONTHLY_SQL,
    "rating_change_events": loads.RATING_CHANGE_EVENTS_SQL,
    "annotation_events": loads.ANNOTATION_EVENTS_SQL,
    "rating_load_audit": loads.RATING_LOAD_AUDIT_SQL,
    "rating_gaps": loads.RATING_GAPS_SQL,
    "rating_load_revisions": loads.RATING_LOAD_REVISIONS_SQL,
    "installed_base_by_month": analytics.INSTALLED_BASE_BY_MONTH_SQL,
    "release_rating_impact": timelines.RELEASE_RATING_IMPACT_SQL,
    "changelog_with_ratings": timelines.CHANGELOG_WITH_RATINGS_SQL,
    "filter_enabled_seeds": discovery.FILTER_ENABLED_SEEDS_SQL,
    "resolve_seed_urls": discovery.RESOLVE_SEED_URLS_SQL,
    "latest_snapshot_per_url": discovery.LATEST_SNAPSHOT_PER_URL_SQL,
    "snapshot_change_detection": discovery.SNAPSHOT_CHANGE_DETECTION_SQL,
    "crawl_coverage": discovery.CRAWL_COVERAGE_SQL,
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, data_dir, name, scale):
    root = os.path.join(data_dir, scale)
    if not os.path.isdir(root):
        pytest.skip(f"no {scale} tables")
    a, b = same_rows(getattr(jobs, name)(spark, root), duck(root), CASES[name])
    assert len(a) == len(b)
    assert a == b
