"""apptrail: app-catalogue crawl data to download- and rating-history tables on Spark.

Stored developer listings and app pages of an app-statistics site are turned
into changelog, info-tile, star-vote and rating-series tables, summarised per
app and appended to warehouse tables, all as DataFrame jobs.
"""

DEFAULT_RUN_TS = "2020-11-01 00:00:00"
DEFAULT_BASE_URL = "https://stats.example.net/dev/"
