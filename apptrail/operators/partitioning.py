"""Partitioning helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame

# Columns that tell the rows of each input table apart; hashing on them
# spreads even a hot app's rows evenly.
ROW_KEYS = {
    "developer_list": ["batch_id"],
    "page_snapshots": ["snapshot_id"],
    "changelog_entries": ["batch_id", "app_name", "link_seq", "entry_seq"],
    "info_tiles": ["batch_id", "app_name", "link_seq", "tile_seq"],
    "star_rows": ["batch_id", "app_name", "link_seq", "block_seq"],
    "series_payloads": ["batch_id", "app_name", "link_seq"],
    "rating_loads": ["app_name", "inserted_at", "rating_history_date"],
}

#: So many rows on average are sorted or joined in one task.
ROWS_PER_TASK = 250_000


def spread(df: DataFrame, keys: list[str] | None = None, min_partitions: int | None = None) -> DataFrame:
    """Spread the rows over more tasks when a scan yields fewer partitions
    than the cluster has cores (small or unsplittable files).

    With row keys the rows are hash partitioned on them (deterministic, no
    sort needed); otherwise round-robin. This shuffles the whole table, so jobs
    only do it where the session sets `apptrail.spreadInputs` to true, for
    small tables in few files.
    """
    spark = df.sparkSession
    if spark.conf.get("apptrail.spreadInputs", "false") != "true":
        return df
    target = min_partitions or spark.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= target:
        return df
    return df.repartition(target, *keys) if keys else df.repartition(target)


def in_small_tasks(df: DataFrame, *keys: str) -> DataFrame:
    """The rows dealt out by their keys, to more tasks the more rows there are.

    Adaptive execution merges partitions by their compressed size, so rows that
    compress well would end up in few tasks, each of which sorts millions of them.
    Few rows are left to it.
    """
    tasks = -(-df.count() // ROWS_PER_TASK)
    return df.repartition(tasks, *keys) if tasks > 1 else df
