"""Declared schemas and readers of the input tables.

Every table is read with its declared schema so a scan never infers types,
and Catalyst can prune columns and push filters into the Parquet reader.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

SCHEMAS: dict[str, T.StructType] = {
    "developer_list": T.StructType([
        T.StructField("batch_id", T.LongType()),
        T.StructField("url", T.StringType()),
        T.StructField("scrape", T.StringType()),
        T.StructField("note", T.StringType()),
    ]),
    "page_snapshots": T.StructType([
        T.StructField("snapshot_id", T.LongType()),
        T.StructField("requested_url", T.StringType()),
        T.StructField("final_url", T.StringType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
        T.StructField("status_code", T.IntegerType()),
        T.StructField("html", T.StringType()),
    ]),
    "changelog_entries": T.StructType([
        T.StructField("batch_id", T.LongType()),
        T.StructField("app_name", T.StringType()),
        T.StructField("link_seq", T.IntegerType()),
        T.StructField("entry_seq", T.LongType()),
        T.StructField("date", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("description", T.StringType()),
    ]),
    "info_tiles": T.StructType([
        T.StructField("batch_id", T.LongType()),
        T.StructField("app_name", T.StringType()),
        T.StructField("link_seq", T.IntegerType()),
        T.StructField("tile_seq", T.IntegerType()),
        T.StructField("tooltip", T.StringType()),
        T.StructField("text", T.StringType()),
    ]),
    "star_rows": T.StructType([
        T.StructField("batch_id", T.LongType()),
        T.StructField("app_name", T.StringType()),
        T.StructField("link_seq", T.IntegerType()),
        T.StructField("block_seq", T.IntegerType()),
        T.StructField("votes", T.ArrayType(T.StringType())),
        T.StructField("star_imgs", T.ArrayType(T.ArrayType(T.StringType()))),
    ]),
    "series_payloads": T.StructType([
        T.StructField("batch_id", T.LongType()),
        T.StructField("app_name", T.StringType()),
        T.StructField("link_seq", T.IntegerType()),
        T.StructField("payload", T.StringType()),
    ]),
    "rating_loads": T.StructType([
        T.StructField("app_name", T.StringType()),
        T.StructField("rating_history_date", T.TimestampNTZType()),
        T.StructField("rating_moving_avg", T.DoubleType()),
        T.StructField("rating_status", T.StringType()),
        T.StructField("inserted_at", T.TimestampNTZType()),
    ]),
}


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one input table under `root` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def scan_seed_list(spark: SparkSession, path: str, fmt: str = "csv") -> DataFrame:
    """Read an exported developer sheet (header row: batch_id, url, scrape, note)."""
    reader = spark.read.schema(SCHEMAS["developer_list"])
    if fmt == "csv":
        return reader.option("header", "true").option("multiLine", "true").option("escape", '"').csv(path)
    return reader.format(fmt).load(path)
