"""Intermediate tables in the shared checkpoint folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from apptrail.session import checkpoint_dir, write_step


def stored(frame: DataFrame, *partition_by: str) -> DataFrame:
    """The same rows written as Parquet and read back: compact, and safe from lost executors."""
    spark = frame.sparkSession
    path = f"{checkpoint_dir(spark)}/table-{uuid.uuid4().hex}"
    write_step(frame, path, *partition_by)
    return spark.read.schema(frame.schema).parquet(path)
