"""Streaming jobs over the snapshot store, the rating loads and the changelog.

Each job reads its table as a file stream, processes micro-batches and keeps
its progress in a checkpoint folder, so a stopped job resumes where it left
off. Outputs are written so that a replayed micro-batch replaces its own
earlier output: its rows are a part of the table, numbered as the batch. Tables with a
key are kept as such parts too, each with what its batch adds to the keys; readers
combine the parts. So a batch writes only what it changed, and a restart never loses or
repeats rows. Old parts are merged as a stream goes on, so their number stays small.

The registered queries run their stream until every available file is
processed (`availableNow`) and return the resulting table.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from apptrail.functions import columns as C
from apptrail.operators import changelog as CL
from apptrail.operators import ratings as R
from apptrail.operators.extract import is_detail_page, parse_details
from apptrail.plans.run import page_reason
from apptrail.session import checkpoint_dir, materialised
from apptrail.sources import part_tables, sinks
from apptrail.sources.tables import SCHEMAS, table_path

#: Files that a micro-batch takes on at most.
FILES_PER_BATCH = 1000


def _folder(spark: SparkSession, name: str, out: str | None) -> str:
    return out or f"{checkpoint_dir(spark)}/{name}-{uuid.uuid4().hex}"


def read_stream(spark: SparkSession, root: str, name: str, files_per_trigger: int = FILES_PER_BATCH) -> DataFrame:
    """A table's Parquet files under `root` (`name.parquet`, or files in a
    `name.parquet/` folder) as a file stream."""
    path = table_path(root, name)
    reader = spark.readStream.schema(SCHEMAS[name]).option("maxFilesPerTrigger", files_per_trigger)
    if sinks.is_directory(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(root)


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# --- rating history from arriving app pages ---------------------------------------

RATING_KEYS = ["snapshot_id", "app_name", "fetched_at"]


def rating_rows_of_pages(pages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(rating rows, rejected pages) of a batch of app-page snapshots."""
    checked = page_reason(parse_details(pages.where(is_detail_page())))
    # Written once, so that the pages of a batch are parsed once.
    checked = materialised(checked.select(*RATING_KEYS, "reason", "items"), "parsed-pages")
    rows = R.carried_rows(checked, RATING_KEYS).select(
        "snapshot_id", "app_name", "item_seq",
        F.col("date").alias("rating_history_date_text"), F.col("rating").alias("rating_moving_avg"),
        F.col("status").alias("rating_status"), F.col("fetched_at").alias("inserted_at"))
    rows = rows.withColumn("rating_history_date", C.parse_date("rating_history_date_text")).select(
        "snapshot_id", "app_name", "item_seq", "rating_history_date", "rating_moving_avg", "rating_status",
        "inserted_at")
    rejected = R.rejected_rows(checked, ["snapshot_id", "app_name"])
    return rows, rejected


def start_rating_history(spark: SparkSession, root: str, out: str, available_now: bool = True):
    def load(batch: DataFrame, epoch: int) -> None:
        rows, rejected = rating_rows_of_pages(batch)
        for frame, name in ((rows, "rating_history"), (rejected, "rejected")):
            part_tables.write_epoch(frame, f"{out}/{name}", epoch)
            part_tables.merge_epochs(spark, f"{out}/{name}", lambda parts: parts)

    w = read_stream(spark, root, "page_snapshots").writeStream.foreachBatch(load).option(
        "checkpointLocation", f"{out}/_checkpoint")
    return (w.trigger(availableNow=True) if available_now else w).start()


def stream_rating_history(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    out = _folder(spark, "stream-rating-history", out)
    _run(start_rating_history(spark, root, out))
    table = part_tables.read_epochs(spark, f"{out}/rating_history")
    if table is None:
        return spark.createDataFrame([], "snapshot_id BIGINT, app_name STRING, item_seq INT, "
                                         "rating_history_date TIMESTAMP_NTZ, rating_moving_avg DOUBLE, "
                                         "rating_status STRING, inserted_at TIMESTAMP_NTZ")
    return table


# --- keyed tables -----------------------------------------------------------------

def latest_points(points: DataFrame) -> DataFrame:
    """Each app's newest load and, within it, the latest dated and rated point."""
    best = F.max(F.struct("inserted_at", "valid", "rating_history_date", "rating_moving_avg"))
    return points.groupBy("app_name").agg(best.alias("m")).select("app_name", "m.*")


def start_latest_rating(spark: SparkSession, root: str, out: str, available_now: bool = True,
                        files_per_trigger: int = FILES_PER_BATCH):
    table, valid = f"{out}/latest_rating", F.col("rating_moving_avg").isNotNull() & F.col("rating_history_date").isNotNull()

    def load(batch: DataFrame, epoch: int) -> None:
        part_tables.write_epoch(latest_points(batch.withColumn("valid", valid)), table, epoch)
        part_tables.merge_epochs(spark, table, latest_points)

    w = read_stream(spark, root, "rating_loads", files_per_trigger).writeStream.foreachBatch(load).option("checkpointLocation", f"{out}/_checkpoint")
    return (w.trigger(availableNow=True) if available_now else w).start()


def stream_latest_rating(spark: SparkSession, root: str, out: str | None = None, files_per_trigger: int = FILES_PER_BATCH) -> DataFrame:
    out = _folder(spark, "stream-latest-rating", out)
    _run(start_latest_rating(spark, root, out, files_per_trigger=files_per_trigger))
    parts = part_tables.read_epochs(spark, f"{out}/latest_rating")
    if parts is None:
        return spark.createDataFrame([], "app_name STRING, rating_history_date TIMESTAMP_NTZ, rating_moving_avg DOUBLE, inserted_at TIMESTAMP_NTZ")
    return latest_points(parts).where("valid").select("app_name", "rating_history_date", "rating_moving_avg", "inserted_at")


INSTALL_ROWS = ["batch_id", "app_name", "link_seq", "entry_seq", "date_ts", "installs", "bad"]


def last_installs_of_pages(rows: DataFrame) -> DataFrame:
    """All that later batches can still need: each page's last two install rows, and which pages hold a bad date.

    Both are found within each task first, so an app with very many rows sends few.
    """
    w = Window.partitionBy(*CL.PAGE).orderBy(F.col("date_ts").desc_nulls_first(), F.col("entry_seq").desc())
    last = rows.where(~F.col("bad") & F.col("installs").isNotNull()).withColumn("rn", F.row_number().over(w)).where(F.col("rn") <= 2)
    bad = rows.where("bad").select(*CL.PAGE).distinct().withColumn("bad", F.lit(True))
    return last.select(*INSTALL_ROWS).unionByName(bad, allowMissingColumns=True)


def start_install_milestones(spark: SparkSession, root: str, out: str, available_now: bool = True,
                             files_per_trigger: int = FILES_PER_BATCH):
    table = f"{out}/install_milestones"

    def load(batch: DataFrame, epoch: int) -> None:
        rows = CL.classify_changelog(CL.with_parsed_dates(batch)).select(*INSTALL_ROWS)
        part_tables.write_epoch(last_installs_of_pages(rows), table, epoch)
        part_tables.merge_epochs(spark, table, last_installs_of_pages)

    w = read_stream(spark, root, "changelog_entries", files_per_trigger).writeStream.foreachBatch(load).option("checkpointLocation", f"{out}/_checkpoint")
    return (w.trigger(availableNow=True) if available_now else w).start()


def stream_install_milestones(spark: SparkSession, root: str, out: str | None = None, files_per_trigger: int = FILES_PER_BATCH) -> DataFrame:
    out = _folder(spark, "stream-install-milestones", out)
    _run(start_install_milestones(spark, root, out, files_per_trigger=files_per_trigger))
    parts = part_tables.read_epochs(spark, f"{out}/install_milestones")
    if parts is None:
        return spark.createDataFrame([], "batch_id BIGINT, app_name STRING, previous_date TIMESTAMP_NTZ, previous_installs STRING, "
                                         "latest_date TIMESTAMP_NTZ, latest_installs STRING")
    kept = parts.where(~F.col("bad")).join(parts.where("bad").select(*CL.PAGE).distinct(), CL.PAGE, "left_anti")
    return CL.install_milestones(kept).drop("two_milestones", "n")
