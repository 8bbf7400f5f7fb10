"""Session helpers: a configured SparkSession and the shared checkpoint folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

SESSION_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str = "local[8]", shuffle_partitions: int = 8, app_name: str = "apptrail",
                  extra: dict[str, str] | None = None) -> SparkSession:
    """A session with the settings the jobs assume (UTC, adaptive execution)."""
    b = SparkSession.builder.master(master).appName(app_name)
    conf = dict(SESSION_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        b = b.config(k, v)
    spark = b.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


_LOCAL_CHECKPOINT_DIRS: dict[str, str] = {}


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder named by `spark.checkpoint.dir`.

    Only a local session without the setting gets a fresh folder of its own
    (recorded in the session, so every later call sees the same one); on a
    cluster the setting must name a folder every executor can reach.
    """
    sc = spark.sparkContext
    d = spark.conf.get("spark.checkpoint.dir", None) or _LOCAL_CHECKPOINT_DIRS.get(sc.applicationId)
    if not d:
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder shared by the cluster")
        d = tempfile.mkdtemp(prefix="apptrail-ckpt-")
        _LOCAL_CHECKPOINT_DIRS[sc.applicationId] = d
        try:
            spark.conf.set("spark.checkpoint.dir", d)
        except Exception:
            pass
    spark.sparkContext.setCheckpointDir(d)
    return d


def write_step(frame: DataFrame, path: str, *partition_by: str) -> None:
    """Write an intermediate table, removing the shuffle files behind it as soon as it is written.

    Otherwise they stay until the session's garbage collection finds them, so a job
    of many steps would hold the shuffles of all of them on disk at once.
    """
    conf, name = frame.sparkSession.conf, "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = conf.get(name)
    conf.set(name, "true")
    try:
        # A frame keeps the setting that it was made under, so it is made anew.
        writer = frame.select("*").write
        (writer.partitionBy(*partition_by) if partition_by else writer).parquet(path)
    finally:
        conf.set(name, before)


def materialised(frame: DataFrame, name: str = "table") -> DataFrame:
    """The same rows written to the shared checkpoint folder and read back.

    A join with them is planned on their real size: small ones are broadcast,
    and with large ones adaptive execution can split a skewed other side, which
    it can't where the joined rows come straight out of an aggregation.
    """
    spark = frame.sparkSession
    path = f"{checkpoint_dir(spark)}/{name}-{uuid.uuid4().hex}"
    write_step(frame, path)
    return spark.read.schema(frame.schema).parquet(path)
