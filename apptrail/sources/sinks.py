"""Writers for the warehouse tables.

* `append_table` appends Parquet files: the history tables have no key, so a
  rerun appends again, as the warehouse loads always did.
* `replace_table` writes a complete new version of a table into its own
  folder and then switches a one-line pointer file with a rename, so readers
  see either the old or the new version, never a half-written one.
* `replace_part` does the same for one numbered part of a table; a load that is
  redone after a failure supersedes its own earlier output.

No writer takes away files of an earlier run.

Paths go through Hadoop's FileSystem API, so they may be local, HDFS or any
object store Spark is configured for.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

POINTER = "_CURRENT"
PART = "load-"

# Columns declared as timestamps in each history table.
DOWNLOAD_HISTORY_TIMESTAMPS = ("date", "status", "release_date", "latest_date", "previous_date", "inserted_at")
RATING_HISTORY_TIMESTAMPS = ("rating_history_date", "inserted_at")


def declare_timestamps(df: DataFrame, columns) -> DataFrame:
    """Cast the declared timestamp columns (present ones) to TIMESTAMP_NTZ."""
    return df.withColumns({c: F.col(c).cast("timestamp_ntz") for c in columns if c in df.columns})


def append_table(df: DataFrame, path: str) -> None:
    df.write.mode("append").parquet(path)


def append_and_read(df: DataFrame, path: str) -> DataFrame:
    """Append the rows and return the table with the columns of `df`."""
    append_table(df, path)
    return read_appended(df.sparkSession, path).select(*df.columns)


def read_appended(spark: SparkSession, path: str) -> DataFrame:
    """Read an appended table whose later loads may have added columns."""
    return spark.read.option("mergeSchema", "true").parquet(path)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


def _write_text(spark: SparkSession, path: str, text: str) -> None:
    fs, p, jvm = _fs(spark, path)
    tmp = jvm.org.apache.hadoop.fs.Path(path + "." + uuid.uuid4().hex + ".tmp")
    out = fs.create(tmp, True)
    out.write(bytearray(text.encode("utf-8")))
    out.close()
    if fs.exists(p) or not fs.rename(tmp, p):
        fs.delete(tmp, False)
        raise FileExistsError(f"another run has written {path}")


def _read_text(spark: SparkSession, path: str) -> str | None:
    fs, p, jvm = _fs(spark, path)
    if not fs.exists(p):
        return None
    stream = fs.open(p)
    reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
    line = reader.readLine()
    reader.close()
    return line


def last_commit(spark: SparkSession, path: str) -> int:
    """Number of the newest committed version of the table at `path`, 0 if there is none."""
    fs, p, _ = _fs(spark, path)
    if not fs.exists(p):
        return 0
    names = [s.getPath().getName() for s in fs.listStatus(p)]
    return max((int(n.removeprefix(f"{POINTER}-")) for n in names if n.startswith(f"{POINTER}-") and n[-1].isdigit()), default=0)


def replace_table(df: DataFrame, path: str) -> str:
    """Write `df` as a new version of the table at `path` and commit it.

    Every commit adds a numbered pointer file by one rename and takes none
    away, so a stop at any moment leaves the version before it in place.
    """
    spark, version = df.sparkSession, "v-" + uuid.uuid4().hex
    number = last_commit(spark, path) + 1
    df.write.parquet(f"{path}/{version}")
    _write_text(spark, f"{path}/{POINTER}-{number}", version)
    return version


def _current_folder(spark: SparkSession, path: str) -> str | None:
    number = last_commit(spark, path)
    return f"{path}/{_read_text(spark, f'{path}/{POINTER}-{number}')}" if number else None


def read_current(spark: SparkSession, path: str) -> DataFrame | None:
    """The newest committed version; None if none was ever committed."""
    folder = _current_folder(spark, path)
    return None if folder is None else spark.read.parquet(folder)


def replace_part(df: DataFrame, path: str, part: int) -> None:
    """Write `df` as the new content of one numbered part of the table at `path`."""
    replace_table(df, f"{path}/{PART}{part}")


def read_parts(spark: SparkSession, path: str) -> DataFrame | None:
    """All parts of a table, each in its newest committed version; None if it has none."""
    fs, p, _ = _fs(spark, path)
    names = sorted(s.getPath().getName() for s in fs.listStatus(p)) if fs.exists(p) else []
    folders = [_current_folder(spark, f"{path}/{n}") for n in names if n.startswith(PART)]
    folders = [f for f in folders if f is not None]
    return spark.read.parquet(*folders) if folders else None


def data_files(spark: SparkSession, path: str, folder: str) -> list[tuple[str, int]]:
    """Parquet files below a folder of the table at `path`: names relative to the table, and bytes."""
    fs, p, jvm = _fs(spark, f"{path}/{folder}")
    base = fs.makeQualified(jvm.org.apache.hadoop.fs.Path(path)).toString() + "/"
    found, files = [], fs.listFiles(p, True)
    while files.hasNext():
        f = files.next()
        name = f.getPath().toString()
        if name.endswith(".parquet"):
            found.append((name.removeprefix(base), f.getLen()))
    return sorted(found)


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p, _ = _fs(spark, path)
    return bool(fs.exists(p))


def write_marker(spark: SparkSession, path: str, text: str) -> None:
    _write_text(spark, path, text)


def read_marker(spark: SparkSession, path: str) -> str | None:
    return _read_text(spark, path)


def is_directory(spark: SparkSession, path: str) -> bool:
    fs, p, _ = _fs(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def union_by_name(*frames: DataFrame) -> DataFrame:
    """UNION ALL of history frames by column name; a column missing from a
    frame (a tile key another input has) is NULL there."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out
