"""Tables of immutable files with a list of the files in force.

Every commit adds a numbered list of the table's files by one rename, so readers see
the table before or after it, never in between. A commit changes the newest list, and
tries again if another one came first: loads appended while a merge runs are kept.
Files that are no longer listed stay where they are.

* `append_rows` adds the files of a load.
* `merge_small_files` joins small files into files of about a target size.
* `replace_changed_buckets` keeps a table with a key and writes only buckets of rows
  that differ from what the table holds.
* `write_epoch` keeps what each micro-batch of a stream adds, and `merge_epochs` makes
  one part of old ones.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from apptrail.session import materialised
from apptrail.sources import sinks

#: Attempts of a commit that others keep overtaking.
ATTEMPTS = 20
#: Merged files written by one job, each by a task of its own.
WAVE = 200


def listed(spark: SparkSession, path: str) -> dict[str, dict]:
    """What the newest commit lists: file or bucket name -> what is known of it."""
    return _newest(spark, path)[1]


def _newest(spark: SparkSession, path: str) -> tuple[int, dict[str, dict]]:
    number = sinks.last_commit(spark, path)
    return number, json.loads(sinks.read_marker(spark, f"{path}/{sinks.POINTER}-{number}")) if number else {}


def commit(spark: SparkSession, path: str, change: Callable[[dict[str, dict]], dict[str, dict]]) -> None:
    """Apply `change` to the newest list and commit the result; nothing is written if it stays the same."""
    for _ in range(ATTEMPTS):
        number, before = _newest(spark, path)
        after = change(before)
        if after == before:
            return
        try:
            sinks.write_marker(spark, f"{path}/{sinks.POINTER}-{number + 1}", json.dumps(after))
            return
        except FileExistsError:
            continue
    raise RuntimeError(f"{path}: other runs committed first {ATTEMPTS} times")


def append_rows(df: DataFrame, path: str, *split_by: str) -> None:
    """Add the rows as new files, one or more for each value of the columns `split_by`."""
    folder = f"load-{uuid.uuid4().hex}"
    (df.write.partitionBy(*split_by) if split_by else df.write).parquet(f"{path}/{folder}")
    files = sinks.data_files(df.sparkSession, path, folder)
    commit(df.sparkSession, path, lambda held: held | {name: {"bytes": size} for name, size in files})


def read_rows(spark: SparkSession, path: str, schema) -> DataFrame:
    """All rows of the table."""
    files = [f"{path}/{name}" for name in listed(spark, path)]
    return spark.read.schema(schema).parquet(*files).select(*schema.names) if files else spark.createDataFrame([], schema)


def merge_groups(files: dict[str, dict], target: int) -> list[list[str]]:
    """Files to be joined so that each group comes near `target` bytes without exceeding it.

    Largest first, each into the first group with room. No two groups fit together
    then, so files that were merged before are left alone until new ones arrive.
    """
    groups: list[tuple[int, list[str]]] = []
    for name in sorted(files, key=lambda n: (-files[n]["bytes"], n)):
        size = files[name]["bytes"]
        at = next((i for i, (held, _) in enumerate(groups) if held + size <= target), None)
        if at is None:
            groups.append((size, [name]))
        else:
            groups[at] = (groups[at][0] + size, [*groups[at][1], name])
    return [names for _, names in groups if len(names) > 1]


def merge_small_files(spark: SparkSession, path: str, schema, target: int = 128 << 20) -> int:
    """Join small files in one commit; returns how many files were joined.

    A merged file counts with the size of what went into it, so that better
    compression doesn't make it a candidate again.
    """
    files = listed(spark, path)
    groups = merge_groups(files, target)
    merged = {}
    for first in range(0, len(groups), WAVE):
        wave, folder = groups[first:first + WAVE], f"merged-{uuid.uuid4().hex}"
        rows = None
        for names in wave:
            one = spark.read.schema(schema).parquet(*[f"{path}/{n}" for n in names]).select(*schema.names).coalesce(1)
            rows = one if rows is None else rows.union(one)
        rows.write.option("maxRecordsPerFile", 0).parquet(f"{path}/{folder}")
        sizes = [sum(files[n]["bytes"] for n in names) for names in wave]
        # Task i wrote group i; a group without rows has no file.
        merged |= {name: {"bytes": sizes[int(name.rpartition("/")[2].split("-")[1])]} for name, _ in sinks.data_files(spark, path, folder)}
    joined = {n for names in groups for n in names}
    if joined:
        commit(spark, path, lambda held: {n: x for n, x in held.items() if n not in joined} | merged)
    return len(joined)


def replace_changed_buckets(df: DataFrame, path: str, keys: list[str], buckets: int = 64) -> list[int]:
    """Make the rows of `df`, one for each key, the content of the table; returns the buckets written.

    Rows are dealt to buckets by a hash of the whole key. A bucket whose rows have
    the same count and checksum as in the table is left alone.
    """
    spark = df.sparkSession
    rows = materialised(df.withColumn("bucket", F.pmod(F.xxhash64(*keys), F.lit(buckets)).cast("int")), "keyed-rows")
    sums = rows.groupBy("bucket").agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64(*df.columns)).alias("x"), F.sum(F.hash(*df.columns).cast("bigint")).alias("s"))
    prints = {r.bucket: f"{r.n}:{r.x}:{r.s}" for r in sums.collect()}
    held = listed(spark, path)
    changed = sorted(b for b, p in prints.items() if held.get(str(b), {}).get("print") != p)
    gone = {b for b in held if int(b) not in prints}
    if changed:
        folder = f"buckets-{uuid.uuid4().hex}"
        rows.where(F.col("bucket").isin(changed)).hint("rebalance", "bucket").write.partitionBy("bucket").parquet(f"{path}/{folder}")
    fresh = {str(b): {"folder": f"{folder}/bucket={b}", "print": prints[b]} for b in changed}
    commit(spark, path, lambda held: {b: x for b, x in held.items() if b not in gone} | fresh)
    return changed


def read_buckets(spark: SparkSession, path: str, schema) -> DataFrame:
    """The rows of a table with a key."""
    folders = [f"{path}/{x['folder']}" for x in listed(spark, path).values()]
    return spark.read.schema(schema).parquet(*folders).select(*schema.names) if folders else spark.createDataFrame([], schema)


def write_epoch(df: DataFrame, path: str, epoch: int) -> None:
    """What one micro-batch adds; a batch that is run again replaces what it added before."""
    folder = f"epoch-{epoch}-{uuid.uuid4().hex}"
    df.write.parquet(f"{path}/{folder}")
    commit(df.sparkSession, path, lambda held: held | {str(epoch): {"folder": folder}})


def read_epochs(spark: SparkSession, path: str, epochs: list[str] | None = None) -> DataFrame | None:
    """The rows of all micro-batches, or of the given ones; None if there are none."""
    held = listed(spark, path)
    folders = [f"{path}/{held[e]['folder']}" for e in (held if epochs is None else epochs)]
    return spark.read.parquet(*folders) if folders else None


def merge_epochs(spark: SparkSession, path: str, combine: Callable[[DataFrame], DataFrame], most: int = 32) -> bool:
    """Once more than `most` parts have gathered, replace all but the newest by what `combine` makes of them.

    The newest stays, as a restarted stream may run its last micro-batch again.
    """
    *old, _ = sorted(listed(spark, path), key=int) or [None]
    if len(old) < most:
        return False
    folder = f"merged-{uuid.uuid4().hex}"
    combine(read_epochs(spark, path, old)).write.parquet(f"{path}/{folder}")
    commit(spark, path, lambda held: {e: x for e, x in held.items() if e not in old} | {old[-1]: {"folder": folder}})
    return True
