"""Row numbers within groups that stay balanced when one group is huge.

A window partitioned by the group sorts each group in one task, so an app
holding a third of all rows would sit in one task. Here the rows are range
partitioned on (group, order) instead: a hot group spans many tasks. Each
task numbers its rows per group in order; a group continued from earlier
tasks adds the number of its rows there. Those counts come from a boundary
table with at most two rows per task (a task's first and last group), so
its broadcast is bounded by the number of tasks, not by the data.

The result equals `row_number()` over (group ORDER BY order); rows equal in
every order column (exact copies) take consecutive numbers in any order.
"""

from __future__ import annotations

from pyspark import TaskContext, cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from apptrail.functions import local_rank
from apptrail.session import checkpoint_dir

cloudpickle.register_pickle_by_value(local_rank)


def _numbered(sorted_df: DataFrame, group_cols: list[str]) -> DataFrame:
    schema = T.StructType(sorted_df.schema.fields + [T.StructField("local_pos", T.LongType()),
                                                      T.StructField("pid", T.IntegerType())])
    arrow_schema = to_arrow_schema(schema)
    number = local_rank.number_batches

    def per_task(batches):
        return number(batches, group_cols, arrow_schema, TaskContext.get().partitionId())

    return sorted_df.mapInArrow(per_task, schema)


def balanced_row_number(df: DataFrame, group_cols: list[str], order: list[Column], out: str = "pos",
                        partitions: int | None = None) -> DataFrame:
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(c) for c in group_cols] + order
    ranged = df.repartitionByRange(n, *keys).sortWithinPartitions(*keys)
    # Task ids must mean the same rows for the numbers and for the boundary
    # table, so the numbered rows are materialised once in the shared
    # checkpoint folder and both read from there.
    checkpoint_dir(spark)
    numbered = _numbered(ranged, group_cols).checkpoint()
    # Per task, its first group, and its last group with that group's row count
    # in the task: at most two rows per task. A group spanning tasks is the
    # last group of every task it spans except the final one, so the rows of
    # a task's first group in earlier tasks are the sum of the earlier
    # last-group counts of that group.
    firsts = (numbered.where(F.col("local_pos") == 1).groupBy("pid")
              .agg(F.min(F.struct(*group_cols)).alias("g"))
              .select("pid", *[F.col(f"g.{c}").alias(c) for c in group_cols],
                      F.lit(None).cast("long").alias("n_end"), F.lit(0).alias("kind")))
    lasts = (numbered.groupBy("pid").agg(F.max(F.struct(*group_cols, "local_pos")).alias("g"))
             .select("pid", *[F.col(f"g.{c}").alias(c) for c in group_cols],
                     F.col("g.local_pos").alias("n_end"), F.lit(1).alias("kind")))
    w = Window.partitionBy(*group_cols).orderBy("pid", "kind").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (firsts.unionByName(lasts)
               .select("pid", *group_cols, "kind", F.sum("n_end").over(w).alias("before"))
               .where((F.col("kind") == 0) & F.col("before").isNotNull())
               .drop("kind"))
    return (numbered.join(F.broadcast(offsets), ["pid", *group_cols], "left")
            .withColumn(out, F.col("local_pos") + F.coalesce("before", F.lit(0)))
            .drop("local_pos", "pid", "before"))
