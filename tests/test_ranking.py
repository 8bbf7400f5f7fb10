"""Balanced row numbers equal a window row_number, also with one huge group."""

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from apptrail.operators.ranking import balanced_row_number


def test_hot_group_and_copies(spark):
    rnd = random.Random(7)
    rows = [("hot", rnd.randint(0, 40), i) for i in range(6000)]
    rows += [(f"k{j % 90}", rnd.randint(0, 3), 10_000 + j) for j in range(1500)]
    rows += rows[:300]  # exact copies count separately
    df = spark.createDataFrame(rows, "g string, d int, s long")
    order = [F.col("d").asc(), F.col("s").asc()]
    got = balanced_row_number(df, ["g"], order, "pos", partitions=11)
    want = df.withColumn("pos", F.row_number().over(Window.partitionBy("g").orderBy(*order)))
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_single_row_groups_and_empty_input(spark):
    df = spark.createDataFrame([("a", 1, 1), ("b", 1, 2)], "g string, d int, s long")
    got = sorted(tuple(r) for r in balanced_row_number(df, ["g"], [F.col("s")], "pos", partitions=4).collect())
    assert got == [("a", 1, 1, 1), ("b", 1, 2, 1)]
    empty = df.where("false")
    assert balanced_row_number(empty, ["g"], [F.col("s")], "pos").count() == 0


def test_hot_group_is_spread_over_tasks(spark):
    from apptrail.operators.ranking import _numbered
    rows = [("hot", i % 97, i) for i in range(8000)] + [("cold", 0, 100_000 + i) for i in range(50)]
    df = spark.createDataFrame(rows, "g string, d int, s long")
    keys = [F.col("g"), F.col("d"), F.col("s")]
    numbered = _numbered(df.repartitionByRange(8, *keys).sortWithinPartitions(*keys), ["g"])
    tasks = numbered.where("g = 'hot'").select("pid").distinct().count()
    assert tasks >= 4
