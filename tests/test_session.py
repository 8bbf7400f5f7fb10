import time

from apptrail.session import materialised


def shuffle_files(spark):
    files = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
    return {name for name in files.mkString("\n").split("\n") if "/shuffle_" in name}


def test_written_steps_leave_no_shuffle_files(spark):
    before = shuffle_files(spark)
    frame = spark.range(10_000).repartition(3, "id")
    assert materialised(frame).count() == 10_000
    assert spark.conf.get("spark.sql.classic.shuffleDependency.fileCleanup.enabled") == "false"
    frame.write.format("noop").mode("overwrite").save()
    for _ in range(50):
        left = shuffle_files(spark) - before
        if len({name.rpartition("/")[2].split("_")[1] for name in left}) <= 2:
            break
        time.sleep(0.1)
    # What is left comes from the count and the last write.
    assert len({name.rpartition("/")[2].split("_")[1] for name in left}) <= 2
