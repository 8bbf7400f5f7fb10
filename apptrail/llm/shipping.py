"""Arrow functions on executors that need not have this package installed."""

from __future__ import annotations

import os
import shutil
import tempfile

from pyspark.sql import DataFrame, SparkSession

_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Send this package's modules to the executors, once for each application."""
    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    package = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    folder = tempfile.mkdtemp(prefix="apptrail-code-")
    archive = shutil.make_archive(os.path.join(folder, "apptrail"), "zip", os.path.dirname(package), os.path.basename(package))
    sc.addPyFile(archive)
    _SHIPPED.add(sc.applicationId)


def map_batches(frame: DataFrame, run, schema) -> DataFrame:
    """`mapInArrow` with this package importable on the executors."""
    ship_package(frame.sparkSession)
    return frame.mapInArrow(run, schema)
