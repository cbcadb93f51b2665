"""Make this package importable in the Python workers of a running session."""

from __future__ import annotations

import os
import shutil
import tempfile
from functools import cache

from pyspark import SparkContext
from pyspark.sql import SparkSession

import acuity

BATCH_KEY = "spark.sql.execution.arrow.maxRecordsPerBatch"
BATCH_ROWS = 1000  # the default of 10,000 suits short rows, not texts


@cache
def _ship(context: SparkContext) -> None:
    root = os.path.dirname(os.path.dirname(os.path.abspath(acuity.__file__)))
    folder = tempfile.mkdtemp(prefix="acuity-")
    context.addPyFile(shutil.make_archive(f"{folder}/acuity", "zip", root, "acuity"))


def ship_package(spark: SparkSession) -> None:
    """Prepare a session's Python workers for whole documents.

    The package is sent to the executors once, for clusters where it is not
    installed, and workers get at most ``BATCH_ROWS`` texts at a time.
    """
    _ship(spark.sparkContext)
    if int(spark.conf.get(BATCH_KEY)) > BATCH_ROWS:
        spark.conf.set(BATCH_KEY, BATCH_ROWS)
