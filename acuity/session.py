"""Session helpers: a tuned builder and the shared folder for written tables.

Jobs that must cut lineage or keep state (typed intermediate tables,
streaming checkpoints, CSV hand-offs) write below the folder named by the
session setting ``spark.checkpoint.dir``. On a cluster that folder is a
shared file system every executor can reach; the library never picks a
machine-local folder by itself.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def build_session(
    master: str | None = None,
    app_name: str = "acuity",
    shuffle_partitions: int | None = None,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """Return a session with adaptive execution and skew handling on.

    ``shuffle_partitions`` should be sized so one shuffle partition holds a
    few hundred MB at the target data size; AQE coalesces small ones.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder from ``spark.checkpoint.dir``.

    A cluster must configure it. A single-machine (``local``) master has one
    file system that every task sees, so there a fresh folder is made when
    the setting is missing; any other master without it is an error.
    """
    root = spark.conf.get(CHECKPOINT_KEY, None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                f"{CHECKPOINT_KEY} is not set; point it at a folder all executors share"
            )
        root = tempfile.mkdtemp(prefix="run-")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def ensure_checkpoint_root(spark: SparkSession, fallback: str) -> str:
    """Use the configured shared folder, or set ``fallback`` when none is set.

    Meant for tests and single-machine runs; clusters configure the setting.
    """
    if not spark.conf.get(CHECKPOINT_KEY, None):
        spark.sparkContext.setCheckpointDir(fallback)
    return checkpoint_root(spark)


def shared_path(spark: SparkSession, *parts: str, unique: bool = False) -> str:
    """A path below the shared folder; ``unique`` appends a fresh run id."""
    pieces = [checkpoint_root(spark), "acuity", *parts]
    if unique:
        pieces.append(uuid.uuid4().hex)
    return "/".join(p.strip("/") if i else p for i, p in enumerate(pieces))


def local_path(path: str) -> str | None:
    """File-system path for a ``file:`` or plain path, else None."""
    if path.startswith("file:"):
        return path[len("file:"):]
    if "://" in path:
        return None
    return os.path.abspath(path)


def checkpointed(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` into the shared folder, cutting its lineage."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
