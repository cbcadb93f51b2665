"""Streaming ingest of the measurement stream into a de-duplicated table.

Exact re-sent copies carry the same ``entered_at``, so the table is kept by
arrival month and each micro-batch is compared only with the stored rows of the
span of arrival times that it touches. Files may land in any order and rows may be late by any time; none is
dropped. A batch writes under its own number: one that runs again after a stop
replaces what it wrote before, so no row is lost or written twice.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from acuity.sources.tables import SCHEMAS, table_path

SIGNAL_COLUMNS = ("patient_id", "parameter_id", "time", "value", "entered_at")
MONTH_PARTS = 4  # files per month and batch at most


def signals_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None,
                   file_glob: str | None = None) -> DataFrame:
    """The measurement files in folder ``source`` (matching ``file_glob``) as a stream.

    New files landing in the folder are picked up in modification-time order.
    """
    reader = spark.readStream.schema(SCHEMAS["signals"])
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder, in any file system that Spark reads."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = place.getFileSystem(spark._jsc.hadoopConfiguration())
    return files.getFileStatus(place).isDirectory()


def table_source(spark: SparkSession, data_dir: str, name: str = "signals") -> dict[str, str]:
    """Where to stream a stored table from: its folder of part files, or its one file."""
    path = table_path(data_dir, name)
    return {"source": path} if is_folder(spark, path) else {
        "source": data_dir, "file_glob": f"{name}.parquet"}


def stored_signals(spark: SparkSession, destination: str) -> DataFrame | None:
    """The table with its ``month`` and ``batch``, or None before the first batch."""
    try:
        return spark.read.parquet(destination)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def append_new(destination: str):
    """A batch writer that adds the rows of a micro-batch which are not stored yet."""

    def write(batch: DataFrame, number: int) -> None:
        spark = batch.sparkSession
        rows = batch.dropDuplicates([*SIGNAL_COLUMNS]).withColumn(
            "month", F.date_format("entered_at", "yyyyMM").cast("int")).persist()
        try:
            stored = stored_signals(spark, destination)
            if stored is not None:
                # One number per arrival month in the batch, and its first and last arrival.
                months = [r[0] for r in rows.select("month").distinct().collect()]
                first, last = rows.agg(F.min("entered_at"), F.max("entered_at")).first()
                touched = F.col("month").isin(months) & F.col("entered_at").between(first, last)
                if None in months:
                    touched |= F.col("month").isNull()
                earlier = stored.filter(touched & (F.col("batch") < number)).alias("old")
                same = [F.col(f"new.{c}").eqNullSafe(F.col(f"old.{c}")) for c in (*SIGNAL_COLUMNS, "month")]
                rows_new = rows.alias("new").join(earlier, same, "left_anti")
            else:
                rows_new = rows
            # A batch that catches up spans many months, a live one lies in a single month.
            spread = F.pmod(F.xxhash64("patient_id", "time"), F.lit(MONTH_PARTS))
            (rows_new.withColumn("batch", F.lit(number)).repartition("month", spread).write.mode("overwrite")
             .option("partitionOverwriteMode", "dynamic").partitionBy("month", "batch").parquet(destination))
        finally:
            rows.unpersist()

    return write


def ingest(stream: DataFrame, destination: str, checkpoint: str, available_now: bool = True):
    """Start the de-duplicating append into ``destination``; returns the streaming query."""
    writer = stream.writeStream.foreachBatch(append_new(destination)).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def ingest_signals(spark: SparkSession, source: str, destination: str, checkpoint: str,
                   max_files_per_trigger: int | None = None, file_glob: str | None = None) -> DataFrame:
    """Consume everything available from ``source``, then return the destination table."""
    stream = signals_stream(spark, source, max_files_per_trigger, file_glob)
    ingest(stream, destination, checkpoint).awaitTermination()
    stored = stored_signals(spark, destination)
    return spark.createDataFrame([], SCHEMAS["signals"]) if stored is None else stored.select(*SIGNAL_COLUMNS)
