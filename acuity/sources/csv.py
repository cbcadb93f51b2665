"""CSV hand-off tables: header row, no row index, explicit schema on read."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def write_csv_table(df: DataFrame, path: str) -> None:
    """Write a CSV folder with a header row, replacing what is there."""
    df.write.mode("overwrite").option("header", True).csv(path)


def read_csv_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a headed CSV folder with declared types (no schema inference pass)."""
    return (spark.read.option("header", True).option("enforceSchema", False)
            .schema(schema).csv(path))
