"""The six clinical tables: checked load, view registration and row counts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from acuity.sources.tables import read_table

CLINICAL_TABLES = ("cohort", "patients", "admissions", "signals", "range_signals", "gcs")


class Clinical(dict):
    """Name -> DataFrame of the clinical tables, with attribute access."""

    def __getattr__(self, name: str) -> DataFrame:
        try:
            return self[name]
        except KeyError as exc:
            raise AttributeError(name) from exc


def load_clinical(spark: SparkSession, data_dir: str, register: bool = True,
                  names: tuple[str, ...] = CLINICAL_TABLES) -> Clinical:
    """Read each clinical table with its schema checked; optionally register views."""
    tables = Clinical()
    for name in names:
        df = read_table(spark, data_dir, name)
        if register:
            df.createOrReplaceTempView(name)
        tables[name] = df
    return tables


def row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per table: table_name, n_rows (repeated rows counted).

    Each count is a scan with an empty read schema; the union runs them in one job.
    """
    parts = [
        df.agg(F.count(F.lit(1)).alias("n_rows")).select(
            F.lit(name).alias("table_name"), F.col("n_rows").cast("long"))
        for name, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def load_clinical_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and register the clinical tables and report their row counts."""
    return row_counts(load_clinical(spark, data_dir, register=True))


LOAD_CLINICAL_SQL = """
SELECT 'cohort' AS table_name, count(*) AS n_rows FROM cohort
UNION ALL SELECT 'patients', count(*) FROM patients
UNION ALL SELECT 'admissions', count(*) FROM admissions
UNION ALL SELECT 'signals', count(*) FROM signals
UNION ALL SELECT 'range_signals', count(*) FROM range_signals
UNION ALL SELECT 'gcs', count(*) FROM gcs
"""
