"""Declared schemas of the input tables and a checked Parquet reader.

A table is read with ``spark.read.parquet`` so Catalyst prunes columns and
pushes filters into the scan; the stored schema is compared with the
declared one before any job runs on it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

TS = T.TimestampNTZType()

SCHEMAS: dict[str, T.StructType] = {
    "cohort": T.StructType([
        T.StructField("study_id", T.StringType()),
        T.StructField("patient_id", T.LongType()),
        T.StructField("rosc", TS),
    ]),
    "patients": T.StructType([
        T.StructField("patient_id", T.LongType()),
        T.StructField("person_key", T.StringType()),
        T.StructField("dob", T.DateType()),
    ]),
    "admissions": T.StructType([
        T.StructField("person_key", T.StringType()),
        T.StructField("adm_dt", TS),
        T.StructField("disch_dt", TS),
        T.StructField("diagnosis", T.StringType()),
        T.StructField("gender", T.StringType()),
        T.StructField("height", T.DoubleType()),
        T.StructField("weight", T.DoubleType()),
    ]),
    "signals": T.StructType([
        T.StructField("patient_id", T.LongType()),
        T.StructField("parameter_id", T.IntegerType()),
        T.StructField("time", TS),
        T.StructField("value", T.DoubleType()),
        T.StructField("entered_at", TS),
    ]),
    "range_signals": T.StructType([
        T.StructField("patient_id", T.LongType()),
        T.StructField("parameter_id", T.IntegerType()),
        T.StructField("start_time", TS),
        T.StructField("original_rate", T.DoubleType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("drip_unit_id", T.IntegerType()),
    ]),
    "gcs": T.StructType([
        T.StructField("patient_id", T.LongType()),
        T.StructField("time", TS),
        T.StructField("gcs", T.IntegerType()),
    ]),
    "heart_survey": T.StructType([
        T.StructField(name, T.IntegerType()) for name in (
            "age", "sex", "chest_pain_type", "bp", "cholesterol", "fbs_over_120",
            "ekg_results", "max_hr", "exercise_angina")
    ] + [
        T.StructField("st_depression", T.DoubleType()),
        T.StructField("slope_of_st", T.IntegerType()),
        T.StructField("number_of_vessels_fluro", T.IntegerType()),
        T.StructField("thallium", T.IntegerType()),
        T.StructField("heart_disease", T.StringType()),
    ]),
    "heart_records": T.StructType([
        T.StructField(name, T.IntegerType()) for name in (
            "sex", "cholesterol", "fasting_blood_sugar", "max_heart_rate",
            "exercise_angina", "chest_pain_type")
    ] + [
        T.StructField("oldpeak", T.DoubleType()),
        T.StructField("target", T.IntegerType()),
    ]),
    "scan_files": T.StructType([
        T.StructField("path", T.StringType()),
        T.StructField("modification_time", TS),
        T.StructField("length", T.LongType()),
        T.StructField("content", T.BinaryType()),
    ]),
    "weather_reports": T.StructType([
        T.StructField("report_id", T.LongType()),
        T.StructField("received_at", TS),
        T.StructField("body", T.StringType()),
    ]),
    "location_requests": T.StructType([
        T.StructField("request_id", T.LongType()),
        T.StructField("submitted_at", TS),
        T.StructField("kind", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("zip", T.StringType()),
        T.StructField("again", T.StringType()),
    ]),
}


class SchemaMismatch(ValueError):
    """Stored columns or types differ from the declared schema."""


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def check_schema(df: DataFrame, declared: T.StructType, name: str = "table") -> DataFrame:
    """Fail unless ``df`` has exactly the declared column names and types, in order."""
    got = [(f.name, f.dataType) for f in df.schema.fields]
    want = [(f.name, f.dataType) for f in declared.fields]
    if got != want:
        missing = [n for n, _ in want if n not in dict(got)]
        extra = [n for n, _ in got if n not in dict(want)]
        typed = [
            f"{n}: {dict(got)[n].simpleString()} != {t.simpleString()}"
            for n, t in want if n in dict(got) and dict(got)[n] != t
        ]
        raise SchemaMismatch(
            f"{name}: missing {missing}, unexpected {extra}, wrong types {typed}, "
            f"order {[n for n, _ in got]}"
        )
    return df


def read_table(spark: SparkSession, data_dir: str, name: str, check: bool = True) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, checked against its declared schema."""
    df = spark.read.parquet(table_path(data_dir, name))
    if check and name in SCHEMAS:
        check_schema(df, SCHEMAS[name], name)
    return df
