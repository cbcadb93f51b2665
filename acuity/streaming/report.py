"""Report on arriving measurements, by the month in which they arrived.

A stream reduces each micro-batch to small parts per arrival month: counts,
the worst values of each study, and its distinct pressure readings. Parts are
stored under the micro-batch's number, so one that runs again after a stop
replaces what it wrote. The report only joins parts by month, so it does not
depend on how files were cut or in which order they landed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from acuity import rules
from acuity.functions import clinical as fx
from acuity.operators import cohort as co
from acuity.operators.joins import BROADCAST_MAX_ROWS, has_at_most
from acuity.rules import Window

LATE_HOURS = 6
LOWEST = ("plt", "o2sat", "map")
HIGHEST = ("bili", "cr")
LAB_CODES = (rules.PLATELETS, rules.BILIRUBIN, rules.CREATININE, rules.O2SAT)


def month(time: str) -> Column:
    return F.trunc(F.to_date(time), "month").alias("month")


def batch_writer(cohort: DataFrame, root: str, window: Window = rules.WINDOW_0H):
    """A ``foreachBatch`` handler that stores the parts of each micro-batch below ``root``."""
    dim = co.cohort_windows(cohort, [window])
    small = has_at_most(dim, BROADCAST_MAX_ROWS)

    def write(batch: DataFrame, number: int) -> None:
        def store(part: DataFrame, name: str) -> None:
            part.write.mode("overwrite").parquet(f"{root}/{name}/batch={number}")

        late = F.col("entered_at") >= fx.hours_after(F.col("time"), LATE_HOURS)
        store(batch.groupBy(month("entered_at")).agg(
            F.count(F.lit(1)).alias("rows_arrived"), F.count(F.when(late, 1)).alias("late_rows"),
            F.max("time").alias("newest")), "arrivals")

        code, value = F.col("parameter_id"), F.col("value")
        used = batch.filter(value.isNotNull() & code.isin(*LAB_CODES, *rules.SYSTOLIC, *rules.DIASTOLIC))
        inside = co.windowed(dim, used, "time", small)
        count, level = fx.to_int(value), fx.to_dec2(value)
        plausible = level <= rules.LAB_CAP
        store(inside.filter(code.isin(*LAB_CODES)).groupBy("study_id", month("entered_at")).agg(
            F.min(F.when((code == rules.PLATELETS) & (count <= rules.PLATELET_CAP), count)).alias("plt"),
            F.min(F.when(code == rules.O2SAT, count)).alias("o2sat"),
            F.max(F.when((code == rules.BILIRUBIN) & plausible, level)).alias("bili"),
            F.max(F.when((code == rules.CREATININE) & plausible, level)).alias("cr")), "labs")
        store(inside.filter(~code.isin(*LAB_CODES)).groupBy(
            "study_id", "time", code.isin(*rules.SYSTOLIC).alias("systolic"), "value").agg(
            F.min(month("entered_at")).alias("month")), "pressure")

    return write


def pressure_by_month(readings: DataFrame) -> DataFrame:
    """Lowest mean pressure per study among the pairs that each month completed.

    A pair is complete in the month of its later reading. Per instant and
    diastolic value only the lowest higher systolic value that has arrived
    counts, as the mean rises with it.
    """
    known = readings.groupBy("study_id", "time", "systolic", "value").agg(F.min("month").alias("month"))
    reading = F.struct("value", "month")
    instants = known.groupBy("study_id", "time").agg(
        F.collect_list(F.when(F.col("systolic"), reading)).alias("sys"),
        F.collect_list(F.when(~F.col("systolic") & (F.col("value") > 0), reading)).alias("dia"),
        F.collect_set("month").alias("months"))
    by_month = instants.filter((F.size("sys") > 0) & (F.size("dia") > 0)).select(
        "study_id", "sys", "dia", F.explode("months").alias("month"))

    def lowest(dia: Column) -> Column:
        higher = F.filter("sys", lambda s: (s["month"] <= F.col("month")) & (s["value"] > dia["value"]))
        return (dia["value"] * 2 + F.array_min(higher)["value"]) / 3

    arrived = F.filter("dia", lambda d: d["month"] <= F.col("month"))
    return by_month.select("study_id", "month", F.array_min(F.transform(arrived, lowest)).alias("map")).groupBy(
        "study_id", "month").agg(F.min("map").alias("map"))


def month_report(spark: SparkSession, root: str) -> DataFrame:
    """One row per arrival month from the stored parts.

    Columns: batch (first day of the month), rows_arrived, late_rows,
    studies_changed (studies with another worst value than after the month
    before) and lag_seconds behind the newest measurement of all months.
    """
    arrivals = spark.read.parquet(f"{root}/arrivals").groupBy("month").agg(
        F.sum("rows_arrived").alias("rows_arrived"), F.sum("late_rows").alias("late_rows"),
        F.max("newest").alias("newest"))
    newest = spark.read.parquet(f"{root}/arrivals").agg(F.max("newest")).first()[0]

    labs = spark.read.parquet(f"{root}/labs").drop("batch")
    pressure = pressure_by_month(spark.read.parquet(f"{root}/pressure"))
    values = labs.unionByName(pressure, allowMissingColumns=True).groupBy("study_id", "month").agg(
        *[F.min(c).alias(c) for c in LOWEST], *[F.max(c).alias(c) for c in HIGHEST])
    # A study has one row per month at most.
    before = W.partitionBy("study_id").orderBy("month").rowsBetween(W.unboundedPreceding, -1)
    worse = [(F.col(c) < F.coalesce(F.min(c).over(before), F.col(c) + 1)) for c in LOWEST]
    worse += [(F.col(c) > F.coalesce(F.max(c).over(before), F.col(c) - 1)) for c in HIGHEST]
    changed = values.select("month", F.greatest(*[F.coalesce(w, F.lit(False)) for w in worse]).alias("changed"))
    studies = changed.filter("changed").groupBy("month").agg(F.count(F.lit(1)).alias("studies_changed"))

    lag = F.timestamp_diff("MICROSECOND", F.col("newest"), F.lit(newest).cast("timestamp_ntz")) / 1e6
    return arrivals.join(studies, "month", "left").select(
        F.col("month").alias("batch"), "rows_arrived", "late_rows",
        F.coalesce("studies_changed", F.lit(0)).alias("studies_changed"), lag.alias("lag_seconds"))


def run_report_stream(stream: DataFrame, cohort: DataFrame, root: str):
    """Start the stream that stores the report's parts and its progress below ``root``."""
    return (stream.writeStream.foreachBatch(batch_writer(cohort, root))
            .option("checkpointLocation", f"{root}/checkpoint").trigger(availableNow=True).start())
