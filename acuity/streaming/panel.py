"""Keep each study's worst-value panel current while measurements keep arriving.

Every micro-batch of new measurement rows is reduced to per-study candidate
minima and maxima and written as its own partition ``changes/batch=<id>``
(overwritten when a batch is replayed after a failure, so replays never
double anything). Min and max are order-free and idempotent, so late rows
simply lower or raise a study's values whenever they arrive. Blood-pressure
pairs need both readings of an instant, which may arrive in different
batches: each batch also stores its pressure readings, partitioned by the month
they were measured, and re-pairs every instant it touched against the stored
readings of those months only, so a batch's cost does not grow with the
stream's age.

The current panel is one aggregate over the change partitions plus the
infusion and consciousness parts, which are read as tables.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from acuity import rules
from acuity.functions import clinical as fx
from acuity.operators import cohort as co
from acuity.operators.joins import BROADCAST_MAX_ROWS, has_at_most
from acuity.rules import Window

_SIGNAL_CODES = [rules.PLATELETS, rules.BILIRUBIN, rules.CREATININE, rules.O2SAT]
MONTH_PARTS = 16  # files per month and batch at most
_BP_CODES = list(rules.SYSTOLIC + rules.DIASTOLIC)


class PanelUpdater:
    """``foreachBatch`` handler writing per-batch candidate partitions below ``root``."""

    def __init__(self, cohort: DataFrame, root: str,
                 windows: Sequence[Window] = (rules.WINDOW_0H,)):
        self.root = root.rstrip("/")
        self.windows = list(windows)
        dim = co.cohort_windows(cohort, self.windows)
        self.small = has_at_most(dim, BROADCAST_MAX_ROWS)
        self.dim = dim

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = batch.filter(F.col("parameter_id").isin(*(_SIGNAL_CODES + _BP_CODES)))
        win = co.windowed(self.dim, rows, "time", self.small).persist()
        try:
            sig = co._candidates(win.filter(F.col("parameter_id").isin(*_SIGNAL_CODES)),
                                 co._signal_candidates(win))
            bp = win.filter(F.col("parameter_id").isin(*_BP_CODES)).select(
                "study_id", "window", "time", "parameter_id", "value",
                F.trunc(F.to_date("time"), "month").alias("month"))
            # Readings are appended by measurement month. A replayed batch appends the
            # same readings again, which is harmless: pairs are built from distinct
            # readings and the panel keeps minima and maxima.
            # Clustered by month and a few parts of it, as a live batch lies in one month.
            spread = F.pmod(F.xxhash64("study_id", "time"), F.lit(MONTH_PARTS))
            bp.repartition("month", spread).write.mode("append").partitionBy("month").parquet(
                f"{self.root}/pressure")
            touched = bp.select("study_id", "window", "time", "month").distinct()
            # The months one batch touches are few (bounded by the calendar span
            # of its rows), so only those partitions of the history are read.
            months = [r[0] for r in touched.select("month").distinct().collect()]
            if months:
                history = (spark.read.schema(bp.schema).parquet(f"{self.root}/pressure")
                           .filter(F.col("month").isin(months)))
                at_instants = history.join(touched, ["study_id", "window", "time", "month"],
                                           "left_semi")
                pairs = co.pressure_pairs(at_instants)
                sig = sig.unionByName(co._candidates(pairs, {"map": F.col("map")}))
            changes = _reduce(sig)
            changes.write.mode("overwrite").parquet(f"{self.root}/changes/batch={batch_id}")
        finally:
            win.unpersist()


def _reduce(cand: DataFrame) -> DataFrame:
    """Per study and window: min/max of every candidate column (partial panel)."""
    aggs = [F.min("plt").alias("plt"), F.max("bili").alias("bili"), F.max("cr").alias("cr"),
            F.min("gcs").alias("gcs"), F.min("map").alias("map"), F.min("low_o2").alias("low_o2")]
    aggs += [F.max(c).alias(c) for c in co.RATE_COLUMNS]
    return cand.groupBy("study_id", "window").agg(*aggs)


def write_table_parts(cohort: DataFrame, gcs: DataFrame, range_signals: DataFrame, root: str,
                      windows: Sequence[Window] = (rules.WINDOW_0H,)) -> None:
    """Consciousness and infusion parts of the panel, from their tables."""
    part = co.worst_panel(cohort, None, gcs, range_signals, windows, measures=["gcs", "rates"])
    keep = part.select("study_id", "window", "gcs", *co.RATE_COLUMNS)
    keep.write.mode("overwrite").parquet(f"{root.rstrip('/')}/tables")


def current_panel(spark: SparkSession, cohort: DataFrame, root: str,
                  windows: Sequence[Window] = (rules.WINDOW_0H,)) -> DataFrame:
    """The panel as of the last committed batch: one row per study and window."""
    root = root.rstrip("/")
    cols = dict(co._panel_columns())
    names = F.array(*[F.lit(w.name) for w in windows])
    parts = [co._candidates(cohort.select("study_id", F.explode(names).alias("window")), {})]
    try:
        changes = spark.read.parquet(f"{root}/changes").drop("batch")
        parts.append(changes.select("study_id", "window",
                                    *[F.col(c).cast(t).alias(c) for c, t in cols.items()]))
    except Exception as exc:  # no batch committed yet
        if "PATH_NOT_FOUND" not in str(exc) and "UNABLE_TO_INFER_SCHEMA" not in str(exc):
            raise
    tables = spark.read.parquet(f"{root}/tables")
    parts.append(co._candidates(tables, {c: F.col(c) for c in ("gcs", *co.RATE_COLUMNS)}))
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    p = _reduce(union)
    o2sat, o2sat_time = fx.value_and_time(F.col("low_o2"))
    return p.select("study_id", "window", "plt", "bili", "cr", "gcs", "map",
                    fx.to_int(o2sat).alias("o2sat"), o2sat_time.alias("o2sat_time"),
                    *co.RATE_COLUMNS)


def run_panel_stream(spark: SparkSession, stream: DataFrame, cohort: DataFrame, gcs: DataFrame,
                     range_signals: DataFrame, root: str,
                     windows: Sequence[Window] = (rules.WINDOW_0H,), available_now: bool = True):
    """Start the panel stream (checkpoint below ``root``); returns the streaming query.

    Re-sent copies need no removal: the panel keeps minima and maxima only, so
    rows count however late they arrive.
    """
    write_table_parts(cohort, gcs, range_signals, root, windows)
    updater = PanelUpdater(cohort, root, windows)
    writer = (stream.writeStream.foreachBatch(updater)
              .option("checkpointLocation", f"{root.rstrip('/')}/checkpoint"))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
