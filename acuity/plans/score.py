"""Organ-failure score jobs over the clinical tables.

Each public function takes ``(spark, data_dir)`` (plus optional window
parameters), reads the checked tables below ``data_dir`` and returns a lazy
DataFrame. The score is assembled from two passes over the measurement stream:

1. ``worst_panel``: one union of candidate columns and one aggregate per study;
2. ``oxygen_at_probe``: oxygen readings joined to each study's lowest
   saturation time (an as-of lookup as a partial max, no ranking window).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from acuity import rules
from acuity.functions import clinical as fx
from acuity.operators import cohort as co
from acuity.operators.joins import BROADCAST_MAX_ROWS, has_at_most
from acuity.rules import Window
from acuity.session import checkpointed, shared_path
from acuity.sources.clinical import load_clinical
from acuity.sources.tables import read_table

OXYGEN_SCHEMA = T.StructType([
    T.StructField("study_id", T.IntegerType()),
    T.StructField("flow_fio2", T.DecimalType(18, 2)),
    T.StructField("fio2", T.DecimalType(18, 2)),
    T.StructField("flow_time", T.TimestampNTZType()),
    T.StructField("fio2_time", T.TimestampNTZType()),
])


def _window(lo: float | None, hi: float) -> Window:
    return Window("w", lo, hi)


def _tables(spark: SparkSession, data_dir: str, *names: str):
    return load_clinical(spark, data_dir, register=False, names=names)


# ------------------------------------------------------------ plain joins

def window_filter(spark: SparkSession, data_dir: str, lo: float | None = None,
                  hi: float = 12) -> DataFrame:
    """Measurements of cohort studies inside (rosc+lo h, rosc+hi h]."""
    t = _tables(spark, data_dir, "cohort", "signals")
    return co.window_filter(t.cohort, t.signals, lo, hi)


def cohort_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every measurement of each cohort patient attached to its study."""
    t = _tables(spark, data_dir, "cohort", "signals")
    return co.cohort_join(t.cohort, t.signals)


def interval_join(spark: SparkSession, data_dir: str, lo: float = 12, hi: float = 36
                  ) -> DataFrame:
    """Per study and code: readings inside (rosc+lo h, rosc+hi h]."""
    t = _tables(spark, data_dir, "cohort", "signals")
    return co.interval_counts(t.cohort, t.signals, lo, hi)


def study_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cohort studies with their numeric position."""
    return co.study_order(read_table(spark, data_dir, "cohort"))


def demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Studies with admissions (fan-out kept) and age at admission."""
    t = _tables(spark, data_dir, "cohort", "patients", "admissions")
    return co.demographics(t.cohort, t.patients, t.admissions)


def plausible_values(spark: SparkSession, data_dir: str, lo: float | None = None,
                     hi: float = 12) -> DataFrame:
    """Per lab code: window readings kept, dropped by the plausibility cap, and NULL."""
    t = _tables(spark, data_dir, "cohort", "signals")
    codes = [rules.PLATELETS, rules.BILIRUBIN, rules.CREATININE]
    sig = t.signals.filter(F.col("parameter_id").isin(*codes))
    w = co.window_filter(t.cohort, sig, lo, hi)
    value = F.col("value")
    ok = fx.plausible(F.col("parameter_id"), value)
    counts = w.groupBy("parameter_id").agg(
        F.count(F.when(value.isNotNull() & ok, 1)).alias("kept"),
        F.count(F.when(value.isNotNull() & ~ok, 1)).alias("dropped"),
        F.count(F.when(value.isNull(), 1)).alias("nulls"),
    )
    all_codes = spark.createDataFrame([(c,) for c in codes], "parameter_id int")
    return (all_codes.join(F.broadcast(counts), "parameter_id", "left")
            .select("parameter_id",
                    *[F.coalesce(c, F.lit(0)).cast("long").alias(c)
                      for c in ("kept", "dropped", "nulls")]))


# ------------------------------------------------------------ worst values

def _panel(spark, data_dir, lo, hi, measures, names=("cohort", "signals")):
    t = _tables(spark, data_dir, *names)
    return co.worst_panel(t.cohort, t.get("signals"), t.get("gcs"), t.get("range_signals"),
                          windows=[_window(lo, hi)], measures=measures)


def platelets_worst(spark: SparkSession, data_dir: str, lo: float | None = None,
                    hi: float = 12) -> DataFrame:
    """Lowest plausible platelet count per study in the window."""
    return _panel(spark, data_dir, lo, hi, ["plt"]).select("study_id", "plt")


def lab_worst_high(spark: SparkSession, data_dir: str, lo: float | None = None,
                   hi: float = 12) -> DataFrame:
    """Highest plausible bilirubin and creatinine per study in the window."""
    return _panel(spark, data_dir, lo, hi, ["bili", "cr"]).select("study_id", "bili", "cr")


def gcs_worst(spark: SparkSession, data_dir: str, lo: float | None = None,
              hi: float = 12) -> DataFrame:
    """Lowest consciousness score per study in the window."""
    return _panel(spark, data_dir, lo, hi, ["gcs"], ("cohort", "gcs")).select("study_id", "gcs")


def o2sat_worst(spark: SparkSession, data_dir: str, lo: float | None = None,
                hi: float = 12) -> DataFrame:
    """Lowest oxygen saturation per study and the earliest time it was read."""
    return _panel(spark, data_dir, lo, hi, ["o2sat"]).select("study_id", "o2sat", "o2sat_time")


def map_worst(spark: SparkSession, data_dir: str, lo: float | None = None,
              hi: float = 12) -> DataFrame:
    """Lowest mean arterial pressure per study from same-instant pairs."""
    return _panel(spark, data_dir, lo, hi, ["map"]).select("study_id", "map")


def infusion_max_rate(spark: SparkSession, data_dir: str, lo: float | None = None,
                      hi: float = 12) -> DataFrame:
    """Highest valid infusion rate per vasoactive drug per study."""
    return _panel(spark, data_dir, lo, hi, ["rates"], ("cohort", "range_signals")).select(
        "study_id", *co.RATE_COLUMNS)


def worst_panel(spark: SparkSession, data_dir: str, lo: float | None = None,
                hi: float = 12) -> DataFrame:
    """All worst-in-window measures of the score, one row per study."""
    p = _panel(spark, data_dir, lo, hi, co.ALL_MEASURES,
               ("cohort", "signals", "range_signals", "gcs"))
    return p.select("study_id", "plt", "bili", "cr", "gcs", "map", "o2sat",
                    *[f"{d}_rate" for d in rules.SCORED_DRUGS])


# ------------------------------------------------------------ oxygen and score

def oxygen_table(tables, windows: Sequence[Window], small: bool | None = None,
                 panel: DataFrame | None = None) -> DataFrame:
    """Oxygen sources at the lowest-saturation time, per study and window."""
    if small is None:
        small = has_at_most(co.cohort_windows(tables["cohort"], windows), BROADCAST_MAX_ROWS)
    if panel is None:
        panel = co.worst_panel(tables["cohort"], tables["signals"], windows=windows,
                               measures=["o2sat"], small=small)
    probe = panel.select("study_id", "window", F.col("o2sat_time").alias("probe_time"))
    return co.oxygen_at_probe(tables["cohort"], tables["signals"], probe, windows, small)


def materialize(df: DataFrame, path: str, schema: T.StructType) -> DataFrame:
    """Write ``df`` cast to ``schema`` as a Parquet table at ``path`` (replaced) and read it back.

    The write cuts the lineage, like a typed temporary table.
    """
    typed = df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
    typed.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(schema).parquet(path)


def oxygen_sources(spark: SparkSession, data_dir: str, lo: float | None = None,
                   hi: float = 12, path: str | None = None) -> DataFrame:
    """Flow estimate and measured fraction in force at each study's lowest saturation.

    Stored as a typed table (study_id int); studies without a probe or with a
    non-integer study_id are left out.
    """
    t = _tables(spark, data_dir, "cohort", "signals")
    windows = [_window(lo, hi)]
    small = has_at_most(co.cohort_windows(t.cohort, windows), BROADCAST_MAX_ROWS)
    panel = checkpointed(co.worst_panel(t.cohort, t.signals, windows=windows, measures=["o2sat"],
                                        small=small))
    ox = oxygen_table(t, windows, small, panel)
    keyed = (panel.filter(F.col("o2sat_time").isNotNull()
                          & F.col("study_id").try_cast("int").isNotNull())
             .select("study_id", "window")
             .join(ox, ["study_id", "window"], "left"))
    out = keyed.select(F.col("study_id").try_cast("int").alias("study_id"),
                       "flow_fio2", "fio2", "flow_time", "fio2_time")
    target = path or shared_path(spark, "tables", "oxygen_sources", unique=True)
    return materialize(out, target, OXYGEN_SCHEMA)


def score_columns(panel: DataFrame, oxygen: DataFrame,
                  creatinine_bands=rules.CREATININE_BANDS) -> DataFrame:
    """Bands and total from a panel and its oxygen table (joined on study, window)."""
    j = panel.join(oxygen, ["study_id", "window"], "left")
    fraction = fx.oxygen_fraction(F.col("fio2"), F.col("fio2_time"),
                                  F.col("flow_fio2"), F.col("flow_time"))
    j = j.withColumn("fraction", fraction)
    bands = {
        "plt_band": fx.band(F.col("plt"), rules.PLATELET_BANDS),
        "bili_band": fx.band(F.col("bili"), rules.BILIRUBIN_BANDS),
        "cr_band": fx.band(F.col("cr"), creatinine_bands),
        "gcs_band": fx.band(F.col("gcs"), rules.GCS_BANDS),
        "cv_band": fx.cv_band(F.col("dopamine_rate"), F.col("dobutamine_rate"),
                              F.col("epinephrine_rate"), F.col("norepinephrine_rate"),
                              F.col("map")),
        "resp_band": fx.resp_band(F.col("o2sat"), F.col("fraction")),
    }
    j = j.withColumns(bands)
    return j.withColumn("total_score", fx.total_score([F.col(c) for c in bands]))


SCORE_COLUMNS = (
    "rosc", "plt", "plt_band", "bili", "bili_band", "cr", "cr_band", "gcs", "gcs_band",
    "map", "dopamine_rate", "dobutamine_rate", "epinephrine_rate", "norepinephrine_rate",
    "cv_band", "o2sat", "o2sat_time", "flow_fio2", "fio2", "fraction", "resp_band",
    "total_score", "phenylephrine_rate", "vasopressin_rate",
)


def acuity_scores(tables, windows: Sequence[Window],
                  creatinine_bands=rules.CREATININE_BANDS) -> DataFrame:
    """Score per study and window: worst panel, oxygen sources, bands, total."""
    small = has_at_most(co.cohort_windows(tables["cohort"], windows), BROADCAST_MAX_ROWS)
    # Written once: the oxygen lookup and the score both read it.
    panel = checkpointed(co.worst_panel(tables["cohort"], tables["signals"], tables["gcs"],
                                        tables["range_signals"], windows=windows, small=small))
    oxygen = oxygen_table(tables, windows, small, panel)
    scored = score_columns(panel, oxygen, creatinine_bands)
    rosc = tables["cohort"].select("study_id", "rosc")
    return scored.join(rosc, "study_id")


def organ_bands(spark: SparkSession, data_dir: str, lo: float | None = None,
                hi: float = 12) -> DataFrame:
    """Platelet, bilirubin, creatinine and consciousness sub-scores per study."""
    p = _panel(spark, data_dir, lo, hi, ["plt", "bili", "cr", "gcs"],
               ("cohort", "signals", "gcs"))
    return p.select(
        "study_id",
        fx.band(F.col("plt"), rules.PLATELET_BANDS).alias("plt_band"),
        fx.band(F.col("bili"), rules.BILIRUBIN_BANDS).alias("bili_band"),
        fx.band(F.col("cr"), rules.CREATININE_BANDS).alias("cr_band"),
        fx.band(F.col("gcs"), rules.GCS_BANDS).alias("gcs_band"),
    )


def cv_band(spark: SparkSession, data_dir: str, lo: float | None = None,
            hi: float = 12) -> DataFrame:
    """Cardiovascular sub-score per study."""
    p = _panel(spark, data_dir, lo, hi, ["map", "rates"],
               ("cohort", "signals", "range_signals"))
    return p.select("study_id", fx.cv_band(
        F.col("dopamine_rate"), F.col("dobutamine_rate"), F.col("epinephrine_rate"),
        F.col("norepinephrine_rate"), F.col("map")).alias("cv_band"))


def resp_band(spark: SparkSession, data_dir: str, lo: float | None = None,
              hi: float = 12) -> DataFrame:
    """Respiratory sub-score per study: saturation over the fraction in force."""
    t = _tables(spark, data_dir, "cohort", "signals")
    windows = [_window(lo, hi)]
    small = has_at_most(co.cohort_windows(t.cohort, windows), BROADCAST_MAX_ROWS)
    panel = checkpointed(co.worst_panel(t.cohort, t.signals, windows=windows, measures=["o2sat"],
                                        small=small))
    ox = oxygen_table(t, windows, small, panel)
    j = panel.join(ox, ["study_id", "window"], "left")
    fraction = fx.oxygen_fraction(F.col("fio2"), F.col("fio2_time"),
                                  F.col("flow_fio2"), F.col("flow_time"))
    return j.select("study_id", fx.resp_band(F.col("o2sat"), fraction).alias("resp_band"))


def acuity_score(spark: SparkSession, data_dir: str, lo: float | None, hi: float,
                 with_demographics: bool = False) -> DataFrame:
    """Organ-failure score per study for one window, sorted by study number."""
    t = _tables(spark, data_dir, "cohort", "patients", "admissions", "signals",
                "range_signals", "gcs")
    scores = acuity_scores(t, [_window(lo, hi)])
    cols = [F.col("study_id")]
    if with_demographics:
        demo = co.demographics(t.cohort, t.patients, t.admissions)
        scores = demo.join(scores, "study_id")
        cols += [F.col(c) for c in ("patient_id", "diagnosis", "adm_dt", "disch_dt", "age",
                                    "gender", "weight", "height")]
    cols += [F.col(c) for c in SCORE_COLUMNS]
    return scores.select(*cols).orderBy(F.col("study_id").try_cast("int").asc_nulls_last(),
                                        "study_id")


def acuity_score_0h(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score for readings up to 12 h after the anchor, with demographics."""
    return acuity_score(spark, data_dir, rules.WINDOW_0H.lo, rules.WINDOW_0H.hi, True)


def acuity_score_24h(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score for readings in (12, 36] hours after the anchor."""
    return acuity_score(spark, data_dir, rules.WINDOW_24H.lo, rules.WINDOW_24H.hi)


def acuity_score_48h(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score for readings in (36, 60] hours after the anchor."""
    return acuity_score(spark, data_dir, rules.WINDOW_48H.lo, rules.WINDOW_48H.hi)


def acuity_by_window(spark: SparkSession, data_dir: str,
                     windows: Sequence[Window] = rules.DEFAULT_WINDOWS,
                     path: str | None = None) -> DataFrame:
    """Score per study and window for several windows in one pass, written as one table.

    The windows ride along the cohort rows, so each measurement is read once
    and matched to every window that holds it. The table is partitioned by window.
    """
    t = _tables(spark, data_dir, "cohort", "signals", "range_signals", "gcs")
    scores = acuity_scores(t, windows)
    out = scores.select("study_id", "window", *SCORE_COLUMNS)
    target = path or shared_path(spark, "tables", "acuity_by_window", unique=True)
    out.write.mode("overwrite").partitionBy("window").parquet(target)
    return spark.read.parquet(target).select("study_id", "window", *SCORE_COLUMNS)


def oxygen_source_choice(spark: SparkSession, data_dir: str, lo: float | None = None,
                         hi: float = 12) -> DataFrame:
    """Audit of the respiratory sub-score: which oxygen fraction it used and why.

    Per study: the lowest saturation and its time, both oxygen sources in
    force at that time (measured fraction and flow estimate, with their
    times), the source label of :func:`functions.clinical.oxygen_source`, the
    fraction used, the saturation/fraction ratio and the band.
    """
    t = _tables(spark, data_dir, "cohort", "signals")
    windows = [_window(lo, hi)]
    small = has_at_most(co.cohort_windows(t.cohort, windows), BROADCAST_MAX_ROWS)
    panel = checkpointed(co.worst_panel(t.cohort, t.signals, windows=windows, measures=["o2sat"],
                                        small=small))
    ox = oxygen_table(t, windows, small, panel)
    j = panel.join(ox, ["study_id", "window"], "left")
    args = (F.col("fio2"), F.col("fio2_time"), F.col("flow_fio2"), F.col("flow_time"))
    fraction = fx.oxygen_fraction(*args)
    return j.select(
        "study_id", "o2sat", "o2sat_time", "fio2", "fio2_time", "flow_fio2", "flow_time",
        fx.oxygen_source(*args).alias("source"), fraction.alias("fraction"),
        fx.resp_ratio(F.col("o2sat"), fraction).cast("double").alias("ratio"),
        fx.resp_band(F.col("o2sat"), fraction).alias("resp_band"))


def signals_quality(spark: SparkSession, data_dir: str, late_hours: float = 6) -> DataFrame:
    """Data-quality report of the measurement stream, one row per measurement code.

    Columns: parameter_id, n_rows, n_null_value, n_implausible (values the
    score's plausibility rules drop or void: platelets above the cap, bilirubin
    or creatinine above the lab cap, diastolic at or below 0, a measured oxygen
    fraction of 0), n_resent (rows repeating an identical earlier row) and
    n_late (arrived more than ``late_hours`` after they were measured).
    Identical rows are counted once per distinct row first, so the copies cost
    one partially aggregated shuffle.
    """
    s = read_table(spark, data_dir, "signals")
    per_row = s.groupBy("patient_id", "parameter_id", "time", "value", "entered_at").agg(
        F.count(F.lit(1)).alias("_k"))
    code, value, k = F.col("parameter_id"), F.col("value"), F.col("_k")
    implausible = (
        F.when(code.isin(rules.PLATELETS, rules.BILIRUBIN, rules.CREATININE), ~fx.plausible(code, value))
        .when(code.isin(*rules.DIASTOLIC), value <= 0)
        .when(code == rules.OXYGEN_FRACTION, value == 0)
    )
    late = F.col("entered_at") > F.col("time") + F.make_dt_interval(
        secs=F.lit(late_hours * 3600).cast("decimal(18,6)"))
    return per_row.groupBy("parameter_id").agg(
        F.sum(k).alias("n_rows"),
        F.sum(F.when(value.isNull(), k).otherwise(0)).alias("n_null_value"),
        F.sum(F.when(implausible, k).otherwise(0)).alias("n_implausible"),
        F.sum(k - 1).alias("n_resent"),
        F.sum(F.when(late, k).otherwise(0)).alias("n_late"))


# Organ rows of the long score: organ name, measure shown, its band column.
ORGANS = (
    ("platelets", "plt", "plt_band"),
    ("bilirubin", "bili", "bili_band"),
    ("creatinine", "cr", "cr_band"),
    ("consciousness", "gcs", "gcs_band"),
    ("cardiovascular", "map", "cv_band"),
    ("respiratory", "ratio", "resp_band"),
)


def acuity_score_long(spark: SparkSession, data_dir: str,
                      windows: Sequence[Window] = rules.DEFAULT_WINDOWS) -> DataFrame:
    """Sub-scores in long form: one row per study, window and organ.

    Columns: study_id, window, organ, value (the worst measure behind the
    band: count, level, mean pressure or saturation/fraction ratio), band and
    the window's total score. All windows come from one pass, as in
    :func:`acuity_by_window`.
    """
    t = _tables(spark, data_dir, "cohort", "signals", "range_signals", "gcs")
    scores = acuity_scores(t, windows).withColumn(
        "ratio", fx.resp_ratio(F.col("o2sat"), F.col("fraction")))
    rows = F.array(*[F.struct(F.lit(o).alias("organ"), F.col(v).cast("double").alias("value"),
                              F.col(b).cast("int").alias("band")) for o, v, b in ORGANS])
    return scores.select("study_id", "window", "total_score", F.inline(rows)).select(
        "study_id", "window", "organ", "value", "band", "total_score")


# ------------------------------------------------------------ reference SQL
# Plain SQL statements of the same results over tables registered under their
# names; tests run them on DuckDB and compare with the Spark jobs. Decimal
# rounding goes through the shortest decimal text of each double so that
# 0.285 rounds half-up to 0.29.

_W0 = """
cw AS (SELECT study_id, patient_id, rosc FROM cohort WHERE rosc IS NOT NULL),
ws AS (SELECT cw.study_id, cw.rosc, s.* FROM cw JOIN signals s USING (patient_id)
       WHERE s.time <= cw.rosc + INTERVAL 12 HOUR)"""

WINDOW_FILTER_SQL = f"""
WITH {_W0}
SELECT study_id, patient_id, rosc, parameter_id, time, value FROM ws
"""

COHORT_JOIN_SQL = """
SELECT c.study_id, c.patient_id, c.rosc, s.parameter_id, s.time, s.value, s.entered_at
FROM cohort c JOIN signals s USING (patient_id)
"""

INTERVAL_JOIN_SQL = """
SELECT c.study_id, s.parameter_id, count(*) AS n, count(s.value) AS n_values,
       min(s.time) AS first_time, max(s.time) AS last_time
FROM cohort c JOIN signals s USING (patient_id)
WHERE c.rosc IS NOT NULL AND s.time > c.rosc + INTERVAL 12 HOUR
  AND s.time <= c.rosc + INTERVAL 36 HOUR
GROUP BY 1, 2
"""

STUDY_ORDER_SQL = """
SELECT study_id, CAST(study_id AS INTEGER) AS study_no,
       CAST(row_number() OVER (ORDER BY CAST(study_id AS INTEGER)) AS INTEGER) AS position
FROM cohort
"""

SIGNALS_QUALITY_SQL = """
WITH r AS (SELECT patient_id, parameter_id, time, value, entered_at, count(*) AS k
           FROM signals GROUP BY ALL)
SELECT parameter_id, sum(k) AS n_rows,
       sum(CASE WHEN value IS NULL THEN k ELSE 0 END) AS n_null_value,
       sum(CASE WHEN (parameter_id = 7457 AND trunc(value) > 5000)
                  OR (parameter_id IN (5690, 615)
                      AND CAST(CAST(CAST(value AS VARCHAR) AS DECIMAL(38,10)) AS DECIMAL(18,2))
                          > 1000)
                  OR (parameter_id IN (51, 180, 5310) AND value <= 0)
                  OR (parameter_id = 3835 AND value = 0) THEN k ELSE 0 END) AS n_implausible,
       sum(k - 1) AS n_resent,
       sum(CASE WHEN entered_at > time + INTERVAL 6 HOUR THEN k ELSE 0 END) AS n_late
FROM r GROUP BY parameter_id
"""

PLAUSIBLE_VALUES_SQL = f"""
WITH {_W0},
codes AS (SELECT * FROM (VALUES (7457), (5690), (615)) t(parameter_id)),
f AS (
  SELECT parameter_id, value,
         CASE WHEN parameter_id = 7457 THEN CAST(trunc(value) AS BIGINT) <= 5000
              ELSE CAST(CAST(CAST(value AS VARCHAR) AS DECIMAL(38,10)) AS DECIMAL(18,2)) <= 1000
         END AS ok
  FROM ws WHERE parameter_id IN (7457, 5690, 615))
SELECT codes.parameter_id,
       count(CASE WHEN value IS NOT NULL AND ok THEN 1 END) AS kept,
       count(CASE WHEN value IS NOT NULL AND NOT ok THEN 1 END) AS dropped,
       count(CASE WHEN f.parameter_id IS NOT NULL AND value IS NULL THEN 1 END) AS nulls
FROM codes LEFT JOIN f USING (parameter_id)
GROUP BY 1
"""

PLATELETS_WORST_SQL = f"""
WITH {_W0},
p AS (SELECT study_id, min(CAST(trunc(value) AS INTEGER)) AS plt FROM ws
      WHERE parameter_id = 7457 AND value IS NOT NULL AND trunc(value) <= 5000
      GROUP BY 1)
SELECT c.study_id, p.plt FROM cohort c LEFT JOIN p USING (study_id)
"""

_DEC2 = "CAST(CAST(CAST(value AS VARCHAR) AS DECIMAL(38,10)) AS DECIMAL(18,2))"

LAB_WORST_HIGH_SQL = f"""
WITH {_W0},
d AS (SELECT study_id, parameter_id, {_DEC2} AS v FROM ws
      WHERE parameter_id IN (5690, 615) AND value IS NOT NULL),
p AS (SELECT study_id,
             max(CASE WHEN parameter_id = 5690 AND v <= 1000 THEN v END) AS bili,
             max(CASE WHEN parameter_id = 615 AND v <= 1000 THEN v END) AS cr
      FROM d GROUP BY 1)
SELECT c.study_id, p.bili, p.cr FROM cohort c LEFT JOIN p USING (study_id)
"""

GCS_WORST_SQL = """
WITH g AS (SELECT c.study_id, min(g.gcs) AS gcs FROM cohort c JOIN gcs g USING (patient_id)
           WHERE c.rosc IS NOT NULL AND g.time <= c.rosc + INTERVAL 12 HOUR GROUP BY 1)
SELECT c.study_id, g.gcs FROM cohort c LEFT JOIN g USING (study_id)
"""

O2SAT_WORST_SQL = f"""
WITH {_W0},
s AS (SELECT study_id, value, time FROM ws WHERE parameter_id = 277 AND value IS NOT NULL),
m AS (SELECT study_id, min(value) AS v FROM s GROUP BY 1),
t AS (SELECT m.study_id, CAST(trunc(m.v) AS INTEGER) AS o2sat, min(s.time) AS o2sat_time
      FROM m JOIN s ON s.study_id = m.study_id AND s.value = m.v GROUP BY 1, 2)
SELECT c.study_id, t.o2sat, t.o2sat_time FROM cohort c LEFT JOIN t USING (study_id)
"""

MAP_WORST_SQL = f"""
WITH {_W0},
sy AS (SELECT study_id, time, value AS sys FROM ws WHERE parameter_id IN (50, 179, 5309)),
di AS (SELECT study_id, time, value AS dia FROM ws WHERE parameter_id IN (51, 180, 5310)),
p AS (SELECT sy.study_id, min((di.dia / 133.3222 * 2 + sy.sys / 133.3222) / 3) AS map
      FROM sy JOIN di ON sy.study_id = di.study_id AND sy.time = di.time
      WHERE di.dia > 0 AND sy.sys > di.dia GROUP BY 1)
SELECT c.study_id, p.map FROM cohort c LEFT JOIN p USING (study_id)
"""

_RATES = """
r AS (SELECT c.study_id,
        max(CASE WHEN parameter_id = 1662 THEN original_rate END) AS dopamine_rate,
        max(CASE WHEN parameter_id = 1653 THEN original_rate END) AS dobutamine_rate,
        max(CASE WHEN parameter_id = 1289 THEN original_rate END) AS epinephrine_rate,
        max(CASE WHEN parameter_id = 1906 THEN original_rate END) AS norepinephrine_rate,
        max(CASE WHEN parameter_id = 1749 THEN original_rate END) AS phenylephrine_rate,
        max(CASE WHEN parameter_id = 2315 THEN original_rate END) AS vasopressin_rate
      FROM cohort c JOIN range_signals r USING (patient_id)
      WHERE c.rosc IS NOT NULL AND r.start_time <= c.rosc + INTERVAL 12 HOUR
        AND r.status IS NOT NULL AND r.status <> 4 AND r.drip_unit_id IS NOT NULL
      GROUP BY 1)"""

INFUSION_MAX_RATE_SQL = f"""
WITH {_RATES}
SELECT c.study_id, r.dopamine_rate, r.dobutamine_rate, r.epinephrine_rate,
       r.norepinephrine_rate, r.phenylephrine_rate, r.vasopressin_rate
FROM cohort c LEFT JOIN r USING (study_id)
"""

DEMOGRAPHICS_SQL = """
SELECT c.study_id, c.patient_id, a.diagnosis, a.adm_dt, a.disch_dt,
       CAST(year(a.adm_dt) - year(p.dob) AS INTEGER) AS age, a.gender, a.weight, a.height
FROM cohort c JOIN patients p USING (patient_id)
LEFT JOIN admissions a ON a.person_key = p.person_key
"""

_OXYGEN = f"""
{_W0},
s AS (SELECT study_id, value, time FROM ws WHERE parameter_id = 277 AND value IS NOT NULL),
m AS (SELECT study_id, min(value) AS v FROM s GROUP BY 1),
probe AS (SELECT m.study_id, CAST(trunc(m.v) AS INTEGER) AS o2sat, min(s.time) AS t
          FROM m JOIN s ON s.study_id = m.study_id AND s.value = m.v GROUP BY 1, 2),
ox AS (SELECT ws.study_id, ws.parameter_id IN (3834, 7287, 7582) AS is_flow, ws.time,
              CAST(CAST(ws.value AS VARCHAR) AS DECIMAL(38,10)) AS v
       FROM ws JOIN probe USING (study_id)
       WHERE ws.parameter_id IN (3834, 7287, 7582, 3835) AND ws.value IS NOT NULL
         AND ws.time <= probe.t),
lt AS (SELECT study_id, is_flow, max(time) AS time FROM ox GROUP BY 1, 2),
lv AS (SELECT ox.study_id, ox.is_flow, ox.time, min(ox.v) AS v
       FROM ox JOIN lt USING (study_id, is_flow, time) GROUP BY 1, 2, 3),
o AS (SELECT probe.study_id, probe.o2sat,
        CAST(max(CASE WHEN is_flow THEN 0.21 + v * 0.00003 END) AS DECIMAL(18,2)) AS flow_fio2,
        CAST(max(CASE WHEN NOT is_flow THEN v * 0.01 END) AS DECIMAL(18,2)) AS fio2,
        max(CASE WHEN is_flow THEN lv.time END) AS flow_time,
        max(CASE WHEN NOT is_flow THEN lv.time END) AS fio2_time
      FROM probe LEFT JOIN lv USING (study_id) GROUP BY 1, 2)"""

OXYGEN_SOURCES_SQL = f"""
WITH {_OXYGEN}
SELECT CAST(study_id AS INTEGER) AS study_id, flow_fio2, fio2, flow_time, fio2_time FROM o
WHERE TRY_CAST(study_id AS INTEGER) IS NOT NULL
"""

WORST_PANEL_SQL = f"""
WITH {_W0},
{_RATES.strip()},
p AS (SELECT study_id,
        min(CASE WHEN parameter_id = 7457 AND value IS NOT NULL AND trunc(value) <= 5000
                 THEN CAST(trunc(value) AS INTEGER) END) AS plt,
        max(CASE WHEN parameter_id = 5690 AND value IS NOT NULL AND {_DEC2} <= 1000
                 THEN {_DEC2} END) AS bili,
        max(CASE WHEN parameter_id = 615 AND value IS NOT NULL AND {_DEC2} <= 1000
                 THEN {_DEC2} END) AS cr,
        CAST(trunc(min(CASE WHEN parameter_id = 277 THEN value END)) AS INTEGER) AS o2sat
      FROM ws GROUP BY 1),
g AS (SELECT c.study_id, min(g.gcs) AS gcs FROM cohort c JOIN gcs g USING (patient_id)
      WHERE c.rosc IS NOT NULL AND g.time <= c.rosc + INTERVAL 12 HOUR GROUP BY 1),
sy AS (SELECT study_id, time, value AS sys FROM ws WHERE parameter_id IN (50, 179, 5309)),
di AS (SELECT study_id, time, value AS dia FROM ws WHERE parameter_id IN (51, 180, 5310)),
mp AS (SELECT sy.study_id, min((di.dia / 133.3222 * 2 + sy.sys / 133.3222) / 3) AS map
       FROM sy JOIN di ON sy.study_id = di.study_id AND sy.time = di.time
       WHERE di.dia > 0 AND sy.sys > di.dia GROUP BY 1)
SELECT c.study_id, p.plt, p.bili, p.cr, g.gcs, mp.map, p.o2sat, r.dopamine_rate,
       r.dobutamine_rate, r.epinephrine_rate, r.norepinephrine_rate
FROM cohort c LEFT JOIN p USING (study_id) LEFT JOIN g USING (study_id)
LEFT JOIN mp USING (study_id) LEFT JOIN r USING (study_id)
"""

_BANDS = """
  CASE WHEN plt < 20 THEN 4 WHEN plt < 50 THEN 3 WHEN plt < 100 THEN 2 WHEN plt < 150 THEN 1
       WHEN plt >= 150 THEN 0 END AS plt_band,
  CASE WHEN bili > 12 THEN 4 WHEN bili >= 6 THEN 3 WHEN bili >= 2 THEN 2 WHEN bili >= 1.2 THEN 1
       WHEN bili < 1.2 THEN 0 END AS bili_band,
  CASE WHEN cr > 5 THEN 4 WHEN cr >= 3.5 THEN 3 WHEN cr >= 2 THEN 2 WHEN cr >= 1.2 THEN 1
       WHEN cr < 1.2 THEN 1 END AS cr_band,
  CASE WHEN gcs < 6 THEN 4 WHEN gcs <= 9 THEN 3 WHEN gcs <= 12 THEN 2 WHEN gcs <= 14 THEN 1
       WHEN gcs > 14 THEN 0 END AS gcs_band"""

ORGAN_BANDS_SQL = f"""
WITH panel AS ({WORST_PANEL_SQL})
SELECT study_id, {_BANDS} FROM panel
"""

CV_BAND_SQL = f"""
WITH panel AS ({WORST_PANEL_SQL})
SELECT study_id,
  CASE WHEN dopamine_rate > 15 OR epinephrine_rate > 0.1 OR norepinephrine_rate > 0.1 THEN 4
       WHEN dopamine_rate > 5 OR epinephrine_rate <= 0.1 OR norepinephrine_rate <= 0.1 THEN 3
       WHEN dopamine_rate <= 5 OR dobutamine_rate IS NOT NULL THEN 2
       WHEN map < 70 THEN 1 WHEN map >= 70 THEN 0 END AS cv_band
FROM panel
"""

RESP_BAND_SQL = f"""
WITH {_OXYGEN},
f AS (SELECT study_id, o2sat,
        CASE WHEN fio2 = 0 THEN NULL
             WHEN fio2 IS NOT NULL AND flow_fio2 IS NULL THEN fio2
             WHEN fio2 IS NULL AND flow_fio2 IS NOT NULL THEN flow_fio2
             WHEN fio2_time > flow_time THEN fio2
             WHEN fio2_time < flow_time THEN flow_fio2 END AS fr
      FROM o),
b AS (SELECT study_id,
        CASE WHEN o2sat < 151 * fr THEN 4 WHEN o2sat <= 235 * fr THEN 3
             WHEN o2sat <= 315 * fr THEN 2 WHEN o2sat <= 399 * fr THEN 1
             WHEN o2sat > 399 * fr THEN 0 END AS resp_band
      FROM f WHERE fr IS NOT NULL AND o2sat IS NOT NULL)
SELECT c.study_id, b.resp_band FROM cohort c LEFT JOIN b USING (study_id)
"""
