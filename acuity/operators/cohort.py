"""Cohort operators: measurements in a window around each study's anchor, and
the worst value of each score measure per study.

The worst values are computed in one pass: every source (signals, gcs,
infusions, blood-pressure pairs) is projected to candidate columns of one
panel schema, the branches are unioned, and a single ``groupBy`` keeps the
minimum or maximum of each column. Min/max are partially aggregated in each
map task, so a study with a huge number of readings never lands in one task
as raw rows, and only one shuffle on the study key is needed.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from acuity import rules
from acuity.functions import clinical as fx
from acuity.operators.joins import BROADCAST_MAX_ROWS, has_at_most, join_dimension
from acuity.operators.ranking import sorted_positions
from acuity.rules import Window

ALL_MEASURES = ("plt", "bili", "cr", "gcs", "map", "o2sat", "rates")
RATE_COLUMNS = tuple(f"{d}_rate" for d in rules.DRUGS)


def cohort_windows(cohort: DataFrame, windows: Sequence[Window]) -> DataFrame:
    """One row per study with an anchor and per window: the window's bounds.

    Columns: study_id, patient_id, rosc, window, lo_ts (NULL = unbounded), hi_ts.
    """
    specs = F.array(*[
        F.struct(F.lit(w.name).alias("window"),
                 F.lit(w.lo).cast("double").alias("lo_h"),
                 F.lit(w.hi).cast("double").alias("hi_h"))
        for w in windows
    ])
    rows = (cohort.filter(F.col("rosc").isNotNull())
            .select("study_id", "patient_id", "rosc", F.inline(specs)))
    return rows.select(
        "study_id", "patient_id", "rosc", "window",
        F.when(F.col("lo_h").isNotNull(),
               F.col("rosc") + F.make_dt_interval(secs=(F.col("lo_h") * 3600).cast("decimal(18,6)"))
               ).alias("lo_ts"),
        (F.col("rosc") + F.make_dt_interval(secs=(F.col("hi_h") * 3600).cast("decimal(18,6)"))
         ).alias("hi_ts"),
    )


def in_bounds(time: Column) -> Column:
    """``lo_ts < time <= hi_ts`` against the bounds of :func:`cohort_windows`."""
    return (time <= F.col("hi_ts")) & (F.col("lo_ts").isNull() | (time > F.col("lo_ts")))


def windowed(dim: DataFrame, facts: DataFrame, time_col: str, small: bool | None = None
             ) -> DataFrame:
    """Facts of each study's patient inside each window (inner join on patient_id)."""
    if small is None:
        small = has_at_most(dim, BROADCAST_MAX_ROWS)
    return join_dimension(dim, facts, "patient_id", in_bounds(F.col(time_col)), small=small)


def window_filter(cohort: DataFrame, signals: DataFrame, lo: float | None = None,
                  hi: float = 12) -> DataFrame:
    """Every signal of a cohort study's patient with rosc+lo h < time <= rosc+hi h."""
    dim = cohort_windows(cohort, [Window("w", lo, hi)])
    return windowed(dim, signals, "time").select(
        "study_id", "patient_id", "rosc", "parameter_id", "time", "value")


def cohort_join(cohort: DataFrame, signals: DataFrame) -> DataFrame:
    """Every signal of each cohort patient, no time limit (NULL anchors match too)."""
    dim = cohort.select("study_id", "patient_id", "rosc")
    return join_dimension(dim, signals, "patient_id").select(
        "study_id", "patient_id", "rosc", "parameter_id", "time", "value", "entered_at")


def interval_counts(cohort: DataFrame, signals: DataFrame, lo: float = 12, hi: float = 36
                    ) -> DataFrame:
    """Per study and code: readings in (rosc+lo, rosc+hi], with values, first and last time."""
    w = window_filter(cohort, signals, lo, hi)
    return w.groupBy("study_id", "parameter_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.count("value").alias("n_values"),
        F.min("time").alias("first_time"),
        F.max("time").alias("last_time"),
    )


# ---------------------------------------------------------------- the panel

def _panel_columns() -> list[tuple[str, str]]:
    cols = [("plt", "int"), ("bili", fx.DEC2), ("cr", fx.DEC2), ("gcs", "int"),
            ("map", "double"), ("low_o2", fx.LOWEST_FIRST)]
    cols += [(c, "double") for c in RATE_COLUMNS]
    return cols


def _candidates(df: DataFrame, given: dict[str, Column]) -> DataFrame:
    """Project to study_id, window and every panel column (NULL where not given)."""
    out = [F.col("study_id"), F.col("window")]
    for name, dtype in _panel_columns():
        expr = given.get(name, F.lit(None))
        out.append(expr.cast(dtype).alias(name))
    return df.select(*out)


def _signal_candidates(win: DataFrame) -> dict[str, Column]:
    code = F.col("parameter_id")
    value = F.col("value")
    plt = fx.to_int(value)
    bili = fx.to_dec2(value)
    return {
        "plt": F.when((code == rules.PLATELETS) & (plt <= rules.PLATELET_CAP), plt),
        "bili": F.when((code == rules.BILIRUBIN) & (bili <= rules.LAB_CAP), bili),
        "cr": F.when((code == rules.CREATININE) & (bili <= rules.LAB_CAP), bili),
        "low_o2": F.when(code == rules.O2SAT, fx.lowest_first(value, F.col("time"))),
    }


def _signal_codes(measures: Iterable[str]) -> list[int]:
    codes: list[int] = []
    m = set(measures)
    if "plt" in m:
        codes.append(rules.PLATELETS)
    if "bili" in m:
        codes.append(rules.BILIRUBIN)
    if "cr" in m:
        codes.append(rules.CREATININE)
    if "o2sat" in m:
        codes.append(rules.O2SAT)
    return codes


def pressure_pairs(win: DataFrame) -> DataFrame:
    """Lowest mean arterial pressure (mmHg) per instant from same-instant pairs.

    A pair is a systolic and a diastolic reading of one study at one instant
    with 0 < diastolic < systolic; any systolic code pairs with any
    diastolic code. Readings are grouped per (study, window, time) into the
    distinct values of each side (re-sent rows collapse; partial
    aggregation), and since the mean rises with the systolic value, each
    diastolic value is matched with the lowest systolic value above it.
    No pair rows are produced.
    """
    keys = ["study_id", "window", "time"]
    code, value = F.col("parameter_id"), F.col("value")
    is_sys = code.isin(*rules.SYSTOLIC) & value.isNotNull()
    is_dia = code.isin(*rules.DIASTOLIC) & (value > 0)
    per = (win.filter(is_sys | is_dia).groupBy(*keys)
           .agg(F.collect_set(F.when(is_sys, value)).alias("_sys"),
                F.collect_set(F.when(is_dia, value)).alias("_dia")))
    lowest = F.aggregate(
        "_dia", F.lit(None).cast("double"),
        lambda acc, dia: F.least(acc, fx.mean_pressure(
            F.array_min(F.filter("_sys", lambda sys_: sys_ > dia)), dia)))
    return per.select(*keys, lowest.alias("map")).filter(F.col("map").isNotNull())


def _infusion_candidates(rng: DataFrame) -> DataFrame:
    valid = (F.col("status").isNotNull() & (F.col("status") != rules.CANCELLED_STATUS)
             & F.col("drip_unit_id").isNotNull())
    given = {
        f"{drug}_rate": F.when(valid & (F.col("parameter_id") == code), F.col("original_rate"))
        for drug, code in rules.DRUGS.items()
    }
    return _candidates(rng, given)


def worst_panel(
    cohort: DataFrame,
    signals: DataFrame | None = None,
    gcs: DataFrame | None = None,
    range_signals: DataFrame | None = None,
    windows: Sequence[Window] = (rules.WINDOW_0H,),
    measures: Sequence[str] = ALL_MEASURES,
    small: bool | None = None,
) -> DataFrame:
    """Worst value of each requested measure per study and window, in one row.

    Every cohort study appears once per window, with NULLs where nothing
    qualifies (also when its anchor is NULL). Columns: study_id, window, plt,
    bili, cr, gcs, map, o2sat, o2sat_time, <drug>_rate for the six drugs.
    """
    dim = cohort_windows(cohort, windows)
    if small is None:
        small = has_at_most(dim, BROADCAST_MAX_ROWS)
    measures = set(measures)
    branches: list[DataFrame] = []

    # Every study x window, so studies without readings (or anchor) still appear.
    names = F.array(*[F.lit(w.name) for w in windows])
    base = cohort.select("study_id", F.explode(names).alias("window"))
    branches.append(_candidates(base, {}))

    codes = _signal_codes(measures)
    bp_codes = list(rules.SYSTOLIC + rules.DIASTOLIC) if "map" in measures else []
    if codes or bp_codes:
        sig = signals.filter(F.col("parameter_id").isin(*(codes + bp_codes))).select(
            "patient_id", "parameter_id", "time", "value")
        win = windowed(dim, sig, "time", small)
        if codes:
            branches.append(_candidates(win.filter(F.col("parameter_id").isin(*codes)),
                                        _signal_candidates(win)))
        if bp_codes:
            pairs = pressure_pairs(win.filter(F.col("parameter_id").isin(*bp_codes)))
            branches.append(_candidates(pairs, {"map": F.col("map")}))
    if "gcs" in measures:
        g = gcs.filter(F.col("gcs").isNotNull()).select("patient_id", "time", "gcs")
        branches.append(_candidates(windowed(dim, g, "time", small), {"gcs": F.col("gcs")}))
    if "rates" in measures:
        codes_r = list(rules.DRUGS.values())
        r = (range_signals.filter(F.col("parameter_id").isin(*codes_r))
             .select("patient_id", "parameter_id", "start_time", "original_rate", "status",
                     "drip_unit_id"))
        branches.append(_infusion_candidates(windowed(dim, r, "start_time", small)))

    union = reduce(DataFrame.unionByName, branches)
    aggs = [
        F.min("plt").alias("plt"), F.max("bili").alias("bili"), F.max("cr").alias("cr"),
        F.min("gcs").alias("gcs"), F.min("map").alias("map"), F.min("low_o2").alias("low_o2"),
    ] + [F.max(c).alias(c) for c in RATE_COLUMNS]
    panel = union.groupBy("study_id", "window").agg(*aggs)
    o2sat, o2sat_time = fx.value_and_time(F.col("low_o2"))
    return panel.select(
        "study_id", "window", "plt", "bili", "cr", "gcs", "map",
        fx.to_int(o2sat).alias("o2sat"), o2sat_time.alias("o2sat_time"),
        *RATE_COLUMNS,
    )


def oxygen_at_probe(
    cohort: DataFrame,
    signals: DataFrame,
    probe: DataFrame,
    windows: Sequence[Window] = (rules.WINDOW_0H,),
    small: bool | None = None,
) -> DataFrame:
    """As-of lookup of the oxygen sources in force at each study's probe time.

    ``probe`` has study_id, window, probe_time (the lowest-saturation time).
    For flow (estimated fraction) and measured fraction separately: the
    latest non-null reading in the window at or before the probe time, the
    lowest value on equal times. Computed as a max over (time, -value) per
    study, a partial aggregate, rather than a ranking window.
    Columns: study_id, window, flow_fio2, fio2, flow_time, fio2_time.
    """
    dim = cohort_windows(cohort, windows)
    if small is None:
        small = has_at_most(dim, BROADCAST_MAX_ROWS)
    dim = dim.join(probe.filter(F.col("probe_time").isNotNull()), ["study_id", "window"])
    codes = list(rules.OXYGEN_FLOW) + [rules.OXYGEN_FRACTION]
    ox = (signals.filter(F.col("parameter_id").isin(*codes) & F.col("value").isNotNull())
          .select("patient_id", "parameter_id", "time", "value"))
    cond = in_bounds(F.col("time")) & (F.col("time") <= F.col("probe_time"))
    joined = join_dimension(dim, ox, "patient_id", cond, small=small)
    latest = F.struct(F.col("time").alias("time"), (-F.col("value")).alias("neg"),
                      F.col("value").alias("value"))
    is_flow = F.col("parameter_id").isin(*rules.OXYGEN_FLOW)
    agg = joined.groupBy("study_id", "window").agg(
        F.max(F.when(is_flow, latest)).alias("flow"),
        F.max(F.when(~is_flow, latest)).alias("meas"),
    )
    return agg.select(
        "study_id", "window",
        fx.flow_to_fraction(F.col("flow.value")).alias("flow_fio2"),
        fx.percent_to_fraction(F.col("meas.value")).alias("fio2"),
        F.col("flow.time").alias("flow_time"),
        F.col("meas.time").alias("fio2_time"),
    )


def demographics(cohort: DataFrame, patients: DataFrame, admissions: DataFrame) -> DataFrame:
    """Study rows with every admission of the patient's person, and age at admission.

    Inner join to patients, left join to admissions on person_key: a person
    with k admissions gives k rows (fan-out kept), none gives one row of NULLs.
    """
    pats = patients.select("patient_id", "person_key", "dob")
    adm = admissions.select("person_key", "adm_dt", "disch_dt", "diagnosis", "gender",
                            "height", "weight")
    joined = (cohort.select("study_id", "patient_id").join(pats, "patient_id")
              .join(adm, "person_key", "left"))
    return joined.select(
        "study_id", "patient_id", "diagnosis", "adm_dt", "disch_dt",
        fx.year_diff(F.col("dob"), F.col("adm_dt")).cast("int").alias("age"),
        "gender", "weight", "height",
    )


def study_order(cohort: DataFrame) -> DataFrame:
    """Studies with their number as an integer and 1-based position in numeric order.

    Text order would put '100' before '7'; the position ranks the integer.
    """
    num = F.col("study_id").try_cast("int")
    rows = cohort.select("study_id", num.alias("study_no"))
    ranked = sorted_positions(rows, [F.col("study_no").asc_nulls_last(), F.col("study_id")], "position")
    return ranked.select("study_id", "study_no", F.col("position").cast("int"))
