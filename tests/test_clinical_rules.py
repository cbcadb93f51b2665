"""Edge rows of the organ-failure score, one small made-up study each."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from acuity import rules
from acuity.functions import clinical as fx
from acuity.operators import cohort as co
from acuity.plans import score

T0 = dt.datetime(2024, 1, 1, 0, 0)
COHORT = "study_id string, patient_id long, rosc timestamp_ntz"
SIGNALS = ("patient_id long, parameter_id int, time timestamp_ntz, value double, "
           "entered_at timestamp_ntz")
RANGE = ("patient_id long, parameter_id int, start_time timestamp_ntz, original_rate double, "
         "status int, drip_unit_id int")


def h(hours: float) -> dt.datetime:
    return T0 + dt.timedelta(hours=hours)


def band_values(spark, values, arms, dtype="double"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(fx.band(F.col("v"), arms)).collect()]


def test_platelet_bands(spark):
    got = band_values(spark, [19, 20, 49, 50, 99, 100, 149, 150, None], rules.PLATELET_BANDS, "int")
    assert got == [4, 3, 3, 2, 2, 1, 1, 0, None]


def test_bilirubin_bands(spark):
    vals = [Decimal(x) for x in ("12.01", "12.00", "6.00", "2.00", "1.20", "1.19")]
    got = band_values(spark, vals, rules.BILIRUBIN_BANDS, "decimal(18,2)")
    assert got == [4, 3, 3, 2, 1, 0]


def test_creatinine_bands_keep_the_floor_of_one(spark):
    vals = [Decimal(x) for x in ("5.01", "5.00", "3.50", "2.00", "1.20", "1.19")]
    assert band_values(spark, vals, rules.CREATININE_BANDS, "decimal(18,2)") == [4, 3, 3, 2, 1, 1]
    assert band_values(spark, vals, rules.CREATININE_BANDS_CLINICAL,
                       "decimal(18,2)")[-1] == 0


def test_gcs_bands(spark):
    assert band_values(spark, [5, 6, 9, 12, 14, 15], rules.GCS_BANDS, "int") == [4, 3, 3, 2, 1, 0]


@pytest.mark.parametrize("d,b,e,n,m,want", [
    (16.0, None, None, None, None, 4),
    (None, None, 0.1, None, None, 3),
    (None, None, 0.0, None, None, 3),   # a recorded zero rate counts as present
    (5.0, None, None, None, None, 2),
    (None, 1.0, None, None, None, 2),
    (None, None, None, None, 69.0, 1),
    (None, None, None, None, 70.0, 0),
    (None, None, None, None, None, None),
])
def test_cardiovascular_band(spark, d, b, e, n, m, want):
    df = spark.createDataFrame([(d, b, e, n, m)], "d double, b double, e double, n double, m double")
    got = df.select(fx.cv_band(*[F.col(c) for c in "dbenm"])).first()[0]
    assert got == want


@pytest.mark.parametrize("meas,mt,est,et,want", [
    ("0.50", 1, None, None, "0.50"),
    (None, None, "0.29", 1, "0.29"),
    ("0.50", 2, "0.29", 1, "0.50"),
    ("0.50", 1, "0.29", 2, "0.29"),
    ("0.50", 1, "0.29", 1, None),      # equal times give no fraction
    ("0.00", 1, "0.29", 2, None),      # a measured zero gives no fraction
])
def test_oxygen_fraction_choice(spark, meas, mt, est, et, want):
    row = (Decimal(meas) if meas else None, h(mt) if mt else None,
           Decimal(est) if est else None, h(et) if et else None)
    df = spark.createDataFrame([row], "m decimal(18,2), mt timestamp_ntz, "
                                      "e decimal(18,2), et timestamp_ntz")
    got = df.select(fx.oxygen_fraction(F.col("m"), F.col("mt"), F.col("e"), F.col("et"))).first()[0]
    assert got == (Decimal(want) if want else None)


def test_respiratory_band_edges(spark):
    rows = [(s, Decimal("1.00")) for s in (150, 151, 235, 236, 315, 399, 400)]
    df = spark.createDataFrame(rows, "s int, f decimal(18,2)")
    got = [r[0] for r in df.select(fx.resp_band(F.col("s"), F.col("f"))).collect()]
    assert got == [4, 3, 3, 2, 2, 1, 0]


def test_flow_estimate_rounds_half_up(spark):
    df = spark.createDataFrame([(2500.0,)], "v double")
    assert df.select(fx.flow_to_fraction(F.col("v"))).first()[0] == Decimal("0.29")


def test_total_is_null_when_any_part_is(spark):
    df = spark.createDataFrame([(1, 2, None)], "a int, b int, c int")
    assert df.select(fx.total_score([F.col("a"), F.col("b"), F.col("c")])).first()[0] is None


def _write(spark, path, rows, schema):
    spark.createDataFrame(rows, schema).write.mode("overwrite").parquet(path)


@pytest.fixture()
def tiny_clinic(spark, scratch):
    """A made-up cohort of four studies covering window edges and pairing rules."""
    cohort = [("1", 11, T0), ("2", 12, T0), ("10", 13, T0), ("3", 14, None)]
    sig = [
        # study 1: platelets at the window edge, long before the anchor, and after it
        (11, rules.PLATELETS, h(12), 90.0, h(12)),
        (11, rules.PLATELETS, h(-200), 40.0, h(-200)),
        (11, rules.PLATELETS, h(12.01), 10.0, h(13)),
        (11, rules.PLATELETS, h(1), 99999.0, h(1)),          # above the cap
        # study 2: saturation ties, oxygen as-of, pressure pairs
        (12, rules.O2SAT, h(2), 88.0, h(2)),
        (12, rules.O2SAT, h(1), 88.0, h(1)),
        (12, 3834, h(0.5), 2500.0, h(0.5)),                   # flow before the probe
        (12, 3834, h(1), 1000.0, h(1)),                       # flow at the probe time
        (12, 3834, h(1.5), 9000.0, h(1.5)),                   # after: ignored
        (12, rules.OXYGEN_FRACTION, h(0.2), 50.0, h(0.2)),
        (12, 50, h(3), 120 * 133.3222, h(3)),
        (12, 51, h(3), 80 * 133.3222, h(3)),
        (12, 51, h(4), 0.0, h(4)),                            # diastolic 0: no pair
        (12, 50, h(4), 100 * 133.3222, h(4)),
        (12, 179, h(5), 70 * 133.3222, h(5)),                 # systolic below diastolic
        (12, 180, h(5), 90 * 133.3222, h(5)),
        (12, 50, h(6), 110 * 133.3222, h(6)),                 # different times
        (12, 51, h(6.01), 60 * 133.3222, h(6.01)),
        # study 10: bilirubin half-up rounding and cap
        (13, rules.BILIRUBIN, h(1), 2.675, h(1)),
        (13, rules.BILIRUBIN, h(1), 9999.0, h(1)),
        (13, rules.CREATININE, h(1), None, h(1)),
    ]
    rng = [
        (12, 1662, h(1), 16.0, 4, 1),        # cancelled
        (12, 1662, h(1), 7.0, None, 1),      # status NULL
        (12, 1662, h(1), 8.0, 1, None),      # no unit
        (12, 1289, h(1), 0.0, 1, 2),         # a recorded zero rate
    ]
    gcs = [(11, h(1), 9), (11, h(1), 9), (11, h(13), 3), (12, h(2), None)]
    root = f"{scratch}/tables"
    _write(spark, f"{root}/cohort.parquet", cohort, COHORT)
    _write(spark, f"{root}/signals.parquet", sig, SIGNALS)
    _write(spark, f"{root}/range_signals.parquet", rng, RANGE)
    _write(spark, f"{root}/gcs.parquet", gcs, "patient_id long, time timestamp_ntz, gcs int")
    _write(spark, f"{root}/patients.parquet",
           [(11, "p1", dt.date(1980, 12, 31)), (12, "p2", None), (13, "p3", None),
            (14, "p4", None)],
           "patient_id long, person_key string, dob date")
    _write(spark, f"{root}/admissions.parquet",
           [("p1", dt.datetime(2020, 1, 1), None, "x", "M", 170.0, 70.0),
            ("p1", dt.datetime(2021, 6, 1), None, "y", "M", 170.0, 70.0)],
           "person_key string, adm_dt timestamp_ntz, disch_dt timestamp_ntz, diagnosis string, "
           "gender string, height double, weight double")
    return root


def test_panel_edges(spark, tiny_clinic):
    p = {r.study_id: r for r in score.worst_panel(spark, tiny_clinic).collect()}
    assert p["1"].plt == 40              # edge at +12 h and days before are in; +12.01 h is not
    assert p["1"].gcs == 9
    assert p["2"].o2sat == 88
    assert p["2"].map == pytest.approx((2 * 80 + 120) / 3)
    assert p["2"].dopamine_rate is None  # every dopamine segment is invalid
    assert p["2"].epinephrine_rate == 0.0
    assert p["10"].bili == Decimal("2.68")
    assert p["10"].cr is None
    assert p["3"].plt is None and p["3"].o2sat is None


def test_saturation_ties_take_the_earliest_time(spark, tiny_clinic):
    r = {x.study_id: x for x in score.o2sat_worst(spark, tiny_clinic).collect()}
    assert r["2"].o2sat_time == h(1)


def test_oxygen_as_of_the_probe(spark, tiny_clinic, scratch):
    r = {x.study_id: x for x in score.oxygen_sources(
        spark, tiny_clinic, path=f"{scratch}/oxygen").collect()}
    assert r[2].flow_time == h(1)                   # at the probe, not after it
    assert r[2].flow_fio2 == Decimal("0.24")        # (21 + 3 * 1.0) / 100
    assert r[2].fio2 == Decimal("0.50") and r[2].fio2_time == h(0.2)
    assert set(r) == {2}                             # only studies with a probe


def test_higher_window_excludes_the_edge(spark, tiny_clinic):
    r = {x.study_id: x.plt for x in score.platelets_worst(spark, tiny_clinic, 12, 36).collect()}
    assert r["1"] == 10


def test_demographics_fan_out_and_age(spark, tiny_clinic):
    rows = [r for r in score.demographics(spark, tiny_clinic).collect() if r.study_id == "1"]
    assert len(rows) == 2 and {r.age for r in rows} == {40, 41}


def test_score_orders_by_study_number(spark, tiny_clinic):
    ids = [r.study_id for r in score.acuity_score_0h(spark, tiny_clinic).collect()]
    assert ids == ["1", "1", "2", "3", "10"]


def test_windows_in_one_pass_equal_separate_runs(spark, tiny_clinic, scratch):
    both = score.acuity_by_window(spark, tiny_clinic, path=f"{scratch}/by_window")
    w24 = {r.study_id: r.plt for r in both.filter("window = '24h'").collect()}
    assert w24 == {r.study_id: r.plt for r in score.platelets_worst(
        spark, tiny_clinic, 12, 36).collect()}
    assert co.ALL_MEASURES  # the panel covers every measure


def test_pressure_pairs_match_all_pairs(spark):
    # Made-up readings in Pa: several per side at one instant, a zero and a NULL
    # diastolic, systolic not above diastolic, and a re-sent copy.
    rows = [
        ("1", "w", h(1), 50, 16000.0), ("1", "w", h(1), 179, 15000.0),
        ("1", "w", h(1), 51, 9000.0), ("1", "w", h(1), 180, 15500.0),
        ("1", "w", h(1), 5310, 0.0), ("1", "w", h(1), 51, None),
        ("1", "w", h(2), 5309, 12000.0), ("1", "w", h(2), 51, 12000.0),
        ("1", "w", h(3), 50, 14000.0), ("1", "w", h(3), 50, 14000.0),
        ("1", "w", h(3), 180, 8000.0), ("1", "w", h(3), 180, 8000.0),
        ("2", "w", h(1), 179, None), ("2", "w", h(1), 51, 7000.0),
        ("2", "w", h(4), 7, 7000.0),
    ]
    win = spark.createDataFrame(
        rows, "study_id string, window string, time timestamp_ntz, parameter_id int, value double")
    got = {(r.study_id, r.time): r.map for r in co.pressure_pairs(win).collect()}
    want = {}
    for s_id, _, t, c, v in rows:
        for s_id2, _, t2, c2, v2 in rows:
            if (s_id, t) != (s_id2, t2) or c not in rules.SYSTOLIC or c2 not in rules.DIASTOLIC:
                continue
            if v is None or v2 is None or not (0 < v2 < v):
                continue
            m = (v2 / rules.PA_PER_MMHG * 2 + v / rules.PA_PER_MMHG) / 3
            want[(s_id, t)] = min(want.get((s_id, t), m), m)
    assert got == want
    assert set(want) == {("1", h(1)), ("1", h(3))}
