"""Quantiles, bins and label counts on made-up rows with wide values, edge values and many labels."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from acuity.functions import clinical as fx
from acuity.functions.text import mean_and_spread
from acuity.operators import metrics as me
from acuity.operators import profile as pr
from acuity.sources import reports

PROBS = [0.0, 0.1, 0.25, 0.5, 0.75, 0.999, 1.0]


@pytest.mark.parametrize("parts", [1 << 8, 1 << 16])
def test_quantiles_of_wide_values(spark, monkeypatch, parts):
    monkeypatch.setattr(pr, "PARTS", parts)
    rng = random.Random(1)
    groups = {
        "wide": [rng.choice([-1, 1]) * 10.0 ** rng.uniform(-4, 4) for _ in range(400)],
        "close": [1.0, np.nextafter(1.0, 2), np.nextafter(1.0, 0)] * 3,
        "ends": [-1.7e308, 1.7e308, 0.0, 1.6e308],
        None: [float(rng.randrange(9)) for _ in range(300)],
    }
    rows = [(g, float(v)) for g, values in groups.items() for v in values] + [("none", None)]
    found = pr.exact_quantiles(spark.createDataFrame(rows, "g string, v double"), ["g"], "v", PROBS).collect()
    assert {r.g for r in found} == set(groups)
    for r in found:
        values = sorted(groups[r.g])
        assert r.n == len(values)
        for i, p in enumerate(PROBS):
            at = (len(values) - 1) * p
            low, high = values[math.floor(at)], values[math.ceil(at)]
            assert r[f"q{i}"] == (low if low == high else low + (high - low) * (at - math.floor(at)))


def test_quantiles_with_infinite_values(spark):
    df = spark.createDataFrame([(v,) for v in [math.inf, -math.inf, 1.0, 2.0, math.nan]], "v double")
    r = pr.exact_quantiles(df, [], "v", [0.0, 0.25, 0.5, 0.75, 1.0]).first()
    assert tuple(r)[1:5] == (-math.inf, 1.0, 2.0, math.inf) and math.isnan(r.q4)


def test_quantile_plan_has_no_global_sort(spark):
    df = spark.range(1000).select((F.col("id") * 0.37 % 11).alias("v"), (F.col("id") % 3).alias("g"))
    plan = pr._narrowed(df.select(F.col("g").alias("_g0"), F.col("v").alias("_v")), ["_g0"], spark.createDataFrame(
        [(0, 0.0, 11.0, 0, [5])], "_g0 long, _lo double, _hi double, _below long, _ranks array<long>"), True)
    assert "rangepartitioning" not in plan._jdf.queryExecution().toString()


def test_bins_follow_their_printed_edges(spark):
    df = spark.createDataFrame([(float(v),) for v in range(60, 105)], "v double")
    rows = pr.histogram(df, "v", 20).collect()
    assert sum(r.n for r in rows) == 45
    for r in rows:
        last = r.bin == 19
        assert r.n == sum(r.bin_lo <= v and (v < r.bin_hi or last) for v in range(60, 105))
    same = pr.histogram(df.select(F.lit(3.0).alias("v")), "v", 4)
    assert sorted((r.bin, r.n) for r in same.collect()) == [(0, 45), (1, 0), (2, 0), (3, 0)]


def test_twenty_thousand_labels(spark):
    df = spark.range(20_000).select((F.col("id") % 2).cast("int").alias("f"), F.col("id").cast("int").alias("y"),
                                    (F.col("id") - F.col("id") % 4).cast("int").alias("p"))
    cells = pr.contingency(df, ["f"], "y")
    assert cells.agg(F.count("*"), F.sum("n")).first()[:] == (40_000, 20_000)
    grid = me.confusion_matrix(df, "y", "p").filter("actual < 8")
    assert grid.agg(F.count("*"), F.sum("n")).first()[:] == (160_000, 8)
    scores = me.macro_metrics(df, "y", "p").first()
    assert tuple(scores) == pytest.approx((0.25, 0.25 / 4, 0.25))


def test_values_beyond_a_type_are_still_judged(spark):
    df = spark.createDataFrame([(7457, 9_999_999_999.0), (7457, 5000.9), (7457, 5001.0), (5690, 1e30), (5690, 1000.004),
                                (5690, 1000.005), (7457, None), (7457, -9e18)], "code int, value double")
    found = [r[0] for r in df.select(fx.plausible(F.col("code"), F.col("value"))).collect()]
    assert found == [False, True, False, False, True, False, None, True]


def test_score_text(spark):
    assert spark.range(1).select(mean_and_spread(F.lit(0.8651), F.lit(0.021))).first()[0] == "0.87 (+/- 0.02)"


def test_detailed_report_lines(spark):
    flat = spark.createDataFrame([(1, "Åre", 273.15, None, 263.15, 283.15, 1013.0, 80.0, "snow")],
                                 "report_id long, city string, temp double, feels_like double, temp_min double,"
                                 "temp_max double, pressure double, humidity double, description string")
    r = reports.report_lines(flat, details=True).first()
    assert (r.line_temp, r.line_feels_like, r.line_temp_min) == ("Temperature: 32.00 F", None, "Lowest: 14.00 F")
    assert (r.line_temp_max, r.line_pressure) == ("Highest: 50.00 F", "Pressure: 1013 hPa")


def test_value_and_time_in_one_number(spark):
    rows = [(93.4, "2024-02-29 13:01:02.123456"), (93.4, "2024-02-29 13:01:02.123457"), (-5.25, "2019-01-01 00:00:00"),
            (0.0, "9999-12-31 23:59:59.999999"), (100.0, "0001-01-01 00:00:00"), (93.4000001, "1969-07-20 20:17:40")]
    df = spark.createDataFrame(rows, "v double, t string").withColumn("t", F.col("t").cast("timestamp_ntz"))
    value, time = fx.value_and_time(F.col("n"))
    found = df.withColumn("n", fx.lowest_first(F.col("v"), F.col("t"))).select("v", "t", value, time, "n").collect()
    assert all(r[0] == r[2] and r[1] == r[3] for r in found)
    assert sorted(found, key=lambda r: r.n) == sorted(found, key=lambda r: (r.v, r.t))


def test_panel_needs_no_sort_aggregate(spark, data_root):
    from acuity.plans import score

    plan = score.worst_panel(spark, f"{data_root}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    assert "HashAggregate" in plan and "SortAggregate" not in plan
