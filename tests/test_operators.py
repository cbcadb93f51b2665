"""Profile, metric, split, neighbour, array, report and text operators on small made-up rows."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from acuity.functions import arrays as ax
from acuity.functions import text as tx
from acuity.operators import metrics as me
from acuity.operators import profile as pr
from acuity.plans import disease
from acuity.sources import drugs, files, reports
from acuity.sources.csv import read_csv_table, write_csv_table


def test_normalize_names_and_collision(spark):
    df = spark.createDataFrame([(1, 2)], "`FBS over 120` int, `Heart Disease` int")
    renamed, mapping = pr.normalize_names(df)
    assert renamed.columns == ["fbs_over_120", "heart_disease"]
    with pytest.raises(ValueError):
        pr.normalize_names(spark.createDataFrame([(1, 2)], "`a b` int, `a-b` int"))


def test_csv_round_trip(spark, scratch):
    df = spark.createDataFrame(
        [(1, 200, 0, 150, 1, 4, 2.5, 1), (0, None, 1, 120, 0, 2, -0.5, None)], disease.DISEASE_SCHEMA)
    write_csv_table(df, f"{scratch}/t")
    back = read_csv_table(spark, f"{scratch}/t", disease.DISEASE_SCHEMA)
    assert back.schema == disease.DISEASE_SCHEMA
    assert sorted(back.collect()) == sorted(df.collect())


def test_quantiles_interpolate(spark):
    df = spark.createDataFrame([(v,) for v in [1.0, 2.0, 3.0, 4.0, 4.0]], "v double")
    q = pr.exact_quantiles(df, [], "v", [0.25, 0.5, 0.75, 0.1]).first()
    assert (q.q0, q.q1, q.q2) == (2.0, 3.0, 4.0)
    assert q.q3 == pytest.approx(1.4)


def test_metrics_with_ties_and_a_class_never_predicted(spark):
    rows = [(1, 0.9), (1, 0.5), (0, 0.5), (0, 0.1), (1, 0.5)]
    df = spark.createDataFrame(rows, "y int, s double")
    a = me.auc(df, "y", "s").first()
    # brute force: pairs where the positive scores higher, ties half
    pos = [s for y, s in rows if y == 1]
    neg = [s for y, s in rows if y == 0]
    want = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg) / (
        len(pos) * len(neg))
    assert a.auc == pytest.approx(want)
    curve = me.pr_curve(df, "y", "s")
    pick = me.pick_threshold(curve, 0.99).first()
    assert pick.threshold == 0.9 and pick.reached
    pick = me.pick_threshold(me.pr_curve(df.withColumn("y", F.lit(0)), "y", "s"), 0.8).first()
    assert pick.threshold == 0.1 and not pick.reached      # fallback: the lowest threshold
    pred = df.withColumn("p", F.lit(1))
    m = me.macro_metrics(pred, "y", "p", [0, 1]).first()
    assert m.precision == pytest.approx((0 + 3 / 5) / 2)
    report = {r.row_name: r for r in me.classification_report(pred, "y", "p", [0, 1]).collect()}
    assert report["0"].f1 == 0.0 and report["accuracy"].support == 5


def test_majority_vote_ties_to_smallest(spark):
    df = spark.createDataFrame([(2, 1, 0), (1, 1, 0), (0, 2, 2)], "a int, b int, c int")
    got = [r[0] for r in df.select(me.majority([F.col("a"), F.col("b"), F.col("c")])).collect()]
    assert got == [0, 1, 2]


def test_array_reshape_and_augment(spark):
    flat = list(range(16))
    df = spark.createDataFrame([(flat,)], "p array<int>")
    grid = ax.reshape(F.col("p"), 4)
    r = df.select(grid.alias("g"), ax.mirror(grid).alias("m"),
                  ax.shift_right(grid, 2, 4).alias("sr"), ax.shift_down(grid, 2, 4).alias("sd"),
                  ax.bytes_to_ints(F.unhex(F.lit("00ff7f")), 3).alias("b")).first()
    assert r.g[1] == [4, 5, 6, 7] and r.m[0] == [3, 2, 1, 0]
    assert r.sr[0] == [0, 0, 0, 1] and r.sd[2] == [0, 1, 2, 3]
    assert r.b == [0, 255, 127]


def test_bytes_to_ints_every_byte_value(spark):
    every = bytes(range(256)) * 2 + bytes([10, 13, 0])
    df = spark.createDataFrame([(every,), (b"",), (b"\x80\x01",)], "c binary")
    got = [r.p for r in df.select(ax.bytes_to_ints(F.col("c"), 515).alias("p")).collect()]
    assert got == [list(every), [], [128, 1]]


def test_path_rules(spark):
    paths = ["/data/chest_xray/train/NORMAL/a.JPEG", "/data/chest_xray/train/.DS_Store",
             "/data/chest_xray/val/normal/x.jpeg", "/data/chest_xray/test/PNEUMONIA/b"]
    df = spark.createDataFrame([(p, 576) for p in paths], "path string, length long")
    out = {r.path: r for r in files.parse_labeled(df).select(
        "path", "label", "readable", files.extension(F.col("path")).alias("ext")).collect()}
    assert out[paths[0]].ext == "jpeg" and out[paths[0]].readable
    assert out[paths[1]].ext == "" and out[paths[1]].label is None
    assert out[paths[2]].label is None                # label folders match case-sensitively
    assert out[paths[3]].ext == ""


def test_reply_routing(spark):
    # Made-up service replies: good, error, cut off, missing temperature, NULL.
    bodies = [
        '{"name": "São Tomé", "cod": 200, "main": {"temp": 273.15, "humidity": 50},'
        ' "weather": []}',
        '{"cod": "404", "message": "city not found"}',
        '{"name": "X", "main": {"te',
        '{"name": "Y", "cod": "200", "main": {}}',
        None,
    ]
    df = spark.createDataFrame(list(enumerate(bodies)), "report_id long, body string")
    parsed = reports.parse_replies(df)
    reasons = {r.report_id: r.reason for r in parsed.collect()}
    assert reasons == {0: None, 1: "error", 2: "malformed", 3: "incomplete", 4: "null"}
    lines = reports.report_lines(reports.flatten(parsed, keep=("report_id",))).first()
    assert lines.line_temp == "Temperature: 32.00 F" and lines.line_sky is None
    assert lines.line_humidity == "Humidity: 50%"


def test_request_rules(spark):
    # Made-up typed requests.
    rows = [("1", "Las Vegas", "nv", None, " y"), ("1", "L4s", "NV", None, "Y"),
            ("2", None, None, "680", "N"), (" 1", "A", "NV", None, "Y"), ("2", None, None,
                                                                         "68005", "maybe")]
    df = spark.createDataFrame(rows, "kind string, city string, state string, zip string, "
                                     "again string")
    checks = tx.request_checks(*[F.col(c) for c in df.columns])
    out = [r[0] for r in df.select(tx.first_failure(checks)).collect()]
    assert out == [None, "city", "zip", "kind", "again"]


def test_line_parse_and_source_priority(spark):
    lines = spark.createDataFrame([("A 1 2.5",), ("A x 2.5",), ("junk",), ("A 2 ",)], "line string")
    good, bad = drugs.parse_lines(lines, r"^A (\S+) ?(\S*)$",
                                  [("code", "int", True), ("rate", "double", False)])
    assert [tuple(r) for r in good.collect()] == [(1, 2.5), (2, None)]
    assert sorted(r.reason for r in bad.collect()) == ["bad code", "no match"]
    s1 = spark.createDataFrame([(1, None)], "k int, name string")
    s2 = spark.createDataFrame([(1, "b"), (2, "c")], "k int, name string")
    out = {r.k: (r.name, r.name_source) for r in
           drugs.coalesce_sources([("one", s1), ("two", s2)], "k", ["name"]).collect()}
    assert out == {1: ("b", "two"), 2: ("c", "two")}


def test_kde_matches_brute_force_and_integrates(spark):
    vals = [100, 120, 121, 121, 150, 160, 170, 171, None]
    df = spark.createDataFrame([(None if v is None else float(v),) for v in vals], "v double")
    got = sorted((r.point, r.x, r.density) for r in pr.kde_grid(df, "v", 200).collect())
    xs = [float(v) for v in vals if v is not None]
    n = len(xs)
    mean = sum(xs) / n
    h = math.sqrt(sum((v - mean) ** 2 for v in xs) / (n - 1)) * n ** (-0.2)
    assert [p for p, _, _ in got] == list(range(200))
    for p, x, d in got:
        assert x == pytest.approx(100 + p * 71 / 199)
        want = sum(math.exp(-((x - v) / h) ** 2 / 2) for v in xs) / (n * h * math.sqrt(2 * math.pi))
        assert d == pytest.approx(want, rel=1e-9)
    # A narrow kernel relative to the range keeps nearly all mass on the grid.
    wide = spark.createDataFrame([(float(v),) for v in range(0, 1000)], "v double")
    g = sorted((r.x, r.density) for r in pr.kde_grid(wide, "v", 200).collect())
    area = sum((g[i + 1][0] - g[i][0]) * (g[i][1] + g[i + 1][1]) / 2 for i in range(len(g) - 1))
    assert 0.9 < area <= 1.0


def test_exact_quantiles_match_linear_interpolation(spark):
    import numpy as np

    rows = ([("a", float(v)) for v in [5, 1, 1, 3, 9, 9, 9, 2]] + [("b", 4.0)]
            + [(None, float(v)) for v in [7, 8]] + [("a", None), ("c", None)])
    df = spark.createDataFrame(rows, "g string, v double")
    probs = [0.0, 0.25, 0.5, 0.75, 1.0]
    got = {r.g: (r.n, [r[f"q{i}"] for i in range(len(probs))])
           for r in pr.exact_quantiles(df, ["g"], "v", probs).collect()}
    assert set(got) == {"a", "b", None}
    for g in got:
        vals = [v for k, v in rows if k == g and v is not None]
        assert got[g][0] == len(vals)
        assert got[g][1] == pytest.approx(list(np.percentile(vals, [p * 100 for p in probs])))
    whole = pr.exact_quantiles(df, [], "v", [0.5]).collect()
    all_vals = [v for _, v in rows if v is not None]
    assert whole[0].n == len(all_vals) and whole[0].q0 == pytest.approx(np.median(all_vals))


def test_score_counts_with_ties(spark):
    rows = [(1, 0.9), (0, 0.9), (1, 0.7), (0, 0.2), (1, None), (0, 0.7), (1, 0.1), (0, 0.1)]
    df = spark.createDataFrame(rows, "y int, s double")
    counts = me.score_counts(df, "y", "s").collect()
    top = {r.score: (r.tp, r.fp) for r in counts}
    assert top[0.9] == (1, 1) and top[0.1] == (3, 4)
