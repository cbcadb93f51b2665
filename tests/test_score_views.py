"""Audit views of the score agree with the score itself."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from acuity.functions import clinical as fx
from acuity.plans import score


def test_oxygen_source_labels(spark):
    t1, t2 = dt.datetime(2024, 1, 1, 1), dt.datetime(2024, 1, 1, 2)
    d = Decimal
    cases = [
        (d("0.00"), t1, d("0.30"), t2, "measured_zero", None),
        (d("0.40"), t1, None, None, "measured", d("0.40")),
        (None, None, d("0.30"), t2, "estimated", d("0.30")),
        (d("0.40"), t2, d("0.30"), t1, "measured_later", d("0.40")),
        (d("0.40"), t1, d("0.30"), t2, "estimated_later", d("0.30")),
        (d("0.40"), t1, d("0.30"), t1, "same_time", None),
        (None, None, None, None, "none", None),
    ]
    df = spark.createDataFrame(
        [c[:4] for c in cases],
        "m decimal(18,2), mt timestamp_ntz, e decimal(18,2), et timestamp_ntz")
    args = (F.col("m"), F.col("mt"), F.col("e"), F.col("et"))
    got = [(r.s, r.f) for r in df.select(fx.oxygen_source(*args).alias("s"),
                                         fx.oxygen_fraction(*args).alias("f")).collect()]
    assert got == [(c[4], c[5]) for c in cases]


def test_oxygen_source_choice_agrees_with_band(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    rows = score.oxygen_source_choice(spark, data_dir).collect()
    bands = {r.study_id: r.resp_band for r in score.resp_band(spark, data_dir).collect()}
    assert {r.study_id for r in rows} == set(bands)
    for r in rows:
        if r.source in ("measured", "measured_later"):
            assert r.fraction == r.fio2
        elif r.source in ("estimated", "estimated_later"):
            assert r.fraction == r.flow_fio2
        else:
            assert r.fraction is None
        assert r.resp_band == bands[r.study_id]
    assert {r.source for r in rows} >= {"measured_later", "estimated_later"}


def test_long_score_matches_wide(spark, data_root, scratch):
    data_dir = f"{data_root}/sf0.001"
    long = score.acuity_score_long(spark, data_dir).collect()
    wide = score.acuity_by_window(spark, data_dir, path=f"{scratch}/wide").collect()
    want = {}
    for r in wide:
        for organ, _, band in score.ORGANS:
            want[(r.study_id, r.window, organ)] = (r[band], r.total_score)
    got = {(r.study_id, r.window, r.organ): (r.band, r.total_score) for r in long}
    assert got == want
