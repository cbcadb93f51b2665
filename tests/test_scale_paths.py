"""The large-data paths give the same rows as the small-data paths."""

from __future__ import annotations

from pyspark.sql import functions as F

from acuity.operators import joins
from acuity.operators.ranking import running_sums, sorted_positions
from tests.conftest import rows_of


def test_hot_key_split_equals_broadcast_join(spark):
    # Made-up data: key 1 holds most rows (a hot key), keys 2-20 a few each.
    dim = spark.createDataFrame([(k, k * 10) for k in range(1, 21)], "k long, lim long")
    facts = spark.createDataFrame(
        [(1, i) for i in range(300)] + [(k, i) for k in range(2, 25) for i in range(5)],
        "k long, v long")
    cond = F.col("v") <= F.col("lim")
    small = joins.join_dimension(dim, facts, "k", cond, small=True)
    split = joins.join_dimension(dim, facts, "k", cond, small=False, hot_rows=50)
    assert rows_of(small.collect()) == rows_of(split.select(*small.columns).collect())
    assert "hot" not in split.columns


def test_bounded_count(spark):
    df = spark.range(10)
    assert joins.has_at_most(df, 10) and not joins.has_at_most(df, 9)


def test_sorted_positions_and_running_sums(spark):
    vals = [(i % 7, float(i)) for i in range(200)]
    df = spark.createDataFrame(vals, "g int, v double").repartition(5)
    pos = sorted_positions(df, [F.col("v").desc()], "pos")
    assert sorted(r.pos for r in pos.collect()) == list(range(1, 201))
    assert {r.v: r.pos for r in pos.collect()}[199.0] == 1
    cum = running_sums(df, [F.col("v").asc()], ["v"])
    got = {r.v: r.cum_v for r in cum.collect()}
    assert got[10.0] == sum(range(11)) and got[199.0] == sum(range(200))


def test_panel_without_broadcast_equals_broadcast(spark, data_root):
    from acuity import rules
    from acuity.operators import cohort as co
    from acuity.sources.clinical import load_clinical

    t = load_clinical(spark, f"{data_root}/sf0.001", register=False,
                      names=("cohort", "signals", "range_signals", "gcs"))
    windows = [rules.WINDOW_0H, rules.WINDOW_48H]
    small = co.worst_panel(t.cohort, t.signals, t.gcs, t.range_signals, windows, small=True)
    large = co.worst_panel(t.cohort, t.signals, t.gcs, t.range_signals, windows, small=False)
    assert rows_of(small.collect()) == rows_of(large.select(*small.columns).collect())
    probe = small.select("study_id", "window", F.col("o2sat_time").alias("probe_time"))
    ox_small = co.oxygen_at_probe(t.cohort, t.signals, probe, windows, small=True)
    ox_large = co.oxygen_at_probe(t.cohort, t.signals, probe, windows, small=False)
    assert ox_small.count() > 0
    assert rows_of(ox_small.collect()) == rows_of(ox_large.select(*ox_small.columns).collect())
