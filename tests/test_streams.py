"""Stream jobs: measurement files land in two stages with a stop in between; the
final result is compared with the batch job over the whole table."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from acuity import rules
from acuity.operators import cohort as co
from acuity.sources.clinical import load_clinical
from acuity.streaming import ingest as ig
from acuity.streaming import panel as pn
from tests.conftest import rows_of


def _slices(data_dir: str, parts: int = 4) -> list:
    """The measurement table cut into ``parts`` pieces in arrival order.

    The first rows of each later piece repeat the last rows of the piece
    before (re-sent copies across a file boundary).
    """
    table = pq.read_table(f"{data_dir}/signals.parquet").sort_by("entered_at")
    n = table.num_rows
    cuts = [round(i * n / parts) for i in range(parts + 1)]
    out = []
    for i in range(parts):
        lo = max(cuts[i] - 3, 0) if i else 0
        out.append(table.slice(lo, cuts[i + 1] - lo))
    return out


def _land(folder: str, slices: list, first: int, upto: int) -> None:
    """Write pieces ``first``..``upto``-1 as new files of the watched folder."""
    for i in range(first, upto):
        pq.write_table(slices[i], f"{folder}/part-{i}.parquet")


def test_ingest_resumes_without_loss_or_copies(spark, data_root, scratch):
    data_dir = f"{data_root}/sf0.001"
    src = f"{scratch}/src"
    os.makedirs(src)
    slices = _slices(data_dir)
    dest, ckpt = f"{scratch}/table", f"{scratch}/checkpoint"
    _land(src, slices, 0, 2)
    first = ig.ingest_signals(spark, src, dest, ckpt, max_files_per_trigger=1,
                              file_glob="part-*.parquet").count()
    _land(src, slices, 2, 4)
    out = ig.ingest_signals(spark, src, dest, ckpt, max_files_per_trigger=1,
                            file_glob="part-*.parquet")
    whole = spark.read.parquet(f"{data_dir}/signals.parquet")
    assert 0 < first < out.count()
    assert rows_of(out.collect()) == rows_of(whole.distinct().collect())


def test_panel_stream_equals_batch_panel(spark, data_root, scratch):
    data_dir = f"{data_root}/sf0.001"
    src = f"{scratch}/src"
    os.makedirs(src)
    slices = _slices(data_dir)
    t = load_clinical(spark, data_dir, register=False,
                      names=("cohort", "signals", "range_signals", "gcs"))
    windows = [rules.WINDOW_0H, rules.WINDOW_24H]
    root = f"{scratch}/panel"
    seen = []
    for first, upto in ((0, 2), (2, 4)):
        _land(src, slices, first, upto)
        stream = ig.signals_stream(spark, src, max_files_per_trigger=1,
                                   file_glob="part-*.parquet")
        pn.run_panel_stream(spark, stream, t.cohort, t.gcs, t.range_signals, root,
                            windows).awaitTermination()
        seen.append(rows_of(pn.current_panel(spark, t.cohort, root, windows).collect()))
    want = co.worst_panel(t.cohort, t.signals, t.gcs, t.range_signals, windows)
    got = pn.current_panel(spark, t.cohort, root, windows).select(*want.columns)
    assert rows_of(got.collect()) == rows_of(want.collect())
    # Rows of the second stage changed the panel kept after the first.
    assert seen[0] != seen[1]
    assert got.filter(F.col("map").isNotNull()).count() > 0


def test_folder_of_part_files_in_reverse_order_loses_nothing(spark, data_root, scratch):
    data_dir = f"{data_root}/sf0.001"
    src = f"{scratch}/signals.parquet"
    os.makedirs(src)
    slices = _slices(data_dir)
    for i in (3, 2, 1, 0):  # the oldest rows land last
        _land(src, slices, i, i + 1)
        found = ig.ingest_signals(spark, destination=f"{scratch}/table", checkpoint=f"{scratch}/checkpoint",
                                  **ig.table_source(spark, scratch))
    whole = spark.read.parquet(f"{data_dir}/signals.parquet")
    assert rows_of(found.collect()) == rows_of(whole.distinct().collect())


def test_a_repeated_batch_replaces_its_rows(spark, data_root, scratch):
    rows = spark.read.parquet(f"{data_root}/sf0.001/signals.parquet").limit(200)
    for number in (0, 1, 1, 0):
        ig.append_new(f"{scratch}/table")(rows, number)
    assert ig.stored_signals(spark, f"{scratch}/table").count() == rows.distinct().count()


def test_rows_without_arrival_time_are_stored_once(spark, scratch):
    # Made-up readings; the second batch sends all rows of the first one again.
    rows = [(1, 277, "2024-01-01 00:00:00", 90.0, None), (1, 277, "2024-01-01 00:00:00", 90.0, "2024-01-01 01:00:00")]
    names = ["patient_id", "parameter_id", "time", "value", "entered_at"]
    df = spark.createDataFrame(rows, "patient_id long, parameter_id int, time string, value double, entered_at string")
    df = df.withColumns({c: F.col(c).cast("timestamp_ntz") for c in ("time", "entered_at")})
    write = ig.append_new(f"{scratch}/signals")
    write(df, 0)
    write(df.unionByName(df.withColumn("patient_id", F.lit(2).cast("long"))), 1)
    assert sorted(r.patient_id for r in ig.stored_signals(spark, f"{scratch}/signals").select(*names).collect()) == [1, 1, 2, 2]
