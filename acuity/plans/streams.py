"""Stream jobs over the measurement table, plus the approximate stream profile.

Each run consumes everything available (``availableNow``) into fresh output
and checkpoint folders below the shared folder; passing the same folders
again resumes from the last committed micro-batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from acuity import rules
from acuity.session import shared_path
from acuity.sources.clinical import load_clinical
from acuity.sources.tables import read_table
from acuity.streaming import ingest as ig
from acuity.streaming import panel as pn
from acuity.streaming import report as rt


def signals_ingest_stream(spark: SparkSession, data_dir: str, root: str | None = None
                          ) -> DataFrame:
    """Ingest the measurement stream in arrival order without re-sent copies."""
    base = root or shared_path(spark, "streams", "signals_ingest", unique=True)
    return ig.ingest_signals(spark, destination=f"{base}/table", checkpoint=f"{base}/checkpoint",
                             **ig.table_source(spark, data_dir))


def acuity_score_stream(spark: SparkSession, data_dir: str, root: str | None = None
                        ) -> DataFrame:
    """Worst panel per study kept current from the measurement stream (0-12 h window)."""
    t = load_clinical(spark, data_dir, register=False,
                      names=("cohort", "signals", "range_signals", "gcs"))
    base = root or shared_path(spark, "streams", "acuity_panel", unique=True)
    stream = ig.signals_stream(spark, **ig.table_source(spark, data_dir))
    q = pn.run_panel_stream(spark, stream, t.cohort, t.gcs, t.range_signals, base,
                            [rules.WINDOW_0H])
    q.awaitTermination()
    return pn.current_panel(spark, t.cohort, base, [rules.WINDOW_0H]).drop("window")


def stream_batch_report(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Per month of arrival: rows, late rows, studies whose worst values changed, and the lag."""
    base = root or shared_path(spark, "streams", "batch_report", unique=True)
    stream = ig.signals_stream(spark, **ig.table_source(spark, data_dir))
    rt.run_report_stream(stream, read_table(spark, data_dir, "cohort"), base).awaitTermination()
    return rt.month_report(spark, base)


def signals_profile_approx(spark: SparkSession, data_dir: str, rsd: float = 0.01,
                           accuracy: int = 10_000) -> DataFrame:
    """Per code: exact rows, approximate distinct patients and value quartiles.

    Both sketches merge map-side, so this is one pass with a small shuffle.
    ``rsd`` is the distinct-count relative error; quartile rank error is 1/accuracy.
    """
    s = read_table(spark, data_dir, "signals")
    q = F.percentile_approx("value", [0.25, 0.5, 0.75], accuracy)
    return s.groupBy("parameter_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.approx_count_distinct("patient_id", rsd).alias("n_patients"),
        q.alias("_q")).select("parameter_id", "n", "n_patients",
                              F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"),
                              F.col("_q")[2].alias("q3"))


# ------------------------------------------------------------ reference SQL
# Every month's state is computed from all rows that had arrived by then.

STREAM_BATCH_REPORT_SQL = """
WITH s AS (SELECT *, CAST(date_trunc('month', entered_at) AS DATE) AS m FROM signals),
months AS (SELECT DISTINCT m FROM s),
w AS (SELECT study_id, s.* FROM cohort JOIN s USING (patient_id)
      WHERE value IS NOT NULL AND s.time <= rosc + INTERVAL 12 HOUR),
p AS (SELECT a.study_id, greatest(a.m, b.m) AS m, (2 * b.value + a.value) / 3 AS map
      FROM w a JOIN w b ON a.study_id = b.study_id AND a.time = b.time
      WHERE a.parameter_id IN (50, 179, 5309) AND b.parameter_id IN (51, 180, 5310)
        AND b.value > 0 AND a.value > b.value),
v AS (SELECT study_id, m, CASE WHEN parameter_id = 7457 AND trunc(value) <= 5000 THEN trunc(value) END AS plt,
             CASE WHEN parameter_id = 277 THEN trunc(value) END AS o2,
             CASE WHEN parameter_id = 5690 AND value <= 1000 THEN round(value, 2) END AS bili,
             CASE WHEN parameter_id = 615 AND value <= 1000 THEN round(value, 2) END AS cr, NULL AS map FROM w
      UNION ALL SELECT study_id, m, NULL, NULL, NULL, NULL, map FROM p),
state AS (SELECT months.m, c.study_id, min(plt) AS plt, min(o2) AS o2, max(bili) AS bili, max(cr) AS cr, min(map) AS map
          FROM months CROSS JOIN cohort c LEFT JOIN v ON v.study_id = c.study_id AND v.m <= months.m GROUP BY ALL),
diff AS (SELECT m, (plt, o2, bili, cr, map) IS DISTINCT FROM
                   coalesce(lag((plt, o2, bili, cr, map)) OVER (PARTITION BY study_id ORDER BY m),
                            (NULL, NULL, NULL, NULL, NULL)) AS changed FROM state),
n AS (SELECT m, count(*) FILTER (WHERE changed) AS studies_changed FROM diff GROUP BY m)
SELECT m AS batch, count(*) AS rows_arrived,
       count(*) FILTER (WHERE entered_at >= s.time + INTERVAL 6 HOUR) AS late_rows, any_value(studies_changed)
         AS studies_changed,
       epoch_us((SELECT max(x.time) FROM signals x)) / 1e6 - epoch_us(max(s.time)) / 1e6 AS lag_seconds
FROM s JOIN n USING (m) GROUP BY m
"""
