"""Held-out quality of the classifiers and agreement of the AUC with MLlib's evaluator."""

from __future__ import annotations

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from acuity.operators import metrics as me
from acuity.plans import images
from acuity.sources.tables import read_table


def test_auc_equals_mllib_area_under_roc(spark, data_root):
    r = read_table(spark, f"{data_root}/sf0.01", "heart_records")
    ours = me.auc(r, "target", "oldpeak").first().auc
    scored = r.select(F.col("oldpeak").cast("double").alias("raw"),
                      F.col("target").cast("double").alias("label"))
    theirs = BinaryClassificationEvaluator(rawPredictionCol="raw", labelCol="label",
                                           metricName="areaUnderROC").evaluate(scored)
    assert ours == pytest.approx(theirs, abs=1e-9)


def test_auc_of_more_pairs_than_an_int_holds(spark):
    rows = spark.range(200_000).selectExpr("cast(id % 2 as int) AS label", "id % 4 AS score", "0 AS part")
    # Positives score 1 or 3, negatives 0 or 2: three of four pairs are won.
    assert tuple(me.auc(rows, "label", "score").first()) == (100_000, 100_000, 0.75)
    assert tuple(me.auc_by(rows, ["part"], "label", "score").first()) == (0, 100_000, 100_000, 0.75)


def test_image_classifier_held_out_accuracy(spark, data_root, scratch):
    out = images.image_classifier(spark, f"{data_root}/sf0.01", work_path=f"{scratch}/features")
    acc = out.agg(F.avg((F.col("prediction") == F.col("label_id")).cast("double"))).first()[0]
    assert acc >= 0.85
    assert out.filter((F.col("score") < 0) | (F.col("score") > 1)).count() == 0
