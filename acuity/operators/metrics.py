"""Classification metrics as distributed aggregations over prediction tables.

Inputs are DataFrames with an actual label column and either a hard
prediction or a score column. Confusion counts are one ``groupBy``; curves
group by distinct score and cumulate counts in descending score order with
a distributed running sum, so no step needs all rows in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from acuity.operators.joins import broadcast_if_small, within
from acuity.operators.profile import levels
from acuity.operators.ranking import running_sums
from acuity.session import checkpointed


def apply_threshold(score: Column, t: float) -> Column:
    """1 when score >= t, else 0 (NULL stays NULL)."""
    return (score >= F.lit(t)).cast("int")


def outcome_counts(df: DataFrame, actual: str, predicted: str) -> DataFrame:
    """Rows per (actual, predicted) pair present."""
    return df.groupBy(actual, predicted).agg(F.count(F.lit(1)).alias("n"))


def label_table(df: DataFrame, actual: str, predicted: str, labels: Sequence[int] | None) -> DataFrame:
    """The given labels, or all that occur in either column, as the column ``label``."""
    if labels is None:
        return levels(df, actual, predicted, name="label")
    return df.sparkSession.createDataFrame([(v,) for v in labels], "label int")


def confusion_matrix(df: DataFrame, actual: str, predicted: str,
                     labels: Sequence[int] | None = None) -> DataFrame:
    """Counts for every (actual, predicted) pair over the label set, zero cells kept."""
    found = label_table(df, actual, predicted, labels)
    # The result is this grid: a row for every two labels.
    cells = found.select(F.col("label").alias("actual")).join(
        broadcast_if_small(found.select(F.col("label").alias("predicted"))))
    counts = outcome_counts(df, actual, predicted).toDF("actual", "predicted", "n")
    return cells.join(counts, ["actual", "predicted"], "left").select(
        "actual", "predicted", F.coalesce("n", F.lit(0)).cast("long").alias("n"))


def per_class(df: DataFrame, actual: str, predicted: str,
              labels: Sequence[int] | None = None) -> DataFrame:
    """Per class: tp, predicted count, support, precision, recall, f1.

    Only rows count whose label and prediction are both in the label set. The
    counts of the pairs that occur are enough, so the number of labels is free.
    """
    found = label_table(df, actual, predicted, labels)
    counts = outcome_counts(df, actual, predicted).toDF("actual", "predicted", "n").dropna()
    if labels is not None:
        counts = counts.filter(F.col("actual").isin(*labels) & F.col("predicted").isin(*labels))
    sides = counts.select("n", F.inline(F.array(*[
        F.struct(F.col(c).alias("label"), F.lit(c == "actual").alias("is_actual"),
                 (F.col("actual") == F.col("predicted")).alias("hit")) for c in ("actual", "predicted")])))
    is_actual = F.col("is_actual")
    sums = sides.groupBy("label").agg(
        F.sum(F.when(is_actual, F.col("n")).otherwise(0)).alias("support"),
        F.sum(F.when(is_actual & F.col("hit"), F.col("n")).otherwise(0)).alias("tp"),
        F.sum(F.when(~is_actual, F.col("n")).otherwise(0)).alias("n_pred"))
    j = found.join(sums, "label", "left").fillna(0, ["support", "tp", "n_pred"])
    prec = F.when(F.col("n_pred") > 0, F.col("tp") / F.col("n_pred")).otherwise(0.0)
    rec = F.when(F.col("support") > 0, F.col("tp") / F.col("support")).otherwise(0.0)
    j = j.withColumn("precision", prec).withColumn("recall", rec)
    f1 = F.when(F.col("precision") + F.col("recall") > 0,
                2 * F.col("precision") * F.col("recall") / (F.col("precision") + F.col("recall"))
                ).otherwise(0.0)
    return j.withColumn("f1", f1)


def classification_report(df: DataFrame, actual: str, predicted: str,
                          labels: Sequence[int] | None = None) -> DataFrame:
    """Per-class rows plus accuracy, macro avg and weighted avg rows."""
    pc = per_class(df, actual, predicted, labels).cache()
    classes = pc.select(F.col("label").cast("string").alias("row_name"), "precision", "recall",
                        "f1", F.col("support").cast("long").alias("support"))
    total = F.sum("support")
    acc = F.try_divide(F.sum("tp"), total)
    summary = pc.agg(
        acc.alias("acc"), total.alias("total"),
        F.avg("precision").alias("mp"), F.avg("recall").alias("mr"), F.avg("f1").alias("mf"),
        F.try_divide(F.sum(F.col("precision") * F.col("support")), total).alias("wp"),
        F.try_divide(F.sum(F.col("recall") * F.col("support")), total).alias("wr"),
        F.try_divide(F.sum(F.col("f1") * F.col("support")), total).alias("wf"))
    rows = summary.select(F.inline(F.array(
        F.struct(F.lit("accuracy").alias("row_name"), F.col("acc").alias("precision"),
                 F.col("acc").alias("recall"), F.col("acc").alias("f1"),
                 F.col("total").cast("long").alias("support")),
        F.struct(F.lit("macro avg").alias("row_name"), F.col("mp").alias("precision"),
                 F.col("mr").alias("recall"), F.col("mf").alias("f1"),
                 F.col("total").cast("long").alias("support")),
        F.struct(F.lit("weighted avg").alias("row_name"), F.col("wp").alias("precision"),
                 F.col("wr").alias("recall"), F.col("wf").alias("f1"),
                 F.col("total").cast("long").alias("support")),
    )))
    return classes.unionByName(rows)


def macro_metrics(df: DataFrame, actual: str, predicted: str,
                  labels: Sequence[int] | None = None) -> DataFrame:
    """One row: accuracy, macro precision, macro recall (a never-predicted class counts 0)."""
    pc = per_class(df, actual, predicted, labels)
    return pc.agg((F.sum("tp") / F.sum("support")).alias("accuracy"),
                  F.avg("precision").alias("precision"), F.avg("recall").alias("recall"))


def compare_models(df: DataFrame, actual: str, predictions: dict[str, str],
                   labels: Sequence[int] = (0, 1), percent: bool = True) -> DataFrame:
    """One row per prediction column: accuracy, macro precision and recall.

    All models are scored from one long table (model, actual, predicted), so
    the confusion counts of every model come from one aggregate.
    """
    long = df.select(F.col(actual).alias("actual"), F.inline(F.array(*[
        F.struct(F.lit(m).alias("model"), F.col(c).cast("int").alias("predicted"))
        for m, c in predictions.items()])))
    spark = df.sparkSession
    cells = spark.createDataFrame(
        [(m, a, p) for m in predictions for a in labels for p in labels],
        "model string, actual int, predicted int")
    counts = within(long.groupBy("model", "actual", "predicted").agg(F.count(F.lit(1)).alias("n")),
                    cells, ["model", "actual", "predicted"])
    cm = cells.join(F.broadcast(counts), ["model", "actual", "predicted"], "left").fillna(0, ["n"])
    by_actual = cm.groupBy("model", F.col("actual").alias("label")).agg(
        F.sum("n").alias("support"),
        F.sum(F.when(F.col("actual") == F.col("predicted"), F.col("n"))).alias("tp"))
    by_pred = cm.groupBy("model", F.col("predicted").alias("label")).agg(
        F.sum("n").alias("n_pred"))
    pc = by_actual.join(by_pred, ["model", "label"])
    prec = F.when(F.col("n_pred") > 0, F.col("tp") / F.col("n_pred")).otherwise(0.0)
    rec = F.when(F.col("support") > 0, F.col("tp") / F.col("support")).otherwise(0.0)
    out = pc.groupBy("model").agg((F.sum("tp") / F.sum("support")).alias("accuracy"),
                                  F.avg(prec).alias("precision"), F.avg(rec).alias("recall"))
    if percent:
        out = out.select("model", *[F.bround(F.col(c) * 100, 2).alias(c)
                                    for c in ("accuracy", "precision", "recall")])
    return out


def score_counts(df: DataFrame, label: str, score: str) -> DataFrame:
    """Per distinct non-null score: positives and negatives, cumulated from the top score down.

    Columns: score, pos, neg, tp, fp (rows with score >= this score), P, N.
    Rows are first reduced to one row per distinct score, which a
    range-partitioned sort with per-partition offsets cumulates.
    """
    per = (df.filter(F.col(score).isNotNull())
           .groupBy(F.col(score).cast("double").alias("score"))
           .agg(F.sum((F.col(label) == 1).cast("long")).alias("pos"),
                F.sum((F.col(label) != 1).cast("long")).alias("neg")))
    # Written once, as the running sums and the totals both read it.
    per = checkpointed(per)
    cum = running_sums(per, [F.col("score").desc()], ["pos", "neg"])
    # Class totals: one summary row, used as literals.
    t = per.agg(F.sum("pos").alias("P"), F.sum("neg").alias("N")).first()
    return cum.select("score", "pos", "neg", F.col("cum_pos").alias("tp"),
                      F.col("cum_neg").alias("fp"), F.lit(t["P"] or 0).cast("long").alias("P"),
                      F.lit(t["N"] or 0).cast("long").alias("N"))


def pr_curve(df: DataFrame, label: str, score: str) -> DataFrame:
    """Precision and recall of ``score >= t`` at every distinct score, plus the (1, 0) end."""
    c = score_counts(df, label, score)
    pts = c.select(F.col("score").alias("threshold"),
                   (F.col("tp") / (F.col("tp") + F.col("fp"))).alias("precision"),
                   F.when(F.col("P") > 0, F.col("tp") / F.col("P")).alias("recall"))
    end = df.sparkSession.createDataFrame([(None, 1.0, 0.0)],
                                          "threshold double, precision double, recall double")
    return pts.unionByName(end)


def roc_curve(df: DataFrame, label: str, score: str) -> DataFrame:
    """False and true positive rates of ``score >= t`` at every distinct score, from (0, 0)."""
    c = score_counts(df, label, score)
    pts = c.select(F.col("score").alias("threshold"),
                   F.when(F.col("N") > 0, F.col("fp") / F.col("N")).alias("fpr"),
                   F.when(F.col("P") > 0, F.col("tp") / F.col("P")).alias("tpr"))
    start = df.sparkSession.createDataFrame([(None, 0.0, 0.0)],
                                            "threshold double, fpr double, tpr double")
    return pts.unionByName(start)


def _pairs(pos: str, neg: str) -> Column:
    """Number of pairs of a positive and a negative row, as a double since it may pass 64 bits."""
    return F.col(pos).cast("double") * F.col(neg)


def auc(df: DataFrame, label: str, score: str) -> DataFrame:
    """Rank-sum area under the ROC curve, ties counted half: n_pos, n_neg, auc.

    ``auc`` is NULL when only one class is present.
    """
    c = score_counts(df, label, score)
    below = F.col("N") - F.col("fp")  # negatives with a lower score
    return c.groupBy("P", "N").agg(
        F.sum(F.col("pos") * (below + 0.5 * F.col("neg"))).alias("_w")
    ).select(F.col("P").cast("long").alias("n_pos"), F.col("N").cast("long").alias("n_neg"),
             F.try_divide("_w", _pairs("P", "N")).alias("auc"))


def auc_by(df: DataFrame, groups: Sequence[str], label: str, score: str) -> DataFrame:
    """:func:`auc` of every group, all from one running sum: groups, n_pos, n_neg, auc."""
    per = checkpointed(df.filter(F.col(score).isNotNull()).groupBy(*groups, F.col(score).alias("_s")).agg(
        F.sum((F.col(label) == 1).cast("long")).alias("_pos"), F.sum((F.col(label) != 1).cast("long")).alias("_neg")))
    so_far = running_sums(per, [*[F.col(g) for g in groups], F.col("_s")], ["_neg"]).withColumn(
        "_below", F.col("cum__neg") - F.col("_neg"))
    totals = so_far.groupBy(*[F.col(g).alias(f"_of_{g}") for g in groups]).agg(
        F.sum("_pos").alias("n_pos"), F.sum("_neg").alias("n_neg"), F.min("_below").alias("_before"))
    same = [F.col(g).eqNullSafe(F.col(f"_of_{g}")) for g in groups]
    won = F.col("_pos") * (F.col("_below") - F.col("_before") + 0.5 * F.col("_neg"))
    return so_far.join(broadcast_if_small(totals), same).groupBy(*groups, "n_pos", "n_neg").agg(
        F.sum(won).alias("_won")).select(
        *groups, "n_pos", "n_neg", F.try_divide("_won", _pairs("n_pos", "n_neg")).alias("auc"))


def pick_threshold(curve: DataFrame, target: float) -> DataFrame:
    """Smallest threshold whose precision reaches ``target``, else the smallest threshold."""
    pts = curve.filter(F.col("threshold").isNotNull())
    choice = pts.agg(F.coalesce(F.min(F.when(F.col("precision") >= target, F.col("threshold"))),
                                F.min("threshold")).alias("threshold"))
    return (pts.join(F.broadcast(choice), "threshold")
            .select("threshold", "precision", "recall",
                    (F.col("precision") >= target).alias("reached")))


def log_loss(df: DataFrame, label: str, prob: str, eps: float = 1e-7) -> DataFrame:
    """Mean binary cross-entropy of clipped probabilities and accuracy at 0.5."""
    p = F.least(F.greatest(F.col(prob).cast("double"), F.lit(eps)), F.lit(1 - eps))
    y = F.col(label).cast("double")
    loss = -(y * F.log(p) + (1 - y) * F.log(1 - p))
    return df.agg(F.count(F.lit(1)).alias("n"), F.avg(loss).alias("loss"),
                  F.avg(((p >= 0.5).cast("int") == F.col(label)).cast("double"))
                  .alias("accuracy"))


def first_per_group(df: DataFrame, group: str, n: int, order: Sequence[Column],
                    rank: str = "rank") -> DataFrame:
    """First ``n`` rows of each group under ``order`` (top-k per group).

    ``row_number() <= n`` lets Spark cut each group to n rows per task
    before the shuffle, so a large group never moves whole.
    """
    r = F.row_number().over(W.partitionBy(group).orderBy(*order))
    return df.withColumn(rank, r.cast("int")).filter(F.col(rank) <= n)


def majority(cols: Sequence[Column]) -> Column:
    """Most frequent value among the columns; ties go to the smallest value."""
    arr = F.array(*cols)
    votes = F.transform(arr, lambda v: F.struct(
        F.size(F.filter(arr, lambda u: u == v)).alias("n"), (-v).alias("neg"), v.alias("v")))
    return F.array_max(votes)["v"]


def vote_counts(df: DataFrame, label: str, preds: Sequence[str]) -> DataFrame:
    """Per combination of predictions: the majority vote, rows and correct rows."""
    vote = majority([F.col(p) for p in preds])
    return (df.select(*preds, vote.alias("vote"), F.col(label))
            .groupBy(*preds, "vote")
            .agg(F.count(F.lit(1)).alias("n"),
                 F.count(F.when(F.col("vote") == F.col(label), 1)).alias("n_correct")))
