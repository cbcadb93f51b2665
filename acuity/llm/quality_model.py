"""Quality classifier: a sparse ensemble of readable rules over text statistics.

Small trees are grown on labelled documents, every path from a root becomes a
conjunctive rule, a lasso logistic regression keeps the few rules that matter,
and those are compiled into one Spark column expression.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

import numpy as np
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from acuity.llm.statistics import Text, map_texts, repeated_lines, repeated_words
from acuity.session import checkpointed

STATISTICS = ("words", "word_length", "distinct_words", "top_word", "repeated_words", "repeated_lines",
              "line_words", "upper", "digit", "symbol", "stop", "mark", "other")
TREES = 20
DEPTH = 3
PENALTY = 0.001
FIT_ROWS = 20_000  # labelled documents used to fit, chosen by hash when there are more

Rule = tuple[tuple[str, bool, float], ...]  # conditions: statistic, at most or above, threshold


def count_text(text: str | None) -> tuple:
    it = Text(text)
    words = max(1, len(it.keys))
    _, found = np.unique(it.keys, return_counts=True)
    letters = max(1, int(it.classes[0] + it.classes[1]))
    characters = max(1, int(it.classes.sum() - it.classes[6] - it.classes[7]))
    lower, upper, digit, symbol, stop, mark, line, blank, other = it.classes.tolist()
    return tuple(map(float, (
        len(it.keys), characters / words, len(found) / words, found.max(initial=0) / words,
        repeated_words(it.keys) / words, repeated_lines(it.data) / (line + 1), words / (line + 1),
        upper / letters, digit / characters, symbol / characters, stop / characters,
        mark / characters, other / characters)))


def text_statistics(docs: DataFrame, columns: Sequence[str]) -> DataFrame:
    """The given columns and the statistics of each document's ``text``; NULL counts as empty."""
    return map_texts(docs, columns, count_text, ", ".join(f"{name} double" for name in STATISTICS))


def tree_rules(forest, names: Sequence[str]) -> list[Rule]:
    """Every distinct path from a root to a node of a fitted MLlib forest."""
    rules: dict[Rule, None] = {}

    def walk(node, path: Rule) -> None:
        if path:
            rules[tuple(sorted(path))] = None
        if node.subtreeDepth():
            split = node.split()
            name, edge = names[split.featureIndex()], split.threshold()
            walk(node.leftChild(), (*path, (name, True, edge)))
            walk(node.rightChild(), (*path, (name, False, edge)))

    for tree in forest.trees:
        walk(tree._java_obj.rootNode(), ())
    return list(rules)


def compile_rule(rule: Rule) -> Column:
    """1.0 where all conditions of the rule hold, else 0.0."""
    tests = [F.col(name) <= edge if below else F.col(name) > edge for name, below, edge in rule]
    return reduce(and_, tests).cast("double")


def bounded(labelled: DataFrame, rows: int) -> DataFrame:
    """About ``rows`` rows at most, chosen by the hash of their ``doc_id``."""
    total = labelled.count()
    if total <= rows:
        return labelled
    return labelled.filter(F.pmod(F.xxhash64("doc_id"), F.lit(total)) < rows)


def fit_rules(
    labelled: DataFrame, label: str, trees: int = TREES, depth: int = DEPTH, penalty: float = PENALTY
) -> tuple[float, dict[Rule, float]]:
    """Intercept and weight of each rule kept, from statistics and a 0/1 ``label`` column.

    Rows without a label don't count. Without both classes there are no rules,
    and the intercept gives the share of ones, smoothed by one row of each.
    """
    labelled = labelled.filter(F.col(label).isNotNull()).withColumn(label, F.col(label).cast("double"))
    ones, total = labelled.agg(F.coalesce(F.sum(label), F.lit(0.0)), F.count(label)).first()
    if ones in (0, total):
        return float(np.log((ones + 1) / (total - ones + 1))), {}
    vectors = VectorAssembler(inputCols=list(STATISTICS), outputCol="features").transform(labelled)
    forest = RandomForestClassifier(
        labelCol=label, numTrees=trees, maxDepth=depth, minInstancesPerNode=5, seed=7,
    ).fit(vectors.select(label, "features"))
    rules = tree_rules(forest, STATISTICS)
    if not rules:
        return float(np.log(ones / (total - ones))), {}
    held = labelled.select(label, *[compile_rule(r).alias(f"r{i}") for i, r in enumerate(rules)])
    vectors = VectorAssembler(inputCols=held.columns[1:], outputCol="features").transform(held)
    model = LogisticRegression(
        labelCol=label, elasticNetParam=1.0, regParam=penalty, standardization=False, maxIter=100,
    ).fit(vectors.select(label, "features"))
    weights = dict(zip(rules, model.coefficients.toArray().tolist()))
    return model.intercept, {rule: weight for rule, weight in weights.items() if weight}


def rule_score(intercept: float, weights: dict[Rule, float]) -> Column:
    """Probability of label 1 as an expression over the statistics."""
    total = F.lit(intercept)
    for rule, weight in weights.items():
        total = total + compile_rule(rule) * weight
    return 1 / (1 + F.exp(-total))


def score_quality(
    docs: DataFrame, labels: DataFrame, held_out: Column, threshold: float = 0.5, fit_rows: int = FIT_ROWS
) -> DataFrame:
    """Score each document (``doc_id``, ``text``), learning from ``labels`` (``doc_id``, ``quality``).

    ``held_out`` is a condition on ``doc_id``; labels of those documents are
    not read. Returns ``doc_id``, ``held_out``, ``score`` and ``predicted``.
    NULL texts are empty and get a score too; rows that share an id are scored
    each by its own text; a NULL id counts as not held out.
    """
    known = labels.select("doc_id", "quality").filter(~held_out)
    counted = checkpointed(text_statistics(docs, ["doc_id"]))
    labelled = checkpointed(bounded(counted.join(known, "doc_id"), fit_rows))
    score = rule_score(*fit_rules(labelled, "quality"))
    return counted.select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), score.alias("score"),
    ).withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def keep_good(
    docs: DataFrame, labels: DataFrame, threshold: float = 0.5, fit_rows: int = FIT_ROWS
) -> DataFrame:
    """The documents, with all their columns, whose quality score reaches ``threshold``.

    Learns from the ``labels`` of documents that are still in ``docs``; without
    labels every document stays.
    """
    known = bounded(labels.select("doc_id", "quality").dropna(), fit_rows)
    sample = docs.select("doc_id", "text").join(F.broadcast(known), "doc_id")
    intercept, weights = fit_rules(checkpointed(text_statistics(sample, ["quality"])), "quality")
    whole = docs.select(F.struct(*docs.columns).alias("document"), "text")
    scored = text_statistics(whole, ["document"])
    return scored.filter(rule_score(intercept, weights) >= threshold).select("document.*")
