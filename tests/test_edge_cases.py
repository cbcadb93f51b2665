"""Single rows that once gave wrong results: replies, validators, constant columns, far queries."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from acuity.functions import text
from acuity.operators import metrics, profile
from acuity.sources import reports

# Made-up service replies with the reason each must get.
REPLIES = [
    ('{"name":"A","main":{"temp":280.1},"weather":[{"id":"x","description":"d"}],"cod":200}', None),
    ('\n {"name":"A","main":{"temp":280},"cod":"200"}', None),
    ('{"name":"A","main":{"temp":"280"}}', "incomplete"),
    ('{"name":5,"main":{"temp":280}}', "incomplete"),
    ('{"name":"A","main":{"temp":280}} x', "malformed"),
    ('{"name":"A","main":{"temp":280', "malformed"),
    ("[1]", "malformed"), ("", "malformed"), (None, "null"), ('{"cod":"404","message":"no"}', "error"),
]


def test_reply_reasons(spark):
    df = spark.createDataFrame(REPLIES, "body string, want string")
    assert [(r.body, r.reason) for r in reports.parse_replies(df).collect()] == REPLIES


def test_validators_reject_a_line_feed(spark):
    df = spark.createDataFrame([("CA", "12345"), ("CA\n", "12345\n")], "s string, z string")
    found = df.select(text.two_letters(F.col("s")), text.five_digits(F.col("z"))).collect()
    assert [tuple(r) for r in found] == [(True, True), (False, False)]


def test_correlation_of_constant_and_missing_values(spark):
    df = spark.createDataFrame([(1, 2, 5), (2, 4, 5), (3, None, 5), (4, 8, 5)], "a int, b int, c int")
    found = {(r.col_a, r.col_b): r["corr"] for r in profile.corr_matrix(df, ["a", "b", "c"]).collect()}
    assert found["a", "b"] == pytest.approx(1) and found["a", "c"] is None and found["c", "c"] is None
    strict = {(r.col_a, r.col_b): r["corr"] for r in profile.corr_matrix(df, ["a", "b"], False).collect()}
    assert strict["a", "b"] is None and strict["a", "a"] == pytest.approx(1)


def test_auc_of_one_class_is_null(spark):
    df = spark.createDataFrame([(1, 0.5), (1, 0.7)], "label int, score double")
    assert metrics.auc(df, "label", "score").first()["auc"] is None
