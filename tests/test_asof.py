"""The as-of lookup against a direct search, with one key that holds most rows of one day."""

from __future__ import annotations

import random
from collections import Counter
from datetime import datetime, timedelta

from acuity.operators.asof import latest_before

COALESCE = "spark.sql.adaptive.coalescePartitions.enabled"


def test_a_busy_key_is_cut_into_ranges(spark):
    rng = random.Random(4)
    day = datetime(2024, 5, 1)

    def moment():
        return None if rng.random() < 0.03 else day + timedelta(minutes=rng.randint(0, 600))

    keys = ["busy"] * 6 + ["a", "b", "z", None]
    rows = [(i, rng.choice(keys), moment()) for i in range(600)] + [(600, "busy", day + timedelta(days=3))] * 2
    events = [(rng.choice(keys), moment(), rng.randint(0, 3), i) for i in range(40)]
    asked = spark.createDataFrame(rows, "id int, city string, at timestamp_ntz")
    known = spark.createDataFrame(events, "city string, seen timestamp_ntz, rank int, no int")

    def latest(key, at):
        fitting = [(e[1], e[2], e[3]) for e in events if None not in (key, at, e[1]) and e[0] == key and e[1] <= at]
        return max(fitting, default=(None, None, None))[2]

    before = spark.conf.get(COALESCE)
    spark.conf.set(COALESCE, "false")  # small test data would end up in one range
    try:
        found = latest_before(asked, known, "city", "at", "seen", ["rank", "no"]).select("id", "event.no").collect()
    finally:
        spark.conf.set(COALESCE, before)
    assert Counter(map(tuple, found)) == Counter((i, latest(k, t)) for i, k, t in rows)


def test_no_events_and_no_rows(spark):
    asked = spark.createDataFrame([(1, "a", datetime(2024, 1, 1))], "id int, city string, at timestamp_ntz")
    known = spark.createDataFrame([], "city string, seen timestamp_ntz, no int")
    assert latest_before(asked, known, "city", "at", "seen", ["no"]).first()["event"] is None
    assert latest_before(asked.limit(0), known, "city", "at", "seen", ["no"]).count() == 0
