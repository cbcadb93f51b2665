"""As-of lookup: the latest event of the same key at or before each row's time.

A key may hold a large share of all rows, even of one day. So rows and events
are sorted together by key and time and cut into ranges of about equal size, and
the last event before each range is carried into it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from acuity.session import checkpointed


def latest_before(rows: DataFrame, events: DataFrame, key: str, row_time: str, event_time: str,
                  ties: Sequence[str], name: str = "event") -> DataFrame:
    """``rows`` with the struct ``name`` holding their latest event, NULL where there is none.

    Among events of one time, the one with the highest ``ties`` columns counts.
    Every row stays once, also with a NULL key or time, which match nothing.
    """
    fields = [event_time, *ties, *[c for c in events.columns if c not in (event_time, *ties)]]
    known = events.filter(F.col(key).isNotNull() & F.col(event_time).isNotNull()).select(
        F.col(key).alias("_key"), F.col(event_time).alias("_time"), F.struct(*fields).alias("_event"))
    asked = rows.select(F.col(key).alias("_key"), F.col(row_time).alias("_time"),
                        F.struct(*rows.columns).alias("_row"))

    # Events come before rows of the same time; the hash lets a cut fall between rows of one time.
    order = ["_key", "_time", F.col("_row").isNotNull(), "_event", F.xxhash64("_row")]
    placed = checkpointed(known.unionByName(asked, allowMissingColumns=True).orderBy(*order)
                          .withColumn("_place", F.monotonically_increasing_id())
                          .withColumn("_range", F.spark_partition_id()))

    # One row per range, so this window and the broadcast stay small.
    found = F.when(F.col("_event").isNotNull(), F.struct("_place", "_key", "_event"))
    earlier = W.orderBy("_range").rowsBetween(W.unboundedPreceding, -1)
    carried = (placed.groupBy("_range").agg(F.max_by(found, F.when(found.isNotNull(), F.col("_place"))).alias("_last"))
               .select("_range", F.last("_last", ignorenulls=True).over(earlier).alias("_last")))

    so_far = W.partitionBy("_range", "_key").orderBy("_place").rowsBetween(W.unboundedPreceding, W.currentRow)
    before = F.when(F.col("_last._key") == F.col("_key"), F.col("_last._event"))
    return (placed.withColumn("_near", F.last("_event", ignorenulls=True).over(so_far))
            .filter(F.col("_row").isNotNull()).join(F.broadcast(carried), "_range")
            .withColumn(name, F.when(F.col("_time").isNotNull(), F.coalesce("_near", before)))
            .select("_row.*", name))
