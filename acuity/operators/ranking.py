"""Distributed positions and running sums in a global order, without a one-partition window.

Rows are sorted by range. Each partition's row count or totals (one small row per
partition) become running offsets, which are broadcast back and added.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from acuity.session import checkpointed

def sorted_positions(df: DataFrame, order: Sequence[Column], name: str) -> DataFrame:
    """Add ``name`` = 1-based position of each row in the global ``order``.

    ``order`` must be total (end with enough tie-breakers). The sort is a
    range-partitioned exchange; the sorted rows are checkpointed to the shared
    folder so that their partitions are fixed, and each row gets its partition's
    offset (a running sum over one count per partition, broadcast back) plus its
    index inside the partition.
    """
    sorted_df = checkpointed(df.orderBy(*order)
                             .withColumn("_mid", F.monotonically_increasing_id()))
    part = F.shiftright(F.col("_mid"), 33)
    sizes = sorted_df.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_part",
        F.coalesce(F.sum("_n").over(W.orderBy("_part").rowsBetween(W.unboundedPreceding, -1)),
                   F.lit(0)).alias("_offset"))
    # One row per partition of the sorted data.
    out = sorted_df.withColumn("_part", part).join(F.broadcast(offsets), "_part")
    local = F.col("_mid") - F.shiftleft(F.col("_part"), 33)
    return out.withColumn(name, F.col("_offset") + local + 1).drop("_part", "_mid", "_offset")


def running_sums(df: DataFrame, order: Sequence[Column], cols: Sequence[str],
                 prefix: str = "cum_") -> DataFrame:
    """Add ``cum_<col>`` = running sum of each column in the global ``order`` (inclusive).

    ``order`` must be total. The sorted rows are checkpointed, each partition's
    totals become offsets on a one-row-per-partition table (broadcast back), and
    the running sum inside a partition is a window over that partition only.
    """
    sorted_df = checkpointed(df.orderBy(*order)
                             .withColumn("_mid", F.monotonically_increasing_id()))
    part = F.shiftright(F.col("_mid"), 33)
    keyed = sorted_df.withColumn("_part", part)
    totals = keyed.groupBy("_part").agg(*[F.sum(c).alias(f"_t_{c}") for c in cols])
    before = W.orderBy("_part").rowsBetween(W.unboundedPreceding, -1)
    offsets = totals.select("_part", *[
        F.coalesce(F.sum(f"_t_{c}").over(before), F.lit(0)).alias(f"_o_{c}") for c in cols])
    inside = W.partitionBy("_part").orderBy("_mid").rowsBetween(W.unboundedPreceding,
                                                               W.currentRow)
    out = keyed.join(F.broadcast(offsets), "_part")
    out = out.select(*df.columns, *[
        (F.col(f"_o_{c}") + F.sum(c).over(inside)).alias(f"{prefix}{c}") for c in cols])
    return out
