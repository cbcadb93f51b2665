"""Connected components of a graph kept in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from acuity.session import checkpointed


def _stars(links: DataFrame) -> DataFrame:
    """Link every ``high`` to the least node that any of its links reaches."""
    least = links.groupBy("high").agg(F.min("low").alias("least"))
    return links.join(least, "high").select("high", "low", "least")


def _edges(high: str, low: str) -> tuple:
    return F.greatest(high, low).alias("high"), F.least(high, low).alias("low")


def components(links: DataFrame) -> DataFrame:
    """The least node of each linked node's component, as ``node`` and ``component``.

    ``links`` has two columns of node numbers. Each round links all larger
    neighbours of a node to its least neighbour, then all smaller neighbours
    too; links turn into stars around the least nodes in a logarithmic number
    of rounds, and no round holds a node's neighbours in one place.
    """
    a, b = links.columns
    links = checkpointed(links.filter(F.col(a) != F.col(b)).select(*_edges(a, b)).distinct())
    before = None
    while True:
        state = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return links.select(F.col("high").alias("node"), F.col("low").alias("component")).union(
                links.select("low", "low")).distinct()
        before = state
        both = links.select(F.col("high").alias("node"), F.col("low").alias("other")).union(
            links.select("low", "high"))
        least = both.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("least"))
        large = both.join(least, "node").filter("other > node").select(
            F.col("other").alias("high"), F.col("least").alias("low")).distinct()
        own = _stars(large)
        small = own.select("high", F.col("least").alias("low")).union(own.select("low", "least"))
        links = checkpointed(small.filter("high != low").distinct())
