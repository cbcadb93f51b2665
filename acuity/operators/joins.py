"""Join strategies for a keyed dimension (one row per key) against a large fact table.

The cohort holds at most one row per patient, while the measurement stream
is large and skewed (one patient may hold a third of all rows). Two plans:

* the dimension is proven small (a bounded count, not an estimate): broadcast
  it, so facts are joined, filtered and partially aggregated map-side and only
  per-task partial results are shuffled;
* otherwise split by key heat: keys with more fact rows than ``hot_rows`` are
  few by construction (at most total/hot_rows of them), so their dimension rows
  are broadcast; all other keys take a shuffled sort-merge join where no single
  key can overload a task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A dimension up to this many rows is broadcast (about 40 bytes per cohort row).
BROADCAST_MAX_ROWS = 2_000_000
# A key with more fact rows than this is routed through the broadcast branch.
HOT_KEY_ROWS = 5_000_000


def has_at_most(df: DataFrame, max_rows: int) -> bool:
    """True when ``df`` has at most ``max_rows`` rows; each task sends one count."""
    return df.count() <= max_rows


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``broadcast(df)`` when its row count is proven to be at most ``max_rows``."""
    return F.broadcast(df) if has_at_most(df, max_rows) else df


def within(df: DataFrame, grid: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of ``df`` whose ``keys`` occur in ``grid``, a small table built from a known list.

    The result has at most as many key combinations as ``grid`` has rows, so
    a per-key aggregate of it is proven small enough to broadcast.
    """
    return df.join(F.broadcast(grid), keys, "left_semi")


def hot_keys(facts: DataFrame, key: str, hot_rows: int = HOT_KEY_ROWS) -> DataFrame:
    """Keys with more than ``hot_rows`` fact rows (at most total/hot_rows keys).

    Counted with map-side partial aggregation, so only (key, partial count)
    pairs are shuffled.
    """
    return (facts.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
            .filter(F.col("_n") > hot_rows).select(key))


def join_dimension(
    dim: DataFrame,
    facts: DataFrame,
    key: str,
    condition: Column | None = None,
    small: bool | None = None,
    broadcast_max_rows: int = BROADCAST_MAX_ROWS,
    hot_rows: int = HOT_KEY_ROWS,
) -> DataFrame:
    """Inner join of a one-row-per-key dimension with facts on ``key``.

    ``condition`` is an extra predicate over the joined columns (for example a
    time window relative to the dimension's anchor); it is evaluated inside
    the join, before anything is shuffled on the broadcast path. ``small``
    passes a size decision already made for ``dim`` (or for a table it was
    derived from without growing); when None the size is checked here.
    """
    if small is None:
        small = has_at_most(dim, broadcast_max_rows)
    if small:
        return _join(F.broadcast(dim), facts, key, condition)
    hot = hot_keys(facts, key, hot_rows)
    # The hot set is bounded by total/hot_rows keys, so broadcasting it is safe.
    hot_b = F.broadcast(hot)
    hot_dim = dim.join(hot_b, key, "left_semi")
    hot_part = _join(F.broadcast(hot_dim), facts.join(hot_b, key, "left_semi"), key, condition)
    cold_part = _join(dim.join(hot_b, key, "left_anti"), facts.join(hot_b, key, "left_anti"),
                      key, condition)
    return hot_part.unionByName(cold_part)


def _join(dim: DataFrame, facts: DataFrame, key: str, condition: Column | None) -> DataFrame:
    joined = dim.join(facts, key, "inner")
    return joined.filter(condition) if condition is not None else joined
