"""Table profiling as distributed aggregations.

Wide per-column statistics are computed in one pass by unpivoting the
columns into (column_name, value) rows and grouping by column_name, so the
number of Spark jobs does not grow with the number of columns. Small
lookups (a table's min and max, the label levels) are single summary rows.
"""

from __future__ import annotations

import math
import re
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from acuity.operators.joins import broadcast_if_small
from acuity.operators.ranking import sorted_positions
from acuity.session import checkpointed

# Each pass of a quantile search cuts an interval of values into so many parts.
PARTS = 1 << 16


def unpivot(df: DataFrame, cols: Sequence[str], value_type: str = "double",
            name: str = "column_name", value: str = "value",
            keep: Sequence[str] = ()) -> DataFrame:
    """One row per input row and column: ``keep`` columns, column name, value cast to a common type."""
    pairs = F.array(*[
        F.struct(F.lit(c).alias(name), F.col(c).cast(value_type).alias(value)) for c in cols
    ])
    return df.select(*keep, F.inline(pairs))


def shape(df: DataFrame, table_name: str) -> DataFrame:
    """One row: table_name, n_rows, n_cols."""
    return df.agg(F.count(F.lit(1)).alias("n_rows")).select(
        F.lit(table_name).alias("table_name"), "n_rows", F.lit(len(df.columns)).alias("n_cols"))


def clean_name(raw: str) -> str:
    """Lower-case snake_case: runs of non-alphanumerics become one underscore."""
    return re.sub(r"[^0-9a-z]+", "_", raw.strip().lower()).strip("_")


def normalize_names(df: DataFrame) -> tuple[DataFrame, list[tuple[int, str, str]]]:
    """Rename every column to its clean name; fails when two clean names collide."""
    mapping = [(i + 1, c, clean_name(c)) for i, c in enumerate(df.columns)]
    seen: dict[str, str] = {}
    for _, raw, clean in mapping:
        if clean in seen:
            raise ValueError(f"columns {seen[clean]!r} and {raw!r} both become {clean!r}")
        seen[clean] = raw
    return df.toDF(*[m[2] for m in mapping]), mapping


def recode(c: Column, mapping: dict, default) -> Column:
    """Map exact values to codes; NULL stays NULL, anything else gets ``default``."""
    out = F.when(c.isNull(), F.lit(None))
    for k, v in mapping.items():
        out = out.when(c == F.lit(k), F.lit(v))
    return out.otherwise(F.lit(default))


def null_counts(df: DataFrame) -> DataFrame:
    """NULLs per column in one aggregate pass: column_name, n_null."""
    agg = df.agg(*[F.count(F.when(F.col(c).isNull(), 1)).alias(c) for c in df.columns])
    return unpivot(agg, df.columns, "long", value="n_null")


def levels(df: DataFrame, *cols: str, name: str = "level") -> DataFrame:
    """Distinct non-null values of label-like columns, as a table with the column ``name``."""
    return df.select(F.explode(F.array(*cols)).alias(name)).dropna().distinct()


def category_levels(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """For each column: level, 0-based level_index in sorted order, n rows.

    Levels are counted first; the (column, level) rows are then numbered by
    one range-partitioned sort, and each column's first position (one row
    per input column) is subtracted, so no column's levels meet in one task.
    """
    counts = checkpointed(unpivot(df, cols, "int", value="level").dropna(subset=["level"])
                          .groupBy("column_name", "level").agg(F.count(F.lit(1)).alias("n")))
    ranked = sorted_positions(counts, [F.col("column_name"), F.col("level")], "_pos")
    starts = ranked.groupBy("column_name").agg(F.min("_pos").alias("_start"))
    # At most len(cols) rows.
    out = ranked.join(F.broadcast(starts), "column_name")
    return out.select("column_name", "level",
                      (F.col("_pos") - F.col("_start")).cast("int").alias("level_index"), "n")


def _narrowed(rows: DataFrame, keys: Sequence[str], intervals: DataFrame, first: bool) -> DataFrame:
    """For each interval, the parts of it that hold the wanted ranks, in the form of ``intervals``.

    The part of a value never falls as the value rises, so counts per part give
    ranks. The ends of an interval lie in different parts: every pass narrows it.
    """
    v, lo, hi = F.col("_v"), F.col("_lo"), F.col("_hi")
    # Halves, as the distance between two doubles may be too large for a double.
    share = F.try_divide(v / 2 - lo / 2, hi / 2 - lo / 2)
    inside = F.least(F.floor(F.coalesce(share, (v > lo).cast("double")) * PARTS), F.lit(PARTS - 1))
    part = F.when(F.isnan(v), PARTS + 1).when(v == math.inf, PARTS).when(v == -math.inf, -1).otherwise(inside)

    small = broadcast_if_small(intervals.withColumnsRenamed({k: f"{k}_of" for k in keys}))
    same = [F.col(k).eqNullSafe(F.col(f"{k}_of")) for k in keys]
    found = rows.join(small, same if first else [*same, v.between(lo, hi)])
    counts = found.groupBy(*keys, F.col("_below").alias("_base"), part.alias("_part")).agg(
        F.count(F.lit(1)).alias("_n"), F.min("_v").alias("_least"), F.max("_v").alias("_most"))
    # At most PARTS rows for each interval.
    earlier = W.partitionBy(*keys, "_base").orderBy("_part").rowsBetween(W.unboundedPreceding, -1)
    start = F.col("_base") + F.coalesce(F.sum("_n").over(earlier), F.lit(0))
    placed = counts.withColumn("_start", start).join(small, [*same, F.col("_base") == F.col("_below")])
    held = F.filter("_ranks", lambda r: (r >= F.col("_start")) & (r < F.col("_start") + F.col("_n")))
    return placed.select(*keys, F.col("_least").alias("_lo"), F.col("_most").alias("_hi"),
                         F.col("_start").alias("_below"), held.alias("_ranks")).filter(F.size("_ranks") > 0)


def exact_quantiles(df: DataFrame, groups: Sequence[str], value: str,
                    probs: Sequence[float]) -> DataFrame:
    """Quantiles by linear interpolation between order statistics (position p*(n-1)).

    The order statistics are searched, not sorted for. Each pass counts the
    values in the parts of an interval and goes on with the parts that hold a
    wanted rank, until all values in them are equal. A pass is one partially
    aggregated count, so neither a group nor its distinct values meet in one task.
    Output: groups, n, and one column ``q<i>`` per probability.
    """
    keys = [f"_g{i}" for i in range(max(len(groups), 1))]
    columns = [F.col(g).alias(k) for g, k in zip(groups, keys)] or [F.lit(0).alias(keys[0])]
    rows = df.select(*columns, F.col(value).cast("double").alias("_v")).filter("_v IS NOT NULL")
    finite = F.when(F.abs("_v") < math.inf, F.col("_v"))
    sizes = checkpointed(rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"), F.min(finite).alias("_lo"), F.max(finite).alias("_hi")))

    places = [(F.col("n") - 1) * F.lit(float(p)) for p in probs]
    ranks = F.array_distinct(F.array(*[f(place) for place in places for f in (F.floor, F.ceil)]))
    intervals = sizes.select(*keys, "_lo", "_hi", F.lit(0).cast("long").alias("_below"), ranks.alias("_ranks"))
    settled, first = [], True
    while first or not intervals.isEmpty():
        step = checkpointed(_narrowed(rows, keys, intervals, first))
        settled.append(step.filter("_lo = _hi"))
        intervals, first = step.filter("_lo < _hi"), False

    # At most two ranks for each probability.
    found = reduce(DataFrame.unionByName, settled).select(*keys, F.explode("_ranks").alias("_rank"), "_lo")
    at = found.groupBy(*keys).agg(F.map_from_entries(F.collect_list(F.struct("_rank", "_lo"))).alias("_at"))
    at = at.withColumnsRenamed({k: f"{k}_of" for k in keys})
    joined = sizes.join(at, [F.col(k).eqNullSafe(F.col(f"{k}_of")) for k in keys])
    quantiles = []
    for i, place in enumerate(places):
        low, high = (F.element_at("_at", f(place)) for f in (F.floor, F.ceil))
        between = F.when(low == high, low).otherwise(low + (high - low) * (place - F.floor(place)))
        quantiles.append(between.alias(f"q{i}"))
    return joined.select(*[F.col(k).alias(g) for k, g in zip(keys, groups)], "n", *quantiles)


def describe(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """count, mean, sample std, min, quartiles, max per column (long form)."""
    long = unpivot(df, cols)
    stats = long.groupBy("column_name").agg(
        F.count("value").alias("count"), F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"), F.min("value").alias("min"),
        F.max("value").alias("max"))
    q = exact_quantiles(long, ["column_name"], "value", [0.25, 0.5, 0.75])
    return stats.join(q, "column_name", "left").select(
        "column_name", "count", "mean", "std", F.col("min").cast("double").alias("min"),
        F.col("q0").alias("q25"), F.col("q1").alias("q50"), F.col("q2").alias("q75"),
        F.col("max").cast("double").alias("max"))


def value_counts(df: DataFrame, col: str) -> DataFrame:
    """Distinct non-null values with counts and rank by count desc, value asc."""
    counts = df.select(F.col(col).alias("value")).dropna().groupBy("value").agg(
        F.count(F.lit(1)).alias("n"))
    ranked = sorted_positions(counts, [F.col("n").desc(), F.col("value").asc()], "rank")
    return ranked.select("value", "n", F.col("rank").cast("int"))


def class_shares(df: DataFrame, label: str) -> DataFrame:
    """Rows per label value and percent of all rows, one decimal (half-even)."""
    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias("n"))
    total = F.sum("n").over(W.partitionBy())
    return counts.select(label, "n", F.bround(F.col("n") * 100.0 / total, 1).alias("pct"))


def split_by_cardinality(df: DataFrame, max_qualitative: int = 8) -> DataFrame:
    """Distinct values per column (a NULL counts as one more) and the kind it implies."""
    aggs = []
    for c in df.columns:
        aggs.append((F.count_distinct(F.col(c)) + F.max(F.col(c).isNull().cast("int"))).alias(c))
    one = df.agg(*aggs)
    long = unpivot(one, df.columns, "long", value="n_distinct")
    return long.select("column_name", "n_distinct",
                       F.when(F.col("n_distinct") <= max_qualitative, "qualitative")
                       .otherwise("quantitative").alias("kind"))


def _correlation(a: Column, b: Column, skip_nulls: bool) -> Column:
    """Pearson correlation over the rows where both are present; NULL when either is constant."""
    x, y = F.when(b.isNotNull(), a), F.when(a.isNotNull(), b)
    found = F.try_divide(F.covar_pop(a, b), F.stddev_pop(x) * F.stddev_pop(y))
    return found if skip_nulls else F.when(F.count_if(a.isNull() | b.isNull()) == 0, found)


def corr_matrix(df: DataFrame, cols: Sequence[str], skip_nulls: bool = True) -> DataFrame:
    """Pearson correlation of every ordered pair in one aggregate.

    Rows with a NULL in the pair are left out; without ``skip_nulls`` they
    make the pair's correlation NULL.
    """
    aggs = []
    pairs = []
    for i, a in enumerate(cols):
        for b in cols[i:]:
            name = f"_c{len(pairs)}"
            aggs.append(_correlation(F.col(a).cast("double"), F.col(b).cast("double"), skip_nulls).alias(name))
            pairs.append((a, b, name))
    one = df.agg(*aggs)
    cells = []
    for a, b, name in pairs:
        cells.append(F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"),
                              F.col(name).alias("corr")))
        if a != b:
            cells.append(F.struct(F.lit(b).alias("col_a"), F.lit(a).alias("col_b"),
                                  F.col(name).alias("corr")))
    return one.select(F.inline(F.array(*cells)))


def contingency(df: DataFrame, factors: Sequence[str], label: str) -> DataFrame:
    """Counts of every (factor level, label level) seen, zero cells kept."""
    counts = (unpivot(df, factors, "int", name="factor", value="level", keep=[label])
              .groupBy("factor", "level", label).agg(F.count(F.lit(1)).alias("n")))
    seen = counts.select("factor", "level").dropna().distinct()
    # The result has a row for each level of a factor and each label.
    labels = levels(counts, label, name=label).select(label, F.explode(F.array(*map(F.lit, factors))).alias("factor"))
    cells = seen.join(broadcast_if_small(labels), "factor")
    return (cells.join(counts, ["factor", "level", label], "left")
            .select("factor", "level", F.col(label).cast("int").alias(label),
                    F.coalesce("n", F.lit(0)).cast("long").alias("n")))


def contingency_shares(df: DataFrame, factors: Sequence[str], label: str) -> DataFrame:
    """Mosaic numbers: a level's share of rows and the label split inside the level."""
    c = contingency(df, factors, label)
    level_n = F.sum("n").over(W.partitionBy("factor", "level"))
    factor_n = F.sum("n").over(W.partitionBy("factor"))
    return c.select("factor", "level", label, "n",
                    (level_n / factor_n).alias("level_share"),
                    (F.col("n") / level_n).alias("cell_share"))


def box_bounds(df: DataFrame, by: str, value: str) -> DataFrame:
    """Per group: q1, median, q3 and the 1.5 IQR fences."""
    q = exact_quantiles(df, [by], value, [0.25, 0.5, 0.75])
    iqr = F.col("q2") - F.col("q0")
    return q.select(by, F.col("q0").alias("q1"), F.col("q1").alias("median"),
                    F.col("q2").alias("q3"), iqr.alias("iqr"),
                    (F.col("q0") - 1.5 * iqr).alias("fence_lo"),
                    (F.col("q2") + 1.5 * iqr).alias("fence_hi"))


def box_stats(df: DataFrame, by: str, value: str) -> DataFrame:
    """Quartiles, whisker ends inside the fences and outlier count per group."""
    bounds = box_bounds(df, by, value)
    j = df.select(by, value).join(broadcast_if_small(bounds), by)
    v = F.col(value)
    inside = (v >= F.col("fence_lo")) & (v <= F.col("fence_hi"))
    agg = j.groupBy(by).agg(
        F.min(F.when(inside, v)).cast("double").alias("whisker_low"),
        F.max(F.when(inside, v)).cast("double").alias("whisker_high"),
        F.count(F.when(v.isNotNull() & ~inside, 1)).alias("n_outliers"))
    return bounds.join(agg, by).select(by, "q1", "median", "q3", "whisker_low",
                                       "whisker_high", "n_outliers")


def box_outliers(df: DataFrame, by: str, value: str) -> DataFrame:
    """Input rows whose value lies outside their group's 1.5 IQR fences."""
    bounds = box_bounds(df, by, value).select(by, "fence_lo", "fence_hi")
    j = df.join(broadcast_if_small(bounds), by)
    v = F.col(value)
    return j.filter((v < F.col("fence_lo")) | (v > F.col("fence_hi"))).select(*df.columns)


def _min_max(df: DataFrame, col: str) -> tuple[float, float]:
    r = df.agg(F.min(col).cast("double"), F.max(col).cast("double")).first()
    return r[0], r[1]


def bin_of(c: Column, lo: float, hi: float, bins: int) -> Column:
    """Equal-width bin 0..bins-1 of [lo, hi]: bin i begins at ``lo + i * width``; the last one includes hi.

    The quotient can be off by one next to an edge, so it is compared with the edges themselves.
    """
    width = (hi - lo) / bins if hi > lo else 1.0
    v = c.cast("double")
    near = F.floor((v - F.lit(lo)) / F.lit(width))
    exact = (F.when(v < F.lit(lo) + near * F.lit(width), near - 1)
             .when(v >= F.lit(lo) + (near + 1) * F.lit(width), near + 1).otherwise(near))
    return F.greatest(F.least(exact, F.lit(bins - 1)), F.lit(0)).cast("int") if hi > lo else F.when(v.isNotNull(), 0)


def histogram(df: DataFrame, col: str, bins: int = 20) -> DataFrame:
    """Equal-width histogram between min and max, empty bins kept."""
    lo, hi = _min_max(df, col)
    spark = df.sparkSession
    if lo is None:
        return spark.createDataFrame([], "bin int, bin_lo double, bin_hi double, n bigint")
    width = (hi - lo) / bins
    counts = (df.filter(F.col(col).isNotNull())
              .groupBy(bin_of(F.col(col), lo, hi, bins).alias("bin"))
              .agg(F.count(F.lit(1)).alias("n")))
    grid = spark.range(bins).select(F.col("id").cast("int").alias("bin"))
    return (grid.join(F.broadcast(counts), "bin", "left")
            .select("bin", (F.lit(lo) + F.col("bin") * F.lit(width)).alias("bin_lo"),
                    (F.lit(lo) + (F.col("bin") + 1) * F.lit(width)).alias("bin_hi"),
                    F.coalesce("n", F.lit(0)).cast("long").alias("n")))


def kde_grid(df: DataFrame, col: str, points: int = 200) -> DataFrame:
    """Gaussian kernel density on an even grid from min to max (Scott's bandwidth).

    Values are reduced to (value, count) first; each distinct value adds its
    kernel to every grid point, and the sums are partial aggregates.
    """
    v = F.col(col).cast("double")
    s = df.agg(F.count(v).alias("n"), F.stddev_samp(v).alias("sd"), F.min(v).alias("lo"),
               F.max(v).alias("hi")).first()
    n, sd, lo, hi = s["n"], s["sd"], s["lo"], s["hi"]
    spark = df.sparkSession
    if not n or sd is None or sd == 0:
        return spark.createDataFrame([], "point int, x double, density double")
    h = sd * n ** (-0.2)
    step = (hi - lo) / (points - 1)
    grid = F.array(*[F.struct(F.lit(i).alias("point"), F.lit(lo + i * step).alias("x"))
                     for i in range(points)])
    vc = df.filter(v.isNotNull()).groupBy(v.alias("v")).agg(F.count(F.lit(1)).alias("c"))
    z = (F.col("x") - F.col("v")) / F.lit(h)
    contrib = vc.select("v", "c", F.inline(grid)).select(
        "point", "x", (F.col("c") * F.exp(-z * z / 2)).alias("k"))
    norm = 1.0 / (n * h * math.sqrt(2 * math.pi))
    return contrib.groupBy("point", "x").agg((F.sum("k") * F.lit(norm)).alias("density")) \
        .select(F.col("point").cast("int"), "x", "density")


def pair_bins(df: DataFrame, cols: Sequence[str], bins: int = 10) -> DataFrame:
    """2-D equal-width bin counts for every unordered column pair (non-empty cells)."""
    r = df.agg(*[F.min(F.col(c).cast("double")).alias(f"lo_{c}") for c in cols],
               *[F.max(F.col(c).cast("double")).alias(f"hi_{c}") for c in cols]).first()
    binned = df.select(*[bin_of(F.col(c), r[f"lo_{c}"], r[f"hi_{c}"], bins).alias(c)
                         for c in cols])
    cells = [F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"),
                      F.col(a).alias("bin_a"), F.col(b).alias("bin_b"))
             for i, a in enumerate(cols) for b in cols[i + 1:]]
    long = binned.select(F.inline(F.array(*cells))).dropna(subset=["bin_a", "bin_b"])
    return long.groupBy("col_a", "col_b", "bin_a", "bin_b").agg(F.count(F.lit(1)).alias("n"))


def compare_groups(df: DataFrame, group: str, first, second, measures: dict[str, Column]
                   ) -> DataFrame:
    """Per measure: count, mean, sample std of two groups and the mean difference."""
    long = df.select(F.col(group).alias("_g"), F.inline(F.array(*[
        F.struct(F.lit(m).alias("measure"), e.cast("double").alias("v"))
        for m, e in measures.items()])))
    g1, g2 = F.col("_g") == F.lit(first), F.col("_g") == F.lit(second)
    v = F.col("v")
    return long.groupBy("measure").agg(
        F.count(F.when(g1, v)).alias("n_1"), F.avg(F.when(g1, v)).alias("mean_1"),
        F.stddev_samp(F.when(g1, v)).alias("std_1"),
        F.count(F.when(g2, v)).alias("n_2"), F.avg(F.when(g2, v)).alias("mean_2"),
        F.stddev_samp(F.when(g2, v)).alias("std_2"),
    ).withColumn("diff", F.col("mean_1") - F.col("mean_2"))


def head(df: DataFrame, n: int, order: Sequence[Column]) -> DataFrame:
    """First ``n`` rows under a stated order (a top-k, not a full sort)."""
    return df.orderBy(*order).limit(n)
