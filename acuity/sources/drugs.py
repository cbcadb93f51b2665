"""Drug reference loading: typed parsing of unformatted lines, and merging of
several drug sources by priority.

Parsing is a regular expression with one group per field: each group is
extracted and cast with ``try_cast``; a line that does not match, or whose
required field does not cast, goes to the reject output with a reason.
Merging unions the sources and keeps, per key and column, the non-null
value of the highest-priority source, in one aggregation (no chain of joins).
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def parse_lines(lines: DataFrame, pattern: str, fields: Sequence[tuple[str, str, bool]],
                text: str = "line", keep: Sequence[str] = ()) -> tuple[DataFrame, DataFrame]:
    """Split ``lines`` into typed rows and rejects.

    ``fields`` lists (name, Spark type, required) in group order. Returns
    (parsed rows with ``keep`` and the fields, rejects with ``keep``, the line
    and a reason: 'no match' or 'bad <field>').
    """
    matched = F.col(text).rlike(pattern)
    typed = {}
    for i, (name, dtype, _) in enumerate(fields, start=1):
        raw = F.nullif(F.trim(F.regexp_extract(F.col(text), pattern, i)), F.lit(""))
        typed[name] = raw.try_cast(dtype)
        typed[f"_raw_{name}"] = raw
    df = lines.select(*keep, text, matched.alias("_match"),
                      *[v.alias(k) for k, v in typed.items()])
    reason = F.when(F.col(text).isNull() | ~F.col("_match"), F.lit("no match"))
    for name, _, required in fields:
        bad = F.col(name).isNull() & (F.lit(required) | F.col(f"_raw_{name}").isNotNull())
        reason = reason.when(bad, F.lit(f"bad {name}"))
    df = df.withColumn("reason", reason)
    good = df.filter(F.col("reason").isNull()).select(*keep, *[f[0] for f in fields])
    rejects = df.filter(F.col("reason").isNotNull()).select(*keep, text, "reason")
    return good, rejects


def coalesce_sources(sources: Sequence[tuple[str, DataFrame]], key: str,
                     cols: Sequence[str]) -> DataFrame:
    """One row per key: each column from the first source (in list order) that has it.

    Adds ``<col>_source`` naming the source each value came from.
    """
    parts = []
    for prio, (name, df) in enumerate(sources):
        present = set(df.columns)
        parts.append(df.select(
            key, F.lit(prio).alias("_prio"), F.lit(name).alias("_src"),
            *[(F.col(c) if c in present else F.lit(None)).alias(c) for c in cols]))
    union = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    aggs = []
    for c in cols:
        has = F.col(c).isNotNull()
        pick = F.when(has, F.struct(F.col("_prio"), F.col(c).alias("v"), F.col("_src").alias("s")))
        aggs.append(F.min(pick).alias(f"_{c}"))
    merged = union.groupBy(key).agg(*aggs)
    out = [key]
    for c in cols:
        out += [F.col(f"_{c}.v").alias(c), F.col(f"_{c}.s").alias(f"{c}_source")]
    return merged.select(*out)
