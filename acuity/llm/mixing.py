"""Mix sources to target weights by hash thresholds, without sorting documents.

Every document has a fixed place on a hash line. Sizes are summed per source
and hash bucket; the bucket in which a source's budget ends is opened and
summed again at a finer step, until it holds one place. Documents below that
place are taken, those above are not.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from acuity.operators.joins import has_at_most
from acuity.operators.ranking import sorted_positions
from acuity.session import checkpointed

WEIGHTS = (5.0, 2.0, 1.0)
STEP_BITS = 12
STEPS = 5  # places are STEP_BITS * STEPS = 60 bits wide
BROADCAST_SOURCES = 100_000


def word_count(text: Column) -> Column:
    """Words separated by blanks, tabs, line feeds, form feeds or carriage returns; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """Words to take from each source (``source``, ``source_size``).

    ``share`` times all words are dealt out by weight, the weights repeating
    over the sources in code-point order, NULL last. No source gives more than
    ``most`` times its size; what is over goes to the others by weight.
    """
    ranked = sorted_positions(sizes, [F.col("source").asc_nulls_last()], "position")
    turn = F.pmod(F.col("position") - 1, F.lit(len(weights))).cast("int")
    weight = F.element_at(F.array(*map(F.lit, weights)), turn + 1)
    sources = checkpointed(ranked.select("source", "source_size", weight.alias("weight")))
    budget = share * (sources.agg(F.sum("source_size")).first()[0] or 0)

    level, full = 0.0, -1
    while True:  # each round fills at least one more source, and few rounds fill all that fill
        over = F.col("weight") * level > most * F.col("source_size")
        now, held, free = sources.agg(
            F.count_if(over),
            F.coalesce(F.sum(F.when(over, F.col("source_size"))), F.lit(0)),
            F.coalesce(F.sum(F.when(~over, F.col("weight"))), F.lit(0.0)),
        ).first()
        if now == full or not free:
            break
        full, level = now, (budget - most * held) / free
    target = F.least(F.col("weight") * F.lit(level), most * F.col("source_size"))
    return sources.select("source", "source_size", target.alias("target"))


def _place(seed: int) -> Column:
    """A document's place on the hash line, fixed by its id and text."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text"), 64 - STEP_BITS * STEPS)


def source_thresholds(
    sized: DataFrame, weights: Sequence[float], share: float, most: float
) -> DataFrame:
    """One row per source of ``sized`` (``source``, ``size``, ``place``): its target and how to meet it.

    Documents of the source ``of`` are taken ``repeats`` times, those below the
    place ``edge`` once more, and those on it in the ratio ``last`` to ``held``.
    """
    totals = checkpointed(sized.groupBy("source").agg(F.sum("size").alias("source_size")))
    small = F.broadcast if has_at_most(totals, BROADCAST_SOURCES) else (lambda df: df)
    words = F.round("target").cast("long")
    repeats = F.when(F.col("source_size") > 0, F.expr("cast(round(target) AS long) div source_size")).otherwise(0)
    targets = checkpointed(source_targets(totals, weights, share, most).select(
        F.col("source").alias("of"), "source_size", "target", repeats.cast("long").alias("repeats"),
        (words - repeats * F.col("source_size")).cast("long").alias("rest")))

    edge = targets.select("of", "rest", F.lit(0).cast("long").alias("edge"))
    for step in range(STEPS):
        left = STEP_BITS * (STEPS - 1 - step)
        inside = F.shiftright("place", left + STEP_BITS) == F.col("edge")
        buckets = (sized.join(small(edge), F.col("source").eqNullSafe(F.col("of")) & inside)
                   .groupBy("of", "rest", F.shiftright("place", left).alias("edge"))
                   .agg(F.sum("size").alias("held")))
        upto = F.sum("held").over(W.partitionBy("of").orderBy("edge"))
        edge = (buckets.withColumn("upto", upto)
                .filter("upto > rest and upto - held <= rest")
                .select("of", (F.col("rest") - F.col("upto") + F.col("held")).alias("rest"), "edge", "held"))

    ends = edge.select(F.col("of").alias("edge_of"), F.col("rest").alias("last"), "edge", "held")
    same = F.col("of").eqNullSafe(F.col("edge_of"))
    return small(checkpointed(targets.join(small(ends), same, "left").drop("edge_of", "rest")))


def _taken() -> Column:
    once_more = (F.when(F.col("place") < F.col("edge"), F.col("size"))
                 .when(F.col("place") == F.col("edge"), F.floor(F.col("size") * F.col("last") / F.col("held")))
                 .otherwise(0))
    return (F.col("repeats") * F.col("size") + once_more).cast("long")


def mix_sources(
    docs: DataFrame,
    weights: Sequence[float] = WEIGHTS,
    share: float = 1.5,
    most: float = 2.0,
    seed: int = 0,
) -> DataFrame:
    """How many words the mix takes of each document (``doc_id``, ``text``, ``source``).

    Returns ``doc_id``, ``size`` in words, ``source_size``, the source's
    ``target`` and ``taken``: whole repeats of the document plus, for documents
    below the source's threshold, one more. The one document at the threshold
    gives only its first words, so a source misses its target by a rounding
    error. Equal rows share one place on the hash line and are cut alike. A NULL
    source is a source of its own; empty texts have size 0 and give nothing.
    """
    sized = checkpointed(docs.select(
        "doc_id", "source", word_count(F.col("text")).alias("size"), _place(seed).alias("place")))
    plan = source_thresholds(sized, weights, share, most)
    return sized.join(plan, F.col("source").eqNullSafe(F.col("of"))).select(
        "doc_id", "size", "source_size", "target", _taken().alias("taken"))


def draw_mix(
    docs: DataFrame,
    weights: Sequence[float] = WEIGHTS,
    share: float = 1.5,
    most: float = 2.0,
    seed: int = 0,
) -> DataFrame:
    """The mixed documents themselves, with all their columns.

    A document taken twice comes in two rows. Documents are drawn whole: the one
    at its source's threshold is taken if that comes nearer to the target than
    leaving it out. Documents without words are not drawn.
    """
    sized = docs.select(F.struct(*docs.columns).alias("document"), F.col("source").alias("source"),
                        word_count(F.col("text")).alias("size"), _place(seed).alias("place"))
    plan = source_thresholds(checkpointed(sized.select("source", "size", "place")), weights, share, most)
    once_more = (F.when(F.col("place") < F.col("edge"), 1)
                 .when((F.col("place") == F.col("edge")) & (2 * F.col("last") >= F.col("held")), 1)
                 .otherwise(0))
    drawn = (sized.join(plan, F.col("source").eqNullSafe(F.col("of")))
             .select("document", "size", (F.col("repeats") + once_more).alias("times"))
             .filter("size > 0 AND times > 0")
             .select("document", F.explode(F.sequence(F.lit(1).cast("long"), "times"))))
    return drawn.select("document.*")
