"""Near-duplicate documents by MinHash bands and odd sketches.

A document's MinHash samples are folded into a bitmap in which each sample
flips one bit. The number of bits in which two bitmaps differ tells high
similarities apart precisely, so that few of the pairs that share a band reach
the comparison of full shingle sets.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from acuity.llm.components import components
from acuity.llm.words import BASE, encoded, gram_keys, mix, seeds, word_keys
from acuity.operators.joins import broadcast_if_small
from acuity.session import checkpointed

SHINGLE = 5
PERCENT = 80
SAMPLES = 128
SKETCH_WORDS = 8  # 64 bits each
FEW = 16  # nodes outside a crowd's largest part that are paired with all others
USUAL = 0.05  # share of a crowd in which a difference from the centre counts as usual
MISSED = 1e-6  # greatest chance that a pair at the limit shares no band
FACTORS = seeds(SAMPLES, 1) | np.uint64(1)


def band_rows(percent: int) -> int:
    """Most samples per band with which a pair at the limit still shares a band."""
    alike = percent / 100
    fitting = [r for r in range(1, 17) if (1 - alike**r) ** (SAMPLES // r) <= MISSED]
    return max(fitting, default=1)


def most_odd_bits(percent: int) -> int:
    """Bits in which sketches of a pair at the limit differ at most, but for one pair in millions.

    Each sample that differs flips two bits at most; their number is binomial.
    """
    apart = 1 - percent / 100
    return math.ceil(2 * (SAMPLES * apart + 5.5 * math.sqrt(SAMPLES * apart * (1 - apart))))


def shingle_set(text: str | None, size: int) -> np.ndarray:
    """Sorted distinct hashes of the runs of ``size`` words; a shorter text is one run."""
    keys = word_keys(encoded(text), fold=True)
    return np.unique(gram_keys(keys, min(size, len(keys)))) if len(keys) else keys


def sample(shingles: np.ndarray) -> np.ndarray:
    """The least value of the set under each of the fixed permutations."""
    least = np.full(SAMPLES, np.iinfo(np.uint64).max)
    for at in range(0, len(shingles), 4096):
        np.minimum(least, (shingles[at : at + 4096, None] * FACTORS).min(axis=0), out=least)
    return least


def odd_sketch(samples: np.ndarray) -> np.ndarray:
    bits = 64 * SKETCH_WORDS
    place = (mix(samples + np.arange(SAMPLES, dtype=np.uint64)) % np.uint64(bits)).astype(np.int64)
    odd = np.bincount(place, minlength=bits) & 1
    return np.packbits(odd.astype(bool)).view(np.int64)


def band_keys(samples: np.ndarray, rows: int) -> np.ndarray:
    bands = SAMPLES // rows
    parts = samples[: bands * rows].reshape(bands, rows)
    total = np.arange(bands, dtype=np.uint64)
    for i in range(rows):
        total = mix(total * np.uint64(BASE) + parts[:, i])
    return total.view(np.int64)


def signatures(docs: DataFrame, size: int, rows: int) -> DataFrame:
    """Set size, two hashes of the whole set, band keys and sketch of each document."""
    kind = ("doc_id long, n_shingles long, set_a long, set_b long, "
            "bands array<long>, sketch array<long>")

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for text in batch["text"].to_pylist():
                shingles = shingle_set(text, size)
                samples = sample(shingles)
                whole = np.array([shingles.sum(), mix(shingles).sum()], np.uint64).view(np.int64)
                found.append((len(shingles), *whole.tolist(), band_keys(samples, rows), odd_sketch(samples)))
            if found:
                columns = list(zip(*found))
                arrays = [batch["doc_id"], *(pa.array(c, pa.int64()) for c in columns[:3]),
                          *(pa.array(c, pa.list_(pa.int64())) for c in columns[3:])]
                yield pa.RecordBatch.from_arrays(
                    arrays, ["doc_id", "n_shingles", "set_a", "set_b", "bands", "sketch"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(sign, kind)


def shingle_sets(docs: DataFrame, size: int) -> DataFrame:
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shingle_set(t, size).view(np.int64) for t in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch["node"], pa.array(found, pa.list_(pa.int64()))], ["node", "shingles"])

    return docs.mapInArrow(sets, "node long, shingles array<long>")


def odd_bits(a: str, b: str) -> Column:
    """Number of bits in which two sketches differ."""
    words = [F.bit_count(F.col(a)[i].bitwiseXOR(F.col(b)[i])) for i in range(SKETCH_WORDS)]
    return sum(words[1:], words[0])


def full_sets(nodes: DataFrame, docs: DataFrame, size: int) -> DataFrame:
    """The shingle sets of the documents named in the columns of ``nodes``."""
    first, second = nodes.columns
    wanted = checkpointed(nodes.select(F.col(first).alias("node")).union(nodes.select(second)).distinct())
    texts = docs.select(F.col("doc_id").cast("long").alias("node"), "text")
    return checkpointed(shingle_sets(texts.join(broadcast_if_small(wanted), "node", "left_semi"), size))


def linked(pairs: DataFrame, classes: DataFrame, docs: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs ``a``, ``b`` that are similar enough; full sets are read only where sketches are near."""
    known = classes.select("node", "n_shingles", "sketch")
    near = checkpointed(
        pairs.join(known.toDF("a", "n_a", "sketch_a"), "a").join(known.toDF("b", "n_b", "sketch_b"), "b")
        .filter(100 * F.least("n_a", "n_b") >= percent * F.greatest("n_a", "n_b"))
        .filter(odd_bits("sketch_a", "sketch_b") <= most_odd_bits(percent)).select("a", "b", "n_a", "n_b"))
    sets = full_sets(near.select("a", "b"), docs, size)
    shared = F.size(F.array_intersect("set_a", "set_b"))
    both = near.join(sets.toDF("a", "set_a"), "a").join(sets.toDF("b", "set_b"), "b")
    return checkpointed(both.filter(100 * shared >= percent * (F.col("n_a") + F.col("n_b") - shared)).select("a", "b"))


def pairs_with_few(crowds: DataFrame, mains: DataFrame) -> DataFrame:
    """Pairs of the nodes outside a crowd's largest part with the nodes of other parts."""
    left = crowds.join(mains, "centre").filter("part != main").select("centre", F.col("node").alias("a"), F.col("part").alias("own"))
    return left.join(crowds, "centre").filter("part != own").select(
        F.least("a", "node").alias("a"), F.greatest("a", "node").alias("b"))


def usual_differences(nodes: DataFrame) -> DataFrame:
    """For each centre, the differences from it that many nodes of its crowd share, rarest first."""
    sizes = nodes.groupBy("centre").agg(F.count(F.lit(1)).alias("all"))
    often = (nodes.select("centre", F.explode("apart").alias("key")).groupBy("centre", "key")
             .agg(F.count(F.lit(1)).alias("n")).join(sizes, "centre").filter(F.col("n") > USUAL * F.col("all")))
    return often.groupBy("centre").agg(F.sort_array(F.collect_list(F.struct("n", "key")))["key"].alias("usual"))


def search_keys(nodes: DataFrame, percent: int) -> DataFrame:
    """Shingles under which each node of a crowd is found (``index``) and searches (``probe``).

    ``own`` is the node's set, ``common`` the centre's. Two bounds hold for a
    node that is similar to one which the centre is not linked with:

    * With the shingles that the centre lacks put before those that it has,
      both nodes share one of their first ``100 - percent`` percent, plus one.
    * The other node shares about half of the shingles in which this one
      differs from the centre, so one of the first half is among them. In the
      other node's differences, the first one that both share comes no later
      than after ``(100 - percent) / percent`` of its set's size.

    A node is indexed by the bound that needs fewer shingles: the first one
    suits texts made from one template, the second one copies with small edits.
    Differences that few nodes have come first, so that few nodes meet under a key.
    """
    nodes = checkpointed(nodes.withColumn("apart", F.concat(
        F.array_except("own", "common"), F.array_except("common", "own"))))
    nodes = nodes.join(usual_differences(nodes), "centre", "left").withColumn(
        "usual", F.coalesce("usual", F.array().cast("array<long>")))
    apart = F.concat(F.array_except("apart", "usual"), F.array_intersect("usual", "apart"))
    ordered = F.concat(F.array_intersect("apart", "own"), F.array_intersect("own", "common"))
    n_own, n_common, n_apart = (F.size(c).cast("long") for c in ("own", "common", "apart"))
    first = (F.floor(n_own * (100 - percent) / 100) + 1).cast("int")
    shared = F.floor(((100 + percent) * n_apart + (100 - percent) * (n_common - n_own)) / (2 * (100 + percent)))
    half = (n_apart - shared).cast("int")
    reach = (F.floor(n_own * (100 - percent) / percent) + 1).cast("int")
    return (nodes.withColumn("apart", apart).withColumn("ordered", F.slice(ordered, F.lit(1), first)).select(
        "centre", "node", "part",
        F.when(half < first, F.slice("apart", F.lit(1), half)).otherwise(F.col("ordered")).alias("index"),
        F.when(F.col("part") != F.col("home"), F.array_union("ordered", F.slice("apart", F.lit(1), reach))).alias("probe")))


def unlinked_pairs(crowds: DataFrame, docs: DataFrame, size: int, percent: int) -> DataFrame:
    """Pairs that may be similar although no link joins their parts yet.

    ``crowds`` holds ``centre``, ``node``, and the ``part`` of the node and that
    of the centre (``home``). With few nodes outside a crowd's largest part,
    these are paired with all others. In larger crowds, nodes are paired when
    they share a search key; those at home are linked already, so only others search.
    """
    mains = checkpointed(
        crowds.groupBy("centre", "part").agg(F.count(F.lit(1)).alias("n")).groupBy("centre")
        .agg(F.max(F.struct("n", "part")).alias("most"), F.sum("n").alias("all"))
        .select("centre", F.col("most.part").alias("main"), (F.col("all") - F.col("most.n")).alias("outside"))
        .filter("outside > 0"))
    few = pairs_with_few(crowds, mains.filter(F.col("outside") <= FEW))

    large = checkpointed(crowds.join(mains.filter(F.col("outside") > FEW).select("centre"), "centre", "left_semi"))
    sets = full_sets(large.select("centre", "node"), docs, size)
    keys = checkpointed(search_keys(
        large.join(sets.toDF("centre", "common"), "centre").join(sets.toDF("node", "own"), "node"), percent))
    left = keys.select("centre", F.col("node").alias("a"), F.col("part").alias("other"), F.explode("probe").alias("key"))
    right = keys.select("centre", F.col("node").alias("b"), "part", F.explode("index").alias("key"))
    met = left.join(right, ["centre", "key"]).filter("part != other").select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
    return few.union(met).distinct()


def near_duplicates(docs: DataFrame, size: int = SHINGLE, percent: int = PERCENT) -> DataFrame:
    """Group documents (``doc_id``, ``text``) linked by similar sets of ``size``-word shingles.

    Two documents are linked when their sets share at least ``percent`` percent
    of their union; the letters A-Z count as a-z. Returns ``doc_id``,
    ``n_shingles``, ``component_id`` (the least id of all documents reachable by
    links) and ``kept``, true for that one document. Equal sets are collapsed
    first. All documents that share a band are compared with one of them, the
    centre; then those that this leaves in different groups are compared with
    each other. A pair's full sets are read only when its sketches are near.
    Texts of any length count in full. Without rows the result is empty. Empty
    and NULL texts link with nothing. Rows that share an id are one node of the graph. Rows
    without an id are not compared: their ``component_id`` is NULL and they are kept.
    """
    rows = band_rows(percent)
    signed = checkpointed(signatures(docs, size, rows))
    same_set = ["n_shingles", "set_a", "set_b"]
    classes = checkpointed(signed.filter("n_shingles > 0 AND doc_id IS NOT NULL").groupBy(*same_set).agg(
        F.min("doc_id").alias("node"), F.first("bands").alias("bands"), F.first("sketch").alias("sketch")))

    keyed = classes.select("node", F.explode("bands").alias("band"))
    crowds = keyed.groupBy("band").agg(F.count(F.lit(1)).alias("crowd")).filter("crowd > 1")
    shared = checkpointed(keyed.join(crowds, "band"))
    # The document that shares bands with most others is the most typical one: it has most links.
    company = shared.groupBy("node").agg(F.sum("crowd").alias("company"))
    centres = (shared.join(company, "node").groupBy("band")
               .agg(F.max(F.struct("company", (-F.col("node")).alias("minus"))).alias("best"))
               .select("band", (-F.col("best.minus")).alias("centre")))
    members = checkpointed(shared.select("band", "node").join(centres, "band"))

    star = checkpointed(members.filter("node != centre").select("centre", "node").distinct())
    links = linked(star.toDF("a", "b"), classes, docs, size, percent)
    parts = components(links)
    crowds = checkpointed(
        star.join(parts, "node", "left").join(parts.toDF("centre", "centre_part"), "centre", "left").select(
            "centre", "node", F.coalesce("component", "node").alias("part"),
            F.coalesce("centre_part", "centre").alias("home")))
    more = linked(unlinked_pairs(crowds, docs, size, percent), classes, docs, size, percent)
    groups = components(links.union(more))

    of_class = classes.select(*same_set, "node").join(groups, "node", "left").select(
        *same_set, F.coalesce("component", "node").alias("component"))
    return signed.join(of_class, same_set, "left").select(
        "doc_id", "n_shingles",
        F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id")).alias("component_id"),
    ).withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))


def drop_near_duplicates(docs: DataFrame, size: int = SHINGLE, percent: int = PERCENT) -> DataFrame:
    """The documents, with all their columns, without all but one row of each near-duplicate group.

    Every row is compared by its own text, also rows that share an id or have
    none. The row with the least id stays; one without an id stays only when its
    group has no other. Texts without words are in no group and stay.
    """
    key = F.xxhash64("doc_id", "text")
    found = near_duplicates(docs.select(key.alias("doc_id"), "text"), size, percent)
    rows = checkpointed(found.filter("n_shingles > 0").select(F.col("doc_id").alias("row"), "component_id"))
    crowds = checkpointed(rows.groupBy("component_id").agg(F.count(F.lit(1)).alias("n")).filter("n > 1"))
    members = checkpointed(rows.join(broadcast_if_small(crowds), "component_id")
                           .groupBy("row", "component_id").agg(F.count(F.lit(1)).alias("uses")))

    by_id = F.struct(F.col("doc_id").isNull().alias("missing"), "doc_id", "row", "uses")
    best = checkpointed(docs.select("doc_id", key.alias("row")).join(broadcast_if_small(members), "row")
                        .groupBy("component_id").agg(F.min(by_id).alias("best")).select("best.row", "best.uses"))
    # Rows that repeat an id and its text share a key, so they are set apart and collapsed.
    single = best.filter("uses = 1").select("row")
    apart = checkpointed(members.select("row").join(single, "row", "left_anti"))
    repeated = checkpointed(best.filter("uses > 1").select("row"))
    whole = docs.select(F.struct(*docs.columns).alias("document"), key.alias("row"))
    once = (whole.join(broadcast_if_small(repeated), "row", "left_semi")
            .groupBy("row").agg(F.min_by("document", F.to_json("document")).alias("document")))
    return (whole.join(broadcast_if_small(apart), "row", "left_anti").select("document")
            .union(once.select("document")).select("document.*"))
