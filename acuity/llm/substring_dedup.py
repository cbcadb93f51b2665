"""Remove passages that occur more than once anywhere in the corpus.

Seed and extend: every window of ``length`` words has one winnowed anchor, the
least hash among its short word runs. Neighbouring windows with one anchor form
a stretch. Stretches are joined on their anchors; equal ones are repeats as a
whole, and for the others only the windows around the shared anchor are
compared. The repeated windows of a document merge into maximal passages.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from acuity.llm.words import BASE, INVERSE, encoded, gram_keys, mix, powers, sliding_min, word_keys, word_spans
from acuity.operators.joins import BROADCAST_MAX_ROWS, broadcast_if_small, has_at_most
from acuity.session import checkpointed, shared_path

LENGTH = 35
SEED = 8  # words in an anchor
LOW = np.uint64(0xFFFFFFFF)

STRETCHES = "row long, start int, windows int, anchor long, content long, inner boolean"


def stretches(text: str | None, length: int, seed: int) -> tuple[np.ndarray, ...]:
    """First window, number of windows, anchor, content hash and whether the anchor occurs twice."""
    keys = word_keys(encoded(text))
    windows = gram_keys(keys, length)
    if not len(windows):
        return (np.empty(0, np.int64),) * 5
    seeds = gram_keys(keys, seed)
    order = (seeds & ~LOW) | (LOW - np.arange(len(seeds), dtype=np.uint64))
    place = (LOW - (sliding_min(order, length - seed + 1) & LOW)).astype(np.int64)
    anchor = seeds[place]
    start = np.flatnonzero(np.append(True, anchor[1:] != anchor[:-1]))
    end = np.append(start[1:], len(anchor))
    content = np.add.reduceat(windows * powers(BASE, len(windows)), start) * powers(INVERSE, len(windows))[start]
    content = mix(content + (end - start).astype(np.uint64))
    return start, end - start, anchor[start].view(np.int64), content.view(np.int64), place[start] != place[end - 1]


def find_stretches(rows: DataFrame, length: int, seed: int) -> DataFrame:
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = [pa.int64(), pa.int32(), pa.int32(), pa.int64(), pa.int64(), pa.bool_()]
        names = ["row", "start", "windows", "anchor", "content", "inner"]
        for batch in batches:
            ids = batch["row"].to_numpy()
            found = [stretches(t, length, seed) for t in batch["text"].to_pylist()]
            if found:
                row = np.repeat(ids, [len(f[0]) for f in found])
                columns = [row, *(np.concatenate(c) for c in zip(*found))]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c.astype(t.to_pandas_dtype())) for c, t in zip(columns, types)], names)

    return rows.select("row", "text").mapInArrow(find, STRETCHES)


def window_hashes(rows: DataFrame, wanted: DataFrame, length: int) -> DataFrame:
    """Hash of each window in the ``wanted`` stretches (``row``, ``start``, ``windows``, ``uses``)."""
    lists = wanted.groupBy("row").agg(F.collect_list(F.struct("start", "windows", "uses")).alias("parts"))
    texts = rows.join(broadcast_if_small(wanted.select("row").distinct()), "row", "left_semi")
    kind = "row long, at int, uses int, window long"

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, text, parts in zip(*(batch[c].to_pylist() for c in ("row", "text", "parts"))):
                windows = gram_keys(word_keys(encoded(text)), length)
                at = np.concatenate([np.arange(p["start"], p["start"] + p["windows"]) for p in parts])
                uses = np.repeat([p["uses"] for p in parts], [p["windows"] for p in parts])
                columns = [np.full(len(at), row), at.astype(np.int32), uses.astype(np.int32),
                           windows[at].view(np.int64)]
                yield pa.RecordBatch.from_arrays([*map(pa.array, columns)], ["row", "at", "uses", "window"])

    return texts.join(lists, "row").select("row", "text", "parts").mapInArrow(hashed, kind)


def repeated_passages(rows: DataFrame, length: int = LENGTH, seed: int = SEED) -> DataFrame:
    """Word ranges (``row``, ``first``, ``last``) covered by windows that occur more than once.

    ``rows`` has a ``row`` number and a ``text``; rows with one number must have one text.
    """
    path = shared_path(rows.sparkSession, "stretches", unique=True)
    find_stretches(rows, length, seed).write.parquet(path)
    found = rows.sparkSession.read.parquet(path)
    seeds = (found.groupBy("anchor").agg(F.count(F.lit(1)).alias("uses"), F.max("inner").alias("inner"))
             .filter("uses > 1 OR inner").select("anchor"))
    shared = checkpointed(found.join(seeds, "anchor", "left_semi"))

    kinds = checkpointed(shared.groupBy("anchor", "content").agg(
        F.count(F.lit(1)).alias("uses"), F.max("inner").alias("inner"),
        F.min(F.struct("row", "start", "windows")).alias("first")))
    mixed = (kinds.groupBy("anchor").agg(F.count(F.lit(1)).alias("kinds"), F.max("inner").alias("inner"))
             .filter("kinds > 1 OR inner").select("anchor"))
    wanted = checkpointed(kinds.join(mixed, "anchor", "left_semi").select(
        "first.*", F.least("uses", F.lit(2)).cast("int").alias("uses")))
    windows = checkpointed(window_hashes(rows, wanted, length))
    twice = windows.groupBy("window").agg(F.sum("uses").alias("n")).filter("n > 1").select("window")

    whole = shared.join(kinds.filter("uses > 1").select("anchor", "content"), ["anchor", "content"], "left_semi")
    parts = windows.filter("uses = 1").join(twice, "window", "left_semi")
    return whole.select("row", F.col("start").alias("first"), F.expr(f"start + windows + {length - 2}").alias("last")).union(
        parts.select("row", "at", F.expr(f"at + {length - 1}")))


def cut_text(text: str | None, passages: list) -> tuple[str, int, int]:
    """The text without the words in ``passages``, its number of words before, and of those cut."""
    data = encoded(text)
    starts, _ = word_spans(data)
    steps = np.zeros(len(starts) + 1, np.int64)
    if passages:
        np.add.at(steps, [p["first"] for p in passages], 1)
        np.add.at(steps, [p["last"] + 1 for p in passages], -1)
    gone = np.concatenate([[False], np.cumsum(steps[:-1]) > 0, [False]])
    edges = np.flatnonzero(gone[1:] != gone[:-1])
    bounds = np.append(starts, len(data))
    kept, at = [], 0
    for first, after in zip(edges[0::2], edges[1::2]):
        kept.append(data[at : bounds[first]])
        at = bounds[after]
    kept.append(data[at:])
    return b"".join(kept).decode("utf-8", "surrogatepass"), len(starts), int(gone.sum())


def remove_repeats(docs: DataFrame, length: int = LENGTH, seed: int = SEED) -> DataFrame:
    """Cut every passage of ``length`` words or more that occurs again, in the same document or another.

    Words are compared as they are written. Every occurrence goes, and what
    lies between stays as it was, white space included. Returns the columns of
    ``docs`` with the new ``text``, and ``n_words`` and ``n_removed``. NULL and
    short texts stay as they are (a NULL text has 0 words); rows that repeat
    an id and its text repeat each other; an empty table gives an empty result.
    """
    inner = [f"c{i}" for i in range(len(docs.columns))]
    text = inner[docs.columns.index("text")]
    key = F.xxhash64(docs["doc_id"], docs["text"]).alias("row")
    rows = docs.select(key, docs["text"])
    found = repeated_passages(rows, length, seed)
    lists = checkpointed(found.groupBy("row").agg(
        F.collect_list(F.struct("first", "last")).alias("passages")))

    whole = docs.select("*", key).toDF(*inner, "row")
    none = F.lit(None).cast(lists.schema["passages"].dataType).alias("passages")
    if has_at_most(lists, BROADCAST_MAX_ROWS):  # then only documents with repeats are shuffled
        ids = F.broadcast(lists.select("row"))
        marked = whole.join(ids, "row", "left_semi").join(lists, "row").select(*inner, "passages").union(
            whole.join(ids, "row", "left_anti").select(*inner, none))
    else:
        marked = whole.join(lists, "row", "left").select(*inner, "passages")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at = inner.index(text)
        for batch in batches:
            texts = batch[text].to_pylist()
            results = [cut_text(t, p) for t, p in zip(texts, batch["passages"].to_pylist())]
            arrays = [batch[name] for name in inner]
            arrays[at] = pa.array([t and r[0] for t, r in zip(texts, results)], pa.string())
            arrays += [pa.array([r[i] for r in results], pa.int64()) for i in (1, 2)]
            yield pa.RecordBatch.from_arrays(arrays, [*inner, "n_words", "n_removed"])

    fields = [T.StructField(n, marked.schema[n].dataType) for n in inner]
    counts = [T.StructField(n, T.LongType()) for n in ("n_words", "n_removed")]
    return marked.mapInArrow(cut, T.StructType(fields + counts)).toDF(*docs.columns, "n_words", "n_removed")
