"""Find the phrases of each language whose words occur together more than by chance.

First, every block of text lists its phrases of up to five words as hashes with
their counts. These lists are dealt out by hash and merged into one Misra-Gries
summary per hash range. A summary that outgrows its capacity lowers all counts by
the same amount and drops those that reach zero. Its capacity exceeds the range's
share of all phrases divided by the least count, so the amounts sum to less than
the least count, and every frequent phrase survives. The survivors are marked in
a bitmap of limited size, and a second pass counts exactly what it lets through.

A missing text is empty, a missing language counts as ``und``. Very long texts are
read in blocks that share their last words. Repeated documents count each time. An
empty table gives an empty result, and other columns are not looked at.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from acuity.llm.words import BASE, encoded, mix, word_keys
from acuity.operators.joins import broadcast_if_small
from acuity.session import checkpointed

LONGEST = 5  # words of a phrase
BREAKS = b".,;:!?\n\x0b\x0c\r"  # no phrase goes across these
BLANKS = b" \t"
IS_BREAK = np.isin(np.arange(256), np.frombuffer(BREAKS, np.uint8))
IS_GAP = IS_BREAK | np.isin(np.arange(256), np.frombuffer(BLANKS, np.uint8))
WORD = r"[^\x20\x09-\x0D.,;:!?]+"
GAP = re.compile(rb"[\x20\x09-\x0D.,;:!?]")
NEXT_WORDS = re.compile(rb"(?:[\x20\x09-\x0D.,;:!?]+[^\x20\x09-\x0D.,;:!?]+){0,%d}" % (LONGEST - 1))

BLOCK = 8 << 20  # bytes of text whose phrases are listed at once
RANGE_PHRASES = 16_000_000  # phrases whose hashes fall into one range, as long as there are few enough ranges
MOST_RANGES = 1 << 16
MOST_HELD = 300_000  # phrases that a task adds up before it hands them on
PHRASE = {"lang": pa.string(), "phrase": pa.string(), "words": pa.int32(), "count": pa.int64()}
MOST_BITS = 1 << 28  # of the survivors' bitmap, 32 MB


def text_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[str, bytes, int]]:
    """Texts of one language joined to blocks; phrases that start at or behind the limit are in the next one."""
    held: dict[str, list[bytes]] = {}
    size = 0

    def release() -> Iterator[tuple[str, bytes, int]]:
        for lang, texts in held.items():
            data, at = b"\n".join(texts), 0
            while at < len(data):
                gap = GAP.search(data, at + BLOCK)
                limit = gap.start() if gap else len(data)
                end = NEXT_WORDS.match(data, limit).end()
                yield lang, data[at:end], limit - at
                at = limit
        held.clear()

    for batch in batches:
        for lang, text in zip(batch["lang"].to_pylist(), batch["text"].to_pylist()):
            held.setdefault(lang, []).append(encoded(text))
            size += len(text or "")
            if size >= BLOCK:
                yield from release()
                size = 0
    yield from release()


def phrases(lang: str, data: bytes, limit: int) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """For each number of words: the phrases' hashes, and the bytes where they start and end."""
    gap = np.ones(len(data) + 2, bool)
    codes = np.frombuffer(data, np.uint8)
    gap[1:-1] = IS_GAP[codes]
    edges = np.flatnonzero(gap[1:] != gap[:-1])
    starts, ends = edges[0::2], edges[1::2]
    if not len(starts):
        return
    keys = word_keys(data, fold=True, spans=(starts, ends))
    piece = np.cumsum(IS_BREAK[codes], dtype=np.int32)[starts]
    salt = np.uint64(zlib.crc32(lang.encode()) * 8)
    joined = np.zeros(len(keys) + 1, np.uint64)
    for words in range(1, min(LONGEST, len(keys)) + 1):
        last = words - 1
        joined = joined[: len(keys) - last] * np.uint64(BASE) + keys[last:]
        whole = (piece[: len(keys) - last] == piece[last:]) & (starts[: len(keys) - last] < limit)
        yield words, mix(joined[whole] + salt + np.uint64(words)), starts[: len(keys) - last][whole], ends[last:][whole]


def packed(numbers: np.ndarray) -> bytes:
    """Rising 32-bit numbers as differences, all first bytes, then all second ones and so on, which compress well."""
    steps = np.diff(numbers, prepend=np.uint32(0)).astype("<u4")
    return steps.view(np.uint8).reshape(-1, 4).T.tobytes()


def unpacked(data: bytes) -> np.ndarray:
    steps = np.frombuffer(data, np.uint8).reshape(4, -1).T.copy().view("<u4").ravel()
    return np.cumsum(steps, dtype=np.uint32)


class Summary:
    """Misra-Gries counts of hashes. ``lowered`` is how much any count may be too low."""

    def __init__(self, capacity: int, least: int):
        self.capacity, self.least, self.lowered = capacity, least, 0
        self.keys, self.counts = np.empty(0, np.uint32), np.empty(0, np.int64)
        self.waiting: list[tuple[np.ndarray, np.ndarray]] = []
        self.size = 0  # of what is waiting

    def add(self, keys: np.ndarray, counts: np.ndarray) -> None:
        self.waiting.append((keys, counts))
        self.size += len(keys)
        if self.size > 4 * self.capacity:
            self.merge()

    def merge(self) -> None:
        keys = np.concatenate([self.keys, *(k for k, _ in self.waiting)])
        counts = np.concatenate([self.counts, *(c for _, c in self.waiting)])
        self.waiting, self.size = [], 0
        order = np.argsort(keys)
        keys, counts = keys[order], counts[order]
        first = np.flatnonzero(np.diff(keys, prepend=keys[:1] + np.uint32(1)))
        self.keys, self.counts = keys[first], np.add.reduceat(counts, first) if len(first) else counts
        if len(self.keys) > self.capacity:
            excess = int(-np.partition(-self.counts, self.capacity)[self.capacity])
            # One very common phrase can make a range heavier than its share. Then the summary grows instead.
            if self.lowered + excess < self.least:
                self.lowered += excess
                stay = self.counts > excess
                self.keys, self.counts = self.keys[stay], self.counts[stay] - excess

    def survivors(self) -> np.ndarray:
        self.merge()
        return self.keys[self.counts + self.lowered >= self.least]


def frequent_hashes(docs: DataFrame, total: int, least: int) -> tuple[np.ndarray, int, int]:
    """A bitmap over the leading bits of the phrases' hashes, set for all that may occur ``least`` times.

    ``total`` is the number of words. Also returns how many bits lead, and how many of them name a hash range.
    """
    mass = LONGEST * total
    ranges = min(max(mass // RANGE_PHRASES, 1).bit_length(), MOST_RANGES.bit_length() - 1)
    lead = min(max((8 * mass // least).bit_length(), ranges + 3), MOST_BITS.bit_length() - 1)
    capacity = 2 * (mass >> ranges) // least + 1000

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, data, limit in text_blocks(batches):
            found = [keys for _, keys, _, _ in phrases(lang, data, limit)]
            if not found:
                continue
            keys, counts = np.unique(np.concatenate(found), return_counts=True)
            short = (keys >> np.uint64(32 - ranges)).astype(np.uint32)
            cuts = np.searchsorted(keys, np.arange(1, 1 << ranges, dtype=np.uint64) << np.uint64(64 - ranges))
            rows = []
            for part, (k, c) in enumerate(zip(np.split(short, cuts), np.split(counts, cuts))):
                if len(k):
                    rows.append((part, packed(k[c == 1]), packed(k[c > 1]), c[c > 1].astype("<u4").tobytes()))
            yield pa.RecordBatch.from_arrays(
                [pa.array(column) for column in zip(*rows)], ["part", "once", "more", "counts"])

    def merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        for part, same in groupby(rows, itemgetter(0)):
            summary = Summary(capacity, least)
            for _, once, more, counts in same:
                once = unpacked(once)
                summary.add(once, np.ones(len(once), np.int64))
                summary.add(unpacked(more), np.frombuffer(counts, "<u4").astype(np.int64))
            bits = np.zeros(1 << (lead - ranges), bool)
            bits[summary.survivors() >> np.uint32(32 - lead + ranges)] = True
            yield pa.RecordBatch.from_arrays(
                [pa.array([part]), pa.array([np.packbits(bits, bitorder="little").tobytes()])], ["part", "bits"])

    lists = docs.mapInArrow(listed, "part long, once binary, more binary, counts binary")
    found = lists.repartition("part").sortWithinPartitions("part").mapInArrow(merged, "part long, bits binary")
    size = 1 << (lead - ranges - 3)
    bitmap = np.zeros(1 << (lead - 3), np.uint8)
    for part, bits in found.collect():  # at most MOST_BITS in all
        bitmap[part * size : (part + 1) * size] = np.frombuffer(bits, np.uint8)
    return bitmap, lead, ranges


def count_phrases(docs: DataFrame, total: int, least: int) -> DataFrame:
    """``lang``, ``phrase``, its number of ``words`` and its ``count``, for all that occur ``least`` times.

    Counts travel as one list for each task and hash range, and are added up by
    range. A task tells the phrases that it adds up apart by 64-bit hashes.
    """
    bitmap, lead, ranges = frequent_hashes(docs, total, least)
    shared = docs.sparkSession.sparkContext.broadcast(bitmap)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marks, held = shared.value, {}

        def release() -> pa.RecordBatch:
            lists: dict[int, tuple[list, ...]] = {}
            for key, entry in held.items():
                for values, value in zip(lists.setdefault(key >> (64 - ranges), ([], [], [], [])), entry):
                    values.append(value)
            held.clear()
            columns = [[columns[i] for columns in lists.values()] for i in range(4)]
            return pa.RecordBatch.from_arrays(
                [pa.array(lists, pa.int64()), *[pa.array(c, pa.list_(t)) for c, t in zip(columns, PHRASE.values())]],
                ["part", *PHRASE])

        for lang, data, limit in text_blocks(batches):
            for words, keys, starts, ends in phrases(lang, data, limit):
                place = keys >> np.uint64(64 - lead)
                maybe = (marks[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 == 1
                keys, first, counts = np.unique(keys[maybe], return_index=True, return_counts=True)
                found = zip(keys.tolist(), counts.tolist(), starts[maybe][first].tolist(), ends[maybe][first].tolist())
                for key, count, start, end in found:
                    if key in held:
                        held[key][3] += count
                    else:
                        text = b" ".join(data[start:end].split()).lower().decode("utf-8", "replace")
                        held[key] = [lang, text, words, count]
            if len(held) > MOST_HELD:
                yield release()
        yield release()

    def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        for _, same in groupby(rows, itemgetter(0)):
            sums: Counter = Counter()
            for _, *columns, counts in same:
                for phrase, count in zip(zip(*columns), counts):
                    sums[phrase] += count
            found = [(*phrase, count) for phrase, count in sums.items() if count >= least]
            columns = zip(*found) if found else [()] * 4
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, PHRASE.values())], [*PHRASE])

    lists = docs.mapInArrow(
        counted, "part long, lang array<string>, phrase array<string>, words array<int>, count array<long>")
    return lists.repartition("part").sortWithinPartitions("part").mapInArrow(
        added, "lang string, phrase string, words int, count long")


def collocations(docs: DataFrame, least: int = 100, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of each language by how much more often they occur than their parts suggest.

    A phrase of count ``a`` is cut in two where ``1000 * a * n / (l * r)`` is
    least; ``l`` and ``r`` are the counts of its parts and ``n`` the number of
    words in the language. A phrase that only occurs inside a longer frequent
    one is left out. Needs ``text`` and ``lang``.
    """
    docs = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    sizes = checkpointed(docs.groupBy("lang").agg(F.sum(F.regexp_count("text", F.lit(WORD))).cast("long").alias("n")))
    total = sizes.agg(F.sum("n")).first()[0] or 0
    counts = checkpointed(count_phrases(docs, total, least))

    cut = F.explode(F.expr("sequence(1, words - 1)")).alias("k")
    parts = counts.filter("words > 1").select("lang", "phrase", "words", F.col("count").alias("a"), cut).withColumns({
        "left": F.expr("substring_index(phrase, ' ', k)"), "right": F.expr("substring_index(phrase, ' ', k - words)")})
    left = counts.select("lang", F.col("phrase").alias("left"), F.col("count").alias("l"))
    right = counts.select("lang", F.col("phrase").alias("right"), F.col("count").alias("r"))
    wide = {c: F.col(c).cast("decimal(38,0)") for c in ("a", "n", "l", "r")}
    ratio = F.call_function("div", 1000 * wide["a"] * wide["n"], wide["l"] * wide["r"])
    scored = (parts.join(left, ["lang", "left"]).join(right, ["lang", "right"]).join(broadcast_if_small(sizes), "lang")
              .groupBy("lang", "phrase", "a", "n")
              .agg(F.min(F.struct(ratio.alias("score"), "k", "l", "r")).alias("cut")))

    inner = counts.filter("words > 2").select(
        "lang", "phrase", "count", "words", F.explode(F.expr("sequence(2, words - 1)")).alias("size")).select(
        "lang", "phrase", "count", "size", F.explode(F.expr("sequence(size, words)")).alias("end"))
    covered = inner.groupBy(
        "lang", F.expr("substring_index(substring_index(phrase, ' ', end), ' ', -size)").alias("phrase")).agg(
        F.max("count").alias("within"))
    kept = scored.join(covered, ["lang", "phrase"], "left").filter("within IS NULL OR within < a")

    order = W.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    return (kept.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score"))
