"""Document fingerprints by winnowing, and their likeness to the next document's.

Of every run of ``window`` consecutive k-grams the least hash is chosen, the
rightmost one on ties, and kept with its position. Any passage of at least
``gram + window - 1`` characters that two texts share leaves a common hash.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from acuity.llm.words import BASE, INVERSE, mix, powers, sliding_min

GRAM = 20
WINDOW = 61
TILE = 1_000_000  # k-grams handled at once, which bounds the memory of very long texts
LOW = np.uint64(0xFFFFFFFF)


def winnow(text: str, gram: int = GRAM, window: int = WINDOW) -> tuple[np.ndarray, np.ndarray]:
    """Chosen 32-bit hashes and their character positions; a text shorter than ``gram`` has one."""
    letters = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    if not len(letters):
        return np.empty(0, np.uint32), np.empty(0, np.uint32)
    gram = min(gram, len(letters))
    window = min(window, len(letters) - gram + 1)
    hashes, places = [], []
    for at in range(0, len(letters) - gram - window + 2, TILE):
        part = (letters[at : at + TILE + gram + window - 2].astype(np.uint64) + np.uint64(1)) * np.uint64(BASE)
        part *= powers(BASE, len(part))
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(part, out=sums[1:])
        count = len(part) - gram + 1
        keys = mix((sums[gram:] - sums[:-gram]) * powers(INVERSE, count))
        order = (keys & ~LOW) | (LOW - np.arange(count, dtype=np.uint64))
        least = sliding_min(order, window)
        least = least[np.append(True, least[1:] != least[:-1])]
        hashes.append((least >> np.uint64(32)).astype(np.uint32))
        places.append((LOW - (least & LOW) + np.uint64(at)).astype(np.uint32))
    places = np.concatenate(places)
    first = np.append(True, places[1:] != places[:-1])
    return np.concatenate(hashes)[first], places[first]


def as_text(hashes: np.ndarray, places: np.ndarray) -> str:
    """Hexadecimal digits: eight of each hash, then eight of its position."""
    return np.stack([hashes, places], 1).astype(">u4").tobytes().hex()


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Shared share of two sorted sets of distinct hashes; two empty ones are equal."""
    shared = len(np.intersect1d(a, b, assume_unique=True))
    total = len(a) + len(b) - shared
    return shared / total if total else 1.0


def beside_next(docs: DataFrame) -> DataFrame:
    """Deal out ``doc_id``, ``text`` so that each document lies before the next one.

    Documents are ordered by descending ``doc_id`` (NULL last, equal ids by
    text) and cut into ranges. Each range also gets the first document of the
    following range as a ``guest``; the last range gets the first of all.
    """
    spark = docs.sparkSession
    least = -(2**63)
    ranges = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    keyed = docs.select("doc_id", "text", F.coalesce("doc_id", F.lit(least)).cast("long").alias("key"))
    cuts = [i / ranges for i in range(1, ranges)]
    bounds = np.unique(keyed.approxQuantile("key", cuts, 0.1 / ranges)).astype(np.int64)

    def ranged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = np.searchsorted(bounds, batch["key"].to_numpy())
            yield batch.append_column("range", pa.array(at, pa.int32()))

    kind = "doc_id long, text string, key long, range int"
    keys_only = keyed.select("doc_id", F.lit("").alias("text"), "key").mapInArrow(ranged, kind)
    # One number per range reaches the driver.
    firsts = sorted(keys_only.groupBy("range").agg(F.max("key")).collect(), reverse=True)
    hosts: dict[int, int] = {}
    for host, (_, first) in zip(firsts, [*firsts[1:], *firsts[:1]]):
        hosts[first] = host[0]
    guests = np.array(sorted(hosts), np.int64)
    places = np.array([hosts[g] for g in sorted(hosts)], np.int32)

    def dealt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in ranged(batches):
            keys = batch["key"].to_numpy()
            yield batch.append_column("guest", pa.array(np.zeros(len(keys), bool)))
            copied = np.flatnonzero(np.isin(keys, guests))
            if len(copied):
                copy = batch.take(pa.array(copied)).drop_columns(["range"])
                to = places[np.searchsorted(guests, keys[copied])]
                yield (copy.append_column("range", pa.array(to, pa.int32()))
                       .append_column("guest", pa.array(np.ones(len(to), bool))))

    return (keyed.mapInArrow(dealt, f"{kind}, guest boolean")
            .repartition("range")
            .sortWithinPartitions("range", "guest", F.desc("key"), "text"))


def fingerprint_documents(docs: DataFrame, gram: int = GRAM, window: int = WINDOW) -> DataFrame:
    """Fingerprint each document and a copy of it that ends like the next document begins.

    The edited copy has its last half (rounded down) replaced by as many first
    characters of the next document, in descending ``doc_id`` order; the first
    follows the last. ``near_edited`` and ``near_next`` are the likeness of the
    fingerprint to the edited copy's and to the next document's. NULL texts are
    empty; two empty texts are alike. Rows that share an id are kept apart; an
    empty table gives an empty result.
    """
    names = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint",
             "near_edited", "near_next"]
    types = [pa.int64(), pa.int64(), *[pa.string()] * 3, *[pa.float64()] * 2]
    kind = ("doc_id long, n_chars long, edited_sha256 string, fingerprint string, "
            "edited_fingerprint string, near_edited double, near_next double")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None  # the document before, with its fingerprint: it waits for its next one
        for batch in batches:
            rows = []
            columns = (batch[c].to_pylist() for c in ("range", "guest", "doc_id", "text"))
            for part, guest, doc, text in zip(*columns):
                if held and held[0] != part:
                    held = None
                if guest and held is None:
                    continue
                text = text or ""
                print_ = winnow(text, gram, window)
                unique = np.unique(print_[0])
                if held:
                    _, before, whole, chosen, known = held
                    half = len(whole) // 2
                    edited = whole[: len(whole) - half] + text[:half]
                    other = winnow(edited, gram, window)
                    rows.append((
                        before, len(whole),
                        hashlib.sha256(edited.encode("utf-8", "surrogatepass")).hexdigest(),
                        as_text(*chosen), as_text(*other),
                        likeness(known, np.unique(other[0])), likeness(known, unique)))
                held = None if guest else (part, doc, text, print_, unique)
            columns = list(zip(*rows)) or [[]] * len(names)
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, types)], names)

    return beside_next(docs).select("range", "guest", "doc_id", "text").mapInArrow(compare, kind)
