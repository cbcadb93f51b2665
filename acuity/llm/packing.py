"""Pack tokenised documents into training sequences of one fixed length.

Documents are cut into pieces of at most the sequence length. The pieces are
dealt at random into groups, and each group is packed on its own by first-fit
decreasing; a tournament tree over the sequences' free room finds the first
one that fits in logarithmic time. Only piece descriptions are shuffled.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from acuity.llm.tokens import text_ids
from acuity.session import checkpointed

LENGTH = 2048
END_ID = 1
GROUP_PIECES = 50_000

PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"
PLACED = f"{PIECES}, sequence_id long, offset long"


class FreeRoom:
    """Tournament tree: each inner node holds the most free room below it."""

    def __init__(self, bins: int, room: int):
        self.leaves = 1 << max(0, bins - 1).bit_length()
        self.most = [room] * (2 * self.leaves)

    def take(self, size: int) -> tuple[int, int]:
        """Put ``size`` into the first bin with room; return the bin and its free room before."""
        most, node = self.most, 1
        while node < self.leaves:
            node *= 2
            if most[node] < size:
                node += 1
        found, before = node - self.leaves, most[node]
        most[node] = before - size
        while node > 1:
            node //= 2
            best = max(most[2 * node], most[2 * node + 1])
            if most[node] == best:
                break
            most[node] = best
        return found, before


def first_fit_decreasing(sizes: np.ndarray, room: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin and offset of each size; sizes must come in decreasing order."""
    tree = FreeRoom(len(sizes), room)
    placed = [tree.take(size) for size in sizes.tolist()]
    bins, before = np.array(placed, np.int64).reshape(-1, 2).T
    return bins, room - before


def cut_pieces(docs: DataFrame, tokenizer: str, length: int = LENGTH, end_id: int = END_ID) -> DataFrame:
    """Token ids of each document plus ``end_id``, described in pieces of at most ``length``.

    A missing text is empty and gives one piece that holds the end id only.
    """
    end = np.uint32(end_id).astype("<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            texts = [text or "" for text in batch["text"].to_pylist()]
            for doc, found in zip(batch["doc_id"].to_pylist(), text_ids(tokenizer, texts)):
                ids = memoryview(b"".join((found, end)))
                total = len(ids) // 4
                for start in range(0, total, length):
                    part = ids[4 * start : 4 * (start + length)]
                    rows.append((doc, start, len(part) // 4, zlib.crc32(part), total))
            columns = list(zip(*rows)) or [[]] * 5
            names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens"]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names)

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(cut, PIECES)


def pack_documents(
    docs: DataFrame,
    tokenizer: str,
    length: int = LENGTH,
    end_id: int = END_ID,
    group_pieces: int = GROUP_PIECES,
) -> DataFrame:
    """Place every piece of every document (``doc_id``, ``text``) in a sequence.

    Returns one row per piece: which ids it holds (``start``, ``length``, the
    CRC-32 of the ids as little-endian 32-bit numbers), the document's number
    of ids, and its ``sequence_id`` and ``offset`` there. Rows with equal or
    missing ids are packed each on its own; other columns are ignored; an
    empty table gives an empty result.
    """
    pieces = checkpointed(cut_pieces(docs, tokenizer, length, end_id))
    groups = max(1, -(-pieces.count() // group_pieces))

    def pack(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(
            ["length", "doc_id", "start", "ids_crc32"], ascending=[False, True, True, True]
        )
        bins, offsets = first_fit_decreasing(rows["length"].to_numpy(), length)
        group = rows.pop("group").to_numpy(np.int64)
        return rows.assign(sequence_id=group * 2**32 + bins, offset=offsets)

    group = F.pmod(F.xxhash64("doc_id", "start", "ids_crc32"), F.lit(groups)).alias("group")
    return pieces.select("*", group).groupBy("group").applyInPandas(pack, PLACED)
