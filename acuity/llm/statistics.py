"""Counts that describe a text, from one pass over its UTF-8 bytes."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from acuity.llm.words import BLANKS, IS_BLANK, encoded, gram_keys, word_keys, word_spans

SYMBOLS = b"#*$%&|<>"

# Character classes in the order in which they are counted.
CLASSES = ("lower", "upper", "digit", "symbol", "stop", "mark", "line", "blank", "other")
_BYTES = np.arange(256)
CLASS_OF = np.select(
    [(_BYTES >= 97) & (_BYTES <= 122), (_BYTES >= 65) & (_BYTES <= 90),
     (_BYTES >= 48) & (_BYTES <= 57), np.isin(_BYTES, list(SYMBOLS)), np.isin(_BYTES, list(b".,;:")),
     _BYTES == 10, IS_BLANK, _BYTES >= 128],
    [0, 1, 2, 3, 4, 6, 7, 8], 5)
STARTS_CHARACTER = (_BYTES & 0xC0) != 0x80


def class_counts(data: bytes) -> np.ndarray:
    """Characters of each class; ``other`` holds all beyond ASCII."""
    found = np.bincount(np.frombuffer(data, np.uint8), minlength=256) * STARTS_CHARACTER
    return np.bincount(CLASS_OF, found, len(CLASSES)).astype(np.int64)


def repeated_words(keys: np.ndarray, size: int = 3) -> int:
    """Words that lie in a run of ``size`` words found twice or more in the text."""
    grams = gram_keys(keys, size)
    ordered = np.argsort(grams)
    sorted_ = grams[ordered]
    twin = sorted_[1:] == sorted_[:-1]
    again = np.zeros(len(grams), bool)
    again[ordered[1:][twin]] = again[ordered[:-1][twin]] = True
    covered = np.zeros(len(keys), bool)
    for i in range(size):
        covered[i : i + len(grams)] |= again
    return int(covered.sum())


def repeated_lines(data: bytes) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [line for line in data.split(b"\n") if line.strip(BLANKS)]
    return len(lines) - len(set(lines))


class Text:
    """A text's bytes, word hashes and character classes, shared by everything counted on it."""

    def __init__(self, text: str | None):
        self.data = encoded(text)
        self.spans = word_spans(self.data)
        self.keys = word_keys(self.data, spans=self.spans)
        self.classes = class_counts(self.data)


def map_texts(
    docs: DataFrame, columns: Sequence[str], count: Callable[[str | None], tuple], kind: str
) -> DataFrame:
    """One row per document: ``columns`` as they are, then what ``count`` returns for its text."""
    return map_text_lists(docs, columns, lambda texts: map(count, texts), kind)


def map_text_lists(
    docs: DataFrame, columns: Sequence[str], count: Callable[[list], Iterable[tuple]], kind: str
) -> DataFrame:
    """As ``map_texts``, for a ``count`` that takes a list of texts and gives a tuple for each."""
    schema = docs.select(*columns).schema
    width = len(columns)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = list(zip(*count(batch["text"].to_pylist())))
            if found:
                kept = [batch[i] for i in range(width)]
                arrays = [*kept, *map(pa.array, found)]
                yield pa.RecordBatch.from_arrays(arrays, [*batch.schema.names[:width], *names])

    names = [part.split()[0] for part in kind.split(",")]
    own = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema)
    return docs.select(*columns, docs["text"].alias("text")).mapInArrow(counted, f"{own}, {kind}")
