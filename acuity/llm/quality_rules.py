"""Quality rules: length, repetition, and likeness to the document's language.

Each document's character classes and common words are compared with the
average of its language by Jensen-Shannon distance. Texts too short to judge
are not held against the distance.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from acuity.llm.statistics import SYMBOLS, Text, map_texts, repeated_lines, repeated_words
from acuity.llm.words import word_keys
from acuity.operators.joins import broadcast_if_small
from acuity.session import checkpointed

# Very common words of each language.
COMMON_WORDS = {
    "en": "the and of to in is that it for was on are with as be at by this from or",
    "de": "der die und in den von zu das mit sich des auf ist im dem nicht ein eine als auch",
    "fr": "de la le et les des en un du une que est pour qui dans par sur pas au plus",
    "es": "de la que el en y los del se las por un para con no una su al es lo",
}

MIN_WORDS = 50
MAX_REPEATED = 50  # percent of the words
JUDGED_WORDS = 150  # shorter texts hold too few words to judge them by common ones
MAX_CLASS_DISTANCE = 0.26
MAX_WORD_DISTANCE = 0.31


def _word_table() -> tuple[np.ndarray, np.ndarray]:
    """Sorted hashes of the common words in lower, title and upper case, and each one's number."""
    words = sorted({w for line in COMMON_WORDS.values() for w in line.split()})
    forms = {f: i for i, w in enumerate(words) for f in (w, w.title(), w.upper())}
    keys = word_keys(" ".join(forms).encode())
    order = np.argsort(keys)
    return keys[order], np.array(list(forms.values()))[order]


WORD_KEYS, WORD_NUMBERS = _word_table()
WORD_BINS = int(WORD_NUMBERS.max()) + 2  # the last bin counts all other words


def common_word_counts(keys: np.ndarray) -> np.ndarray:
    at = np.minimum(np.searchsorted(WORD_KEYS, keys), len(WORD_KEYS) - 1)
    number = np.where(WORD_KEYS[at] == keys, WORD_NUMBERS[at], WORD_BINS - 1)
    return np.bincount(number, minlength=WORD_BINS)


def count_text(text: str | None) -> tuple:
    it = Text(text)
    characters = it.classes[:6].sum() + it.classes[8]
    symbols = sum(map(it.data.count, (bytes([b]) for b in SYMBOLS)))
    classes = it.classes / max(1, it.classes.sum())
    common = common_word_counts(it.keys) / max(1, len(it.keys))
    return (len(it.keys), int(characters), symbols, repeated_lines(it.data), repeated_words(it.keys),
            classes, common)


COUNTS = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
          "classes array<double>, common array<double>")


def js_distance(p: str, q: str) -> Column:
    """Jensen-Shannon distance of two array columns of shares: 0 when equal, 1 when disjoint."""
    term = "IF({0} > 0, {0} * log2(2 * {0} / (x + y)), 0D)"
    return F.expr(
        f"sqrt(greatest(0D, aggregate(zip_with({p}, {q}, (x, y) -> {term.format('x')} + {term.format('y')}),"
        " 0D, (total, d) -> total + d) / 2))")


def judge_documents(
    docs: DataFrame,
    min_words: int = MIN_WORDS,
    max_repeated: int = MAX_REPEATED,
    judged_words: int = JUDGED_WORDS,
    max_class_distance: float = MAX_CLASS_DISTANCE,
    max_word_distance: float = MAX_WORD_DISTANCE,
) -> DataFrame:
    """Counts, distances and the verdict ``kept`` for each document (``doc_id``, ``text``, ``lang``).

    A document fails the base rules with fewer than ``min_words`` words or with
    more than ``max_repeated`` percent of them in repeated runs of three. The
    others must lie close to their language: the average over all of its
    documents that pass the base rules, copies of a text counted once. NULL
    texts are empty and fail; a NULL language is a language of its own; equal
    rows get equal verdicts.
    """
    hashed = docs.select("doc_id", "lang", "text", F.xxhash64("text").alias("text_hash"))
    counted = checkpointed(map_texts(hashed, ["doc_id", "lang", "text_hash"], count_text, COUNTS))
    failed = (F.col("n_words") < min_words) | (
        100 * F.col("n_repeat_words") > max_repeated * F.col("n_words"))
    counted = counted.withColumn("base_failed", failed)
    sizes = {"classes": 9, "common": WORD_BINS}
    typical = (counted.filter(~F.col("base_failed"))
               .dropDuplicates(["lang", "text_hash"])
               .groupBy(F.col("lang").alias("of"))
               .agg(*[F.array(*[F.avg(F.col(name)[i]) for i in range(size)]).alias(f"usual_{name}")
                      for name, size in sizes.items()]))
    judged = counted.join(broadcast_if_small(checkpointed(typical), 100_000),
                          F.col("lang").eqNullSafe(F.col("of")), "left")
    near = (F.col("class_distance") <= max_class_distance) & (
        (F.col("n_words") < judged_words) | (F.col("word_distance") <= max_word_distance))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        js_distance("classes", "usual_classes").alias("class_distance"),
        js_distance("common", "usual_common").alias("word_distance"),
    ).withColumn("kept", ~F.col("base_failed") & near)
