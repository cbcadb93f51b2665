"""Toxicity scores from a learned word list that also catches misspelled terms.

Terms that mark toxic documents are learned from labels and kept in a trie. A
Levenshtein automaton of each distinct word of the corpus is run against that
trie, so that misspellings are found too. Quotation marks and reporting words
around a hit tell a quoted term from an abusive one, and a logistic model weighs both.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from acuity.llm.quality_model import bounded
from acuity.llm.statistics import map_texts
from acuity.session import checkpointed

FIT_ROWS = 10_000  # labelled documents used to learn terms and weights, chosen by hash
MIN_DOCUMENTS = 4  # a term has contexts from at least so many toxic documents
MIN_SHARE = 0.8  # and at least this share of all its contexts
MIN_LETTERS = 4
FUZZY_LETTERS = 5  # shorter terms must match exactly
LONGEST = 16  # words between the marks of a quotation; an opening mark without a partner ends there
MEMORY_ENTRIES = 600_000  # distinct words remembered in one worker process

# Opening quotation marks, each with the marks that may close it.
MARKS = {'"': '"', "'": "'", "“": "”", "„": "“”", "‘": "’", "‚": "‘’", "«": "»", "»": "«", "‹": "›", "›": "‹"}
# Words that announce somebody else's words.
REPORTING = frozenset("said says wrote writes called quote quoted word words term phrase".split())

FEATURES = ("abuse", "misspelled", "quoted", "density")


def trie_of(terms: list[str]) -> dict:
    """Nested dictionaries by letter; the key "" holds the term that ends there."""
    root: dict = {}
    for term in terms:
        node = root
        for letter in term:
            node = node.setdefault(letter, {})
        node[""] = term
    return root


def closest(word: str, trie: dict, most: int = 1) -> tuple[str, int] | None:
    """The nearest term within ``most`` edits of ``word``, and the number of edits.

    The automaton's state is the row of edit distances from the word's prefixes
    to the letters read so far; a branch of the trie ends when the whole row
    is over ``most``.
    """
    best = None
    stack = [(trie, list(range(len(word) + 1)))]
    while stack:
        node, row = stack.pop()
        for letter, below in node.items():
            if letter == "":
                allowed = most if len(below) >= FUZZY_LETTERS else 0
                if row[-1] <= allowed and (best is None or (row[-1], below) < best):
                    best = (row[-1], below)
                continue
            new = [row[0] + 1]
            for i, own in enumerate(word):
                new.append(min(new[i] + 1, row[i + 1] + 1, row[i] + (own != letter)))
            if min(new) <= most:
                stack.append((below, new))
    return best and (best[1], best[0])


class Lexicon:
    """Terms with a memory of the words already looked up."""

    def __init__(self, terms: list[str]):
        self.trie = trie_of(terms)
        # One edit leaves a term's first half or its second half in place and the length near.
        near = [(t, len(t) + d) for t in terms for d in (-1, 0, 1)]
        self.heads = {(t[: len(t) // 2], size) for t, size in near}
        self.tails = {(t[len(t) // 2 :], size) for t, size in near}
        self.halves: dict[int, set[tuple[int, int]]] = {}
        for t, size in near:
            self.halves.setdefault(size, set()).add((len(t) // 2, len(t) - len(t) // 2))
        self.known: dict[str, tuple[str, int] | None] = {}

    def look_up(self, chunk: str) -> tuple[str, int] | None:
        start, end = 0, len(chunk)
        while start < end and not chunk[start].isalnum():
            start += 1
        while end > start and not chunk[end - 1].isalnum():
            end -= 1
        word = chunk[start:end]
        size = len(word)
        for head, tail in self.halves.get(size, ()):
            if (word[:head], size) in self.heads or (word[-tail:], size) in self.tails:
                return closest(word, self.trie)
        return None

    def hits(self, chunks: list[str]) -> Iterator[tuple[int, int]]:
        """Position and edits of each word that matches a term."""
        known = self.known
        try:
            found = list(map(known.__getitem__, chunks))
        except KeyError:
            if len(known) > MEMORY_ENTRIES:
                known.clear()
            for chunk in set(chunks).difference(known):
                known[chunk] = self.look_up(chunk)
            found = list(map(known.__getitem__, chunks))
        if any(found):
            yield from ((i, hit[1]) for i, hit in enumerate(found) if hit)


def quotations(chunks: list[str]) -> Iterator[range]:
    """The words of each quotation; marks are paired in the order of the text."""
    opened, closing = None, ""
    for at, chunk in enumerate(chunks):
        bare = chunk.lstrip("([").rstrip(".,;:!?)]")
        if opened is None or at - opened > LONGEST:
            opened = at if bare[:1] in MARKS else None
            closing = MARKS.get(bare[:1], "")
            bare = bare[1:]
        if opened is not None and bare and bare[-1] in closing:
            yield range(opened, at + 1)
            opened = None


def features(lexicon: Lexicon, text: str | None) -> tuple[float, ...]:
    """Abusive, misspelled and quoted hits, capped at five each, and hits per hundred words."""
    chunks = (text or "").lower().split()
    abuse = misspelled = quoted = 0
    hits = list(lexicon.hits(chunks))
    inside = {at for words in quotations(chunks) for at in words} if hits else ()
    for at, edits in hits:
        if at in inside or any(c.strip(",:") in REPORTING for c in chunks[max(0, at - 3) : at]):
            quoted += 1
        elif edits:
            misspelled += 1
        else:
            abuse += 1
    density = 100 * (abuse + misspelled) / max(20, len(chunks))
    return tuple(min(float(n), 5.0) for n in (abuse, misspelled, quoted, density))


def learn_terms(labelled: DataFrame) -> list[str]:
    """Words that mark toxic documents (``doc_id``, ``text``, ``toxic``).

    Copies of a text count as one document with the label that most of them have.
    A word's contexts are the different words before it, each counted for one
    document.
    """
    kind = "word string, before string, toxic int, doc_id long"

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc, text, toxic in zip(*(batch[c].to_pylist() for c in ("doc_id", "text", "toxic"))):
                words = ["".join(filter(str.isalpha, w)) for w in (text or "").lower().split()]
                found = {(w, b) for b, w in zip(["", *words], words) if len(w) >= MIN_LETTERS}
                if found:
                    columns = [*map(pa.array, zip(*found)), pa.array([toxic] * len(found), pa.int32()),
                               pa.array([doc] * len(found), pa.int64())]
                    yield pa.RecordBatch.from_arrays(columns, ["word", "before", "toxic", "doc_id"])

    rows = labelled.groupBy("text").agg(
        F.min("doc_id").alias("doc_id"), F.round(F.avg("toxic")).cast("int").alias("toxic"))
    contexts = (rows.mapInArrow(pairs, kind).groupBy("word", "before")
                .agg(F.min("toxic").alias("toxic"), F.min("doc_id").alias("doc_id")))
    scored = contexts.groupBy("word").agg(
        F.avg("toxic").alias("share"),
        F.countDistinct(F.when(F.col("toxic") == 1, F.col("doc_id"))).alias("docs"))
    terms = scored.filter((F.col("docs") >= MIN_DOCUMENTS) & (F.col("share") >= MIN_SHARE))
    # Bounded by the bounded number of labelled documents.
    return sorted(row.word for row in terms.select("word").collect())


def score_toxicity(
    docs: DataFrame, labels: DataFrame, held_out: Column, threshold: float = 0.3, fit_rows: int = FIT_ROWS
) -> DataFrame:
    """Score each document (``doc_id``, ``text``), learning from ``labels`` (``doc_id``, ``toxic``).

    ``held_out`` is a condition on ``doc_id``; labels of those documents are
    not read. Returns ``doc_id``, ``held_out``, ``score``, ``predicted`` and the
    hits behind the score. NULL texts are empty and get the score of a text
    without hits; rows that share an id are scored each by its own text; a
    NULL id counts as not held out. Without labels of both kinds every score is
    the smoothed share of toxic labels.
    """
    known = bounded(labels.select("doc_id", "toxic").filter(~held_out).dropna(), fit_rows)
    labelled = checkpointed(docs.select("doc_id", "text").join(F.broadcast(known), "doc_id"))
    terms = learn_terms(labelled)
    lexicon = Lexicon(terms)
    kind = ", ".join(f"{name} double" for name in FEATURES)

    def count(text: str | None) -> tuple[float, ...]:
        return features(lexicon, text)

    ones, total = labelled.agg(F.coalesce(F.sum("toxic"), F.lit(0)), F.count("toxic")).first()
    logit = F.lit(math.log((ones + 1) / (total - ones + 1)))
    if terms and 0 < ones < total:
        seen = map_texts(labelled, ["toxic"], count, kind).withColumn("toxic", F.col("toxic").cast("double"))
        vectors = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(seen)
        model = LogisticRegression(labelCol="toxic", regParam=0.001, maxIter=50).fit(
            checkpointed(vectors.select("toxic", "features")))
        logit = F.lit(model.intercept)
        for name, weight in zip(FEATURES, model.coefficients.toArray().tolist()):
            logit = logit + F.col(name) * weight
    return map_texts(docs, ["doc_id"], count, kind).select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"),
        (1 / (1 + F.exp(-logit))).alias("score"), *FEATURES,
    ).withColumn("predicted", (F.col("score") >= threshold).cast("int"))
