"""Classifiers by held-out accuracy, rules by direct counts."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from acuity.llm import quality_model, quality_rules, toxicity
from acuity.llm.jobs import hold_out
from acuity.sources.tables import table_path


def tables(spark, data_root, size="sf0.01"):
    return (spark.read.parquet(table_path(f"{data_root}/{size}", name)) for name in ("documents", "labels"))


def accuracy(scored, labels, label: str) -> float:
    return scored.filter("held_out").join(labels, "doc_id").agg(
        F.avg((F.col("predicted") == F.col(label)).cast("double"))).first()[0]


def test_held_out_accuracy(spark, data_root):
    docs, labels = tables(spark, data_root)
    assert accuracy(quality_model.score_quality(docs, labels, hold_out(3, 1)), labels, "quality") > 0.95
    assert accuracy(toxicity.score_toxicity(docs, labels, hold_out(4, 2)), labels, "toxic") > 0.9


def test_toxic_documents_are_found(spark, data_root):
    docs, labels = tables(spark, data_root, "sf0.1")  # smaller tables have too few toxic labels
    scored = toxicity.score_toxicity(docs, labels, hold_out(4, 2))
    assert accuracy(scored, labels.filter("toxic = 1"), "toxic") > 0.9


def test_scores_without_labels(spark):
    docs = spark.createDataFrame([(1, "a b"), (None, None)], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    for scored in (quality_model.score_quality(docs, labels, hold_out(3, 1)),
                   toxicity.score_toxicity(docs, labels, hold_out(4, 2))):
        assert [r.score for r in scored.collect()] == [0.5, 0.5]
    assert quality_model.keep_good(docs, labels).count() == 2


def test_terms_are_found_misspelled_and_quoted():
    lexicon = toxicity.Lexicon(["rotten", "vile"])  # made-up word list
    assert toxicity.closest("roten", lexicon.trie) == ("rotten", 1)
    assert toxicity.closest("vil", lexicon.trie) is None
    abuse, misspelled, quoted, _ = toxicity.features(lexicon, 'you Rotten, r0tten! he said "vile" then')
    assert (abuse, misspelled, quoted) == (1, 1, 1)


def test_only_words_between_paired_marks_are_quoted():
    lexicon = toxicity.Lexicon(["rotten"])  # made-up word list; the sentences are invented too
    for text in ('"hello" you rotten, "bye"', "you (utterly rotten) go", 'a "b you rotten', "it's rotten, isn't it'"):
        assert toxicity.features(lexicon, text)[:3] == (1, 0, 0), text
    for text in ('they shouted "you rotten thing!" twice', "„so rotten“, ja", "(«rotten».)", "'rotten'"):
        assert toxicity.features(lexicon, text)[:3] == (0, 0, 1), text


def test_copies_of_a_toxic_text_leave_its_terms_known(spark):
    rng = random.Random(2)
    # Made up for the test: "grobnik" and "smurgel" stand for insults.
    texts = [" ".join("".join(rng.choices("abcdefgh", k=6)) for _ in range(30)) for _ in range(200)]
    rows = [(i, f"{t} grobnik {t[:9]} smurgel" if i % 2 else t, i % 2) for i, t in enumerate(texts)]
    rows += [(1000 + 4 * i, rows[1][1], 1) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    scored = toxicity.score_toxicity(docs.drop("toxic"), docs.drop("text"), F.col("doc_id") % 4 == 3)
    held_out = scored.filter("held_out").agg(F.count(F.lit(1)), F.sum("predicted"), F.count_if(F.col("abuse") == 2)).first()
    assert tuple(held_out) == (50, 50, 50)


def test_texts_with_equal_counts_all_shape_their_language(spark):
    rng = random.Random(4)
    # Made up for the test: all plain texts have 60 words of five letters, the others are full of symbols.
    plain = [" ".join("".join(rng.choices("abcdefghij", k=5)) for _ in range(60)) for _ in range(100)]
    junk = [" ".join("".join(rng.choices("#$%&*", k=3 + i)) for _ in range(60)) for i in range(8)]
    docs = spark.createDataFrame([(i, t, "en") for i, t in enumerate(plain + junk)], "doc_id long, text string, lang string")
    kept = {r.doc_id for r in quality_rules.judge_documents(docs).filter("kept").collect()}
    assert kept == set(range(100))


def test_base_counts(spark):
    text = "a b c a b c x#\n\nsame line\nsame line\n é$"
    docs = spark.createDataFrame([(1, text, "en"), (2, None, None)], "doc_id long, text string, lang string")
    found = {r.doc_id: r for r in quality_rules.judge_documents(docs).collect()}
    r = found[1]
    assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (12, 26, 2, 1, 6)
    assert not r.kept and found[2].n_words == 0 and not found[2].kept


def test_distance_bounds(spark):
    row = spark.createDataFrame([([0.5, 0.5, 0.0], [0.0, 0.0, 1.0])], "p array<double>, q array<double>")
    same, apart = row.select(quality_rules.js_distance("p", "p"), quality_rules.js_distance("p", "q")).first()
    assert same == 0 and abs(apart - 1) < 1e-12
