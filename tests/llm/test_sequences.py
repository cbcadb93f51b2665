"""Tokens, packing, mixing, fingerprints and the language model on small invented texts."""

from __future__ import annotations

import math
import string
import sys
import zlib
from collections import Counter, defaultdict
from itertools import batched, islice, product

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from acuity.llm import fingerprints, language_model, mixing, packing, token_counts, tokens
from acuity.llm.trie import EliasFano

# Made up to meet white space, marks, special tokens and letters beyond ASCII.
TEXTS = [
    None, "", " ", "a  b   c    d", "x<|endoftext|>. y,  <|endoftext|>  Z", "X<|ENDOFTEXT|> Y",
    "don't  I'll've, it's. (a) a.b. x--!", "x  y   z", "ΑΣ ΑΣ. É ́X Å é.", "tail  \n", "A\x1cB \x1c c!",
    "\r\n \r\n a\n\n\n   z 1234 ,,, ab12", "word " * 5000, "same text", "same text",
]


@pytest.fixture()
def docs(spark):
    rows = [(i or None, text, f"s{i % 4}" if i % 5 else None) for i, text in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string")


@pytest.mark.parametrize("chars, entries", [(10**7, 10**6), (30, 5)])
def test_token_counts_equal_the_tokenizer(docs, tokenizers_dir, monkeypatch, chars, entries):
    monkeypatch.setattr(token_counts, "BLOCK_CHARS", chars)
    monkeypatch.setattr(token_counts, "SHARD_ENTRIES", entries)
    path = f"{tokenizers_dir}/byte_bpe_50k.json"
    whole = Tokenizer.from_file(path)
    found = {r.doc_id: r for r in token_counts.count_document_tokens(docs, path).collect()}
    for i, text in enumerate(TEXTS):
        count = len(whole.encode(text or "", add_special_tokens=False).ids)
        row = found[i or None]
        assert (row.n_bytes, row.n_tokens, row.over_limit) == (len((text or "").encode()), count, count > 1024)
    assert token_counts.count_document_tokens(docs.limit(0), path).count() == 0


def test_packing_places_every_id_once(docs, tokenizers_dir):
    path = f"{tokenizers_dir}/word_bpe_49k.json"
    whole = Tokenizer.from_file(path)
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in packing.pack_documents(docs, path).collect():
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append(r)
    for i, text in enumerate(TEXTS):
        ids = np.array([*whole.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        at = 0
        for r in sorted(pieces[i or None], key=lambda r: r.start):
            assert (r.start, r.doc_tokens) == (at, len(ids))
            at += r.length
            assert r.ids_crc32 == zlib.crc32(ids[r.start : at].tobytes())
        assert at == len(ids)
    for rows in sequences.values():
        at = 0
        for r in sorted(rows, key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= 2048


@pytest.mark.parametrize("chars, entries", [(10**7, 10**6), (30, 5)])
def test_plain_words_skip_the_steps_before_the_model(tokenizers_dir, monkeypatch, chars, entries):
    monkeypatch.setattr(tokens, "CHARS_AT_ONCE", chars)
    monkeypatch.setattr(tokens, "MEMORY_ENTRIES", entries)
    monkeypatch.setattr(tokens, "_memory", lambda path, held={}: held)
    path, slow, encode_each = f"{tokenizers_dir}/word_bpe_49k.json", [], tokens.encode_each
    monkeypatch.setattr(tokens, "encode_each", lambda path, texts: slow.extend(texts) or encode_each(path, texts))
    whole = Tokenizer.from_file(path)
    plain = ["Small words, all of LETTERS.", "small words again; élan ΑΣ"]  # made up
    for texts in (plain, [t or "" for t in TEXTS]):
        found = [np.frombuffer(ids, "<u4").tolist() for ids in tokens.text_ids(path, texts)]
        assert found == [whole.encode(t, add_special_tokens=False).ids for t in texts]
        if texts is plain:
            assert set(slow) == {",", ".", ";"}


def test_remembered_words_take_little_memory(tokenizers_dir, monkeypatch):
    held = {}
    monkeypatch.setattr(tokens, "_memory", lambda path: held)
    words = map("".join, islice(product(string.ascii_lowercase, repeat=5), 700_000))  # made up
    for some in batched(words, 50_000):
        assert len(list(tokens.text_ids(f"{tokenizers_dir}/word_bpe_49k.json", [" ".join(some)]))) == 1
    assert sys.getsizeof(held) + sum(sys.getsizeof(x) for pair in held.items() for x in pair) < 80e6


def test_remembered_words_take_few_bytes_each(tokenizers_dir, monkeypatch):
    held = {}
    monkeypatch.setattr(tokens, "_memory", lambda path: held)
    words = list(map("".join, islice(product(string.ascii_lowercase, repeat=5), 60_000)))  # made up
    for some in (words[:30_000], words[20_000:], words):
        list(tokens.text_ids(f"{tokenizers_dir}/word_bpe_49k.json", [" ".join(some)]))
    size = sys.getsizeof(held) + sum(sys.getsizeof(x) for pair in held.items() for x in pair)
    assert len(words) < size < 60 * len(words)


def test_first_fit_takes_the_first_sequence_with_room():
    bins, offsets = packing.first_fit_decreasing(np.array([6, 5, 4, 3, 2]), 10)
    assert (bins.tolist(), offsets.tolist()) == ([0, 1, 0, 1, 1], [0, 0, 6, 5, 8])


def test_mix_meets_targets_and_repeats(spark):
    rows = [(i, " ".join(["w"] * (i % 40)), "ab"[i % 2] if i % 7 else None) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = mixing.mix_sources(docs).collect()
    assert found and sorted(found) == sorted(mixing.mix_sources(docs.repartition(7)).collect())
    taken, target = Counter(), {}
    for r in found:
        source = rows[r.doc_id][2]
        taken[source] += r.taken
        target[source] = r.target
        assert 0 <= r.taken <= 2 * r.size
    assert all(abs(taken[s] - target[s]) <= 2 for s in target)
    assert math.isclose(sum(target.values()), 1.5 * sum(r.size for r in found))
    drawn = Counter(tuple(r) for r in mixing.draw_mix(docs).collect())
    # Whole documents only, the one at the threshold if at least half of it is wanted.
    assert drawn == Counter({rows[r.doc_id]: (2 * r.taken + r.size) // (2 * r.size) for r in found if r.taken})
    assert mixing.mix_sources(docs.limit(0)).count() == 0


def test_fingerprints_compare_with_the_next_document(spark):
    long = "".join(chr(97 + i * i % 23) for i in range(3000))
    texts = {5: long, 4: long, 3: None, 2: "", 1: "é" * 50}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = {r.doc_id: r for r in fingerprints.fingerprint_documents(docs).collect()}
    assert found[5].fingerprint == found[4].fingerprint and found[5].near_next == 1
    assert (found[4].near_next, found[3].near_next, found[3].n_chars, found[1].n_chars) == (0, 1, 0, 50)
    assert found[1].edited_fingerprint == fingerprints.as_text(*fingerprints.winnow("é" * 25 + long[:25]))


def test_winnowing_takes_the_rightmost_least_hash():
    hashes, places = fingerprints.winnow("abcabcabcabc", gram=3, window=4)
    assert len(set(places.tolist())) == len(places) and places.max() <= 9
    whole, _ = fingerprints.winnow("xx" + "abcdefghijklmnopqrstuvwxyz" + "yy", 5, 6)
    other, _ = fingerprints.winnow("123" + "abcdefghijklmnopqrstuvwxyz" + "45", 5, 6)
    assert len(np.intersect1d(whole, other)) >= 3  # shared passages of ten characters leave a hash


def test_elias_fano_round_trip():
    values = np.unique(np.random.default_rng(1).integers(0, 2**60, 500).astype(np.uint64))
    coded = EliasFano.encode(values)
    every = np.arange(len(values))
    assert (coded.at(every) == values).all()
    assert (coded.successor(values, np.zeros_like(every), np.full_like(every, len(values))) == every).all()


def test_language_model_matches_plain_counts(docs, monkeypatch):
    monkeypatch.setattr(language_model, "SHARD_WORDS", 500)
    held_out = F.col("doc_id") % 3 == 1
    found = {r.doc_id: r for r in language_model.score_texts(docs, held_out, prior=5.0).collect()}
    words = {(i or None): [*(w.decode() for w in (t or "").encode().lower().split()), None] for i, t in enumerate(TEXTS)}
    single, double = Counter(), Counter()
    for i, w in words.items():
        if not (i and i % 3 == 1):
            single.update(w)
            double.update(zip([None, *w], w))
    total, distinct = sum(single.values()), len(single)
    for i, w in words.items():
        base = [(single[x] + 1) / (total + distinct + 1) for x in w]
        mixed = [(double[p, x] + 5 * b) / (single[p] + 5) for p, x, b in zip([None, *w], w, base)]
        r = found[i]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(w), sum(single[x] > 0 for x in w), total)
        assert math.isclose(r.base_score, sum(map(math.log10, base)), rel_tol=1e-9)
        assert math.isclose(r.score, sum(map(math.log10, mixed)), abs_tol=3e-4 * len(w))
