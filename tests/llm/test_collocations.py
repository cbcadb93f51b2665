"""Collocations against plain counts of every phrase."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa

from acuity.llm import collocations
from acuity.llm.collocations import Summary, packed, unpacked


def plain(rows: list[tuple[str | None, str | None]], least: int, top: int) -> list[tuple]:
    found = []
    for lang in {r[0] or "und" for r in rows}:
        f, n = Counter(), 0
        for _, text in (r for r in rows if (r[0] or "und") == lang):
            text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
            for piece in re.split("[.,;:!?\x0a-\x0d]", text):
                words = re.findall("[^\x20\x09]+", piece)
                n += len(words)
                f.update(tuple(words[i : i + k]) for k in range(1, 6) for i in range(len(words) - k + 1))
        scored = []
        frequent = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        for p, a in frequent.items():
            if any(q[i : i + len(p)] == p and b >= a for q, b in frequent.items() if len(q) > len(p)
                   for i in range(len(q))):
                continue
            score, k = min((1000 * a * n // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            scored.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        found += [(lang, rank, text.decode(), -a, left, right, n, -score)
                  for rank, (score, a, text, left, right) in enumerate(sorted(scored)[:top], 1)]
    return sorted(found)


def made_up_rows() -> list[tuple[str | None, str | None]]:
    rng = random.Random(5)
    words = ["The", "the", "of", "É", "ab", "cd", "x y", "ef", "long-ish", "1"]
    rows = [(rng.choice(["en", None, "de"]), "".join(
        rng.choice(words) + rng.choice([" ", " ", "\t ", ", ", "\n", " "]) for _ in range(rng.randrange(60))))
        for _ in range(150)]
    return [*rows, ("en", None), (None, ""), ("fr", " .. "), *[("en", "an exact copy of one line")] * 40,
            ("de", "AB cd ef " * 3000)]


def test_collocations_equal_plain_counts(spark, monkeypatch):
    rows = made_up_rows()
    docs = spark.createDataFrame([(*r, 1) for r in rows], "lang string, text string, n int").repartition(3)
    for block, top in ((8 << 20, 2000), (500, 25)):
        monkeypatch.setattr(collocations, "BLOCK", block)
        found = collocations.collocations(docs, least=12, top=top)
        assert sorted(map(tuple, found.collect())) == plain(rows, 12, top)
    assert collocations.collocations(docs.limit(0)).count() == 0


def test_blocks_lose_and_repeat_no_phrase(monkeypatch):
    text = " ".join(f"w{n % 7}" + "," * (n % 11 == 0) for n in range(400)).encode()

    def counted() -> Counter:
        found = Counter()
        for lang, data, limit in collocations.text_blocks(
                [pa.RecordBatch.from_pydict({"lang": ["en"], "text": [text.decode()]})]):
            for _, keys, _, _ in collocations.phrases(lang, data, limit):
                found.update(keys.tolist())
        return found

    whole = None
    for block in (8 << 20, 50, 3):
        monkeypatch.setattr(collocations, "BLOCK", block)
        found = counted()
        whole = whole or found
        assert found == whole


def test_summary_keeps_every_frequent_hash():
    rng = np.random.default_rng(2)
    least = 50
    stream = np.concatenate([rng.integers(0, 2**32, 200_000), np.repeat(rng.integers(0, 2**32, 300), least)])
    rng.shuffle(stream)
    summary = Summary(len(stream) // least + 1, least)
    for part in np.array_split(stream, 40):
        summary.add(*np.unique(part.astype(np.uint32), return_counts=True))
    keys, counts = np.unique(stream.astype(np.uint32), return_counts=True)
    kept = summary.survivors()
    assert np.isin(keys[counts >= least], kept).all()
    assert 0 < summary.lowered < least and len(kept) < 5000


def test_packed_numbers_round_trip():
    numbers = np.unique(np.random.default_rng(1).integers(0, 2**32, 1000).astype(np.uint32))
    assert (unpacked(packed(numbers)) == numbers).all() and len(unpacked(packed(numbers[:0]))) == 0
