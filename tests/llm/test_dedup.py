"""Near duplicates and repeated passages against brute force on small invented texts."""

from __future__ import annotations

import random
from collections import Counter

from acuity.llm import mixing, near_dedup, substring_dedup

SCHEMA = "doc_id long, text string, row int"  # a column that the operators also use inside


def odd_rows() -> list[tuple]:
    """Repetitive, shared, short, empty and missing texts; ids may be missing, some rows repeat."""
    rng = random.Random(3)
    shared = [" ".join(rng.choice("abcdef") * rng.randint(1, 2) for _ in range(60)) for _ in range(5)]
    rows = []
    for i in range(120):
        kind = rng.random()
        if kind < 0.2:
            text = " ".join([rng.choice("xyz")] * rng.randint(5, 90))
        elif kind < 0.5:
            text = f"start{i}\n {rng.choice(shared)[rng.randint(0, 30):]}  tail{i} "
        elif kind < 0.7:
            text = (" ".join(rng.choice("ghij") for _ in range(rng.randint(3, 12))) + "\n") * rng.randint(1, 12)
        else:
            text = " ".join(str(rng.randint(0, 3)) for _ in range(rng.randint(0, 120)))
        rows.append((i if i % 17 else None, text if i % 19 else None, i))
    return rows + rows[:3]


def without_repeats(texts: list, length: int) -> list[tuple]:
    words = [(t or "").split() for t in texts]
    found = Counter(tuple(w[i : i + length]) for w in words for i in range(len(w) - length + 1))
    result = []
    for w in words:
        gone = set()
        for i in range(len(w) - length + 1):
            if found[tuple(w[i : i + length])] > 1:
                gone.update(range(i, i + length))
        result.append((" ".join(x for i, x in enumerate(w) if i not in gone), len(w), len(gone)))
    return result


def test_repeated_passages_match_brute_force(spark):
    rows = odd_rows()
    docs = spark.createDataFrame(rows, SCHEMA)
    for length, seed in ((12, 4), (8, 8)):
        found = substring_dedup.remove_repeats(docs, length, seed).collect()
        want = without_repeats([r[1] for r in rows], length)
        assert Counter((r.doc_id, r.row, " ".join((r.text or "").split()), r.n_words, r.n_removed) for r in found) \
            == Counter((r[0], r[2], *w) for r, w in zip(rows, want))


def test_text_around_a_cut_keeps_its_white_space():
    text, words, gone = substring_dedup.cut_text("a  b c\nd\te ", [{"first": 1, "last": 2}])
    assert (text, words, gone) == ("a  d\te ", 5, 2)


def groups(rows: list[tuple], size: int, percent: int) -> dict:
    sets = {}
    for doc, text in rows:
        w = (text or "").lower().split()
        n = min(size, len(w))
        sets[doc] = {tuple(w[i : i + n]) for i in range(len(w) - n + 1)} if w else set()
    parent = {doc: doc for doc in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]) > 0:
                old, new = max(parent[a], parent[b]), min(parent[a], parent[b])
                parent = {d: new if p == old else p for d, p in parent.items()}
    return {doc: (len(sets[doc]), parent[doc], parent[doc] == doc) for doc in sets}


def test_near_duplicates_match_brute_force(spark):
    rng = random.Random(5)
    base = [[str(rng.randint(0, 500)) for _ in range(rng.randint(20, 90))] for _ in range(8)]
    rows = []
    for i in range(200):
        words = list(rng.choice(base))
        for _ in range(rng.randint(0, 4)):
            words[rng.randrange(len(words))] = f"w{rng.randint(0, 99)}"
        rows.append((i + 1, " ".join(words)))
    rows += [(300, None), (301, ""), (302, "A b"), (303, "a B"), (304, "a b c"), (305, "a"), (306, "A\n")]
    found = near_dedup.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), 3, 85).collect()
    assert {r[0]: tuple(r)[1:] for r in found} == groups(rows, 3, 85)


def test_near_duplicates_of_no_rows_and_of_rows_without_id(spark):
    schema = "doc_id long, text string"
    assert near_dedup.near_duplicates(spark.createDataFrame([], schema)).count() == 0
    rows = near_dedup.near_duplicates(spark.createDataFrame([(None, "a b"), (1, "a b")], schema)).collect()
    assert {(r.component_id, r.kept) for r in rows} == {(None, True), (1, True)}


def test_one_row_of_each_group_survives_all_stages(spark):
    rng = random.Random(6)
    a, b, c, d, e = (" ".join(str(rng.randint(0, 9999)) for _ in range(80)) for _ in range(5))
    rows = [(1, a), (1, a), (2, b), (None, b), (None, c), (None, c), (4, d), (3, d + " end"), (3, e), (3, e), (5, None)]
    docs = spark.createDataFrame([(*r, "s") for r in rows], "doc_id long, text string, source string")
    alone = near_dedup.drop_near_duplicates(docs)
    want = [(1, a), (2, b), (None, c), (3, d + " end"), (3, e)]
    assert Counter((r.doc_id, r.text) for r in alone.collect()) == Counter([*want, (5, None)])
    cut = substring_dedup.remove_repeats(alone).select(*docs.columns)
    mixed = mixing.draw_mix(cut, share=1.0)
    assert Counter((r.doc_id, r.text) for r in mixed.collect()) == Counter(want)


def test_texts_from_one_template_match_brute_force(spark):
    rng = random.Random(8)
    template = [str(i) for i in range(70)]
    rows = []
    for i in range(150):
        own = [f"{i}-{j}" for j in range(30)]
        rows.append((3 * i, " ".join(template + own)))
        if i % 3 == 0:
            rows.append((3 * i + 1, " ".join(template[rng.randint(1, 4):] + own)))
            rows.append((3 * i + 2, " ".join(template + own[:-rng.randint(1, 12)])))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    for size, percent in ((3, 85), (1, 80)):
        found = near_dedup.near_duplicates(docs, size, percent).collect()
        assert {r[0]: tuple(r)[1:] for r in found} == groups(rows, size, percent)


def test_many_edited_copies_match_brute_force_with_few_pairs(spark, monkeypatch):
    rng = random.Random(9)
    rows = []
    for i in range(400):
        words = [str(j) for j in range(120)]
        for _ in range(rng.randint(0, 7)):
            at = rng.randrange(len(words))
            words[at : at + rng.randint(0, 1)] = [f"{i}-{at}"] * rng.randint(0, 1)
        rows.append((i, " ".join(words)))
    made = []
    find = near_dedup.unlinked_pairs

    def counted(*given):
        pairs = find(*given)
        made.append(pairs.count())
        return pairs

    monkeypatch.setattr(near_dedup, "unlinked_pairs", counted)
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = near_dedup.near_duplicates(docs, 3, 90).collect()
    assert {r[0]: tuple(r)[1:] for r in found} == groups(rows, 3, 90)
    assert made[0] < 400 * 40  # all pairs would be 79,800
