"""Token ids of texts, with each distinct word encoded once.

A text is cut where the tokenizer always cuts it. What is learned about each
distinct cut stays in a memory of bounded size per worker process, from which
a text's ids are put together.
"""

from __future__ import annotations

import os
import string
from collections.abc import Iterator, Sequence
from functools import cache
from itertools import accumulate, batched, groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, pre_tokenizers

MEMORY_ENTRIES = 400_000  # distinct cuts remembered in one worker process
CHARS_AT_ONCE = 4_000_000
WORDS_AT_ONCE = 5000
ID_BYTES = 4

MARKS = string.punctuation.replace("'", "")
LETTERS = frozenset(string.ascii_letters)


@cache
def load(path: str) -> Tokenizer:
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # a task has one core
    return Tokenizer.from_file(path)


@cache
def _bare(path: str) -> Tokenizer:
    """The tokenizer's model alone, for words that need no other step."""
    bare = Tokenizer(load(path).model)
    bare.pre_tokenizer = pre_tokenizers.CharDelimiterSplit(" ")
    return bare


@cache
def _last_tokens(path: str) -> np.ndarray:
    """Which ids end a word; none in a model that does not mark the ends of words."""
    vocabulary = load(path).get_vocab()
    suffix = getattr(load(path).model, "end_of_word_suffix", None)
    last = np.zeros(max(vocabulary.values()) + 1, bool)
    last[[i for token, i in vocabulary.items() if suffix and token.endswith(suffix)]] = True
    return last


@cache
def _memory(path: str) -> dict[str, pa.Array]:
    """The distinct ``cuts`` met so far and their ``ids``; as Arrow arrays they take a fraction of what a dict takes."""
    return {}


def encode_each(path: str, texts: Sequence[str]) -> list[bytes]:
    """Ids of each text as little-endian 32-bit numbers, from one call that puts a special token between the texts.

    One long call costs half as much as one call per short text. Texts that
    hold the special token themselves are encoded alone.
    """
    tokenizer = load(path)
    special = tokenizer.get_added_tokens_decoder()
    if not special:
        return [np.array(e.ids, "<u4").tobytes() for e in tokenizer.encode_batch(texts, add_special_tokens=False)]
    mark, token = next(iter(special.items()))
    plain = [t for t in texts if token.content not in t]
    ids = np.array(tokenizer.encode(token.content.join(plain), add_special_tokens=False).ids, "<u4")
    at = np.flatnonzero(ids == mark).tolist()
    data = ids.tobytes()
    bounds = zip([0, *(i + 1 for i in at)], [*at, len(ids)])
    parts = (data[ID_BYTES * i : ID_BYTES * j] for i, j in bounds)
    return [
        next(parts) if token.content not in t
        else np.array(tokenizer.encode(t, add_special_tokens=False).ids, "<u4").tobytes()
        for t in texts
    ]


def encode_words(path: str, words: Sequence[str]) -> Iterator[bytes]:
    """Ids of words that consist of letters, from one call that puts a blank between them.

    The marked ends of words tell their ids apart. If there are more ends than
    words, or none, the words are encoded one by one.
    """
    plain = all(w.isascii() and w.islower() for w in words)
    tokenizer = _bare(path) if plain and _last_tokens(path).any() else load(path)
    found = tokenizer.encode_batch_fast([" ".join(words)], add_special_tokens=False)
    ids = np.array(found[0].ids, "<u4")
    ends = (np.flatnonzero(_last_tokens(path)[ids]) + 1).tolist()
    if len(ends) != len(words):
        return iter(encode_each(path, words))
    data = ids.tobytes()
    return (data[ID_BYTES * i : ID_BYTES * j] for i, j in pairwise([0, *ends]))


def _remembered(path: str, cuts: pa.Array) -> pa.Array:
    """Ids of each of the distinct ``cuts`` from the memory, null where it does not hold the cut."""
    known = _memory(path)
    if not known:
        return pa.nulls(len(cuts), pa.large_binary())
    wanted = pc.index_in(known["cuts"], cuts)  # Arrow hashes the second list, which is the shorter one
    places = np.full(len(cuts), -1)
    places[wanted.drop_null().to_numpy()] = np.flatnonzero(wanted.is_valid())
    return known["ids"].take(pa.array(places, mask=places < 0))


def _learn(path: str, cuts: list[str]) -> pa.Array:
    """Encode new cuts; marks after a letter are tokens of their own, so they are encoded once for all.

    That holds for ASCII marks but for an apostrophe or those of a special token.
    """
    parts = {}
    for cut in cuts:
        word = cut.rstrip(MARKS)
        if word != cut and word[-1:] in LETTERS and "<" not in word and "|" not in word:
            parts[cut] = word, cut[len(word) :]
    ends = list({part for pair in parts.values() for part in pair})
    found = _remembered(path, pa.array(ends, pa.large_string())).to_pylist()
    known = {part: ids for part, ids in zip(ends, found) if ids is not None}

    small, letters, others = set(), set(), set()
    for part in {part for cut in cuts for part in parts.get(cut, (cut,))} - known.keys():
        (others if not part.isalpha() else small if part.isascii() and part.islower() else letters).add(part)
    for words, encode in ((small, encode_words), (letters, encode_words), (others, encode_each)):
        for some in batched(sorted(words), WORDS_AT_ONCE):  # words that begin alike need the same merges
            known.update(zip(some, encode(path, some)))
    return pa.array([b"".join([known[part] for part in parts.get(cut, (cut,))]) for cut in cuts], pa.large_binary())


def _ids_of(path: str, cuts: pa.Array) -> pa.Array:
    """Ids of each of the distinct ``cuts``, from the memory where it holds them."""
    known, ids = _memory(path), _remembered(path, cuts)
    missing = ids.is_null()
    new = cuts.filter(missing)
    if len(new):
        learned = _learn(path, new.to_pylist())
        ids = pc.replace_with_mask(ids, missing, learned)
        if known and len(known["cuts"]) + len(new) <= MEMORY_ENTRIES:
            known.update(cuts=pa.concat_arrays([known["cuts"], new]), ids=pa.concat_arrays([known["ids"], learned]))
        else:
            known.update(cuts=cuts, ids=ids)
    return ids


def _folded(text: str) -> bytes:
    """A text in lower-case ASCII, unless it might spell out a special token."""
    data = text.encode()
    return data if b"<|" in data else data.lower()


def _joined_ids(path: str, texts: Iterator[str]) -> tuple[memoryview, list[int]]:
    """Ids of all texts one after another, and the bytes at which each text begins and ends."""
    words = pc.ascii_split_whitespace(pa.array(map(_folded, texts), pa.large_string()))
    cuts = words.values.dictionary_encode()
    _, places, data = _ids_of(path, cuts.dictionary).take(cuts.indices).buffers()
    return memoryview(data or b""), np.frombuffer(places, np.int64)[words.offsets.to_numpy()].tolist()


def text_ids(path: str, texts: list[str]) -> Iterator[memoryview]:
    """Ids of each text as little-endian 32-bit numbers.

    For a tokenizer that drops white space and the difference between upper
    and lower case, and that takes small ASCII letters between blanks as one word.
    """
    sizes = accumulate(map(len, texts))
    for _, block in groupby(zip(sizes, texts), lambda x: x[0] // CHARS_AT_ONCE):
        data, ends = _joined_ids(path, (t for _, t in block))
        pa.default_memory_pool().release_unused()  # the worker lives on, and Arrow would keep this memory
        yield from (data[i:j] for i, j in pairwise(ends))
