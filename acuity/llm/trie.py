"""A compact two-level n-gram trie on Elias-Fano coded sequences.

All parts lie in one block of bytes and are read in place, so a stored trie can
be mapped from a file or taken from a table row without being unpacked.
"""

from __future__ import annotations

import numpy as np

STEPS = 4096  # quantisation steps per factor of ten


class EliasFano:
    """A sorted sequence of 64-bit numbers: low bytes as they are, high parts in unary."""

    def __init__(self, low: np.ndarray, upper: np.ndarray, count: int):
        self.low, self.upper, self.count = low, upper, count
        # Position of the i-th set bit less i is the high part of number i.
        self.high = np.flatnonzero(np.unpackbits(upper)) - np.arange(count)

    @classmethod
    def encode(cls, values: np.ndarray) -> EliasFano:
        count = len(values)
        spread = int(values[-1]) // count if count else 0
        width = min(7, -(-spread.bit_length() // 8))
        high = (values >> np.uint64(8 * width)).astype(np.int64)
        bits = np.zeros(int(high[-1]) + count if count else 0, bool)
        bits[high + np.arange(count)] = True
        low = values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width]
        return cls(np.ascontiguousarray(low), np.packbits(bits), count)

    def at(self, index: np.ndarray) -> np.ndarray:
        wide = np.zeros((len(index), 8), np.uint8)
        wide[:, : self.low.shape[1]] = self.low[index]
        return wide.view("<u8").ravel() | (self.high[index].astype(np.uint64) << np.uint64(8 * self.low.shape[1]))

    def successor(self, values: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """First index from ``start`` to before ``end`` that holds the value or more, else ``end``."""
        start, end = start.copy(), end.copy()
        open_ = np.flatnonzero(start < end)
        while len(open_):
            middle = (start[open_] + end[open_]) // 2
            less = self.at(middle) < values[open_]
            start[open_[less]] = middle[less] + 1
            end[open_[~less]] = middle[~less]
            open_ = open_[start[open_] < end[open_]]
        return start

    def narrowed(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The range that can hold each value, from its high part alone."""
        high = (values >> np.uint64(8 * self.low.shape[1])).astype(np.int64)
        return np.searchsorted(self.high, high), np.searchsorted(self.high, high, "right")


def quantised(counts: np.ndarray) -> np.ndarray:
    """Code of each count, rounded down on a logarithmic scale; 0 stands for none."""
    return np.where(counts > 0, 1 + np.floor(np.log10(np.maximum(counts, 1)) * STEPS), 0).astype(np.uint16)


def restored(codes: np.ndarray) -> np.ndarray:
    return np.where(codes > 0, 10.0 ** ((codes - 1.0) / STEPS), 0.0)


class NgramTrie:
    """Words with their counts, and under each word the words that follow it.

    Successors are named by 32-bit codes and hold their quantised frequency.
    """

    def __init__(self, data: bytes):
        self.data = data
        sizes = np.frombuffer(data, "<i8", 16)
        at, parts = 128, []
        for kind, size in zip(sizes[0::2].tolist(), sizes[1::2].tolist()):
            parts.append(np.frombuffer(data, f"<u{kind}", size, at))
            at += -(-kind * size // 8) * 8
        low, upper, self.counts, pointers, pointer_bits, successors, successor_bits, self.codes = parts
        words, links = len(self.counts), len(self.codes)
        self.words = EliasFano(low.reshape(words, -1), upper, words)
        self.pointers = EliasFano(pointers.reshape(words + 1, -1), pointer_bits, words + 1)
        self.successors = EliasFano(successors.reshape(links, -1), successor_bits, links)

    @classmethod
    def build(cls, words: np.ndarray, counts: np.ndarray, parents: np.ndarray, nexts: np.ndarray,
              next_counts: np.ndarray) -> NgramTrie:
        """From sorted distinct words, and (parent index, successor code) pairs in sorted order."""
        pointers = np.searchsorted(parents, np.arange(len(words) + 1)).astype(np.uint64)
        links = (parents.astype(np.uint64) << np.uint64(32)) | nexts.astype(np.uint64)
        coded = [EliasFano.encode(v) for v in (words, pointers, links)]
        parts = [coded[0].low, coded[0].upper, counts.astype("<u8"), coded[1].low, coded[1].upper,
                 coded[2].low, coded[2].upper, quantised(next_counts)]
        sizes = np.array([(p.itemsize, p.size) for p in parts], "<i8").tobytes()
        return cls(sizes + b"".join(p.tobytes() + bytes(-p.nbytes % 8) for p in parts))

    def find(self, words: np.ndarray) -> np.ndarray:
        """Index of each word, which must be in the trie."""
        return self.words.successor(words, *self.words.narrowed(words))

    def frequency_codes(self, parents: np.ndarray, nexts: np.ndarray) -> np.ndarray:
        """Quantised frequency of each successor code below its parent; 0 where it never follows."""
        start, end = (self.pointers.at(parents + i).astype(np.int64) for i in (0, 1))
        links = (parents.astype(np.uint64) << np.uint64(32)) | nexts.astype(np.uint64)
        found = self.successors.successor(links, start, end)
        codes = np.zeros(len(links), np.uint16)
        inside = np.flatnonzero(found < end)
        hit = inside[self.successors.at(found[inside]) == links[inside]]
        codes[hit] = self.codes[found[hit]]
        return codes
