"""Words of a text and their hashes, vectorised over the UTF-8 bytes of one document.

A word is a run of bytes other than blank, tab, line feed, vertical tab, form
feed and carriage return. Hashes are 64 bits wide and equal on every machine.
"""

from __future__ import annotations

import numpy as np

BLANKS = b" \t\n\x0b\x0c\r"
IS_BLANK = np.isin(np.arange(256), np.frombuffer(BLANKS, np.uint8))
BASE = 0x9E3779B97F4A7C15  # odd, so that it has an inverse modulo 2**64
INVERSE = pow(BASE, -1, 2**64)
SLICE = 100_000  # words hashed at once, which bounds the memory of very long texts


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def seeds(count: int, salt: int = 0) -> np.ndarray:
    """``count`` fixed pseudo-random 64-bit values."""
    return mix(np.arange(1, count + 1, dtype=np.uint64) * np.uint64(BASE) + np.uint64(salt))


BYTE_CODES = seeds(256)
FOLDED_CODES = BYTE_CODES.copy()
FOLDED_CODES[65:91] = BYTE_CODES[97:123]  # A-Z hash as a-z

_powers = {BASE: np.ones(1, np.uint64), INVERSE: np.ones(1, np.uint64)}


def powers(base: int, count: int) -> np.ndarray:
    """``base ** 0 .. base ** (count - 1)`` modulo 2**64, kept for the next call."""
    if len(_powers[base]) < count:
        factors = np.full(max(count, 1 << 16), base, np.uint64)
        factors[0] = 1
        _powers[base] = np.multiply.accumulate(factors)
    return _powers[base][:count]


def word_spans(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Byte offsets where each word starts and ends."""
    blank = np.ones(len(data) + 2, bool)
    blank[1:-1] = IS_BLANK[np.frombuffer(data, np.uint8)]
    edges = np.flatnonzero(blank[1:] != blank[:-1])
    return edges[0::2], edges[1::2]


def word_keys(
    data: bytes, fold: bool = False, spans: tuple[np.ndarray, np.ndarray] | None = None
) -> np.ndarray:
    """One hash per word; with ``fold`` the letters A-Z count as a-z."""
    starts, ends = spans or word_spans(data)
    codes = FOLDED_CODES if fold else BYTE_CODES
    keys = np.empty(len(starts), np.uint64)
    for lo in range(0, len(starts), SLICE):
        first, last = starts[lo : lo + SLICE], ends[lo : lo + SLICE]
        origin = int(first[0])
        part = codes[np.frombuffer(data, np.uint8, int(last[-1]) - origin, origin)]
        part *= powers(BASE, len(part))
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(part, out=sums[1:])
        back = powers(INVERSE, len(part))
        keys[lo : lo + SLICE] = (sums[last - origin] - sums[first - origin]) * back[first - origin]
    return mix(keys)


def gram_keys(keys: np.ndarray, size: int) -> np.ndarray:
    """One hash for each run of ``size`` consecutive keys."""
    count = len(keys) - size + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    sums = np.zeros(len(keys) + 1, np.uint64)
    np.cumsum(keys * powers(BASE, len(keys)), out=sums[1:])
    return mix((sums[size:] - sums[:-size]) * powers(INVERSE, count))


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Least value in each run of ``width`` consecutive values."""
    if len(values) < width:
        return values[:0]
    done = 1
    while done < width:
        step = min(done, width - done)
        values = np.minimum(values[: len(values) - step], values[step:])
        done += step
    return values


def encoded(text: str | None) -> bytes:
    """UTF-8 bytes of a text; a missing text is empty."""
    return (text or "").encode("utf-8", "surrogatepass")
