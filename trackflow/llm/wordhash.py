"""Vectorised hashes of the words and word sequences of one UTF-8 text."""

from __future__ import annotations

import numpy as np

_MASK = 2**64 - 1
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)
_SLICE = 1 << 20  # bytes hashed at once, so that long texts need little memory

_random = np.random.default_rng(20240607)
_BYTES = _random.integers(1, _MASK, 256, dtype=np.uint64)
_FOLDED = _BYTES.copy()
_FOLDED[65:91] = _BYTES[97:123]  # A-Z count as a-z
_ORDER = _random.integers(1, _MASK, 64, dtype=np.uint64) | np.uint64(1)
_IN_WORD = np.ones(256, dtype=np.int8)
_IN_WORD[[9, 10, 11, 12, 13, 32]] = 0
_LETTER = np.zeros(256, dtype=np.int8)
_LETTER[65:91] = _LETTER[97:123] = _LETTER[128:] = 1

_powers: list[np.ndarray] = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _tables(size: int) -> list[np.ndarray]:
    """Powers of the base and of its inverse, at least so many."""
    if len(_powers[0]) < size:
        size = max(size, 2 * len(_powers[0]), 1 << 14)
        for k, base in enumerate((_BASE, _INVERSE)):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[k] = np.multiply.accumulate(steps)
    return _powers


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_bounds(data: np.ndarray, inside: np.ndarray = _IN_WORD) -> tuple[np.ndarray, np.ndarray]:
    """Start and end offsets of the words in the bytes of a text."""
    edges = np.flatnonzero(np.diff(inside[data], prepend=0, append=0))
    return edges[::2], edges[1::2]


def span_hashes(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray, values: np.ndarray = _BYTES
) -> np.ndarray:
    """A 64-bit hash for each of the ordered, separate spans of the bytes."""
    out, at = np.empty(len(starts), np.uint64), 0
    while at < len(starts):
        first = starts[at]
        to = max(at + 1, int(np.searchsorted(ends, first + _SLICE, "right")))
        piece = values[data[first : ends[to - 1]]]
        power, inverse = _tables(len(piece) + 1)
        sums = np.zeros(len(piece) + 1, np.uint64)
        np.cumsum(piece * power[: len(piece)], out=sums[1:])
        s, e = starts[at:to] - first, ends[at:to] - first
        out[at:to] = mix((sums[e] - sums[s]) * inverse[s])
        at = to
    return out


def word_hashes(text: bytes, fold: bool = False) -> np.ndarray:
    """A 64-bit hash for each word; fold: A-Z and a-z are the same."""
    data = np.frombuffer(text, np.uint8)
    return span_hashes(data, *word_bounds(data), _FOLDED if fold else _BYTES)


def letter_hashes(text: bytes) -> np.ndarray:
    """A hash for each run of letters, A-Z lower-cased; all non-ASCII signs count as letters."""
    data = np.frombuffer(text, np.uint8)
    return span_hashes(data, *word_bounds(data, _LETTER), _FOLDED)


def sequence_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """A hash for each run of so many words; none if there are fewer."""
    n = len(words) - length + 1
    if n < 1:
        return np.empty(0, np.uint64)
    total = np.zeros(n, np.uint64)
    for k in range(length):
        total += words[k : k + n] * _ORDER[k]
    return mix(total)


def shingle_set(text: bytes, length: int) -> np.ndarray:
    """Sorted distinct hashes of the text's word shingles, A-Z lower-cased.

    A text with fewer words has one shingle, its whole word sequence; a text
    without words has none.
    """
    words = word_hashes(text, fold=True)
    return np.unique(sequence_hashes(words, min(length, len(words)) or 1))
