"""Hashes of words and word shingles, for whole batches of texts at once.

A word is a run of letters and digits, in lower case; punctuation and white
space only separate words.
"""

from __future__ import annotations

import numpy as np

#: Odd, so that powers can be undone modulo 2**64.
BASE = 0x9E3779B97F4A7C15


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def code_points(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """All code points of the texts in one array, and where each text starts (and the end)."""
    codes = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), "<u4")
    return codes, np.concatenate([[0], np.cumsum([len(t) for t in texts], dtype=np.int64)])


def marked(codes: np.ndarray, test) -> np.ndarray:
    """Which code points pass ``test``, a function of a character."""
    if not len(codes):
        return np.zeros(0, bool)
    table = np.bincount(codes) > 0
    for c in np.flatnonzero(table):
        table[c] = test(chr(c))
    return table[codes]


def word_hashes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash for every word, in order, and the index of each text's first word (and the end)."""
    codes, bounds = code_points([t.lower() for t in texts])
    inside = np.concatenate([[False], marked(codes, str.isalnum), [False]])
    first, last = inside[1:-1] & ~inside[:-2], inside[1:-1] & ~inside[2:]
    cut = bounds[1:-1][(bounds[1:-1] > 0) & (bounds[1:-1] < len(codes))]
    first[cut] |= inside[cut + 1]
    last[cut - 1] |= inside[cut]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    powers = np.full(len(codes) + 1, BASE, np.uint64)
    undo = np.full(len(codes) + 1, pow(BASE, -1, 2**64), np.uint64)
    powers[:1] = undo[:1] = 1
    np.multiply.accumulate(powers, out=powers)
    np.multiply.accumulate(undo, out=undo)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(codes * powers[:-1], dtype=np.uint64)])
    return mixed((sums[ends] - sums[starts]) * undo[starts]), np.searchsorted(starts, bounds)


def shingles(words: np.ndarray, bounds: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """A hash for every run of ``n`` words within a text, in order, and each text's bounds.

    A text of fewer than ``n`` words, but one at least, has one shingle of them all.
    """
    total = np.zeros(len(words), np.uint64)
    for k in range(min(n, len(words))):
        total[: len(words) - k] += words[k:] * np.uint64(pow(BASE, 2 * k + 1, 2**64))
    counts = np.diff(bounds)
    valid = np.ones(len(words), bool)
    for k in range(1, n):
        valid[(bounds[1:] - k)[counts >= k]] = False
    for i in np.flatnonzero((counts > 0) & (counts < n)):
        at, own = bounds[i], words[bounds[i] : bounds[i + 1]]
        total[at] = np.sum(own * np.array([pow(BASE, 2 * k + 1, 2**64) for k in range(len(own))], np.uint64), dtype=np.uint64)
        valid[at] = True
    kept = np.concatenate([[0], np.cumsum(valid)])
    return mixed(total[valid]), kept[bounds]
