"""Word n-grams of texts as 64-bit hashes, computed on whole text buffers."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from hyperweave.llm.tables import text_slices

BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
SPACES = np.zeros(256, bool)
SPACES[[0x20, *range(0x09, 0x0E)]] = True


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 (the finishing steps of SplitMix64)."""
    x = (x ^ x >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ x >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return x ^ x >> np.uint64(31)


class PrefixHash:
    """Hashes of any substrings of a buffer, from running sums; equal bytes have equal hashes."""

    def __init__(self, data: np.ndarray) -> None:
        factors = np.full(len(data) + 1, BASE, np.uint64)
        factors[0] = 1
        np.multiply.accumulate(factors, out=factors)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * factors[:-1], out=self.sums[1:])
        factors[0], factors[1:] = 1, INVERSE
        self.inverses = np.multiply.accumulate(factors, out=factors)

    def of(self, starts: np.ndarray | slice, ends: np.ndarray | slice) -> np.ndarray:
        return mixed((self.sums[ends] - self.sums[starts]) * self.inverses[starts])


def word_bounds(data: np.ndarray, ends: np.ndarray, gaps: np.ndarray = SPACES) -> tuple[np.ndarray, np.ndarray]:
    """Where each word of consecutive texts starts and stops; ``gaps`` marks the bytes between words."""
    n = len(data)
    inside = np.zeros(n + 2, bool)
    inside[1:-1] = ~gaps[data]
    cut = np.zeros(n + 1, bool)  # a text begins or ends here
    cut[ends] = True
    starts = np.flatnonzero(inside[1:] & (~inside[:-1] | cut))
    return starts, np.flatnonzero(inside[:-1] & (~inside[1:] | cut))


def word_hashes(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word and the number of words of each text."""
    starts, stops = word_bounds(data, ends)
    return PrefixHash(data).of(starts, stops), np.diff(np.searchsorted(starts, ends))


def word_grams(texts: pa.Array, n: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Hashed n-grams of lower-cased words: (first text, n-grams, number per text).

    N-grams come in text order with repeats. A text of fewer than n words has
    one n-gram of all its words, a text without words none.
    """
    for first, data, ends in text_slices(pc.utf8_lower(texts)):
        words, counts = word_hashes(data, ends)
        padded = np.concatenate([words, np.zeros(n, np.uint64)])
        before = np.cumsum(counts) - counts
        grams = np.zeros(len(words), np.uint64)
        left = np.repeat(before + counts, counts) - np.arange(len(words))  # words from here to the text's end
        for j in range(n):
            grams += np.where(left > j, padded[j : j + len(words)], np.uint64(0)) * np.uint64(pow(BASE, 2 * j + 1, 1 << 64))
        whole = (left >= n) | (np.arange(len(words)) == np.repeat(before, counts))
        yield first, mixed(grams[whole]), np.where(counts > 0, np.maximum(counts - n + 1, 1), 0)
