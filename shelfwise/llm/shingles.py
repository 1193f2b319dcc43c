"""Sets of word shingles, and their min-max signatures."""

from __future__ import annotations

import numpy as np

from shelfwise.llm import hashing

#: Odd multipliers: each orders all 64-bit hashes anew when the product is taken modulo 2**64.
PERMUTATIONS = np.random.default_rng(9).integers(1, 1 << 63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
#: Signature values in a band. Two documents of similarity 0.75 share one of 32 bands with a chance of 1 - 5e-6.
BAND_ROWS = 4


def shingle_sets(data: np.ndarray, bounds: np.ndarray, size: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles (64-bit hashes, sorted) of each text of a block, and where each text's set starts.

    Words are parted by ASCII white space; A-Z counts as a-z. A text of fewer than ``size`` words has them all as its
    one shingle; a text without words has none.
    """
    data = hashing.lower(data)
    starts, ends, marks = hashing.words(data, bounds)
    spans = hashing.Spans(hashing.word_hashes(data, starts, ends))
    counts = np.diff(marks)
    of = np.repeat(np.arange(len(counts)), np.where(counts >= size, counts - size + 1, np.minimum(counts, 1)))
    first = np.arange(len(of)) - np.searchsorted(of, of) + marks[of]
    shingles = hashing.mix(spans.hash(first, np.minimum(first + size, marks[of + 1])))
    order = np.lexsort((shingles, of))
    of, shingles = of[order], shingles[order]
    new = np.ones(len(of), bool)
    new[1:] = (of[1:] != of[:-1]) | (shingles[1:] != shingles[:-1])
    return shingles[new], np.searchsorted(of[new], np.arange(len(counts) + 1))


def min_max_bands(shingles: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Hashes of the bands of each set's signature; one row per set, none of which may be empty.

    Each permutation is computed once and gives two values of the signature, its least and its greatest element.
    Bands hold least or greatest values only.
    """
    values = np.empty((2, len(PERMUTATIONS), len(bounds) - 1), np.uint64)
    for i, factor in enumerate(PERMUTATIONS):
        permuted = shingles * factor
        values[0, i] = np.minimum.reduceat(permuted, bounds[:-1])
        values[1, i] = np.maximum.reduceat(permuted, bounds[:-1])
    rows = values.reshape(-1, BAND_ROWS, len(bounds) - 1)
    bands = np.zeros((len(rows), len(bounds) - 1), np.uint64)
    for k in range(BAND_ROWS):
        bands = hashing.mix(bands ^ rows[:, k])
    return bands.T
