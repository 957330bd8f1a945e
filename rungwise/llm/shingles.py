"""Shingling, MinHash signatures, and exact Jaccard comparison between two batches of sets."""

from collections.abc import Sequence
from fractions import Fraction

import numpy as np

from rungwise.llm.arrays import HASH_MULTIPLIER, mark_run_starts
from rungwise.llm.words import hash_words

# Long inputs are processed in chunks of this many shingles to bound the matrix sizes.
_CHUNK_SIZE = 1024


def shingle_set(text: bytes, words_per_shingle: int) -> np.ndarray:
    """Return the sorted 64-bit hashes of a text's distinct shingles.

    Words are split on ASCII whitespace, and ASCII letters are lowercased. A text with fewer than
    ``words_per_shingle`` words yields one shingle of all its words, or none if it has no words.
    """
    return distinct_shingles(hash_words(text), words_per_shingle)


def distinct_shingles(word_hashes: np.ndarray, words_per_shingle: int) -> np.ndarray:
    """Compute the :func:`shingle_set` from precomputed word hashes."""
    n_shingles = max(1, len(word_hashes) - words_per_shingle + 1)
    shingles = word_hashes[:n_shingles].copy()
    for offset in range(1, min(words_per_shingle, len(word_hashes))):
        shingles *= HASH_MULTIPLIER
        shingles += word_hashes[offset : offset + n_shingles]
    shingles.sort()
    return shingles[mark_run_starts(shingles)]


def generate_hash_multipliers(count: int, seed: int) -> np.ndarray:
    """Generate random odd multipliers, each of which permutes the 32-bit integers."""
    return np.random.default_rng(seed).integers(0, 2**32, count, np.uint32) | 1


def minhash_signature(shingles: np.ndarray, multipliers: np.ndarray) -> bytes:
    """Compute the MinHash signature of a shingle set, with one byte per hash function."""
    values = (shingles ^ shingles >> 32).astype(np.uint32)[:, None] | 1
    min_hashes = np.full_like(multipliers, 2**32 - 1)
    for start in range(0, len(values), _CHUNK_SIZE):
        np.minimum(
            min_hashes,
            (values[start : start + _CHUNK_SIZE] * multipliers).min(axis=0),
            out=min_hashes,
        )
    return (
        (min_hashes.astype(np.uint64) * HASH_MULTIPLIER >> 56)
        .astype(np.uint8)
        .tobytes()
    )


def find_similar_pairs(
    sets: Sequence[np.ndarray], left: slice, right: slice, threshold: Fraction
) -> np.ndarray:
    """Return a mask of the ``sets[left]`` x ``sets[right]`` pairs that meet the Jaccard threshold.

    Intersection sizes are computed as a product of incidence matrices, restricted to shingles that
    occur in more than one set.
    """
    sizes = np.array([len(shingles) for shingles in sets])
    shingles = np.concatenate(sets)
    order = np.argsort(shingles, kind="stable")
    is_run_start = mark_run_starts(shingles[order])
    is_shared = ~(is_run_start & np.append(is_run_start[1:], True))
    set_idx = np.repeat(np.arange(len(sets)), sizes)[order[is_shared]]
    column_idx = np.cumsum(is_run_start[is_shared]) - 1

    size_sums = np.add.outer(sizes[left], sizes[right])
    intersections = np.zeros_like(size_sums)
    for start in range(0, is_run_start[is_shared].sum(), _CHUNK_SIZE):
        chunk = slice(*np.searchsorted(column_idx, [start, start + _CHUNK_SIZE]))
        incidence = np.zeros((len(sets), _CHUNK_SIZE), np.float32)
        incidence[set_idx[chunk], column_idx[chunk] - start] = 1
        intersections += (incidence[left] @ incidence[right].T).astype(
            intersections.dtype
        )
    return (
        intersections * threshold.denominator
        >= (size_sums - intersections) * threshold.numerator
    )
