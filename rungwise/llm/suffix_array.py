"""Suffix array and longest previous factor (LPF) array construction for one text shard.

Suffixes are compared on their first ``depth`` bytes only, which is sufficient to find repeats of
that length. See Crochemore and Ilie, "Computing Longest Previous Factor in linear time and
applications" (2008).
"""

import numpy as np

from rungwise.llm.arrays import mark_run_starts

_FIRST_SORT_BYTES = 5


def sliding_uint64_words(text: bytes) -> np.ndarray:
    """Return the zero-padded 8-byte window at each position as a little-endian integer."""
    return np.ndarray(len(text), "<u8", text + bytes(8), strides=1)


def _sort_and_rank(keys: np.ndarray, key_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the stable sort order of the keys and each key's 1-based dense rank."""
    index_bits = len(keys).bit_length()
    if key_bits + index_bits < 64:
        # Sorting packed (key, index) integers is several times faster than argsort.
        packed = keys << index_bits | np.arange(len(keys))
        packed.sort()
        order = packed & ((1 << index_bits) - 1)
        sorted_keys = packed >> index_bits
    else:
        order = np.argsort(keys, kind="stable")
        sorted_keys = keys[order]
    ranks = np.empty_like(order)
    ranks[order] = np.cumsum(mark_run_starts(sorted_keys))
    return order, ranks


def build_suffix_array(text: bytes, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array, with ties broken by position, and the rank of each position.

    Uses prefix doubling: each pass combines two prefix ranks to rank prefixes up to twice as long.
    """
    prefix_len = min(depth, _FIRST_SORT_BYTES)
    prefixes = sliding_uint64_words(text).byteswap() >> (64 - 8 * prefix_len)
    order, ranks = _sort_and_rank(prefixes.view(np.int64), 8 * prefix_len)
    rank_bits = len(text).bit_length()
    while prefix_len < depth:
        step = min(prefix_len, depth - prefix_len)
        rank_pairs = ranks << rank_bits
        rank_pairs[:-step] |= ranks[step:]
        order, ranks = _sort_and_rank(rank_pairs, 2 * rank_bits)
        prefix_len += step
    return order, ranks


def previous_smaller_indices(values: np.ndarray) -> np.ndarray:
    """Return the index of the nearest strictly smaller value before each value, or -1 if none.

    Runs a vectorized search over a tree of block minima. Each search ascends until a block to its
    left contains a smaller value, then descends to the last such value in that block.
    """
    min_tree = [values]
    while len(min_tree[-1]) > 1:
        min_tree.append(np.minimum(min_tree[-1][:-1:2], min_tree[-1][1::2]))
    nearest = np.full(len(values), -1)
    pending = np.flatnonzero(values > np.minimum.accumulate(values))
    for height, block_minima in enumerate(min_tree):
        query_values = values[pending]
        node = pending >> height
        has_smaller = (node & 1).astype(bool) & (block_minima[node - 1] < query_values)
        hits = np.flatnonzero(has_smaller)
        query_values = query_values[hits]
        node = node[hits] - 1
        for lower_level in reversed(min_tree[:height]):
            node += node
            node += lower_level[node + 1] < query_values
        nearest[pending[hits]] = node
        pending = pending.compress(~has_smaller)
    return nearest


def _common_prefix_lengths(
    words: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the common prefix length in bytes of each suffix pair. Every pair must differ."""
    diff_bits = words[left] ^ words[right]
    lengths = (np.bitwise_count(~diff_bits & (diff_bits - 1)) >> 3).astype(np.int32)
    pending = np.flatnonzero(diff_bits == 0)
    while len(pending):
        offsets = lengths[pending]
        diff_bits = words[left[pending] + offsets] ^ words[right[pending] + offsets]
        lengths[pending] += np.bitwise_count(~diff_bits & (diff_bits - 1)) >> 3
        pending = pending[diff_bits == 0]
    return lengths


def longest_previous_factors(
    text: bytes, doc_indices: np.ndarray, depth: int
) -> np.ndarray:
    """Return the length of the longest match in an earlier document for each position.

    Lengths are capped at ``depth``. ``doc_indices`` maps each position to its document. It must be
    negative where fewer than ``depth`` bytes remain in the document; those positions are excluded.

    Among suffixes from earlier documents, the best match is the nearest on either side in the
    suffix array, i.e. the one with the previous or next smaller document index.
    """
    order, ranks = build_suffix_array(text, depth)
    order = order.compress(doc_indices[order] >= 0)
    words = sliding_uint64_words(text).copy()
    factors = np.zeros(len(text), np.int32)
    for suffixes in (order, order[::-1]):
        nearest = previous_smaller_indices(doc_indices[suffixes])
        candidates = np.flatnonzero((nearest >= 0) & (factors[suffixes] < depth))
        current = suffixes[candidates]
        earlier = suffixes[nearest[candidates]]
        lengths = np.full(len(current), depth, np.int32)
        unequal = np.flatnonzero(ranks[current] != ranks[earlier])
        lengths[unequal] = _common_prefix_lengths(
            words, current[unequal], earlier[unequal]
        )
        factors[current] = np.maximum(factors[current], lengths)
    return factors


def find_first_occurrences(text: bytes, starts: np.ndarray, depth: int) -> np.ndarray:
    """Map each start position to the index of the first one with the same ``depth``-byte prefix.

    ``starts`` must be sorted in ascending order.
    """
    _, ranks = build_suffix_array(text, depth)
    _, first_indices, inverse = np.unique(
        ranks[starts], return_index=True, return_inverse=True
    )
    return first_indices[inverse]
