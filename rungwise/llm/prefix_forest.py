"""Approximate top-k inner-product search, using an LSH forest per shard.

Each tree is a sorted array of hash codes, with one bit per random hyperplane. A query starts at its
longest matching prefix in any tree, then ascends all trees synchronously and scores the new
candidates. It stops once a row scoring as high as its kth best would have been found with the
target probability. See Aumüller, Christiani, Pagh and Vesterli, "PUFFINN" (2019).
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import exists

from rungwise.llm.arrays import expand_ranges
from rungwise.llm.search import TopKResults, search_shards

_HASH_BITS = 48
# Query batches are sized to visit at most this many tree entries.
_BATCH_ENTRIES = 1 << 26


class PrefixForest:
    """An LSH forest stored as one sorted array, keyed by tree index followed by hash code.

    Vectors are augmented with an extra component that equalizes their norms, so that the smallest
    angle to a query is also the largest inner product.
    """

    def __init__(self, vectors: np.ndarray, trees: int, seed: int):
        norms = np.linalg.norm(vectors, axis=1)
        self.trees, self.length = trees, norms.max()
        shape = trees, vectors.shape[1] + 1, _HASH_BITS
        self._planes = np.random.default_rng(seed).standard_normal(shape, np.float32)
        extra_component = np.sqrt(1 - (norms / self.length) ** 2)
        keys = self.hash(
            np.column_stack([vectors / self.length, extra_component])
        ).ravel()
        order = np.argsort(keys)
        self.keys = keys[order]
        self.rows = (order // trees).astype(np.int32)

    def hash(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return the key of each unit vector in each tree."""
        unit_vectors, bit_weights = unit_vectors.astype(np.float32), 2.0 ** np.arange(
            _HASH_BITS
        )
        codes = np.column_stack(
            [(unit_vectors @ planes > 0) @ bit_weights for planes in self._planes]
        )
        return np.arange(self.trees) << _HASH_BITS | codes.astype(np.int64)

    def ranges(
        self, keys: np.ndarray, depths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return, per tree, the range of entries that match each query's first ``depths`` bits."""
        suffix_mask = (1 << _HASH_BITS - depths[:, None]) - 1
        # Search one tree at a time across all queries, for cache locality.
        low = np.searchsorted(self.keys, (keys & ~suffix_mask).T).T
        return low, np.searchsorted(self.keys, (keys | suffix_mask).T, "right").T

    def next_depths(
        self, keys: np.ndarray, low: np.ndarray, high: np.ndarray
    ) -> np.ndarray:
        """Return each query's longest common prefix length with entries adjacent to its ranges."""
        no_match = (1 << _HASH_BITS) - 1
        left_xor = np.where(low > 0, keys ^ self.keys[low - 1], no_match)
        right_xor = np.where(
            high < len(self.keys), keys ^ self.keys.take(high, mode="clip"), no_match
        )
        min_xor = np.minimum(left_xor, right_xor).min(axis=1, initial=no_match)
        return _HASH_BITS - np.frexp(min_xor)[1].astype(np.int64)


def search_bottom_up(
    forest: PrefixForest, top_k: TopKResults, active_queries: np.ndarray, recall: float
) -> None:
    """Score matches on progressively shorter prefixes until each query meets the recall target."""
    norms = np.linalg.norm(top_k.queries[active_queries], axis=1)
    keys = forest.hash(
        np.pad(top_k.queries[active_queries] / norms[:, None], [(0, 0), (0, 1)])
    )
    low = high = np.searchsorted(forest.keys, keys)
    seen = np.zeros((len(active_queries), len(top_k.vectors)), bool)
    depths = forest.next_depths(keys, low, high)
    while len(active_queries):
        next_low, next_high = forest.ranges(keys, depths)
        starts = np.hstack([next_low, high])
        lengths = np.hstack([low - next_low, next_high - high])
        next_seen = seen.copy()
        for query_seen, query_starts, query_lengths in zip(next_seen, starts, lengths):
            query_seen[forest.rows[expand_ranges(query_starts, query_lengths)]] = True
        query_idx, row_idx = np.divmod(
            np.flatnonzero(next_seen ^ seen), next_seen.shape[1]
        )
        top_k.offer(active_queries[query_idx], row_idx)

        # No new entry matches before the next depth, so all longer prefixes are exhausted.
        next_depths = forest.next_depths(keys, next_low, next_high)
        cosines = np.clip(
            top_k.kth_scores[active_queries] / (norms * forest.length), -1, 1
        )
        collision_prob = (1 - np.arccos(cosines) / np.pi) ** (next_depths + 1)
        is_active = (depths > 0) & ((1 - collision_prob) ** forest.trees >= 1 - recall)
        state = active_queries, norms, keys, next_low, next_high, next_seen, next_depths
        active_queries, norms, keys, low, high, seen, depths = (
            array[is_active] for array in state
        )


def approximate_top_k(
    rows: DataFrame,
    queries: DataFrame,
    k: int,
    recall: float = 0.95,
    trees: int = 64,
    seed: int = 0,
    shard_rows: int = 16_384,
    block_queries: int = 1_024,
) -> DataFrame:
    """Return each query's approximate top k rows by inner product, or all rows if there are fewer.

    Every row is indexed, and each true neighbour is found with probability at least ``recall``.
    Scores are exact, in double precision. Zero vectors are excluded. See
    :func:`rungwise.llm.search.search_shards` for the output schema, tie-breaking and handling of
    invalid or duplicate rows. The result is empty if either input is empty.
    """

    def search_shard(top_k: TopKResults) -> None:
        forest = PrefixForest(top_k.vectors, trees, seed)
        query_idx = np.arange(len(top_k.queries))
        batch_size = max(1, _BATCH_ENTRIES // len(forest.keys))
        for start in query_idx[::batch_size]:
            search_bottom_up(
                forest, top_k, query_idx[start : start + batch_size], recall
            )

    is_nonzero = exists("embedding", lambda x: x != 0)
    rows = rows.where(is_nonzero)
    queries = queries.where(is_nonzero)
    return search_shards(rows, queries, k, search_shard, shard_rows, block_queries)
