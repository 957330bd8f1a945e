"""Exact top-k maximum inner product search, using branch and bound over a ball tree per shard.

Scores within a ball are bounded above by ``query · centre + |query| * radius``. See Ram and Gray,
"Maximum inner-product search using cone trees" (2012).
"""

import heapq
from itertools import count

import numpy as np
from pyspark.sql import DataFrame

from rungwise.llm.search import TopKResults, search_shards

# Widen bounds by this fraction of the maximum possible score so rounding never prunes a top-k row.
_ROUNDING_TOLERANCE = 1e-9


class BallTreeNode:
    """A subset of matrix rows, recursively bisected along its widest spread down to leaf size."""

    def __init__(self, vectors: np.ndarray, rows: np.ndarray, leaf_rows: int):
        points = vectors[rows]
        self.rows, self.centre = rows, points.mean(axis=0)
        distances = np.linalg.norm(points - self.centre, axis=1)
        self.radius = distances.max()
        self.halves = []
        if len(rows) > leaf_rows:
            left_pivot = points[distances.argmax()]
            right_pivot = points[np.linalg.norm(points - left_pivot, axis=1).argmax()]
            sorted_rows = rows[
                np.argsort(points @ (right_pivot - left_pivot), kind="stable")
            ]
            self.halves = [
                BallTreeNode(vectors, half, leaf_rows)
                for half in np.array_split(sorted_rows, 2)
            ]


def branch_and_bound(top_k: TopKResults, leaf_rows: int) -> None:
    """Run a best-first search of one shard's ball tree for a block of queries.

    A node is pruned for a query when its upper bound is below that query's current kth score.
    """
    vectors, queries = (
        np.asarray(matrix, float) for matrix in (top_k.vectors, top_k.queries)
    )
    root = BallTreeNode(vectors, np.arange(len(vectors)), leaf_rows)
    norms = np.linalg.norm(queries, axis=1)
    tolerance = (
        _ROUNDING_TOLERANCE * norms * (np.linalg.norm(root.centre) + root.radius)
    )
    heap, tiebreaker = [], count()

    def enqueue(node: BallTreeNode, query_idx: np.ndarray) -> None:
        bounds = (
            queries[query_idx] @ node.centre
            + norms[query_idx] * node.radius
            + tolerance[query_idx]
        )
        heapq.heappush(
            heap, (-bounds.mean(), next(tiebreaker), node, query_idx, bounds)
        )

    enqueue(root, np.arange(len(norms)))
    while heap:
        _, _, node, query_idx, bounds = heapq.heappop(heap)
        query_idx = query_idx[bounds >= top_k.kth_scores[query_idx]]
        if not len(query_idx):
            continue
        for child in node.halves:
            enqueue(child, query_idx)
        if not node.halves:
            scores = queries[query_idx] @ vectors[node.rows].T
            query_pos, row_pos = np.nonzero(
                scores >= (top_k.kth_scores - tolerance)[query_idx, None]
            )
            top_k.offer(query_idx[query_pos], node.rows[row_pos])


def exact_top_k(
    rows: DataFrame,
    queries: DataFrame,
    k: int,
    leaf_rows: int = 128,
    shard_rows: int = 16_384,
    block_queries: int = 4_096,
) -> DataFrame:
    """Return the top k rows by inner product for each query, or all rows if there are fewer.

    See :func:`rungwise.llm.search.search_shards` for the schema, tie-breaking and handling of
    invalid rows. The result is empty if either input is empty.
    """

    def search_shard(top_k: TopKResults) -> None:
        branch_and_bound(top_k, leaf_rows)

    return search_shards(rows, queries, k, search_shard, shard_rows, block_queries)
