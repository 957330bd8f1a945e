"""Tests for exact and approximate inner-product search against a brute-force baseline."""

import math

import numpy as np
import pyarrow as pa
import pytest

from rungwise.llm import jobs
from rungwise.llm.ball_tree import branch_and_bound, exact_top_k
from rungwise.llm.prefix_forest import PrefixForest, approximate_top_k, search_bottom_up
from rungwise.llm.search import TopKResults
from tests.support import (
    assert_matches_sql_definition,
    make_df,
    read_stored_rows,
    values,
)

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>"
RESULT_COLUMNS = ["query_id", "rank", "vec_id", "score"]
INVALID_EMBEDDINGS = [
    (900, None),
    (901, [None, 1]),
    (902, [math.nan, 1]),
    (903, [-math.inf, 1]),
    (None, [1, 1]),
]


def brute_force_top_k(rows, queries, k):
    for query_id, query in queries:
        scores = [
            (-math.fsum(np.multiply(query, vector)), i)
            for i, vector in rows
            if i != query_id
        ]
        for rank, (score, vec_id) in enumerate(sorted(scores)[:k], 1):
            yield query_id, rank, vec_id, -score


def recall(actual, expected):
    actual, expected = (
        {(row[0], row[2]) for row in rows} for rows in (actual, expected)
    )
    return len(actual & expected) / len(expected)


class CountingTopKTracker(TopKResults):
    offered = 0

    def offer(self, queries, rows):
        self.offered += len(rows)
        super().offer(queries, rows)


def make_clustered_tracker():
    rng = np.random.default_rng(2)
    vectors = np.repeat(rng.normal(size=(40, 16)), 100, 0) + rng.normal(
        0, 0.05, (4000, 16)
    )
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    shard = pa.table(
        {"id": range(4000), "vector": list(vectors), "floor": [-math.inf] * 4000}
    )
    return CountingTopKTracker(shard, shard.take(np.arange(0, 4000, 100)), k=5)


def test_exact_search_over_many_shards_breaks_ties_by_id(spark):
    rng = np.random.default_rng(1)
    vectors = [
        *rng.integers(-3, 4, (300, 4)).tolist(),
        *[[3, 3, 3, 3]] * 150,
        [0, 0, 0, 0],
    ]
    rows = list(zip(rng.permutation(451).tolist(), vectors))
    queries = sorted(rows[::10])
    df = make_df(spark, EMBEDDINGS_SCHEMA, rows + rows[:9] + INVALID_EMBEDDINGS)
    sizes = {"leaf_rows": 8, "shard_rows": 100, "block_queries": 20}
    result_df = exact_top_k(df, make_df(spark, EMBEDDINGS_SCHEMA, queries), 5, **sizes)
    assert values(result_df, *RESULT_COLUMNS) == list(
        brute_force_top_k(rows, queries, 5)
    )


@pytest.mark.parametrize("shard_rows", [1, 100])
def test_integer_scores_stay_exact_beyond_double_precision(spark, shard_rows):
    rows = [
        (1, [2**30, 1]),
        (2, [2**30, 2]),
        (3, [2**30, 3]),
        (4, [-(2**30), 0]),
        (5, [2**32, 0]),
    ]
    df = make_df(spark, "vec_id long, embedding array<long>", rows)
    result_df = exact_top_k(df, df.where("vec_id = 1"), 5, shard_rows=shard_rows)
    assert values(result_df, *RESULT_COLUMNS) == [
        (1, 1, 3, 2**60 + 3),
        (1, 2, 2, 2**60 + 2),
        (1, 3, 4, -(2**60)),
    ]


def test_ball_tree_prunes_nodes_bounded_below_kth_score():
    tracker = make_clustered_tracker()
    tracker.kth_scores[:] = 0.9
    branch_and_bound(tracker, leaf_rows=32)
    assert len(tracker.found()["score"]) == 40 * 5 and tracker.offered <= 40 * 100


def test_forest_scores_few_candidates_for_well_separated_clusters():
    tracker = make_clustered_tracker()
    search_bottom_up(
        PrefixForest(tracker.vectors, trees=32, seed=0),
        tracker,
        np.arange(40),
        recall=0.95,
    )
    results = tracker.found()
    assert (results["query_id"] // 100 == results["vec_id"] // 100).all()
    assert len(results["score"]) == 40 * 5 and tracker.offered < 40 * 200


def test_forest_finds_top_inner_products_with_varying_vector_norms(spark):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(900, 12)) * rng.lognormal(size=(900, 1))
    rows = list(enumerate(vectors.tolist()))
    df = make_df(spark, EMBEDDINGS_SCHEMA, rows)
    queries_df = make_df(spark, EMBEDDINGS_SCHEMA, rows[::20])
    result_df = approximate_top_k(df, queries_df, 10, shard_rows=300, block_queries=20)
    actual = values(result_df, *RESULT_COLUMNS)
    assert (
        len(actual) == 450
        and recall(actual, brute_force_top_k(rows, rows[::20], 10)) >= 0.95
    )
    for query_id, _, vec_id, score in actual:
        assert score == pytest.approx(
            np.dot(rows[query_id][1], rows[vec_id][1]), rel=1e-12
        )


@pytest.mark.parametrize("search", [exact_top_k, approximate_top_k])
def test_large_k_returns_all_candidates_and_ignores_invalid_vectors(spark, search):
    rows = [(1, [1.0, 0.0]), (2, [-1.0, 0.0]), (3, [1.0, 0.0]), (4, [1.0, 0.0])]
    zero_vector_rows = [(5, [0.0, 0.0])]
    df = make_df(
        spark,
        EMBEDDINGS_SCHEMA,
        rows + zero_vector_rows + INVALID_EMBEDDINGS + [(6, [1.0]), (7, [])],
    )
    df = df.withColumns({name: df.vec_id for name in ("id", "shard", "score", "rank")})
    rows += zero_vector_rows if search is exact_top_k else []
    assert values(search(df, df, 20), *RESULT_COLUMNS) == list(
        brute_force_top_k(rows, rows, 20)
    )
    assert search(df.limit(0), df, 3).collect() == []
    assert search(df, df.limit(0), 3).collect() == []


def test_exact_job_matches_sql_definition(spark, data_root):
    data_dir = data_root / "sf0.1"
    assert_matches_sql_definition(
        jobs.exact_neighbours(spark, data_dir), "exact_neighbours", data_dir
    )


def test_approximate_job_meets_recall_target(spark, data_root):
    rows = [
        (r["vec_id"], r["embedding"])
        for r in read_stored_rows(data_root / "sf0.1", "embeddings")
    ]
    expected = brute_force_top_k(rows, [row for row in rows if row[0] % 20 == 0], 20)
    actual = values(
        jobs.approximate_neighbours(spark, data_root / "sf0.1"), *RESULT_COLUMNS
    )
    assert recall(actual, expected) >= 0.95
