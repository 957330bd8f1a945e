"""Batch inner-product search over a sharded index.

Rows are hash-partitioned by id into shards and queries into blocks, so duplicate vectors cause no
skew. Each task processes one shard and one block. A block first searches a single shard. Each
query's kth score there is then used as a lower bound to stop early in the remaining shards.
"""

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    count,
    desc,
    explode,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import IntegralType, StructType

from rungwise.sources.scratch import checkpoint

# Candidates are scored in batches of this many vector components, to fit in the CPU cache.
_BATCH_COMPONENTS = 1 << 15


class TopKResults:
    """The running top k rows of a shard for each query in a block. Rows must be sorted by id."""

    def __init__(self, shard: pa.Table, block: pa.Table, k: int):
        self.vectors = _to_matrix(shard)
        self.queries = _to_matrix(block)
        self.kth_scores = block["floor"].fill_null(-np.inf).to_numpy().copy()
        self._ids = shard["id"].to_numpy()
        self._query_ids = block["id"].to_numpy()
        min_score = (
            -np.inf if self.vectors.dtype == np.float64 else -np.iinfo(np.int64).max
        )
        self._scores = np.full((len(block), k), min_score)
        self._rows = np.full((len(block), k), len(shard))

    def offer(self, query_idx: np.ndarray, row_idx: np.ndarray) -> None:
        """Score (query, row) pairs and update the top k. Each pair must be passed at most once.

        Unlike a matrix product, this gives bitwise-identical scores for equal vectors.
        """
        scores = np.empty(len(row_idx), self._scores.dtype)
        batch_size = math.ceil(_BATCH_COMPONENTS / (1 + self.vectors.shape[1]))
        for start in range(0, len(row_idx), batch_size):
            batch = slice(start, start + batch_size)
            pairs = self.queries.take(query_idx[batch], 0), self.vectors.take(
                row_idx[batch], 0
            )
            np.einsum("ij,ij->i", *pairs, out=scores[batch])
        candidates = np.flatnonzero(scores >= self.kth_scores[query_idx])
        candidates = candidates[
            self._ids[row_idx[candidates]] != self._query_ids[query_idx[candidates]]
        ]

        k = self._rows.shape[1]
        affected = np.unique(query_idx[candidates])
        query_idx = np.append(query_idx[candidates], np.repeat(affected, k))
        row_idx = np.append(row_idx[candidates], self._rows[affected])
        scores = np.append(scores[candidates], self._scores[affected])
        order = np.lexsort((row_idx, -scores, query_idx))
        top_idx = order[
            np.searchsorted(query_idx[order], affected)[:, None] + np.arange(k)
        ]
        self._rows[affected], self._scores[affected] = row_idx[top_idx], scores[top_idx]
        np.maximum(self.kth_scores, self._scores[:, -1], out=self.kth_scores)

    def found(self) -> dict[str, np.ndarray]:
        filled = np.nonzero(self._rows < len(self._ids))
        return {
            "query_id": self._query_ids[filled[0]],
            "vec_id": self._ids[self._rows[filled]],
            "score": self._scores[filled],
        }


def _to_matrix(table: pa.Table) -> np.ndarray:
    components = pc.list_flatten(table["vector"]).to_numpy()
    components = components.astype(
        np.int64 if components.dtype.kind == "i" else np.float64
    )
    return components.reshape(len(table), len(components) // len(table))


def _prepare_vectors(df: DataFrame, score_type: str) -> DataFrame:
    squared_norm = aggregate(
        "embedding", lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    in_range = squared_norm < (2.0**63 if score_type == "long" else math.inf)
    valid_df = df.where(col("vec_id").isNotNull() & in_range)
    by_id = valid_df.groupBy(col("vec_id").cast("long").alias("id"))
    return checkpoint(by_id.agg(F.min("embedding").alias("vector")))


def search_shards(
    rows: DataFrame,
    queries: DataFrame,
    k: int,
    search_shard: Callable[[TopKResults], None],
    shard_rows: int,
    block_queries: int,
) -> DataFrame:
    """Return ``query_id``, ``rank``, ``vec_id`` and ``score`` for each query's top k candidates.

    Both inputs need ``vec_id`` and ``embedding`` columns, and either both or neither must have
    integer embeddings. Scores are exact bigints for integer embeddings and doubles otherwise. A
    query never matches its own id, and ties go to the smaller id. Only vectors of the same
    dimension are compared.

    Rows are dropped if they have a null id or vector, a null or non-finite component, or a norm
    large enough to overflow a score. Duplicate ids keep only their smallest vector.
    """
    dtypes = {df.schema["embedding"].dataType.elementType for df in (rows, queries)}
    score_types = {
        "long" if isinstance(dtype, IntegralType) else "double" for dtype in dtypes
    }
    if k < 1 or len(score_types) > 1:
        raise ValueError(
            "k is at least 1, and integer vectors meet only integer vectors"
        )
    (score_type,) = score_types
    rows, queries = _prepare_vectors(rows, score_type), _prepare_vectors(
        queries, score_type
    )
    n_shards = max(1, math.ceil(rows.count() / shard_rows))
    n_blocks = max(1, math.ceil(queries.count() / block_queries))
    result_schema = StructType.fromDDL(
        f"query_id long, vec_id long, score {score_type}"
    )
    arrow_schema = to_arrow_schema(result_schema)

    def search_cogroup(shard: pa.Table, block: pa.Table) -> pa.Table:
        if not len(shard) or not len(block):
            return arrow_schema.empty_table()
        top_k = TopKResults(shard.sort_by("id"), block, k)
        search_shard(top_k)
        return pa.table(top_k.found(), arrow_schema)

    def run_search_pass(pair_filter: Column, query_df: DataFrame) -> DataFrame:
        def partition_and_replicate(
            df: DataFrame,
            partition_col: str,
            n_partitions: int,
            replica_col: str,
            n_replicas: int,
        ):
            return (
                df.withColumn(
                    partition_col, pmod(xxhash64("id"), lit(n_partitions)).cast("int")
                )
                .withColumn(replica_col, explode(sequence(lit(0), lit(n_replicas - 1))))
                .where(pair_filter)
                .withColumn("width", size("vector"))
                .groupBy("shard", "block", "width")
            )

        return (
            partition_and_replicate(rows, "shard", n_shards, "block", n_blocks)
            .cogroup(
                partition_and_replicate(query_df, "block", n_blocks, "shard", n_shards)
            )
            .applyInArrow(search_cogroup, result_schema)
        )

    is_first_shard = col("block") % n_shards == col("shard")
    hits = run_search_pass(is_first_shard, queries.withColumn("floor", lit(-math.inf)))
    if n_shards > 1:
        hits = checkpoint(hits)
        lower_bounds = hits.groupBy(col("query_id").alias("id")).agg(
            when(count("*") == k, F.min("score").cast("double")).alias("floor")
        )
        hits = hits.union(
            run_search_pass(~is_first_shard, queries.join(lower_bounds, "id", "left"))
        )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return hits.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        col("rank") <= k
    )
