"""Near-duplicate document clustering with an LSH forest and exact verification of every match.

Identical texts are first collapsed into one node. Each node is compared with its longest-prefix
neighbours in the forest, which clusters nearly all duplicates in a few comparisons per node. A
second pass over the root buckets compares only nodes that are still in different clusters. Before
that pass, large buckets are pruned of nodes that provably match no other cluster, such as pages
that only share a template. Pruning never loses a match.
"""

from collections.abc import Iterator
from fractions import Fraction
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    first,
    lit,
    monotonically_increasing_id,
    sha2,
    struct,
    unhex,
    when,
)

from rungwise.llm.arrays import map_values
from rungwise.llm.corpus import NULL_ID_SENTINEL, document_sort_key
from rungwise.llm.lsh_forest import ForestConfig
from rungwise.llm.shingles import (
    generate_hash_multipliers,
    shingle_set,
    minhash_signature,
    find_similar_pairs,
)
from rungwise.operators.graph import connected_components
from rungwise.operators.keyed import first_per_key
from rungwise.operators.skew import broadcast_if_small, filter_by_keys, lookup_join
from rungwise.sources.scratch import checkpoint

# Fixed weight added to each node's shingle count. It bounds the number of short texts in a tile.
_NODE_WEIGHT = 200
_ROW_KEY = ["doc", "digest"]


def _row_key() -> list[Column]:
    digest = unhex(sha2(coalesce("text", lit("")), 256))
    return [document_sort_key("doc_id").alias("doc"), digest.alias("digest")]


def _compute_sketches(
    docs: DataFrame, words: int, threshold: float, forest: ForestConfig
) -> DataFrame:
    multipliers = generate_hash_multipliers(
        forest.signature_length(threshold), forest.seed
    )

    def compute_minhash(text: bytes | None) -> tuple[int, bytes]:
        shingles = shingle_set(text or b"", words)
        return len(shingles), minhash_signature(shingles, multipliers)

    sketch = map_values(
        col("text").cast("binary"), compute_minhash, "n_shingles long, signature binary"
    )
    sketches = docs.select("doc_id", *_row_key(), sketch.alias("sketch"))
    return checkpoint(sketches.select("doc_id", *_ROW_KEY, "sketch.*"))


def _as_fraction(threshold: float) -> Fraction:
    return Fraction(threshold).limit_denominator(10**6)


def _spanning_edges(src: np.ndarray, dst: np.ndarray) -> Iterator[tuple[int, int]]:
    """Reduce the edges to a forest with the same connected components, using union-find."""
    nodes, endpoints = np.unique(np.stack([src, dst]), return_inverse=True)
    parent = np.arange(len(nodes))
    while (endpoints[0] != endpoints[1]).any():
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while (parent != parent[parent]).any():
            parent = parent[parent]
        endpoints = parent[endpoints]
    is_child = nodes != nodes[parent]
    return zip(nodes[is_child].tolist(), nodes[parent][is_child].tolist())


def _verify_candidates(
    assignments: DataFrame, texts: DataFrame, words: int, threshold: float
) -> DataFrame:
    """Compare each cell's sides by exact Jaccard. Return each matched ``group`` and its ``label``."""
    exact_threshold = _as_fraction(threshold)

    def find_cell_edges(cell: list[dict]) -> Iterator[tuple[int, int]]:
        groups = np.array([row["group"] for row in cell])
        left = slice(sum(row["left"] for row in cell))
        right = slice(sum(not row["right"] for row in cell), None)
        shingle_sets = [shingle_set(row["text"], words) for row in cell]
        left_idx, right_idx = np.nonzero(
            find_similar_pairs(shingle_sets, left, right, exact_threshold)
        )
        return _spanning_edges(groups[left][left_idx], groups[right][right_idx])

    def verify_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        cells = (list(cell) for _, cell in groupby(rows, itemgetter("cell")))
        edges = np.fromiter(
            (edge for cell in cells for edge in find_cell_edges(cell)), (np.int64, 2)
        )
        yield pa.record_batch({"a": edges[:, 0], "b": edges[:, 1]})

    edges = (
        texts.join(broadcast_if_small(checkpoint(assignments)), "node")
        .repartition("cell")
        .sortWithinPartitions("cell", "right")
        .mapInArrow(verify_partition, "a long, b long")
    )
    return connected_components(checkpoint(edges.distinct())).toDF("group", "label")


def _prune_unmatchable_nodes(
    entries: DataFrame,
    in_large_bucket: Column,
    texts: DataFrame,
    words: int,
    threshold: float,
) -> DataFrame:
    """Prune unmatchable nodes from large buckets using shingle counts, without pairwise comparison.

    A match must contain at least the ``threshold`` fraction of a node's shingles. A node therefore
    has no match outside its cluster if all other clusters in the large buckets together have fewer.
    """
    large_bucket_nodes = checkpoint(
        entries.where(in_large_bucket).select("node", "group").distinct()
    )
    if large_bucket_nodes.isEmpty():
        return entries

    def hash_shingles(text: bytes) -> np.ndarray:
        return shingle_set(text, words).view(np.int64)

    exploded_shingles = explode(map_values("text", hash_shingles, "array<long>")).alias(
        "shingle"
    )
    members = texts.join(broadcast_if_small(large_bucket_nodes), "node")
    node_shingles = checkpoint(members.select("node", "group", exploded_shingles))
    shingle_flags = node_shingles.groupBy("shingle").agg(
        (F.min("group") < F.max("group")).alias("shared")
    )
    min_overlap = _as_fraction(threshold)
    below_threshold = (
        count("shared") * min_overlap.denominator < count("*") * min_overlap.numerator
    )
    unmatchable_nodes = (
        lookup_join(
            node_shingles,
            checkpoint(shingle_flags.where("shared")),
            ["shingle"],
            "left",
            ["node"],
        )
        .groupBy("node")
        .agg(below_threshold.alias("is_loner"))
        .where("is_loner")
    )
    flagged_entries = lookup_join(
        entries, checkpoint(unmatchable_nodes), ["node"], "left", ["tree"]
    )
    return flagged_entries.where(~in_large_bucket | col("is_loner").isNull()).drop(
        "is_loner"
    )


def _apply_group_merges(df: DataFrame, merges: DataFrame) -> DataFrame:
    merged = lookup_join(
        df, merges.toDF("group", "merged_into"), ["group"], "left", ["node"]
    )
    return merged.withColumn("group", coalesce("merged_into", "group")).drop(
        "merged_into"
    )


def _deduplicate_repeated_keys(df: DataFrame, duplicate_keys: DataFrame) -> DataFrame:
    """Keep one row per key in ``duplicate_keys``, without shuffling the other rows."""
    if duplicate_keys.isEmpty():
        return df
    deduplicated = first_per_key(filter_by_keys(df, duplicate_keys), _ROW_KEY, "doc")
    return filter_by_keys(df, duplicate_keys, "anti").union(deduplicated)


def _cluster_documents(
    docs: DataFrame, words: int, threshold: float, forest: ForestConfig
) -> tuple[DataFrame, DataFrame]:
    """Return each row's sketch with its cluster's canonical key (``keeper``), and the duplicate keys."""
    if words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "a shingle has at least one word, and the threshold lies in (0, 1]"
        )
    sketches = _compute_sketches(docs, words, threshold, forest)
    non_empty = sketches.where("n_shingles > 0")
    duplicate_keys = checkpoint(
        non_empty.groupBy(*_ROW_KEY).count().where("count > 1").drop("count")
    )
    distinct_texts = non_empty.groupBy("digest").agg(
        F.min("doc").alias("doc"),
        count("*").alias("copies"),
        (first("n_shingles") + _NODE_WEIGHT).alias("weight"),
        first("signature").alias("signature"),
    )
    nodes = checkpoint(distinct_texts.withColumn("node", monotonically_increasing_id()))
    entries = forest.plant(nodes, threshold)

    candidates = checkpoint(
        nodes.join(entries.select("node").distinct(), "node", "semi").select(
            "node", *_ROW_KEY
        )
    )
    texts = _deduplicate_repeated_keys(
        docs.select(*_row_key(), col("text").cast("binary")), duplicate_keys
    )
    texts = checkpoint(
        texts.join(broadcast_if_small(candidates), _ROW_KEY).select("node", "text")
    )

    def add_group(df: DataFrame) -> DataFrame:
        return _apply_group_merges(
            df.withColumn("group", col("node")), neighbour_merges
        )

    neighbour_merges = _verify_candidates(
        forest.neighbour_seats(entries), texts, words, threshold
    )
    in_large_bucket = col("size") > forest.crowd_size
    pruned_entries = _prune_unmatchable_nodes(
        add_group(entries), in_large_bucket, texts, words, threshold
    )
    root_merges = _verify_candidates(
        forest.root_seats(pruned_entries), texts, words, threshold
    )

    members = checkpoint(
        _apply_group_merges(
            add_group(nodes.select("node", "copies", *_ROW_KEY)), root_merges
        )
    )
    clusters = members.groupBy("group").agg(
        F.min(struct(*_ROW_KEY)).alias("keeper"), F.sum("copies").alias("rows")
    )
    clusters = checkpoint(clusters.where("rows > 1").drop("rows"))
    canonical_keys = lookup_join(
        members, clusters, ["group"], spread_by=["node"]
    ).select("digest", "keeper")
    clustered = lookup_join(
        sketches, checkpoint(canonical_keys), ["digest"], "left", ["doc"]
    )
    return (
        clustered.withColumn("keeper", coalesce("keeper", struct(*_ROW_KEY))),
        duplicate_keys,
    )


def cluster_near_duplicates(
    docs: DataFrame,
    words: int = 5,
    threshold: float = 0.8,
    forest: ForestConfig = ForestConfig(),
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    Two documents match if the Jaccard similarity of their full-text shingle sets (``words`` words
    per shingle) is at least ``threshold``. Clusters are the connected components of these matches.
    Each is identified by its smallest id, and that document is the one to keep.

    Texts that are null or have no words never match. Rows that share an id are clustered by their
    own texts. ``component_id`` is null only if every member of the cluster has a null id.
    """
    clustered, _ = _cluster_documents(docs, words, threshold, forest)
    component = when(col("keeper.doc") < NULL_ID_SENTINEL, col("keeper.doc")).otherwise(
        col("doc_id")
    )
    return clustered.select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        (col("doc") == col("keeper.doc")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    words: int = 5,
    threshold: float = 0.8,
    forest: ForestConfig = ForestConfig(),
) -> DataFrame:
    """Keep one row per cluster from :func:`cluster_near_duplicates`, even with duplicate ids or rows.

    Rows with no words are always kept.
    """
    clustered, duplicate_keys = _cluster_documents(docs, words, threshold, forest)
    keys_to_drop = clustered.where(col("keeper") != struct(*_ROW_KEY)).select(*_ROW_KEY)
    packed = _deduplicate_repeated_keys(
        docs.select(*_row_key(), struct("*").alias("row")), duplicate_keys
    )
    return filter_by_keys(packed, checkpoint(keys_to_drop), "anti").select("row.*")
