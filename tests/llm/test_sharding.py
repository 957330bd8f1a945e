"""Tests for the two-pass shuffle into shards."""

from collections import Counter
from itertools import product
from random import Random
from zlib import crc32

import numpy as np
from pyspark.sql.functions import col, input_file_name

from rungwise.llm.buckets import assign_buckets
from rungwise.llm.jobs import shuffled_shards
from rungwise.llm.sharding import fisher_yates_order, shuffle_into_shards, write_shards
from tests.llm.texts import assert_extra_columns_unchanged, make_documents_df
from tests.support import make_df, read_stored_rows, values


def shuffle_by_swaps(swap_indices):
    permutation = list(range(len(swap_indices)))
    for i, j in enumerate(swap_indices):
        permutation[i], permutation[j] = permutation[j], permutation[i]
    return permutation


def assert_balanced_and_contiguous(rows, num_shards):
    sizes = Counter(row.shard for row in rows)
    assert (
        set(sizes) == set(range(num_shards))
        and max(sizes.values()) - min(sizes.values()) <= 1
    )
    expected_slots = [
        (shard, slot) for shard in range(num_shards) for slot in range(sizes[shard])
    ]
    assert sorted((row.shard, row.slot) for row in rows) == expected_slots


def test_fisher_yates_order_matches_in_place_swaps(spark):
    rng = Random(1)
    cases = [[0], *map(list, product(*(range(n) for n in range(1, 6))))]
    cases += [[rng.randint(0, i) for i in range(3000)], [0, *range(999)], [0] * 500]
    df = make_df(spark, "draws array<int>", [(indices,) for indices in cases])
    orders = df.select(fisher_yates_order(col("draws"))).collect()
    assert [order for (order,) in orders] == [
        shuffle_by_swaps(indices) for indices in cases
    ]


def test_edge_case_rows_are_written_once_in_slot_order(spark, tmp_path):
    rows = [(i, f"text {i}") for i in range(200)] + [(7, "a repeated row")] * 100
    rows += [(None, None), (None, None), (300, ""), (301, "long " * 50_000)]
    sharded_df = shuffle_into_shards(
        make_documents_df(spark, rows), shards=7, bucket_bytes=20_000
    )
    written_df = write_shards(sharded_df, str(tmp_path / "shards"))
    actual = written_df.withColumn("file", input_file_name()).collect()
    assert Counter((row.doc_id, row.text) for row in actual) == Counter(rows)
    assert_balanced_and_contiguous(actual, 7)
    assert_extra_columns_unchanged(actual)
    assert all(a.slot < b.slot for a, b in zip(actual, actual[1:]) if a.file == b.file)


def test_duplicate_rows_do_not_skew_buckets(spark):
    buckets = assign_buckets(
        make_documents_df(spark, [(1, "same")] * 1000), ["doc_id"], "text", 13_200
    )
    counts = values(buckets.rows.groupBy("bucket").count(), "bucket", "count")
    assert counts == values(buckets.counts, "bucket", "count")
    assert len(counts) == 10 and max(count for _, count in counts) < 150


def test_order_is_random_and_depends_on_seed_but_not_partitioning(spark):
    def get_shuffled_ids(docs_df, seed):
        sharded_df = shuffle_into_shards(docs_df, 4, seed, bucket_bytes=30_000)
        return [
            doc_id for _, _, doc_id in values(sharded_df, "shard", "slot", "doc_id")
        ]

    docs_df = make_documents_df(spark, [(i, "equal text") for i in range(2000)])
    baseline = get_shuffled_ids(docs_df, 1)
    assert baseline == get_shuffled_ids(docs_df.coalesce(1), 1)
    correlations = np.corrcoef(
        [baseline, get_shuffled_ids(docs_df, 2), range(2000), np.roll(baseline, 1)]
    )
    assert np.abs(correlations - np.eye(4)).max() < 0.1


def test_empty_table_has_no_shards(spark, tmp_path):
    sharded_df = shuffle_into_shards(make_documents_df(spark, []), 4)
    assert write_shards(sharded_df, str(tmp_path / "shards")).collect() == []


def test_job_lists_every_stored_document(spark, data_root):
    actual = shuffled_shards(spark, data_root / "sf0.001").collect()
    assert_balanced_and_contiguous(actual, 16)
    rows = read_stored_rows(data_root / "sf0.001", "documents")
    texts = {row["doc_id"]: row["text"].encode() for row in rows}
    assert {row.doc_id: (row.size, row.text_crc32) for row in actual} == {
        doc_id: (len(text) + 1, crc32(text)) for doc_id, text in texts.items()
    }
