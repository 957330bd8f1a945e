"""Tests that LSH forest clusters match those from an all-pairs comparison."""

from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import col, least, lit

from rungwise.llm.jobs import near_duplicates
from rungwise.llm.lsh_forest import ForestConfig
from rungwise.llm.near_duplicates import drop_near_duplicates, cluster_near_duplicates
from rungwise.llm.shingles import (
    generate_hash_multipliers,
    shingle_set,
    minhash_signature,
)
from tests.llm.brute_force import near_duplicate_clusters
from tests.llm.texts import (
    assert_extra_columns_unchanged,
    make_documents_df,
    apply_random_edits,
    random_text,
)
from tests.support import read_stored_rows, values


def numbered_words(start, stop):
    return " ".join(f"w{number}" for number in range(start, stop))


@pytest.mark.parametrize("size", [20, 3000])
def test_minhash_estimates_jaccard_similarity(size):
    multipliers = generate_hash_multipliers(4000, seed=1)
    full_signature, subset_signature = (
        np.frombuffer(
            minhash_signature(
                shingle_set(numbered_words(0, n).encode(), 1), multipliers
            ),
            np.uint8,
        )
        for n in (size, size * 4 // 5)
    )
    assert np.mean(full_signature == subset_signature) == pytest.approx(0.8, abs=0.03)


def test_clusters_match_brute_force_for_many_documents_near_threshold(spark, at_scale):
    rng = Random(4)
    base = random_text(rng, 100)
    edit_chain = [random_text(rng, 100)]
    for _ in range(12):
        edit_chain.append(apply_random_edits(rng, edit_chain[-1], 2))
    texts = [
        apply_random_edits(rng, base, rng.randint(0, 5)) for _ in range(150)
    ] + edit_chain
    texts += [
        None,
        "",
        " \t\n",
        " \t\n",
        "One",
        "oNE\x0b",
        "É",
        "é",
        "a b",
        "a b",
        "a b a b",
    ]
    # A Jaccard similarity of 17/20 exactly meets the threshold; 84/99 falls just below it.
    texts += [
        numbered_words(0, 19),
        numbered_words(0, 22),
        numbered_words(100, 186),
        numbered_words(100, 201),
    ]
    texts += [numbered_words(1000, 60_000), numbered_words(1500, 60_000)]
    rows = list(zip(rng.sample(range(-100, 1000), len(texts)), texts))
    forest = ForestConfig(leaf_size=4, crowd_size=20, tile_weight=6000)
    clusters = cluster_near_duplicates(make_documents_df(spark, rows), 3, 0.85, forest)
    assert values(clusters, *clusters.columns) == near_duplicate_clusters(rows, 3, 85)


def test_skips_redundant_comparisons_within_large_cluster(spark):
    entries = spark.range(1002).select(
        lit(7).alias("root"),
        col("id").alias("node"),
        least("id", lit(2)).alias("group"),
        lit(1).alias("weight"),
    )
    assignments = ForestConfig(tile_weight=50).root_seats(entries)
    assert values(assignments.groupBy("group").count(), "group", "count") == [
        (0, 21),
        (1, 21),
        (2, 1000),
    ]


def test_shared_boilerplate_does_not_trigger_all_pairs_comparison(spark):
    class SpyForestConfig(ForestConfig):
        def root_seats(self, entries):
            oversized_bucket_nodes.extend(values(entries.where("size > 20"), "node"))
            return super().root_seats(entries)

    oversized_bucket_nodes = []
    rows = [
        (n, f"{numbered_words(0, 80)} {numbered_words(100 * n, 100 * n + 25)}")
        for n in range(1, 300)
    ]
    clusters = cluster_near_duplicates(
        make_documents_df(spark, rows), forest=SpyForestConfig(crowd_size=20)
    )
    assert clusters.where("kept").count() == len(rows) and oversized_bucket_nodes == []


def test_keeps_one_row_per_cluster(spark):
    rng = Random(5)
    first, second, third = (random_text(rng, 200) for _ in range(3))
    rows = [
        (2, first),
        (1, apply_random_edits(rng, first, 1)),
        (None, first),
        (3, second),
        (3, second),
    ]
    rows += [(None, third), (4, None), (5, ""), (2, "another text under a used id")]
    deduplicated = drop_near_duplicates(make_documents_df(spark, rows)).collect()
    expected = [rows[i] for i in (1, 3, 5, 6, 7, 8)]
    assert sorted(((r.doc_id, r.text) for r in deduplicated), key=repr) == sorted(
        expected, key=repr
    )
    assert_extra_columns_unchanged(deduplicated)


def test_empty_input_returns_no_clusters(spark):
    assert cluster_near_duplicates(make_documents_df(spark, [])).collect() == []


def test_job_matches_brute_force_on_sample_data(spark, data_root):
    rows = [
        (row["doc_id"], row["text"])
        for row in read_stored_rows(data_root / "sf0.01", "documents")
    ]
    clusters = near_duplicates(spark, data_root / "sf0.01")
    assert values(clusters, *clusters.columns) == near_duplicate_clusters(rows, 3, 85)
