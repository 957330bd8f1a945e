"""Check the generic operators against brute-force results and for partition balance under skew."""

from datetime import timedelta
from itertools import groupby
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id

from rungwise.operators.expectations import Expectations
from rungwise.operators.ids import with_surrogate_ids
from rungwise.operators.keyed import find_new_rows, upsert
from rungwise.operators.series import Series, rank_within
from rungwise.operators.skew import (
    BROADCAST_BYTES_SETTING,
    skew_join,
    fits_broadcast,
    filter_by_keys,
    lookup_join,
)
from rungwise.operators.spans import merge_spans
from tests.costs import max_rows_per_task, run_with_stage_metrics
from tests.rows import at
from tests.support import make_df, session_settings, values


def max_partition_share(df):
    """Return the fraction of rows in the largest partition. Callers use 16 shuffle partitions."""
    sizes = [size for _, size in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.fixture
def sixteen_tasks(spark, at_scale):
    settings = {
        "spark.sql.shuffle.partitions": "16",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, settings):
        yield


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where half the rows have key 0 and the rest have unique keys."""
    return spark.range(4000).withColumn("key", col("id") * (col("id") % 2))


def test_series_window_functions_match_python_reference(spark, either_way):
    rng = Random(3)
    keys = ["hot"] * 60 + [None] * 30 + ["small"] * 4 + ["single"]
    rows = [
        (key, position, rng.choice([None, *range(9)]))
        for position, key in enumerate(keys)
    ]
    result_df = (
        Series.of(
            make_df(spark, "key string, place int, x int", rows), ["key"], ["place"]
        )
        .previous(before="x")
        .following(after="x")
        .running_sum(total="x")
        .running_max(top="x")
        .running_min(floor="x", backward=True)
        .trailing_sums("place", last_20=20)
        .rows()
    )
    expected = []
    for _, group in groupby(rows, key=lambda row: row[0]):
        _, positions, xs = zip(*group)
        for i, position in enumerate(positions):
            prefix, suffix = (
                [x for x in frame if x is not None] for frame in (xs[: i + 1], xs[i:])
            )
            lag_and_lead = (None, *xs, None)[i : i + 3 : 2]
            running_aggs = (
                sum(prefix),
                max(prefix, default=None),
                min(suffix, default=None),
            )
            expected.append(
                (position, *lag_and_lead, *running_aggs, sum(positions[: i + 1][-20:]))
            )
    assert values(result_df, *result_df.drop("key", "x").columns) == expected


def test_series_below_hot_key_threshold_uses_single_shuffle(skewed, capsys):
    series = (
        Series.of(skewed, ["key"], ["id"])
        .previous(before="id")
        .running_sum(total="before")
    )
    series.running_max(top="total", backward=True).rows().explain()
    assert capsys.readouterr().out.count("Exchange") == 1


def test_hot_series_is_distributed_across_partitions(skewed, sixteen_tasks):
    numbered_df = Series.of(skewed, ["key"], ["id"]).running_sum(place=lit(1)).rows()
    assert max_partition_share(numbered_df.where("place > 0")) < 0.15


def test_lookup_join_above_broadcast_threshold_distributes_hot_key(
    spark, skewed, sixteen_tasks
):
    lookup_df = spark.range(4000).select(col("id").alias("key"), lit("x").alias("name"))
    assert max_partition_share(lookup_join(skewed, lookup_df, ["key"])) < 0.15


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_lookup_join_matches_standard_join(spark, at_scale, how):
    df = make_df(
        spark, "id int, key string", enumerate(["a", "b", None] * 20 + ["c", "d"])
    )
    lookup_df = make_df(
        spark, "key string, n int", [("a", 1), ("a", 2), ("c", 3), (None, 4)]
    )
    actual_df = lookup_join(df, lookup_df, ["key"], how)
    expected_df = df.join(lookup_df, "key", how)
    assert values(actual_df, *expected_df.columns) == values(
        expected_df, *expected_df.columns
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_skew_join_matches_standard_join(spark, at_scale, how):
    left_keys = ["left", "both", None] * 15 + ["right", "neither", "unmatched"]
    right_keys = ["right", "both", None] * 15 + ["left", "neither"]
    left_df = make_df(spark, "a int, key string", enumerate(left_keys))
    right_df = make_df(spark, "b int, key string", enumerate(right_keys))
    actual_df = skew_join(left_df, right_df, ["key"], how)
    expected_df = left_df.join(right_df, "key", how)
    assert values(actual_df, *expected_df.columns) == values(
        expected_df, *expected_df.columns
    )


def test_skew_join_distributes_single_row_fan_out_across_partitions(
    spark, skewed, sixteen_tasks
):
    assert (
        max_partition_share(
            skew_join(spark.range(1).toDF("key"), skewed, ["key"], "left")
        )
        < 0.2
    )


def test_filter_by_keys_matches_null_and_hot_keys(spark, either_way):
    df = make_df(
        spark, "id int, key string", enumerate(["a", "b", None] * 20 + ["c", "d"])
    )
    keys_df = make_df(spark, "key string", [("a",), ("a",), ("c",), (None,)])
    matched, unmatched = (
        filter_by_keys(df, keys_df, how).groupBy("key") for how in ("semi", "anti")
    )
    assert dict(matched.count().collect()) == {"a": 20, None: 20, "c": 1}
    assert dict(unmatched.count().collect()) == {"b": 20, "d": 1}


def test_broadcast_check_counts_bytes_not_rows(spark):
    with session_settings(spark, {BROADCAST_BYTES_SETTING: "1000"}):
        assert fits_broadcast(
            make_df(spark, "names array<string>", [(["short"],)] * 10)
        )
        assert not fits_broadcast(
            make_df(spark, "names array<string>", [(["long" * 300],)])
        )


def test_tied_scores_share_rank_across_partitions(spark, either_way):
    scores = [5] * 30 + [9, 9, -(2**63), 7]
    df = make_df(
        spark,
        "key int, member int, score long",
        [(1, *pair) for pair in enumerate(scores)],
    )
    ranked_df = rank_within(df, ["key"], "score", "member", "place")
    assert set(values(ranked_df, "score", "place")) == {
        (9, 1),
        (7, 3),
        (5, 4),
        (-(2**63), 34),
    }


def test_merge_spans_handles_inclusive_max_gap_and_nested_intervals(spark):
    bounds = [(0, 0), (20, 20), (40.01, 200), (60, 61), (215, 215), (300, 300)]
    schema = "key int, since timestamp_ntz, until timestamp_ntz, n int"
    spans_df = make_df(
        spark, schema, [(1, at(start), at(end), 1) for start, end in bounds]
    )
    merged_df = merge_spans(
        spans_df, ["key"], "since", "until", timedelta(minutes=20), {"n": F.sum}
    )
    assert values(merged_df, "since", "until", "n") == [
        (at(0), at(20), 2),
        (at(40.01), at(215), 3),
        (at(300), at(300), 1),
    ]


def test_upsert_overwrites_only_source_columns(spark):
    target_df = make_df(
        spark, "id int, a string, b string", [(1, "old", "kept"), (2, "same", "same")]
    )
    source_df = make_df(spark, "id int, a string", [(1, None), (3, "new")])
    merged = values(upsert(target_df, source_df, "id"), "id", "a", "b")
    assert merged == [(1, None, "kept"), (2, "same", "same"), (3, "new", None)]


def test_find_new_rows_excludes_existing_keys(spark, either_way):
    assert values(find_new_rows(spark.range(5), spark.range(3, 7), ["id"]), "id") == [
        (5,),
        (6,),
    ]


def test_surrogate_ids_are_unique_and_in_bounded_range(spark):
    df = spark.range(1000, numPartitions=100).toDF("n")
    ids = [row.id for row in with_surrogate_ids(df, 500).collect()]
    assert len(set(ids)) == 1000 and 500 < min(ids) and max(ids) < 3000


def test_expectations_count_failing_rows_or_distinct_values(spark):
    expectations = Expectations(
        not_null=["kind"],
        unique=["id"],
        accepted_values={"kind": ["ok"]},
        relationships={"id": ("parents", "id")},
    )
    rows = [(1, "ok"), (7, "OK"), (7, "OK"), (7, ""), (None, None), (None, None)]
    df = make_df(spark, "id int, kind string", rows)
    parent_tables = {"parents": spark.range(3)}
    assert dict(values(expectations.run(df, parent_tables), "test", "failures")) == {
        "not_null": 2,
        "unique": 1,
        "accepted_values": 2,
        "relationships": 3,
    }
    assert (
        values(expectations.run(df.limit(0), parent_tables), "passed") == [(True,)] * 4
    )


def test_uniqueness_check_respects_rows_per_task_limit(spark):
    ids_df = spark.range(5000).union(spark.range(3))
    with session_settings(spark, {"spark.rungwise.rowsPerTask": "500"}):
        results, stages = run_with_stage_metrics(
            spark, lambda: Expectations(unique=["id"]).run(ids_df).collect()
        )
    assert [result.failures for result in results] == [3]
    assert max_rows_per_task(stages) <= 500
