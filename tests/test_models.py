"""Tests for the models' business rules, using cases small enough to verify by hand."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, spark_partition_id

from rungwise import jobs
from rungwise.plans.models.build import BUILD_INPUTS, build_target
from rungwise.plans.models.games import (
    count_streaks,
    to_user_perspective,
    with_duration,
)
from rungwise.plans.models.standings import build_overview
from rungwise.plans.readings import Outline
from rungwise.plans.upkeep.repair import interpolate_gaps
from rungwise.sources.tables import read_table, read_tables
from rungwise.sources.warehouse import Warehouse
from tests.costs import rows_read, run_with_stage_metrics
from tests.rows import at, division, make_game, make_standing
from tests.support import (
    assert_matches_sql_definition,
    make_df,
    write_input_files,
    session_settings,
    values,
)


@pytest.fixture
def divisions(spark):
    return make_df(
        spark, "divisions", [division("d"), division("off", is_active=False)]
    )


def test_overview_matches_exact_offsets_and_fans_out_on_duplicates(spark, divisions):
    rows = [
        make_standing(at(0), 1),
        make_standing(at(0, 30), 2),
        make_standing(at(60, 5), 10),
        make_standing(at(61), 11),
    ]
    overview_df = build_overview(make_df(spark, "division_stats", rows), divisions)
    assert values(
        overview_df.where("trophy >= 10"), "ts", "delta_60min", "is_most_recent"
    ) == [
        (at(120), 8, 0),
        (at(120), 9, 0),
        (at(121), None, 1),
    ]


def test_downtime_sums_use_row_windows_and_include_filtered_out_rows(spark, divisions):
    rows = [
        make_standing(at(5 * poll), 7, ranking=1 if poll == 599 else 21)
        for poll in range(600)
    ]
    rows += [
        make_standing(at(0), 1, "watched", ranking=99),
        make_standing(at(0), 1, division="off"),
    ]
    overview_df = build_overview(
        make_df(spark, "division_stats", rows), divisions, watched=["watched"]
    )
    assert values(
        overview_df, "username", "downtime", "downtime_1d", "downtime_2d"
    ) == [
        ("ann", 5, 289 * 5, 577 * 5),
        ("watched", 0, 0, 0),
    ]


def test_gap_interpolation_rounds_down_and_recomputes_ranks(spark, divisions):
    rows = [make_standing(at(0), 10, name) for name in ("up", "down", "leaves")]
    rows += [make_standing(at(15, 40), 13, "up"), make_standing(at(15, 40), 9, "down")]
    # Interpolation ignores polls off the five-minute grid, within a gap or after the last slot.
    rows += [make_standing(at(7), 99, "up"), make_standing(at(31), 99, "up")]
    interpolated_df = interpolate_gaps(
        make_df(spark, "division_stats", rows), divisions
    )
    assert values(interpolated_df, "ts", "ranking", "username", "trophy") == [
        (at(5), 1, "up", 11),
        (at(5), 2, "down", 9),
        (at(10), 1, "up", 12),
        (at(10), 2, "down", 9),
    ]


def test_streak_includes_game_that_ended_previous_streak(spark, divisions):
    results = {
        "plain": [(0, "win"), (1, "win"), (2, "timeout"), (3, "win"), (4, "win")],
        "tied": [(0, "win"), (1, "win"), (1, "timeout"), (1, "agreed")],
        "unknown": [(0, "win"), (1, None)],
    }
    rows = [
        make_game(at(minute), result, name)
        for name in results
        for minute, result in results[name]
    ]
    streaks_df = count_streaks(make_df(spark, "games", rows), divisions)
    assert values(streaks_df, "username", "streak_start", "streak") == [
        ("plain", at(60), 2),
        ("plain", at(62), 3),
        ("tied", at(61), 3),
        ("unknown", at(60), 2),
    ]


def test_duration_is_null_when_gap_exceeds_twenty_minutes(spark):
    end_times = [at(0), at(20), at(40, 1), at(40, 1), None]
    durations_df = with_duration(
        make_df(spark, "games", [make_game(end_time) for end_time in end_times])
    )
    assert [duration for _, duration in values(durations_df, "id", "duration")] == [
        None,
        1200,
        None,
        0,
        None,
    ]


def test_user_is_black_without_exact_name_match_and_variants_have_null_opening(spark):
    rows = [make_game(), make_game(username="ANN"), make_game(rules="chess960")]
    openings_df = make_df(spark, "openings", [("A00", "Rare Opening")])
    games_df = to_user_perspective(make_df(spark, "games", rows), openings_df)
    actual = values(games_df, "id", "user_color", "user_rating", "opening_short")
    assert [row[1:] for row in actual] == [
        ("white", 1500, "Rare Opening"),
        ("black", 1400, "Rare Opening"),
        ("white", 1500, None),
    ]


def test_models_are_queryable_from_spark_sql(spark, landing):
    write_input_files(
        landing, divisions=[division()], division_stats=[make_standing(at(7, 43), 1)]
    )
    jobs.active_standings(spark, landing)
    assert spark.sql("SELECT ts FROM active_standings").first().ts == at(67)


def test_build_writes_only_its_target_and_runs_all_tests_on_empty_tables(
    spark, landing, tmp_path
):
    sources = {name: read_table(spark, landing, name) for name in BUILD_INPUTS}
    summary_df = build_target(sources, tmp_path, "prod")
    assert tuple(summary_df.groupBy().sum().first()) == (0, 66, 0)
    assert Warehouse(spark, tmp_path / "prod").read("test_results").count() == 66
    assert Warehouse(spark, tmp_path / "dev").version == 0


def test_short_series_with_high_fan_out_spans_multiple_partitions(spark, divisions):
    rows = [make_standing(at(5 * poll), 7) for poll in range(700) for _ in range(5)]
    overview_df = build_overview(make_df(spark, "division_stats", rows), divisions)
    by_partition = overview_df.groupBy(spark_partition_id())
    partition_stats = by_partition.agg(count("*"), F.max("downtime_2d")).collect()
    # Each poll's five rows fan out by a factor of five for every offset that matches an earlier poll.
    expected_count = sum(
        5 * 5 ** sum(poll >= offset for offset in (1, 3, 12, 288, 576))
        for poll in range(700)
    )
    assert (
        len(partition_stats) > 1
        and sum(row[1] for row in partition_stats) == expected_count
    )
    assert max(row[2] for row in partition_stats) == 5 * 577


def test_overview_shuffles_each_row_once(spark, divisions):
    rows = [
        make_standing(at(5 * poll), poll, f"p{n}")
        for poll in range(100)
        for n in range(10)
    ]
    stats_df = make_df(spark, "division_stats", rows)
    output_rows, stages = run_with_stage_metrics(
        spark, lambda: build_overview(stats_df, divisions).collect()
    )
    assert len(output_rows) == len(rows)
    assert sum(stage.rows_shuffled for stage in stages) < 1.2 * len(rows)


def test_overview_scans_standings_at_most_twice(spark, landing):
    rows = [
        make_standing(at(5 * poll), poll, f"p{n}")
        for poll in range(100)
        for n in range(10)
    ]
    write_input_files(landing, divisions=[division()], division_stats=rows)
    tables = read_tables(spark, landing, "division_stats", "divisions")
    _, stages = run_with_stage_metrics(spark, lambda: build_overview(*tables))
    assert rows_read(stages) < 2.5 * len(rows)


def test_outline_detects_hot_keys_per_series_not_per_division(spark):
    names = [*["ann", None] * 3000, *(f"p{n % 50}" for n in range(5000))]
    stats_df = make_df(
        spark, "division_stats", [make_standing(at(0), 1, name) for name in names]
    )
    with session_settings(spark, {"spark.rungwise.hotGroupRows": "2000"}):
        sizes = Outline.of(stats_df).sizes
    assert sizes.rows == len(names)
    assert {row.username for row in sizes.hot.collect()} == {"ann", None}


def test_overview_keeps_rows_with_nulls_when_divisions_are_duplicated(spark, landing):
    rows = [
        make_standing(at(0), 1),
        make_standing(None, 2),
        make_standing(at(5), None, None),
    ]
    rows += [
        make_standing(None, 3, division="untimed"),
        make_standing(at(9), 4, division=None),
    ]
    write_input_files(
        landing, divisions=[division(), division("untimed")], division_stats=rows
    )
    stats_df, divisions_df = read_tables(spark, landing, "division_stats", "divisions")
    overview_df = build_overview(stats_df, divisions_df.union(divisions_df))
    assert_matches_sql_definition(overview_df, "standings_overview", landing)
