"""Tests for the correctness and shuffle cost of overtake detection in large divisions."""

from random import Random

from rungwise.plans.standings.leaders import rival_overtakes
from tests.costs import run_with_stage_metrics
from tests.rows import at, division, make_standing
from tests.support import (
    assert_matches_sql_definition,
    write_input_files,
    session_settings,
    values,
)


def test_rivals_with_unchanged_rank_are_shuffled_once(spark, landing):
    rows = [
        make_standing(at(5 * poll), 1, f"p{n}", ranking=n)
        for poll in range(60)
        for n in range(1, 61)
    ]
    rows.append(make_standing(at(5 * 59), 1, "p9", ranking=0))
    write_input_files(
        landing, divisions=[division(players=["p1"])], division_stats=rows
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        rivals, stages = run_with_stage_metrics(
            spark, lambda: values(rival_overtakes(spark, landing), "rival")
        )
    assert rivals == [("p9",)]
    assert sum(stage.rows_shuffled for stage in stages) < 1.5 * len(rows)


def test_large_rank_changes_and_missing_snapshots_match_sql_definition(spark, landing):
    rng = Random(3)
    ranks = [-(2**31), -70, 0, 1, 63, 64, 64, 4095, 4096, 4225, 2**31 - 1]
    rows = [
        make_standing(at(5 * poll), 1, f"p{n}", ranking=rng.choice(ranks))
        for poll in range(8)
        for n in rng.sample(range(7), 5)
    ]
    write_input_files(
        landing, divisions=[division(players=["p0", "p1", "p2"])], division_stats=rows
    )
    assert_matches_sql_definition(
        rival_overtakes(spark, landing), "rival_overtakes", landing
    )
