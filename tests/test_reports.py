"""Report tests on small, hand-computed cases covering ties, nulls and boundary values."""

import pytest

from rungwise import jobs
from tests.costs import max_rows_per_task, run_with_stage_metrics
from tests.rows import at, division, make_game, make_standing
from tests.support import write_input_files, session_settings, values

DAY_MINUTES = 24 * 60


def test_slots_start_at_first_poll_and_ignore_off_schedule_polls(spark, landing):
    polls = [
        make_standing(ts, 1) for ts in (at(1, 59), at(1), at(8), at(11), at(17), None)
    ]
    polls.append(make_standing(at(0), 1, division="off"))
    write_input_files(
        landing,
        divisions=[division(), division("off", is_active=None)],
        division_stats=polls,
    )
    slots = jobs.poll_slots(spark, landing)
    assert values(slots, "ts", "is_present", "last_available", "next_available") == [
        (at(1), True, at(1), at(1)),
        (at(6), False, at(1), at(11)),
        (at(11), True, at(11), at(11)),
        (at(16), False, at(11), None),
    ]


def test_gap_fill_accuracy_compares_each_reading_with_floored_mean_of_neighbours(
    spark, landing
):
    # The estimates are 1, 0 and -2 for the readings 1, 3 and 0. A later row supersedes the 99.
    readings = [(0, 0), (5, 99), (5, 1), (10, 3), (15, 0), (20, -6), (25, None)]
    write_input_files(
        landing,
        division_stats=[
            make_standing(at(minute), trophy) for minute, trophy in readings
        ],
    )
    accuracy = jobs.gap_fill_accuracy(spark, landing)
    assert values(accuracy, *accuracy.columns) == [(10, 3, 1 / 3, 5 / 3, 3)]


def test_place_threshold_uses_min_trophies_in_last_poll_of_final_day(spark, landing):
    ended_divisions = [
        division(name, end_time=at(0)) for name in ("d", "a day early", "too early")
    ]
    rows = [
        make_standing(at(-5), 1),
        make_standing(at(0), 30),
        make_standing(at(0), 20, "bob"),
    ]
    rows += [
        make_standing(at(0), 5, "cy", ranking=None),
        make_standing(at(0), 7, division="running"),
    ]
    rows += [
        make_standing(at(1), 99),
        make_standing(at(-DAY_MINUTES), 10, division="a day early"),
    ]
    rows += [make_standing(at(-DAY_MINUTES, -1), 2, division="too early")]
    write_input_files(
        landing,
        divisions=[*ended_divisions, division("running", end_time=at(1))],
        division_stats=rows,
    )
    thresholds = jobs.place_thresholds(spark, landing)
    assert values(thresholds, *thresholds.columns) == [("opal", 1, 2, 10, 15.0, 20)]


def test_session_spans_twenty_minute_gap_and_counts_unrated_games(spark, landing):
    equal_rating = {"black_rating": 1500}
    games = [
        make_game(at(0), **equal_rating),
        make_game(at(20), white_rating=None),
        make_game(at(21), "agreed", **equal_rating),
    ]
    games += [
        make_game(at(41, 1), "timeout", black_rating=1900),
        make_game(None, **equal_rating),
    ]
    write_input_files(landing, games=games)
    fatigue = jobs.session_fatigue(spark, landing)
    assert values(fatigue, "game_no", "games", "score", "expected_score") == [
        (1, 2, 0.5, pytest.approx((1 / 2 + 1 / 11) / 2)),
        (3, 1, 0.5, 0.5),
    ]


def test_overtakes_require_strict_rank_reversal(spark, landing):
    snapshots = {
        0: [("ann", 3), ("bob", 1), ("cy", 2)],
        5: [("ann", 9), ("Ann", 1), ("bob", 2), ("cy", 1), ("new", 4)],
        900: [("ann", 2), ("bob", None), ("cy", 1), ("new", 1)],
    }
    rows = [
        make_standing(at(minute), None, name, ranking=ranking)
        for minute, snapshot in snapshots.items()
        for name, ranking in snapshot
    ]
    write_input_files(
        landing,
        divisions=[division(players=["ANN", None, "ann", "bob"])],
        division_stats=rows,
    )
    events = jobs.rival_overtakes(spark, landing)
    assert values(events, "ts", "username", "rival", "direction", "ranking") == [
        (at(5), "ann", "bob", "passed", 1),
        (at(5), "bob", "ann", "was_passed", 2),
        (at(5), "bob", "cy", "was_passed", 2),
        (at(900), "ann", "new", "was_passed", 2),
    ]


def test_nearest_reading_prefers_earlier_on_tie_and_has_ten_minute_tolerance(
    spark, landing
):
    rows = [
        make_standing(at(-63), 1),
        make_standing(at(-63), 2),
        make_standing(at(-57), 4),
    ]
    rows += [
        make_standing(at(10 - DAY_MINUTES), 8),
        make_standing(at(-10 - 2 * DAY_MINUTES, -1), 16),
    ]
    rows += [
        make_standing(at(-2 * DAY_MINUTES), 32, "ANN"),
        make_standing(at(-60), None),
        make_standing(at(0), 100),
    ]
    write_input_files(landing, divisions=[division()], division_stats=rows)
    deltas = jobs.nearest_trophy_deltas(spark, landing)
    assert values(deltas, "trophy", "delta_60min", "delta_1d", "delta_2d") == [
        *((trophy, None, None, None) for trophy in (1, 2, 4, 8, 16, 32)),
        (100, 98, 92, None),
    ]


def test_poll_at_game_end_time_counts_as_after_the_game(spark, landing):
    rows = [
        make_standing(at(0), 1),
        make_standing(at(0), 2, "ANN"),
        make_standing(at(3), 9, ranking=None),
    ]
    rows += [make_standing(at(5), 3), make_standing(at(5), 4)]
    end_times = {
        "first": at(0),
        "last": at(5),
        "long after": at(DAY_MINUTES),
        "untimed": None,
    }
    games = [
        make_game(end_time, id=game_id, white="Ann")
        for game_id, end_time in end_times.items()
    ]
    write_input_files(
        landing,
        division_stats=rows,
        games=[*games, make_game(at(3), id="nowhere", division=None)],
    )
    matched = jobs.games_with_standing(spark, landing)
    assert values(
        matched, "id", "before_ts", "before_trophy", "after_ts", "after_trophy"
    ) == [
        ("first", None, None, at(0), 2),
        ("last", at(0), 2, at(5), 4),
        ("long after", at(5), 4, None, None),
        ("nowhere", None, None, None, None),
        ("untimed", None, None, None, None),
    ]


def test_asof_join_of_games_to_polls_respects_rows_per_task_limit(spark, landing):
    usernames = [f"p{n}" for n in range(100)]
    rows = [
        make_standing(at(5 * poll), poll, name)
        for poll in range(30)
        for name in usernames
    ]
    write_input_files(
        landing,
        division_stats=rows,
        games=[make_game(at(7), white=name) for name in usernames],
    )
    with session_settings(spark, {"spark.rungwise.rowsPerTask": "500"}):
        joined_rows, stages = run_with_stage_metrics(
            spark, lambda: jobs.games_with_standing(spark, landing).collect()
        )
    assert [(row.before_trophy, row.after_trophy) for row in joined_rows] == [
        (1, 2)
    ] * len(usernames)
    assert max_rows_per_task(stages) <= 500
