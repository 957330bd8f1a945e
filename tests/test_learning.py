"""Check approximations against exact results, and ML models against baselines on held-out data."""

from collections import Counter, defaultdict
from datetime import timedelta
from itertools import combinations, product
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from rungwise import jobs
from rungwise.definitions import definition
from rungwise.functions.clock import timestamp_literal
from rungwise.plans.learning.anomalies import score_accounts
from rungwise.plans.learning.forecasts import (
    STANDINGS_SPLIT,
    forecast_gains,
    predict_rest,
)
from rungwise.plans.learning.outcomes import (
    GAMES_SPLIT_TIME,
    fit_trophy_values,
    predict_white_wins,
)
from rungwise.plans.learning.repertoires import (
    find_similar_repertoires,
    recommend_openings,
)
from rungwise.plans.learning.schedules import cluster_schedules
from rungwise.sources.tables import read_table
from tests.rows import at, make_game, make_standing
from tests.support import make_df, run_sql, read_stored_rows, values


def mse_ratio(actual, predicted, baseline):
    return np.mean((actual - predicted) ** 2) / np.mean((actual - baseline) ** 2)


def test_approx_distinct_players_is_within_tolerance(spark, sample_dir):
    exact_pdf = run_sql(sample_dir, definition("exact_distinct_players")).to_pandas()
    estimated_pdf = jobs.approx_distinct_players(spark, sample_dir).toPandas()
    joined_pdf = exact_pdf.merge(
        estimated_pdf, on=["level", "day", "readings"], suffixes=("", "_estimated")
    )
    assert len(joined_pdf) == len(exact_pdf) == len(estimated_pdf)
    assert all(
        abs(joined_pdf.players_estimated - joined_pdf.players)
        <= np.maximum(2, 0.03 * joined_pdf.players)
    )


def test_approx_quantiles_are_observed_values_within_rank_tolerance(spark, sample_dir):
    groups = run_sql(
        sample_dir,
        """SELECT level, 1 + floor(epoch(ts - start_time) / 86400) AS day_no, list(trophy) AS scores
        FROM division_stats s JOIN divisions d ON d.id = s.division
        WHERE ts >= start_time AND level IS NOT NULL AND trophy IS NOT NULL GROUP BY ALL""",
    )
    scores_by_group = {
        (g["level"], g["day_no"]): np.array(g["scores"]) for g in groups.to_pylist()
    }
    result_df = jobs.approx_trophy_quantiles(spark, sample_dir)
    for level, day_no, readings, *estimates in result_df.collect():
        scores = scores_by_group.pop((level, day_no))
        assert readings == len(scores)
        for quantile, value in zip((0.5, 0.9, 0.99), estimates):
            assert value in scores
            assert (
                np.mean(scores < value) - 0.005
                <= quantile
                <= np.mean(scores <= value) + 0.005
            )
    assert not scores_by_group


def test_similar_repertoires_match_brute_force_jaccard(spark, either_way):
    rng = Random(4)
    codes = [f"A{number:02d}" for number in range(40)]
    styles = [rng.sample(codes, 9) for _ in range(5)]
    repertoires = {
        f"p{n:02d}": set(rng.sample(styles[n % 5], rng.randint(4, 8)))
        for n in range(60)
    }
    repertoires |= {f"twin{n}": set(styles[0][:5]) for n in range(8)}
    rows = [
        make_game(white=name.upper(), opening_code=code)
        for name in repertoires
        for code in repertoires[name]
    ]
    rows += [
        make_game(white="p00", opening_code=None),
        make_game(white="p00", rules="chess960"),
    ]
    expected = {
        (
            a,
            b,
            len(repertoires[a] & repertoires[b]),
            len(repertoires[a] & repertoires[b]) / len(repertoires[a] | repertoires[b]),
        )
        for a, b in combinations(
            sorted(name for name in repertoires if len(repertoires[name]) >= 5), 2
        )
        if 2 * len(repertoires[a] & repertoires[b])
        >= len(repertoires[a] | repertoires[b])
    }
    actual = [
        tuple(pair)
        for pair in find_similar_repertoires(make_df(spark, "games", rows)).collect()
    ]
    assert set(actual) <= expected and len(set(actual)) == len(actual) >= 0.98 * len(
        expected
    )
    assert {pair for pair in expected if pair[3] == 1} <= set(actual)


def test_win_probabilities_outperform_base_rate(spark, data_root):
    data_dir = data_root / "sf0.01"
    base_rate = run_sql(
        data_dir,
        f"SELECT avg((white_result = 'win')::INT) FROM games WHERE end_time < '{GAMES_SPLIT_TIME}'",
    )
    predictions_pdf = jobs.win_probability_model(spark, data_dir).toPandas()
    assert predictions_pdf.probability.between(0, 1).all()
    assert (
        mse_ratio(
            predictions_pdf.white_won,
            predictions_pdf.probability,
            base_rate[0][0].as_py(),
        )
        < 0.9
    )


def test_edge_case_games_get_default_probability_without_training_data(spark):
    rows = [
        make_game(
            GAMES_SPLIT_TIME, time_class=None, rules="go", white_rating=2**31 - 1
        ),
        make_game(None),
    ]
    predictions_df = predict_white_wins(make_df(spark, "games", rows))
    assert values(predictions_df, "white_won", "probability") == [(1, 0.5)]


@pytest.mark.parametrize(
    "job, hours, label, most_error",
    [
        (jobs.trophy_gain_forecast, 3, "gain", 0.9),
        (jobs.rest_prediction, 1, "(gain <= 0)::INT", 0.85),
    ],
)
def test_forecasts_cover_test_set_and_outperform_mean_baseline(
    spark, data_root, job, hours, label, most_error
):
    data_dir = data_root / "sf0.01"
    labels_pdf = run_sql(
        data_dir,
        f"""SELECT division, username, hour_start, {label} AS truth
        FROM ({definition("gains_ahead")}) WHERE hours_ahead = {hours}""",
    ).to_pandas()
    is_train = labels_pdf.hour_start < STANDINGS_SPLIT
    result_pdf = (
        job(spark, data_dir)
        .toDF(*labels_pdf.columns, "predicted")
        .toArrow()
        .to_pandas()
    )
    assert (
        len(result_pdf)
        == len(result_pdf.merge(labels_pdf[~is_train]))
        == sum(~is_train)
    )
    assert (
        mse_ratio(
            result_pdf.truth, result_pdf.predicted, labels_pdf.truth[is_train].mean()
        )
        < most_error
    )


@pytest.mark.parametrize("predict", [forecast_gains, predict_rest])
def test_future_data_does_not_leak_into_predictions(spark, data_root, predict):
    stats_df = read_table(spark, data_root / "sf0.01", "division_stats")
    is_future = col("ts") >= timestamp_literal(STANDINGS_SPLIT + timedelta(hours=1))
    perturbed_df = stats_df.withColumn(
        "trophy", when(is_future, F.minute("ts")).otherwise(col("trophy"))
    )
    first_hour_dfs = [
        predict(df).where(col("hour_start") == timestamp_literal(STANDINGS_SPLIT))
        for df in (stats_df, perturbed_df)
    ]
    expected, actual = (
        {row[:2]: row[-1] for row in df.collect()} for df in first_hour_dfs
    )
    assert expected and actual == pytest.approx(expected, abs=1e-6)


def test_trophy_values_are_recovered_from_mixed_intervals(spark):
    rng = Random(6)
    categories = list(product(["bullet", "blitz", "rapid"], ["win", "draw"]))
    trophy_values = dict(zip(categories, [3, 1, 9, 3, 15, 0]))
    games = []
    stats = [make_standing(at(0), 0)]
    trophy = 0
    game_counts = Counter()
    for poll in range(1, 60):
        for category in rng.choices(categories[:-1], k=poll % 4):
            result = "win" if category[1] == "win" else "agreed"
            games.append(
                make_game(at(5 * poll), result, username="ANN", time_class=category[0])
            )
            trophy += trophy_values[category]
            game_counts[category] += 1
        games += [
            make_game(at(5 * poll), "timeout"),
            make_game(at(5 * poll), time_class="daily"),
        ]
        stats.append(make_standing(at(5 * poll), trophy, "Ann"))
    games += [
        make_game(at(0)),
        make_game(at(999)),
        make_game(None),
        make_game(at(7), black_result=None),
    ]
    fitted_df = fit_trophy_values(
        make_df(spark, "games", games), make_df(spark, "division_stats", stats)
    )
    assert {row[:2]: row[2:] for row in fitted_df.collect()} == {
        category: (
            game_counts[category],
            pytest.approx(trophy_values[category], abs=0.01),
        )
        for category in categories
    }


def make_scoring_polls(username, active_hours, per_poll=3):
    """Build two days of standings at ten-minute intervals, gaining trophies in `active_hours`."""
    rows, trophy = [], 0
    for ts in (at(10 * poll) for poll in range(2 * 144 + 1)):
        trophy += per_poll * (ts.hour in active_hours)
        rows.append(make_standing(ts, trophy, username))
    return rows


def test_schedules_use_all_clusters_when_all_activity_is_at_night(spark):
    active_hours = {
        "a1": [0],
        "a2": [0],
        "b": [2],
        "c": [4],
        "d1": [1, 3, 5],
        "d2": [1, 3, 5, 6],
    }
    rows = [
        row
        for name in active_hours
        for row in make_scoring_polls(name, active_hours[name])
    ] + make_scoring_polls("idle", [])
    assignments = {
        row.username: row
        for row in cluster_schedules(make_df(spark, "division_stats", rows)).collect()
    }
    assert {name: row.rises for name, row in assignments.items()} == {
        n: 12 * len(h) for n, h in active_hours.items()
    }
    assert {row.cluster for row in assignments.values()} == {0, 1, 2, 3}
    profiles = {
        name: np.bincount(active_hours[name], minlength=24) / len(active_hours[name])
        for name in active_hours
    }
    for name, row in assignments.items():
        centroid = np.mean(
            [
                profiles[n]
                for n in active_hours
                if assignments[n].cluster == row.cluster
            ],
            axis=0,
        )
        assert row.distance == pytest.approx(np.linalg.norm(profiles[name] - centroid))


def test_recommendations_outperform_popularity_baseline(spark, data_root):
    data_dir = data_root / "sf0.1"
    train_codes = defaultdict(set)
    test_codes = defaultdict(set)
    for row in read_stored_rows(data_dir, "games"):
        name, code, end_time = row["username"], row["opening_code"], row["end_time"]
        if row["rules"] == "chess" and None not in (name, code, end_time):
            (train_codes if end_time < GAMES_SPLIT_TIME else test_codes)[
                name.lower()
            ].add(code)
    player_counts = Counter(code for codes in train_codes.values() for code in codes)
    popular_codes = sorted(player_counts, key=lambda code: (-player_counts[code], code))

    recommendations = defaultdict(set)
    for player, _, code in jobs.opening_recommendations(spark, data_dir).collect():
        recommendations[player].add(code)
    assert set(recommendations) == {
        player for player in train_codes if len(train_codes[player]) >= 3
    }
    assert all(
        len(codes - train_codes[player]) == 5
        for player, codes in recommendations.items()
    )
    hits = sum(
        bool(recommendations[player] & test_codes[player]) for player in recommendations
    )
    baseline_hits = sum(
        bool(
            {*[c for c in popular_codes if c not in train_codes[p]][:5]} & test_codes[p]
        )
        for p in recommendations
    )
    assert hits > baseline_hits


def test_recommends_all_unplayed_openings_when_few_remain(spark, at_scale):
    rows = [make_game(opening_code=code) for code in "ABC"]
    rows += [make_game(white="bob", opening_code=code) for code in "DE"]
    rows.append(make_game(GAMES_SPLIT_TIME, opening_code="F"))
    recommendations_df = recommend_openings(make_df(spark, "games", rows))
    assert values(recommendations_df, *recommendations_df.columns) == [
        ("ann", 1, "D"),
        ("ann", 2, "E"),
    ]


def test_flags_shared_and_automated_accounts(spark):
    stats = [
        row
        for n in range(30)
        for row in make_scoring_polls(f"p{n}", range(n % 12, n % 12 + 3 + n % 4))
    ]
    stats += make_scoring_polls("Sleepless", range(24)) + make_scoring_polls(
        "machine", range(3), per_poll=90
    )
    games = [make_game(at(0, second), white="p1") for second in range(300)]
    games += [
        make_game(at(minute), white=f"p{n}")
        for n in range(2, 30)
        for minute in range(0, 50, 10)
    ]
    games += [make_game(at(0, 6 * n), white="brief") for n in range(6000)]
    accounts_df = score_accounts(
        make_df(spark, "division_stats", stats), make_df(spark, "games", games)
    )
    assert accounts_df.count() == 33
    assert values(accounts_df.where("flagged"), "player", "suspicion") == [
        ("brief", "automated"),
        ("machine", "automated"),
        ("p1", "automated"),
        ("sleepless", "shared"),
    ]
