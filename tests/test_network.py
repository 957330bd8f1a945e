"""Check the graph jobs against single-machine reference implementations."""

from collections import Counter, defaultdict
from itertools import combinations, pairwise
from random import Random

import pytest

from rungwise.operators.skew import BROADCAST_BYTES_SETTING
from rungwise.plans.network.pools import (
    find_player_communities,
    find_player_components,
    find_shortest_win_paths,
)
from rungwise.plans.network.ratings import (
    estimate_strengths,
    compute_win_pagerank,
    replay_elo,
)
from tests.costs import run_with_stage_metrics
from tests.rows import at, make_game
from tests.support import make_df, session_settings, values


@pytest.fixture(scope="module")
def rows():
    """Return games forming a hub, an attached path and a separate component, plus invalid games."""
    rng = Random(2)
    players = [f"p{number}" for number in range(25)] + ["Hub", "HUB", "hub"] * 8
    results = ["win", "win", "timeout", "timeout", "agreed", None]
    games = [
        make_game(
            at(rng.choice([0, 0, 0, 1500, 4000])),
            rng.choice(results),
            *rng.sample(players, 2),
        )
        for _ in range(200)
    ]
    games += [make_game(at(0), "win", *edge) for edge in pairwise(["hub", *"zyxwvu"])]
    games += [
        make_game(None, "win", "Île", ""),
        make_game(white=None),
        make_game(black="p1", black_result="win"),
    ]
    return games


def iter_pairings(games):
    for game in games:
        white = game["white_username"]
        black = game["black_username"]
        if None not in (white, black) and white.lower() != black.lower():
            yield white.lower(), black.lower(), game


def iter_wins(games):
    for white, black, game in iter_pairings(games):
        if (game["white_result"] == "win") != (game["black_result"] == "win"):
            yield (white, black) if game["white_result"] == "win" else (black, white)


def iter_player_scores(games):
    for white, black, game in iter_pairings(games):
        if game["white_result"] and game["black_result"]:
            score = 0 if game["black_result"] == "win" else 0.5
            score = 1 if game["white_result"] == "win" else score
            yield white, black, score, game["end_time"]
            yield black, white, 1 - score, game["end_time"]


def approx_by_player(df):
    return {
        player: pytest.approx(tuple(metrics), rel=1e-9)
        for player, *metrics in df.collect()
    }


def test_connected_components_match_reference(spark, rows, either_way):
    opponents, components = defaultdict(set), {}
    for white, black, _ in iter_pairings(rows):
        opponents[white].add(black)
        opponents[black].add(white)
        component = components.get(white, {white}) | components.get(black, {black})
        components |= dict.fromkeys(component, component)
    expected = sorted(
        (p, min(component), len(component), len(opponents[p]))
        for p, component in components.items()
    )
    result_df = find_player_components(make_df(spark, "games", rows))
    assert values(result_df, *result_df.columns) == expected


def test_long_path_forms_single_component(spark):
    games = [
        make_game(at(0), "win", *edge)
        for edge in pairwise(f"p{n:04d}" for n in range(2000))
    ]
    components_df = find_player_components(make_df(spark, "games", games))
    assert (
        values(components_df, "component", "component_size") == [("p0000", 2000)] * 2000
    )


def test_shortest_win_paths_match_bfs_with_smallest_predecessor(spark, rows, at_scale):
    visited, frontier, hops = {"hub": (0, None)}, {"hub"}, 0
    while frontier:
        hops += 1
        edges = [
            (src, dst)
            for src, dst in iter_wins(rows)
            if src in frontier and dst not in visited
        ]
        visited |= {
            loser: (hops, winner) for winner, loser in sorted(edges, reverse=True)
        }
        frontier = {loser for _, loser in edges}
    paths_df = find_shortest_win_paths(make_df(spark, "games", rows), "Hub")
    assert {player: (hops, via) for player, hops, via in paths_df.collect()} == visited


def test_shortest_win_paths_return_source_vertex_for_empty_input(spark):
    paths_df = find_shortest_win_paths(make_df(spark, "games", []))
    assert values(paths_df, "player", "hops", "via") == [("amberheron7", 0, None)]


def page_rank(wins, iterations):
    win_counts = Counter(winner for winner, _ in wins)
    loss_counts = Counter(loser for _, loser in wins)
    num_players = len(win_counts | loss_counts)
    scores = dict.fromkeys(win_counts | loss_counts, 1 / num_players)
    for _ in range(iterations):
        contributions = dict.fromkeys(
            scores,
            sum(s for p, s in scores.items() if not loss_counts[p]) / num_players,
        )
        for winner, loser in wins:
            contributions[winner] += scores[loser] / loss_counts[loser]
        scores = {
            player: 0.15 / num_players + 0.85 * contributions[player]
            for player in scores
        }
    return {
        player: (win_counts[player], loss_counts[player], score)
        for player, score in scores.items()
    }


def test_pagerank_redistributes_dangling_node_scores(spark, rows):
    ranks_df = compute_win_pagerank(make_df(spark, "games", rows))
    assert page_rank(list(iter_wins(rows)), 20) == approx_by_player(ranks_df)


def test_pagerank_with_hubs_and_no_dangling_nodes(spark, at_scale):
    wins = [("hub", f"p{n}") for n in range(20)] + [
        (f"p{n % 15}", "hub") for n in range(20)
    ]
    games_df = make_df(
        spark, "games", [make_game(at(0), "win", *pair) for pair in wins]
    )
    assert page_rank(wins, 3) == approx_by_player(compute_win_pagerank(games_df, 3))


def bradley_terry(games, iterations):
    game_counts, points = Counter(), Counter()
    for player, _, score, _ in iter_player_scores(games):
        game_counts[player] += 1
        points[player] += score
    strengths = dict.fromkeys(game_counts, 1.0)
    for _ in range(iterations):
        denominators = {
            player: 2 / (strength + 1) for player, strength in strengths.items()
        }
        for player, opponent, _, _ in iter_player_scores(games):
            denominators[player] += 1 / (strengths[player] + strengths[opponent])
        strengths = {
            player: (1 + points[player]) / denominators[player]
            for player in game_counts
        }
    return {
        player: (game_counts[player], points[player], strengths[player])
        for player in game_counts
    }


def test_strengths_match_bradley_terry_after_twenty_synchronous_updates(spark, rows):
    assert bradley_terry(rows, 20) == approx_by_player(
        estimate_strengths(make_df(spark, "games", rows))
    )


def test_strengths_with_salted_hubs(spark, rows, at_scale):
    assert bradley_terry(rows, 3) == approx_by_player(
        estimate_strengths(make_df(spark, "games", rows), 3)
    )


def test_elo_updates_use_start_of_day_ratings(spark, rows, either_way):
    results_by_day = defaultdict(lambda: defaultdict(list))
    for player, opponent, score, end_time in iter_player_scores(rows):
        if end_time:
            results_by_day[end_time.date()][player].append((opponent, score))
    ratings = defaultdict(lambda: 1500.0)
    daily_ratings = defaultdict(list)
    game_counts = Counter()
    for day in sorted(results_by_day):
        start_ratings = ratings.copy()
        for player, results in results_by_day[day].items():
            score_residual = sum(
                p - 1 / (1 + 10 ** ((start_ratings[o] - start_ratings[player]) / 400))
                for o, p in results
            )
            ratings[player] += min(20, 700 / len(results)) * score_residual
            daily_ratings[player].append(ratings[player])
            game_counts[player] += len(results)
    expected = {
        p: (game_counts[p], len(history), history[-1], max(history))
        for p, history in daily_ratings.items()
    }
    assert expected == approx_by_player(replay_elo(make_df(spark, "games", rows)))


def test_detects_community_whose_members_also_play_hub(spark, rows, at_scale):
    members = ["c1", "c2", "c3"]
    community_games = [
        make_game(at(0), "win", *pair)
        for pair in combinations(members, 2)
        for _ in range(10)
    ]
    community_games += [
        make_game(at(0), "win", member, "hub") for member in members for _ in range(5)
    ]
    communities_df = find_player_communities(
        make_df(spark, "games", rows + community_games)
    )
    assert values(communities_df, *communities_df.columns) == [
        (name, "c1", 3, 25, 20, 30, 0.8) for name in members
    ]


def test_detects_communities_of_varying_sizes(spark, rows):
    community_games = []
    for size, games_per_pair in ((6, 4), (12, 10), (30, 1)):
        members = [f"of{size}-{number:02}" for number in range(size)]
        community_games += [
            make_game(at(0), "win", *pair) for pair in combinations(members, 2)
        ] * games_per_pair
        community_games += [
            make_game(at(0), "win", member, "hub") for member in members[:3]
        ]
    communities_df = find_player_communities(
        make_df(spark, "games", rows + community_games)
    )
    assert values(
        communities_df.groupBy("community").count(), "community", "count"
    ) == [("of12-00", 12), ("of30-00", 30), ("of6-00", 6)]


def test_strength_update_shuffles_each_edge_once_per_endpoint(spark):
    pairs = list(combinations(map(str, range(60)), 2))
    games_df = make_df(
        spark, "games", [make_game(at(0), "win", *pair) for pair in pairs]
    )

    def count_shuffled_rows(iterations):
        _, stages = run_with_stage_metrics(
            spark, lambda: estimate_strengths(games_df, iterations)
        )
        return sum(stage.rows_shuffled for stage in stages)

    settings = {
        BROADCAST_BYTES_SETTING: "0",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with session_settings(spark, settings):
        assert count_shuffled_rows(2) - count_shuffled_rows(1) < 2.5 * len(pairs)
