"""PageRank, Bradley-Terry and Elo ratings from game results alone, each on a global scale."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    greatest,
    least,
    lit,
    stack,
    when,
)

from rungwise.functions.columns import all_not_null
from rungwise.functions.sides import expected_points
from rungwise.operators.graph import NodeJoin, iterate, with_endpoint_values
from rungwise.operators.ids import with_surrogate_ids
from rungwise.operators.skew import lookup_join
from rungwise.plans.pairings import aggregate_head_to_head, build_win_edges
from rungwise.sources.scratch import checkpoint, materialize_to_parquet
from rungwise.sources.tables import read_table

ITERATIONS = 20

# Synthetic node, named in upper case so it cannot collide with the lower-cased player names.
_DANGLING_MASS_NODE = "POOL"

# Elo parameters: the initial rating, the K-factor, and the cap on K times a player's daily games.
INITIAL_RATING = 1500.0
K_FACTOR = 20
DAILY_K_BUDGET = 700


def compute_win_pagerank(
    games: DataFrame, iterations: int = ITERATIONS, damping: float = 0.85
) -> DataFrame:
    """Compute PageRank where each loss passes an equal share of the loser's score to the winner.

    Unbeaten players (dangling nodes) distribute their score to all players, so scores sum to 1.
    """
    win_edges = checkpoint(build_win_edges(games))
    zero = lit(0).cast("long")
    sides = stack(lit(2), "winner", "games", zero, "loser", zero, "games")
    players = checkpoint(
        win_edges.select(sides.alias("player", "wins", "losses"))
        .groupBy("player")
        .agg(F.sum("wins").alias("wins"), F.sum("losses").alias("losses"))
    )
    num_players, num_unbeaten = players.agg(
        count("*"), count_if(col("losses") == 0)
    ).first()
    uniform_share = 1 / max(num_players, 1)
    uniform_score = when(
        col("player") == _DANGLING_MASS_NODE, num_unbeaten * uniform_share
    ).otherwise(uniform_share)
    transitions = checkpoint(_build_transition_edges(win_edges, players, uniform_share))
    initial_scores = (
        transitions.select("player").distinct().withColumn("score", uniform_score)
    )

    node_join = NodeJoin(transitions, ["giver", "player"], initial_scores)
    incoming_score = F.sum(col("giver_score") * col("share"))
    update_expr = ((1 - damping) * uniform_score + damping * incoming_score).alias(
        "score"
    )

    def update_scores(scores: DataFrame, _: int) -> DataFrame:
        return (
            node_join.at("giver", transitions, scores, "score")
            .groupBy("player")
            .agg(update_expr)
        )

    return players.join(
        iterate(initial_scores, update_scores, range(iterations)), "player"
    )


def _build_transition_edges(
    win_edges: DataFrame, players: DataFrame, uniform_share: float
) -> DataFrame:
    """Return edges from ``giver`` to ``player`` with the transition probability as ``share``.

    A synthetic node holds the total score of unbeaten players (the dangling mass), which avoids an
    extra aggregation per iteration. It receives whatever they receive and distributes it uniformly.
    """
    dangling_mass_node = lit(_DANGLING_MASS_NODE)
    losses = players.select(col("player").alias("loser"), "losses")
    player_edges = (
        lookup_join(win_edges, losses, ["loser"], spread_by=["winner"])
        .select("loser", "winner", col("games") / col("losses"))
        .union(players.select(dangling_mass_node, "player", lit(uniform_share)))
        .toDF("giver", "player", "share")
    )
    unbeaten = players.where("losses = 0").select("player")
    edges_to_unbeaten = lookup_join(
        player_edges, unbeaten, ["player"], "semi", ["giver"]
    )
    dangling_mass_edges = edges_to_unbeaten.groupBy("giver").agg(
        dangling_mass_node, F.sum("share")
    )
    # A zero-weight self-loop keeps the synthetic node in the graph even if no player is unbeaten.
    self_loop = players.sparkSession.range(1, numPartitions=1).select(
        dangling_mass_node, dangling_mass_node, lit(0.0)
    )
    return player_edges.union(dangling_mass_edges).union(self_loop)


def win_graph_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score players by PageRank on the win graph, so beating a strong player counts for more."""
    return compute_win_pagerank(read_table(spark, data_dir, "games"))


def estimate_strengths(games: DataFrame, iterations: int = ITERATIONS) -> DataFrame:
    """Estimate Bradley-Terry strengths with the minorise-maximise (MM) algorithm of Hunter (2004).

    Each player gets a prior of one virtual win and one loss against strength 1, which keeps
    strengths finite for unbeaten players and positive for winless ones. Iterations shuffle numeric
    ids instead of names, and only one row per pair, since it contributes the same term to both
    players.
    """
    head_to_head = materialize_to_parquet(aggregate_head_to_head(games))
    total_exprs = [F.sum("games").alias("games"), F.sum("points").alias("points")]
    players = materialize_to_parquet(
        with_surrogate_ids(head_to_head.groupBy("player").agg(*total_exprs), 0)
    )
    player_ids = players.select("player", "id")
    unique_pairs = head_to_head.where("player < opponent").select(
        "player", "opponent", "games"
    )
    pairs_with_ids = with_endpoint_values(
        unique_pairs.toDF("a", "b", "games"), player_ids, "id"
    )
    pairs = pairs_with_ids.select(
        col("b_id").alias("a"), col("a_id").alias("b"), "games"
    )
    pairs = materialize_to_parquet(pairs.sortWithinPartitions("a"))

    initial_state = players.select("id", "points", lit(1.0).alias("strength"))
    node_join = NodeJoin(pairs, ["a", "b"], initial_state, may_broadcast=False)
    term = col("games") / (col("a_strength") + col("b_strength"))
    points = F.max("points")
    update_exprs = [
        points.alias("points"),
        ((1 + points) / F.sum("term")).alias("strength"),
    ]

    def update_strengths(state: DataFrame, _: int) -> DataFrame:
        pair_strengths = node_join.at_both_ends(pairs, state, "strength")
        observed_terms = pair_strengths.select(
            term.alias("term"), explode(array("a", "b")).alias("id")
        )
        prior_terms = state.select(
            "id", "points", (2 / (col("strength") + 1)).alias("term")
        )
        return (
            prior_terms.unionByName(observed_terms, allowMissingColumns=True)
            .groupBy("id")
            .agg(*update_exprs)
        )

    strengths = iterate(initial_state, update_strengths, range(iterations)).drop(
        "points"
    )
    return players.join(strengths, "id").drop("id")


def player_strengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each player's strength, adjusted for opponent strength."""
    return estimate_strengths(read_table(spark, data_dir, "games"))


def replay_elo(games: DataFrame) -> DataFrame:
    """Compute Elo ratings by replaying the games with one rating period per UTC day.

    Days are processed sequentially, and all players are updated in parallel within a day. The
    games are first materialized sorted by day, so each iteration reads only that day's data.
    """
    dated_games = games.where(all_not_null("end_time")).withColumn(
        "day", col("end_time").cast("date")
    )
    head_to_head = materialize_to_parquet(
        aggregate_head_to_head(dated_games, "day").orderBy("day", "player", "opponent")
    )
    days = sorted(day for (day,) in head_to_head.select("day").distinct().collect())
    total_exprs = [
        F.sum("games").alias("games"),
        count_distinct("day").alias("days_played"),
    ]
    players = checkpoint(head_to_head.groupBy("player").agg(*total_exprs))
    initial_ratings = players.select("player").withColumns(
        {"rating": lit(INITIAL_RATING), "peak_rating": lit(None).cast("double")}
    )
    node_join = NodeJoin(head_to_head, ["player", "opponent"], initial_ratings)

    expected = col("games") * expected_points("player_rating", "opponent_rating")
    k_factor = least(lit(K_FACTOR), DAILY_K_BUDGET / F.sum("games"))
    new_rating = F.max("rating") + k_factor * F.sum(col("points") - expected)
    update_exprs = [
        coalesce(new_rating, F.max("rating")).alias("rating"),
        greatest(new_rating, F.max("peak_rating")).alias("peak_rating"),
    ]

    def update_ratings(ratings: DataFrame, day: date) -> DataFrame:
        daily_results = node_join.at_both_ends(
            head_to_head.where(col("day") == day), ratings, "rating"
        )
        return (
            ratings.unionByName(daily_results, allowMissingColumns=True)
            .groupBy("player")
            .agg(*update_exprs)
        )

    return players.join(iterate(initial_ratings, update_ratings, days), "player")


def daily_elo_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report every player's Elo rating on a common scale."""
    return replay_elo(read_table(spark, data_dir, "games"))
