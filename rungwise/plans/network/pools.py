"""Player graph connectivity: connected components, communities and shortest win paths."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, ceil, col, count, greatest, lit, sqrt

from rungwise.operators.graph import (
    symmetrize_edges,
    connected_components,
    propagate_labels,
    shortest_paths,
    with_endpoint_values,
)
from rungwise.operators.skew import lookup_join
from rungwise.plans.models.standings import WATCHED_PLAYER
from rungwise.plans.pairings import build_opponent_edges, build_win_edges
from rungwise.sources.scratch import checkpoint
from rungwise.sources.tables import read_table


def _with_group_name_and_size(labels: DataFrame) -> DataFrame:
    """Replace each node's label with its group's ``name`` (the smallest node) and ``size``."""
    groups = labels.groupBy("label").agg(
        F.min("node").alias("name"), count("*").alias("size")
    )
    return lookup_join(labels, checkpoint(groups), ["label"], spread_by=["node"]).drop(
        "label"
    )


def find_player_components(games: DataFrame) -> DataFrame:
    """Return each player's connected component in the opponent graph."""
    edges = checkpoint(build_opponent_edges(games))
    degrees = symmetrize_edges(edges).groupBy("node").count()
    components = _with_group_name_and_size(
        connected_components(edges.select("a", "b"))
    ).join(degrees, "node")
    return components.toDF("player", "component", "component_size", "opponents")


def opponent_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the connected components within which player ratings are comparable."""
    return find_player_components(read_table(spark, data_dir, "games"))


def _count_intra_group_games(
    edges: DataFrame, members: DataFrame, group_col: str
) -> DataFrame:
    """Add ``inside_games``, the number of games each member played within their own group."""
    intra_edges = with_endpoint_values(
        edges, members.select("node", group_col), group_col
    )
    intra_edges = symmetrize_edges(
        intra_edges.where(col(f"a_{group_col}") == col(f"b_{group_col}"))
    )
    return members.join(
        intra_edges.groupBy("node").agg(F.sum("games").alias("inside_games")), "node"
    )


def find_player_communities(
    games: DataFrame,
    inside_share_threshold: float = 0.5,
    min_inside_games: int = 3,
    min_games_per_pair: float = 0.5,
    iterations: int = 8,
) -> DataFrame:
    """Find communities whose share of internal games exceeds ``inside_share_threshold``.

    Label propagation over the full opponent graph yields candidate communities of any size. Each
    edge is weighted by its game count divided by the square root of the opponent's total games, so
    hub players do not merge communities. Core members have at least ``min_inside_games`` internal
    games and an internal share of at least half the threshold. A community is kept if its core
    members together exceed the threshold and reach ``min_games_per_pair``. This density check
    excludes large components whose players simply have no other opponents.

    Returns one row per core member with their ``games`` and ``inside_games``, plus the community's
    name (its alphabetically first member), size, internal game count and internal share.
    """
    edges = checkpoint(build_opponent_edges(games))
    totals = checkpoint(
        symmetrize_edges(edges).groupBy("node").agg(F.sum("games").alias("total"))
    )
    neighbour_totals = totals.withColumnRenamed("node", "neighbour")
    directed_edges = lookup_join(
        symmetrize_edges(edges), neighbour_totals, ["neighbour"], spread_by=["node"]
    )
    # Integer sums are order-independent, so ties between labels break deterministically.
    weight = ceil(1e6 * col("games") / sqrt("total")).alias("weight")
    labels = propagate_labels(
        checkpoint(directed_edges.select("node", "neighbour", weight)), iterations
    )

    required_games = greatest(
        lit(min_inside_games), col("total") * inside_share_threshold / 2
    )
    core_members = _count_intra_group_games(edges, labels, "label").join(totals, "node")
    core_members = checkpoint(
        core_members.where(col("inside_games") >= required_games).drop("inside_games")
    )
    members = checkpoint(
        _count_intra_group_games(
            edges, checkpoint(_with_group_name_and_size(core_members)), "name"
        )
    )
    communities = members.groupBy("name").agg(
        (F.sum("inside_games") / 2).cast("long").alias("community_games"),
        (F.sum("inside_games") / F.sum("total")).alias("inside_share"),
        avg(col("inside_games") / (col("size") - 1)).alias("games_per_pair"),
    )
    dense_communities = communities.where(
        (col("inside_share") > inside_share_threshold)
        & (col("games_per_pair") >= min_games_per_pair)
    )
    return lookup_join(members, dense_communities, ["name"], spread_by=["node"]).select(
        col("node").alias("player"),
        col("name").alias("community"),
        col("size").alias("community_size"),
        col("total").alias("games"),
        "inside_games",
        "community_games",
        "inside_share",
    )


def opponent_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report communities of players who mostly play each other, a possible sign of match fixing."""
    return find_player_communities(read_table(spark, data_dir, "games"))


def find_shortest_win_paths(
    games: DataFrame, player: str = WATCHED_PLAYER
) -> DataFrame:
    """Return the shortest path from ``player`` to every player reachable in the win graph."""
    win_edges = build_win_edges(games).select(
        col("winner").alias("source"), col("loser").alias("target")
    )
    return shortest_paths(checkpoint(win_edges), player.lower()).withColumnRenamed(
        "node", "player"
    )


def win_chain_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the players the watched player has beaten, directly or transitively."""
    return find_shortest_win_paths(read_table(spark, data_dir, "games"))
