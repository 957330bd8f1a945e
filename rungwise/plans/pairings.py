"""Player pairings, regardless of which user a game was fetched for. Usernames are lower-cased."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, least, lit, lower, stack, when

from rungwise.functions.columns import all_not_null
from rungwise.functions.sides import RESULTS, is_win, points


def filter_valid_pairings(games: DataFrame) -> DataFrame:
    """Keep games between two distinct, non-null players, adding them as ``white`` and ``black``."""
    usernames = {"white": lower("white_username"), "black": lower("black_username")}
    return games.withColumns(usernames).where(col("white") != col("black"))


def build_opponent_edges(games: DataFrame) -> DataFrame:
    """Return one undirected edge per pair of opponents (``a < b``) with its ``games`` count."""
    pair = [least("white", "black").alias("a"), greatest("white", "black").alias("b")]
    return filter_valid_pairings(games).groupBy(*pair).agg(count("*").alias("games"))


def build_win_edges(games: DataFrame) -> DataFrame:
    """Return one edge per ``winner`` and ``loser``, counting ``games`` with exactly one winner."""
    white_won = is_win("white_result")
    winner = when(white_won, col("white")).otherwise(col("black"))
    loser = when(white_won, col("black")).otherwise(col("white"))
    return (
        filter_valid_pairings(games)
        .where(white_won != is_win("black_result"))
        .groupBy(winner.alias("winner"), loser.alias("loser"))
        .agg(count("*").alias("games"))
    )


def aggregate_head_to_head(games: DataFrame, *group_cols: str) -> DataFrame:
    """Aggregate ``games`` and ``points`` per ``player`` and ``opponent``, in both directions."""
    white_points = points(*RESULTS)
    sides = stack(
        lit(2), "white", "black", white_points, "black", "white", 1 - white_points
    )
    return (
        filter_valid_pairings(games.where(all_not_null(*RESULTS)))
        .select(*group_cols, sides.alias("player", "opponent", "points"))
        .groupBy(*group_cols, "player", "opponent")
        .agg(count("*").alias("games"), F.sum("points").alias("points"))
    )
