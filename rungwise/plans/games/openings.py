"""Opening popularity and performance reports."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    posexplode_outer,
    row_number,
)

from rungwise.functions import pgn
from rungwise.functions.columns import all_not_null
from rungwise.functions.sides import (
    RATINGS,
    RESULTS,
    expected_points,
    is_win,
    opponent_field,
    user_field,
    points,
    user_color,
    user_won,
)
from rungwise.plans.ingest.archives import deduplicate_archived_games
from rungwise.plans.models.games import STANDARD_RULES, with_opening_names
from rungwise.sources.tables import read_table, read_tables


def score_openings(games_df: DataFrame, openings_df: DataFrame) -> DataFrame:
    """Compute users' mean score and rating-based expected score per opening name and colour."""
    rated_df = games_df.where(all_not_null("username", *RATINGS, *RESULTS))
    scores_df = (
        with_opening_names(rated_df, openings_df, "inner")
        .groupBy("opening_short", user_color().alias("user_color"))
        .agg(
            count("*").alias("games"),
            count_distinct("username").alias("players"),
            avg(points(user_field("result"), opponent_field("result"))).alias("score"),
            avg(expected_points(user_field("rating"), opponent_field("rating"))).alias(
                "expected_score"
            ),
        )
    )
    # The window partitions stay small: each colour has at most one row per opening name.
    games_per_color = F.sum("games").over(Window.partitionBy("user_color"))
    return scores_df.withColumn("share", col("games") / games_per_color)


def opening_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how tracked players score with each opening and colour."""
    return score_openings(*read_tables(spark, data_dir, "games", "openings"))


def rank_player_openings(
    games_df: DataFrame, openings_df: DataFrame, top_n: int = 3
) -> DataFrame:
    """Return each player's most played openings per colour, breaking ties by most wins, then name."""
    group_keys = ["username", "user_color"]
    rank_window = Window.partitionBy(*group_keys).orderBy(
        desc("games"), desc("wins"), "opening_short"
    )
    return (
        with_opening_names(
            games_df.where(all_not_null("username")), openings_df, "inner"
        )
        .withColumn("user_color", user_color())
        .groupBy(*group_keys, "opening_short")
        .agg(count("*").alias("games"), count_if(user_won()).alias("wins"))
        .withColumn("place", row_number().over(rank_window))
        .where(col("place") <= top_n)
        .select(*group_keys, "place", "opening_short", "games", "wins")
    )


def top_player_openings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each player's three most played openings per colour."""
    return rank_player_openings(*read_tables(spark, data_dir, "games", "openings"))


def build_move_tree(games_df: DataFrame, max_depth: int = 6) -> DataFrame:
    """Count standard games and wins for each opening sequence of up to ``max_depth`` moves."""
    return (
        games_df.where(col("rules") == STANDARD_RULES)
        .select(*RESULTS, F.slice(pgn.moves("pgn"), 1, max_depth).alias("line"))
        .select("*", posexplode_outer("line").alias("index", "move"))
        .where(all_not_null("index"))
        .withColumn("depth", col("index") + 1)
        .groupBy(array_join(F.slice("line", 1, "depth"), " ").alias("moves"), "depth")
        .agg(
            count("*").alias("games"),
            count_if(is_win("white_result")).alias("white_wins"),
            count_if(is_win("black_result")).alias("black_wins"),
        )
    )


def opening_move_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an opening explorer from the deduplicated game archives."""
    return build_move_tree(
        deduplicate_archived_games(read_table(spark, data_dir, "game_archives"))
    )
