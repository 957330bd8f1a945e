"""Result and rating aggregates: totals, head-to-head records and outcomes by rating gap."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    greatest,
    lag,
    least,
    lower,
    struct,
    when,
)

from rungwise.functions.clock import to_dashboard_date
from rungwise.functions.columns import ALL, all_not_null, difference, floor_div
from rungwise.functions.sides import (
    RATINGS,
    RESULTS,
    opponent_field,
    user_field,
    points,
    user_color,
)
from rungwise.plans.pairings import filter_valid_pairings
from rungwise.sources.scratch import checkpoint
from rungwise.sources.tables import read_table

# Points awarded for each outcome.
OUTCOMES = {"wins": 1.0, "draws": 0.5, "losses": 0.0}


def _with_points(games: DataFrame) -> DataFrame:
    games_with_results = games.where(all_not_null(*RESULTS))
    return games_with_results.withColumn(
        "points", points(user_field("result"), opponent_field("result"))
    )


def _outcome_counts() -> list:
    counts = [
        count_if(col("points") == value).alias(name) for name, value in OUTCOMES.items()
    ]
    return [count("*").alias("games"), *counts]


def aggregate_results(games: DataFrame) -> DataFrame:
    """Aggregate outcomes per player and division by time class and colour, with all subtotals."""
    player_keys = ["division", "username"]
    dimensions = ["time_class", "user_color"]
    grouping_sets = [
        player_keys + subset
        for subset in (dimensions, dimensions[:1], dimensions[1:], [])
    ]
    return (
        _with_points(games.where(all_not_null(*player_keys, "time_class")))
        .withColumns(
            {"user_color": user_color(), "opponent_rating": opponent_field("rating")}
        )
        .groupingSets(grouping_sets, *player_keys, *dimensions)
        .agg(
            *_outcome_counts(),
            avg("points").alias("score"),
            avg("opponent_rating").alias("mean_opponent_rating"),
        )
        .fillna(ALL, dimensions)
    )


def player_result_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return wins, draws and losses per player and division."""
    return aggregate_results(read_table(spark, data_dir, "games"))


def aggregate_head_to_head(games: DataFrame) -> DataFrame:
    """Aggregate results per pair of opponents; ``player_a`` is the name that sorts first."""
    white_points = points(*RESULTS)
    a_points = when(col("white") < col("black"), white_points).otherwise(
        1 - white_points
    )
    pair_keys = [
        least("white", "black").alias("player_a"),
        greatest("white", "black").alias("player_b"),
    ]
    return (
        filter_valid_pairings(games.where(all_not_null(*RESULTS)))
        .groupBy(*pair_keys)
        .agg(
            count("*").alias("games"),
            count_if(a_points == OUTCOMES["wins"]).alias("a_wins"),
            count_if(a_points == OUTCOMES["losses"]).alias("b_wins"),
            count_if(a_points == OUTCOMES["draws"]).alias("draws"),
            F.min("end_time").alias("first_game"),
            F.max("end_time").alias("last_game"),
        )
    )


def head_to_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the head-to-head record for each pair of opponents."""
    return aggregate_head_to_head(read_table(spark, data_dir, "games"))


def aggregate_daily_ratings(games: DataFrame) -> DataFrame:
    """Aggregate ratings per player and dashboard day. The site rates each game type separately."""
    rating_keys = ["username", "rules", "time_class"]
    timestamped_rating = struct("end_time", "id", "rating")
    daily_stats = (
        games.withColumn("rating", user_field("rating"))
        .where(all_not_null(*rating_keys, "end_time", "rating"))
        .groupBy(*rating_keys, to_dashboard_date("end_time").alias("day"))
        .agg(
            count("*").alias("games"),
            F.min(timestamped_rating)["rating"].alias("first_rating"),
            F.max("rating").alias("high_rating"),
            F.min("rating").alias("low_rating"),
            F.max(timestamped_rating)["rating"].alias("last_rating"),
        )
    )
    previous_rating = lag("last_rating").over(
        Window.partitionBy(*rating_keys).orderBy("day")
    )
    return daily_stats.withColumn(
        "rating_change", difference("last_rating", previous_rating)
    )


def daily_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's first, highest, lowest and last rating for each day played."""
    return aggregate_daily_ratings(read_table(spark, data_dir, "games"))


def aggregate_by_rating_gap(games: DataFrame, bin_width: int = 50) -> DataFrame:
    """Count outcomes and timeouts per time class and binned rating gap (user minus opponent)."""
    gap_from = (
        floor_div(difference(user_field("rating"), opponent_field("rating")), bin_width)
        * bin_width
    )
    is_win, is_loss = (
        col("points") == OUTCOMES[outcome] for outcome in ("wins", "losses")
    )
    return (
        _with_points(games.where(all_not_null("time_class", *RATINGS)))
        .groupBy("time_class", gap_from.alias("gap_from"))
        .agg(
            *_outcome_counts(),
            count_if(is_win & (opponent_field("result") == "timeout")).alias(
                "wins_on_time"
            ),
            count_if(is_loss & (user_field("result") == "timeout")).alias(
                "losses_on_time"
            ),
        )
        .withColumn("win_rate", col("wins") / col("games"))
    )


def results_by_rating_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return game outcomes grouped by the rating gap to the opponent."""
    return aggregate_by_rating_gap(read_table(spark, data_dir, "games"))


def find_frequent_opponents(games: DataFrame, one_in_n: int = 500) -> DataFrame:
    """Return opponents who appear in at least ``1 / one_in_n`` of games, using exact counts."""
    opponents = games.select(
        lower(opponent_field("username")).alias("opponent")
    ).dropna()
    counts = checkpoint(opponents.groupBy("opponent").agg(count("*").alias("games")))
    with_total = counts.withColumn("total_games", counts.agg(F.sum("games")).scalar())
    return with_total.where(col("games") * one_in_n >= col("total_games"))


def frequent_opponents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return opponents who appear in an unusually large share of all games."""
    return find_frequent_opponents(read_table(spark, data_dir, "games"))
