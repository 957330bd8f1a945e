"""Game models: games from the user's perspective, estimated durations and streaks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct, when

from rungwise.functions.clock import to_dashboard_time, exact_seconds_between
from rungwise.functions.sides import WIN, opponent_field, user_field, user_color
from rungwise.operators.series import Series
from rungwise.operators.skew import lookup_join
from rungwise.plans.models.views import publish
from rungwise.plans.readings import filter_by_active_divisions
from rungwise.sources.tables import get_column_names, read_tables

PLAYER_KEYS = ["username", "division"]

# Longer gaps between consecutive end times are treated as breaks rather than game durations.
BREAK_SECONDS = 20 * 60

# The openings table applies only to standard chess, not to variants.
STANDARD_RULES = "chess"


def with_opening_names(
    games: DataFrame, openings: DataFrame, how: str = "left"
) -> DataFrame:
    """Add ``opening_short`` to standard games. An 'inner' join drops unmatched games."""
    code = when(col("rules") == STANDARD_RULES, col("opening_code"))
    opening_names = openings.withColumnRenamed("name", "opening_short")
    return lookup_join(
        games.withColumn("code", code), opening_names, ["code"], how
    ).drop("code")


def to_user_perspective(
    games: DataFrame, openings: DataFrame, *extra_cols: str
) -> DataFrame:
    """Add user and opponent columns to each game and convert ``end_time`` to dashboard time.

    ``extra_cols`` lists additional columns to keep.
    """
    leading_cols = ["id", "division", "username"]
    trailing_cols = ["end_time", "opening", "opening_code"]
    passthrough_cols = [
        column
        for column in get_column_names("games")
        if column not in leading_cols + trailing_cols
    ]
    return with_opening_names(games, openings).select(
        *leading_cols,
        *passthrough_cols,
        to_dashboard_time("end_time").alias("end_time"),
        user_color().alias("user_color"),
        user_field("rating").alias("user_rating"),
        user_field("result").alias("user_result"),
        opponent_field("rating").alias("opponent_rating"),
        opponent_field("result").alias("opponent_result"),
        "opening",
        "opening_code",
        "opening_short",
        *extra_cols,
    )


def division_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every game from the perspective of the player it was fetched for."""
    tables = read_tables(spark, data_dir, "games", "openings")
    return publish("division_games", to_user_perspective(*tables))


def with_duration(games: DataFrame) -> DataFrame:
    """Add ``duration``, the seconds since the player's previous game in the division ended.

    The source has no start times, so this is the best available estimate of game length. Gaps
    longer than ``BREAK_SECONDS`` yield null.
    """
    flagged_games = games.withColumn("_untimed", col("end_time").isNull())
    gap_seconds = exact_seconds_between("_previous_end", "end_time")
    return (
        Series.of(flagged_games, PLAYER_KEYS, ["_untimed", "end_time", "id"])
        .previous(_previous_end="end_time")
        .rows()
        .withColumn(
            "duration", when(gap_seconds <= BREAK_SECONDS, gap_seconds).cast("double")
        )
        .select(*games.columns, "duration")
    )


def games_with_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every game from the user's perspective, with its estimated duration."""
    games, openings = read_tables(spark, data_dir, "games", "openings")
    return to_user_perspective(with_duration(games), openings, "duration")


def count_streaks(games: DataFrame, divisions: DataFrame) -> DataFrame:
    """Return streaks of two or more games in active divisions, using the dashboard's definition.

    A non-win starts the next streak and counts toward it: win, win, loss, win, win gives 2 and 3.
    Games with the same end time share a streak, and a null result does not break one. For
    consecutive wins only, see ``longest_win_streaks``.
    """
    active_games = filter_by_active_divisions(games, divisions).select(
        "id",
        *PLAYER_KEYS,
        "end_time",
        col("end_time").isNull().alias("untimed"),
        (coalesce(user_field("result"), lit(WIN)) == WIN).alias("unbroken"),
    )
    # Among games with the same end time, non-wins sort first and only the first starts a streak.
    end_time_key = struct("end_time")
    starts_streak = ~col("unbroken") & ~end_time_key.eqNullSafe(col("previous_moment"))
    sort_keys = ["untimed", "end_time", "unbroken", "id"]
    return (
        Series.of(
            active_games, PLAYER_KEYS, sort_keys, sized_by=games.select(*PLAYER_KEYS)
        )
        .previous(previous_moment=end_time_key)
        .running_sum(streak_no=starts_streak)
        .rows()
        .groupBy(*PLAYER_KEYS, "streak_no")
        .agg(
            count("*").alias("streak"),
            to_dashboard_time(F.min("end_time")).alias("streak_start"),
        )
        .where(col("streak") > 1)
        .drop("streak_no")
    )


def win_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each player's streaks in the active divisions."""
    tables = read_tables(spark, data_dir, "games", "divisions")
    return publish("win_streaks", count_streaks(*tables))
