"""Analysis of each player's game sequence: win streaks, sessions and game durations."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    col,
    count,
    count_if,
    floor,
    lit,
    struct,
    try_divide,
    when,
)

from rungwise.functions.clock import to_dashboard_time, whole_seconds_between
from rungwise.functions.columns import all_not_null
from rungwise.functions.sides import (
    RESULTS,
    expected_points,
    opponent_field,
    user_field,
    points,
    user_won,
)
from rungwise.operators.series import Series, rank_within
from rungwise.operators.spans import merge_spans
from rungwise.plans.models.games import BREAK_SECONDS, PLAYER_KEYS, with_duration
from rungwise.sources.scratch import checkpoint
from rungwise.sources.tables import read_table

SESSION_GAP = timedelta(seconds=BREAK_SECONDS)


def select_outcomes(games: DataFrame, *extra_columns: str) -> DataFrame:
    """Select the keys, end time and a ``won`` flag for games with a username and an end time."""
    valid_games = games.where(all_not_null("username", "end_time"))
    return valid_games.select(
        "id", *PLAYER_KEYS, "end_time", user_won().alias("won"), *extra_columns
    )


def segment_win_streaks(outcomes: DataFrame) -> DataFrame:
    """Segment :func:`select_outcomes` rows per player and division, splitting before each non-win.

    Returns one row per segment, numbered by ``run``, with its ``games`` and ``wins`` counts and the
    end times of its first win and last game.
    """
    return (
        Series.of(outcomes, PLAYER_KEYS, ["end_time", "id"])
        .running_sum(run=~col("won"))
        .rows()
        .groupBy(*PLAYER_KEYS, "run")
        .agg(
            count("*").alias("games"),
            count_if("won").alias("wins"),
            F.min(when(col("won"), col("end_time"))).alias("first_win"),
            F.max("end_time").alias("last_game"),
        )
    )


def rank_longest_streaks(games: DataFrame) -> DataFrame:
    """Find each player's longest win streak (earliest on ties) and rank it within the division."""
    streaks = segment_win_streaks(
        select_outcomes(games.where(all_not_null("division")))
    ).where(col("wins") > 0)
    max_streak = F.max(struct("wins", -col("run"), "first_win", "last_game"))
    longest_streaks = streaks.groupBy("division", "username").agg(
        max_streak["wins"].alias("wins"),
        to_dashboard_time(max_streak["first_win"]).alias("streak_start"),
        to_dashboard_time(max_streak["last_game"]).alias("streak_end"),
    )
    return rank_within(longest_streaks, ["division"], "wins", "username", "place")


def longest_win_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the players in each division by their longest streak of consecutive wins."""
    return rank_longest_streaks(read_table(spark, data_dir, "games"))


def to_single_game_sessions(games: DataFrame) -> DataFrame:
    """Convert each game to a single-game session that can be merged with adjacent sessions."""
    return select_outcomes(games).select(
        struct("end_time", "id").alias("first_game"),
        *PLAYER_KEYS,
        col("end_time").alias("session_start"),
        col("end_time").alias("session_end"),
        lit(1).cast("long").alias("games"),
        col("won").cast("long").alias("wins"),
    )


def sessionize_games(games: DataFrame) -> DataFrame:
    """Sessionize games per player and division, splitting on gaps longer than ``SESSION_GAP``."""
    sessions = merge_spans(
        to_single_game_sessions(games),
        PLAYER_KEYS,
        "session_start",
        "session_end",
        SESSION_GAP,
        {"first_game": F.min, "games": F.sum, "wins": F.sum},
    )
    return sessions.select(
        col("first_game.id").alias("first_game"),
        *PLAYER_KEYS,
        to_dashboard_time("session_start").alias("session_start"),
        to_dashboard_time("session_end").alias("session_end"),
        "games",
        "wins",
        whole_seconds_between("session_start", "session_end").alias("play_seconds"),
    )


def play_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's sessions with play time and win count."""
    return sessionize_games(read_table(spark, data_dir, "games"))


def score_by_game_number(games: DataFrame) -> DataFrame:
    """Compare actual and expected scores by time class and game number within a session.

    A negative ``surplus`` means players underperform their ratings and should take a break.
    Games with a null rating or result are not scored, but still count towards the numbering.
    """
    score_columns = {
        "earned": when(
            all_not_null(*RESULTS),
            points(user_field("result"), opponent_field("result")),
        ),
        "expected": expected_points(user_field("rating"), opponent_field("rating")),
    }
    outcomes = select_outcomes(
        games.withColumns(score_columns), "time_class", *score_columns
    )
    is_same_session = col("end_time") - col("previous_end") <= SESSION_GAP
    return (
        Series.of(outcomes, PLAYER_KEYS, ["end_time", "id"])
        .previous(previous_end="end_time")
        .running_sum(place=lit(1))
        .running_max(sat_down=when(is_same_session, None).otherwise(col("place")))
        .rows()
        .where(all_not_null("time_class", *score_columns))
        .groupBy("time_class", (col("place") - col("sat_down") + 1).alias("game_no"))
        .agg(
            count("*").alias("games"),
            avg("earned").alias("score"),
            avg("expected").alias("expected_score"),
            avg(col("earned") - col("expected")).alias("surplus"),
        )
    )


def session_fatigue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether performance declines over the course of a session."""
    return score_by_game_number(read_table(spark, data_dir, "games"))


def summarise_durations(games: DataFrame) -> DataFrame:
    """Compute exact game duration percentiles and wins per hour of play for each time control.

    Percentiles use a cumulative histogram, so no single task holds all games of a time control.
    """
    durations = with_duration(select_outcomes(games, "time_control"))
    histogram = checkpoint(
        durations.where(all_not_null("duration", "time_control"))
        .groupBy("time_control", "duration")
        .agg(count("*").alias("games"), count_if("won").alias("wins"))
    )

    def percentile(fraction: float) -> Column:
        position = fraction * (col("total") - 1)
        lower, upper = (
            F.min(when(col("up_to_here") > round_fn(position), col("duration")))
            for round_fn in (floor, ceil)
        )
        return lower + (upper - lower) * F.max(position - floor(position))

    total_seconds = F.sum(col("duration") * col("games"))
    return (
        Series.of(histogram, ["time_control"], ["duration"])
        .running_sum(up_to_here="games")
        .running_max(total="up_to_here", backward=True)
        .rows()
        .groupBy("time_control")
        .agg(
            F.sum("games").alias("games"),
            (total_seconds / F.sum("games")).alias("mean_seconds"),
            percentile(0.5).alias("median_seconds"),
            percentile(0.9).alias("p90_seconds"),
            try_divide(3600 * F.sum("wins"), total_seconds).alias("wins_per_hour"),
        )
    )


def duration_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return game duration statistics for each time control."""
    return summarise_durations(read_table(spark, data_dir, "games"))
