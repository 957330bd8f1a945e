"""Tables maintained from the stream of finished games, which may arrive out of order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, try_divide, window

from rungwise.functions.columns import all_not_null
from rungwise.functions.sides import opponent_field, user_won
from rungwise.operators.skew import filter_by_keys, lookup_join
from rungwise.operators.spans import merge_spans
from rungwise.plans.games.sequences import (
    SESSION_GAP,
    select_outcomes,
    to_single_game_sessions,
    segment_win_streaks,
)
from rungwise.plans.readings import SERIES_KEYS, filter_by_active_divisions
from rungwise.plans.roster import DivisionPartitionMap
from rungwise.sources.scratch import checkpoint
from rungwise.sources.tables import read_table, stream_table
from rungwise.sources.warehouse import (
    PARTITION_COLUMN,
    Warehouse,
    Write,
    create_scratch_warehouse,
)
from rungwise.streaming.sink import run_stream

SLIDING_FORM = "sliding_form"
LIVE_SESSIONS = "live_sessions"
CURRENT_STREAKS = "current_streaks"
GAME_OUTCOMES = "game_outcomes"


def follow_form(
    warehouse: Warehouse, games: DataFrame, every: str | None = None
) -> None:
    """Maintain each player's game count, wins and mean opponent rating over sliding windows.

    Windows are one hour long and slide every 15 minutes. They are never finalized, so each batch's
    sums are added to the existing totals in the affected date partitions.
    """
    keys = ["username", "window_start"]

    def aggregate_windows(df: DataFrame) -> DataFrame:
        sums = [
            F.sum(name).alias(name)
            for name in ("games", "wins", "rating_sum", "rated_games")
        ]
        mean_rating = try_divide("rating_sum", "rated_games")
        return (
            df.groupBy(*keys).agg(*sums).withColumn("mean_opponent_rating", mean_rating)
        )

    def plan_writes(batch: DataFrame) -> list[Write]:
        game_metrics = batch.where(all_not_null("username", "end_time")).select(
            "username",
            window("end_time", "1 hour", "15 minutes")["start"].alias("window_start"),
            lit(1).alias("games"),
            user_won().cast("int").alias("wins"),
            opponent_field("rating").alias("rating_sum"),
            opponent_field("rating").isNotNull().cast("int").alias("rated_games"),
        )
        windows = aggregate_windows(game_metrics)
        if SLIDING_FORM in warehouse:
            windows = checkpoint(windows)
            existing_windows = filter_by_keys(
                warehouse.read_near(SLIDING_FORM, windows), windows.select(*keys)
            )
            windows = aggregate_windows(windows.unionByName(existing_windows))
        return [
            warehouse.upserting(SLIDING_FORM, windows, keys, "to_date(window_start)")
        ]

    run_stream(SLIDING_FORM, games, warehouse, plan_writes, every)


def stream_sliding_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the games stream and return each player's form over one-hour sliding windows."""
    warehouse = create_scratch_warehouse(spark)
    follow_form(warehouse, stream_table(spark, data_dir, "games"))
    return warehouse.read(SLIDING_FORM).drop("rating_sum", "rated_games")


def follow_sessions(
    warehouse: Warehouse, games: DataFrame, every: str | None = None
) -> None:
    """Incrementally sessionize each player's games across divisions.

    Each batch is merged with existing sessions within ``SESSION_GAP`` of each player's time range
    in the batch. Those sessions are replaced, so a late game that bridges two sessions leaves no
    stale rows. Sessions are partitioned by end date, and partitions before that range are pruned.
    """

    def merge_sessions(sessions: DataFrame) -> DataFrame:
        aggregations = {"games": F.sum, "wins": F.sum}
        bounds = ("session_start", "session_end")
        return merge_spans(sessions, ["username"], *bounds, SESSION_GAP, aggregations)

    def plan_writes(batch: DataFrame) -> list[Write]:
        new_sessions = merge_sessions(to_single_game_sessions(batch))
        part_by = "to_date(session_end)"
        if LIVE_SESSIONS not in warehouse:
            return [warehouse.replacing(LIVE_SESSIONS, new_sessions, part_by)]
        new_sessions = checkpoint(new_sessions)
        time_ranges = new_sessions.groupBy("username").agg(
            (F.min("session_start") - SESSION_GAP).alias("earliest"),
            (F.max("session_end") + SESSION_GAP).alias("latest"),
        )
        # Prune partitions explicitly: Parquet scans do not push down filters on timestamp_ntz.
        earliest_ends = time_ranges.select(col("earliest").alias("session_end"))
        recent_sessions = warehouse.read_onward(LIVE_SESSIONS, earliest_ends)
        overlapping = checkpoint(
            lookup_join(
                recent_sessions, time_ranges, ["username"], spread_by=["session_start"]
            )
            .where("session_end >= earliest AND session_start <= latest")
            .select(*new_sessions.columns)
        )
        delete_keys = overlapping.select("username", "session_end")
        return [
            warehouse.merging(
                LIVE_SESSIONS,
                merge_sessions(new_sessions.union(overlapping)),
                delete_keys,
                part_by,
            )
        ]

    run_stream(LIVE_SESSIONS, games, warehouse, plan_writes, every)


def stream_play_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the games stream and return each player's sessions."""
    warehouse = create_scratch_warehouse(spark)
    follow_sessions(warehouse, stream_table(spark, data_dir, "games"))
    return warehouse.read(LIVE_SESSIONS)


def follow_streaks(
    warehouse: Warehouse,
    games: DataFrame,
    divisions: DataFrame,
    every: str | None = None,
) -> None:
    """Maintain each player's current and longest win streaks in the active divisions.

    A late-arriving loss can split any earlier streak, so a compact outcome log is kept. Streaks for
    the players in a batch are recomputed from the log's weekly partitions for their divisions.
    """

    def plan_writes(batch: DataFrame) -> list[Write]:
        partition_map = DivisionPartitionMap(warehouse, CURRENT_STREAKS, divisions)
        outcomes = new_outcomes = checkpoint(
            filter_by_active_divisions(select_outcomes(batch), divisions)
        )
        log_entries = partition_map.placed(new_outcomes, spread_by="id")
        if GAME_OUTCOMES in warehouse:
            player_keys = checkpoint(new_outcomes.select(*SERIES_KEYS).distinct())
            existing_outcomes = warehouse.read_near(GAME_OUTCOMES, log_entries)
            player_history = lookup_join(
                existing_outcomes, player_keys, SERIES_KEYS, "semi"
            )
            outcomes = new_outcomes.unionByName(checkpoint(player_history))
        streaks = (
            segment_win_streaks(outcomes)
            .groupBy(*SERIES_KEYS)
            .agg(
                F.sum("games").alias("games"),
                F.max("last_game").alias("last_game"),
                max_by("wins", "run").alias("current_streak"),
                F.max("wins").alias("best_streak"),
            )
        )
        streaks = partition_map.placed(checkpoint(streaks))
        return [
            warehouse.appending(GAME_OUTCOMES, log_entries, PARTITION_COLUMN),
            warehouse.upserting(
                CURRENT_STREAKS,
                streaks,
                [*SERIES_KEYS, PARTITION_COLUMN],
                PARTITION_COLUMN,
            ),
            partition_map.recording(),
        ]

    run_stream(CURRENT_STREAKS, games, warehouse, plan_writes, every)


def stream_current_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the games stream and return each player's current and longest win streaks."""
    warehouse = create_scratch_warehouse(spark)
    games = stream_table(spark, data_dir, "games")
    follow_streaks(warehouse, games, read_table(spark, data_dir, "divisions"))
    return warehouse.read(CURRENT_STREAKS)
