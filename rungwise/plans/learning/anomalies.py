"""Anomaly detection for accounts that appear to be shared or automated."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    greatest,
    lit,
    lower,
    percentile_approx,
    struct,
    when,
    zeroifnull,
)

from rungwise.functions.clock import epoch_hour
from rungwise.functions.columns import all_not_null
from rungwise.plans.readings import compute_reading_deltas
from rungwise.sources.scratch import checkpoint
from rungwise.sources.tables import read_tables

# Maps each feature to the suspicion a high value raises and its minimum spread. The minimum keeps
# small differences from becoming outliers in a low-variance population.
SIGNALS = {
    "longest_awake_hours": ("shared", 1.0),
    "busiest_day_hours": ("shared", 1.0),
    "peak_hourly_gain": ("automated", 5.0),
    "peak_hourly_games": ("automated", 2.0),
}

MIN_SLEEP_HOURS = 4

# Z-score of the 90th percentile of a normal distribution.
_P90_Z_SCORE = 1.2816


def _aggregate_hourly_activity(stats: DataFrame, games: DataFrame) -> DataFrame:
    """Compute ``gain``, ``games`` and ``active`` per lowercased username and observed hour."""
    player = lower("username").alias("player")
    hourly_gains = (
        compute_reading_deltas(stats)
        .groupBy("division", "username", epoch_hour("ts").alias("hour"))
        .agg(F.sum(greatest("gain", lit(0))).alias("gain"))
    )
    hourly_games = (
        games.where(all_not_null("username", "end_time"))
        .groupBy(player, epoch_hour("end_time").alias("hour"))
        .agg(count("*").alias("games"))
    )
    # A game may score in two divisions at once, so take the maximum gain to avoid double counting.
    return (
        hourly_gains.select(player, "hour", "gain")
        .unionByName(hourly_games, allowMissingColumns=True)
        .groupBy("player", "hour")
        .agg(F.max("gain").alias("gain"), F.max("games").alias("games"))
        .withColumn("active", greatest("gain", "games") > 0)
    )


def compute_account_features(stats: DataFrame, games: DataFrame) -> DataFrame:
    """Compute observed hours, active hours and the ``SIGNALS`` per player across all divisions.

    A player counts as awake between active hours unless the gap is long enough for sleep;
    unobserved hours count as possible sleep. Window functions run on one row per player and hour.
    """
    player_window = Window.partitionBy("player").orderBy("hour")
    active_hour = when(col("active"), col("hour"))
    last_active_hour = F.max(active_hour).over(
        player_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    follows_sleep_gap = coalesce(
        col("hour") - last_active_hour > MIN_SLEEP_HOURS, lit(True)
    )
    awake_start_hour = F.max(when(col("wakes"), active_hour)).over(player_window)
    return (
        _aggregate_hourly_activity(stats, games)
        .withColumn("wakes", follows_sleep_gap)
        .withColumn("awake", zeroifnull(active_hour - awake_start_hour + 1))
        .withColumn(
            "in_last_day", count_if("active").over(player_window.rangeBetween(-23, 0))
        )
        .groupBy("player")
        .agg(
            count("*").alias("observed_hours"),
            count_if("active").alias("active_hours"),
            F.max("awake").alias("longest_awake_hours"),
            F.max("in_last_day").alias("busiest_day_hours"),
            F.max("gain").alias("peak_hourly_gain"),
            F.max("games").alias("peak_hourly_games"),
        )
    )


def score_accounts(
    stats: DataFrame,
    games: DataFrame,
    min_observed_hours: int = 12,
    threshold: float = 3.5,
) -> DataFrame:
    """Compute an anomaly score for every account.

    Each signal's baseline is its median and median-to-p90 spread, which are robust to a few
    cheaters. It is fitted on accounts with at least ``min_observed_hours``, or all if none qualify.

    ``anomaly_score`` is the maximum robust z-score, and ``strongest_signal`` names its signal.
    Above the threshold, ``flagged`` is true and ``suspicion`` is 'shared' (no time left for sleep)
    or 'automated' (faster than human play). Flags are not conclusive and need manual review.
    """
    features = checkpoint(compute_account_features(stats, games))

    def compute_baseline(signal: str) -> Column:
        eligible_values = when(col("observed_hours") >= min_observed_hours, col(signal))
        return coalesce(
            *(
                percentile_approx(column, [0.5, 0.9])
                for column in (eligible_values, signal)
            )
        )

    baselines = features.agg(*map(compute_baseline, SIGNALS)).first()
    scores = []
    for (name, (suspicion, min_spread)), baseline in zip(SIGNALS.items(), baselines):
        median, p90 = baseline or (0, 0)
        z_score = (col(name) - median) / max((p90 - median) / _P90_Z_SCORE, min_spread)
        scores.append(
            struct(
                z_score.alias("z"),
                lit(name).alias("signal"),
                lit(suspicion).alias("kind"),
            )
        )
    max_score = greatest(*scores)
    is_flagged = max_score["z"] > threshold
    return features.withColumns(
        {
            "anomaly_score": max_score["z"],
            "strongest_signal": max_score["signal"],
            "flagged": is_flagged,
            "suspicion": when(is_flagged, max_score["kind"]),
        }
    )


def suspicious_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score accounts for signs of account sharing or automation."""
    return score_accounts(*read_tables(spark, data_dir, "division_stats", "games"))
