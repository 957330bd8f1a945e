"""Aggregates by league level: player counts, scores, hourly activity and level transitions."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    hour,
    lit,
    lower,
    percentile_approx,
    weekday,
    when,
    xxhash64,
)

from rungwise.functions.clock import (
    to_dashboard_date,
    to_dashboard_time,
    whole_seconds_between,
)
from rungwise.functions.columns import ALL, all_not_null, floor_div
from rungwise.operators.skew import lookup_join
from rungwise.plans.readings import (
    SERIES_KEYS,
    filter_ranked_readings,
    compute_reading_deltas,
    with_division_columns,
)
from rungwise.sources.scratch import checkpoint
from rungwise.sources.tables import read_tables

UNSEEN = "(unseen)"
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# Sketch sizes: a standard error of 0.8% for distinct counts, a rank error of 0.1% for quantiles.
_DISTINCT_SKETCH_BITS = 14
_QUANTILE_ACCURACY = 1000


def aggregate_scoring_by_hour(stats: DataFrame, divisions: DataFrame) -> DataFrame:
    """Aggregate scoring between polls by level, weekday (Monday is 1) and dashboard hour."""
    local_ts = to_dashboard_time("ts")
    has_scored = col("gain") > 0
    time_buckets = {
        "weekday": weekday(local_ts.cast("date")) + 1,
        "hour": hour(local_ts),
    }
    per_player = (
        compute_reading_deltas(
            with_division_columns(stats, divisions, "level"), source=stats
        )
        .where(col("elapsed") > timedelta(0))
        .withColumns(time_buckets)
        .groupBy(
            "level", *time_buckets, when(has_scored, col("username")).alias("scorer")
        )
        .agg(count("*").alias("steps"), F.sum(greatest("gain", lit(0))).alias("gained"))
    )
    scoring_steps = F.sum(when(all_not_null("scorer"), col("steps")).otherwise(0))
    return per_player.groupBy("level", *time_buckets).agg(
        F.sum("steps").alias("steps"),
        scoring_steps.alias("scoring_steps"),
        (scoring_steps / F.sum("steps")).alias("scoring_share"),
        count("scorer").alias("scoring_players"),
        F.sum("gained").alias("trophies_gained"),
    )


def activity_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return scoring activity per level and hour of the week."""
    return aggregate_scoring_by_hour(
        *read_tables(spark, data_dir, "division_stats", "divisions")
    )


def count_transitions(stats: DataFrame, divisions: DataFrame) -> DataFrame:
    """Count each level's players by their level one week later, or ``UNSEEN`` if absent."""
    division_players = checkpoint(
        stats.where(all_not_null(*SERIES_KEYS)).select(*SERIES_KEYS).distinct()
    )
    player_levels = with_division_columns(
        division_players, divisions, "level", "start_time", spread_by="username"
    )
    memberships = checkpoint(
        player_levels.select(
            lower("username").alias("player"),
            col("start_time").alias("week_start"),
            col("level").alias("from_level"),
        ).distinct()
    )
    next_week_memberships = memberships.withColumnRenamed(
        "from_level", "to_level"
    ).withColumn("week_start", col("week_start") - timedelta(days=7))
    cohort_keys = ["week_start", "from_level"]
    return (
        memberships.join(next_week_memberships, ["player", "week_start"], "left")
        .fillna({"to_level": UNSEEN})
        .groupBy(*cohort_keys, "to_level")
        .agg(count("*").alias("players"))
        .join(memberships.groupBy(*cohort_keys).count(), cohort_keys)
        .withColumn("share", col("players") / col("count"))
        .drop("count")
    )


def level_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return week-over-week player transitions between levels."""
    return count_transitions(
        *read_tables(spark, data_dir, "division_stats", "divisions")
    )


def compute_place_thresholds(
    stats: DataFrame,
    divisions: DataFrame,
    closing_window: timedelta = timedelta(days=1),
) -> DataFrame:
    """Compute the trophies needed to finish the week at each ranking, per level.

    Each ended division contributes its last snapshot within ``closing_window`` before its end time,
    if any. When several rows share a ranking, their lowest score is the threshold.
    """
    ended_divisions = checkpoint(
        divisions.where(col("end_time") < stats.agg(F.max("ts")).scalar())
    )
    closing_readings = with_division_columns(
        filter_ranked_readings(stats), ended_divisions, "level", "end_time"
    ).where(col("ts").between(col("end_time") - closing_window, col("end_time")))
    last_polls = checkpoint(
        closing_readings.groupBy("division").agg(F.max("ts").alias("ts"))
    )
    return (
        lookup_join(closing_readings, last_polls, ["division", "ts"], "semi")
        .groupBy("level", "ranking", "division")
        .agg(F.min("trophy").alias("trophy"))
        .groupBy("level", "ranking")
        .agg(
            count("*").alias("divisions"),
            F.min("trophy").alias("lowest_trophy"),
            avg("trophy").alias("mean_trophy"),
            F.max("trophy").alias("highest_trophy"),
        )
    )


def place_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return historical trophy thresholds per final ranking, for use as pace targets."""
    return compute_place_thresholds(
        *read_tables(spark, data_dir, "division_stats", "divisions")
    )


def estimate_players(stats: DataFrame, divisions: DataFrame) -> DataFrame:
    """Estimate distinct players per level and day, with totals.

    Each group gets a HyperLogLog sketch and totals merge those sketches, which avoids double
    counting players and scans the standings only once.
    """
    readings = stats.where(all_not_null(*SERIES_KEYS, "ts"))
    sketch = hll_sketch_agg(xxhash64(lower("username")), _DISTINCT_SKETCH_BITS)
    return (
        with_division_columns(readings, divisions, "level")
        .groupBy("level", to_dashboard_date("ts").cast("string").alias("day"))
        .agg(count("*").alias("readings"), sketch.alias("sketch"))
        .cube("level", "day")
        .agg(
            F.sum("readings").alias("readings"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("players"),
        )
        .fillna(ALL)
    )


def approx_distinct_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate distinct player counts per level and day."""
    return estimate_players(
        *read_tables(spark, data_dir, "division_stats", "divisions")
    )


def estimate_quantiles(stats: DataFrame, divisions: DataFrame) -> DataFrame:
    """Estimate trophy quantiles per level and day of the division week using mergeable sketches."""
    day_no = floor_div(whole_seconds_between("start_time", "ts"), 24 * 3600) + 1
    estimates = percentile_approx(
        "trophy", list(QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        with_division_columns(
            stats.where(all_not_null("trophy")), divisions, "level", "start_time"
        )
        .where("ts >= start_time")
        .groupBy("level", day_no.cast("int").alias("day_no"))
        .agg(
            count("*").alias("readings"),
            *(estimates[index].alias(name) for index, name in enumerate(QUANTILES)),
        )
    )


def approx_trophy_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate trophy quantiles per level and day of the division week."""
    return estimate_quantiles(
        *read_tables(spark, data_dir, "division_stats", "divisions")
    )
