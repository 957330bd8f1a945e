"""Player trophy gains and pace projections."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, lag, lit, nullif, struct

from rungwise.functions.clock import to_dashboard_date, epoch_micros, epoch_second
from rungwise.functions.columns import difference, floor_div
from rungwise.operators.offsets import match_nearest_offsets
from rungwise.operators.series import Series, rank_within
from rungwise.plans.readings import (
    SERIES_KEYS,
    filter_by_active_divisions,
    filter_valid_readings,
    with_division_columns,
)
from rungwise.sources.tables import read_table, read_tables

GAIN_SPANS = {
    "delta_60min": timedelta(hours=1),
    "delta_1d": timedelta(days=1),
    "delta_2d": timedelta(days=2),
}
_MICROSECOND = timedelta(microseconds=1)


def compute_nearest_gains(
    stats: DataFrame, divisions: DataFrame, tolerance: timedelta = timedelta(minutes=10)
) -> DataFrame:
    """Compute the 1-hour, 1-day and 2-day trophy gains for each reading in active divisions.

    Unlike the overview, this matches the nearest reading within ``tolerance``, so delayed or missed
    polls do not leave gaps and duplicate rows do not cause join fan-out.
    """
    readings = filter_by_active_divisions(filter_valid_readings(stats), divisions)
    readings = readings.select("id", *SERIES_KEYS, "ts", "trophy")
    matched = match_nearest_offsets(
        readings.withColumn("micros", epoch_micros("ts")),
        stats.select(*SERIES_KEYS),
        "micros",
        "trophy",
        {name: span // _MICROSECOND for name, span in GAIN_SPANS.items()},
        tolerance // _MICROSECOND,
    )
    gains = [difference("trophy", name).alias(name) for name in GAIN_SPANS]
    return matched.select(*readings.columns, *gains)


def nearest_trophy_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trophy gains, tolerating missed and delayed polls."""
    return compute_nearest_gains(
        *read_tables(spark, data_dir, "division_stats", "divisions")
    )


def compute_daily_gains(stats: DataFrame) -> DataFrame:
    """Compute each player's closing score and gain per dashboard day, ranked within the division.

    Gains are measured from the previous observed day's close, so they sum to the player's total
    gain even when days are missing.
    """
    reading = struct("ts", "id", "trophy")
    daily_scores = (
        filter_valid_readings(stats)
        .groupBy(*SERIES_KEYS, to_dashboard_date("ts").alias("day"))
        .agg(
            F.min(reading)["trophy"].alias("opening_trophy"),
            F.max(reading)["trophy"].alias("closing_trophy"),
        )
    )
    previous_close = lag("closing_trophy").over(
        Window.partitionBy(*SERIES_KEYS).orderBy("day")
    )
    gain = difference("closing_trophy", coalesce(previous_close, "opening_trophy"))
    gains = daily_scores.withColumn("gain", gain).drop("opening_trophy")
    return rank_within(gains, ["division", "day"], "gain", "username", "gain_rank")


def daily_trophy_gain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily trophy gains per player, ranked within each division."""
    return compute_daily_gains(read_table(spark, data_dir, "division_stats"))


def project_pace(
    stats: DataFrame, divisions: DataFrame, lookback: timedelta = timedelta(days=1)
) -> DataFrame:
    """Extrapolate each player's final trophies and rank in active divisions from recent pace."""
    deadlines = divisions.where("is_active").withColumn(
        "deadline", epoch_second("end_time")
    )
    readings = with_division_columns(
        filter_valid_readings(stats), deadlines, "deadline"
    ).select(
        *SERIES_KEYS, "deadline", "id", "trophy", epoch_second("ts").alias("second")
    )
    reading = struct("second", "id", "trophy")
    window_endpoints = (
        Series.of(
            readings, SERIES_KEYS, ["second", "id"], sized_by=stats.select(*SERIES_KEYS)
        )
        .running_max(last_second="second", backward=True)
        .rows()
        .where(col("last_second") - col("second") <= lookback.total_seconds())
        .groupBy(*SERIES_KEYS)
        .agg(
            F.min(reading).alias("first"),
            F.max(reading).alias("last"),
            F.max("deadline").alias("deadline"),
        )
    )
    gain = difference("last.trophy", "first.trophy")
    elapsed_seconds = nullif(difference("last.second", "first.second"), lit(0))
    remaining_seconds = greatest(difference("deadline", "last.second"), lit(0))
    projected_gain = floor_div(
        gain.cast("decimal(10,0)") * remaining_seconds, elapsed_seconds
    )
    projections = window_endpoints.select(
        *SERIES_KEYS,
        "last.trophy",
        (3600 * gain / elapsed_seconds).alias("hourly_pace"),
        (col("last.trophy") + coalesce(projected_gain, lit(0))).alias(
            "projected_trophy"
        ),
    )
    return rank_within(
        projections, ["division"], "projected_trophy", "username", "projected_rank"
    )


def pace_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's projected final trophies and rank."""
    return project_pace(*read_tables(spark, data_dir, "division_stats", "divisions"))
