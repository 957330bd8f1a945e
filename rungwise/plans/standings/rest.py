"""Player inactivity: rolling downtime and rest periods."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, lit

from rungwise.functions.clock import (
    MINUTES_PER_DAY,
    epoch_minute_to_dashboard_time,
    whole_seconds_between,
)
from rungwise.functions.columns import floor_div
from rungwise.operators.keyed import apply_with_single_shuffle
from rungwise.plans.models.standings import downtime
from rungwise.plans.readings import (
    SERIES_KEYS,
    series_minute_window,
    filter_by_active_divisions,
    last_stored_per_minute,
    build_reading_series,
    filter_valid_readings,
    lag_trophy,
    with_minute,
)
from rungwise.sources.tables import read_table, read_tables


def compute_rolling_downtime(stats: DataFrame, divisions: DataFrame) -> DataFrame:
    """Compute rolling 24- and 48-hour downtime and reading counts per player and minute.

    Only active divisions are included. These windows are time-based, unlike the overview's
    row-based windows, which reach further back after an outage.
    """

    def rolling_total(days: int, agg_expr: Column) -> Column:
        running_total = agg_expr.over(
            series_minute_window().rangeBetween(Window.unboundedPreceding, 0)
        )
        expired_window = series_minute_window().rangeBetween(
            Window.unboundedPreceding, -days * MINUTES_PER_DAY
        )
        return running_total - coalesce(agg_expr.over(expired_window), lit(0))

    def sum_downtime(df: DataFrame) -> DataFrame:
        flagged = last_stored_per_minute(df).withColumn(
            "downtime", downtime(lag_trophy(5), lag_trophy(15))
        )
        return flagged.select(
            *SERIES_KEYS,
            epoch_minute_to_dashboard_time("minute").alias("ts"),
            "downtime",
            rolling_total(1, F.sum("downtime")).alias("downtime_1d"),
            rolling_total(1, count("*")).alias("readings_1d"),
            rolling_total(2, F.sum("downtime")).alias("downtime_2d"),
            rolling_total(2, count("*")).alias("readings_2d"),
        )

    readings = with_minute(
        filter_by_active_divisions(filter_valid_readings(stats), divisions)
    )
    return apply_with_single_shuffle(readings, stats.select(*SERIES_KEYS), sum_downtime)


def downtime_by_clock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's downtime over time-based 24- and 48-hour windows."""
    return compute_rolling_downtime(
        *read_tables(spark, data_dir, "division_stats", "divisions")
    )


def find_rest_periods(
    stats: DataFrame,
    min_duration: timedelta = timedelta(minutes=15),
    max_gap: timedelta = timedelta(minutes=15),
) -> DataFrame:
    """Find periods of at least ``min_duration`` in which a player's observed score is unchanged.

    A polling gap longer than ``max_gap`` ends the period, since activity during it is unknown.
    """
    is_same_period = (col("trophy") == col("previous_trophy")) & (
        col("ts") - col("previous_ts") <= max_gap
    )
    rest_minutes = floor_div(whole_seconds_between("rest_start", "rest_end"), 60)
    return (
        build_reading_series(filter_valid_readings(stats).drop("ranking"))
        .previous(previous_ts="ts", previous_trophy="trophy")
        .following(next_id="id")
        .running_sum(stretch=~is_same_period)
        .rows()
        .groupBy(*SERIES_KEYS, "stretch", "trophy")
        .agg(
            F.min("ts").alias("rest_start"),
            F.max("ts").alias("rest_end"),
            bool_or(col("next_id").isNull()).alias("ongoing"),
        )
        .where(col("rest_end") - col("rest_start") >= min_duration)
        .withColumn("rest_minutes", rest_minutes)
        .select(
            *SERIES_KEYS, "rest_start", "rest_end", "rest_minutes", "trophy", "ongoing"
        )
    )


def rest_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's rest periods of at least 15 minutes."""
    return find_rest_periods(read_table(spark, data_dir, "division_stats"))
