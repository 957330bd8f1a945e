"""Forecast each player's upcoming activity from recent hours and the previous day.

Both models use hourly observations: a player's score at the end of each clock hour with a reading.
To avoid leakage, features only use data up to the end of the observation's hour, and an observation
is used for training only if the hour that supplies its label also ended before the split.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, lit, minute, signum, struct, when

from rungwise.functions.clock import epoch_hour, from_epoch_minute, timestamp_literal
from rungwise.functions.columns import all_not_null, clamp, difference
from rungwise.plans.learning.regression import (
    fit_ridge_regression,
    fit_logistic_regression,
)
from rungwise.plans.readings import SERIES_KEYS, filter_valid_readings
from rungwise.sources.scratch import checkpoint
from rungwise.sources.tables import read_table

# Default train/test cutoff for standings models. Rows polled earlier are used for training.
STANDINGS_SPLIT = datetime(2024, 4, 6, 12)

# Upper bound on the trophies a player can earn in one hour.
MAX_GAIN_PER_HOUR = 500

# A gain at or after this minute of the hour suggests that the player is still active.
_LATE_GAIN_START_MINUTE = 40


def aggregate_hourly_gains(
    stats: DataFrame, most_per_hour: int = MAX_GAIN_PER_HOUR
) -> DataFrame:
    """Return the latest ``trophy``, the ``gain`` and the ``late_gain`` per series and ``hour``.

    Each series has at most one row per hour, so window sizes are bounded by the time range. Gains
    are capped at ``most_per_hour`` so a corrupt score cannot distort a fit; ``trophy`` is uncapped.
    """
    hourly = (
        filter_valid_readings(stats)
        .groupBy(epoch_hour("ts").alias("hour"), *SERIES_KEYS)
        .agg(
            F.max(struct("ts", "id", "trophy"))["trophy"].alias("trophy"),
            F.min("trophy").alias("lowest"),
            F.max(when(minute("ts") < _LATE_GAIN_START_MINUTE, col("trophy"))).alias(
                "early"
            ),
        )
    )
    start_trophy = coalesce(_over_hour_range(F.max("trophy"), -1, -1), "lowest")
    late_gain = difference("trophy", coalesce("early", start_trophy))
    return hourly.select(
        *SERIES_KEYS,
        "hour",
        "trophy",
        clamp(difference("trophy", start_trophy), 0, most_per_hour).alias("gain"),
        clamp(late_gain, 0, most_per_hour).alias("late_gain"),
    )


def _over_hour_range(aggregate: Column, start_offset: int, end_offset: int) -> Column:
    """Apply an aggregate per series over an inclusive range of hour offsets from the current row."""
    window = Window.partitionBy(*SERIES_KEYS).orderBy("hour")
    return aggregate.over(window.rangeBetween(start_offset, end_offset))


def _build_labeled_examples(
    hourly: DataFrame, hours: int
) -> tuple[DataFrame, list[Column]]:
    """Return the rows labeled with ``actual_gain``, and the feature expressions.

    Rows with no observation ``hours`` later are dropped.
    """
    has_gain = signum("gain")
    same_hours_yesterday = (1 - 24, hours - 24)
    history_features = {
        "gain_before": _over_hour_range(F.max("gain"), -1, -1),
        "recent_activity": _over_hour_range(avg(has_gain), -3, 0),
        "usual_gain": _over_hour_range(avg("gain"), Window.unboundedPreceding, 0),
        "usual_activity": _over_hour_range(avg(has_gain), Window.unboundedPreceding, 0),
        "gain_yesterday": _over_hour_range(avg("gain"), *same_hours_yesterday),
        "activity_yesterday": _over_hour_range(avg(has_gain), -24, hours - 23),
    }
    examples = hourly.select(
        *SERIES_KEYS,
        from_epoch_minute(col("hour") * 60).alias("hour_start"),
        difference(_over_hour_range(F.max("trophy"), hours, hours), "trophy").alias(
            "actual_gain"
        ),
        "gain",
        "late_gain",
        *(expr.alias(name) for name, expr in history_features.items()),
    )
    imputed = [coalesce(name, lit(0)) for name in history_features]
    null_flags = [
        col(name).isNull().cast("int") for name in ("gain_before", "activity_yesterday")
    ]
    is_playing = signum("late_gain")
    features = [
        col("gain"),
        col("late_gain"),
        has_gain,
        is_playing,
        *imputed,
        *null_flags,
    ]
    features += [is_playing * feature for feature in imputed + null_flags]
    return checkpoint(examples.where(all_not_null("actual_gain"))), features


def _train_test_split(
    examples: DataFrame, hours: int, split: datetime
) -> tuple[DataFrame, DataFrame]:
    labeled_before_split = col("hour_start") <= timestamp_literal(
        split - timedelta(hours=hours + 1)
    )
    return examples.where(labeled_before_split), examples.where(
        col("hour_start") >= timestamp_literal(split)
    )


def forecast_gains(
    stats: DataFrame,
    hours: int = 3,
    split: datetime = STANDINGS_SPLIT,
    most_per_hour: int = MAX_GAIN_PER_HOUR,
) -> DataFrame:
    """Return predicted and actual gains over the next ``hours`` for observations from ``split`` on."""
    examples, features = _build_labeled_examples(
        aggregate_hourly_gains(stats, most_per_hour), hours
    )
    train_df, test_df = _train_test_split(examples, hours, split)
    prediction = fit_ridge_regression(train_df, features, "actual_gain").alias(
        "predicted_gain"
    )
    return test_df.select(*SERIES_KEYS, "hour_start", "actual_gain", prediction)


def trophy_gain_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each player's trophy gain over the next three hours."""
    return forecast_gains(read_table(spark, data_dir, "division_stats"))


def predict_rest(
    stats: DataFrame,
    split: datetime = STANDINGS_SPLIT,
    most_per_hour: int = MAX_GAIN_PER_HOUR,
) -> DataFrame:
    """Predict the probability of no gain in the next hour for observations from ``split`` on."""
    examples, features = _build_labeled_examples(
        aggregate_hourly_gains(stats, most_per_hour), 1
    )
    examples = examples.withColumn("rested", (col("actual_gain") <= 0).cast("int"))
    train_df, test_df = _train_test_split(examples, 1, split)
    probability = fit_logistic_regression(train_df, features, "rested").alias(
        "probability"
    )
    return test_df.select(*SERIES_KEYS, "hour_start", "rested", probability)


def rest_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict whether each rival will be inactive in the next hour."""
    return predict_rest(read_table(spark, data_dir, "division_stats"))
