"""Game outcome models: win probability and trophies earned per result."""

from datetime import datetime
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, lower

from rungwise.functions.clock import timestamp_literal
from rungwise.functions.columns import all_not_null, clamp, difference
from rungwise.functions.sides import (
    RATINGS,
    RESULTS,
    is_win,
    opponent_field,
    user_field,
    points,
)
from rungwise.plans.games.polls import build_poll_intervals
from rungwise.plans.learning.regression import fit_logistic_regression
from rungwise.plans.models.games import STANDARD_RULES
from rungwise.sources.tables import read_table, read_tables

# Default train/test cutoff for game models. Games that ended earlier are used for training.
GAMES_SPLIT_TIME = datetime(2024, 4, 4)

# Time classes and outcomes that can earn trophies. Each outcome maps to its game points.
LIVE_CLASSES = ["bullet", "blitz", "rapid"]
REWARDED_OUTCOMES = {"win": 1.0, "draw": 0.5}


def predict_white_wins(
    games: DataFrame, split: datetime = GAMES_SPLIT_TIME, max_rating_diff: int = 1200
) -> DataFrame:
    """Predict white's win probability for games from ``split`` on, training on earlier games.

    The log-odds are linear in white's rating advantage. Each live time class has its own slope, as
    do the variants; all other games use the baseline slope. The rating difference is clamped to
    +/- ``max_rating_diff`` so that a corrupt rating cannot distort the fit.
    """
    examples = games.where(all_not_null(*RATINGS, "white_result", "end_time"))
    examples = examples.withColumn("white_won", is_win("white_result").cast("int"))
    rating_diff = clamp(difference(*RATINGS), -max_rating_diff, max_rating_diff) / 400
    type_flags = [
        col("time_class").eqNullSafe(name).cast("int") for name in LIVE_CLASSES
    ]
    type_flags.append(1 - col("rules").eqNullSafe(STANDARD_RULES).cast("int"))
    features = [rating_diff, *type_flags, *(rating_diff * flag for flag in type_flags)]

    is_train = col("end_time") < timestamp_literal(split)
    probability = fit_logistic_regression(
        examples.where(is_train), features, "white_won"
    )
    return examples.where(~is_train).select(
        "id", "white_won", probability.alias("probability")
    )


def win_probability_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score held-out games with the predicted probability that white wins."""
    return predict_white_wins(read_table(spark, data_dir, "games"))


def fit_trophy_values(
    games: DataFrame, stats: DataFrame, reg_param: float = 0.001
) -> DataFrame:
    """Estimate the trophies per win and draw from the gains between polls.

    Uses ridge regression without an intercept. Spark aggregates the normal equations in one pass,
    leaving the driver a system of six unknowns regardless of data size.
    """
    categories = list(product(LIVE_CLASSES, REWARDED_OUTCOMES))
    user_points = points(user_field("result"), opponent_field("result"))
    conditions = {
        f"{name}_{outcome}": (col("time_class") == name)
        & (user_points == REWARDED_OUTCOMES[outcome])
        for name, outcome in categories
    }
    completed_games = games.where(all_not_null(*RESULTS)).withColumns(
        {name: lower(name) for name in ("username", "white_username")}
    )
    factors = [*map(col, conditions), col("gain"), lit(1)]
    sums = build_poll_intervals(completed_games, stats, conditions).agg(
        *(
            F.sum(col(name).cast("double") * factor)
            for name, factor in product(conditions, factors)
        )
    )
    moments = np.array([total or 0.0 for total in sums.first()]).reshape(
        len(categories), -1
    )
    gram = moments[:, :-2]
    xty = moments[:, -2]
    game_counts = moments[:, -1]
    estimates = {
        "time_class": [name for name, _ in categories],
        "outcome": [outcome for _, outcome in categories],
        "games": game_counts.astype(np.int64),
        "trophies": np.linalg.solve(gram + reg_param * np.eye(len(categories)), xty),
    }
    return games.sparkSession.createDataFrame(pa.table(estimates))


def trophy_value_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many trophies a win or a draw earns in each time class."""
    return fit_trophy_values(*read_tables(spark, data_dir, "games", "division_stats"))
