"""Game expressions from the perspective of the user, the player the game was fetched for.

The user is white only if ``username`` exactly matches ``white_username``. Otherwise, including when
a name is null or spelled differently, the user is treated as black.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from rungwise.functions.columns import ColumnOrName, as_column

WIN = "win"
RESULTS = ["white_result", "black_result"]
RATINGS = ["white_rating", "black_rating"]


def by_user_side(if_white: ColumnOrName, if_black: ColumnOrName) -> Column:
    """Return ``if_white`` if the user played white, otherwise ``if_black``."""
    user_is_white = col("white_username") == col("username")
    return when(user_is_white, as_column(if_white)).otherwise(as_column(if_black))


def user_color() -> Column:
    """Return the user's colour: 'white' or 'black'."""
    return by_user_side(lit("white"), lit("black"))


def user_field(field: str) -> Column:
    """Return the user's ``username``, ``rating`` or ``result``."""
    return by_user_side(f"white_{field}", f"black_{field}")


def opponent_field(field: str) -> Column:
    """Return the opponent's ``username``, ``rating`` or ``result``."""
    return by_user_side(f"black_{field}", f"white_{field}")


def is_win(result: ColumnOrName) -> Column:
    """Return whether the result is a win (null-safe)."""
    return as_column(result).eqNullSafe(WIN)


def user_won() -> Column:
    """Return whether the user won (null-safe)."""
    return is_win(user_field("result"))


def points(result: ColumnOrName, opponent_result: ColumnOrName) -> Column:
    """Return 1 for a win, else 0 if the opponent won, else 0.5."""
    return when(is_win(result), 1.0).when(is_win(opponent_result), 0.0).otherwise(0.5)


def expected_points(rating: ColumnOrName, opponent_rating: ColumnOrName) -> Column:
    """Compute a player's expected score using the Elo formula."""
    rating_diff = as_column(opponent_rating).cast("double") - as_column(rating)
    return 1 / (1 + F.pow(10.0, rating_diff / 400))
