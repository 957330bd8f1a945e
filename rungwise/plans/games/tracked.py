"""All games of tracked players, from the perspective of the side they played."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, inline, lit, struct

from rungwise.functions.text import casefold
from rungwise.operators.skew import lookup_join
from rungwise.sources.scratch import checkpoint
from rungwise.sources.tables import read_table


def get_tracked_player_games(games: DataFrame) -> DataFrame:
    """Return one row per game and tracked player (one with any fetched game), case-folding names.

    A game between two tracked players is stored for only one of them, and username casing may
    differ. ``division_games`` misses the game in the first case and picks the wrong side in the
    second; this function handles both.
    """

    def build_side_struct(color: str, opponent_color: str) -> Column:
        return struct(
            lit(color).alias("color"),
            col(f"{color}_username").alias("player"),
            col(f"{opponent_color}_username").alias("opponent"),
            col(f"{color}_rating").alias("rating"),
            col(f"{color}_result").alias("result"),
            col(f"{opponent_color}_rating").alias("opponent_rating"),
        )

    username_columns = ("username", "white_username", "black_username")
    sides = games.withColumns(
        {name: casefold(name) for name in username_columns}
    ).select(
        "id",
        inline(
            array(
                build_side_struct("white", "black"), build_side_struct("black", "white")
            )
        ),
        "end_time",
        "username",
    )
    tracked_players = checkpoint(
        games.select(casefold("username").alias("player")).distinct()
    )
    return lookup_join(sides, tracked_players, ["player"], "semi").select(
        *sides.drop("username").columns,
        col("player").eqNullSafe(col("username")).alias("fetched_for_player"),
    )


def tracked_player_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all games of each tracked player, including those stored for their opponent."""
    return get_tracked_player_games(read_table(spark, data_dir, "games"))
