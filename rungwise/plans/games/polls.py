"""Join games to the polled standings of their players.

Username casing differs between the two tables, so the join key is the division and the lowercased
username. To avoid a range join, both tables are sorted into one time series per player, which is
linear in their size.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, lower, struct, when

from rungwise.functions.columns import all_not_null, difference
from rungwise.functions.sides import user_won
from rungwise.operators.offsets import asof_join_bidirectional
from rungwise.operators.series import Series
from rungwise.operators.skew import lookup_join
from rungwise.plans.readings import filter_ranked_readings, filter_valid_readings
from rungwise.sources.scratch import checkpoint
from rungwise.sources.tables import read_tables

_PLAYER = ["division", "player"]


def _to_game_end_events(games: DataFrame, *columns: Column | str) -> DataFrame:
    player = lower("username").alias("player")
    return games.select("division", player, col("end_time").alias("ts"), *columns)


def _filter_to_players_with_games(readings: DataFrame, games: DataFrame) -> DataFrame:
    """Filter standings readings to the small set of players with stored games."""
    players = checkpoint(_to_game_end_events(games).select(*_PLAYER).distinct())
    readings = readings.withColumn("player", lower("username")).drop("username")
    return checkpoint(lookup_join(readings, players, _PLAYER, "semi"))


def attach_standings(games: DataFrame, stats: DataFrame) -> DataFrame:
    """As-of join each game to its player's standings at the polls before and after it ended."""
    polls = _filter_to_players_with_games(filter_ranked_readings(stats), games)
    game_events = _to_game_end_events(games, "id")
    matched = asof_join_bidirectional(
        game_events, polls, _PLAYER, "ts", ["trophy", "ranking"]
    )
    standing_columns = [
        col(direction)[field].alias(f"{direction}_{field}")
        for direction in ("before", "after")
        for field in ("ts", "trophy", "ranking")
    ]
    return matched.select("id", *standing_columns)


def games_with_standing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each game with the player's trophies and ranking just before and after it."""
    return attach_standings(*read_tables(spark, data_dir, "games", "division_stats"))


def build_poll_intervals(
    games: DataFrame, stats: DataFrame, conditions: Mapping[str, Column]
) -> DataFrame:
    """Return the trophy ``gain`` between consecutive readings for each player with stored games.

    ``conditions`` maps output column names to game predicates. Each column counts the matching
    games that ended in the interval ``(from_ts, to_ts]``.
    """
    flags = [condition.alias(name) for name, condition in conditions.items()]
    game_events = _to_game_end_events(games, col("id").alias("game_id"), *flags)
    events = game_events.where(all_not_null(*_PLAYER, "ts")).unionByName(
        _filter_to_players_with_games(filter_valid_readings(stats), games),
        allowMissingColumns=True,
    )
    # Games have a null reading id, so they sort before readings with the same timestamp.
    return (
        Series.of(events, _PLAYER, ["ts", "id", "game_id"])
        .running_sum(**{name: name for name in conditions})
        .where(all_not_null("id"))
        .previous(earlier=struct("ts", "trophy", *conditions))
        .rows()
        .where(all_not_null("earlier"))
        .select(
            col("id").alias("reading_id"),
            *_PLAYER,
            col("earlier.ts").alias("from_ts"),
            col("ts").alias("to_ts"),
            difference("trophy", "earlier.trophy").alias("gain"),
            *(
                difference(name, col("earlier")[name]).alias(name)
                for name in conditions
            ),
        )
    )


def reconcile_trophies(games: DataFrame, stats: DataFrame) -> DataFrame:
    """Reconcile trophy changes against games for each poll interval that has either.

    Status 'no_games' suggests games were never loaded; 'unrewarded' marks wins with no trophy gain.
    """
    status = (
        when(col("games") == 0, "no_games")
        .when((col("wins") > 0) & (col("gain") <= 0), "unrewarded")
        .otherwise("explained")
    )
    intervals = build_poll_intervals(
        games, stats, {"games": lit(True), "wins": user_won()}
    )
    return intervals.where("games > 0 OR gain <> 0").withColumn("status", status)


def trophy_game_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile trophy changes between polls against the stored games."""
    return reconcile_trophies(*read_tables(spark, data_dir, "games", "division_stats"))
