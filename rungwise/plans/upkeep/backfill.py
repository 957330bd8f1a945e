"""Backfill the division for games that were stored without one."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit, lower, stack, struct, when

from rungwise.operators.series import Series
from rungwise.operators.skew import lookup_join
from rungwise.plans.readings import with_division_columns
from rungwise.sources.scratch import checkpoint
from rungwise.sources.tables import read_tables
from rungwise.sources.warehouse import Warehouse, create_scratch_warehouse

# Both bounds are inclusive, so events with equal timestamps sort as week start, game, week end.
_OPENS, _GAME, _CLOSES = -1, 0, 1


def infer_missing_divisions(
    games: DataFrame, divisions: DataFrame, stats: DataFrame
) -> DataFrame:
    """Return each unassigned game's number of candidate divisions, and the division if unique.

    A player belongs to any division whose player list or standings include them, ignoring case.
    Joining games to memberships would pair every game of a busy player with every one of their
    divisions. Instead, a sweep-line pass counts the division weeks open when each game ended.
    """
    unassigned_games = games.where(col("division").isNull()).select(
        "id",
        lower("username").alias("player"),
        col("end_time").alias("at"),
        lit(_GAME).alias("event"),
    )
    tracked_players = divisions.select(
        col("id").alias("division"), explode("players").alias("username")
    )
    members = stats.select("division", "username").union(tracked_players)
    members = checkpoint(
        members.select("division", lower("username").alias("player")).distinct()
    )
    affected_players = unassigned_games.select("player").distinct()
    members = lookup_join(
        members, affected_players, ["player"], "semi", spread_by=["division"]
    )
    valid_divisions = divisions.where("start_time <= end_time")
    intervals = with_division_columns(
        members, valid_divisions, "start_time", "end_time", spread_by="player"
    )
    bounds = stack(lit(2), "start_time", lit(_OPENS), "end_time", lit(_CLOSES))
    events = intervals.select(
        "player", "division", "end_time", bounds.alias("at", "event")
    )
    events = checkpoint(events.unionByName(unassigned_games, allowMissingColumns=True))

    # If exactly one week is open, it has the latest end time of all weeks started so far.
    opened_interval = when(col("event") == _OPENS, struct("end_time", "division"))
    division = when(col("candidates") == 1, col("longest.division"))
    return (
        Series.of(events, ["player"], ["at", "event", "id", "division"])
        .running_sum(candidates=-col("event"))
        .running_max(longest=opened_interval)
        .rows()
        .where(col("event") == _GAME)
        .select("id", "candidates", division.alias("division"))
    )


def backfill_games(
    warehouse: Warehouse, games: DataFrame, divisions: DataFrame, stats: DataFrame
) -> DataFrame:
    """Overwrite the games table with divisions backfilled and return the inference results."""
    inferred_divisions = checkpoint(infer_missing_divisions(games, divisions, stats))
    is_unassigned = col("division").isNull()
    backfilled_games = (
        games.where(is_unassigned)
        .drop("division")
        .join(inferred_divisions.drop("candidates"), "id")
    )
    warehouse.commit(
        warehouse.replacing(
            "games", games.where(~is_unassigned).unionByName(backfilled_games)
        )
    )
    return inferred_divisions


def games_division_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill missing divisions in a copy of the games table and return the inference results."""
    tables = read_tables(spark, data_dir, "games", "divisions", "division_stats")
    return backfill_games(create_scratch_warehouse(spark), *tables)
