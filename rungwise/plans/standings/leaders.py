"""Leaderboard reports: latest standings, lead periods, and overtakes."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    col,
    count,
    desc,
    explode,
    floor,
    greatest,
    least,
    lower,
    max_by,
    min_by,
    sequence,
    signum,
    size,
    sqrt,
    struct,
    when,
)

from rungwise.functions.clock import epoch_minute_to_dashboard_time, epoch_minute
from rungwise.functions.columns import all_not_null, difference, floor_div
from rungwise.operators.keyed import first_per_key
from rungwise.operators.series import Series
from rungwise.operators.skew import lookup_join
from rungwise.plans.readings import (
    SERIES_KEYS,
    get_active_division_ids,
    filter_ranked_readings,
    build_reading_series,
)
from rungwise.sources.scratch import checkpoint, materialize_to_parquet
from rungwise.sources.tables import read_table, read_tables

# Ranks are bucketed into bands at least this wide, so a typical division fits in a single band.
MIN_BAND_WIDTH = 64

_TRANSITION_KEYS = ["division", "previous_ts", "ts"]


def build_latest_leaderboard(stats: DataFrame, divisions: DataFrame) -> DataFrame:
    """Return each active division's latest snapshot, with gaps to the top and next-higher score."""
    readings = filter_ranked_readings(stats)
    latest_polls = readings.groupBy("division").agg(F.max("ts").alias("ts"))
    latest_polls = checkpoint(
        latest_polls.join(get_active_division_ids(divisions), "division", "semi")
    )
    players = first_per_key(
        lookup_join(readings, latest_polls, ["division", "ts"]), SERIES_KEYS, desc("id")
    )
    players = checkpoint(players.withColumn("deficit", bitwise_not("trophy")))
    leaderboard = (
        Series.of(players, ["division"], ["deficit", "username"])
        .previous(above="trophy")
        .running_max(leading="trophy")
        .running_min(next_up=when(col("above") > col("trophy"), col("above")))
        .rows()
    )
    descriptions = divisions.where("is_active").select(
        col("id").alias("division"), "description"
    )
    return lookup_join(leaderboard, descriptions, ["division"]).select(
        *SERIES_KEYS,
        "description",
        epoch_minute_to_dashboard_time(epoch_minute("ts")).alias("ts"),
        "ranking",
        "trophy",
        difference("leading", "trophy").alias("behind_leader"),
        difference("next_up", "trophy").alias("behind_next"),
    )


def latest_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current leaderboard for each active division."""
    return build_latest_leaderboard(
        *read_tables(spark, data_dir, "division_stats", "divisions")
    )


def find_lead_spells(stats: DataFrame) -> DataFrame:
    """Return one row per run of snapshots with the same leader, ending when the next run starts."""
    top_ranked = stats.where((col("ranking") == 1) & all_not_null(*SERIES_KEYS, "ts"))
    leaders = first_per_key(
        top_ranked.drop("trophy", "ranking"), ["ts", "division"], desc("id")
    )
    leader_changed = ~col("username").eqNullSafe(col("predecessor"))
    return (
        Series.of(checkpoint(leaders), ["division"], ["ts"])
        .previous(predecessor="username")
        .following(next_ts="ts")
        .running_sum(spell=leader_changed)
        .rows()
        .groupBy(*SERIES_KEYS, "spell")
        .agg(
            F.min("ts").alias("lead_start"),
            max_by("next_ts", "ts").alias("lead_end"),
            count("*").alias("snapshots"),
            min_by("predecessor", "ts").alias("previous_leader"),
        )
        .select(
            "division",
            "lead_start",
            "username",
            "lead_end",
            "snapshots",
            "previous_leader",
        )
    )


def lead_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each division's leaders with the start and end time of each lead."""
    return find_lead_spells(read_table(spark, data_dir, "division_stats"))


def find_overtakes(
    stats: DataFrame, divisions: DataFrame, min_band_width: int = MIN_BAND_WIDTH
) -> DataFrame:
    """Find rank order swaps between a tracked player and a rival across consecutive snapshots.

    Two players can swap only if the rank ranges they moved through overlap, so rank changes are
    joined on the rank bands they span and each pair is counted only in its first shared band. This
    avoids comparing a tracked player with every player in a large division. Rivals whose rank is
    unchanged are compared only in snapshots where a tracked player moved. Usernames are lowercased.
    """
    tracked_players = divisions.select(
        col("id").alias("division"), explode("players").alias("username")
    )
    tracked_players = tracked_players.withColumn("username", lower("username"))
    tracked_divisions = divisions.where(size("players") > 0).select(
        col("id").alias("division")
    )
    ranked = stats.where(all_not_null("username", "ts", "ranking"))
    readings = lookup_join(ranked, tracked_divisions, ["division"], "semi")
    rank_changes = materialize_to_parquet(
        _get_rank_changes(
            readings.withColumn("username", lower("username")).drop("trophy")
        )
    )

    tracked_changes = materialize_to_parquet(
        lookup_join(
            rank_changes, tracked_players, SERIES_KEYS, "semi", spread_by=["ts"]
        )
    )
    has_moved = col("was") != col("ranking")
    changed_snapshots = checkpoint(
        tracked_changes.where(has_moved).select("division", "ts").distinct()
    )
    unchanged_rivals = lookup_join(
        rank_changes.where(~has_moved),
        changed_snapshots,
        changed_snapshots.columns,
        "semi",
        ["username"],
    )

    join_keys = [*_TRANSITION_KEYS, "band"]
    rivals = _explode_rank_bands(
        rank_changes.where(has_moved).unionByName(unchanged_rivals), min_band_width
    ).select(
        *join_keys, struct("username", "was", "ranking", "first_band").alias("rival")
    )
    previous_gap_sign = signum(difference("was", "rival.was"))
    current_gap_sign = signum(difference("ranking", "rival.ranking"))
    swaps = checkpoint(
        _explode_rank_bands(tracked_changes, min_band_width)
        .join(rivals.hint("merge"), join_keys)
        .where(previous_gap_sign * current_gap_sign < 0)
        .where(col("band") == greatest("first_band", "rival.first_band"))
    )
    # Keep only consecutive snapshots: two players who both missed a snapshot also match above.
    return lookup_join(
        swaps, _get_snapshot_transitions(readings), _TRANSITION_KEYS, "semi", ["rival"]
    ).select(
        "division",
        "ts",
        "username",
        col("rival.username").alias("rival"),
        when(previous_gap_sign > 0, "passed")
        .otherwise("was_passed")
        .alias("direction"),
        "ranking",
    )


def _get_rank_changes(readings: DataFrame) -> DataFrame:
    """Pair each ``ranking`` with the player's previously observed ranking, ``was``."""
    return (
        build_reading_series(readings)
        .following(next_ts="ts")
        .where(~col("ts").eqNullSafe(col("next_ts")))
        .previous(previous_ts="ts", was="ranking")
        .rows()
        .where(all_not_null("was"))
        .drop("id", "next_ts")
    )


def _get_snapshot_transitions(readings: DataFrame) -> DataFrame:
    """Return each snapshot with the timestamp of the previous snapshot in its division."""
    snapshots = checkpoint(readings.select("division", "ts").distinct())
    return checkpoint(
        Series.of(snapshots, ["division"], ["ts"]).previous(previous_ts="ts").rows()
    )


def _explode_rank_bands(rank_changes: DataFrame, min_band_width: int) -> DataFrame:
    """Explode each rank change into one row per rank band it spans."""

    def rank_to_band(rank: Column) -> Column:
        # The square root balances players per band against the bands a large rank change spans.
        abs_rank = F.abs(rank.cast("long"))
        band = least(floor_div(abs_rank, min_band_width), floor(sqrt(abs_rank)))
        return when(rank < 0, -band).otherwise(band)

    rank_changes = rank_changes.withColumn(
        "first_band", rank_to_band(least("was", "ranking"))
    )
    last_band = rank_to_band(greatest("was", "ranking"))
    return rank_changes.withColumn("band", explode(sequence("first_band", last_band)))


def rival_overtakes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event where a tracked player overtook a rival or was overtaken by one."""
    return find_overtakes(*read_tables(spark, data_dir, "division_stats", "divisions"))
