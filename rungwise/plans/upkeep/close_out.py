"""Close divisions whose week has ended."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, struct, when

from rungwise.operators.keyed import apply_with_single_shuffle
from rungwise.operators.skew import lookup_join
from rungwise.plans.readings import SERIES_KEYS, filter_ranked_readings
from rungwise.plans.roster import DivisionPartitionMap
from rungwise.sources.scratch import checkpoint
from rungwise.sources.tables import read_table, create_working_copy
from rungwise.sources.warehouse import PARTITION_COLUMN, Warehouse

FINAL_STANDINGS = "final_standings"
CLOSED_DIVISIONS = "closed_divisions"

# Keys in the warehouse notes for the standings high-water marks as of the last close-out.
_LAST_ID = "closed_up_to_id"
_LAST_POLL = "closed_up_to_poll"


def compute_final_standings(stats: DataFrame, ended_divisions: DataFrame) -> DataFrame:
    """Return each player's latest standing as of ``end_time`` in the given ended divisions."""

    def aggregate_by_player(df: DataFrame) -> DataFrame:
        return df.groupBy(*SERIES_KEYS, "was_active").agg(
            F.max(struct("ts", "id", "trophy", "ranking")).alias("last"),
            F.min("ranking").alias("best_ranking"),
        )

    readings = lookup_join(
        filter_ranked_readings(stats), ended_divisions, ["division"]
    ).where("ts <= end_time")
    # Shuffle first: max over a struct is sort-based and would otherwise buffer a whole input split.
    players = checkpoint(
        apply_with_single_shuffle(
            readings, stats.select(*SERIES_KEYS), aggregate_by_player
        )
    )
    last_polls = players.groupBy("division").agg(F.max("last.ts").alias("last_poll"))
    return lookup_join(
        players, last_polls, ["division"], spread_by=["username"]
    ).select(
        *SERIES_KEYS,
        col("last.ts").alias("last_ts"),
        "last.trophy",
        "last.ranking",
        "best_ranking",
        (col("last.ts") == col("last_poll")).alias("in_last_snapshot"),
        "was_active",
    )


def close_divisions(warehouse: Warehouse, stats: DataFrame) -> DataFrame:
    """Deactivate ended divisions, then update and return the final standings table.

    The cutoff is the latest poll time rather than the wall clock, so reruns are idempotent.
    Snapshots can arrive days late, so a closed division is recomputed if it has rows with ids above
    the last run's high-water mark. Its ``was_active`` keeps the value from when it was first
    closed. The scan skips standings from before the start of the divisions being processed.
    """
    last_id = warehouse.notes.get(_LAST_ID)
    last_poll = warehouse.notes.get(_LAST_POLL)
    new_stats = stats if last_id is None else stats.where(col("id") > last_id)
    max_poll_ts = greatest(F.max("ts"), lit(last_poll).cast("timestamp_ntz"))
    cutoff_ts, max_id = new_stats.agg(max_poll_ts.cast("string"), F.max("id")).first()
    has_ended = col("end_time") < lit(cutoff_ts).cast("timestamp_ntz")
    divisions = warehouse.read("divisions")
    ended_divisions = divisions.where(has_ended).select(
        col("id").alias("division"),
        "end_time",
        col("is_active").eqNullSafe(True).alias("was_active"),
    )
    pending_divisions = newly_closed = checkpoint(
        warehouse.unseen(CLOSED_DIVISIONS, ended_divisions, ["division"])
    )
    if CLOSED_DIVISIONS in warehouse:
        updated_divisions = new_stats.select("division").distinct()
        closed_with_late_data = warehouse.read(CLOSED_DIVISIONS).join(
            updated_divisions, "division", "semi"
        )
        pending_divisions = checkpoint(newly_closed.unionByName(closed_with_late_data))
    partition_map = DivisionPartitionMap(
        warehouse, FINAL_STANDINGS, divisions, mentioned=new_stats
    )
    updated_standings = partition_map.placed(
        compute_final_standings(
            partition_map.since_start(stats, pending_divisions), pending_divisions
        )
    )
    stale_keys = partition_map.placed(
        pending_divisions.select("division"), spread_by="division"
    )
    still_active = when(has_ended, False).otherwise(col("is_active"))
    warehouse.commit(
        warehouse.merging(
            FINAL_STANDINGS, updated_standings, stale_keys, PARTITION_COLUMN
        ),
        warehouse.appending(CLOSED_DIVISIONS, newly_closed),
        warehouse.replacing(
            "divisions", divisions.withColumn("is_active", still_active)
        ),
        partition_map.recording(),
        notes=None if max_id is None else {_LAST_ID: max_id, _LAST_POLL: cutoff_ts},
    )
    return warehouse.read(FINAL_STANDINGS)


def division_close_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deactivate ended divisions in a copy of the table and return their final standings."""
    warehouse = create_working_copy(spark, data_dir, "divisions")
    return close_divisions(warehouse, read_table(spark, data_dir, "division_stats"))
