"""Tables updated incrementally from the stream of standings snapshots."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, struct

from rungwise.functions.clock import to_dashboard_time, epoch_hour, from_epoch_minute
from rungwise.functions.columns import difference
from rungwise.operators.keyed import apply_with_single_shuffle
from rungwise.operators.skew import filter_by_keys, lookup_join
from rungwise.plans.models.standings import downtime
from rungwise.plans.readings import (
    SERIES_KEYS,
    filter_ranked_readings,
    filter_by_active_divisions,
    last_stored_per_minute,
    filter_valid_readings,
    lag_trophy,
    with_minute,
)
from rungwise.plans.roster import DivisionPartitionMap
from rungwise.sources.scratch import checkpoint
from rungwise.sources.tables import read_table, stream_table
from rungwise.sources.warehouse import (
    PARTITION_COLUMN,
    Warehouse,
    Write,
    create_scratch_warehouse,
)
from rungwise.streaming.sink import run_stream

LIVE_STANDINGS = "live_standings"
ALL_STANDINGS = "all_live_standings"
TROPHY_DELTAS = "trophy_deltas"


def follow_live_standings(
    warehouse: Warehouse,
    stats: DataFrame,
    divisions: DataFrame,
    every: str | None = None,
) -> None:
    """Maintain the latest standing and summary statistics for each player in an active division.

    A late row counts in the summary but never overwrites a newer standing. The streaming aggregation
    keeps one small state entry per player, and each batch emits only the updated entries.
    The state and the ``ALL_STANDINGS`` table also cover inactive divisions, so a division activated
    between job runs appears with its full history, and a deactivated one is removed.
    """
    player_standings = (
        filter_ranked_readings(stats)
        .groupBy(*SERIES_KEYS)
        .agg(
            F.max(struct("ts", "id", "trophy", "ranking")).alias("newest"),
            F.min("ranking").alias("best_ranking"),
            F.min("ts").alias("first_seen"),
            count("*").alias("readings"),
        )
        .select(*SERIES_KEYS, "newest.*", "best_ranking", "first_seen", "readings")
    )

    def plan_writes(updates: DataFrame) -> list[Write]:
        updates = checkpoint(updates)
        partition_map = DivisionPartitionMap(
            warehouse, LIVE_STANDINGS, divisions, mentioned=updates
        )
        affected = updates = partition_map.placed(updates)
        if ALL_STANDINGS in warehouse and not partition_map.switched().isEmpty():
            stored = warehouse.read_near(ALL_STANDINGS, partition_map.switched())
            toggled_standings = lookup_join(
                stored, partition_map.switched(), ["division"]
            )
            unchanged = filter_by_keys(
                toggled_standings, updates.select(*SERIES_KEYS), "anti"
            )
            affected = checkpoint(updates.unionByName(unchanged))
        keys = [*SERIES_KEYS, PARTITION_COLUMN]
        active = filter_by_active_divisions(affected, divisions)
        return [
            warehouse.upserting(ALL_STANDINGS, updates, keys, PARTITION_COLUMN),
            warehouse.merging(
                LIVE_STANDINGS, active, affected.select(*keys), PARTITION_COLUMN
            ),
            partition_map.recording(),
        ]

    if ALL_STANDINGS in warehouse:
        # Apply division activations and deactivations even if no new snapshot has arrived.
        warehouse.commit(*plan_writes(warehouse.read(ALL_STANDINGS, parts=())))
    run_stream(LIVE_STANDINGS, player_standings, warehouse, plan_writes, every)


def stream_live_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the snapshot stream and return each player's current standing."""
    warehouse = create_scratch_warehouse(spark)
    stats = stream_table(spark, data_dir, "division_stats")
    follow_live_standings(warehouse, stats, read_table(spark, data_dir, "divisions"))
    return warehouse.read(LIVE_STANDINGS).drop("id")


def follow_trophy_deltas(
    warehouse: Warehouse,
    stats: DataFrame,
    divisions: DataFrame,
    every: str | None = None,
) -> None:
    """Maintain each player's hourly trophy delta and downtime flag per minute, in dashboard time.

    The maximum lookback is one hour. For each series, a batch therefore recomputes only the clock
    hours it has rows in and the hour after each, and also reads the preceding hour for lookback.
    """

    def with_deltas(df: DataFrame) -> DataFrame:
        return last_stored_per_minute(df).select(
            *SERIES_KEYS,
            from_epoch_minute("minute").alias("ts"),
            "trophy",
            difference("trophy", lag_trophy(60)).alias("delta_60min"),
            downtime(lag_trophy(5), lag_trophy(15)).alias("downtime"),
            "id",
        )

    def compute_deltas(df: DataFrame) -> DataFrame:
        return apply_with_single_shuffle(
            with_minute(df), df.select(*SERIES_KEYS), with_deltas
        )

    def plan_writes(batch_df: DataFrame) -> list[Write]:
        new_readings = filter_by_active_divisions(
            filter_valid_readings(batch_df), divisions
        ).select(*SERIES_KEYS, to_dashboard_time("ts").alias("ts"), "trophy", "id")
        if TROPHY_DELTAS not in warehouse:
            updates = compute_deltas(new_readings)
        else:
            batch_hours = checkpoint(
                _with_hour(new_readings).select(*SERIES_KEYS, "hour").distinct()
            )
            context_hours = _explode_hour_offsets(batch_hours, -1, 0, 1)
            stored = warehouse.read_near(
                TROPHY_DELTAS, context_hours.withColumnRenamed("hour", "ts")
            )
            context_readings = _filter_by_hours(
                stored.select(*new_readings.columns), context_hours
            )
            deltas = checkpoint(
                compute_deltas(new_readings.unionByName(context_readings))
            )
            updates = _filter_by_hours(deltas, _explode_hour_offsets(batch_hours, 0, 1))
        return [
            warehouse.upserting(
                TROPHY_DELTAS, updates, [*SERIES_KEYS, "ts"], "to_date(ts)"
            )
        ]

    run_stream(TROPHY_DELTAS, stats, warehouse, plan_writes, every)


def _with_hour(df: DataFrame) -> DataFrame:
    return df.withColumn("hour", from_epoch_minute(epoch_hour("ts") * 60))


def _explode_hour_offsets(hours: DataFrame, *offsets: int) -> DataFrame:
    shifted_hours = array(
        *(col("hour") + timedelta(hours=offset) for offset in offsets)
    )
    return hours.withColumn("hour", explode(shifted_hours))


def _filter_by_hours(df: DataFrame, hours: DataFrame) -> DataFrame:
    return lookup_join(_with_hour(df), hours, hours.columns, "semi").drop("hour")


def stream_trophy_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the snapshot stream and return hourly trophy deltas and downtime flags."""
    warehouse = create_scratch_warehouse(spark)
    stats = stream_table(spark, data_dir, "division_stats")
    follow_trophy_deltas(warehouse, stats, read_table(spark, data_dir, "divisions"))
    return warehouse.read(TROPHY_DELTAS).drop("id")
