"""Compact the append-only standings to one row per minute or one row per change."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, struct, when

from rungwise.functions.columns import all_not_null
from rungwise.plans.readings import (
    SERIES_KEYS,
    build_reading_series,
    deduplicate_by_minute,
)
from rungwise.sources.tables import get_column_names, read_table
from rungwise.sources.warehouse import Warehouse, create_scratch_warehouse


def compact_standings(warehouse: Warehouse, stats: DataFrame) -> DataFrame:
    """Write the last stored row per player and minute, and quarantine rows containing nulls."""
    is_complete = all_not_null(*get_column_names("division_stats"))
    deduplicated = deduplicate_by_minute(stats.where(is_complete), source=stats)
    warehouse.commit(
        warehouse.replacing("compact_standings", deduplicated),
        warehouse.replacing("rejected_standings", stats.where(~is_complete)),
    )
    return warehouse.read("compact_standings")


def standings_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the standings deduplicated to one row per player and minute."""
    stats = read_table(spark, data_dir, "division_stats")
    return compact_standings(create_scratch_warehouse(spark), stats)


def build_validity_periods(stats: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one version per run of unchanged trophies and ranking.

    Each version is valid until the player's next one starts; the latest has a null ``valid_to``.
    """
    standing = struct("trophy", "ranking")
    is_current = bool_or(col("next_ts").isNull())
    return (
        build_reading_series(stats.where(all_not_null(*SERIES_KEYS, "ts")))
        .previous(previous_standing=standing)
        .following(next_ts="ts")
        .running_sum(version=~standing.eqNullSafe(col("previous_standing")))
        .rows()
        .groupBy(*SERIES_KEYS, "version", "trophy", "ranking")
        .agg(
            F.min("ts").alias("valid_from"),
            when(~is_current, F.max("next_ts")).alias("valid_to"),
            count("*").alias("readings"),
        )
    )


def standings_change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the standings history as validity periods."""
    periods = build_validity_periods(read_table(spark, data_dir, "division_stats"))
    warehouse = create_scratch_warehouse(spark)
    warehouse.commit(warehouse.replacing("standings_history", periods))
    return warehouse.read("standings_history")
