"""Audits for data quality issues that the declarative tests cannot detect."""

from collections.abc import Mapping
from datetime import timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    lit,
)

from rungwise.functions.clock import from_epoch_minute
from rungwise.functions.columns import all_not_null
from rungwise.operators.expectations import find_orphan_values
from rungwise.operators.keyed import apply_with_single_shuffle
from rungwise.operators.series import Series
from rungwise.plans.readings import SERIES_KEYS, with_minute
from rungwise.sources.tables import read_table

# (child table, foreign key column, parent table, parent key)
FOREIGN_KEYS = [
    ("division_stats", "division", "divisions", "id"),
    ("games", "division", "divisions", "id"),
    ("games", "opening_code", "openings", "code"),
    ("standings_pages", "run_id", "import_runs", "run_id"),
    ("game_archives", "run_id", "import_runs", "run_id"),
]


def find_orphans(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Find foreign key values that reference a missing division, opening or import run."""
    orphans = (
        find_orphan_values(tables[child], column, tables[parent], key).select(
            lit(child).alias("table_name"), lit(column).alias("column_name"), "*"
        )
        for child, column, parent, key in FOREIGN_KEYS
    )
    return reduce(DataFrame.union, orphans)


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report referential integrity violations across the source tables and feeds."""
    table_names = {
        table for child, _, parent, _ in FOREIGN_KEYS for table in (child, parent)
    }
    return find_orphans(
        {name: read_table(spark, data_dir, name) for name in table_names}
    )


def find_duplicates(stats: DataFrame) -> DataFrame:
    """Find duplicate rows per series and minute, and flag those with conflicting values."""

    def has_conflict(column: str) -> Column:
        # The sentinel is outside the int range, which makes the comparison null-safe.
        value = coalesce(column, lit(2**31))
        return F.min(value) != F.max(value)

    def aggregate_by_minute(rows: DataFrame) -> DataFrame:
        return rows.groupBy(*SERIES_KEYS, col("minute").alias("poll_minute")).agg(
            count("*").alias("copies"),
            count_distinct("ts").alias("polls"),
            F.min("id").alias("first_id"),
            F.max("id").alias("last_id"),
            (has_conflict("trophy") | has_conflict("ranking")).alias("conflicting"),
        )

    rows = with_minute(stats.where(all_not_null(*SERIES_KEYS, "ts")))
    return (
        apply_with_single_shuffle(rows, stats.select(*SERIES_KEYS), aggregate_by_minute)
        .where(col("copies") > 1)
        .withColumn("poll_minute", from_epoch_minute("poll_minute"))
    )


def duplicate_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the duplicate standings rows that cause fan-out in the overview."""
    return find_duplicates(read_table(spark, data_dir, "division_stats"))


def audit_rankings(stats: DataFrame) -> DataFrame:
    """Find snapshots with duplicate or missing ranks, or players ranked below a lower score."""
    snapshot_keys = ["ts", "division"]
    rows = stats.where(all_not_null(*snapshot_keys, "trophy", "ranking")).select(
        *snapshot_keys,
        "id",
        "trophy",
        "ranking",
        bitwise_not("trophy").alias("deficit")
    )
    # Tied ranks sort by descending score, so any preceding lower score must have a better rank.
    windowed_rows = (
        Series.of(rows, snapshot_keys, ["ranking", "deficit", "id"])
        .previous(previous_ranking="ranking")
        .running_min(lowest_so_far="trophy")
        .rows()
    )
    is_duplicate_rank = col("ranking").eqNullSafe(col("previous_ranking"))
    num_distinct_ranks = count_if(~is_duplicate_rank & (col("ranking") > 0))
    return (
        windowed_rows.groupBy("division", "ts")
        .agg(
            count("*").alias("entries"),
            count_if(is_duplicate_rank).alias("repeated_ranks"),
            (greatest(F.max("ranking"), lit(0)) - num_distinct_ranks).alias(
                "missing_ranks"
            ),
            count_if(col("lowest_so_far") < col("trophy")).alias("misplaced"),
        )
        .where(greatest("repeated_ranks", "missing_ranks", "misplaced") > 0)
    )


def ranking_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report snapshots whose rankings have gaps or duplicates, or contradict the trophy counts."""
    return audit_rankings(read_table(spark, data_dir, "division_stats"))


def measure_lateness(stats: DataFrame) -> DataFrame:
    """Measure, per division, how far rows lag behind the latest poll ingested before them."""
    rows = stats.where(all_not_null("division", "ts")).select("division", "id", "ts")
    delay = col("newest_ts") - col("ts")
    return (
        Series.of(rows, ["division"], ["id"])
        .running_max(newest_ts="ts")
        .rows()
        .groupBy("division")
        .agg(
            count("*").alias("total_rows"),
            count_if(delay > timedelta(0)).alias("late_rows"),
            count_if(delay > timedelta(hours=1)).alias("late_over_hour"),
            count_if(delay > timedelta(days=1)).alias("late_over_day"),
            F.max(delay).cast("long").alias("max_delay_seconds"),
        )
    )


def late_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report late-arriving standings, to show how long incremental jobs must wait for data."""
    return measure_lateness(read_table(spark, data_dir, "division_stats"))
