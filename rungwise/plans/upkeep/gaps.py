"""Detect missed polls.

A division has a slot every five minutes from its first polled minute to its last. A slot is present
if any row was polled in that minute. Off-schedule polls neither fill a gap nor act as its boundary.

Gaps are computed from the differences between consecutive polled minutes, without generating a slot
grid. Windows run over distinct minutes, so their size is bounded by elapsed time, not player count.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    explode,
    lead,
    lit,
    sequence,
    try_divide,
    when,
)

from rungwise.functions.clock import from_epoch_minute
from rungwise.functions.columns import all_not_null, floor_div
from rungwise.operators.skew import lookup_join
from rungwise.plans.readings import POLL_MINUTES, get_active_division_ids, with_minute
from rungwise.sources.scratch import checkpoint
from rungwise.sources.tables import read_tables

# A gap is keyed by its division and the minute of the last present slot before it.
GAP_KEYS = ["division", "before"]


def _polled_minutes(stats: DataFrame, divisions: DataFrame) -> DataFrame:
    """Return each active division's distinct minutes, its ``last`` one and an ``on_slot`` flag."""
    minutes = (
        with_minute(stats.where(all_not_null("ts")))
        .select("division", "minute")
        .distinct()
    )
    division_window = Window.partitionBy("division")
    minutes_since_first = col("minute") - F.min("minute").over(division_window)
    return minutes.join(
        get_active_division_ids(divisions), "division", "semi"
    ).withColumns(
        {
            "on_slot": minutes_since_first % POLL_MINUTES == 0,
            "last": F.max("minute").over(division_window),
        }
    )


def _present_slots(stats: DataFrame, divisions: DataFrame) -> DataFrame:
    """Pair each present slot (``before``) with the next (``after``) and count ``missing_slots``."""
    slots = (
        _polled_minutes(stats, divisions)
        .where("on_slot")
        .withColumnRenamed("minute", "before")
    )
    next_present = lead("before").over(Window.partitionBy("division").orderBy("before"))
    gap_minutes = coalesce(col("after") - 1, "last") - col("before")
    missing_slots = floor_div(gap_minutes, POLL_MINUTES).alias("missing_slots")
    return slots.withColumn("after", next_present).select(
        *GAP_KEYS, "after", missing_slots
    )


def find_gaps(stats: DataFrame, divisions: DataFrame) -> DataFrame:
    """Return present slots followed by missing ones, checkpointed to avoid recomputation."""
    return checkpoint(_present_slots(stats, divisions).where(col("missing_slots") > 0))


def slot_time() -> Column:
    """Return the timestamp ``slot`` poll intervals after the minute ``before``."""
    return from_epoch_minute(col("before") + col("slot") * POLL_MINUTES)


def get_gap_boundary_rows(stats: DataFrame, gaps: DataFrame) -> DataFrame:
    """Return rows with a non-null username at either end of each closed gap, joined to that gap."""
    closed_gaps = gaps.where(all_not_null("after"))
    boundaries = closed_gaps.withColumn("minute", explode(array("before", "after")))
    readings = with_minute(stats.where(all_not_null("ts", "username")))
    return lookup_join(readings, boundaries, ["division", "minute"]).select(
        *GAP_KEYS, "missing_slots", "minute", "id", "username", "trophy"
    )


def measure_coverage(stats: DataFrame, divisions: DataFrame) -> DataFrame:
    """Compute the time range and slot coverage per active division, including unpolled ones."""
    first_minute = F.min("minute")
    last_minute = F.max("minute")
    poll_summary = (
        _polled_minutes(stats, divisions)
        .groupBy("division")
        .agg(
            from_epoch_minute(first_minute).alias("first_minute"),
            from_epoch_minute(last_minute).alias("last_minute"),
            (floor_div(last_minute - first_minute, POLL_MINUTES) + 1).alias("slots"),
            count_if("on_slot").alias("present_slots"),
            count_if(~col("on_slot")).alias("off_slot_minutes"),
        )
    )
    return (
        get_active_division_ids(divisions)
        .join(poll_summary, "division", "left")
        .fillna(0)
        .withColumn("coverage", try_divide("present_slots", "slots"))
    )


def active_division_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return polling coverage for each active division."""
    return measure_coverage(
        *read_tables(spark, data_dir, "division_stats", "divisions")
    )


def list_slots(stats: DataFrame, divisions: DataFrame) -> DataFrame:
    """List every slot in active divisions, with the nearest present slots at or around it."""
    is_present = col("slot") == 0
    next_present = when(is_present, col("before")).otherwise(col("after"))
    return (
        _present_slots(stats, divisions)
        .withColumn("slot", explode(sequence(lit(0), "missing_slots")))
        .select(
            "division",
            slot_time().alias("ts"),
            is_present.alias("is_present"),
            from_epoch_minute("before").alias("last_available"),
            from_epoch_minute(next_present).alias("next_available"),
        )
    )


def poll_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a continuous time spine per active division for charting polls and outages."""
    return list_slots(*read_tables(spark, data_dir, "division_stats", "divisions"))


def describe_gaps(stats: DataFrame, divisions: DataFrame) -> DataFrame:
    """Return each gap with its boundary timestamps and the number of players present at both."""
    gaps = find_gaps(stats, divisions)
    shared_player_counts = (
        get_gap_boundary_rows(stats, gaps)
        .groupBy(*GAP_KEYS, "username")
        .agg((F.min("minute") < F.max("minute")).alias("at_both_ends"))
        .groupBy(*GAP_KEYS)
        .agg(count_if("at_both_ends").alias("shared_players"))
    )
    return gaps.join(shared_player_counts, GAP_KEYS, "left").select(
        "division",
        from_epoch_minute(col("before") + POLL_MINUTES).alias("gap_start"),
        "missing_slots",
        from_epoch_minute("before").alias("last_available"),
        from_epoch_minute("after").alias("next_available"),
        coalesce("shared_players", lit(0)).alias("shared_players"),
    )


def standings_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every run of missing slots as a preview of the gap repair."""
    return describe_gaps(*read_tables(spark, data_dir, "division_stats", "divisions"))
