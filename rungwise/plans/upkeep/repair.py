"""Interpolate missed polls so that outages do not leave gaps in trophy gains and rest times."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bitwise_not,
    col,
    count,
    desc,
    explode,
    lit,
    sequence,
)

from rungwise.functions.clock import epoch_minute
from rungwise.functions.columns import (
    ColumnOrName,
    all_not_null,
    as_column,
    difference,
    floor_div,
)
from rungwise.operators.ids import with_surrogate_ids
from rungwise.operators.keyed import first_per_key, apply_with_single_shuffle
from rungwise.operators.series import Series
from rungwise.operators.skew import skew_join, find_hot_keys, split_by_hot_keys
from rungwise.plans.ingest.standings import get_max_standings_id
from rungwise.plans.models.standings import build_overview
from rungwise.plans.readings import (
    SERIES_KEYS,
    Outline,
    filter_ranked_readings,
    filter_by_active_divisions,
    last_stored_per_minute,
    summarize_division_groups,
    filter_valid_readings,
    lag_trophy,
    with_minute,
)
from rungwise.plans.upkeep.gaps import (
    GAP_KEYS,
    get_gap_boundary_rows,
    find_gaps,
    slot_time,
)
from rungwise.sources.scratch import checkpoint, materialize_to_parquet
from rungwise.sources.tables import read_table, read_tables, create_working_copy
from rungwise.sources.warehouse import Warehouse


def _interpolate(
    start: ColumnOrName, end: ColumnOrName, step: Column | int, num_steps: Column | int
) -> Column:
    """Linearly interpolate the trophy count at ``step`` of ``num_steps``, rounding down."""
    return (
        as_column(start) + floor_div(difference(end, start) * step, num_steps)
    ).cast("int")


def interpolate_gaps(
    stats: DataFrame,
    divisions: DataFrame,
    polls: DataFrame | None = None,
    drop_copies: bool = False,
) -> DataFrame:
    """Generate standings rows for missing time slots, for players present at both ends of a gap.

    Interpolated trophy counts are rounded down. Rankings can change during a gap, so they are
    recomputed for each slot, with null scores first and ties broken by username.

    ``polls`` is an optional smaller DataFrame for gap detection, covering the same divisions and
    minutes. ``drop_copies`` deduplicates by player and minute, keeping the last stored row.
    """
    boundary_rows = get_gap_boundary_rows(
        stats, find_gaps(stats if polls is None else polls, divisions)
    )
    if drop_copies:
        boundary_rows = first_per_key(
            boundary_rows, [*GAP_KEYS, "minute", "username"], desc("id")
        )
    boundary_rows = materialize_to_parquet(boundary_rows)
    hot_keys = find_hot_keys(boundary_rows.select(*GAP_KEYS))
    before_gap = boundary_rows.where("minute = before")
    after_gap = boundary_rows.where("minute > before").select(
        *GAP_KEYS,
        "username",
        col("id").alias("later_id"),
        col("trophy").alias("later_trophy")
    )
    join_keys = [*GAP_KEYS, "username"]
    pairs = (
        before_gap.join(after_gap, join_keys)
        if hot_keys is None
        else skew_join(before_gap, after_gap, join_keys)
    )
    trophy = _interpolate(
        "trophy", "later_trophy", col("slot"), col("missing_slots") + 1
    )
    interpolated = (
        pairs.withColumn("slot", explode(sequence(lit(1), "missing_slots")))
        .withColumn("trophy", trophy)
        .withColumn("deficit", bitwise_not("trophy"))
    )
    order_by = ["deficit", "username", "id", "later_id"]
    slots = Series.of_parts(
        *split_by_hot_keys(interpolated, hot_keys), [*GAP_KEYS, "slot"], order_by
    )
    ranked = slots.running_sum(ranking=lit(1)).rows()
    return ranked.select(
        "division",
        slot_time().alias("ts"),
        "username",
        "trophy",
        col("ranking").cast("int"),
    )


def fill_gaps(warehouse: Warehouse, divisions: DataFrame) -> DataFrame:
    """Append the interpolated rows to the warehouse's standings, and return them."""
    previous_version = warehouse.version
    interpolated = interpolate_gaps(warehouse.read("division_stats"), divisions)
    rows_with_ids = with_surrogate_ids(interpolated, get_max_standings_id(warehouse))
    warehouse.commit(warehouse.appending("division_stats", rows_with_ids))
    return warehouse.read_new("division_stats", previous_version).select(
        *interpolated.columns
    )


def standings_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill gaps in a copy of the standings table and return the added rows."""
    warehouse = create_working_copy(spark, data_dir, "division_stats")
    return fill_gaps(warehouse, read_table(spark, data_dir, "divisions"))


def backtest_interpolation(
    stats: DataFrame, spans: Sequence[int] = (10, 30, 120)
) -> DataFrame:
    """Measure interpolation error against actual readings.

    For each span (in minutes), treat each reading as the midpoint of a gap of that length and
    compare it with the value interpolated from the gap's endpoints. Spans must be even.
    """

    def estimate_trophies(df: DataFrame) -> DataFrame:
        estimates = {
            str(span): _interpolate(lag_trophy(span // 2), lag_trophy(-span // 2), 1, 2)
            for span in spans
        }
        with_estimates = last_stored_per_minute(df).withColumns(estimates)
        return with_estimates.unpivot("trophy", list(estimates), "span", "guess")

    abs_error = F.abs(difference("guess", "trophy"))
    return (
        apply_with_single_shuffle(
            with_minute(filter_valid_readings(stats)),
            stats.select(*SERIES_KEYS),
            estimate_trophies,
        )
        .where(all_not_null("guess"))
        .groupBy(col("span").cast("int").alias("span_minutes"))
        .agg(
            count("*").alias("readings"),
            avg((abs_error == 0).cast("int")).alias("exact_share"),
            avg(abs_error).alias("mean_error"),
            F.max(abs_error).alias("max_error"),
        )
    )


def gap_fill_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report trophy interpolation accuracy by gap length."""
    return backtest_interpolation(read_table(spark, data_dir, "division_stats"))


def build_repaired_overview(stats: DataFrame, divisions: DataFrame) -> DataFrame:
    """Build the overview from gap-filled standings with one row per minute (see ``is_filled``).

    Duplicates do not affect which minutes were polled, so gaps are detected first. Deduplication
    then reuses the overview's shuffle, which avoids writing an intermediate deduplicated table.
    """
    readings = filter_ranked_readings(stats)
    minute = epoch_minute("ts").alias("minute")
    polls = summarize_division_groups(
        filter_by_active_divisions(readings, divisions), minute
    )
    polls = materialize_to_parquet(polls.drop("minute"))
    interpolated = materialize_to_parquet(
        interpolate_gaps(readings, divisions, polls, drop_copies=True)
    )
    interpolated = interpolated.withColumn("id", lit(None).cast("long"))
    outline = Outline.of_groups(
        polls.unionByName(checkpoint(summarize_division_groups(interpolated)))
    )
    combined = readings.unionByName(interpolated, allowMissingColumns=True)
    combined = combined.withColumn("is_filled", col("id").isNull())
    return build_overview(
        combined, divisions, carry=["is_filled"], outline=outline, drop_copies=True
    )


def overview_after_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the overview with outage gaps filled and duplicate polls removed."""
    return build_repaired_overview(
        *read_tables(spark, data_dir, "division_stats", "divisions")
    )
