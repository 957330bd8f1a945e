"""Standings models: minute-aligned polls and the dashboard overview of gains and downtime."""

from collections.abc import Sequence
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from rungwise.functions.clock import (
    MINUTES_PER_DAY,
    epoch_minute_to_dashboard_time,
    epoch_minute,
)
from rungwise.functions.columns import ColumnOrName, as_column, difference
from rungwise.operators.offsets import match_hot_series, match_offsets_in_partitions
from rungwise.operators.series_arrays import rolling_sum
from rungwise.operators.skew import KeySizes, lookup_join
from rungwise.plans.models.views import publish
from rungwise.plans.readings import (
    POLL_MINUTES,
    SERIES_KEYS,
    Outline,
    get_active_division_ids,
    filter_by_active_divisions,
    with_minute,
    deduplicate_by_minute,
)
from rungwise.sources.scratch import checkpoint, materialize_to_parquet
from rungwise.sources.tables import read_tables

WATCHED_PLAYER = "AmberHeron7"
TOP_RANKS = 20

# Lookback offset in minutes for each lagged trophy column in the overview.
LOOKBACKS = {
    "trophy_5min": 5,
    "trophy_15min": 15,
    "trophy_60min": 60,
    "trophy_1d": MINUTES_PER_DAY,
    "trophy_2d": 2 * MINUTES_PER_DAY,
}

# Window size in rows for each rolling downtime sum: one or two days of polls plus the current row.
_POLLS_PER_DAY = MINUTES_PER_DAY // POLL_MINUTES
DOWNTIME_WINDOW_ROWS = {
    "downtime_1d": _POLLS_PER_DAY + 1,
    "downtime_2d": 2 * _POLLS_PER_DAY + 1,
}


def align_standings(stats: DataFrame, divisions: DataFrame) -> DataFrame:
    """Return active divisions' standings, truncated to the minute in the dashboard time zone."""
    return filter_by_active_divisions(stats, divisions).select(
        epoch_minute_to_dashboard_time(epoch_minute("ts")).alias("ts"),
        *SERIES_KEYS,
        "ranking",
        "trophy",
    )


def active_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the aligned standings of active divisions."""
    tables = read_tables(spark, data_dir, "division_stats", "divisions")
    return publish("active_standings", align_standings(*tables))


def downtime(trophy_5min: ColumnOrName, trophy_15min: ColumnOrName) -> Column:
    """Return five minutes of downtime if trophies match those 5 and 15 minutes earlier, else 0."""
    trophy = col("trophy")
    is_idle = (trophy == as_column(trophy_5min)) & (trophy == as_column(trophy_15min))
    return when(is_idle, POLL_MINUTES).otherwise(0)


def _deduplicate_with_key_sizes(
    rows: DataFrame, sizes: KeySizes
) -> tuple[DataFrame, KeySizes]:
    """Return deduplicated rows and key sizes that let offset matching reuse the same shuffle."""
    # A task holds its rows twice, for sorting and for matching, so halve the rows per task.
    sizes = replace(sizes, rows=2 * sizes.rows)
    rows = deduplicate_by_minute(rows, rows, sizes)
    if sizes.hot is None:
        return rows, sizes
    # Materialize because splitting off hot series reads the rows twice. Recompute the sizes
    # because some series may no longer be hot after deduplication.
    rows = materialize_to_parquet(rows)
    return rows, KeySizes.of(rows.select(*SERIES_KEYS))


def build_overview(
    stats: DataFrame,
    divisions: DataFrame,
    top_ranks: int = TOP_RANKS,
    watched: Sequence[str] = (WATCHED_PLAYER,),
    carry: Sequence[str] = (),
    outline: Outline | None = None,
    drop_copies: bool = False,
) -> DataFrame:
    """Compute trophy gains and rolling downtime for top and watched players in active divisions.

    Gains are relative to the poll exactly one hour, one day and two days earlier, and are null if
    that poll is missing. Duplicates for a player in a lookback minute fan out the row. The rank
    filter is applied last because rows outside the top ranks still count towards the downtime
    sums. The result is materialized, so it is cheap to read more than once.

    ``carry`` lists extra columns to pass through. Passing a precomputed ``outline`` saves one scan
    of the standings. ``drop_copies`` deduplicates by player and minute, keeping the last ingested
    row.
    """
    outline = outline or Outline.of(stats)
    last_minute = epoch_minute(F.max("ts")).alias("last_minute")
    last_polls = outline.groups.groupBy("division").agg(last_minute)
    last_polls = checkpoint(
        last_polls.join(get_active_division_ids(divisions), "division", "semi")
    )
    rows = with_minute(lookup_join(stats, last_polls, ["division"])).select(
        "id",
        "minute",
        *SERIES_KEYS,
        "ranking",
        "trophy",
        when(col("minute") == col("last_minute"), 1)
        .otherwise(0)
        .alias("is_most_recent"),
        *carry,
    )
    rows, sizes = (
        _deduplicate_with_key_sizes(rows, outline.sizes)
        if drop_copies
        else (rows, outline.sizes)
    )
    watched = list(watched)

    def add_downtime_and_filter(
        matched: pa.Table, series_starts: np.ndarray
    ) -> pa.Table:
        unchanged = [
            pc.equal(matched["trophy"], matched[c])
            for c in ("trophy_5min", "trophy_15min")
        ]
        idle_minutes = pc.and_(*unchanged).fill_null(False).to_numpy() * np.int32(
            POLL_MINUTES
        )
        matched = matched.append_column("downtime", pa.array(idle_minutes))
        for name, window_size in DOWNTIME_WINDOW_ROWS.items():
            matched = matched.append_column(
                name, pa.array(rolling_sum(idle_minutes, series_starts, window_size))
            )
        is_watched = pc.is_in(
            matched["username"], pa.array(watched, "string"), skip_nulls=True
        )
        is_top = pc.less_equal(matched["ranking"], top_ranks)
        return matched.filter(pc.or_kleene(is_top, is_watched)).drop_columns("id")

    added_column_types = {
        "downtime": "int",
        **dict.fromkeys(DOWNTIME_WINDOW_ROWS, "long"),
    }
    key_rows = stats.select(*SERIES_KEYS)
    overview, hot_rows = match_offsets_in_partitions(
        rows,
        key_rows,
        "minute",
        "trophy",
        LOOKBACKS,
        add_downtime_and_filter,
        added_column_types,
        sizes,
    )
    if hot_rows is not None:
        hot_rows = (
            match_hot_series(hot_rows, SERIES_KEYS, "minute", "trophy", LOOKBACKS)
            .with_columns(downtime=downtime("trophy_5min", "trophy_15min"))
            .trailing_sums("downtime", **DOWNTIME_WINDOW_ROWS)
            .rows()
            .where((col("ranking") <= top_ranks) | col("username").isin(watched))
        )
        overview = overview.unionByName(
            materialize_to_parquet(hot_rows.select(*overview.columns))
        )
    return overview.select(
        epoch_minute_to_dashboard_time("minute").alias("ts"),
        *SERIES_KEYS,
        "ranking",
        "trophy",
        "is_most_recent",
        "downtime",
        difference("trophy", "trophy_60min").alias("delta_60min"),
        difference("trophy", "trophy_1d").alias("delta_1d"),
        difference("trophy", "trophy_2d").alias("delta_2d"),
        "downtime_1d",
        "downtime_2d",
        *carry,
    )


def standings_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the dashboard's main model of trophy gains and downtime."""
    tables = read_tables(spark, data_dir, "division_stats", "divisions")
    return publish("standings_overview", build_overview(*tables))
