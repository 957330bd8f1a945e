"""Shared filters and transformations for the standings table.

A series is the set of rows for one player in one division. A reading is a row with a non-null
division, username, timestamp and trophy count.
"""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, when

from rungwise.functions.clock import epoch_minute
from rungwise.functions.columns import all_not_null, difference
from rungwise.operators.keyed import first_per_key, apply_with_single_shuffle
from rungwise.operators.series import Series
from rungwise.operators.skew import KeySizes, find_hot_keys, lookup_join, sample_weight
from rungwise.sources.scratch import checkpoint

SERIES_KEYS = ["division", "username"]
POLL_MINUTES = 5

# With a longer gap between readings, a trophy gain cannot be reliably attributed to a time.
MAX_STEP_INTERVAL = timedelta(minutes=10)


@dataclass(frozen=True)
class Outline:
    """Summary statistics needed before shuffling standings by series.

    ``groups`` is the materialized output of :func:`summarize_division_groups`, and ``sizes`` holds
    the total row count and the hot series keys.
    """

    groups: DataFrame
    sizes: KeySizes

    @classmethod
    def of(cls, stats: DataFrame) -> "Outline":
        """Compute the statistics in a single scan of the standings."""
        return cls.of_groups(checkpoint(summarize_division_groups(stats)))

    @classmethod
    def of_groups(cls, groups: DataFrame) -> "Outline":
        """Compute the statistics from group summaries the caller has already materialized."""
        (row_count,) = groups.agg(F.sum("row_count")).first()
        hot_keys = find_hot_keys(groups.select(*SERIES_KEYS, "weight"), weight="weight")
        return cls(groups, KeySizes(row_count or 0, hot_keys))


def summarize_division_groups(stats: DataFrame, *group_cols: Column) -> DataFrame:
    """Aggregate each division into a few groups with ``row_count``, min ``id`` and max ``ts``.

    ``group_cols`` are additional grouping columns. Only sampled rows are also grouped by player.
    """
    weighted_rows = stats.withColumn(
        "weight", sample_weight(stats.sparkSession, "id", "ts")
    )
    sampled_username = when(col("weight") > 0, col("username")).alias("username")
    return weighted_rows.groupBy("division", sampled_username, *group_cols).agg(
        F.min("id").alias("id"),
        F.max("ts").alias("ts"),
        count("*").alias("row_count"),
        F.sum("weight").alias("weight"),
    )


def filter_valid_readings(stats: DataFrame) -> DataFrame:
    """Keep rows with a non-null division, username, timestamp and trophy count."""
    return stats.where(all_not_null("division", "username", "ts", "trophy"))


def filter_ranked_readings(stats: DataFrame) -> DataFrame:
    """Keep valid readings that also have a non-null ranking."""
    return filter_valid_readings(stats).where(all_not_null("ranking"))


def build_reading_series(rows: DataFrame, source: DataFrame | None = None) -> Series:
    """Group standings rows into series ordered by poll time, then by ingestion order.

    If the rows come from a join, pass their ``source``, which is cheaper to scan for hot keys.
    """
    key_rows = None if source is None else source.select(*SERIES_KEYS)
    return Series.of(rows, SERIES_KEYS, ["ts", "id"], key_rows)


def compute_reading_deltas(
    stats: DataFrame, source: DataFrame | None = None
) -> DataFrame:
    """Add the trophy ``gain`` and time ``elapsed`` since the previous reading.

    Only readings within ``MAX_STEP_INTERVAL`` of the previous one are kept.
    """
    return (
        build_reading_series(filter_valid_readings(stats), source)
        .previous(previous_ts="ts", previous_trophy="trophy")
        .rows()
        .withColumn("gain", difference("trophy", "previous_trophy"))
        .withColumn("elapsed", col("ts") - col("previous_ts"))
        .where(col("elapsed") <= MAX_STEP_INTERVAL)
    )


def with_minute(rows: DataFrame) -> DataFrame:
    """Add ``minute``, the poll time in minutes since the epoch."""
    return rows.withColumn("minute", epoch_minute("ts"))


def last_stored_per_minute(rows: DataFrame) -> DataFrame:
    """Keep the last ingested row for each series and ``minute``.

    The output is clustered by series, which compresses well in files and shuffles.
    """
    return first_per_key(rows, [*SERIES_KEYS, "minute"], desc("id"))


def deduplicate_by_minute(
    rows: DataFrame, source: DataFrame, sizes: KeySizes | None = None
) -> DataFrame:
    """Deduplicate ``rows``, derived from ``source``, to one row per series and minute.

    Duplicates are rare, so deduplicating before the shuffle is only worth the extra sort for hot
    series. Requires a ``minute`` or ``ts`` column. If ``sizes`` is given, ``source`` is not read.
    """
    key_rows = source.select(*SERIES_KEYS)
    rows_with_minute = rows if "minute" in rows.columns else with_minute(rows)
    return apply_with_single_shuffle(
        rows_with_minute, key_rows, last_stored_per_minute, sizes
    ).select(*rows.columns)


def series_minute_window() -> WindowSpec:
    """Return a window partitioned by series and ordered by ``minute``.

    Assumes at most one row per series and minute, so the time range bounds the partition size.
    """
    return Window.partitionBy(*SERIES_KEYS).orderBy("minute")


def lag_trophy(minutes: int) -> Column:
    """Return the trophy count exactly ``minutes`` earlier. Rows must be unique per ``minute``."""
    return F.max("trophy").over(series_minute_window().rangeBetween(-minutes, -minutes))


def get_active_division_ids(divisions: DataFrame) -> DataFrame:
    """Return the ids of active divisions in a ``division`` column."""
    return divisions.where("is_active").select(col("id").alias("division"))


def filter_by_active_divisions(rows: DataFrame, divisions: DataFrame) -> DataFrame:
    """Keep the standings or games that belong to an active division."""
    return lookup_join(rows, get_active_division_ids(divisions), ["division"], "semi")


def with_division_columns(
    rows: DataFrame, divisions: DataFrame, *columns: str, spread_by: str = "id"
) -> DataFrame:
    """Join division ``columns``, dropping rows whose division is unknown or null in any of them."""
    division_lookup = divisions.where(all_not_null(*columns)).select(
        col("id").alias("division"), *columns
    )
    return lookup_join(rows, division_lookup, ["division"], spread_by=[spread_by])
