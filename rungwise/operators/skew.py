"""Size checks and joins for skewed data, where one key may hold a third of all rows.

Three session settings control them:

``spark.rungwise.hotGroupRows``
    A key with more rows than this is hot, and its rows are distributed across many tasks.
``spark.rungwise.broadcastBytes``
    A table is broadcast only if its measured size is below this threshold.
``spark.rungwise.rowsPerTask``
    The target number of rows per task for steps that hold their rows in memory.

These settings affect only the query plan, never the result.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    when,
    xxhash64,
)
from pyspark.sql.types import AtomicType, BinaryType, StringType

from rungwise.functions.columns import all_not_null
from rungwise.sources.scratch import checkpoint

HOT_GROUP_ROWS_SETTING = "spark.rungwise.hotGroupRows"
BROADCAST_BYTES_SETTING = "spark.rungwise.broadcastBytes"
ROWS_PER_TASK_SETTING = "spark.rungwise.rowsPerTask"
DEFAULT_HOT_GROUP_ROWS = 1_000_000
DEFAULT_BROADCAST_BYTES = 32 * 1024 * 1024
DEFAULT_ROWS_PER_TASK = 600_000

# Expected number of sampled rows for a group at the hot key threshold.
_SAMPLES_AT_LIMIT = 200
# Number of splits for a group at the threshold; larger groups get proportionally more.
_SPLITS_AT_LIMIT = 8
_NUM_SPLITS_COL = "_pieces"
_MIN_HOT_KEY_SHARE = 1 / 50_000
_BYTES_PER_FIELD = 16
# Fewer rows than this do not justify the overhead of a task, even if a core is idle.
_MIN_ROWS_PER_TASK = 10_000


@dataclass(frozen=True)
class KeySizes:
    """Statistics for planning a shuffle by key: the row count and the hot keys."""

    rows: int
    hot: DataFrame | None

    @classmethod
    def of(cls, keys_df: DataFrame) -> "KeySizes":
        """Compute the statistics in two passes over a DataFrame that has only key columns."""
        return cls(keys_df.count(), find_hot_keys(keys_df))


def hot_group_rows(spark: SparkSession) -> int:
    """Return the hot key threshold: the maximum rows per key that a single task should process."""
    return int(spark.conf.get(HOT_GROUP_ROWS_SETTING, str(DEFAULT_HOT_GROUP_ROWS)))


def rows_per_split(spark: SparkSession) -> int:
    """Return the target number of rows in each split of a hot group."""
    return math.ceil(hot_group_rows(spark) / _SPLITS_AT_LIMIT)


def rows_per_task(spark: SparkSession) -> int:
    """Return the target number of rows for a task that sorts or buffers its input."""
    return int(spark.conf.get(ROWS_PER_TASK_SETTING, str(DEFAULT_ROWS_PER_TASK)))


def repartition_by_row_count(
    df: DataFrame, keys: Sequence[str], sized_by: DataFrame | int
) -> DataFrame:
    """Repartition by key, scaling the partition count to keep rows per task roughly constant.

    Spark sizes partitions by compressed bytes, a poor proxy for the memory that narrow rows use.
    ``sized_by`` is a row count instead, or a cheap DataFrame with at least as many rows as ``df``.
    Small inputs get few partitions, unless AQE partition coalescing is disabled.
    """
    spark = df.sparkSession
    row_count = sized_by if isinstance(sized_by, int) else sized_by.count()
    min_partitions = min(
        spark.sparkContext.defaultParallelism, row_count // _MIN_ROWS_PER_TASK + 1
    )
    if (
        spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled").lower()
        == "false"
    ):
        min_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(
        max(min_partitions, math.ceil(row_count / rows_per_task(spark))), *keys
    )


def fits_broadcast(df: DataFrame) -> bool:
    """Check in one scan whether ``df`` is small enough to broadcast.

    ``df`` should be checkpointed or cheap to compute.
    """
    size_exprs = [lit(_BYTES_PER_FIELD * len(df.columns)).cast("long")]
    for field in df.schema:
        dtype = field.dataType
        if isinstance(dtype, StringType | BinaryType) or not isinstance(
            dtype, AtomicType
        ):
            size_exprs.append(
                coalesce(octet_length(col(field.name).cast("string")), lit(0))
            )
    ((total_bytes,),) = df.agg(F.sum(reduce(add, size_exprs))).collect()
    threshold = df.sparkSession.conf.get(
        BROADCAST_BYTES_SETTING, str(DEFAULT_BROADCAST_BYTES)
    )
    return (total_bytes or 0) < int(threshold)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if the measured size of ``df`` is below the broadcast threshold."""
    return broadcast(df) if fits_broadcast(df) else df


def sample_weight(spark: SparkSession, *hash_cols: str) -> Column:
    """Return each row's sampling weight for hot key detection, or 0 if it is not sampled.

    Sampling hashes ``hash_cols``, which should identify a row, so task retries are deterministic.
    """
    interval = max(1, hot_group_rows(spark) // _SAMPLES_AT_LIMIT)
    return when(pmod(xxhash64(*hash_cols), lit(interval)) == 0, interval).otherwise(0)


def find_hot_keys(
    keys_df: DataFrame, threshold: int | None = None, weight: str | None = None
) -> DataFrame | None:
    """Return the hot keys in a DataFrame that has only key columns, or None if there are none.

    Group sizes are estimated from a sample to minimize the shuffle. A group near the threshold may
    be classified either way, which affects only the plan. If the input is already a sample,
    ``weight`` names an extra column that holds its :func:`sample_weight`.
    """
    threshold = threshold or hot_group_rows(keys_df.sparkSession)
    keys = [column for column in keys_df.columns if column != weight]
    if weight is None:
        fraction = min(1.0, _SAMPLES_AT_LIMIT / threshold)
        sample_df = keys_df.sample(fraction, seed=1)
        estimated_rows = count("*") / fraction
    else:
        sample_df = keys_df.where(col(weight) > 0)
        estimated_rows = F.sum(weight)
    return find_oversized_keys(
        sample_df.groupBy(*keys).agg(estimated_rows.alias("_rows")), "_rows", threshold
    )


def find_oversized_keys(
    sizes_df: DataFrame, size_col: str, threshold: int
) -> DataFrame | None:
    """Return the keys whose ``size_col`` exceeds ``threshold``, or None if there are none.

    The result must be broadcast to avoid shuffling by a skewed key. To bound its size, a key must
    also exceed ``_MIN_HOT_KEY_SHARE`` of the total; a smaller share does not count as skew.
    """
    oversized_df = sizes_df.where(col(size_col) > threshold)
    if oversized_df.isEmpty():
        return None
    min_size = sizes_df.agg(F.sum(size_col) * _MIN_HOT_KEY_SHARE).scalar()
    num_splits = ceil(col(size_col) / threshold * _SPLITS_AT_LIMIT)
    hot_keys_df = (
        oversized_df.where(col(size_col) > min_size)
        .withColumn(_NUM_SPLITS_COL, num_splits)
        .drop(size_col)
    )
    return broadcast(checkpoint(hot_keys_df))


def null_safe_join(
    left_df: DataFrame, right_df: DataFrame, how: str, keys: Sequence[str] | None = None
) -> DataFrame:
    """Join with null-safe equality on ``keys``, which defaults to all columns of ``right_df``."""
    aliases = {key: f"_twin_{key}" for key in keys or right_df.columns}
    conditions = [col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()]
    return left_df.join(right_df.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def split_by_hot_keys(
    df: DataFrame, hot_keys_df: DataFrame | None
) -> tuple[DataFrame, DataFrame | None]:
    """Split ``df`` into ordinary rows and rows with a key from :func:`find_hot_keys`, if any."""
    if hot_keys_df is None:
        return df, None
    keys_df = hot_keys_df.drop(_NUM_SPLITS_COL)
    return null_safe_join(df, keys_df, "anti"), null_safe_join(df, keys_df, "semi")


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    hot_keys_df: DataFrame | None,
    spread_by: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Shuffle-join ``df`` to a lookup table with few rows per key, salting the hot keys.

    Rows with a hot key are salted with a hash of their ``spread_by`` columns, and only the lookup
    rows for hot keys are replicated across salt values. The salt is deterministic, so a retried
    task sends every row to the same partition.
    """
    if hot_keys_df is None:
        return df.join(lookup_df, list(keys), how)
    num_splits = coalesce(_NUM_SPLITS_COL, lit(1))
    salted_df = null_safe_join(df, hot_keys_df, "left", keys).withColumn(
        "_salt", pmod(xxhash64(*spread_by), num_splits)
    )
    replicated_df = null_safe_join(lookup_df, hot_keys_df, "left", keys).withColumn(
        "_salt", explode(sequence(lit(0), num_splits - 1))
    )
    joined_df = salted_df.drop(_NUM_SPLITS_COL).join(
        replicated_df.drop(_NUM_SPLITS_COL), [*keys, "_salt"], how
    )
    return joined_df.drop("_salt")


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    spread_by: Sequence[str] = ("id",),
) -> DataFrame:
    """Join to a lookup table with few rows per key: broadcast if small enough, otherwise salted.

    ``how`` is 'inner', 'left', 'semi' or 'anti'. Null keys never match.
    """
    if fits_broadcast(lookup_df):
        return df.join(broadcast(lookup_df), list(keys), how)
    if how in ("inner", "semi"):
        df = df.where(all_not_null(*keys))
    return salted_join(
        df, lookup_df, keys, find_hot_keys(df.select(*keys)), spread_by, how
    )


def filter_by_keys(df: DataFrame, keys_df: DataFrame, how: str = "semi") -> DataFrame:
    """Filter ``df`` with a null-safe 'semi' or 'anti' join against ``keys_df``.

    If ``keys_df`` is too large to broadcast, the few hot keys are joined separately so that their
    rows are not shuffled.
    """
    if fits_broadcast(keys_df):
        return null_safe_join(df, broadcast(keys_df), how)
    hot_keys_df = find_hot_keys(df.select(*keys_df.columns))
    ordinary_df, hot_df = split_by_hot_keys(df, hot_keys_df)
    filtered_df = null_safe_join(ordinary_df, keys_df, how)
    if hot_keys_df is None:
        return filtered_df
    # Safe to broadcast, since this is a subset of the hot keys.
    matched_hot_keys_df = split_by_hot_keys(keys_df, hot_keys_df)[1].distinct()
    return filtered_df.union(
        null_safe_join(hot_df, broadcast(matched_hot_keys_df), how)
    )


def skew_join(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run an 'inner' or 'left' join of materialized DataFrames where either side may have hot keys.

    Each hot key is salted on its skewed side with a hash of the whole row, so rows should include
    an id. This distributes even a single row's matches across many tasks.
    """
    right_df = right_df.where(all_not_null(*keys))
    right_hot_keys_df = find_hot_keys(right_df.select(*keys))
    left_df, left_matching_df = split_by_hot_keys(left_df, right_hot_keys_df)
    right_df, right_hot_df = split_by_hot_keys(right_df, right_hot_keys_df)
    joined_df = salted_join(
        left_df,
        right_df,
        keys,
        find_hot_keys(left_df.select(*keys)),
        left_df.columns,
        how,
    )
    if right_hot_df is None:
        return joined_df
    return joined_df.unionByName(
        salted_join(
            right_hot_df,
            left_matching_df,
            keys,
            right_hot_keys_df,
            right_hot_df.columns,
        )
    )
