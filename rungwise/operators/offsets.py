"""Lookback joins on keyed time series: exact-offset, nearest-offset and as-of matching.

Offsets and tolerances use the same unit as the integer time column.
"""

import math
from collections.abc import Callable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bitwise_not, col, explode, least, lit, struct, when
from pyspark.sql.pandas.types import to_arrow_schema

from rungwise.functions.columns import all_not_null
from rungwise.operators.series import Series
from rungwise.operators.series_arrays import OffsetMatches
from rungwise.operators.skew import (
    KeySizes,
    skew_join,
    hot_group_rows,
    find_hot_keys,
    rows_per_task,
    split_by_hot_keys,
    repartition_by_row_count,
)
from rungwise.sources.scratch import checkpoint, materialize_to_parquet

# A range frame is rescanned for every row, so it only suits series well below the hot key threshold.
_RANGE_FRAME_SHARE = 20
_ROWS_PER_BATCH = 20_000


def match_offsets_in_partitions(
    df: DataFrame,
    keys_df: DataFrame,
    time_col: str,
    value_col: str,
    offsets: Mapping[str, int],
    postprocess: Callable[[pa.Table, np.ndarray], pa.Table],
    added_types: Mapping[str, str],
    key_sizes: KeySizes | None = None,
) -> tuple[DataFrame, DataFrame | None]:
    """For each offset, add ``value_col`` from the rows exactly that far back in the same series.

    Equivalent to one left self-join per offset, but with a single shuffle: multiple matches fan a
    row out, and null keys or times never match. ``keys_df`` holds the key columns of ``df`` or of
    its source. Each series is processed by one task, where ``postprocess`` receives the output of
    :meth:`OffsetMatches.within`; it may drop rows, and adds the columns in ``added_types``.
    Pass precomputed ``key_sizes`` to avoid scanning ``keys_df``.

    Returns the materialized result and the rows left for :func:`match_hot_series`, if any: those
    of series that are too large for one task, either before or after fan-out.
    """
    spark, keys = df.sparkSession, keys_df.columns
    hot_threshold = hot_group_rows(spark)
    chunk_rows = rows_per_task(spark)
    dtypes = {
        **dict.fromkeys(offsets, dict(df.dtypes)[value_col]),
        **added_types,
        "_hot": "boolean",
    }
    null_cols = {name: lit(None).cast(dtype) for name, dtype in dtypes.items()}
    schema = df.withColumns(null_cols).schema.toNullable()
    arrow_schema = to_arrow_schema(schema)

    def to_output_batches(table: pa.Table, is_hot: bool) -> list[pa.RecordBatch]:
        arrays = dict(
            zip(table.column_names, table.columns), _hot=pa.repeat(is_hot, len(table))
        )
        columns = [
            arrays.get(f.name, pa.nulls(len(table), f.type)) for f in arrow_schema
        ]
        return pa.table(columns, schema=arrow_schema).to_batches(_ROWS_PER_BATCH)

    def match_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if non_empty_batches := [batch for batch in batches if len(batch)]:
            table = pa.Table.from_batches(non_empty_batches).combine_chunks()
            non_empty_batches.clear()
            matches = OffsetMatches(table, keys, time_col, offsets)
            yield from to_output_batches(matches.beyond(hot_threshold), True)
            for matched, series_starts in matches.within(
                hot_threshold, value_col, chunk_rows
            ):
                yield from to_output_batches(postprocess(matched, series_starts), False)

    key_sizes = key_sizes or KeySizes.of(keys_df)
    ordinary_df, long_df = split_by_hot_keys(df, key_sizes.hot)
    result_df = materialize_to_parquet(
        repartition_by_row_count(ordinary_df, keys, key_sizes.rows).mapInArrow(
            match_partition, schema
        )
    )
    hot_df = result_df.where("_hot").select(*df.columns)
    if long_df is not None:
        hot_df = checkpoint(hot_df.unionByName(long_df))
    return result_df.where("NOT _hot").drop("_hot"), (
        None if hot_df.isEmpty() else hot_df
    )


def match_offsets_by_joins(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value: Column,
    offsets: Mapping[str, int],
) -> DataFrame:
    """Match as in :func:`match_offsets_in_partitions`, using joins that distribute a series by time.

    If any (key, time) has enough duplicates to fan out into a hot group, each offset uses its own
    skew join.
    """
    spark = df.sparkSession
    join_keys = [*keys, time_col]
    max_duplicates = math.ceil(hot_group_rows(spark) ** (1 / (1 + len(offsets))))
    has_hot_join_key = find_hot_keys(df.select(*join_keys), max_duplicates) is not None
    # Repartition explicitly, or Spark would put this small input in one task based on its size.
    matched_df = df.repartition(
        int(spark.conf.get("spark.sql.shuffle.partitions")), *join_keys
    )
    for name, offset in offsets.items():
        lagged_df = df.select(
            *keys, (col(time_col) + offset).alias(time_col), value.alias(name)
        )
        if has_hot_join_key:
            matched_df = checkpoint(skew_join(matched_df, lagged_df, join_keys, "left"))
        else:
            matched_df = matched_df.join(lagged_df, join_keys, "left")
    return matched_df


def match_hot_series(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value_col: str,
    offsets: Mapping[str, int],
) -> Series:
    """Self-join materialized hot series at exact offsets and return a sliced :class:`Series`.

    Each offset adds a column with the matched value. The result is ordered by time (nulls last),
    then ``id``, then the matched ids in the order of ``offsets``.
    """
    match_struct = struct("id", col(value_col).alias("value"))
    match_ids = {f"_{name}_id": col(name)["id"] for name in offsets}
    unpacked_cols = {"_untimed": col(time_col).isNull(), **match_ids}
    unpacked_cols |= {name: col(name)["value"] for name in offsets}
    hot_df = match_offsets_by_joins(
        df, keys, time_col, match_struct, offsets
    ).withColumns(unpacked_cols)
    return Series.of_parts(
        hot_df.limit(0), hot_df, keys, ["_untimed", time_col, "id", *match_ids]
    )


def asof_join_bidirectional(
    left_df: DataFrame,
    right_df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value_cols: Sequence[str],
) -> DataFrame:
    """Run a backward and a forward as-of join by sorting the union of both inputs.

    Each left row gets two structs: ``before``, the last right row strictly before it, and
    ``after``, the first right row at or after it. Both hold the matched time and ``value_cols``,
    and are null if the left time is null. Ties on time go to the highest ``id``. Both inputs need
    an ``id`` column, and right rows must have non-null keys and times.
    """
    packed_df = right_df.select(
        *keys,
        time_col,
        col("id").alias("_reading"),
        struct(*value_cols).alias("_values"),
    )
    combined_df = left_df.unionByName(packed_df, allowMissingColumns=True)

    def build_match_struct(tiebreaker: Column) -> Column:
        fields = [col("_values")[name].alias(name) for name in value_cols]
        return when(
            all_not_null("_reading"),
            struct(time_col, tiebreaker.alias("_tie"), *fields),
        )

    # Left rows have a null _reading, so they sort before right rows with the same time.
    return (
        Series.of(combined_df, keys, [time_col, "_reading", "id"])
        .running_max(before=build_match_struct(col("_reading")))
        .running_min(after=build_match_struct(bitwise_not("_reading")), backward=True)
        .rows()
        .where(col("_reading").isNull())
        .withColumn("after", when(all_not_null(time_col), col("after")))
        .select(*left_df.columns, "before", "after")
    )


def match_nearest_offsets(
    df: DataFrame,
    keys_df: DataFrame,
    time_col: str,
    value_col: str,
    offsets: Mapping[str, int],
    tolerance: int,
) -> DataFrame:
    """For each offset, add the series' value nearest to ``time - offset``, within ``tolerance``.

    Ties go to the earlier row, then the highest ``id``. Keys and times must not be null.
    ``keys_df`` holds the key columns of ``df`` or of its source.
    """
    keys = keys_df.columns
    max_series_rows = max(1, hot_group_rows(df.sparkSession) // _RANGE_FRAME_SHARE)
    short_df, long_df = split_by_hot_keys(df, find_hot_keys(keys_df, max_series_rows))

    def pick_nearest_value(target: Column, before: Column, after: Column) -> Column:
        gap_before = target - before[time_col]
        gap_after = after[time_col] - target
        use_before = gap_before <= least(gap_after, lit(tolerance))
        return when(use_before, before[value_col]).when(
            gap_after <= tolerance, after[value_col]
        )

    window = Window.partitionBy(*keys).orderBy(time_col)
    latest = F.max(struct(time_col, "id", value_col))
    earliest = F.min(struct(time_col, bitwise_not("id").alias("id"), value_col))
    candidate_cols, nearest_cols = {}, {}
    for name, offset in offsets.items():
        before_col = f"_before_{name}"
        after_col = f"_after_{name}"
        candidate_cols[before_col] = latest.over(
            window.rangeBetween(-offset - tolerance, -offset)
        )
        candidate_cols[after_col] = earliest.over(
            window.rangeBetween(-offset, -offset + tolerance)
        )
        nearest_cols[name] = pick_nearest_value(
            col(time_col) - offset, col(before_col), col(after_col)
        )
    result_df = (
        short_df.withColumns(candidate_cols)
        .withColumns(nearest_cols)
        .drop(*candidate_cols)
    )
    if long_df is None:
        return result_df

    long_df = checkpoint(long_df)
    targets_df = long_df.select(
        *keys, "id", time_col, explode(lit([*offsets.values()])).alias("_offset")
    )
    targets_df = targets_df.withColumn(time_col, col(time_col) - col("_offset"))
    nearest = pick_nearest_value(col(time_col), col("before"), col("after"))
    nearest_df = (
        asof_join_bidirectional(targets_df, long_df, keys, time_col, [value_col])
        .groupBy("id")
        .agg(
            *(
                F.max(when(col("_offset") == o, nearest)).alias(n)
                for n, o in offsets.items()
            )
        )
    )
    return result_df.unionByName(long_df.join(nearest_df, "id"))
