"""Exact, skew-resistant window functions over keyed series.

A plain window sends each series to one task. Here that applies only to ordinary series, which are
shuffled once regardless of how many steps follow. Hot series are range-partitioned, sorted and split
into fixed-size slices. The window then runs within each slice, and values carried over from earlier
slices come from a summary with one row per slice.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    bitwise_not,
    broadcast,
    coalesce,
    col,
    desc,
    greatest,
    lag,
    lead,
    least,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    when,
)

from rungwise.functions.columns import ColumnOrName, as_column, floor_div
from rungwise.operators.skew import (
    broadcast_if_small,
    find_hot_keys,
    null_safe_join,
    rows_per_split,
    split_by_hot_keys,
    repartition_by_row_count,
)
from rungwise.sources.scratch import checkpoint

_SLICE = "_slice"
_CARRY = "_carry"

Aggregate = Callable[[ColumnOrName], Column]


@dataclass(frozen=True)
class Series:
    """Rows partitioned into series by ``keys`` and sorted by ``order``, ascending with nulls first.

    Null is treated as a regular key value. ``order`` must be unique within each series.
    """

    keys: Sequence[str]
    order: Sequence[str]
    ordinary: DataFrame
    sliced: DataFrame | None

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        sized_by: DataFrame | None = None,
    ) -> "Series":
        """Detect and slice hot series, and repartition the rest into partitions of bounded size.

        If ``df`` is expensive to compute, pass as ``sized_by`` some or all of the key columns
        of a cheaper DataFrame whose groups are at least as large.
        """
        keys_df = df.select(*keys) if sized_by is None else sized_by
        ordinary_df, hot_df = split_by_hot_keys(df, find_hot_keys(keys_df))
        return cls.of_parts(
            repartition_by_row_count(ordinary_df, keys, keys_df), hot_df, keys, order
        )

    @classmethod
    def of_parts(
        cls,
        ordinary_df: DataFrame,
        hot_df: DataFrame | None,
        keys: Sequence[str],
        order: Sequence[str],
    ) -> "Series":
        """Build a Series from data already split into ordinary and hot rows."""
        if hot_df is not None:
            # A global sort scans its input twice and resamples its range boundaries in every query,
            # so checkpoint both the input and the slice assignment.
            sorted_df = checkpoint(hot_df).orderBy(*keys, *order)
            slice_id = floor_div(
                monotonically_increasing_id(), rows_per_split(hot_df.sparkSession)
            )
            hot_df = checkpoint(sorted_df.withColumn(_SLICE, slice_id))
        return cls(keys, order, ordinary_df, hot_df)

    def rows(self) -> DataFrame:
        """Return all rows, including the columns added so far."""
        if self.sliced is None:
            return self.ordinary
        return self.ordinary.unionByName(self.sliced.drop(_SLICE))

    def with_columns(self, **columns: Column) -> "Series":
        """Add columns that depend only on the current row."""
        return self._map(lambda df: df.withColumns(columns))

    def where(self, condition: Column) -> "Series":
        """Filter rows; later steps see only those that match ``condition``."""
        return self._map(lambda df: df.where(condition))

    def previous(self, **columns: ColumnOrName) -> "Series":
        """Add values from the previous row (lag), or null for the first row."""
        return self._neighbour(lag, max_by, columns)

    def following(self, **columns: ColumnOrName) -> "Series":
        """Add values from the next row (lead), or null for the last row."""
        return self._neighbour(lead, min_by, columns)

    def running_sum(self, **columns: ColumnOrName) -> "Series":
        """Add bigint running sums that include the current row. True counts as 1 and null as 0."""
        terms = {
            n: coalesce(as_column(c).cast("long"), lit(0)) for n, c in columns.items()
        }
        return self._running(
            F.sum, lambda local, carry: local + coalesce(carry, lit(0)), terms
        )

    def running_max(
        self, *, backward: bool = False, **columns: ColumnOrName
    ) -> "Series":
        """Add running maxima, ignoring nulls. If ``backward``, accumulate from the last row."""
        return self._running(F.max, greatest, columns, backward)

    def running_min(
        self, *, backward: bool = False, **columns: ColumnOrName
    ) -> "Series":
        """Add running minima, ignoring nulls. If ``backward``, accumulate from the last row."""
        return self._running(F.min, least, columns, backward)

    def trailing_sums(self, column: str, **window_sizes: int) -> "Series":
        """Add rolling sums of a non-null column over the last N rows, including the current row.

        Each is the difference of two running sums, so the cost is independent of the window size.
        """
        window = self._window()

        def sum_up_to(frame_end: int) -> Column:
            total = F.sum(column).over(
                window.rowsBetween(Window.unboundedPreceding, frame_end)
            )
            return coalesce(total, lit(0))

        sums = {
            name: sum_up_to(0) - sum_up_to(-size) for name, size in window_sizes.items()
        }
        result = replace(self, ordinary=self.ordinary.withColumns(sums))
        if self.sliced is None:
            return result
        sliced_df = numbered_df = checkpoint(
            self.running_sum(_place=lit(1), _total=column).sliced
        )
        for name, size in window_sizes.items():
            lagged_df = numbered_df.select(
                *self.keys,
                (col("_place") + size).alias("_place"),
                col("_total").alias(name)
            )
            sliced_df = null_safe_join(
                sliced_df, lagged_df, "left", [*self.keys, "_place"]
            )
            sliced_df = sliced_df.withColumn(
                name, col("_total") - coalesce(name, lit(0))
            )
        return replace(result, sliced=sliced_df.drop("_place", "_total"))

    def _map(self, transform: Callable[[DataFrame], DataFrame]) -> "Series":
        sliced_df = None if self.sliced is None else transform(self.sliced)
        return replace(self, ordinary=transform(self.ordinary), sliced=sliced_df)

    def _window(self, *extra_keys: str, backward: bool = False) -> WindowSpec:
        direction = desc if backward else asc
        return Window.partitionBy(*extra_keys, *self.keys).orderBy(
            *map(direction, self.order)
        )

    def _with_carry(self, summary: Column, carry: Column) -> DataFrame:
        """Join ``carry``, a window expression over each slice's ``summary``, to the sliced rows."""
        summary_df = self.sliced.groupBy(_SLICE, *self.keys).agg(summary.alias(_CARRY))
        carry_df = broadcast_if_small(checkpoint(summary_df.withColumn(_CARRY, carry)))
        return null_safe_join(self.sliced, carry_df, "inner", [_SLICE, *self.keys])

    def _neighbour(
        self,
        shift: Aggregate,
        boundary_agg: Callable[[Column, Column], Column],
        columns: Mapping[str, ColumnOrName],
    ) -> "Series":
        window = self._window()
        shifted_cols = {
            name: shift(column).over(window) for name, column in columns.items()
        }
        result = replace(self, ordinary=self.ordinary.withColumns(shifted_cols))
        if self.sliced is None:
            return result
        values = struct(
            *(as_column(column).alias(name) for name, column in columns.items())
        )
        sliced_df = self._with_carry(
            boundary_agg(values, struct(*self.order)),
            shift(_CARRY).over(Window.partitionBy(*self.keys).orderBy(_SLICE)),
        )
        neighbour = coalesce(shift(values).over(self._window(_SLICE)), col(_CARRY))
        sliced_df = sliced_df.withColumn(_CARRY, neighbour)
        sliced_df = sliced_df.withColumns({name: col(_CARRY)[name] for name in columns})
        return replace(result, sliced=sliced_df.drop(_CARRY))

    def _running(
        self,
        aggregate: Aggregate,
        combine: Callable[[Column, Column], Column],
        columns: Mapping[str, ColumnOrName],
        backward: bool = False,
    ) -> "Series":
        def build_running_cols(*extra_keys: str) -> dict[str, Column]:
            window = self._window(*extra_keys, backward=backward)
            frame = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
            return {
                name: aggregate(column).over(frame) for name, column in columns.items()
            }

        result = replace(self, ordinary=self.ordinary.withColumns(build_running_cols()))
        if self.sliced is None:
            return result
        slice_window = Window.partitionBy(*self.keys).orderBy(
            desc(_SLICE) if backward else _SLICE
        )
        prior_slices = slice_window.rowsBetween(Window.unboundedPreceding, -1)
        sliced_df = self._with_carry(
            struct(
                *(aggregate(column).alias(name) for name, column in columns.items())
            ),
            struct(
                *(
                    aggregate(col(_CARRY)[n]).over(prior_slices).alias(n)
                    for n in columns
                )
            ),
        )
        combined_cols = {
            name: combine(local, col(_CARRY)[name])
            for name, local in build_running_cols(_SLICE).items()
        }
        return replace(result, sliced=sliced_df.withColumns(combined_cols).drop(_CARRY))


def rank_within(
    df: DataFrame, keys: Sequence[str], score_col: str, id_col: str, output_col: str
) -> DataFrame:
    """Add ``output_col``: each row's rank in its group by descending score, with gaps after ties.

    ``id_col`` must be unique within a group, so that even a very large tie can be sliced.
    """
    scored_df = checkpoint(df).withColumn("_deficit", bitwise_not(score_col))
    is_new_score = ~col("_better").eqNullSafe(col(score_col))
    return (
        Series.of(scored_df, keys, ["_deficit", id_col])
        .previous(_better=score_col)
        .running_sum(_row=lit(1))
        .running_max(_rank=when(is_new_score, col("_row")))
        .rows()
        .select(*df.columns, col("_rank").cast("int").alias(output_col))
    )


def with_cumulative_offsets(
    df: DataFrame, order_col: str, size_col: str, output_col: str
) -> DataFrame:
    """Add ``output_col``: the exclusive prefix sum of ``size_col``, sorted by a unique ``order_col``.

    Rows are range-partitioned and summed within each partition. Only the partition totals are
    shuffled to a single task.
    """
    partitioned_df = checkpoint(
        df.repartitionByRange(order_col).withColumn(_SLICE, spark_partition_id())
    )

    def sum_preceding(column: str, window: WindowSpec) -> Column:
        total = F.sum(column).over(window.rowsBetween(Window.unboundedPreceding, -1))
        return coalesce(total, lit(0))

    totals_df = partitioned_df.groupBy(_SLICE).agg(F.sum(size_col).alias(_CARRY))
    carry_df = totals_df.withColumn(
        _CARRY, sum_preceding(_CARRY, Window.orderBy(_SLICE))
    )
    offset = col(_CARRY) + sum_preceding(
        size_col, Window.partitionBy(_SLICE).orderBy(order_col)
    )
    return partitioned_df.join(broadcast(carry_df), _SLICE).select(
        *df.columns, offset.alias(output_col)
    )
