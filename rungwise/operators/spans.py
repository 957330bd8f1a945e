"""Merging of overlapping or nearby time intervals, as used in sessionization."""

from collections.abc import Callable, Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if

from rungwise.functions.clock import epoch_second
from rungwise.functions.columns import floor_div


def merge_spans(
    spans_df: DataFrame,
    keys: Sequence[str],
    start_col: str,
    end_col: str,
    max_gap: timedelta,
    measures: Mapping[str, Callable[[str], Column]] | None = None,
) -> DataFrame:
    """Merge each key's spans that overlap or are at most ``max_gap`` (one second or more) apart.

    A single event is a zero-length span. ``measures`` maps additional columns to the aggregate
    function that merges them, such as ``sum`` or ``min``. The result can be merged again with
    later spans, which is how the streaming jobs handle late events.

    Spans that start in the same time bucket of width ``max_gap`` always merge, so they are
    pre-aggregated map-side. The window then sees at most one row per bucket, so its input is
    bounded by the time range regardless of how many events a key has.
    """
    agg_funcs = {start_col: F.min, end_col: F.max, **(measures or {})}
    agg_exprs = [agg_func(name).alias(name) for name, agg_func in agg_funcs.items()]
    bucket = floor_div(epoch_second(start_col), max_gap // timedelta(seconds=1))
    buckets_df = spans_df.groupBy(*keys, bucket.alias("_cell")).agg(*agg_exprs)

    window = Window.partitionBy(*keys).orderBy("_cell")
    max_prior_end = F.max(end_col).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    span_id = count_if("_opens").over(window.rowsBetween(Window.unboundedPreceding, 0))
    return (
        buckets_df.withColumn("_opens", col(start_col) - max_prior_end > max_gap)
        .withColumn("_span", span_id)
        .groupBy(*keys, "_span")
        .agg(*agg_exprs)
        .drop("_span")
    )
