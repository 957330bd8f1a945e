"""Key-based operators: deduplication, insert-if-absent and upsert."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, struct, when

from rungwise.functions.columns import ColumnOrName
from rungwise.operators.skew import (
    KeySizes,
    fits_broadcast,
    split_by_hot_keys,
    repartition_by_row_count,
)


def first_per_key(
    df: DataFrame, keys: Sequence[str], *order_by: ColumnOrName
) -> DataFrame:
    """Deduplicate by key, keeping the first row in the given sort order.

    Spark also applies the window group limit before the shuffle, so a heavily duplicated key is
    reduced to one row per input task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("_place", row_number).where(col("_place") == 1).drop("_place")


def filter_to_id_range(existing: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Filter existing rows to the range between the batch's minimum and maximum id.

    Ids increase in ingestion order, so the scan can skip nearly all older files. The bounds are
    collected first because scalar subqueries would not be pushed down to the scan.
    """
    min_id, max_id = batch.agg(F.min(key), F.max(key)).first()
    return existing.where(col(key).between(min_id, max_id))


def find_new_rows(
    existing: DataFrame, incoming: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return incoming rows whose key is not in ``existing``. Their keys should be cheap to compute.

    An anti join cannot broadcast its left side, so even a small batch would shuffle every existing
    key. For small batches, a broadcast semi join first narrows the existing keys to the matches.
    """
    existing_keys = existing.select(*keys)
    incoming_keys = incoming.select(*keys)
    for key, key_type in incoming_keys.dtypes:
        if key_type == "bigint":
            existing_keys = filter_to_id_range(existing_keys, incoming_keys, key)
    if fits_broadcast(incoming_keys):
        existing_keys = existing_keys.join(broadcast(incoming_keys), list(keys), "semi")
    return incoming.join(existing_keys, list(keys), "anti").select(*incoming.columns)


def upsert(existing: DataFrame, incoming: DataFrame, key: str) -> DataFrame:
    """Merge ``incoming`` into ``existing`` on a unique key and return the result.

    Incoming values overwrite existing ones, even when null. Other columns are left unchanged.
    """
    updates = incoming.select(key, struct(*incoming.drop(key).columns).alias("_new"))
    merged_cols = {
        name: when(col("_new").isNull(), col(name)).otherwise(col("_new")[name])
        for name in incoming.drop(key).columns
    }
    return (
        existing.join(updates, key, "full")
        .withColumns(merged_cols)
        .select(*existing.columns)
    )


def apply_with_single_shuffle(
    df: DataFrame,
    keys_df: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
    key_sizes: KeySizes | None = None,
) -> DataFrame:
    """Apply a per-key transform with a single shuffle. The transform must reduce hot keys itself.

    ``keys_df`` holds the key columns of ``df`` or its source. Non-hot keys are repartitioned once
    into bounded partitions, which all of the transform's aggregations and windows reuse. Hot keys
    rely on the transform's own map-side aggregation. Pass precomputed ``key_sizes`` to avoid
    scanning ``keys_df``.
    """
    key_sizes = key_sizes or KeySizes.of(keys_df)
    non_hot_df, hot_df = split_by_hot_keys(df, key_sizes.hot)
    result = transform(
        repartition_by_row_count(non_hot_df, keys_df.columns, key_sizes.rows)
    )
    return result if hot_df is None else result.unionByName(transform(hot_df))
