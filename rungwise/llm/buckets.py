"""Hash partitioning of rows into evenly sized buckets that fit in memory."""

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    struct,
    xxhash64,
    zeroifnull,
)

from rungwise.operators.skew import filter_by_keys
from rungwise.sources.scratch import checkpoint

# Per-row memory overhead, excluding the payload.
_ROW_BYTES = 128
# Duplicate keys whose rows exceed this fraction of a bucket are salted per row.
_MAX_KEY_SHARE = 1 / 8


class Buckets(NamedTuple):
    """Bucket assignments and sizes.

    ``rows`` contains ``bucket``, a seeded hash ``draw`` and the input ``row`` as a struct.
    ``counts`` contains the row ``count`` of each non-empty ``bucket``.
    """

    rows: DataFrame
    counts: DataFrame
    total_bytes: int


def assign_buckets(
    df: DataFrame,
    key_cols: Sequence[str],
    payload_col: str,
    bucket_bytes: int,
    seed: int = 0,
) -> Buckets:
    """Assign each row to a bucket using a seeded hash of ``key_cols``.

    The bucket count is chosen so that each holds about ``bucket_bytes`` of ``payload_col``. Rows
    with the same key share a bucket unless the key is skewed. Those rows are salted with a unique
    id and checkpointed, so task retries assign them to the same buckets.
    """
    size = coalesce(octet_length(payload_col), lit(0)).cast("long") + _ROW_BYTES
    hashed = df.select(
        xxhash64(lit(seed), *key_cols).alias("draw"),
        size.alias("size"),
        struct("*").alias("row"),
    )
    key_stats = checkpoint(
        hashed.groupBy("draw").agg(
            F.sum("size").alias("size"), count("*").alias("count")
        )
    )
    is_hot = (col("count") > 1) & (col("size") > bucket_bytes * _MAX_KEY_SHARE)
    total_bytes, n_hot_keys = key_stats.agg(
        zeroifnull(F.sum("size")), count_if(is_hot)
    ).first()
    if n_hot_keys:
        hot_keys = key_stats.where(is_hot).select("draw")
        salted_hash = xxhash64("draw", monotonically_increasing_id())
        salted = checkpoint(
            filter_by_keys(hashed, hot_keys).withColumn("draw", salted_hash)
        )
        hashed = filter_by_keys(hashed, hot_keys, "anti").union(salted)
        key_stats = key_stats.where(~is_hot).union(
            salted.select("draw", "size", lit(1))
        )

    n_buckets = max(1, math.ceil(total_bytes / bucket_bytes))
    bucket = pmod("draw", lit(n_buckets)).cast("int").alias("bucket")
    counts = key_stats.groupBy(bucket).agg(F.sum("count").alias("count"))
    return Buckets(hashed.select(bucket, "draw", "row"), counts, total_bytes)
