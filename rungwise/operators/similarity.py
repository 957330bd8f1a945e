"""Set similarity joins that use MinHash LSH to avoid comparing all pairs."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_intersect,
    array_min,
    ceil,
    col,
    count,
    explode,
    first,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    sha2,
    size,
    to_json,
    transform,
    unhex,
    xxhash64,
)

from rungwise.operators.graph import with_endpoint_values
from rungwise.operators.skew import hot_group_rows, lookup_join
from rungwise.sources.scratch import checkpoint

# Approximate upper bound on the similarity common among unrelated sets. The band width is chosen so
# that a set collides with about one such set per band, regardless of the number of sets.
_BASELINE_SIMILARITY = 0.2
_MIN_BAND_WIDTH = 4


def find_similar_sets(
    sets_df: DataFrame, threshold: float, miss_rate: float = 0.002
) -> DataFrame:
    """Find pairs of ``name``s whose sorted ``items`` arrays meet a Jaccard similarity threshold.

    Returns ``name_a`` < ``name_b``, with the exact ``shared`` item count and ``similarity``.

    Identical sets are deduplicated before the search and are never missed. Other candidates come
    from MinHash LSH, with enough bands to keep the false negative rate within ``miss_rate`` at the
    threshold, and far lower for more similar pairs. Every candidate is then verified.
    """
    owners_df = checkpoint(
        sets_df.withColumn("set", unhex(sha2(to_json("items"), 256)))
    )
    distinct_df = checkpoint(
        owners_df.groupBy("set").agg(
            first("items").alias("items"), count("*").alias("count")
        )
    )
    band_width = max(
        _MIN_BAND_WIDTH,
        math.ceil(-math.log(1 + distinct_df.count(), _BASELINE_SIMILARITY)),
    )
    band_collision_prob = min(threshold, 0.99) ** band_width
    num_bands = math.ceil(math.log(miss_rate) / math.log1p(-band_collision_prob))
    buckets_df = distinct_df.select(
        "set",
        size("items").alias("size"),
        explode(_band_hashes(num_bands, band_width)).alias("bucket"),
    )
    self_pairs_df = distinct_df.where(col("count") > 1).select("set", "set")
    candidates_df = _find_candidate_pairs(checkpoint(buckets_df), threshold).union(
        self_pairs_df
    )

    union_size = size("a_items") + size("b_items") - col("shared")
    matches_df = (
        with_endpoint_values(candidates_df, distinct_df, "items")
        .withColumn("shared", size(array_intersect("a_items", "b_items")).cast("long"))
        .select("a", "b", "shared", (col("shared") / union_size).alias("similarity"))
        .where(col("similarity") >= threshold)
    )
    return _expand_to_owner_pairs(
        checkpoint(matches_df), owners_df.drop("items"), distinct_df.drop("items")
    )


def _band_hashes(num_bands: int, band_width: int) -> Column:
    """Return one LSH bucket hash per band, computed from that band's MinHash values."""

    def minhash(band: Column, seed: int) -> Column:
        return array_min(
            transform("items", lambda item: xxhash64(item, band, lit(seed)))
        )

    return transform(
        sequence(lit(1), lit(num_bands)),
        lambda band: xxhash64(*(minhash(band, seed) for seed in range(band_width))),
    )


def _with_tile_counts(counts_df: DataFrame) -> DataFrame:
    """Replace ``count`` with the number of ``tiles`` needed for a tile cross join to fit one task."""
    rows_per_tile = math.isqrt(hot_group_rows(counts_df.sparkSession))
    return counts_df.withColumn("tiles", ceil(col("count") / rows_per_tile)).drop(
        "count"
    )


def _explode_tiles(tile_count_col: str) -> Column:
    return explode(sequence(lit(0), col(tile_count_col) - 1))


def _find_candidate_pairs(buckets_df: DataFrame, threshold: float) -> DataFrame:
    """Return the distinct set pairs (``a``, ``b``) that share a bucket and pass the size filter.

    Large buckets are split into tiles that run in different tasks; no candidate is dropped.
    """
    shared_buckets_df = buckets_df.groupBy("bucket").count().where(col("count") > 1)
    members_df = lookup_join(
        buckets_df,
        checkpoint(_with_tile_counts(shared_buckets_df)),
        ["bucket"],
        spread_by=["set"],
    )
    assigned_tile = pmod(xxhash64("set"), "tiles")
    all_tiles = _explode_tiles("tiles")
    join_keys = ["bucket", "a_tile", "b_tile"]
    left_df = members_df.select("bucket", assigned_tile, all_tiles, "set", "size").toDF(
        *join_keys, "a", "a_size"
    )
    right_df = members_df.select(
        "bucket", all_tiles, assigned_tile, "set", "size"
    ).toDF(*join_keys, "b", "b_size")
    size_filter = least("a_size", "b_size") >= threshold * greatest("a_size", "b_size")
    pairs_df = left_df.join(right_df, join_keys).where(
        (col("a") < col("b")) & size_filter
    )
    return checkpoint(pairs_df.select("a", "b").distinct())


def _expand_to_owner_pairs(
    matches_df: DataFrame, owners_df: DataFrame, owner_counts_df: DataFrame
) -> DataFrame:
    """Expand set pairs into owner pairs, joining the owners by tile to limit skew."""
    tile_counts_df = _with_tile_counts(owner_counts_df)
    tiled_owners_df = lookup_join(
        owners_df, tile_counts_df, ["set"], spread_by=["name"]
    ).select("set", pmod(xxhash64("name"), "tiles"), "name")
    pairs_df = with_endpoint_values(matches_df, tile_counts_df, "tiles")
    for side in ("a", "b"):
        join_keys = [side, f"{side}_tile"]
        pairs_df = pairs_df.withColumn(f"{side}_tile", _explode_tiles(f"{side}_tiles"))
        pairs_df = pairs_df.join(
            tiled_owners_df.toDF(*join_keys, f"{side}_name"), join_keys
        )
    return pairs_df.where("a <> b OR a_name < b_name").select(
        least("a_name", "b_name").alias("name_a"),
        greatest("a_name", "b_name").alias("name_b"),
        "shared",
        "similarity",
    )
