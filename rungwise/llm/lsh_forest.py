"""An LSH forest over MinHash signatures, implemented with DataFrame sorts and aggregations.

Each tree sorts all signatures by a *label*: the signature rotated to a tree-specific offset. Texts
whose labels share the first few symbols fall into the same *root* bucket. See Bawa, Condie and
Ganesan, "LSH Forest: self-tuning indexes for similarity search" (2005).

Candidates are emitted as cell assignments (*seats*). Each assigns a ``node`` in cluster ``group``
to the ``left`` side, the ``right`` side or both sides of a comparison block, its ``cell``. The
candidate pairs are the cross product of a cell's two sides.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    ceil,
    coalesce,
    col,
    concat,
    count,
    explode,
    greatest,
    lag,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    sort_array,
    startswith,
    struct,
    substring,
    when,
    xxhash64,
)

from rungwise.operators.skew import lookup_join
from rungwise.sources.scratch import checkpoint

# Trees are split into this many groups, and each node is paired with its best neighbour in each.
_TREE_GROUPS = 3


@dataclass(frozen=True)
class ForestConfig:
    """LSH forest parameters. None of them caps the number of matches.

    ``depths``
        Prefix lengths. The first defines the root buckets; the others split oversized regions.
    ``miss_rate``
        Probability that two texts exactly at the threshold share no root. Sets the number of trees.
    ``leaf_size``
        Regions with more nodes than this are oversized.
    ``crowd_size``
        Root buckets with more nodes than this are pruned before their nodes are compared.
    ``tile_weight``
        Approximate maximum number of shingles on one side of a cell.
    """

    depths: tuple[int, ...] = (5, 10, 15)
    miss_rate: float = 1e-5
    leaf_size: int = 64
    crowd_size: int = 1_000
    tile_weight: int = 250_000
    seed: int = 0

    def trees(self, threshold: float) -> int:
        tree_miss_rate = max(1 - threshold ** self.depths[0], self.miss_rate)
        return max(_TREE_GROUPS, math.ceil(math.log(self.miss_rate, tree_miss_rate)))

    def signature_length(self, threshold: float) -> int:
        return self.trees(threshold) * self.depths[0]

    def plant(self, nodes: DataFrame, threshold: float) -> DataFrame:
        """Build the forest index from rows of ``node``, ``signature`` and ``weight``.

        Returns one entry per node and tree, with ``tree``, ``label``, ``root`` and the root
        bucket's ``size``. Singleton buckets are dropped.
        """
        tree_ids = explode(sequence(lit(0), lit(self.trees(threshold) - 1)))
        start = col("tree") * self.depths[0] + 1
        label = substring(concat("signature", "signature"), start, self.depths[-1])
        entries = (
            nodes.withColumn("tree", tree_ids)
            .select("node", "weight", "tree", label.alias("label"))
            .withColumn("root", _prefix_hash(self.depths[0]))
        )
        roots = entries.groupBy("root").agg(count("*").alias("size")).where("size > 1")
        return checkpoint(
            lookup_join(entries, checkpoint(roots), ["root"], spread_by=["node"])
        )

    def leaves(self, entries: DataFrame) -> DataFrame:
        """Assign each entry a ``region``: the shortest prefix whose bucket is not oversized.

        Regions that are still oversized at the full label length are hash-partitioned into leaves.
        """
        is_oversized = col("size") > self.leaf_size
        regions = entries.withColumn("region", col("root"))
        for depth in self.depths[1:]:
            refined_region = when(is_oversized, _prefix_hash(depth)).otherwise(
                col("region")
            )
            regions = regions.withColumn("region", refined_region)
            counts = checkpoint(regions.where(is_oversized).groupBy("region").count())
            regions = lookup_join(regions, counts, ["region"], "left", ["node"])
            regions = regions.withColumn("size", coalesce("count", "size")).drop(
                "count"
            )
        leaf = pmod(xxhash64("tree", "node"), ceil(col("size") / self.leaf_size))
        return regions.withColumn("region", xxhash64("region", leaf))

    def neighbour_seats(self, entries: DataFrame) -> DataFrame:
        """Pair each node with the sort-order neighbours that have the longest common prefix."""
        region_window = Window.partitionBy("region").orderBy("label", "node")
        common_prefix = sum(
            startswith("label", substring("before.label", 1, length)).cast("int")
            for length in range(self.depths[0], self.depths[-1] + 1)
        )
        pairs = (
            self.leaves(entries)
            .withColumn("before", lag(struct("node", "label")).over(region_window))
            .where(col("before").isNotNull())
            .groupBy("node", col("tree") % _TREE_GROUPS)
            .agg(max_by("before.node", common_prefix).alias("neighbour"))
            .select(sort_array(array("node", "neighbour")).alias("cell"))
            .distinct()
        )
        assignments = pairs.withColumn("node", explode("cell"))
        is_left = col("node") == col("cell")[0]
        return assignments.withColumns(
            {"group": col("node"), "left": is_left, "right": ~is_left}
        )

    def root_seats(self, entries: DataFrame) -> DataFrame:
        """Assign nodes to cells covering every pair that shares a root but not a ``group``.

        Large root buckets are split into tiles, and each cell is a pair of tiles. The group with
        the highest weight, the ``core``, gets dedicated tiles that are not compared with each other.
        This keeps the work linear for a huge cluster of duplicates with a few other nodes.
        """
        groups = entries.groupBy("root", "group").agg(
            F.sum("weight").alias("weight"), bit_xor(xxhash64("node")).alias("members")
        )
        total_weight = F.sum("weight")
        core_weight = when(total_weight > self.tile_weight, F.max("weight")).otherwise(
            0
        )
        multi_group_roots = (
            groups.groupBy("root")
            .agg(
                count("*").alias("groups"),
                bit_xor("members").alias("members"),
                F.min("group").alias("first_group"),
                max_by("group", "weight").alias("core"),
                ceil(core_weight / self.tile_weight).alias("core_tiles"),
                ceil((total_weight - core_weight) / self.tile_weight).alias(
                    "open_tiles"
                ),
            )
            .where("groups > 1")
            .dropDuplicates(["first_group", "members"])
            .select("root", "core", "core_tiles", "open_tiles")
        )
        in_core = (col("group") == col("core")) & (col("core_tiles") > 0)
        node_hash = xxhash64("node")
        non_core_tiles = col("open_tiles")
        core_tile = when(in_core, non_core_tiles + pmod(node_hash, "core_tiles"))
        tiles_to_compare = when(in_core, non_core_tiles).otherwise(
            non_core_tiles + col("core_tiles")
        )
        tile, other_tile = col("tile"), col("other")
        return (
            lookup_join(
                entries, checkpoint(multi_group_roots), ["root"], spread_by=["node"]
            )
            .withColumn("tile", core_tile.otherwise(pmod(node_hash, non_core_tiles)))
            .withColumn("other", explode(sequence(lit(0), tiles_to_compare - 1)))
            .select(
                array(
                    "root", least(tile, other_tile), greatest(tile, other_tile)
                ).alias("cell"),
                "node",
                "group",
                (tile <= other_tile).alias("left"),
                (tile >= other_tile).alias("right"),
            )
        )


def _prefix_hash(depth: int) -> Column:
    return xxhash64("tree", substring("label", 1, depth))
