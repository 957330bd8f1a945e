"""Partition derived tables by division week, so an update rewrites only the affected weeks.

``spark.rungwise.bucketsPerWeek`` sets the number of hash buckets for each week's divisions.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, concat_ws, lit, pmod, xxhash64

from rungwise.operators.skew import lookup_join
from rungwise.sources.scratch import checkpoint
from rungwise.sources.warehouse import PARTITION_COLUMN, Warehouse, Write

BUCKETS_PER_WEEK_SETTING = "spark.rungwise.bucketsPerWeek"
DEFAULT_BUCKETS_PER_WEEK = 4


class DivisionPartitionMap:
    """Tracks the partition and active status of each division in a derived table.

    A division keeps its original partition even if its dates or the bucket count change later.
    ``mentioned`` holds the source rows written after warehouse version ``since``, which may
    reference divisions not yet in the divisions table. The map records where each division was
    first seen: that version and, for standings, its first id.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        table: str,
        divisions: DataFrame,
        mentioned: DataFrame | None = None,
        since: int = 0,
    ):
        self._warehouse = warehouse
        self._name = f"{table}_roster"
        entries = divisions.select(
            col("id").alias("division"),
            col("start_time").cast("date").alias("week"),
            "is_active",
            lit(False).alias("was_active"),
            lit(False).alias("is_mentioned"),
            lit(None).cast("string").alias("part"),
            lit(None).cast("long").alias("first_id"),
            lit(None).cast("long").alias("since"),
        )
        extra_dfs = []
        if mentioned is not None:
            # The final aggregation is sort-based, so first reduce these rows with a hash aggregate.
            id_col = (
                col("id") if _has_monotonic_ids(mentioned) else lit(None).cast("long")
            )
            first_ids = mentioned.groupBy("division").agg(
                F.min(id_col).alias("first_id")
            )
            extra_dfs.append(
                first_ids.withColumns({"since": lit(since), "is_mentioned": lit(True)})
            )
        if self._name in warehouse:
            stored_map = warehouse.read(self._name).withColumnRenamed(
                "is_active", "was_active"
            )
            if "since" not in stored_map.columns:
                stored_map = stored_map.withColumn("since", lit(0))
            extra_dfs.append(stored_map)
        for extra_df in extra_dfs:
            entries = entries.unionByName(extra_df, allowMissingColumns=True)
        num_buckets = warehouse.spark.conf.get(
            BUCKETS_PER_WEEK_SETTING, str(DEFAULT_BUCKETS_PER_WEEK)
        )
        bucket = pmod(xxhash64("division"), lit(int(num_buckets)))
        self._rows = checkpoint(
            entries.groupBy("division").agg(
                coalesce(F.max("part"), concat_ws("_", F.max("week"), bucket)).alias(
                    "part"
                ),
                bool_or("is_active").eqNullSafe(True).alias("is_active"),
                bool_or("was_active").eqNullSafe(True).alias("was_active"),
                bool_or("is_mentioned").alias("is_mentioned"),
                F.min("first_id").alias("first_id"),
                F.min("since").alias("since"),
            )
        )

    def switched(self) -> DataFrame:
        """Return divisions activated or deactivated since the last save, with their partitions."""
        toggled_divisions = self._rows.where("is_active <> was_active")
        return toggled_divisions.select("division", col("part").alias(PARTITION_COLUMN))

    def changed(self) -> DataFrame:
        """Return divisions whose active status changed or that appear in the ``mentioned`` rows."""
        return self._rows.where("is_mentioned OR is_active <> was_active").select(
            "division"
        )

    def placed(self, rows: DataFrame, spread_by: str = "username") -> DataFrame:
        """Add ``PARTITION_COLUMN`` to each row, dropping rows from unknown divisions."""
        partitions = self._rows.select("division", col("part").alias(PARTITION_COLUMN))
        return lookup_join(
            rows, partitions, ["division"], spread_by=[spread_by]
        ).select(*rows.columns, PARTITION_COLUMN)

    def version_before(self, target_divisions: DataFrame) -> int:
        """Return a recent warehouse version at which ``target_divisions`` had no rows yet."""
        (since,) = (
            self._rows.join(target_divisions, "division", "semi")
            .agg(F.min("since"))
            .first()
        )
        return self._warehouse.version if since is None else since

    def since_start(self, rows: DataFrame, target_divisions: DataFrame) -> DataFrame:
        """Skip standings before the first id of ``target_divisions``, using predicate pushdown."""
        if not _has_monotonic_ids(rows):
            return rows
        target_entries = self._rows.join(target_divisions, "division", "semi")
        return rows.where(col("id") >= target_entries.agg(F.min("first_id")).first()[0])

    def recording(self) -> Write:
        """Return a write that saves the map. Include it in every commit of :meth:`placed` rows."""
        return self._warehouse.replacing(
            self._name, self._rows.drop("was_active", "is_mentioned")
        )


def _has_monotonic_ids(rows: DataFrame) -> bool:
    """Check for numeric ids, which increase in ingestion order. Game ids are random strings."""
    return ("id", "bigint") in rows.dtypes
