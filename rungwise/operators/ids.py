"""Surrogate keys for appended rows."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import monotonically_increasing_id, spark_partition_id

# monotonically_increasing_id stores the row index within a partition in its lower 33 bits.
_ROW_BITS = 33


def with_surrogate_ids(df: DataFrame, max_id: int) -> DataFrame:
    """Add a unique ``id`` greater than ``max_id``, without a shuffle or a count.

    Ids are interleaved across n partitions with a stride of n. They have gaps but stay close to
    ``max_id``, and a retried task reuses the same id sequence.
    """
    spark = df.sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    stride = max(shuffle_partitions, spark.sparkContext.defaultParallelism)
    index = monotonically_increasing_id().bitwiseAND((1 << _ROW_BITS) - 1)
    return df.coalesce(stride).withColumn(
        "id", index * stride + spark_partition_id() + 1 + max_id
    )
