"""Publish models as temporary views."""

from pyspark.sql import DataFrame, SparkSession

from rungwise.sources.warehouse import Warehouse


def publish(name: str, model: DataFrame) -> DataFrame:
    """Register a model as a temporary view in its session and return it."""
    model.createOrReplaceTempView(name)
    return model


def open_warehouse(spark: SparkSession, root: str) -> Warehouse:
    """Register a warehouse's tables and models as temporary views, without a metastore.

    All views are pinned to the current warehouse version. Call again to refresh them to the latest.
    """
    warehouse = Warehouse(spark, root)
    for table in warehouse:
        publish(table, warehouse.read(table))
    return warehouse
