"""Exactly-once streaming sink for the warehouse.

Rows can arrive days late and must not be dropped, so these jobs set no watermark. State that would
otherwise grow unbounded in Spark's state store is kept in warehouse tables, which are partitioned
so that a batch rewrites only the affected partitions.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame

from rungwise.sources.warehouse import Warehouse, Write

BatchPlan = Callable[[DataFrame], list[Write]]


def run_stream(
    name: str,
    stream_df: DataFrame,
    warehouse: Warehouse,
    plan_writes: BatchPlan,
    every: str | None = None,
) -> None:
    """Run a streaming query that commits the writes ``plan_writes`` returns for each micro-batch.

    By default, process the available data and return. If ``every`` sets a trigger interval, such as
    '5 minutes', keep running. The next call with the same name always resumes from the checkpoint.

    The batch ID is committed together with the batch's writes. If Spark replays a batch because it
    stopped before recording its own progress, the replay is detected and the warehouse is unchanged.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id > warehouse.notes.get(name, -1):
            warehouse.commit(*plan_writes(batch_df), notes={name: batch_id})
        else:
            # A streaming aggregation commits its state only if the batch is consumed.
            batch_df.write.format("noop").mode("append").save()

    trigger = {"processingTime": every} if every else {"availableNow": True}
    query = (
        stream_df.writeStream.foreachBatch(process_batch)
        .outputMode("update")
        .option("checkpointLocation", f"{warehouse.root}/_streams/{name}")
        .trigger(**trigger)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
    if name not in warehouse.notes:
        # No data has arrived yet. Commit an empty batch so that the tables exist for readers.
        empty_df = warehouse.spark.read.schema(stream_df.schema).parquet()
        warehouse.commit(*plan_writes(empty_df), notes={name: -1})
