"""An idempotent ``foreachBatch`` sink that writes streams to a warehouse.

Spark checkpoints a stream's offsets and state in the warehouse's ``_streams`` directory. After a
restart it replays at most the last micro-batch. The final load of each batch therefore also records
the batch ID, and batches that are already committed are not written again.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from feltlake.schemas import Table
from feltlake.sources.folders import Location
from feltlake.sources.warehouse import Warehouse, upsert

# Metadata that marks a micro-batch as committed. Pass it as ``notes`` to the batch's final load.
BatchProgress = dict[str, int]

_AQE_ENABLED_KEY = "spark.sql.adaptive.enabled"
# The query ID survives restarts, but changes if the checkpoint is lost and the stream starts over.
_QUERY_ID_KEY = "sql.streaming.queryId"


def start_stream(
    stream_df: DataFrame,
    warehouse: Warehouse,
    name: str,
    write_batch: Callable[[DataFrame, BatchProgress], None],
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that calls ``write_batch(batch_df, progress)`` per uncommitted micro-batch.

    The query stops once all available data is processed, unless ``every`` sets a processing-time
    trigger interval such as ``1 minute``.
    """

    def write_if_uncommitted(batch_df: DataFrame, batch_id: int) -> None:
        progress_key = f"stream {name} {warehouse.spark.sparkContext.getLocalProperty(_QUERY_ID_KEY)}"
        if batch_id <= warehouse.notes.get(progress_key, -1):
            # Spark only updates its state store if the batch is evaluated.
            batch_df.write.format("noop").mode("append").save()
            return
        # Streaming disables AQE, but the joins in the batch writer need it to handle skew.
        with _override_conf(
            batch_df.sparkSession,
            _AQE_ENABLED_KEY,
            warehouse.spark.conf.get(_AQE_ENABLED_KEY),
        ):
            write_batch(batch_df, {progress_key: batch_id})

    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(write_if_uncommitted)
        .option("checkpointLocation", (warehouse.location / f"_streams/{name}").uri)
        .trigger(**trigger)
        .start()
    )


def upsert_stream(
    stream_df: DataFrame, warehouse: Warehouse, table: Table, every: str | None = None
) -> DataFrame:
    """Upsert a streaming aggregate into a table until the stream ends, and return the table."""

    def write_batch(batch_df: DataFrame, progress: BatchProgress) -> None:
        warehouse.load(f"{table.name} batch", [upsert(table, batch_df)], progress)

    start_stream(
        stream_df, warehouse, table.name, write_batch, every
    ).awaitTermination()
    return warehouse.read(table)


def bookmarks(warehouse: Warehouse, name: str) -> Location:
    """Return the location where the named stream records its starting load versions."""
    return warehouse.location / f"_streams/{name}-bookmarks"


@contextmanager
def _override_conf(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    previous_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, previous_value)
