"""Streaming sinks that write results exactly once across restarts."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from hustings.sources.keyed_table import CombineFn, KeyedTable
from hustings.sources.warehouse import Warehouse

BATCHES_PER_SNAPSHOT = 50


def upsert_stream(
    stream_df: DataFrame,
    keys: Sequence[str],
    warehouse: Warehouse,
    name: str,
    combine_fn: CombineFn | None = None,
) -> DataFrame:
    """Upsert a streaming aggregate's changed rows into a keyed table on each micro-batch.

    With ``combine_fn``, the table performs the aggregation and the stream emits each row once.

    Return the table's contents after all available input has been processed.
    """
    table = KeyedTable(
        warehouse.folder / "current" / name, keys, stream_df.schema, combine_fn
    )
    writer = stream_df.writeStream.outputMode("update").foreachBatch(
        partial(merge_batch, table)
    )
    run_available_now(writer, warehouse, name)
    return table.read()


def merge_batch(table: KeyedTable, changed: DataFrame, batch: int) -> None:
    """Merge a micro-batch's changed rows and periodically compact the table into a snapshot."""
    table.merge(changed, batch)
    if (batch + 1) % BATCHES_PER_SNAPSHOT == 0:
        table.compact()


def append(rows: DataFrame, warehouse: Warehouse, name: str) -> DataFrame:
    """Append all available rows from a stream to a Parquet table and return the table."""
    table_path = str(warehouse.folder / "current" / name)
    run_available_now(
        rows.writeStream.format("parquet").option("path", table_path), warehouse, name
    )
    return warehouse.spark.read.schema(rows.schema).parquet(table_path)


def run_available_now(
    writer: DataStreamWriter, warehouse: Warehouse, name: str
) -> None:
    """Run a streaming query from its checkpoint until all available input has been processed."""
    checkpoint_path = str(warehouse.folder / "checkpoints" / name)
    query = (
        writer.option("checkpointLocation", checkpoint_path)
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
