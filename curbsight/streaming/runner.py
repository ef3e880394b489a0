"""Helpers for running ``foreachBatch`` streaming queries with idempotent writes."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from curbsight.sources.tables import Table
from curbsight.workspace import scratch_scope


def start_stream(
    stream: DataFrame,
    write_batch: Callable[[DataFrame, str], None],
    output: str,
    trigger_interval: str | None,
    mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls ``write_batch`` with each micro-batch and its batch key.

    With a ``trigger_interval``, such as ``"1 minute"``, the query runs until stopped; otherwise it
    processes the available input and terminates. Progress is saved in ``OUTPUT/checkpoint``.
    After a restart, the last batch may be replayed with the same key. A query that starts from a
    new checkpoint gets new keys.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        query_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        with scratch_scope(spark):
            write_batch(batch_df, f"{batch_id}-{query_id}")

    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    return (
        stream.writeStream.outputMode(mode)
        .option("checkpointLocation", f"{output}/checkpoint")
        .foreachBatch(process_batch)
        .trigger(**trigger)
        .start()
    )


def is_batch_committed(table: Table, batch_key: str) -> bool:
    """Return whether this is the table's last committed batch. No earlier one can be replayed."""
    return table.version().notes.get("batch") == batch_key


def append_once(table: Table, df: DataFrame, batch_key: str) -> None:
    """Append a micro-batch idempotently, skipping it if it is already committed."""
    if not is_batch_committed(table, batch_key):
        table.append(df, batch=batch_key)
