"""Sinks for streaming queries, each restartable from its checkpoint without loss or double counting.

* ``console``: prints the result table each trigger, untruncated.
* ``table``: overwrites a Parquet table with the complete result each trigger. Rewriting the whole
  result is idempotent, so a replayed trigger after a failure leaves the same table.
* ``append_table``: writes each trigger's new rows to a folder named by the batch id, replacing that
  folder on replay, so every row lands exactly once.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

CONSOLE_ROWS = 2_147_483_647


def _overwrite_table(path: str):
    def emit(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)

    return emit


def _batch_folders(path: str, partition_by=None):
    def emit(batch: DataFrame, batch_id: int) -> None:
        writer = batch.write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(f"{path}/batch={batch_id}")

    return emit


def start_stream(
    df: DataFrame,
    sink: str = "console",
    mode: str = "complete",
    checkpoint: str | None = None,
    path: str | None = None,
    trigger: str | None = None,
    name: str | None = None,
    partition_by=None,
) -> StreamingQuery:
    """Start ``df`` as a streaming query.

    ``trigger`` is None (micro-batches as fast as data arrives), 'availableNow' (process what is there,
    then stop) or a processing-time interval such as '10 seconds'.
    """
    writer = df.writeStream.outputMode(mode)
    if checkpoint:
        writer = writer.option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    if sink == "console":
        writer = writer.format("console").option("truncate", False).option("numRows", CONSOLE_ROWS)
    elif sink == "table":
        writer = writer.foreachBatch(_overwrite_table(path))
    elif sink == "append_table":
        writer = writer.foreachBatch(_batch_folders(path, partition_by))
    elif sink == "memory":
        writer = writer.format("memory")
    else:
        raise ValueError(f"unknown sink {sink!r}")
    if trigger == "availableNow":
        writer = writer.trigger(availableNow=True)
    elif trigger:
        writer = writer.trigger(processingTime=trigger)
    return writer.start()


def run_to_end(
    df: DataFrame, sink: str, checkpoint: str, path: str, mode: str = "complete", partition_by=None
) -> StreamingQuery:
    """Process everything available now, from the checkpoint's position, then stop."""
    query = start_stream(
        df, sink=sink, mode=mode, checkpoint=checkpoint, path=path, trigger="availableNow", partition_by=partition_by
    )
    query.awaitTermination()
    return query


def run_one_trigger_then_stop(df: DataFrame, sink: str, checkpoint: str, path: str, mode: str = "complete") -> int:
    """Start the query, wait until it has committed at least one trigger with data, then stop it.

    Returns the id of the last committed batch.
    """
    query = start_stream(df, sink=sink, mode=mode, checkpoint=checkpoint, path=path, trigger="1 second")
    try:
        while query.isActive:
            if query.exception() is not None:
                raise query.exception()
            progress = [p for p in query.recentProgress if p.get("numInputRows", 0) > 0]
            if progress:
                return int(progress[-1]["batchId"])
            time.sleep(0.2)
        raise query.exception() or RuntimeError("the query ended before it committed a trigger")
    finally:
        query.stop()
