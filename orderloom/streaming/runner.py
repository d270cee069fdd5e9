"""Exactly-once writes of streaming micro-batches to a warehouse."""

from __future__ import annotations

from collections.abc import Callable
from threading import Lock

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from orderloom.sources.scratch import scratch_block
from orderloom.sources.warehouse import Warehouse

# A warehouse supports one writer at a time, so streams that write to the same one share a lock.
_warehouse_locks: dict[str, Lock] = {}


def start_stream(
    warehouse: Warehouse,
    name: str,
    stream_df: DataFrame,
    job: Callable[[Warehouse, DataFrame], object],
    every: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a streaming query that runs `job` on each micro-batch.

    `every` is the trigger interval, such as '1 minute'. If it is None, the query processes all
    available data and stops.

    The checkpoint is stored in the warehouse under `name`, so a restarted query resumes from it.
    Each batch ID is committed together with the batch's changes. If the query stops after that
    commit but before Spark checkpoints it, Spark replays the micro-batch and `job` is skipped.
    """
    sink = warehouse.latest()
    write_lock = _warehouse_locks.setdefault(warehouse.root, Lock())

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with write_lock, scratch_block(sink.spark):
            job_ran = sink.once(f"stream/{name}", lambda: job(sink, batch_df), batch_id)
        if not job_ran:
            # Stateful operators commit their state only when their output is consumed.
            batch_df.write.format("noop").mode("append").save()

    writer = stream_df.writeStream.foreachBatch(process_batch).outputMode(output_mode)
    writer = writer.option("checkpointLocation", f"{warehouse.root}/_streams/{name}")
    if every is None:
        return writer.trigger(availableNow=True).start()
    return writer.trigger(processingTime=every).start()
