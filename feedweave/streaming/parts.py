"""Streams whose micro-batches each write what they add to a result."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery


def write_parts(stream: DataFrame, reduce: Callable[[DataFrame], DataFrame], folder: str, checkpoint: str,
                mode: str = "append", available_now: bool = True) -> StreamingQuery:
    """Write ``reduce(micro-batch)`` to a folder named by the micro-batch.

    A micro-batch that runs again after a restart replaces its own folder, so
    nothing is lost or counted twice."""
    def each_batch(batch: DataFrame, batch_id: int) -> None:
        reduce(batch).write.mode("overwrite").parquet(f"{folder}/batch_id={batch_id}")

    writer = stream.writeStream.foreachBatch(each_batch).outputMode(mode).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
