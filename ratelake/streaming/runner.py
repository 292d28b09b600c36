"""Micro-batch execution: transform and write each non-empty batch, resuming from a checkpoint.

Each batch is handed to a ``process(batch, batch_id)`` callback. Sinks written by the callbacks in
this package are keyed by batch id and overwritten on replay, so Spark's at-least-once delivery of
a batch after a restart leaves every table unchanged.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery


def micro_batch(stream: DataFrame, process: Callable[[DataFrame, int], None], checkpoint: str,
                trigger: dict | None = None, name: str | None = None, wait: bool = True) -> StreamingQuery:
    """Run ``process`` on every non-empty micro-batch of ``stream``.

    ``trigger`` is passed to ``DataStreamWriter.trigger``; the default, ``availableNow``, processes
    everything available and stops, which suits scheduled runs. The batch is cached while the
    callback runs, since callbacks usually write more than one output from it.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        batch.persist()
        try:
            process(batch, batch_id)
        finally:
            batch.unpersist()

    writer = stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    query = writer.start()
    if wait:
        query.awaitTermination()
    return query


def run_aggregation(stream: DataFrame, checkpoint: str, sink: Callable[[DataFrame, int], None],
                    output_mode: str = "update", trigger: dict | None = None) -> StreamingQuery:
    """Run a streaming aggregation, passing each batch of changed result rows to ``sink``."""
    writer = (stream.writeStream.outputMode(output_mode).foreachBatch(sink)
              .option("checkpointLocation", checkpoint).trigger(**(trigger or {"availableNow": True})))
    query = writer.start()
    query.awaitTermination()
    return query
