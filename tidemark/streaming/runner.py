"""Run a batch function on every micro-batch of a stream.

The function receives the micro-batch as a DataFrame and its batch id, exactly
as ``foreachBatch`` gives them, so batch operators run unchanged on streams.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery


def per_batch(stream: DataFrame, fn: Callable[[DataFrame, int], None], checkpoint: str,
              interval_seconds: float | None = None, available_now: bool = False,
              query_name: str | None = None) -> StreamingQuery:
    """Start ``fn`` on each micro-batch at a fixed trigger interval.

    ``available_now`` processes everything available at start in bounded
    micro-batches and then stops; otherwise the query runs until stopped,
    firing every ``interval_seconds``.  Progress is kept in ``checkpoint``:
    a restart on the same folder resumes after the last completed batch.
    """
    writer = stream.writeStream.foreachBatch(fn).option("checkpointLocation", checkpoint)
    if query_name:
        writer = writer.queryName(query_name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif interval_seconds:
        writer = writer.trigger(processingTime=f"{interval_seconds} seconds")
    return writer.start()


def run_to_end(query: StreamingQuery) -> StreamingQuery:
    """Wait for a bounded query to finish; re-raise its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query
