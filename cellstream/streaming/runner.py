"""Running micro-batch queries with checkpoints.

Every job keeps its progress in its own checkpoint folder: on restart the
source resumes where the last committed batch ended and a batch that failed
is replayed under the same batch id.  Sinks write per batch id, so a replay
overwrites instead of adding.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

# Fixed batch interval of the capped ingest jobs.
DEFAULT_INTERVAL = "5 seconds"

BatchFn = Callable[[DataFrame, int], None]
# Optional observer called as hook(stage, batch_id) at "start", "output" and
# "end" of every batch; raising from it aborts the batch, which is then
# replayed on restart.  Recovery drills use it to stop a job at any point.
Hook = Callable[[str, int], None] | None


def start(stream: DataFrame, checkpoint: str, batch_fn: BatchFn, trigger: str | None = None,
          output_mode: str = "append", name: str | None = None) -> StreamingQuery:
    """Start ``stream`` with ``batch_fn`` run on every micro-batch.

    ``trigger`` is a processing-time interval such as ``"5 seconds"``, or None
    to drain what is available now (respecting per-batch limits) and stop.
    """
    writer = (stream.writeStream.outputMode(output_mode)
              .option("checkpointLocation", checkpoint).foreachBatch(batch_fn))
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(availableNow=True) if trigger is None else writer.trigger(processingTime=trigger)
    return writer.start()


def run(stream: DataFrame, checkpoint: str, batch_fn: BatchFn, trigger: str | None = None,
        output_mode: str = "append", timeout_s: float | None = None, until_read: bool = False) -> StreamingQuery:
    """Start and wait: until drained for ``trigger=None``, else until ``timeout_s`` then stop
    (a live job with no timeout runs until stopped from elsewhere).  With ``until_read``
    a live job stops once it has processed all that its source holds."""
    query = start(stream, checkpoint, batch_fn, trigger, output_mode)
    if trigger is None:
        query.awaitTermination()
    elif until_read:
        try:
            query.processAllAvailable()
        finally:
            query.stop()
    else:
        query.awaitTermination(timeout_s)
        query.stop()
    if query.exception() is not None:
        raise query.exception()
    return query


def call(hook: Hook, stage: str, batch_id: int) -> None:
    if hook is not None:
        hook(stage, batch_id)
