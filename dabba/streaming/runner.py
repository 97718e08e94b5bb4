"""Running streaming queries and idempotent micro-batch sinks."""

from __future__ import annotations

import threading
import time
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery


def batch_folder(root: str, batch_id: int) -> str:
    """Folder of one micro-batch below a sink root."""
    return f"{root.rstrip('/')}/batch_id={batch_id}"


def write_batch(df: DataFrame, root: str, batch_id: int, partition_by: tuple[str, ...] = ()) -> None:
    """Write one micro-batch to its own folder, replacing a partial earlier
    attempt of the same batch. A batch retried after a failure therefore
    leaves exactly one copy, which makes ``foreachBatch`` exactly-once."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(batch_folder(root, batch_id))


#: How many parts a query's state has; fixed when its checkpoint is made.
STATE_PARTITIONS = "spark.dabba.state.partitions"


def start(
    stream: DataFrame,
    checkpoint: str,
    on_batch: Callable[[DataFrame, int], None] | None = None,
    *,
    available_now: bool = True,
    processing_time: str = "1 second",
    output_mode: str = "append",
    name: str | None = None,
) -> StreamingQuery:
    """Start a query with a checkpoint: drain what is available and stop
    (``available_now``), or run continuously at ``processing_time``.

    Every micro-batch runs a task for each part of the state, however little it
    holds. So the number of parts is not that of batch shuffles, but the
    setting ``spark.dabba.state.partitions``, by default the cluster's cores."""
    writer = stream.writeStream.option("checkpointLocation", checkpoint).outputMode(output_mode)
    if name:
        writer = writer.queryName(name)
    if on_batch is not None:
        writer = writer.foreachBatch(on_batch)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    spark, shuffles = stream.sparkSession, "spark.sql.shuffle.partitions"
    batch = spark.conf.get(shuffles)
    spark.conf.set(shuffles, spark.conf.get(STATE_PARTITIONS, str(spark.sparkContext.defaultParallelism)))
    try:
        return writer.start()
    finally:
        spark.conf.set(shuffles, batch)


#: With this setting at ``true``, streaming jobs run on until ``STOP`` is set.
UNTIL_STOPPED = "spark.dabba.until.stopped"
#: Set (by a signal handler, say) to end continuous queries after the batch they are in.
STOP = threading.Event()


def runs_on(spark) -> bool:
    """Whether jobs run until stopped, rather than drain their input and stop."""
    return spark.conf.get(UNTIL_STOPPED, "false") == "true"


def finish(queries: list[StreamingQuery]) -> None:
    """Wait until all queries have ended; raise if one failed, and stop the others then.

    Once ``STOP`` is set, each query is stopped between two batches, so what was begun
    is written and committed. A batch that is cut off all the same is repeated by the
    next run.
    """
    try:
        while active := [q for q in queries if q.isActive]:
            if STOP.is_set():
                for q in active:
                    if not q.status["isTriggerActive"]:
                        q.stop()
                time.sleep(0.05)
            else:
                active[0].awaitTermination(1)
        for q in queries:
            if q.exception() is not None:
                raise q.exception()
    finally:
        for q in queries:
            q.stop()


def drain(stream: DataFrame, checkpoint: str, on_batch: Callable[[DataFrame, int], None], output_mode: str = "append") -> None:
    """Process everything available now, then stop, or run on until stopped (see ``UNTIL_STOPPED``)."""
    finish([start(stream, checkpoint, on_batch, available_now=not runs_on(stream.sparkSession), output_mode=output_mode)])
