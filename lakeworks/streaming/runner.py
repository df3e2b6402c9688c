"""Starting, draining and observing streaming queries.

Every query gets a name and its own checkpoint folder, so a restart resumes
from the saved offsets and state instead of reprocessing. Results land in
Parquet: append-mode results through the file sink (exactly once with the
checkpoint), complete-mode results through ``foreachBatch``, which rewrites
the table with the whole aggregate each trigger.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery


ROCKSDB_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


@contextmanager
def _state_settings(spark: SparkSession, partitions: int | None):
    """Settings for stateful queries started inside the block.

    Stateful queries fix their partition count and state store at the first
    start (both are kept in the checkpoint), so they are chosen here rather
    than per batch. State goes to RocksDB, which keeps it on local disk
    instead of the executor heap, so large state (every reading id of a
    complete-mode de-duplication) does not exhaust memory.
    """
    if partitions is None:
        yield
        return
    settings = {"spark.sql.shuffle.partitions": str(partitions), "spark.sql.streaming.stateStore.providerClass": ROCKSDB_STATE_STORE}
    old = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in old.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def start(
    df: DataFrame,
    name: str,
    checkpoint: str,
    mode: str,
    sink: str | Callable[[DataFrame, int], None],
    partition_by: Sequence[str] | None = None,
    trigger: dict | None = None,
    state_partitions: int | None = None,
    console_rows: int = 20,
    truncate: bool = False,
    progress_retention: int | None = None,
) -> StreamingQuery:
    """Start a named query with a checkpoint.

    ``sink`` is a Parquet folder (file sink, append mode), a
    ``foreachBatch`` function, or ``"console"`` to print each batch (for
    watching a query by eye; ``console_rows`` and ``truncate`` as in Spark).
    ``trigger`` defaults to draining what is available now and stopping.
    ``progress_retention`` keeps that many progress updates on the query
    (Spark keeps the last 100 by default).
    """
    writer = df.writeStream.queryName(name).outputMode(mode).option("checkpointLocation", checkpoint)
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    if callable(sink):
        writer = writer.foreachBatch(sink)
    elif sink == "console":
        writer = writer.format("console").option("numRows", str(console_rows)).option("truncate", str(truncate).lower())
    else:
        writer = writer.format("parquet").option("path", sink)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
    spark = df.sparkSession
    with _state_settings(spark, state_partitions):
        if progress_retention is None:
            return writer.start()
        key = "spark.sql.streaming.numRecentProgressUpdates"
        old = spark.conf.get(key, None)
        spark.conf.set(key, str(progress_retention))
        try:
            return writer.start()
        finally:
            if old is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, old)


def drain(query: StreamingQuery) -> StreamingQuery:
    """Wait until the query has processed everything available, then stop it."""
    query.processAllAvailable()
    query.stop()
    query.awaitTermination()
    return query


def run_available(
    df: DataFrame,
    name: str,
    checkpoint: str,
    mode: str,
    sink: str | Callable[[DataFrame, int], None],
    partition_by: Sequence[str] | None = None,
    state_partitions: int | None = None,
    progress_retention: int | None = None,
) -> StreamingQuery:
    """Process all input available now in micro-batches, then stop; failures are raised."""
    query = start(df, name, checkpoint, mode, sink, partition_by, None, state_partitions, progress_retention=progress_retention)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query


def data_batches(query: StreamingQuery) -> list[tuple[int, int]]:
    """``(batch_id, input_rows)`` of the micro-batches that read data, from the query's progress.

    Covers the progress updates the query kept (see ``progress_retention``).
    """
    seen = {}
    for p in query.recentProgress:
        rows = int(p.get("numInputRows", 0)) if isinstance(p, dict) else int(p.numInputRows)
        batch = int(p.get("batchId")) if isinstance(p, dict) else int(p.batchId)
        if rows > 0:
            seen[batch] = rows
    return sorted(seen.items())


def dropped_by_watermark(query: StreamingQuery) -> int:
    """Rows dropped as late by the query's stateful operators, over its recent progress."""
    total = 0
    for p in query.recentProgress:
        ops = p.get("stateOperators", []) if isinstance(p, dict) else p.stateOperators
        for op in ops:
            total += int(op.get("numRowsDroppedByWatermark", 0) if isinstance(op, dict) else op.numRowsDroppedByWatermark)
    return total
