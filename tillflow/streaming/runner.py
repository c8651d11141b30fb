"""Start streaming queries and await their termination."""

import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillflow.session import default_settings, task_count
from tillflow.sinks.warehouse import Table

log = logging.getLogger(__name__)

_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Merge a high-volume visitor's events into sessions within each task, before the shuffle.
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
}
# Opt-in settings for trial runs with checkpoints on local disk. They disable Spark's checkpoint checksums
# and replace its default rename mechanism, which dominate the runtime of small micro-batches on local disk.
LOCAL_DISK_SETTINGS = {
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}


@dataclass(frozen=True)
class StreamRun:
    """Checkpoint location and trigger interval for a streaming query.

    With an ``interval`` such as ``"10 seconds"``, the query runs until it is stopped. Without one, it
    processes the available data and terminates; restarting it resumes from the checkpoint.
    """

    checkpoint: str
    interval: str | None = None

    def branch(self, name: str) -> "StreamRun":
        """Return a run with its own checkpoint subdirectory, for one query of a multi-query job."""
        return StreamRun(f"{self.checkpoint}/{name}", self.interval)


def start_foreach_batch(
    stream: DataFrame,
    run: StreamRun,
    write_batch: Callable[[DataFrame, str], object],
    mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls ``write_batch(batch_df, batch_name)`` for every micro-batch.

    After a failure, the last batch is replayed with the same rows and name. Batch names are
    otherwise unique, even across checkpoints.
    """
    spark = stream.sparkSession

    def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        write_batch(batch_df, f"{query_id}-{batch_id:010d}")

    writer = (
        stream.writeStream.outputMode(mode)
        .foreachBatch(handle_batch)
        .option("checkpointLocation", run.checkpoint)
    )
    writer = (
        writer.trigger(processingTime=run.interval)
        if run.interval
        else writer.trigger(availableNow=True)
    )
    settings = {
        **_STATE_STORE_SETTINGS,
        "spark.sql.shuffle.partitions": str(task_count(spark)),
    }
    with default_settings(spark, settings):
        return writer.start()


def upsert_changes(
    aggregate_df: DataFrame, table: Table, run: StreamRun
) -> StreamingQuery:
    """Keep ``table`` in sync with a streaming aggregate by upserting the groups updated in each batch."""
    return start_foreach_batch(
        aggregate_df, run, lambda updates_df, _: table.upsert(updates_df), mode="update"
    )


def await_queries(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error.

    Logs the number of late rows dropped by each query's watermark.
    """
    last_reported = dict.fromkeys(queries, "")
    try:
        while last_reported:
            for query in list(last_reported):
                terminated = query.awaitTermination(1)
                last_reported[query] = _log_late_rows(query, last_reported[query])
                if terminated:
                    del last_reported[query]
    finally:
        for query in queries:
            query.stop()


def _log_late_rows(query: StreamingQuery, since: str) -> str:
    """Log late-row counts for batches started after ISO timestamp ``since``; return the latest batch's timestamp."""
    last_progress = query.lastProgress
    if last_progress is None or last_progress.timestamp == since:
        return since
    for progress in query.recentProgress:
        late_count = sum(
            operator.numRowsDroppedByWatermark for operator in progress.stateOperators
        )
        if late_count and since < progress.timestamp <= last_progress.timestamp:
            log.warning(
                "query %s, batch %d: %d rows came too late to count",
                query.id,
                progress.batchId,
                late_count,
            )
    return last_progress.timestamp
