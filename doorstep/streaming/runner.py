"""Helpers for running streaming queries and deduplicating rows across micro-batches."""

import logging
import time
import uuid
from collections.abc import Callable
from threading import Event

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery, StreamingQueryListener

from doorstep.operators.latest import once_per
from doorstep.sources.batch_tables import BatchTable
from doorstep.sources.folders import matching
from doorstep.workspace import materialize

log = logging.getLogger(__name__)

# Polling interval for new files, and timeout for the final batch report.
_POLL_SECONDS = 2
_REPORT_SECONDS = 10

BatchCallback = Callable[[dict], None]


def run_available_now(
    stream: DataFrame,
    checkpoint_dir: str,
    process_batch: Callable[[DataFrame, int], None],
) -> None:
    """Call ``process_batch`` with each available micro-batch and its id, then stop.

    The last batch may be replayed after a restart, so ``process_batch`` must be idempotent.
    """
    query = (
        stream.writeStream.option("checkpointLocation", checkpoint_dir)
        .foreachBatch(process_batch)
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def log_batch(report: dict) -> None:
    """Log the metrics that ``run_until_stopped`` reports for a committed batch."""
    log.info(
        "Batch %(batch_id)d: %(saved)d saved, %(failed)d failed, in %(seconds).1f s",
        report,
    )


def run_until_stopped(
    stream: DataFrame,
    folder: str,
    process_batch: Callable[[DataFrame, int], DataFrame],
    stop_file: str | None = None,
    on_batch: BatchCallback = log_batch,
) -> None:
    """Run a stream like ``run_available_now``, but poll for new files until ``stop_file`` exists.

    Without a ``stop_file``, stop as soon as there is no new data. ``process_batch`` must return one
    row with the batch's ``saved`` and ``failed`` counts. These are written to ``batch_counts_table``
    and passed to ``on_batch`` once Spark has committed the batch.
    """
    spark = stream.sparkSession
    query_name = f"doorstep-{uuid.uuid4().hex}"
    listener = _BatchListener(query_name, on_batch)

    def process_and_record_counts(batch_df: DataFrame, batch_id: int) -> None:
        counts = {"batch_id": batch_id} | process_batch(
            batch_df, batch_id
        ).first().asDict()
        count_cols = (
            F.lit(count).cast("bigint").alias(label) for label, count in counts.items()
        )
        batch_counts_table(spark, folder).add(
            spark.range(0, 1, 1, 1).select(*count_cols), batch_id
        )
        listener.unreported[batch_id] = counts

    writer = (
        stream.writeStream.queryName(query_name)
        .option("checkpointLocation", f"{folder}/checkpoint")
        .foreachBatch(process_and_record_counts)
        .trigger(processingTime=f"{_POLL_SECONDS if stop_file else 0} seconds")
    )
    spark.streams.addListener(listener)
    try:
        _await_stop(writer.start(), spark, stop_file)
        listener.ended.wait(_REPORT_SECONDS)
    finally:
        spark.streams.removeListener(listener)


def batch_counts_table(spark: SparkSession, folder: str) -> BatchTable:
    """Return the table where ``run_until_stopped`` writes one row of counts per batch."""
    return BatchTable(
        spark, f"{folder}/batches", "batch_id bigint, saved bigint, failed bigint"
    )


def deduplicate_across_batches(
    batch_df: DataFrame, batch_id: int, path: str, keys: list[str]
) -> DataFrame:
    """Return one row per key not seen in earlier batches. A replayed batch returns the same keys.

    New keys are added to the indexed table at ``path``, so lookup cost scales with the batch size,
    not the number of stored keys. The first key column must be a bigint, and no key may be null.
    """
    seen_keys_table = BatchTable(
        batch_df.sparkSession,
        path,
        batch_df.select(keys).schema.toDDL(),
        indexed_by=keys,
    )
    deduplicated_df = materialize(once_per(batch_df, keys))
    new_rows = deduplicated_df.join(
        seen_keys_table.find(deduplicated_df, before=batch_id), keys, "left_anti"
    )
    seen_keys_table.add(new_rows, batch_id)
    return new_rows


def _await_stop(
    query: StreamingQuery, spark: SparkSession, stop_file: str | None
) -> None:
    """Wait for the stop condition and any in-flight batch, then stop the query."""

    def get_last_batch_id() -> int | None:
        return progress.batchId if (progress := query.lastProgress) else None

    try:
        if not stop_file:
            query.processAllAvailable()
            return
        while not (query.awaitTermination(_POLL_SECONDS) or matching(spark, stop_file)):
            log.debug("%s", query.status["message"])
        last_batch_id = get_last_batch_id()
        while (
            query.isActive
            and query.status["isTriggerActive"]
            and get_last_batch_id() == last_batch_id
        ):
            time.sleep(0.1)
        if error := query.exception():
            raise error
    finally:
        query.stop()


class _BatchListener(StreamingQueryListener):
    """A listener that reports one query's batch counts after Spark commits each batch."""

    def __init__(self, name: str, on_batch: BatchCallback):
        self.unreported, self.ended = {}, Event()
        self._name = name
        self._on_batch = on_batch
        self._run_id = None

    def onQueryStarted(self, event) -> None:
        if event.name == self._name:
            self._run_id = event.runId

    def onQueryProgress(self, event) -> None:
        progress = event.progress
        if progress.runId == self._run_id and progress.batchId in self.unreported:
            seconds = progress.batchDuration / 1000
            self._on_batch(self.unreported.pop(progress.batchId) | {"seconds": seconds})

    def onQueryTerminated(self, event) -> None:
        if event.runId == self._run_id:
            self.ended.set()
