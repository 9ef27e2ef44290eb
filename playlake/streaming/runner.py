"""Run streaming jobs and replay historical logs through them.

A job is a mapping from output names to unstarted stream writers. The runner gives each writer a
checkpoint directory, from which it resumes on the next run.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping
from contextlib import nullcontext

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from playlake import schemas
from playlake.operators.frames import cached, get_shuffle_partitions
from playlake.session import configured
from playlake.storage.tables import Table
from playlake.storage.workspace import new_scratch_path, scratch_scope
from playlake.streaming.events import WATERMARK_DAYS, read_events

Job = Mapping[str, DataStreamWriter]

_POLL_SECONDS = 5

_REPLAY_ROWS_PER_TASK = 250_000

# Up to this many replay chunks each scan the full log. Beyond that, partitioning it by day first is cheaper.
_DIRECT_PARTS = 4


class OutOfOrderError(Exception):
    """A file arrived so far out of order that the watermark dropped its rows."""


def create_foreach_batch_writer(
    stream_df: DataFrame,
    output_mode: str,
    write_batch: Callable[[DataFrame, int], None],
    cache: bool = True,
) -> DataStreamWriter:
    """Create a writer that calls ``write_batch`` with each non-empty micro-batch and its batch ID.

    The batch is cached and fully evaluated first, so state is updated exactly once no matter how
    often ``write_batch`` reads it. Stateless streams that read each batch once can disable ``cache``.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df) if cache else nullcontext(), scratch_scope():
            has_rows = batch_df.count() > 0 if cache else not batch_df.isEmpty()
            if has_rows:
                write_batch(batch_df, batch_id)

    return stream_df.writeStream.outputMode(output_mode).foreachBatch(process_batch)


def run(job: Job, checkpoint_dir: str, trigger_interval: str | None = None) -> None:
    """Process all available data and stop, or keep running if ``trigger_interval`` (e.g. "5 minutes") is set.

    Raises ``OutOfOrderError`` if the watermark drops any rows.
    """
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    active_queries = []
    try:
        for name, writer in job.items():
            active_queries.append(
                writer.option("checkpointLocation", f"{checkpoint_dir}/{name}")
                .trigger(**trigger)
                .start()
            )
        while active_queries:
            active_queries = [
                query for query in active_queries if not _has_terminated(query)
            ]
    finally:
        for query in active_queries:
            query.stop()


def _has_terminated(query: StreamingQuery) -> bool:
    terminated = query.awaitTermination(_POLL_SECONDS)
    for progress in query.recentProgress:
        if any(state.numRowsDroppedByWatermark for state in progress.stateOperators):
            raise OutOfOrderError(
                f"Batch {progress.batchId} held on-time plays from more than {WATERMARK_DAYS} days before the newest."
                " They are not counted; replay the inbox into a new output and checkpoint to include them."
            )
    return terminated


def replay(
    log: DataFrame, job_factory: Callable[[DataFrame], Job], min_parts: int = 2
) -> None:
    """Replay a stored log in chunks of consecutive delivery days, resuming from the checkpoint for each chunk.

    All keys of a batch stay in state until it completes, so a large log is split into more chunks, down to
    single days. Each state partition writes files in every batch, so a small log uses fewer partitions.
    """
    spark = log.sparkSession
    daily_counts = sorted(log.groupBy("file_date").count().collect())
    total_tasks = math.ceil(
        sum(row_count for _, row_count in daily_counts) / _REPLAY_ROWS_PER_TASK
    )
    num_partitions = min(
        get_shuffle_partitions(log),
        max(total_tasks, spark.sparkContext.defaultParallelism),
    )
    days_per_chunk = max(
        1,
        math.ceil(
            len(daily_counts) / max(min_parts, math.ceil(total_tasks / num_partitions))
        ),
    )
    settings = {
        "spark.sql.shuffle.partitions": str(num_partitions),
        # No job waits for the watermark to emit output, and the next chunk evicts old state anyway.
        "spark.sql.streaming.noDataMicroBatches.enabled": "false",
    }

    scratch_dir = new_scratch_path(spark, "replay")
    if len(daily_counts) > _DIRECT_PARTS * days_per_chunk:
        partitioned_log = Table(
            f"{scratch_dir}/days", schemas.ACTIVITY_LOG, ("file_date",)
        )
        partitioned_log.write_new(log)
        log = partitioned_log.read(spark)
    inbox = Table(f"{scratch_dir}/inbox", schemas.ACTIVITY_LOG)
    inbox.create(spark)
    writers = job_factory(read_events(spark, inbox.path))
    for start in range(0, len(daily_counts), days_per_chunk):
        chunk = daily_counts[start : start + days_per_chunk]
        inbox.append(
            log.where(
                F.col("file_date").between(chunk[0].file_date, chunk[-1].file_date)
            )
        )
        with configured(spark, settings):
            run(writers, f"{scratch_dir}/checkpoint")
