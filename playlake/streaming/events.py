"""The streaming source for staged events, and the lateness threshold shared by the stateful jobs."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playlake import schemas
from playlake.functions import epoch
from playlake.plans.plays import plays
from playlake.sources.json_files import NO_FILE_AGE_LIMIT

# An event is on time if it is delivered on its UTC event date or at most this many days later.
GRACE_DAYS = 2

# When files are read in delivery order, an on-time event lags any earlier arrival by less than this many days.
WATERMARK_DAYS = GRACE_DAYS + 1


def read_events(
    spark: SparkSession, input_dir: str, max_batch_bytes: int | None = None
) -> DataFrame:
    """Stream staged events from the Parquet files in ``input_dir``, regardless of modification time."""
    options = {"maxBytesPerTrigger": max_batch_bytes} if max_batch_bytes else {}
    return (
        spark.readStream.schema(schemas.ACTIVITY_LOG)
        .options(**options, **NO_FILE_AGE_LIMIT)
        .parquet(input_dir)
    )


def is_on_time() -> Column:
    """Return a predicate for events delivered within the grace period.

    Lateness depends only on the row, so results are independent of micro-batch boundaries. Future-dated
    events are excluded too, so clock skew cannot advance the watermark past other events.
    """
    return (
        F.datediff("file_date", epoch.date("ts"))
        .between(0, GRACE_DAYS)
        .eqNullSafe(True)
    )


def filter_on_time_plays(events_df: DataFrame) -> DataFrame:
    return plays(events_df).where(is_on_time())


def deduplicate_stream(
    df: DataFrame, event_time_column: str, key_columns: Sequence[str] | None = None
) -> DataFrame:
    """Deduplicate across micro-batches on ``key_columns`` (default: all). State expires with the watermark.

    Unlike the batch version, streaming ``dropDuplicates`` shuffles every duplicate of a key to one task.
    Each Arrow batch is therefore deduplicated first, which needs no shuffle or state.
    """
    key_columns = list(key_columns or df.columns)

    def deduplicate_arrow_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed_keys = pa.table(batch.select(key_columns)).append_column(
                "_row", pa.array(np.arange(batch.num_rows))
            )
            first_rows = indexed_keys.group_by(
                key_columns, use_threads=False
            ).aggregate([("_row", "min")])
            yield batch.take(first_rows["_row_min"].combine_chunks())

    locally_deduplicated_df = df.mapInArrow(deduplicate_arrow_batches, df.schema)
    return locally_deduplicated_df.withWatermark(
        event_time_column, f"{WATERMARK_DAYS} days"
    ).dropDuplicates(key_columns)
