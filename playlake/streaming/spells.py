"""Sessionize plays into listening spells: runs of a user's plays with no gap longer than 30 minutes.

Spark's session windows cannot emit an open session without keeping the full history in
state, and they shuffle all of a user's events to one task. Instead, plays are pre-aggregated into one
fragment per user and 30-minute bucket, and the fragments are merged with the stored open spells.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playlake.functions import epoch
from playlake.operators.frames import digest, create_literal_df, union_all
from playlake.plans.plays import has_listener
from playlake.storage.tables import Table
from playlake.streaming.events import (
    WATERMARK_DAYS,
    deduplicate_stream,
    filter_on_time_plays,
)
from playlake.streaming.runner import Job, create_foreach_batch_writer

INACTIVITY_GAP_MS = 30 * epoch.MINUTE_MS

# ``closed_by`` holds the ID of the batch that finalized a spell, or this sentinel while it can still change.
STILL_OPEN = -1


def spells_table(path: str) -> Table:
    schema = "user_id string, first_time timestamp, last_time timestamp, plays bigint, closed_by bigint"
    return Table(path, schema, ("closed_by",))


def track_spells(events: DataFrame, table: Table) -> Job:
    """Build a job that maintains each user's open and closed spells. A batch reads and rewrites only the open ones."""
    user_plays = filter_on_time_plays(events).where(has_listener())
    play_times = user_plays.select(
        F.col("userid").alias("user_id"),
        epoch.epoch_ms_to_timestamp("ts").alias("played_at"),
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession

        def build_updated_spells() -> DataFrame:
            max_event_time_ms = batch_df.agg(F.unix_millis(F.max("played_at"))).first()[
                0
            ]
            is_closed = (
                F.unix_millis("last_time") + INACTIVITY_GAP_MS
                < max_event_time_ms - WATERMARK_DAYS * epoch.DAY_MS
            )
            open_spells = table.read_touched(
                create_literal_df(spark, [(STILL_OPEN,)], "closed_by bigint")
            )
            merged_spells = _merge_fragments(
                union_all([open_spells, _build_fragments(batch_df)])
            )
            return merged_spells.withColumn(
                "closed_by",
                F.when(is_closed, batch_id).otherwise(STILL_OPEN).cast("long"),
            )

        # Plays are added to stored counts, so a change ID is needed to keep batch retries idempotent.
        table.revise(
            spark,
            build_updated_spells,
            change_id=f"{batch_id}-{digest(batch_df).fingerprint}",
        )

    return {
        "spells": create_foreach_batch_writer(
            deduplicate_stream(play_times, "played_at"), "append", write_batch
        )
    }


def _build_fragments(play_times: DataFrame) -> DataFrame:
    """Aggregate plays per user and gap-sized time bucket. Such plays always share a spell, so no sort is needed."""
    period = epoch.period(F.unix_millis("played_at"), INACTIVITY_GAP_MS).alias("period")
    return play_times.groupBy("user_id", period).agg(
        F.min("played_at").alias("first_time"),
        F.max("played_at").alias("last_time"),
        F.count("*").alias("plays"),
    )


def _merge_fragments(fragments: DataFrame) -> DataFrame:
    user_window = Window.partitionBy("user_id").orderBy("first_time")
    previous_end = F.max("last_time").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    starts_new_spell = (
        F.unix_millis("first_time") - F.unix_millis(previous_end) > INACTIVITY_GAP_MS
    )
    return (
        fragments.withColumn("after_silence", starts_new_spell)
        .withColumn("spell", F.count_if("after_silence").over(user_window))
        .groupBy("user_id", "spell")
        .agg(
            F.min("first_time").alias("first_time"),
            F.max("last_time").alias("last_time"),
            F.sum("plays").alias("plays"),
        )
    )
