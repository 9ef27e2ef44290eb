"""Streaming counts over event-time windows.

The tables include windows that are still open. Counts only increase, so keeping the maximum of the
existing and new count is correct even when a micro-batch is replayed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlake.functions import epoch
from playlake.lake.layout import MONTH_PARTITION_COLUMNS
from playlake.operators.frames import create_literal_df, union_all
from playlake.operators.ranking import top_per_group
from playlake.plans.plays import (
    PLAY_KEY,
    TRACK_KEY,
    deduplicate_track_plays,
    has_listener,
    has_track,
    with_year_and_month,
)
from playlake.storage.tables import Table
from playlake.streaming.events import deduplicate_stream, filter_on_time_plays
from playlake.streaming.runner import Job, create_foreach_batch_writer

# Sliding windows start at every slot boundary and span _SLOTS_PER_WINDOW slots.
_SLOT_MS = 6 * epoch.HOUR_MS
_SLOTS_PER_WINDOW = 4


def hourly_table(path: str) -> Table:
    return Table(
        path,
        "hour_start timestamp, plays bigint, listeners bigint, year int, month int",
        MONTH_PARTITION_COLUMNS,
    )


def count_hourly_plays(events_df: DataFrame, table: Table) -> Job:
    """Maintain exact hourly counts of distinct plays and listeners.

    Each play expands to two rows: a play key, and a listener key with null timestamp and session.
    After deduplicating these rows, both distinct counts reduce to plain counts.
    """
    play_fields = F.struct("ts", "sessionid")
    keys_df = filter_on_time_plays(events_df).select(
        epoch.epoch_ms_to_timestamp(epoch.period_start("ts", epoch.HOUR_MS)).alias(
            "hour_start"
        ),
        "userid",
        F.inline(F.array(play_fields, F.lit(None))),
    )
    counts_df = (
        deduplicate_stream(keys_df, "hour_start")
        .groupBy("hour_start")
        .agg(
            F.count("ts").alias("plays"),
            F.count_if(F.col("ts").isNull() & has_listener()).alias("listeners"),
        )
    )

    def write_batch(batch_df: DataFrame, _batch_id: int) -> None:
        table.upsert(batch_df, ["hour_start"], [F.desc("plays")])

    return {
        "hourly_plays": create_foreach_batch_writer(
            with_year_and_month(counts_df, "hour_start"), "update", write_batch
        )
    }


def trending_table(path: str) -> Table:
    schema = "window_start timestamp, place int, song string, artist string, plays bigint, year int, month int"
    return Table(path, schema, MONTH_PARTITION_COLUMNS)


def chart_trending_songs(events_df: DataFrame, table: Table, places: int = 10) -> Job:
    """Maintain the most played tracks for 24-hour sliding windows starting at 00, 06, 12 and 18 UTC.

    Each play would need up to five entries in the state store, so plays are instead stored in an adjacent
    table partitioned by date, whose old partitions may be expired. Each micro-batch recomputes only the
    affected windows, reading only the partitions they cover, so files may arrive in any order.
    """
    schema = "ts bigint, userid string, sessionid bigint, song string, artist string, play_date date"
    history_table = Table(f"{table.path.rstrip('/')}.plays", schema, ("play_date",))
    slot = epoch.period("ts", _SLOT_MS)

    def write_batch(batch_df: DataFrame, _batch_id: int) -> None:
        spark = batch_df.sparkSession
        history_table.append(_with_play_date(batch_df))
        start_slots = {
            row[0] - offset
            for row in batch_df.select(slot).distinct().collect()
            for offset in range(_SLOTS_PER_WINDOW)
        }
        slots = {
            start + offset
            for start in start_slots
            for offset in range(_SLOTS_PER_WINDOW)
        }
        dates_df = _with_play_date(
            create_literal_df(
                spark, [(slot_index * _SLOT_MS,) for slot_index in slots], "ts bigint"
            )
        )
        counts_df = _count_plays_per_window(
            history_table.read_touched(dates_df).where(slot.isin(slots))
        ).where(F.col("start").isin(start_slots))
        affected_windows_df = _with_window_columns(
            create_literal_df(
                spark, [(start,) for start in start_slots], "start bigint"
            )
        )
        order_by = [F.desc("plays"), *TRACK_KEY]

        def merge_rankings() -> DataFrame:
            recomputed_df = _with_window_columns(
                top_per_group(counts_df, ["start"], order_by, places)
            )
            candidates_df = union_all(
                [table.read_touched(affected_windows_df), recomputed_df]
            )
            max_counts_df = candidates_df.groupBy(
                *MONTH_PARTITION_COLUMNS, "window_start", *TRACK_KEY
            ).agg(F.max("plays").alias("plays"))
            return top_per_group(max_counts_df, ["window_start"], order_by, places)

        table.revise(spark, merge_rankings)

    plays_df = (
        filter_on_time_plays(events_df).where(has_track()).select(*PLAY_KEY, *TRACK_KEY)
    )
    return {
        "trending_songs": create_foreach_batch_writer(plays_df, "append", write_batch)
    }


def _count_plays_per_window(plays_df: DataFrame) -> DataFrame:
    """Count distinct ``plays`` per track and sliding window, where ``start`` is the window's first slot."""
    slot_counts_df = (
        deduplicate_track_plays(plays_df)
        .groupBy(*TRACK_KEY, epoch.period("ts", _SLOT_MS).alias("slot"))
        .count()
    )
    start_slot = F.explode(
        F.array(*(F.col("slot") - offset for offset in range(_SLOTS_PER_WINDOW)))
    )
    # Pre-aggregation leaves one row per slot even for hot keys, and the rows exploded per window need no shuffle.
    exploded_df = slot_counts_df.repartition(*TRACK_KEY).withColumn("start", start_slot)
    return exploded_df.groupBy(*TRACK_KEY, "start").agg(F.sum("count").alias("plays"))


def _with_play_date(df: DataFrame) -> DataFrame:
    return df.withColumn("play_date", epoch.date("ts"))


def _with_window_columns(df: DataFrame) -> DataFrame:
    windowed_df = df.withColumn(
        "window_start", epoch.epoch_ms_to_timestamp(F.col("start") * _SLOT_MS)
    )
    return with_year_and_month(windowed_df, "window_start")
