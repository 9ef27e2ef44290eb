"""Traffic reports: play volume and concurrency over time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playlake.functions import epoch
from playlake.operators.sequences import with_running_total
from playlake.plans.plays import (
    MAX_SONG_SECONDS,
    PLAY_KEY,
    SESSION_KEY,
    count_listeners,
    has_listener,
    filter_dated_plays,
)

# Bits set in the ``rolled_up`` grouping ID when a subtotal aggregates over the corresponding column.
MONTH_ROLLED_UP = 4
LEVEL_ROLLED_UP = 2
GENDER_ROLLED_UP = 1


def by_weekday_and_hour(log: DataFrame) -> DataFrame:
    """Count plays and listeners by subscription level, weekday and hour."""
    return (
        filter_dated_plays(log)
        .select(*PLAY_KEY, "level")
        .distinct()
        .groupBy(
            "level",
            epoch.weekday("ts").alias("weekday"),
            epoch.hour("ts").alias("hour"),
        )
        .agg(F.count("*").alias("plays"), count_listeners())
        .withColumn(
            "play_share",
            F.col("plays") / F.sum("plays").over(Window.partitionBy("level")),
        )
    )


def rollup(log: DataFrame) -> DataFrame:
    """Count distinct plays, sessions and listeners for every grouping set of month, level and gender.

    A plain ``cube`` with three distinct counts expands each play into 24 rows. Instead, plays are pre-aggregated
    per session; only those counts are expanded into grouping sets, then summed per user and per group.
    """

    def build_group_keys(dimensions: Column) -> Column:
        def build_group_key(grouping_id: int) -> Column:
            level = (
                F.lit(None).cast("string")
                if grouping_id & LEVEL_ROLLED_UP
                else dimensions["level"]
            )
            gender = (
                F.lit(None).cast("string")
                if grouping_id & GENDER_ROLLED_UP
                else dimensions["gender"]
            )
            return F.struct(
                F.lit(grouping_id).alias("rolled_up"),
                level.alias("level"),
                gender.alias("gender"),
            )

        return F.array(*map(build_group_key, range(MONTH_ROLLED_UP)))

    # The collected set stays small: it holds only the (level, gender) pairs logged for a single play.
    plays = (
        filter_dated_plays(log)
        .groupBy(*PLAY_KEY)
        .agg(F.collect_set(F.struct("level", "gender")).alias("labels"))
    )
    play_counts = plays.groupBy(
        *SESSION_KEY, epoch.month_start("ts").alias("month_start"), "labels"
    ).count()
    group_cols = ["rolled_up", "month_start", "level", "gender"]
    monthly = play_counts.select(
        "*",
        F.inline(F.array_distinct(F.flatten(F.transform("labels", build_group_keys)))),
    )
    with_month_rollup = (
        monthly.withColumn("months", F.explode(F.lit([0, MONTH_ROLLED_UP])))
        .withColumn("rolled_up", F.col("rolled_up") + F.col("months"))
        .withColumn("month_start", F.when(F.col("months") == 0, F.col("month_start")))
    )
    return (
        with_month_rollup.groupBy(*group_cols, *SESSION_KEY)
        .agg(F.sum("count").alias("plays"))
        .groupBy(*group_cols, "userid")
        .agg(F.sum("plays").alias("plays"), F.count("*").alias("sessions"))
        .groupBy(*group_cols)
        .agg(
            F.sum("plays").alias("plays"),
            F.sum("sessions").alias("sessions"),
            F.count_if(has_listener()).alias("listeners"),
        )
    )


def daily_peaks(log: DataFrame) -> DataFrame:
    """Return each day's play count, peak concurrency and the time the peak was first reached.

    Uses a sweep line: a running sum over start and end events, bucketed by minute. A play that spans
    midnight gets an extra +1 event at 00:00, so that each day can be processed independently.
    """
    play_intervals = (
        filter_dated_plays(log)
        .where(F.col("length").between(1, MAX_SONG_SECONDS))
        .groupBy(*PLAY_KEY)
        .agg((F.col("ts") + F.floor(F.max("length")) * epoch.SECOND_MS).alias("end"))
    )

    def make_event(ts: Column, delta: int, start_count: int) -> Column:
        return F.struct(
            ts.alias("at"),
            F.lit(delta).alias("change"),
            F.lit(start_count).alias("starts"),
        )

    midnight = epoch.period_start("ts", epoch.DAY_MS) + epoch.DAY_MS
    start = make_event(F.col("ts"), 1, 1)
    end = make_event(F.col("end"), -1, 0)
    events = F.when(F.col("end") < midnight, F.array(start, end)).otherwise(
        F.array(start, make_event(midnight, 1, 0), end)
    )
    deltas_by_ts = (
        play_intervals.select(F.inline(events))
        .groupBy("at")
        .agg(F.sum("change").alias("change"), F.sum("starts").alias("starts"))
        .withColumns(
            {
                "play_date": epoch.date("at"),
                "minute": epoch.period("at", epoch.MINUTE_MS),
            }
        )
    )
    return (
        with_running_total(
            deltas_by_ts, ["play_date"], "minute", ["at"], "change", "load"
        )
        .where(F.col("starts") > 0)
        .groupBy("play_date")
        .agg(
            F.sum("starts").alias("plays"),
            F.max("load").alias("peak"),
            epoch.epoch_ms_to_timestamp(
                F.min_by("at", F.struct(-F.col("load"), "at"))
            ).alias("peak_time"),
        )
    )
