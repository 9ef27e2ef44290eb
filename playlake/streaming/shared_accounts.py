"""Detect accounts with near-simultaneous plays from two locations.

A play is flagged if, at most five minutes earlier, the user had a play in a different session and
location. A stream-stream join would pair every play of a busy account with all nearby plays.
This module avoids the pairwise join by computing running counts over time buckets of a few seconds.

Both tables are append-only and partitioned by day. A batch reads only the partitions it touches, so
its cost does not grow with the stream's history, and files may arrive in any order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlake.functions import epoch
from playlake.functions.text import is_non_empty
from playlake.operators.joins import lookup
from playlake.operators.sequences import with_running_total
from playlake.plans.plays import has_listener
from playlake.storage.tables import Table
from playlake.storage.workspace import materialize
from playlake.streaming.events import filter_on_time_plays
from playlake.streaming.runner import Job, create_foreach_batch_writer

OVERLAP_MS = 5 * epoch.MINUTE_MS

_TIME_BUCKET_MS = 10 * epoch.SECOND_MS

_PLAY_COLUMNS = ["user_id", "ts", "session_id", "location"]


def located_plays_table(path: str) -> Table:
    """Define a table of flagged plays or of plays seen so far. Old partitions of the latter may be expired."""
    return Table(
        path,
        "user_id string, ts bigint, session_id bigint, location string, play_date date",
        ("play_date",),
    )


def count_daily_flags(flagged_plays: DataFrame) -> DataFrame:
    """Count flagged plays per user and UTC day."""
    return flagged_plays.groupBy("user_id", "play_date").agg(
        F.count("*").alias("flagged_plays")
    )


def flag_shared_accounts(events: DataFrame, flags_table: Table, seen: Table) -> Job:
    """Build a job that flags plays incrementally, evaluating each batch together with stored plays close in time."""
    valid_plays = filter_on_time_plays(events).where(
        has_listener() & is_non_empty("location") & F.col("sessionid").isNotNull()
    )

    def write_batch(batch_df: DataFrame, _batch_id: int) -> None:
        period = epoch.period("ts", OVERLAP_MS).alias("period")
        shifted_ts = F.explode(
            F.array(*(F.col("ts") + offset * OVERLAP_MS for offset in (-1, 0, 1)))
        )
        lookup_keys = batch_df.select("user_id", shifted_ts.alias("ts"))
        stored_plays = seen.read_touched(_with_play_date(lookup_keys)).select(
            *_PLAY_COLUMNS, period
        )
        nearby_plays = lookup(
            stored_plays,
            lookup_keys.select("user_id", period).distinct(),
            ["user_id", "period"],
            "left_semi",
        )
        _append_new_plays(
            flags_table,
            materialize(
                find_overlapping_plays(
                    materialize(
                        nearby_plays.select(*_PLAY_COLUMNS).union(batch_df).distinct()
                    )
                )
            ),
        )
        _append_new_plays(seen, batch_df.distinct())

    located_plays = valid_plays.select("userid", "ts", "sessionid", "location").toDF(
        *_PLAY_COLUMNS
    )
    return {
        "shared_accounts": create_foreach_batch_writer(
            located_plays, "append", write_batch
        )
    }


def find_overlapping_plays(plays: DataFrame) -> DataFrame:
    """Return plays whose user recently played in a different session and location. Input must be deduplicated.

    Overlaps are counted by inclusion-exclusion: the user's recent plays, minus those in the same session, minus
    those at the same location, plus those sharing both. Each term is a running count over a sliding window.
    """

    def make_term(sign: int, *match_columns: str) -> Column:
        key_columns = (
            F.when(F.lit(name in match_columns), F.col(name)).alias(f"same_{name}")
            for name in ("session_id", "location")
        )
        return F.struct(F.lit(sign).alias("sign"), *key_columns)

    def make_sweep_event(offset_ms: int, delta: int) -> Column:
        return F.struct(
            (F.col("ts") + offset_ms).alias("at"), F.lit(delta).alias("change")
        )

    terms = F.array(
        make_term(1),
        make_term(-1, "session_id"),
        make_term(-1, "location"),
        make_term(1, "session_id", "location"),
    )
    sweep_events = (
        _filter_candidate_plays(plays)
        .select(*_PLAY_COLUMNS, F.inline(terms))
        .select(
            "*",
            F.inline(
                F.array(
                    make_sweep_event(0, 1),
                    make_sweep_event(0, 0),
                    make_sweep_event(OVERLAP_MS + 1, -1),
                )
            ),
        )
        .withColumns(
            {
                "section": epoch.period("at", _TIME_BUCKET_MS),
                "is_reading": F.col("change") == 0,
            }
        )
    )
    partition_keys = ["user_id", "same_session_id", "same_location"]
    running_counts = with_running_total(
        sweep_events,
        partition_keys,
        "section",
        ["at", "is_reading"],
        "change",
        "recent",
    )
    overlap_counts = (
        running_counts.where("is_reading")
        .groupBy(*_PLAY_COLUMNS)
        .agg(F.sum(F.col("sign") * F.col("recent")).alias("partners"))
    )
    return overlap_counts.where(F.col("partners") > 0).select(*_PLAY_COLUMNS)


def _filter_candidate_plays(plays: DataFrame) -> DataFrame:
    """Keep plays in or just before an hour in which their user has multiple sessions and locations.

    No other play can be part of an overlap, and the sweep expands each play into twelve rows.
    """
    hours = F.array(
        *(
            epoch.period(F.col("ts") + offset_ms, epoch.HOUR_MS)
            for offset_ms in (0, OVERLAP_MS)
        )
    )
    bucketed_plays = plays.withColumn("hour", F.explode(F.array_distinct(hours)))
    may_overlap = (F.min("session_id") != F.max("session_id")) & (
        F.min("location") != F.max("location")
    )
    candidate_hours = (
        bucketed_plays.groupBy("user_id", "hour")
        .agg(may_overlap.alias("varied"))
        .where("varied")
    )
    return materialize(
        lookup(bucketed_plays, candidate_hours, ["user_id", "hour"], "left_semi")
        .select(*_PLAY_COLUMNS)
        .distinct()
    )


def _with_play_date(plays: DataFrame) -> DataFrame:
    return plays.withColumn("play_date", epoch.date("ts"))


def _append_new_plays(table: Table, plays: DataFrame) -> None:
    table.append(
        _with_play_date(
            lookup(
                plays,
                table.read_touched(_with_play_date(plays)),
                _PLAY_COLUMNS,
                "left_anti",
            )
        )
    )
