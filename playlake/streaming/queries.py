"""Queries that run each streaming job on a data directory's log and return the final table contents."""

from __future__ import annotations

from collections.abc import Callable
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession

from playlake.lake.incremental import fact_table
from playlake.lake.layout import MONTH_PARTITION_COLUMNS
from playlake.plans.facts import FACT_DEDUP_ORDER
from playlake.plans.plays import FACT_KEY
from playlake.sources.staging import (
    activity_log,
    read_log_and_catalog,
    restored_log_glob,
)
from playlake.storage.tables import Table
from playlake.storage.versions import VersionedTable
from playlake.storage.workspace import new_scratch_path
from playlake.streaming import counters, loading, shared_accounts, spells
from playlake.streaming.runner import replay, run

_Stored = TypeVar("_Stored", Table, VersionedTable)


def stream_log_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest raw log files into a table partitioned by month and return the typed play records."""
    table = _create_table(spark, loading.plays_table)
    run(
        loading.ingest_log_files(spark, restored_log_glob(spark, data_dir), table),
        new_scratch_path(spark, "checkpoint"),
    )
    return table.read(spark)


def stream_songplays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated on-time plays matched to the catalog. Late plays go to a separate table."""
    log_df, catalog_df = read_log_and_catalog(spark, data_dir)
    facts = _create_table(spark, fact_table)
    late_plays = _create_table(spark, loading.late_plays_table)
    replay(
        log_df,
        lambda events_df: loading.match_songplays(
            events_df, catalog_df, facts, late_plays
        ),
    )
    return facts.read(spark).select(
        *FACT_KEY, *FACT_DEDUP_ORDER, *MONTH_PARTITION_COLUMNS
    )


def stream_users_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's record as of their latest play, including late-arriving plays."""
    table = _create_table(spark, loading.users_table)
    replay(
        activity_log(spark, data_dir),
        lambda events_df: loading.upsert_users(events_df, table),
    )
    return table.read(spark)


def stream_hourly_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact play and listener counts for each hour of event time."""
    table = _create_table(spark, counters.hourly_table)
    replay(
        activity_log(spark, data_dir),
        lambda events_df: counters.count_hourly_plays(events_df, table),
    )
    return table.read(spark).drop(*MONTH_PARTITION_COLUMNS)


def stream_trending_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most played songs per 24-hour window, sliding every six hours."""
    table = _create_table(spark, counters.trending_table)
    replay(
        activity_log(spark, data_dir),
        lambda events_df: counters.chart_trending_songs(events_df, table),
    )
    return table.read(spark).drop(*MONTH_PARTITION_COLUMNS)


def stream_listening_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's plays into listening spells using a 30-minute inactivity gap."""
    table = _create_table(spark, spells.spells_table)
    replay(
        activity_log(spark, data_dir),
        lambda events_df: spells.track_spells(events_df, table),
    )
    return table.read(spark).drop("closed_by")


def stream_shared_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per user and day, the plays within five minutes after a play from a different session and location."""
    flags_table = _create_table(spark, shared_accounts.located_plays_table)
    history_table = _create_table(spark, shared_accounts.located_plays_table)
    replay(
        activity_log(spark, data_dir),
        lambda events_df: shared_accounts.flag_shared_accounts(
            events_df, flags_table, history_table
        ),
    )
    return shared_accounts.count_daily_flags(flags_table.read(spark))


def _create_table(
    spark: SparkSession, table_factory: Callable[[str], _Stored]
) -> _Stored:
    table = table_factory(new_scratch_path(spark, "stream-output"))
    table.create(spark)
    return table
