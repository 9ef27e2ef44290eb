"""Streaming loads for the plays, fact and users tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from playlake import schemas
from playlake.lake.incremental import append_new_facts
from playlake.lake.layout import MONTH_PARTITION_COLUMNS
from playlake.plans import dimensions
from playlake.plans.facts import build_facts_from_tracks
from playlake.plans.matching import build_track_lookup
from playlake.plans.plays import (
    PLAY_KEY,
    TRACK_KEY,
    extract_play_details,
    plays,
    with_year_and_month,
)
from playlake.sources.json_files import read_log
from playlake.storage.tables import Table
from playlake.storage.versions import VersionedTable
from playlake.storage.workspace import materialize
from playlake.streaming.events import is_on_time, filter_on_time_plays
from playlake.streaming.runner import Job, create_foreach_batch_writer


def plays_table(path: str) -> Table:
    key_schema = "start_time timestamp, user_id string, session_id bigint"
    return Table(
        path,
        f"{key_schema}, song string, artist string, level string, year int, month int",
        MONTH_PARTITION_COLUMNS,
    )


def ingest_log_files(spark: SparkSession, log_glob: str, table: Table) -> Job:
    """Append typed play records from raw log files as they arrive. Late events are not dropped."""
    return {
        "plays": _create_append_writer(
            with_year_and_month(
                extract_play_details(read_log(spark, log_glob, streaming=True))
            ),
            table,
        )
    }


def late_plays_table(path: str) -> Table:
    """Define the table of unmodified late plays, for ``incremental.load_plays`` to backfill between streaming runs."""
    return Table(path, schemas.ACTIVITY_LOG)


def match_songplays(
    events_df: DataFrame, catalog_df: DataFrame, facts: Table, late_plays: Table
) -> Job:
    """Join on-time plays to the catalog and append one fact per key. The catalog is read once, at startup.

    ``facts`` is an ``incremental.fact_table``, and each micro-batch is appended like a batch load. Deduplication
    uses the stored keys instead of streaming state, so files may arrive in any order without data loss.
    """
    tracks_df = materialize(build_track_lookup(catalog_df))

    def write_batch(batch_df: DataFrame, _batch_id: int) -> None:
        append_new_facts(facts, build_facts_from_tracks(batch_df, tracks_df))

    # Spark does not prune a micro-batch's scan to the columns that ``write_batch`` uses.
    on_time_df = filter_on_time_plays(events_df).select(
        "page", *PLAY_KEY, *TRACK_KEY, "level", "location", "useragent"
    )
    return {
        "facts": create_foreach_batch_writer(
            on_time_df, "append", write_batch, cache=False
        ),
        "late_plays": _create_append_writer(
            plays(events_df).where(~is_on_time()), late_plays
        ),
    }


def users_table(path: str) -> VersionedTable:
    return VersionedTable(
        Table(path, f"{schemas.USERS}, last_played timestamp"),
        dimensions.latest_versions,
    )


def upsert_users(events_df: DataFrame, table: VersionedTable) -> Job:
    """Upsert each user's record as of their latest play. A micro-batch writes one row for each of its users.

    Existing and new versions are ranked by the same ordering, so a late or duplicate play never
    overwrites a newer one, and the query is stateless.
    """

    def write_batch(batch_df: DataFrame, _batch_id: int) -> None:
        table.add(batch_df)

    return {
        "users": create_foreach_batch_writer(
            dimensions.extract_user_versions(events_df), "append", write_batch
        )
    }


def _create_append_writer(df: DataFrame, table: Table) -> DataStreamWriter:
    """Create a writer for Spark's file sink, whose commit log makes each micro-batch visible exactly once."""
    writer = (
        df.select(*table.columns)
        .writeStream.format("parquet")
        .option("path", table.path)
    )
    return writer.partitionBy(*table.partition_by)
