"""End-to-end lake jobs that read a data directory and write their output to scratch storage.

Each function returns the job's report or the data it wrote. To persist the output, call the job
directly with your own path, or use the command line.
"""

from __future__ import annotations

import contextlib
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlake import schemas
from playlake.functions.columns import zero_if_null
from playlake.functions.text import is_non_empty
from playlake.lake import (
    compaction,
    erasure,
    incremental,
    integrity,
    parking,
    song_history,
)
from playlake.lake.layout import MONTH_PARTITION_COLUMNS, TABLE_KEYS, Lake
from playlake.lake.quarantine import Quarantine
from playlake.lake.refresh import (
    TRIAL_ROW_LIMIT,
    Refresh,
    RefreshOptions,
    refresh_from_files,
)
from playlake.lake.sampling import UserSample
from playlake.lake.song_updates import SongStore
from playlake.operators.frames import create_literal_df, union_all
from playlake.operators.joins import lookup
from playlake.plans import dimensions
from playlake.plans.plays import FACT_KEY
from playlake.sources import archive, json_files
from playlake.sources.queries import read_catalog_json, read_log_json
from playlake.sources.staging import (
    catalog_updates,
    read_log_and_catalog,
    log_lines,
    restored_catalog_glob,
    restored_log_glob,
    song_catalog,
)
from playlake.storage.tables import Table
from playlake.storage.workspace import materialize, new_scratch_path

logger = logging.getLogger(__name__)

# Empty input is safe here because a scratch lake has no data to lose.
_SCRATCH_OPTIONS = RefreshOptions(allow_empty=True)
_STAGING_OPTIONS = RefreshOptions(allow_empty=True, stored_inputs=True)


def lake_full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild all five tables from the raw files and return the input and output row counts."""
    counts = refresh_from_files(
        spark,
        *_get_raw_globs(spark, data_dir),
        _create_scratch_lake(spark),
        _SCRATCH_OPTIONS,
        _log_count,
    )
    return create_literal_df(spark, counts.items(), "item string, n bigint")


def catalog_stage_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw catalog files into songs and artists, and return the stored IDs and names."""
    lake = _create_scratch_lake(spark)
    Refresh(lake, _SCRATCH_OPTIONS, _log_count).load_catalog(
        read_catalog_json(spark, data_dir)
    )
    songs = lake.read(spark, "songs").select(F.lit("songs"), "song_id", "title")
    artists = lake.read(spark, "artists").select(F.lit("artists"), "artist_id", "name")
    return songs.union(artists).toDF("table_name", "id", "name")


def log_stage_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw log files into users, time and songplays, and return the fact table."""
    job = Refresh(_create_scratch_lake(spark), _SCRATCH_OPTIONS, _log_count)
    songs, artists = job.load_catalog(read_catalog_json(spark, data_dir))
    job.load_log(read_log_json(spark, data_dir), songs, artists)
    return job.lake.read(spark, "songplays")


def lake_trial_run(
    spark: SparkSession, data_dir: str, row_limit: int = TRIAL_ROW_LIMIT
) -> DataFrame:
    """Build each table in full, write its first ``row_limit`` rows, and return the full and written row counts."""
    lake = _create_scratch_lake(spark)
    options = RefreshOptions(row_limit=row_limit, allow_empty=True)
    counts = refresh_from_files(
        spark, *_get_raw_globs(spark, data_dir), lake, options, _log_count
    )
    report_rows = [
        (name, counts[name], lake.read(spark, name).count()) for name in TABLE_KEYS
    ]
    return create_literal_df(
        spark, report_rows, "table_name string, full_rows bigint, written_rows bigint"
    )


def lake_replace_output(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a lake from the raw files, overwrite it from the staging tables, and return its row counts."""
    lake = _create_scratch_lake(spark)
    refresh_from_files(
        spark, *_get_raw_globs(spark, data_dir), lake, _SCRATCH_OPTIONS, _log_count
    )
    log, catalog = read_log_and_catalog(spark, data_dir)
    Refresh(lake, _STAGING_OPTIONS, _log_count).load_all(catalog, log)
    return lake.row_counts(spark)


def lake_restart_after_stop(
    spark: SparkSession, data_dir: str, stop_after: str = "users"
) -> DataFrame:
    """Test recovery by interrupting and restarting a refresh, and return the lake's row counts."""

    def inject_failure(item: str, _size: int) -> None:
        if item == stop_after:
            raise InterruptedError(item)

    lake = _create_scratch_lake(spark)
    options = RefreshOptions(run_id="drill", allow_empty=True, concurrent=False)
    refresh_args = (spark, *_get_raw_globs(spark, data_dir), lake, options)
    with contextlib.suppress(InterruptedError):
        refresh_from_files(*refresh_args, progress=inject_failure)
    refresh_from_files(*refresh_args, progress=_log_count)
    return lake.row_counts(spark)


def lake_integrity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the lake from the staging tables and validate its keys and referential integrity, raising on failure."""
    lake = _create_scratch_lake(spark)
    log, catalog = read_log_and_catalog(spark, data_dir)
    Refresh(lake, _STAGING_OPTIONS, _log_count).load_all(catalog, log)
    return integrity.verify_integrity(spark, lake)


def lake_erase_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the lake, erase dormant accounts, and return the stored row counts before and after."""
    lake = _create_scratch_lake(spark)
    log, catalog = read_log_and_catalog(spark, data_dir)
    Refresh(lake, _STAGING_OPTIONS, _log_count).load_all(catalog, log)
    group_columns = ["table_name", *MONTH_PARTITION_COLUMNS]

    def count_rows_per_user(alias: str) -> DataFrame:
        tables = (
            lake.read(spark, table).withColumn("table_name", F.lit(table))
            for table in erasure.PERSONAL_DATA_TABLES
        )
        return (
            union_all(tables)
            .groupBy(*group_columns, "user_id")
            .agg(F.count("*").alias(alias))
        )

    counts_before = materialize(count_rows_per_user("rows_before"))
    erasure.erase_users(lake, materialize(erasure.find_dormant_accounts(log)))
    sum_exprs = [
        zero_if_null(F.sum(name)).alias(name) for name in ("rows_before", "rows_after")
    ]
    user_counts = (
        union_all([counts_before, count_rows_per_user("rows_after")])
        .groupBy(*group_columns, "user_id")
        .agg(*sum_exprs)
    )
    return user_counts.groupBy(*group_columns).agg(
        *sum_exprs,
        F.count_if(user_counts.rows_after < user_counts.rows_before).alias(
            "erased_users"
        ),
    )


def quarantine_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw log lines into typed events, quarantine invalid lines, and return each rejection reason."""
    quarantine = Quarantine(new_scratch_path(spark, "screened"))
    lines = log_lines(spark, data_dir).where(
        archive.matches_glob("file_path", json_files.LOG_GLOB)
    )
    for item, size in quarantine.screen(lines).items():
        _log_count(item, size)
    return quarantine.rejected.read(spark).drop("body")


def songplays_incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the fact table incrementally, one delivery month at a time, and return its rows."""
    table = incremental.fact_table(new_scratch_path(spark, "songplays"))
    table.create(spark)
    log, catalog = read_log_and_catalog(spark, data_dir)
    for month, inserted_count in incremental.load_by_month(table, log, catalog):
        _log_count(f"facts added by {month:%Y-%m}", inserted_count)
    columns = (
        *FACT_KEY,
        "level",
        "song_id",
        "artist_id",
        "songplay_id",
        "load_month",
        "year",
        "month",
    )
    return table.read(spark).select(*columns)


def songs_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the songs table, upsert the catalog updates, and return each song with its merge outcome."""
    store = SongStore(new_scratch_path(spark, "songs"))
    store.create(song_catalog(spark, data_dir))
    store.merge(catalog_updates(spark, data_dir))
    return store.read(spark)


def song_versions_in_force(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the SCD Type 2 song history and return each version with the play count for its validity interval."""
    table = song_history.get_versions_table(new_scratch_path(spark, "song-versions"))
    log, catalog = read_log_and_catalog(spark, data_dir)
    table.write_new(
        song_history.song_versions(catalog, catalog_updates(spark, data_dir))
    )
    return song_history.add_play_counts(table.read(spark), log)


def rematch_parked_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Defer unmatched plays, rematch them against the catalog updates, and return each play's outcome."""
    root = new_scratch_path(spark, "parking")
    pending_table = parking.get_pending_table(f"{root}/parked")
    fact_table = incremental.fact_table(f"{root}/songplays")
    parking.defer_unmatched_plays(pending_table, *read_log_and_catalog(spark, data_dir))
    _log_count(
        "resolved plays",
        parking.rematch(pending_table, catalog_updates(spark, data_dir), fact_table),
    )
    resolved_plays = fact_table.read(spark).select(
        *FACT_KEY, "song_id", "artist_id", "resolved_at"
    )
    return union_all(
        [
            resolved_plays,
            parking.read_pending_plays(spark, pending_table)
            .select(*FACT_KEY)
            .distinct(),
        ]
    )


def compact_songs_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact songs from year/artist partitions into year partitions, and return row and file counts per year."""
    source_table = _create_scratch_lake(spark).table("songs")
    source_table.overwrite(dimensions.songs(song_catalog(spark, data_dir)))
    compacted_table = Table(new_scratch_path(spark, "songs"), schemas.SONGS, ("year",))
    file_counts = compaction.compact(spark, source_table, compacted_table)
    non_empty_artist_id = F.when(is_non_empty("artist_id"), F.col("artist_id"))
    songs_by_year = compacted_table.read(spark).groupBy("year")
    yearly_counts = songs_by_year.agg(
        F.count("*").alias("songs"),
        F.count_distinct(non_empty_artist_id).alias("artists"),
    )
    return lookup(yearly_counts, file_counts, ["year"], nulls_match=True)


def sample_log_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the events and songs of a 10% user sample, and return the input and output row counts per user."""
    sample = UserSample(new_scratch_path(spark, "sample"))
    log, catalog = read_log_and_catalog(spark, data_dir)
    sample.write(log, catalog)
    input_df = log.select("userid", F.lit(True).alias("read"))
    output_df = sample.log.read(spark).select("userid", F.lit(True).alias("written"))
    return (
        union_all([input_df, output_df])
        .groupBy("userid")
        .agg(
            F.count("read").alias("log_rows"), F.count("written").alias("written_rows")
        )
        .select(
            "userid", "log_rows", sample.is_drawn().alias("sampled"), "written_rows"
        )
    )


def _get_raw_globs(spark: SparkSession, data_dir: str) -> tuple[str, str]:
    return restored_catalog_glob(spark, data_dir), restored_log_glob(spark, data_dir)


def _create_scratch_lake(spark: SparkSession) -> Lake:
    return Lake(new_scratch_path(spark, "lake"))


def _log_count(item: str, size: int) -> None:
    logger.info("%s: %d", item, size)
