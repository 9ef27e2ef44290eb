"""Audit queries over the staging tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlake.audits import (
    accounting,
    candidates,
    comparison,
    delivery,
    keys,
    profiling,
    summary,
)
from playlake.sources import archive, json_files
from playlake.sources.staging import (
    activity_log,
    catalog_updates,
    read_log_and_catalog,
    log_lines,
    restored_catalog_glob,
    restored_log_glob,
    song_catalog,
)
from playlake.storage.workspace import new_scratch_path


def staging_audit_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return 13 summary metrics for both inputs, covering expected table sizes, match rates and key conflicts."""
    return summary.summarize_staging(*read_log_and_catalog(spark, data_dir))


def raw_files_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the raw files without staging, write the field profile and findings, and return the 13 summary metrics."""
    globs = restored_catalog_glob(spark, data_dir), restored_log_glob(spark, data_dir)
    return delivery.audit_files(spark, *globs, new_scratch_path(spark, "audit"))[
        "counts"
    ]


def audit_candidate_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one candidate play per user and timestamp, with its source row count."""
    return candidates.count_rows_per_candidate(activity_log(spark, data_dir))


def audit_matched_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return candidate plays that match a catalog record on both title and artist name."""
    return candidates.get_matched_candidates(*read_log_and_catalog(spark, data_dir))


def audit_unmatched_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return candidate plays with no catalog record matching both title and artist name."""
    return candidates.get_unmatched_candidates(*read_log_and_catalog(spark, data_dir))


def audit_distinct_instants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct timestamps among candidate plays."""
    return candidates.filter_eligible_plays(activity_log(spark, data_dir)).agg(
        F.count_distinct("ts").alias("instants")
    )


def audit_simultaneous_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the timestamps at which more than one user started a song."""
    return candidates.shared_instants(activity_log(spark, data_dir))


def audit_distinct_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct user id, name and gender combinations among candidate plays."""
    users = candidates.get_candidate_users(activity_log(spark, data_dir))
    return users.agg(
        F.count_distinct(F.struct(*candidates.USER_IDENTITY_COLUMNS)).alias("users")
    )


def audit_matched_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return users with at least one candidate play that matches the catalog."""
    return candidates.get_matched_users(*read_log_and_catalog(spark, data_dir))


def audit_distinct_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct non-null song ids in the catalog."""
    return song_catalog(spark, data_dir).agg(F.count_distinct("song_id").alias("songs"))


def audit_played_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the song ids matched by at least one candidate play."""
    return candidates.played_songs(*read_log_and_catalog(spark, data_dir))


def audit_distinct_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct artist id and name pairs in the catalog, excluding null ids."""
    return keys.get_distinct_artist_names(song_catalog(spark, data_dir)).agg(
        F.count("artist_id").alias("artists")
    )


def audit_played_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each artist id with a flag for whether any candidate play matches it."""
    return candidates.played_artists(*read_log_and_catalog(spark, data_dir))


def audit_multiname_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return artist ids with multiple names, sorted by name count descending."""
    return keys.multiname_artists(song_catalog(spark, data_dir))


def audit_multiname_top_ten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten artist ids by name count."""
    return keys.rank_artists_by_name_count(song_catalog(spark, data_dir))


def audit_artist_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all names for each artist id with multiple names, sorted by id."""
    return keys.artist_aliases(song_catalog(spark, data_dir))


def audit_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find song, artist and user keys with conflicting source rows."""
    return keys.find_key_conflicts(*read_log_and_catalog(spark, data_dir))


def audit_join_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tracks where joining on title and artist name separately fans out or mismatches artists."""
    return keys.compute_join_fanout(*read_log_and_catalog(spark, data_dir))


def audit_paired_matching_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the facts per month that paired title and artist matching would add, remove or change."""
    return comparison.compute_paired_matching_impact(
        *read_log_and_catalog(spark, data_dir)
    )


def audit_update_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the songs, artists and facts that a refresh with the catalog updates would add, remove or change."""
    return comparison.compute_update_impact(
        *read_log_and_catalog(spark, data_dir), catalog_updates(spark, data_dir)
    )


def audit_late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total and resent log rows by delivery date and days late."""
    return accounting.count_late_arrivals(activity_log(spark, data_dir))


def reconcile_log_to_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each month, count the log rows that became facts and the rows dropped for each reason."""
    return accounting.reconcile_log_with_facts(*read_log_and_catalog(spark, data_dir))


def profile_staging_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile missing values, cardinality and skew for every column in both staging tables."""
    log, catalog = read_log_and_catalog(spark, data_dir)
    return profiling.profile_columns({"activity_log": log, "song_catalog": catalog})


def infer_log_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inferred type and non-null count of each field in the log files."""
    return profiling.profile_json_fields(_read_log_file_lines(spark, data_dir))


def read_log_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the record count, malformed record count, play count and event time range of each log file."""
    return profiling.profile_log_files(_read_log_file_lines(spark, data_dir))


def _read_log_file_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    root = archive.restore_logs(log_lines(spark, data_dir))
    lines = json_files.read_lines(spark, f"{root}/{json_files.LOG_GLOB}")
    return lines.withColumn(
        "file_path", archive.original_path(json_files.relative_path(spark, root))
    )
