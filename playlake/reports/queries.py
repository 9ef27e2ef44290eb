"""Report entry points that read from the staging tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playlake.reports import (
    audience,
    catalog_use,
    charts,
    devices,
    estimates,
    sessions,
    traffic,
)
from playlake.sources.staging import activity_log, read_log_and_catalog
from playlake.storage.workspace import new_scratch_path


def weekly_song_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 40 songs by play count for each week, with their previous week's rank."""
    return charts.weekly_song_chart(*read_log_and_catalog(spark, data_dir))


def top_artists_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five artists by listener count for each listener location."""
    return charts.top_artists_by_location(*read_log_and_catalog(spark, data_dir))


def artist_monthly_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each artist's monthly plays, listeners, play share and month-over-month change."""
    return charts.artist_monthly_share(*read_log_and_catalog(spark, data_dir))


def plays_by_release_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate catalog songs, played songs, plays and listening hours by release decade."""
    return catalog_use.by_release_decade(*read_log_and_catalog(spark, data_dir))


def plays_by_artist_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count artists and plays by artist location on a 10-degree latitude/longitude grid."""
    return catalog_use.by_artist_origin(*read_log_and_catalog(spark, data_dir))


def plays_by_weekday_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count plays and listeners by subscription level, weekday and hour."""
    return traffic.by_weekday_and_hour(activity_log(spark, data_dir))


def plays_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count plays, sessions and listeners by month, level and gender, with all subtotals."""
    return traffic.rollup(activity_log(spark, data_dir))


def peak_concurrent_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the peak number of concurrent plays for each day."""
    return traffic.daily_peaks(activity_log(spark, data_dir))


def active_listeners_rolling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new listeners and rolling daily, weekly and monthly active listeners for each day."""
    return audience.active_listeners(activity_log(spark, data_dir))


def user_listening_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's play count, active days, longest daily streak and most played artist."""
    return audience.listening_profiles(activity_log(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly listener retention, with cohorts defined by the week of the first play."""
    return audience.cohort_retention(activity_log(spark, data_dir))


def upgrade_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the conversion funnel: free play, upgrade page view, upgrade submission, paid play."""
    return audience.upgrade_funnel(activity_log(spark, data_dir))


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each app session's duration, play count, distinct artist count and exit page."""
    return sessions.summarize_sessions(activity_log(spark, data_dir))


def next_song_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three songs that most often follow each song in a session."""
    return sessions.next_songs(*read_log_and_catalog(spark, data_dir))


def song_skip_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each song's plays that are skipped within 30 seconds."""
    return sessions.skip_rates(*read_log_and_catalog(spark, data_dir))


def song_feedback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the users who liked or disliked each song after playing it."""
    return sessions.song_feedback(*read_log_and_catalog(spark, data_dir))


def device_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sessions, plays, errors and listeners by app, device and operating system."""
    return devices.device_usage(activity_log(spark, data_dir))


def approx_dimension_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cheaply estimate each lake table's row count before it is built."""
    return estimates.estimate_table_sizes(*read_log_and_catalog(spark, data_dir))


def approx_artist_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each artist's monthly and overall distinct listeners from stored monthly sketches."""
    sketch_table = estimates.listener_sketch_table(
        new_scratch_path(spark, "listener-sketches")
    )
    sketch_table.write_new(
        estimates.listener_sketches(*read_log_and_catalog(spark, data_dir))
    )
    return estimates.estimate_listeners_from_sketches(sketch_table.read(spark))


def approx_session_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of session duration for each month."""
    return estimates.estimate_session_length_quantiles(activity_log(spark, data_dir))


def approx_heavy_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters (songs with at least 0.2% of all plays) without counting every song."""
    return estimates.find_frequent_tracks(activity_log(spark, data_dir))
