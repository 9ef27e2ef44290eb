"""Graph and model queries over the staging tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playlake.models import artists, forecast, lapse, listeners, recommend, songs
from playlake.models.holdout import get_cutoff_ms
from playlake.sources.staging import activity_log, read_log_and_catalog, song_catalog


def artist_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster artist ids that are transitively linked by shared names, as merge candidates."""
    return artists.cluster_artist_ids(song_catalog(spark, data_dir))


def artists_heard_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each artist's top ten co-occurring artists by session overlap."""
    return artists.find_cooccurring_artists(*read_log_and_catalog(spark, data_dir))


def artist_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each artist's PageRank over artist-to-artist transitions within sessions."""
    return artists.compute_artist_pagerank(*read_log_and_catalog(spark, data_dir))


def artist_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of artists played in the same sessions, as a proxy for genres."""
    return artists.detect_artist_communities(*read_log_and_catalog(spark, data_dir))


def song_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an embedding for every played song, for song radio and similarity search."""
    return songs.compute_song_embeddings(*read_log_and_catalog(spark, data_dir))


def recommend_artists(
    spark: SparkSession, data_dir: str, held_out_days: int = 28
) -> DataFrame:
    """Recommend ten unplayed artists per listener, holding out the log's last four weeks by default."""
    log, catalog = read_log_and_catalog(spark, data_dir)
    return recommend.recommend_artists(log, catalog, get_cutoff_ms(log, held_out_days))


def approx_lookalike_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of accounts that play nearly the same songs, a sign of duplicate accounts or fraudulent plays."""
    return listeners.find_similar_accounts(activity_log(spark, data_dir))


def listener_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster listeners into four segments by the time of day they listen."""
    return listeners.segment_by_time_of_day(activity_log(spark, data_dir))


def predict_listener_lapse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each listener's probability of no plays in the log's last four weeks, alongside the actual outcome."""
    log = activity_log(spark, data_dir)
    return lapse.predict_lapse(log, get_cutoff_ms(log, lapse.HORIZON_DAYS))


def forecast_hourly_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast hourly plays for the log's last week from the preceding weeks, alongside the actual counts."""
    log = activity_log(spark, data_dir)
    return forecast.forecast_hourly_plays(
        log, get_cutoff_ms(log, forecast.FORECAST_DAYS)
    )
