"""Star schema and catalog matching queries over the staging tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playlake.plans import dimensions, facts, matching
from playlake.plans.plays import fact_key_columns, extract_play_details, plays
from playlake.sources.staging import activity_log, read_log_and_catalog, song_catalog


def staged_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all logged plays, including duplicates, with a timestamp and the lake's column names."""
    return extract_play_details(activity_log(spark, data_dir))


def dim_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per song id, with the title that plays are matched against."""
    return dimensions.songs(song_catalog(spark, data_dir))


def dim_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per artist id and artist name."""
    return dimensions.artists(song_catalog(spark, data_dir))


def dim_artists_canonical(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per artist id with its most frequent name and location, so fact joins do not fan out."""
    return dimensions.build_canonical_artists(song_catalog(spark, data_dir))


def dim_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per user who played a song, with attributes from their latest play."""
    return dimensions.users(activity_log(spark, data_dir))


def dim_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct play timestamp with its UTC date parts."""
    return dimensions.time(activity_log(spark, data_dir))


def user_level_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's subscription level history as validity intervals (SCD Type 2)."""
    return dimensions.build_level_history(activity_log(spark, data_dir))


def fact_songplays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deterministic fact table: title and artist matched on one record, with ids in time order."""
    return facts.as_songplays(
        facts.with_dense_ids(
            facts.build_paired_facts(*read_log_and_catalog(spark, data_dir))
        )
    )


def fact_songplays_paired(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return facts whose song and artist come from the same catalog record."""
    return facts.as_songplays(
        facts.with_unique_ids(
            facts.build_paired_facts(*read_log_and_catalog(spark, data_dir))
        )
    )


def fact_songplays_independent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return facts as stored in the lake, with title and artist name matched to the dimensions independently."""
    log, catalog = read_log_and_catalog(spark, data_dir)
    matched_facts = facts.build_independent_facts(
        log, dimensions.songs(catalog), dimensions.artists(catalog)
    )
    return facts.as_songplays(facts.with_unique_ids(matched_facts))


def songplay_dense_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign consecutive surrogate keys in time order to all distinct plays, matched or not."""
    return facts.with_dense_ids(
        plays(activity_log(spark, data_dir)).select(*fact_key_columns()).distinct()
    )


def songplays_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return plays enriched with song details, canonical artist name, current user level and date parts."""
    return facts.build_enriched_plays(*read_log_and_catalog(spark, data_dir))


def missing_songs_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return played songs that are missing from the catalog, with play and listener counts."""
    return matching.find_missing_songs(*read_log_and_catalog(spark, data_dir))


def match_normalized_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find catalog songs for unmatched tracks that differ only in case, spacing or Unicode form."""
    return matching.find_normalized_matches(*read_log_and_catalog(spark, data_dir))


def match_misspelt_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find catalog songs for unmatched tracks whose title is at an edit distance of 1 or 2."""
    return matching.find_fuzzy_matches(*read_log_and_catalog(spark, data_dir))
