"""Match logged titles and artist names to catalog records.

Titles and names are not unique, so the catalog is always deduplicated on the join key first to
prevent join fan-out. Strings are compared exactly and nulls never match.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlake.functions.text import normalize_text
from playlake.operators.edit_distance import edit_distance_join
from playlake.operators.joins import with_match_flag, lookup
from playlake.operators.ranking import keep_first
from playlake.plans.plays import (
    TRACK_KEY,
    count_listeners,
    deduplicate_track_plays,
    has_track,
    plays,
)


def get_catalog_tracks(catalog: DataFrame) -> DataFrame:
    """Rename the catalog's title and artist name columns to match the log."""
    return catalog.withColumnsRenamed({"title": "song", "artist_name": "artist"})


def build_track_lookup(catalog: DataFrame) -> DataFrame:
    """Return the smallest (``song_id``, ``artist_id``) pair per track, with both ids from the same record."""
    return keep_first(
        get_catalog_tracks(catalog).select(*TRACK_KEY, "song_id", "artist_id"),
        TRACK_KEY,
    )


def with_catalog_id(
    df: DataFrame, catalog: DataFrame, id_column: str, how: str = "inner"
) -> DataFrame:
    """Replace the track key with its minimum non-null ``id_column``. Only a left join keeps unmatched rows."""
    tracks_with_id = get_catalog_tracks(catalog).where(F.col(id_column).isNotNull())
    id_lookup = tracks_with_id.groupBy(*TRACK_KEY).agg(
        F.min(id_column).alias(id_column)
    )
    return lookup(df, id_lookup, TRACK_KEY, how).drop(*TRACK_KEY)


def in_catalog(df: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return rows whose title and artist name match the same catalog record."""
    return lookup(
        df,
        get_catalog_tracks(catalog).select(*TRACK_KEY).distinct(),
        TRACK_KEY,
        "left_semi",
    )


def filter_not_in_catalog(df: DataFrame, catalog: DataFrame) -> DataFrame:
    return lookup(
        df,
        get_catalog_tracks(catalog).select(*TRACK_KEY).distinct(),
        TRACK_KEY,
        "left_anti",
    )


def find_unmatched_tracks(log: DataFrame, catalog: DataFrame) -> DataFrame:
    return filter_not_in_catalog(
        plays(log).where(has_track()).select(*TRACK_KEY).distinct(), catalog
    )


def find_missing_songs(log: DataFrame, catalog: DataFrame) -> DataFrame:
    """Count plays and listeners per unmatched track, and flag whether its title or artist is in the catalog."""
    unmatched_counts = (
        deduplicate_track_plays(
            filter_not_in_catalog(plays(log).where(has_track()), catalog)
        )
        .groupBy(*TRACK_KEY)
        .agg(F.count("*").alias("plays"), count_listeners())
    )
    tracks = get_catalog_tracks(catalog)
    return with_match_flag(
        with_match_flag(unmatched_counts, tracks, ["song"], "title_known"),
        tracks,
        ["artist"],
        "artist_known",
    )


def find_normalized_matches(log: DataFrame, catalog: DataFrame) -> DataFrame:
    """Find catalog matches for unmatched tracks after normalizing case, spacing and Unicode form.

    Normalization runs per distinct track rather than per play. ``choices`` counts the candidate songs.
    """
    normalized_keys = {
        "plain_song": normalize_text("song"),
        "plain_artist": normalize_text("artist"),
    }
    songs = (
        get_catalog_tracks(catalog)
        .where(F.col("song_id").isNotNull() & has_track())
        .withColumns(normalized_keys)
        .groupBy(*normalized_keys)
        .agg(
            F.min("song_id").alias("song_id"),
            F.count_distinct("song_id").alias("choices"),
        )
    )
    return lookup(
        find_unmatched_tracks(log, catalog).withColumns(normalized_keys),
        songs,
        list(normalized_keys),
    ).drop(*normalized_keys)


def find_fuzzy_matches(log: DataFrame, catalog: DataFrame) -> DataFrame:
    """For each unmatched track, find the closest title by the same artist at an edit distance of 1 or 2."""
    titles = (
        catalog.dropna(subset=["artist_name", "title", "song_id"])
        .groupBy(F.col("artist_name").alias("artist"), "title")
        .agg(F.min("song_id").alias("song_id"))
    )
    candidates = edit_distance_join(
        find_unmatched_tracks(log, catalog), "song", titles, "title", on=["artist"]
    )
    best_matches = keep_first(candidates, TRACK_KEY, ["distance", "title"])
    return best_matches.select(*TRACK_KEY, "title", "song_id", "distance")
