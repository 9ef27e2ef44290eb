"""Catalog usage reports that compare catalog contents with play activity."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlake.functions.columns import zero_if_null
from playlake.operators.joins import lookup
from playlake.plans.matching import with_catalog_id
from playlake.plans.plays import (
    MAX_SONG_SECONDS,
    TRACK_KEY,
    deduplicate_track_plays,
    has_timestamp,
    plays,
)


def by_release_decade(log: DataFrame, catalog: DataFrame) -> DataFrame:
    """Aggregate catalog songs, played songs, plays and hours by release decade (null if the year is unknown)."""
    has_valid_duration = (F.col("duration") > 0) & (
        F.col("duration") <= MAX_SONG_SECONDS
    )
    songs = (
        catalog.where(F.col("song_id").isNotNull())
        .groupBy("song_id")
        .agg(
            _floor_to_ten(F.min(F.when(F.col("year") > 0, F.col("year")))).alias(
                "decade"
            ),
            zero_if_null(F.max(F.when(has_valid_duration, F.col("duration")))).alias(
                "seconds"
            ),
        )
    )
    return (
        _with_play_counts(songs, log, catalog, "song_id")
        .groupBy("decade")
        .agg(
            F.count("*").alias("songs"),
            F.count("plays").alias("played_songs"),
            zero_if_null(F.sum("plays")).alias("plays"),
            (zero_if_null(F.sum(F.col("plays") * F.col("seconds"))) / 3600).alias(
                "hours"
            ),
        )
    )


def by_artist_origin(log: DataFrame, catalog: DataFrame) -> DataFrame:
    """Count catalog artists, played artists and plays per 10-degree grid cell (null without valid coordinates)."""
    has_valid_coordinates = F.col("artist_latitude").between(-90, 90) & F.col(
        "artist_longitude"
    ).between(-180, 180)
    artists = (
        catalog.where(F.col("artist_id").isNotNull())
        .groupBy("artist_id")
        .agg(
            F.min(
                F.when(
                    has_valid_coordinates,
                    F.struct("artist_latitude", "artist_longitude"),
                )
            ).alias("home")
        )
    )
    return (
        _with_play_counts(artists, log, catalog, "artist_id")
        .groupBy(
            _floor_to_ten(F.col("home.artist_latitude")).alias("cell_latitude"),
            _floor_to_ten(F.col("home.artist_longitude")).alias("cell_longitude"),
        )
        .agg(
            F.count("*").alias("artists"),
            F.count("plays").alias("played_artists"),
            zero_if_null(F.sum("plays")).alias("plays"),
        )
    )


def _with_play_counts(
    items: DataFrame, log: DataFrame, catalog: DataFrame, id_column: str
) -> DataFrame:
    """Add each item's play count, or null if it has no plays. Plays are pre-aggregated by track before joining."""
    track_counts = (
        deduplicate_track_plays(plays(log).where(has_timestamp()))
        .groupBy(*TRACK_KEY)
        .count()
    )
    item_counts = (
        with_catalog_id(track_counts, catalog, id_column)
        .groupBy(id_column)
        .agg(F.sum("count").alias("plays"))
    )
    return lookup(items, item_counts, [id_column], "left")


def _floor_to_ten(value: Column) -> Column:
    return (F.floor(value / 10) * 10).cast("int")
