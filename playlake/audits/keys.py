"""Detect dimension key conflicts and join fan-out in the source data."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playlake.operators.frames import union_all
from playlake.operators.joins import with_match_flag, lookup
from playlake.plans import dimensions
from playlake.plans.matching import get_catalog_tracks
from playlake.plans.plays import TRACK_KEY, plays


def get_distinct_artist_names(catalog: DataFrame) -> DataFrame:
    return catalog.select("artist_id", "artist_name").distinct()


def multiname_artists(catalog: DataFrame) -> DataFrame:
    """Return artist ids with multiple names, sorted by name count descending. Null ids form one group."""
    name_counts = catalog.groupBy("artist_id").agg(
        F.count_distinct("artist_name").alias("names")
    )
    return name_counts.where(F.col("names") > 1).orderBy(
        F.desc("names"), F.asc_nulls_last("artist_id")
    )


def rank_artists_by_name_count(catalog: DataFrame, top_n: int = 10) -> DataFrame:
    """Rank the top artist ids by name count. The limit runs first, so the window has at most ``top_n`` rows."""
    rank_window = Window.orderBy(F.desc("names"), F.asc_nulls_last("artist_id"))
    top_artists = multiname_artists(catalog).limit(top_n)
    return top_artists.select(
        F.row_number().over(rank_window).alias("place"), "artist_id", "names"
    )


def artist_aliases(catalog: DataFrame) -> DataFrame:
    """Return all names for each non-null artist id with multiple names, sorted by id."""
    aliases = lookup(
        get_distinct_artist_names(catalog),
        multiname_artists(catalog),
        ["artist_id"],
        "left_semi",
    )
    return aliases.orderBy("artist_id", F.asc_nulls_last("artist_name"))


def find_key_conflicts(log: DataFrame, catalog: DataFrame) -> DataFrame:
    """Find dimension keys with conflicting source rows, where deduplication would lose information."""
    conflicts = [
        _find_dimension_conflicts(
            "songs",
            catalog,
            {"song_id": "id"},
            ["title", "artist_id", "year", "duration"],
        ),
        _find_dimension_conflicts(
            "artists",
            catalog,
            {"artist_id": "id", "artist_name": "name"},
            ["artist_location", "artist_latitude", "artist_longitude"],
        ),
        _find_dimension_conflicts(
            "users",
            plays(log),
            {"userid": "id"},
            ["firstname", "lastname", "gender", "level"],
        ),
    ]
    return union_all(conflicts).select(
        "dimension", "id", "name", "versions", "source_rows"
    )


def _find_dimension_conflicts(
    dimension: str,
    df: DataFrame,
    key_aliases: Mapping[str, str],
    value_columns: Sequence[str],
) -> DataFrame:
    return (
        df.groupBy(*key_aliases, *value_columns)
        .count()
        .groupBy(*(F.col(column).alias(alias) for column, alias in key_aliases.items()))
        .agg(F.count("*").alias("versions"), F.sum("count").alias("source_rows"))
        .where(F.col("versions") > 1)
        .withColumn("dimension", F.lit(dimension))
    )


def compute_join_fanout(log: DataFrame, catalog: DataFrame) -> DataFrame:
    """Find played tracks where joining on title and artist name separately fans out or mismatches artists.

    ``joined_rows`` is the row count that naive many-to-many joins would produce. It is computed as the
    product of three counts, so the audit never generates those rows.
    """
    play_counts = plays(log).groupBy(*TRACK_KEY).agg(F.count("*").alias("play_rows"))
    song_counts = (
        dimensions.songs(catalog)
        .groupBy(F.col("title").alias("song"))
        .agg(F.count("*").alias("songs"))
    )
    artist_counts = (
        get_distinct_artist_names(catalog)
        .groupBy(F.col("artist_name").alias("artist"))
        .agg(F.count("*").alias("artists"))
    )
    matched = lookup(
        lookup(play_counts, song_counts, ["song"]), artist_counts, ["artist"]
    )
    return (
        with_match_flag(
            matched, get_catalog_tracks(catalog), TRACK_KEY, "on_one_record"
        )
        .withColumn(
            "joined_rows", F.col("play_rows") * F.col("songs") * F.col("artists")
        )
        .withColumn("crossed", ~F.col("on_one_record"))
        .where(F.col("crossed") | (F.col("joined_rows") > F.col("play_rows")))
        .drop("on_one_record")
    )
