"""SCD Type 2 history of the song catalog, with point-in-time matching of plays to versions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playlake.functions.columns import zero_if_null
from playlake.operators.frames import union_all
from playlake.operators.joins import lookup, tiled_join
from playlake.operators.ranking import keep_first
from playlake.plans.matching import get_catalog_tracks
from playlake.plans.plays import (
    TRACK_KEY,
    deduplicate_track_plays,
    has_timestamp,
    has_track,
    plays,
)
from playlake.storage.tables import Table
from playlake.storage.workspace import materialize, materialized

_VERSION_KEY = ("song_id", "version")

_FIRST_MS, _LAST_MS = -(2**63), 2**63 - 1


def get_versions_table(path: str) -> Table:
    attributes_ddl = "title string, artist_name string"
    return Table(
        path,
        f"song_id string, version int, {attributes_ddl}, valid_from timestamp, valid_to timestamp",
    )


def song_versions(catalog: DataFrame, updates: DataFrame) -> DataFrame:
    """Build each song's versions, numbered from 1: the catalog record (null ``valid_from``), then one per delivery."""
    song_columns = ["song_id", "title", "artist_name"]
    update_records = updates.select(
        *song_columns, "track_id", F.col("delivered_at").alias("valid_from")
    )
    records = union_all([catalog.select(*song_columns), update_records]).dropna(
        subset="song_id"
    )
    versions = keep_first(
        records, ["song_id", "valid_from"], [F.desc("track_id"), "title", "artist_name"]
    )
    version_window = Window.partitionBy("song_id").orderBy(
        F.asc_nulls_first("valid_from")
    )
    scd_columns = {
        "version": F.row_number().over(version_window),
        "valid_to": F.lead("valid_from").over(version_window),
    }
    return versions.drop("track_id").withColumns(scd_columns)


def add_play_counts(versions: DataFrame, log: DataFrame) -> DataFrame:
    """Add ``plays`` per version using a point-in-time join on title and artist. Ties go to the lowest song ID."""
    plays_df = deduplicate_track_plays(plays(log).where(has_timestamp() & has_track()))
    matched_plays = lookup(
        plays_df, _build_validity_intervals(versions), TRACK_KEY
    ).where(F.col("ts").between(F.col("first_ms"), F.col("last_ms")))
    play_counts = matched_plays.groupBy(*_VERSION_KEY).count()
    return versions.join(play_counts, list(_VERSION_KEY), "left").select(
        *versions.columns, zero_if_null("count").alias("plays")
    )


@materialized
def _build_validity_intervals(versions: DataFrame) -> DataFrame:
    """Build non-overlapping intervals per track, each with one version, so that a play matches at most one row.

    Versions change only at delivery timestamps, so the number of intervals per track is bounded
    by the number of deliveries, regardless of how many song IDs share the track.
    """
    bounds = F.coalesce(
        _ceil_to_millis("valid_from"), F.lit(_FIRST_MS)
    ), _ceil_to_millis("valid_to")
    track_versions = (
        get_catalog_tracks(versions)
        .where(has_track())
        .select(*TRACK_KEY, *_VERSION_KEY, *bounds)
    )
    version_ranges = materialize(
        keep_first(
            track_versions.toDF(*TRACK_KEY, *_VERSION_KEY, "start", "end"),
            [*TRACK_KEY, "start", "end"],
        )
    )
    next_start_ms = F.lead("first_ms").over(
        Window.partitionBy(*TRACK_KEY).orderBy("first_ms")
    )
    change_points = (
        version_ranges.select(
            *TRACK_KEY, F.explode(F.array("start", "end")).alias("first_ms")
        )
        .dropna()
        .distinct()
    )
    intervals = change_points.withColumn(
        "last_ms", F.coalesce(next_start_ms - 1, F.lit(_LAST_MS))
    )
    is_active = (F.col("start") <= F.col("first_ms")) & (
        F.isnull("end") | (F.col("first_ms") < F.col("end"))
    )
    return keep_first(
        tiled_join(intervals, version_ranges, TRACK_KEY).where(is_active),
        [*TRACK_KEY, "first_ms"],
        _VERSION_KEY,
    )


def _ceil_to_millis(timestamp_column: str) -> Column:
    """Convert a timestamp to epoch milliseconds, rounding up."""
    return F.unix_millis(F.timestamp_micros(F.unix_micros(timestamp_column) + 999))
