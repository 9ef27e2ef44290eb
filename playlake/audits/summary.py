"""Summary metrics for the log and the catalog, computed in a single pass over the log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlake.audits.candidates import (
    USER_IDENTITY_COLUMNS,
    get_candidate_users,
    count_users_per_timestamp,
)
from playlake.functions.columns import zero_if_null, sum_if
from playlake.operators.frames import union_all
from playlake.operators.joins import with_match_flag
from playlake.plans.matching import get_catalog_tracks
from playlake.plans.plays import TRACK_KEY
from playlake.storage.workspace import materialize


def summarize_staging(log: DataFrame, catalog: DataFrame) -> DataFrame:
    """Summarize expected table sizes, match rates and key conflicts as (``metric``, ``n``) rows."""
    tracks = get_catalog_tracks(catalog)
    candidates = materialize(
        with_match_flag(get_candidate_users(log), tracks, TRACK_KEY, "matched")
    )
    users = candidates.groupBy(*USER_IDENTITY_COLUMNS).agg(
        F.bool_or("matched").alias("matched")
    )

    flagged_tracks = with_match_flag(tracks, candidates, TRACK_KEY, "played")
    any_played = F.bool_or("played").alias("played")
    songs = flagged_tracks.groupBy("song_id").agg(
        F.count("*").alias("records"), any_played
    )
    artists = (
        flagged_tracks.groupBy("artist_id", "artist")
        .agg(any_played)
        .groupBy("artist_id")
        .agg(
            F.count("*").alias("credits"), F.count("artist").alias("names"), any_played
        )
    )
    return union_all(
        [
            _aggregate_metrics(log, log_rows=F.count("*")),
            _aggregate_metrics(
                candidates,
                candidates=F.count("*"),
                unmatched=F.count_if(~F.col("matched")),
            ),
            _aggregate_metrics(
                count_users_per_timestamp(candidates),
                instants=F.count("*"),
                shared_instants=F.count_if(F.col("users") > 1),
            ),
            _aggregate_metrics(
                users, users=F.count("*"), matched_users=F.count_if("matched")
            ),
            _aggregate_metrics(
                songs,
                catalog_rows=zero_if_null(F.sum("records")),
                songs=F.count("song_id"),
                played_songs=F.count_if("played"),
            ),
            _aggregate_metrics(
                artists,
                artists=sum_if(F.col("artist_id").isNotNull(), "credits"),
                multiname_artists=F.count_if(F.col("names") > 1),
                played_artists=F.count_if("played"),
            ),
        ]
    )


def _aggregate_metrics(df: DataFrame, **aggregates: Column) -> DataFrame:
    totals = df.agg(*(aggregate.alias(name) for name, aggregate in aggregates.items()))
    return totals.unpivot([], list(aggregates), "metric", "n")
