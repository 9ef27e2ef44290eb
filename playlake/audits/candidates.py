"""Audit match coverage between the log and the catalog before building the lake.

A candidate is a play eligible to become a fact: it has a non-null timestamp, user id and level.
Unlike the fact table key, the candidate key does not include the session id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlake.operators.joins import with_match_flag, lookup
from playlake.operators.ranking import keep_first
from playlake.plans.matching import (
    get_catalog_tracks,
    in_catalog,
    filter_not_in_catalog,
)
from playlake.plans.plays import TRACK_KEY, plays

CANDIDATE_KEY = ("ts", "userid")
USER_IDENTITY_COLUMNS = ("userid", "firstname", "lastname", "gender")

_TRACK_ORDER = ("sessionid", *TRACK_KEY)
_USER_ORDER = (
    *_TRACK_ORDER,
    "level",
    "location",
    "useragent",
    "firstname",
    "lastname",
    "gender",
)


def filter_eligible_plays(log: DataFrame) -> DataFrame:
    """Return plays whose required fields are non-null. Empty strings are allowed."""
    return plays(log).where(
        F.col("ts").isNotNull()
        & F.col("userid").isNotNull()
        & F.col("level").isNotNull()
    )


def count_rows_per_candidate(log: DataFrame) -> DataFrame:
    """Count the log rows for each candidate key."""
    return (
        filter_eligible_plays(log)
        .groupBy(*CANDIDATE_KEY)
        .agg(F.count("*").alias("copies"))
    )


def get_candidate_tracks(log: DataFrame) -> DataFrame:
    """Return the track for each candidate. Wide columns cannot affect the result, so they are pruned."""
    return keep_first(filter_eligible_plays(log), CANDIDATE_KEY, _TRACK_ORDER).select(
        *CANDIDATE_KEY, *TRACK_KEY
    )


def get_candidate_users(log: DataFrame) -> DataFrame:
    """Return the track and user identity columns for each candidate."""
    return keep_first(filter_eligible_plays(log), CANDIDATE_KEY, _USER_ORDER).select(
        "ts", *USER_IDENTITY_COLUMNS, *TRACK_KEY
    )


def get_matched_candidates(log: DataFrame, catalog: DataFrame) -> DataFrame:
    return in_catalog(get_candidate_tracks(log), catalog)


def get_unmatched_candidates(log: DataFrame, catalog: DataFrame) -> DataFrame:
    return filter_not_in_catalog(get_candidate_tracks(log), catalog)


def count_users_per_timestamp(candidates: DataFrame) -> DataFrame:
    return candidates.groupBy("ts").agg(F.count("userid").alias("users"))


def shared_instants(log: DataFrame) -> DataFrame:
    """Return the millisecond timestamps at which more than one user started a song."""
    return count_users_per_timestamp(count_rows_per_candidate(log)).where(
        F.col("users") > 1
    )


def get_matched_users(log: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return the distinct user id, name and gender combinations of candidates that match the catalog."""
    return (
        in_catalog(get_candidate_users(log), catalog)
        .select(*USER_IDENTITY_COLUMNS)
        .distinct()
    )


def played_songs(log: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return the distinct song ids of catalog records that match at least one candidate."""
    played_tracks = get_candidate_tracks(log).select(*TRACK_KEY).distinct()
    return (
        lookup(get_catalog_tracks(catalog), played_tracks, TRACK_KEY, "left_semi")
        .select("song_id")
        .distinct()
    )


def played_artists(log: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return each artist id with a flag for whether any of its catalog records matches a candidate."""
    flagged_tracks = with_match_flag(
        get_catalog_tracks(catalog), get_candidate_tracks(log), TRACK_KEY, "played"
    )
    return flagged_tracks.groupBy("artist_id").agg(F.bool_or("played").alias("played"))
