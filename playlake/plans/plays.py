"""Shared keys, predicates and filters that define plays, listeners and sessions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlake.functions import epoch
from playlake.functions.text import is_non_empty

# The page that the app logs when a song starts.
PLAY_PAGE = "NextSong"

# The natural key of a play, as named in the log and in the lake respectively.
PLAY_KEY = ("ts", "userid", "sessionid")
FACT_KEY = ("start_time", "user_id", "session_id")

# Session ids are only unique per user.
SESSION_KEY = ("userid", "sessionid")

# The log identifies a song only by title and artist name.
TRACK_KEY = ("song", "artist")

# Song durations longer than a day are treated as invalid.
MAX_SONG_SECONDS = 86_400


def is_play() -> Column:
    return F.col("page") == PLAY_PAGE


def has_timestamp() -> Column:
    """Check that ``ts`` is not null, which is enough to order events and compute time differences."""
    return F.col("ts").isNotNull()


def has_valid_date() -> Column:
    """False also for a time that lies beyond the calendar, as from a clock that reports nanoseconds."""
    return epoch.is_valid_epoch_ms("ts")


def has_listener() -> Column:
    """Check that the user is logged in. Logged-out events have an empty or null user id."""
    return is_non_empty("userid")


def has_track() -> Column:
    return F.col("song").isNotNull() & F.col("artist").isNotNull()


def count_listeners() -> Column:
    """Return the exact distinct count of logged-in users, aliased as ``listeners``."""
    return F.count_distinct(F.when(has_listener(), F.col("userid"))).alias("listeners")


def plays(log: DataFrame) -> DataFrame:
    return log.where(is_play())


def filter_dated_plays(log: DataFrame) -> DataFrame:
    return log.where(is_play() & has_valid_date())


def filter_listener_plays(log: DataFrame) -> DataFrame:
    """Return plays with a valid date and a logged-in user."""
    return log.where(is_play() & has_valid_date() & has_listener())


def filter_session_plays(log: DataFrame) -> DataFrame:
    """Return logged-in plays with a non-null timestamp, session id and track key."""
    return plays(log).where(
        has_timestamp() & has_listener() & F.col("sessionid").isNotNull() & has_track()
    )


def deduplicate_track_plays(plays_df: DataFrame) -> DataFrame:
    """Return one row per play key and track, so that redelivered events count once."""
    return plays_df.select(*PLAY_KEY, *TRACK_KEY).distinct()


def fact_key_columns() -> list[Column]:
    return [
        epoch.epoch_ms_to_timestamp("ts").alias("start_time"),
        F.col("userid").alias("user_id"),
        F.col("sessionid").alias("session_id"),
    ]


def extract_play_details(log: DataFrame, *extra_columns: str) -> DataFrame:
    """Select the play columns that the fact table needs, renamed to match the lake schema."""
    return plays(log).select(
        *fact_key_columns(),
        "level",
        "location",
        F.col("useragent").alias("user_agent"),
        *TRACK_KEY,
        *extra_columns,
    )


def with_year_and_month(
    df: DataFrame, timestamp_column: str = "start_time"
) -> DataFrame:
    """Add the ``year`` and ``month`` partition columns, derived from ``timestamp_column`` in UTC."""
    epoch_ms = F.unix_millis(timestamp_column)
    return df.withColumns(
        {"year": epoch.year(epoch_ms), "month": epoch.month(epoch_ms)}
    )
