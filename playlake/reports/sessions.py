"""Session reports: summaries, song transitions, skip rates and song feedback."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlake.functions import epoch
from playlake.operators.frames import union_all
from playlake.operators.joins import lookup
from playlake.operators.ranking import keep_first, top_per_group
from playlake.operators.sequences import with_running_max
from playlake.plans.matching import with_catalog_id
from playlake.plans.plays import (
    PLAY_KEY,
    SESSION_KEY,
    TRACK_KEY,
    deduplicate_track_plays,
    has_listener,
    has_timestamp,
    is_play,
    filter_session_plays,
)
from playlake.plans.sessions import (
    with_time_bucket,
    get_session_items,
    transitions,
    with_session_leads,
)

SKIP_THRESHOLD_MS = 30 * epoch.SECOND_MS


def summarize_sessions(log: DataFrame) -> DataFrame:
    """Return one row per app session with its duration, exit page, and event, play and artist counts."""
    events = log.where(
        has_timestamp() & F.col("userid").isNotNull() & F.col("sessionid").isNotNull()
    )
    last_event = F.min(F.struct(F.bitwise_not("ts"), F.col("page").isNull(), "page"))
    session_stats = (
        events.select(*PLAY_KEY, "page")
        .distinct()
        .groupBy(*SESSION_KEY)
        .agg(
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            F.count("*").alias("events"),
            F.count_if(is_play()).alias("plays"),
            last_event["page"].alias("exit_page"),
        )
    )
    artist_counts = (
        events.where(is_play())
        .groupBy(*SESSION_KEY)
        .agg(F.count_distinct("artist").alias("artists"))
    )
    return session_stats.join(artist_counts, list(SESSION_KEY), "left").select(
        F.col("userid").alias("user_id"),
        F.col("sessionid").alias("session_id"),
        epoch.epoch_ms_to_timestamp("first_ts").alias("first_time"),
        epoch.epoch_ms_to_timestamp("last_ts").alias("last_time"),
        F.try_subtract("last_ts", "first_ts").alias("span_ms"),
        "events",
        "plays",
        F.zeroifnull("artists").alias("artists"),
        "exit_page",
    )


def next_songs(log: DataFrame, catalog: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the ``top_n`` songs that most often follow each song in a session, with transition probabilities."""
    edges = transitions(
        get_session_items(log, catalog, "song_id").distinct(), "song_id"
    )
    outgoing_totals = edges.groupBy("src").agg(F.sum("weight").alias("departures"))
    return lookup(
        top_per_group(edges, ["src"], [F.desc("weight"), "dst"], top_n),
        outgoing_totals,
        ["src"],
    ).select(
        F.col("src").alias("song_id"),
        "place",
        F.col("dst").alias("next_song_id"),
        F.col("weight").alias("transitions"),
        (F.col("weight") / F.col("departures")).alias("probability"),
    )


def skip_rates(
    log: DataFrame, catalog: DataFrame, threshold_ms: int = SKIP_THRESHOLD_MS
) -> DataFrame:
    """Compute the share of each song's plays that are followed by another play within ``threshold_ms``.

    The last play of a session is excluded because it has no next play to compare with. The next play
    need not match a catalog song, and plays with the same timestamp are not treated as consecutive.
    """
    track_plays = deduplicate_track_plays(filter_session_plays(log))
    play_keys = filter_session_plays(log).select(*PLAY_KEY).distinct()
    with_next_ts = with_session_leads(play_keys, ["ts"], "ts", {"next_ts": 1}).where(
        F.col("next_ts").isNotNull()
    )
    track_counts = (
        lookup(track_plays, with_next_ts, PLAY_KEY)
        .groupBy(*TRACK_KEY)
        .agg(
            F.count("*").alias("judged"),
            F.count_if(F.try_subtract("next_ts", "ts") < threshold_ms).alias("skipped"),
        )
    )
    return (
        with_catalog_id(track_counts, catalog, "song_id")
        .groupBy("song_id")
        .agg(
            F.sum("judged").alias("judged_plays"),
            F.sum("skipped").alias("skipped_plays"),
        )
        .withColumn("skip_rate", F.col("skipped_plays") / F.col("judged_plays"))
    )


def song_feedback(log: DataFrame, catalog: DataFrame) -> DataFrame:
    """Count likes and dislikes per song from each user's latest reaction to it; ties resolve to a dislike.

    Reaction events do not identify a song. Each is attributed to the session's latest play at or before
    its timestamp, and is dropped if that play does not match a catalog song.
    """
    events = log.where(
        has_timestamp() & has_listener() & F.col("sessionid").isNotNull()
    )
    reactions = events.where(F.col("page").isin("Like", "Dislike")).select(
        *PLAY_KEY, F.col("page").alias("reaction")
    )
    plays = with_catalog_id(
        events.where(is_play()).select(*PLAY_KEY, *TRACK_KEY),
        catalog,
        "song_id",
        "left",
    )
    events_by_ts = (
        union_all([plays.withColumn("played", F.lit(True)), reactions])
        .groupBy(*PLAY_KEY)
        .agg(*(F.min(name).alias(name) for name in ("played", "song_id", "reaction")))
    )
    play = F.when(F.col("played"), F.struct("ts", "song_id"))
    with_latest_play = with_running_max(
        with_time_bucket(events_by_ts), SESSION_KEY, "section", ["ts"], play, "playing"
    )
    song_reactions = with_latest_play.select(
        "userid", "playing.song_id", "ts", "reaction"
    ).dropna()
    latest_reactions = keep_first(
        song_reactions, ["userid", "song_id"], [F.desc("ts"), "reaction"]
    )
    likes = F.count_if(F.col("reaction") == "Like")
    return latest_reactions.groupBy("song_id").agg(
        likes.alias("likes"),
        (F.count("*") - likes).alias("dislikes"),
        (likes / F.count("*")).alias("like_share"),
    )
