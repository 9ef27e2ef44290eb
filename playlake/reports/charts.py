"""Rankings of songs and artists."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playlake.functions import epoch
from playlake.operators.joins import lookup
from playlake.operators.ranking import top_per_group
from playlake.plans.matching import with_catalog_id
from playlake.plans.plays import (
    count_listeners,
    deduplicate_track_plays,
    has_listener,
    plays,
    filter_dated_plays,
)
from playlake.storage.workspace import materialize


def weekly_song_chart(
    log: DataFrame, catalog: DataFrame, places: int = 40
) -> DataFrame:
    """Return each week's most played songs, with their rank among all songs in the previous week."""
    weekly_counts = _aggregate_plays_by_period(
        log, catalog, "song_id", epoch.week_start("ts").alias("week_start")
    )
    chart = top_per_group(
        weekly_counts, ["week_start"], [F.desc("plays"), "song_id"], places
    )
    previous_counts = weekly_counts.select(
        F.date_add("week_start", 7).alias("week_start"), "song_id", "plays"
    )
    previous_ranks = _compute_weekly_ranks(
        previous_counts, chart.select("week_start", "song_id")
    )
    return lookup(chart, previous_ranks, ["week_start", "song_id"], "left").select(
        "week_start", "place", "song_id", "plays", "listeners", "previous_place"
    )


def _compute_weekly_ranks(
    weekly_counts: DataFrame, target_songs: DataFrame
) -> DataFrame:
    """Rank a small set of target songs per week by counting the songs ranked at or above each one.

    Using ``row_number`` instead would sort all of a week's songs in a single task.
    """
    sort_key = F.struct((-F.col("plays")).alias("deficit"), "song_id")
    target_sort_keys = (
        lookup(weekly_counts, target_songs, ["week_start", "song_id"], "left_semi")
        .groupBy("week_start")
        .agg(F.collect_list(sort_key).alias("targets"))
    )
    return (
        lookup(weekly_counts, target_sort_keys, ["week_start"])
        .withColumn("target", F.explode("targets"))
        .where(sort_key <= F.col("target"))
        .groupBy("week_start", F.col("target.song_id").alias("song_id"))
        .agg(F.count("*").cast("int").alias("previous_place"))
    )


def top_artists_by_location(
    log: DataFrame, catalog: DataFrame, places: int = 5
) -> DataFrame:
    """Return the top artists by listener count in each listening location, with their share of its audience."""
    listener_plays = (
        plays(log).where(has_listener()).select("location", "userid", "song", "artist")
    )
    artist_listeners = with_catalog_id(listener_plays, catalog, "artist_id").distinct()
    listener_counts = artist_listeners.groupBy("location", "artist_id").agg(
        F.count("*").alias("listeners")
    )
    audience_sizes = artist_listeners.groupBy("location").agg(
        F.count_distinct("userid").alias("audience")
    )
    top_artists = top_per_group(
        listener_counts, ["location"], [F.desc("listeners"), "artist_id"], places
    )
    return lookup(top_artists, audience_sizes, ["location"], nulls_match=True).select(
        "location",
        "place",
        "artist_id",
        "listeners",
        (F.col("listeners") / F.col("audience")).alias("reach"),
    )


def artist_monthly_share(log: DataFrame, catalog: DataFrame) -> DataFrame:
    """Compute each artist's monthly plays, listeners, share of plays and month-over-month change in plays."""
    monthly_counts = _aggregate_plays_by_period(
        log, catalog, "artist_id", epoch.month_start("ts").alias("month_start")
    )
    monthly_totals = monthly_counts.groupBy("month_start").agg(
        F.sum("plays").alias("all_plays")
    )
    artist_window = Window.partitionBy("artist_id").orderBy("month_start")
    is_consecutive_month = F.lag("month_start").over(artist_window) == F.add_months(
        "month_start", -1
    )
    previous_plays = F.when(
        is_consecutive_month, F.lag("plays").over(artist_window)
    ).otherwise(0)
    return lookup(monthly_counts, monthly_totals, ["month_start"]).select(
        *monthly_counts.columns,
        (F.col("plays") / F.col("all_plays")).alias("play_share"),
        (F.col("plays") - previous_plays).alias("plays_change"),
    )


def _aggregate_plays_by_period(
    log: DataFrame, catalog: DataFrame, id_column: str, period: Column
) -> DataFrame:
    """Count plays and listeners by ``id_column`` and period. Materialized because each chart reuses the result."""
    matched_plays = with_catalog_id(
        deduplicate_track_plays(filter_dated_plays(log)), catalog, id_column
    )
    return materialize(
        matched_plays.groupBy(id_column, period).agg(
            F.count("*").alias("plays"), count_listeners()
        )
    )
