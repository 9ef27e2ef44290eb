"""Dimension tables of the star schema. Null keys compare equal, and no data cleansing is applied."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playlake.functions import epoch
from playlake.functions.columns import ColumnOrName
from playlake.functions.text import is_non_empty
from playlake.operators.ranking import keep_first
from playlake.operators.sequences import with_lead_lag, with_running_total
from playlake.plans.plays import has_valid_date, has_listener, plays

USER_ATTRIBUTES = ("first_name", "last_name", "gender", "level")


def songs(catalog: DataFrame) -> DataFrame:
    """Return one record per song id, keeping the title that sorts first. Plays are matched against that title."""
    return keep_first(
        catalog.select("song_id", "title", "artist_id", "year", "duration"), ["song_id"]
    )


def latest_delivery_first() -> list[Column]:
    """Return the sort order for song versions: latest delivery first, original catalogue record last."""
    return [F.desc_nulls_last("delivered_at"), F.desc("track_id")]


def get_latest_deliveries(updates: DataFrame) -> DataFrame:
    """Return the latest update for each non-null song id."""
    return keep_first(
        updates.where(F.col("song_id").isNotNull()),
        ["song_id"],
        latest_delivery_first(),
    )


def artists(catalog: DataFrame) -> DataFrame:
    """Return one record per artist id and name, so that every credited name can be matched.

    Joining facts to it on the id alone causes fan-out; use ``build_canonical_artists`` for that.
    """
    attributes = [
        F.col(f"artist_{name}").alias(name)
        for name in ("name", "location", "latitude", "longitude")
    ]
    return keep_first(catalog.select("artist_id", *attributes), ["artist_id", "name"])


def latest_play_first() -> list[ColumnOrName]:
    """Return the sort order for user versions: latest play first, null timestamps last."""
    return [F.desc_nulls_last("last_played"), *USER_ATTRIBUTES]


def extract_user_versions(events: DataFrame) -> DataFrame:
    """Extract the user attributes from each play, with its timestamp as ``last_played``."""
    versions = plays(events).select(
        "userid",
        "firstname",
        "lastname",
        "gender",
        "level",
        epoch.epoch_ms_to_timestamp("ts"),
    )
    return versions.toDF("user_id", *USER_ATTRIBUTES, "last_played")


def latest_versions(versions: DataFrame) -> DataFrame:
    """Return each user's latest version. Duplicates are hash-aggregated first to avoid sorting every play."""
    distinct_versions = versions.groupBy("user_id", *USER_ATTRIBUTES).agg(
        F.max("last_played").alias("last_played")
    )
    return keep_first(distinct_versions, ["user_id"], latest_play_first())


def users(events: DataFrame) -> DataFrame:
    """Return every user who played a song, with their current name, gender and subscription level."""
    return latest_versions(extract_user_versions(events)).drop("last_played")


def time(events: DataFrame) -> DataFrame:
    """Return each distinct play timestamp with its UTC date parts, including plays of songs not in the catalogue."""
    date_parts = {
        "hour": epoch.hour,
        "day": epoch.day,
        "week": epoch.week,
        "month": epoch.month,
        "year": epoch.year,
        "weekday": epoch.weekday,
    }
    timestamps = (
        plays(events)
        .select(epoch.epoch_ms_to_timestamp("ts").alias("start_time"))
        .distinct()
    )
    return timestamps.withColumns(
        {
            name: extract(F.unix_millis("start_time"))
            for name, extract in date_parts.items()
        }
    )


def build_canonical_artists(catalog: DataFrame) -> DataFrame:
    """Return one row per artist id with its most frequent name and location, and distinct name and song counts."""
    value_counts = (
        catalog.where(F.col("artist_id").isNotNull())
        .unpivot(
            "artist_id", ["artist_name", "artist_location", "song_id"], "field", "value"
        )
        .groupBy("artist_id", "field", "value")
        .agg(F.count("*").alias("votes"))
    )

    def has_value_for(field: str) -> Column:
        return (F.col("field") == field) & is_non_empty("value")

    def most_frequent(field: str) -> Column:
        return F.min(F.when(has_value_for(field), F.struct(-F.col("votes"), "value")))[
            "value"
        ]

    return value_counts.groupBy("artist_id").agg(
        most_frequent("artist_name").alias("name"),
        most_frequent("artist_location").alias("location"),
        F.count_if(has_value_for("artist_name")).alias("names"),
        F.count_if((F.col("field") == "song_id") & F.col("value").isNotNull()).alias(
            "songs"
        ),
    )


def build_level_history(events: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each user's subscription level, with no gaps or overlaps between versions.

    Events from all pages are included. Conflicts at the same timestamp resolve to the maximum level.
    """
    levels = (
        events.where(has_valid_date() & has_listener() & F.col("level").isNotNull())
        .groupBy(F.col("userid").alias("user_id"), "ts")
        .agg(F.max("level").alias("level"))
        .withColumn("hour", epoch.period("ts", epoch.HOUR_MS))
    )
    window_args = {"group": ["user_id"], "section": "hour", "order": ["ts"]}
    is_change = ~F.col("level").eqNullSafe(F.col("level_before"))

    # Most events repeat the previous level. Dropping them within each hour shrinks the input to all later steps.
    hourly_window = Window.partitionBy("user_id", "hour").orderBy("ts")
    candidates = levels.withColumn(
        "level_before", F.lag("level").over(hourly_window)
    ).where(is_change)
    changes = with_lead_lag(
        candidates, **window_args, value="level", offsets={"level_before": -1}
    ).where(is_change)

    versions = with_running_total(
        changes, **window_args, value=F.lit(1), name="version"
    )
    return with_lead_lag(
        versions, **window_args, value="ts", offsets={"next_ts": 1}
    ).select(
        "user_id",
        F.col("version").cast("int"),
        "level",
        epoch.epoch_ms_to_timestamp("ts").alias("valid_from"),
        epoch.epoch_ms_to_timestamp("next_ts").alias("valid_to"),
    )
