"""Build the songplays fact table: one row per timestamp, user and session with a catalog match."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from playlake import schemas
from playlake.functions import epoch
from playlake.operators.joins import lookup
from playlake.operators.numbering import number_rows
from playlake.operators.ranking import (
    PartitionSize,
    compute_partition_sizes,
    keep_first,
    deduplicate_by_partition,
)
from playlake.plans.matching import get_catalog_tracks, build_track_lookup
from playlake.plans.plays import (
    FACT_KEY,
    TRACK_KEY,
    fact_key_columns,
    filter_listener_plays,
    extract_play_details,
    plays,
    with_year_and_month,
)

# Sort order for deduplication: the first matched play per fact key is kept.
FACT_DEDUP_ORDER = ("level", "song_id", "artist_id", "location", "user_agent")


def compute_month_sizes(
    log: DataFrame, also_read: Sequence[str] = ()
) -> list[PartitionSize]:
    """Compute monthly partition sizes for all plays, matched or not. Undated plays share one partition."""
    extra_columns = {f"_read_{index}": name for index, name in enumerate(also_read)}
    keys = plays(log).select(
        *fact_key_columns(),
        *(F.col(name).alias(alias) for alias, name in extra_columns.items()),
    )
    return compute_partition_sizes(
        with_year_and_month(keys), FACT_KEY, ("year", "month"), list(extra_columns)
    )


def build_independent_facts(
    log: DataFrame,
    songs: DataFrame,
    artists: DataFrame,
    by_month: bool = False,
    months: Sequence[PartitionSize] | None = None,
) -> DataFrame:
    """Build facts for plays whose title is in ``songs`` and whose artist name is in ``artists``.

    The two lookups are independent, so a fact can pair one artist's song with another artist.
    They run once per distinct track, so the plays are joined only once regardless of catalog size.

    With ``by_month``, the output is clustered by month and can be written without another shuffle.
    In that case, passing the result of ``compute_month_sizes`` as ``months`` saves a scan of the log.
    """
    song_ids = songs.groupBy(F.col("title").alias("song")).agg(
        F.min("song_id").alias("song_id")
    )
    artist_ids = artists.groupBy(F.col("name").alias("artist")).agg(
        F.min("artist_id").alias("artist_id")
    )
    play_details = extract_play_details(log)
    tracks = lookup(
        lookup(play_details.select(*TRACK_KEY).distinct(), song_ids, ["song"]),
        artist_ids,
        ["artist"],
    )
    matches = lookup(play_details, tracks, TRACK_KEY)
    if not by_month:
        return _deduplicate_facts(matches)
    matches_with_month = with_year_and_month(matches.drop(*TRACK_KEY))
    size_source = with_year_and_month(play_details) if months is None else months
    return deduplicate_by_partition(
        matches_with_month, FACT_KEY, FACT_DEDUP_ORDER, ("year", "month"), size_source
    )


def build_paired_facts(log: DataFrame, catalog: DataFrame) -> DataFrame:
    """Build facts for plays whose title and artist name match the same catalog record."""
    return build_facts_from_tracks(log, build_track_lookup(catalog))


def build_facts_from_tracks(log: DataFrame, track_lookup: DataFrame) -> DataFrame:
    """Build the same facts as ``build_paired_facts`` from a precomputed ``build_track_lookup`` result."""
    return _deduplicate_facts(
        lookup(extract_play_details(log), track_lookup, TRACK_KEY)
    )


def _deduplicate_facts(matches: DataFrame) -> DataFrame:
    return with_year_and_month(
        keep_first(matches.drop(*TRACK_KEY), FACT_KEY, FACT_DEDUP_ORDER)
    )


def with_unique_ids(facts: DataFrame) -> DataFrame:
    """Add a unique ``songplay_id`` that is cheap to generate, but has gaps and depends on the partitioning."""
    return facts.withColumn("songplay_id", F.monotonically_increasing_id())


def with_dense_ids(facts: DataFrame, start: int = 0) -> DataFrame:
    """Add a deterministic, consecutive ``songplay_id`` in fact key order."""
    return number_rows(facts, FACT_KEY, "songplay_id", start)


def as_songplays(facts: DataFrame) -> DataFrame:
    """Select the songplays columns in schema order. ``facts`` must already have a ``songplay_id``."""
    return facts.select(*StructType.fromDDL(schemas.SONGPLAYS).fieldNames())


def build_enriched_plays(log: DataFrame, catalog: DataFrame) -> DataFrame:
    """Denormalize logged-in plays with their song, artist, current subscription level, hour and weekday."""
    events = filter_listener_plays(log)
    song_columns = ["song_id", "artist_id", "title", "release_year", "duration"]
    catalog_tracks = (
        get_catalog_tracks(catalog.dropna(subset=["song_id", "artist_id"]))
        .withColumns({"title": F.col("song"), "release_year": F.col("year")})
        .select(*TRACK_KEY, *song_columns)
    )
    name_counts = (
        catalog.where(F.col("artist_name").isNotNull())
        .groupBy("artist_id", "artist_name")
        .count()
    )
    canonical_names = keep_first(
        name_counts, ["artist_id"], [F.desc("count"), "artist_name"]
    ).drop("count")
    # Join artist names to the catalog first to avoid an extra join on the plays.
    songs = lookup(
        keep_first(catalog_tracks, TRACK_KEY), canonical_names, ["artist_id"], "left"
    )
    levels = events.groupBy("userid", F.col("level").alias("current_level")).agg(
        F.max("ts").alias("ts")
    )
    current_levels = keep_first(
        levels, ["userid"], [F.desc("ts"), "current_level"]
    ).drop("ts")

    plays_with_level = lookup(events, current_levels, ["userid"]).select(
        *fact_key_columns(), *TRACK_KEY, "current_level"
    )
    epoch_ms = F.unix_millis("start_time")
    return keep_first(
        lookup(plays_with_level, songs, TRACK_KEY), FACT_KEY, song_columns
    ).select(
        *FACT_KEY,
        *song_columns,
        "artist_name",
        "current_level",
        epoch.hour(epoch_ms).alias("hour"),
        epoch.weekday(epoch_ms).alias("weekday"),
    )
