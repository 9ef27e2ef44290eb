"""Store unmatched plays as pending until their song arrives in the catalog.

A large share of plays are unmatched and each catalog update resolves only a few, so the pending
table is append-only. Keys that have become facts are tracked in a small companion table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlake.lake.incremental import append_new_facts
from playlake.lake.layout import MONTH_PARTITION_COLUMNS
from playlake.operators.joins import lookup
from playlake.operators.ranking import keep_first
from playlake.plans.facts import FACT_DEDUP_ORDER
from playlake.plans.matching import (
    get_catalog_tracks,
    in_catalog,
    filter_not_in_catalog,
)
from playlake.plans.plays import (
    FACT_KEY,
    TRACK_KEY,
    extract_play_details,
    with_year_and_month,
)
from playlake.storage.tables import Table
from playlake.storage.workspace import materialize, scratch_scope


def get_pending_table(path: str) -> Table:
    schema = (
        "start_time timestamp, user_id string, session_id bigint, level string, location string, "
        "user_agent string, song string, artist string, year int, month int"
    )
    return Table(path, schema, MONTH_PARTITION_COLUMNS)


def defer_unmatched_plays(
    pending_table: Table, log_df: DataFrame, catalog_df: DataFrame
) -> int:
    """Append deduplicated plays whose fact key has no catalog match, and return the inserted row count.

    An existing pending key is marked as resolved if ``log_df`` contains a matched play for it.
    """
    plays_df = with_year_and_month(extract_play_details(log_df))
    matched_keys_df = in_catalog(plays_df, catalog_df).select(*FACT_KEY).distinct()
    unmatched_df = lookup(
        filter_not_in_catalog(plays_df, catalog_df),
        matched_keys_df,
        FACT_KEY,
        "left_anti",
        nulls_match=True,
    )
    existing_df = pending_table.read_touched(plays_df)
    superseded_df = lookup(
        existing_df, matched_keys_df, FACT_KEY, "left_semi", nulls_match=True
    )
    _get_resolved_keys_table(pending_table).append(
        _filter_unresolved(superseded_df, pending_table)
    )
    return pending_table.append(
        lookup(
            unmatched_df.distinct(),
            existing_df,
            pending_table.columns,
            "left_anti",
            nulls_match=True,
        )
    )


def rematch(pending_table: Table, updates_df: DataFrame, fact_table: Table) -> int:
    """Append pending plays that match ``updates_df`` to the fact table, and return the inserted row count.

    The earliest matching update takes precedence, and keys already in the fact table are left unchanged.
    """
    delivery_order = ["resolved_at", "track_id"]
    tracks_df = get_catalog_tracks(updates_df).select(
        *TRACK_KEY,
        "song_id",
        "artist_id",
        "track_id",
        F.col("delivered_at").alias("resolved_at"),
    )
    matched_df = lookup(
        pending_table.read(updates_df.sparkSession),
        keep_first(tracks_df, TRACK_KEY, delivery_order),
        TRACK_KEY,
    )
    with scratch_scope():
        resolved_df = materialize(
            keep_first(
                _filter_unresolved(matched_df, pending_table),
                FACT_KEY,
                [*delivery_order, *FACT_DEDUP_ORDER],
            )
        )
        inserted_count = append_new_facts(
            fact_table, resolved_df.drop(*TRACK_KEY, "track_id")
        )
        # Record resolved keys last, so a retry after a failure rematches them and skips existing facts.
        _get_resolved_keys_table(pending_table).append(resolved_df)
    return inserted_count


def read_pending_plays(spark: SparkSession, pending_table: Table) -> DataFrame:
    """Return the pending plays that are still unresolved, without reading the fact table."""
    return _filter_unresolved(pending_table.read(spark), pending_table)


def _get_resolved_keys_table(pending_table: Table) -> Table:
    return Table(
        f"{pending_table.path.rstrip('/')}.resolved",
        "start_time timestamp, user_id string, session_id bigint",
    )


def _filter_unresolved(df: DataFrame, pending_table: Table) -> DataFrame:
    resolved_table = _get_resolved_keys_table(pending_table)
    resolved_table.create(df.sparkSession)
    return lookup(
        df,
        resolved_table.read(df.sparkSession),
        FACT_KEY,
        "left_anti",
        nulls_match=True,
    )
