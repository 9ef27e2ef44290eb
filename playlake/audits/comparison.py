"""Dry-run impact analysis: diff table versions before writing to the lake."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlake.lake.layout import MONTH_PARTITION_COLUMNS, TABLE_KEYS
from playlake.operators.frames import union_all
from playlake.operators.joins import lookup
from playlake.operators.numbering import number_rows
from playlake.plans import dimensions, facts
from playlake.plans.plays import FACT_KEY, plays
from playlake.storage.workspace import materialize


def count_changes(
    old: DataFrame, new: DataFrame, key: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Count the rows added, removed, changed and unchanged between two versions of a table.

    ``key`` must be unique in each version and is compared with null-safe equality. Counts are grouped
    by the ``by`` columns, which must be functionally dependent on the key.
    """

    def to_key_value(rows: DataFrame, value_alias: str) -> DataFrame:
        value_columns = [column for column in old.columns if column not in (*key, *by)]
        return rows.select(
            F.struct(*key, *by).alias("key"),
            F.struct(*value_columns).alias(value_alias),
        )

    joined = to_key_value(old, "old").join(to_key_value(new, "new"), "key", "full")
    return joined.groupBy(*(F.col("key")[name].alias(name) for name in by)).agg(
        F.count_if(F.col("old").isNull()).alias("added"),
        F.count_if(F.col("new").isNull()).alias("removed"),
        F.count_if(F.col("old") != F.col("new")).alias("changed"),
        F.count_if(F.col("old") == F.col("new")).alias("unchanged"),
    )


def compute_paired_matching_impact(log: DataFrame, catalog: DataFrame) -> DataFrame:
    """Count fact changes per month if title and artist name had to match the same catalog record.

    Locations, user agents and catalog ids are only sorted and compared, so they are shuffled as integer ranks.
    """
    log = _encode_as_ranks(plays(log), "location", "useragent")
    catalog = _encode_as_ranks(catalog, "song_id", "artist_id")
    catalog = materialize(catalog)
    independent_facts = _build_catalog_dependent_tables(log, catalog)["songplays"]
    return count_changes(
        independent_facts,
        facts.build_paired_facts(log, catalog),
        FACT_KEY,
        MONTH_PARTITION_COLUMNS,
    )


def compute_update_impact(
    log: DataFrame, catalog: DataFrame, updates: DataFrame
) -> DataFrame:
    """Count the changes a refresh would make to each table after upserting the latest update per song."""
    latest = dimensions.get_latest_deliveries(updates).select(*catalog.columns)
    updated_catalog = materialize(
        lookup(catalog, latest.select("song_id"), ["song_id"], "left_anti").unionByName(
            latest
        )
    )
    before = _build_catalog_dependent_tables(log, catalog)
    after = _build_catalog_dependent_tables(log, updated_catalog)
    return union_all(
        count_changes(before[name], after[name], TABLE_KEYS[name]).select(
            F.lit(name).alias("table_name"), "*"
        )
        for name in before
    )


def _encode_as_ranks(rows: DataFrame, *columns: str) -> DataFrame:
    """Encode the given columns as integer ranks, preserving sort order, equality and nulls."""
    encoded = rows
    for column in columns:
        ranks = number_rows(rows.select(column).dropna().distinct(), [column], "_rank")
        encoded = (
            lookup(encoded, ranks, [column], "left")
            .withColumn(column, F.col("_rank"))
            .drop("_rank")
        )
    return encoded


def _build_catalog_dependent_tables(
    log: DataFrame, catalog: DataFrame
) -> dict[str, DataFrame]:
    songs = dimensions.songs(catalog)
    artists = dimensions.artists(catalog)
    return {
        "songs": songs,
        "artists": artists,
        "songplays": facts.build_independent_facts(log, songs, artists),
    }
