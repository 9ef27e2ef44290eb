"""Play sequences and transitions within sessions."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlake.functions import epoch
from playlake.operators.frames import get_shuffle_partitions
from playlake.operators.sequences import with_lead_lag
from playlake.plans.matching import with_catalog_id
from playlake.plans.plays import PLAY_KEY, SESSION_KEY, TRACK_KEY, filter_session_plays


def get_session_items(log: DataFrame, catalog: DataFrame, id_column: str) -> DataFrame:
    """Return the play key and song or artist id (``id_column``) of session plays. May contain duplicates."""
    return with_catalog_id(
        filter_session_plays(log).select(*PLAY_KEY, *TRACK_KEY), catalog, id_column
    )


def with_time_bucket(df: DataFrame) -> DataFrame:
    """Add a time bucket column, ``section``, used to split arbitrarily large sessions across tasks.

    Narrow buckets spread a skewed session over more tasks, but produce more boundary rows that must be
    processed together. The width is chosen to give roughly one bucket per shuffle partition each month.
    """
    width_ms = min(
        max(30 * epoch.DAY_MS // get_shuffle_partitions(df), epoch.MINUTE_MS),
        2 * epoch.HOUR_MS,
    )
    return df.withColumn("section", epoch.period("ts", width_ms))


def with_session_leads(
    df: DataFrame,
    order_by: Sequence[str],
    value_column: str,
    offsets: Mapping[str, int],
) -> DataFrame:
    """Add lead values of ``value_column`` at the given ``offsets`` within each session."""
    return with_lead_lag(
        with_time_bucket(df), SESSION_KEY, "section", order_by, value_column, offsets
    ).drop("section")


def transitions(items: DataFrame, id_column: str, max_offset: int = 1) -> DataFrame:
    """Count, as ``weight``, how often ``dst`` follows a different item ``src`` within ``max_offset`` plays.

    ``items`` must be deduplicated session items. Timestamp ties are broken by id.
    """
    offsets = {f"_after_{offset}": offset for offset in range(1, max_offset + 1)}
    items_with_leads = with_session_leads(items, ["ts", id_column], id_column, offsets)
    edges = items_with_leads.select(
        F.col(id_column).alias("src"), F.explode(F.array(*offsets)).alias("dst")
    )
    return (
        edges.where(F.col("src") != F.col("dst"))
        .groupBy("src", "dst")
        .agg(F.count("*").alias("weight"))
    )
