"""Late-arrival metrics and log-to-fact row count reconciliation."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playlake.functions import epoch
from playlake.functions.columns import sum_if
from playlake.functions.hashing import row_hash
from playlake.operators.frames import union_all
from playlake.operators.joins import with_match_flag
from playlake.plans import dimensions
from playlake.plans.matching import get_catalog_tracks
from playlake.plans.plays import fact_key_columns, is_play, plays


def count_late_arrivals(log: DataFrame) -> DataFrame:
    """Count total and resent log rows by delivery date and days late.

    A row is resent if the same event was delivered on an earlier date. Events are keyed by timestamp
    and a 128-bit content hash, which keeps long strings out of both shuffles. The first shuffle
    aggregates duplicates to one row per event and delivery date.
    """
    content_columns = [name for name in log.columns if name != "file_date"]
    event_key = ["ts", "high_hash", "low_hash"]
    deliveries = (
        log.withColumns(
            {
                "high_hash": row_hash(*content_columns, seed=1),
                "low_hash": row_hash(*content_columns, seed=2),
            }
        )
        .groupBy(*event_key, "file_date")
        .count()
        .withColumn(
            "first_delivered", F.min("file_date").over(Window.partitionBy(*event_key))
        )
    )
    return deliveries.groupBy(
        "file_date", F.datediff("file_date", epoch.date("ts")).alias("days_late")
    ).agg(
        F.sum("count").alias("log_rows"),
        sum_if(F.col("file_date") > F.col("first_delivered"), "count").alias(
            "resent_rows"
        ),
    )


def reconcile_log_with_facts(log: DataFrame, catalog: DataFrame) -> DataFrame:
    """For each event month, count the log rows that became facts and the rows dropped for each reason."""
    title_flagged = with_match_flag(
        plays(log),
        get_catalog_tracks(dimensions.songs(catalog)),
        ["song"],
        "title_known",
    )
    flagged_plays = with_match_flag(
        title_flagged, get_catalog_tracks(catalog), ["artist"], "artist_known"
    )
    non_plays = log.where(~is_play().eqNullSafe(True)).select("ts")
    drop_reason = (
        F.when(F.col("title_known").isNull(), "not_plays")
        .when(~F.col("title_known"), "no_title")
        .when(~F.col("artist_known"), "no_artist")
    )
    # Dropped rows get a null fact key, so partial aggregation reduces them to a few counts per task.
    outcome_counts = (
        union_all([flagged_plays, non_plays])
        .groupBy(
            epoch.year("ts").alias("year"),
            epoch.month("ts").alias("month"),
            drop_reason.alias("reason"),
            F.when(drop_reason.isNull(), F.struct(*fact_key_columns())).alias("fact"),
        )
        .count()
    )
    return outcome_counts.groupBy("year", "month").agg(
        F.sum("count").alias("log_rows"),
        *(
            sum_if(F.col("reason") == name, "count").alias(name)
            for name in ("not_plays", "no_title", "no_artist")
        ),
        sum_if(F.col("reason").isNull(), F.col("count") - 1).alias("repeats"),
        F.count("fact").alias("facts"),
    )
