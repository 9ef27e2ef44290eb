"""Delete accounts from the lake for retention policies or erasure requests."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlake.lake.incremental import fact_table, reserve_stored_ids
from playlake.lake.layout import Lake
from playlake.plans.plays import has_listener

# Tables that contain personal data.
PERSONAL_DATA_TABLES = ("songplays", "users")


def find_dormant_accounts(log_df: DataFrame, days: int = 28) -> DataFrame:
    """Return each ``user_id`` whose latest ``file_date`` is at least ``days`` days before the latest in the log."""
    max_file_date = F.lit(log_df.agg(F.max("file_date")).first()[0]).cast("date")
    last_seen_df = (
        log_df.where(has_listener())
        .groupBy("userid")
        .agg(F.max("file_date").alias("last_seen"))
    )
    return last_seen_df.where(F.datediff(max_file_date, "last_seen") >= days).select(
        F.col("userid").alias("user_id")
    )


def erase_users(lake: Lake, accounts_df: DataFrame) -> None:
    """Delete the facts and user rows for every ``user_id`` in ``accounts_df``, leaving other rows unchanged.

    Only affected month partitions are rewritten, and incremental load columns are preserved.
    Facts are deleted first so they are never orphaned. The call is idempotent: a retry completes
    an interrupted run, and rerunning after success writes nothing.
    """
    songplays_table = fact_table(lake.table("songplays").path)
    reserve_stored_ids(accounts_df.sparkSession, songplays_table)
    for table in (songplays_table, lake.table("users")):
        table.erase(accounts_df.select(F.col("user_id").cast("string")).distinct())
