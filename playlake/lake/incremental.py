"""Incremental loads into the fact table."""

from __future__ import annotations

import datetime
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlake import schemas
from playlake.functions.columns import zero_if_null
from playlake.lake.layout import MONTH_PARTITION_COLUMNS
from playlake.operators.frames import cached, create_literal_df
from playlake.operators.joins import lookup
from playlake.plans import facts
from playlake.plans.matching import build_track_lookup
from playlake.plans.plays import FACT_KEY
from playlake.storage import files
from playlake.storage.tables import Table
from playlake.storage.workspace import materialize, release, scratch_scope


def fact_table(path: str) -> Table:
    """Return the fact table with lineage columns for each row's load month or the catalog update that resolved it."""
    return Table(
        path,
        f"{schemas.SONGPLAYS}, load_month date, resolved_at timestamp",
        MONTH_PARTITION_COLUMNS,
    )


def load_by_month(
    table: Table, log_df: DataFrame, catalog_df: DataFrame
) -> Iterator[tuple[datetime.date, int]]:
    """Load the log by ``file_date`` month, oldest first, yielding each month and its inserted row count."""
    months = log_df.select(F.trunc("file_date", "month")).distinct().collect()
    tracks_df = materialize(build_track_lookup(catalog_df))
    for (month,) in sorted(months):
        batch_df = log_df.where(
            F.col("file_date").between(month, F.last_day(F.lit(month)))
        )
        yield month, append_new_facts(
            table,
            facts.build_facts_from_tracks(batch_df, tracks_df).withColumn(
                "load_month", F.lit(month)
            ),
        )
    release(tracks_df)


def load_plays(
    table: Table, batch_df: DataFrame, catalog_df: DataFrame, load_month: datetime.date
) -> int:
    """Append a batch's new facts, partitioned by event month, and return the inserted row count."""
    return append_new_facts(
        table,
        facts.build_paired_facts(batch_df, catalog_df).withColumn(
            "load_month", F.lit(load_month)
        ),
    )


def append_new_facts(table: Table, incoming_df: DataFrame) -> int:
    """Assign IDs to facts with new keys, append them and return the inserted row count.

    Existing files are never rewritten, and only keys in the affected partitions and time range
    are read. Rows written by an earlier attempt are skipped, so the call is idempotent and safe
    to retry.
    """
    spark = incoming_df.sparkSession
    table.finish_revision(spark)
    first_id = _get_next_id(spark, table)
    with scratch_scope():
        with cached(incoming_df):
            incoming_count, existing_df = _get_count_and_overlapping_facts(
                table, incoming_df
            )
            new_df = lookup(
                incoming_df,
                existing_df.select(*FACT_KEY),
                FACT_KEY,
                "left_anti",
                nulls_match=True,
            )
            with_ids_df = facts.with_dense_ids(new_df, first_id)
        if files.exists(spark, table.path) and with_ids_df.isEmpty():
            return 0
        # Reserve IDs before writing, so a failure can leave gaps but never duplicate IDs.
        files.write_marker(
            spark, _next_id_marker_path(table), str(first_id + incoming_count)
        )
        inserted_count = table.append(with_ids_df.to(existing_df.schema), arranged=True)
        if inserted_count < incoming_count:
            files.write_marker(
                spark, _next_id_marker_path(table), str(first_id + inserted_count)
            )
    return inserted_count


def reserve_stored_ids(spark: SparkSession, table: Table) -> None:
    """Persist the ID high-water mark so later loads never reuse an ID, even after its row is deleted."""
    table.finish_revision(spark)
    if files.exists(spark, table.path) and not files.read_marker(
        spark, _next_id_marker_path(table)
    ):
        files.write_marker(
            spark, _next_id_marker_path(table), str(_get_next_id(spark, table))
        )


def _get_count_and_overlapping_facts(
    table: Table, incoming_df: DataFrame
) -> tuple[int, DataFrame]:
    """Scan ``incoming_df`` once and return its row count and the existing facts in its partitions and time range."""
    micros = F.unix_micros("start_time")
    agg_exprs = (
        F.count("*").alias("size"),
        F.min(micros).alias("first"),
        F.max(micros).alias("last"),
    )
    partition_stats = incoming_df.groupBy(*table.partition_by).agg(*agg_exprs).collect()
    bounds = [
        bound
        for row in partition_stats
        for bound in (row.first, row.last)
        if bound is not None
    ]
    time_range = min(bounds, default=None), max(bounds, default=None)
    in_time_range = F.col("start_time").between(
        *(F.timestamp_micros(F.lit(bound).cast("long")) for bound in time_range)
    )
    partition_values = [
        [row[name] for name in table.partition_by] for row in partition_stats
    ]
    partition_schema = incoming_df.select(*table.partition_by).schema.simpleString()
    existing_df = table.read_touched(
        create_literal_df(incoming_df.sparkSession, partition_values, partition_schema)
    )
    return sum(row.size for row in partition_stats), existing_df.where(
        in_time_range | F.col("start_time").isNull()
    )


def _next_id_marker_path(table: Table) -> str:
    return f"{table.path}/_NEXT_ID"


def _get_next_id(spark: SparkSession, table: Table) -> int:
    """Return the next available ID, scanning the table only if there is no marker file."""
    if next_id := files.read_marker(spark, _next_id_marker_path(table)):
        return int(next_id)
    if not files.exists(spark, table.path):
        return 0
    return table.read(spark).agg(zero_if_null(F.max("songplay_id") + 1)).first()[0]
