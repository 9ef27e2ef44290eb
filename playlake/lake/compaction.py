"""Compact a table's small files into fewer, larger files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlake.functions.columns import estimate_row_bytes
from playlake.operators.frames import digest, get_shuffle_partitions
from playlake.operators.joins import lookup
from playlake.storage import files
from playlake.storage.tables import Table
from playlake.storage.workspace import materialize

# Uncompressed size; files are roughly half this size on disk.
TARGET_FILE_BYTES = 256 * 2**20


class CompactionError(Exception):
    """Raised when the compacted table's rows differ from the source."""


def compact(
    spark: SparkSession,
    source: Table,
    target: Table,
    file_bytes: int = TARGET_FILE_BYTES,
) -> DataFrame:
    """Compact ``source`` into a new, more coarsely partitioned ``target`` and verify that the rows match.

    Each target partition gets one file per ``file_bytes`` of row data, so small partitions have a
    single file and large ones are written in parallel. The source is left in place. Returns
    ``files_before`` and ``files_after`` for each target partition.
    """
    source_path, target_path = (
        f"{files.qualify_path(spark, table.path)}/" for table in (source, target)
    )
    if source_path.startswith(target_path) or target_path.startswith(source_path):
        raise ValueError("A table cannot be compacted onto itself.")
    partition_cols = target.partition_by
    # Opening the small files is the bottleneck, so materialize the source to read them only once.
    source_df = materialize(source.read_whole(spark))
    source_stats_df = source_df.groupBy(*partition_cols).agg(
        F.count_distinct("_file").alias("files_before"),
        F.sum(estimate_row_bytes(*source.columns)).alias("bytes"),
    )
    num_files = F.least(F.ceil(F.col("bytes") / file_bytes), F.col("files_before"))
    bucket = F.pmod(F.xxhash64(*source.columns), num_files)
    bucketed_df = lookup(
        source_df, source_stats_df, partition_cols, nulls_match=True
    ).withColumn("_piece", bucket)
    target.write_new(
        bucketed_df.repartition(
            get_shuffle_partitions(bucketed_df), *partition_cols, "_piece"
        ),
        arranged=True,
    )

    target_df = target.read_whole(spark)
    if digest(source_df.select(*source.columns)) != digest(
        target_df.select(*source.columns)
    ):
        raise CompactionError(f"{target.path} differs from {source.path}")
    target_stats_df = target_df.groupBy(*partition_cols).agg(
        F.count_distinct("_file").alias("files_after")
    )
    return lookup(
        source_stats_df.drop("bytes"), target_stats_df, partition_cols, nulls_match=True
    )
