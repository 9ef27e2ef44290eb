"""Top-N selection per group and deterministic deduplication."""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playlake.functions.columns import ColumnOrName, to_sort_keys
from playlake.operators.frames import create_literal_df, get_shuffle_partitions

# Up to this limit Spark, by default, applies the window group limit map-side, before the shuffle.
MAX_TOP_N = 1000

# Enough rows per task to avoid small files, and few enough to sort in memory.
ROWS_PER_TASK_RANGE = (100_000, 750_000)

# Number of hash buckets per table partition used to detect hot keys.
_KEY_BUCKETS = 64


class PartitionSize(NamedTuple):
    folder_hash: int
    rows: int
    fullest_bucket: int


def top_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[ColumnOrName],
    places: int,
    rank_col: str = "place",
) -> DataFrame:
    """Keep the top ``places`` rows of each group, numbered from 1 in ``rank_col``.

    Column names in ``order_by`` sort ascending with nulls last. Each map task emits at most ``places``
    rows per group, so a skewed group is never shuffled to one task in full.
    """
    if not 1 <= places <= MAX_TOP_N:
        raise ValueError(f"places must lie between 1 and {MAX_TOP_N}, not {places}")
    window = Window.partitionBy(*group_cols).orderBy(*to_sort_keys(*order_by))
    return df.withColumn(rank_col, F.row_number().over(window)).where(
        F.col(rank_col) <= places
    )


def keep_first(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName] | None = None
) -> DataFrame:
    """Deduplicate on ``keys``, keeping the first row by ``order_by``. Null keys compare equal.

    The default ordering is all other columns from left to right. Unlike ``dropDuplicates``, the
    result then depends on neither row order nor partitioning, so task retries are deterministic.
    """
    if order_by is None:
        order_by = [column for column in df.columns if column not in keys]
    if not order_by:
        return df.distinct()
    return top_per_group(df, keys, order_by, 1, "_place").drop("_place")


def compute_partition_sizes(
    df: DataFrame,
    keys: Sequence[str],
    partition_cols: Sequence[str],
    verify_cols: Sequence[str] = (),
) -> list[PartitionSize]:
    """Count the rows in each table partition and in its largest key bucket.

    The same scan reads every value of ``verify_cols``, so that corrupt data in them fails here.
    """
    value_count = sum(map(F.count, verify_cols), F.lit(0)).alias("values")
    by_bucket = df.groupBy(
        _partition_hash(partition_cols), F.pmod(F.xxhash64(*keys), _KEY_BUCKETS)
    )
    bucket_counts = by_bucket.agg(F.count("*").alias("count"), value_count)
    sizes = (
        bucket_counts.groupBy("_folder")
        .agg(F.sum("count"), F.max("count"), F.sum("values"))
        .collect()
    )
    return [
        PartitionSize(partition_hash, size, max_bucket_size)
        for partition_hash, size, max_bucket_size, _ in sizes
    ]


def deduplicate_by_partition(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    partition_cols: Sequence[str],
    estimate: DataFrame | Sequence[PartitionSize],
    task_rows: tuple[int, int] = ROWS_PER_TASK_RANGE,
) -> DataFrame:
    """Deduplicate like ``keep_first``, using the same shuffle to cluster rows for a partitioned write.

    ``keys`` must determine ``partition_cols``. Each table partition is split by key across as many
    tasks as its size requires. ``estimate`` is either the result of ``compute_partition_sizes`` or a
    DataFrame, counted eagerly, that has the key and partition columns and is cheaper to compute
    than ``df``. The sizes affect load balancing but never the result.
    If a key has enough duplicates to fill a task, deduplication runs in a separate shuffle first.
    """
    sizes = (
        compute_partition_sizes(estimate, keys, partition_cols)
        if isinstance(estimate, DataFrame)
        else estimate
    )
    min_rows, max_rows = task_rows
    target_rows = min(
        max(sum(size for _, size, _ in sizes) / get_shuffle_partitions(df), min_rows),
        max_rows,
    )
    if not sizes or any(
        max_bucket_size - size / _KEY_BUCKETS > target_rows
        for _, size, max_bucket_size in sizes
    ):
        return keep_first(df, keys, order_by).hint("rebalance", *partition_cols)

    task_counts = {
        partition_hash: math.ceil(size / target_rows)
        for partition_hash, size, _ in sorted(sizes)
    }
    *task_offsets, num_tasks = accumulate(task_counts.values(), initial=0)
    task_ranges = zip(task_counts, task_offsets, task_counts.values(), strict=True)
    task_ranges_df = create_literal_df(
        df.sparkSession, task_ranges, "_folder bigint, _start int, _width int"
    )
    joined = df.select("*", _partition_hash(partition_cols)).join(
        F.broadcast(task_ranges_df), "_folder", "left"
    )
    task_id = F.coalesce(
        F.col("_start") + F.pmod(F.xxhash64(*keys), "_width"),
        F.pmod(F.xxhash64(*keys), num_tasks),
    )
    repartitioned = joined.select(
        *df.columns, task_id.cast("int").alias("_task")
    ).repartitionById(num_tasks, "_task")
    return keep_first(repartitioned, [*keys, "_task"], order_by).drop("_task")


def _partition_hash(partition_cols: Sequence[str]) -> Column:
    return F.xxhash64(*partition_cols).alias("_folder")
