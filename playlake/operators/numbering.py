"""Consecutive row numbers without a single-partition sort."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlake.functions.columns import ColumnOrName, array_literal, to_sort_keys
from playlake.storage.workspace import materialize


def number_rows(
    df: DataFrame, order_by: Sequence[ColumnOrName], output_col: str, start: int = 0
) -> DataFrame:
    """Add ``output_col`` with consecutive row numbers from ``start``. The ``order_by`` keys must have no ties.

    Range partitioning on the full sort key gives balanced partitions even if the leading columns are
    skewed. Range bounds are resampled on each evaluation, so the sorted rows are materialized before
    they are counted. One summary row per partition then yields each partition's offset.
    """
    sorted_df = materialize(
        df.orderBy(*to_sort_keys(*order_by)).withColumns(
            {
                "_partition": F.spark_partition_id(),
                "_position": F.monotonically_increasing_id(),
            }
        )
    )
    partition_stats = sorted(
        sorted_df.groupBy("_partition").agg(F.min("_position"), F.count("*")).collect()
    )
    offsets = [0] * (partition_stats[-1][0] + 1 if partition_stats else 1)
    for partition_id, first_position, row_count in partition_stats:
        offsets[partition_id] = start - first_position
        start += row_count
    offset = array_literal(offsets, "array<bigint>")[F.col("_partition")]
    return sorted_df.withColumn(output_col, F.col("_position") + offset).drop(
        "_partition", "_position"
    )
