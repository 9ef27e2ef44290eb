"""Window functions for ordered groups that are too large for one task.

The caller provides a ``section`` column that splits each group into contiguous ranges of its sort
order, such as the hour of an event's timestamp. Sections are processed in parallel, and only a few
rows per section are combined to propagate results across section boundaries.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playlake.functions.columns import ColumnOrName, zero_if_null
from playlake.operators.joins import lookup


def with_lead_lag(
    rows: DataFrame,
    group: Sequence[str],
    section: str,
    order: Sequence[str],
    value: str,
    offsets: Mapping[str, int],
) -> DataFrame:
    """Add ``lead`` and ``lag`` columns for ``value`` within each group.

    ``offsets`` maps each output column to a row offset: 1 is the next row and -1 the previous one.
    """
    max_offset = max(abs(offset) for offset in offsets.values())
    section_window = Window.partitionBy(*group, section).orderBy(*order)
    # Wrap the value in a struct to distinguish a null value from a missing row.
    wrapped = F.struct(value)
    is_interior = F.lag(F.lit(True), max_offset).over(section_window) & F.lead(
        F.lit(True), max_offset
    ).over(section_window)
    partial_df = rows.withColumns(
        {
            "_inner_section": F.when(is_interior, F.col(section)),
            **{
                name: F.lead(wrapped, offset).over(section_window)
                for name, offset in offsets.items()
            },
        }
    )
    # A group's section boundary rows share one window partition, which fills in their missing values.
    boundary_window = Window.partitionBy(*group, "_inner_section").orderBy(*order)
    output_cols = {
        name: F.coalesce(name, F.lead(wrapped, offset).over(boundary_window))[value]
        for name, offset in offsets.items()
    }
    return partial_df.withColumns(output_cols).drop("_inner_section")


def with_running_total(
    rows: DataFrame,
    group: Sequence[str],
    section: str,
    order: Sequence[str],
    value: ColumnOrName,
    name: str,
) -> DataFrame:
    """Add column ``name`` with the running sum of ``value`` per group, including the current row."""
    return _with_running_aggregate(
        rows,
        group,
        section,
        order,
        F.sum,
        value,
        name,
        lambda a, b: zero_if_null(a) + zero_if_null(b),
    )


def with_running_max(
    rows: DataFrame,
    group: Sequence[str],
    section: str,
    order: Sequence[str],
    value: ColumnOrName,
    name: str,
) -> DataFrame:
    """Add column ``name`` with the running maximum of non-null ``value`` per group, including the current row."""
    return _with_running_aggregate(
        rows, group, section, order, F.max, value, name, F.greatest
    )


def _with_running_aggregate(
    rows: DataFrame,
    group: Sequence[str],
    section: str,
    order: Sequence[str],
    aggregate: Callable[[ColumnOrName], Column],
    value: ColumnOrName,
    name: str,
    combine: Callable[[Column, Column], Column],
) -> DataFrame:
    # Use one struct as both window and join key, so they share a shuffle and the join is null-safe.
    section_key = F.struct(*group, section).alias("_stretch")
    preceding_window = (
        Window.partitionBy(*group)
        .orderBy(section)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prefix_aggregates = (
        rows.groupBy(*group, section)
        .agg(aggregate(value).alias("_subtotal"))
        .select(
            section_key, aggregate("_subtotal").over(preceding_window).alias("_carried")
        )
    )
    running_window = (
        Window.partitionBy("_stretch")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        rows.select("*", section_key)
        .join(prefix_aggregates, "_stretch")
        .withColumn(
            name, combine(F.col("_carried"), aggregate(value).over(running_window))
        )
        .drop("_stretch", "_carried")
    )


def exact_median(
    rows: DataFrame, group: Sequence[str], value: str, section_width: int, name: str
) -> DataFrame:
    """Compute each group's exact median of an integer column, averaging the middle two values for even counts.

    Spark's ``median`` collects all of a group's values in one task. Here a task holds at most
    ``section_width`` of its distinct values. Nulls are ignored, and all-null groups are omitted.
    """
    value_counts = (
        rows.where(F.col(value).isNotNull())
        .groupBy(*group, value)
        .agg(F.count("*").alias("_rows"))
    )
    sectioned_counts = value_counts.withColumn(
        "_section", F.floor(F.col(value) / section_width)
    )
    cumulative_counts = with_running_total(
        sectioned_counts, group, "_section", [value], "_rows", "_through"
    )
    midpoints = value_counts.groupBy(*group).agg((F.sum("_rows") / 2).alias("_half"))
    return (
        lookup(cumulative_counts, midpoints, group, nulls_match=True)
        .where(
            F.col("_half").between(
                F.col("_through") - F.col("_rows"), F.col("_through")
            )
        )
        .groupBy(*group)
        .agg(F.avg(value).alias(name))
    )
