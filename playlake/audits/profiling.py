"""Data profiling for input columns, JSON fields and log files."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StructField

from playlake.functions import epoch
from playlake.functions.columns import zero_if_null, sum_if
from playlake.functions.json_records import infer_json_type, parse_tagged_fields
from playlake.operators.frames import create_literal_df, union_all
from playlake.plans.plays import is_play
from playlake.sources.json_files import parse_lines


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute null count, empty string count, exact cardinality and top value frequency for each column.

    Each table is scanned once. Partial aggregation before the shuffle limits the cost of skew.
    """
    counts = union_all(
        _value_counts(df).withColumn("table_name", F.lit(name))
        for name, df in tables.items()
    )
    is_not_null = F.col("value").isNotNull()
    return counts.groupBy("table_name", "column_name").agg(
        F.sum("count").alias("total_rows"),
        sum_if(~is_not_null, "count").alias("null_rows"),
        sum_if(F.col("value") == "", "count").alias("empty_rows"),
        F.count("value").alias("distinct_values"),
        zero_if_null(F.max(F.when(is_not_null, F.col("count")))).alias("top_rows"),
    )


def _value_counts(df: DataFrame) -> DataFrame:
    def cast_to_string(field: StructField) -> Column:
        # Add zero to normalize -0.0 to 0.0; otherwise they would cast to different strings.
        is_float = isinstance(field.dataType, (DoubleType, FloatType))
        return (
            (df[field.name] + 0.0 if is_float else df[field.name])
            .cast("string")
            .alias(field.name)
        )

    unpivoted = df.select(*map(cast_to_string, df.schema)).unpivot(
        [], df.columns, "column_name", "value"
    )
    # Add a zero count per column so that empty tables still appear in the profile.
    zero_counts = create_literal_df(
        df.sparkSession,
        [(name, 0) for name in df.columns],
        "column_name string, count bigint",
    )
    return union_all([unpivoted.groupBy("column_name", "value").count(), zero_counts])


def profile_json_fields(lines: DataFrame) -> DataFrame:
    """Return the inferred type and non-null count of each top-level JSON field in ``body``.

    A mix of longs and doubles widens to double. Other mixed types and all-null fields fall back to string.
    """
    parsed = lines.select(parse_tagged_fields("body").alias("fields"))
    # Count duplicate keys within a line only once.
    entries = F.transform(
        F.array_distinct(F.map_keys("fields")),
        lambda name: F.struct(name, F.col("fields")[name]),
    )
    field_values = parsed.select(F.inline(entries).alias("name", "value"))
    type_counts = field_values.groupBy(
        F.substr("name", F.lit(2)).alias("field"),
        infer_json_type(F.col("value")).alias("kind"),
    ).count()
    types = F.sort_array(F.collect_set("kind"))
    inferred_type = F.when(F.size(types) == 1, F.get(types, 0)).when(
        types == F.lit(["double", "long"]), "double"
    )
    return type_counts.groupBy("field").agg(
        inferred_type.otherwise("string").alias("kind"),
        sum_if(F.col("kind").isNotNull(), "count").alias("filled"),
    )


def profile_log_files(lines: DataFrame) -> DataFrame:
    """Return the record count, malformed record count, play count and event time range of each log file."""
    records = parse_lines(lines, "ts bigint, page string").select(
        "file_path", "record", "record.*"
    )
    return records.groupBy("file_path").agg(
        F.count("*").alias("records"),
        F.count_if(F.col("record").isNull()).alias("broken"),
        F.count_if(is_play()).alias("plays"),
        F.min(epoch.epoch_ms_to_timestamp("ts")).alias("first_time"),
        F.max(epoch.epoch_ms_to_timestamp("ts")).alias("last_time"),
    )
