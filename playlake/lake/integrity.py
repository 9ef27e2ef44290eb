"""Key uniqueness and referential integrity checks to run before the lake is used."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlake.functions.columns import zero_if_null
from playlake.lake.layout import TABLE_KEYS, Lake
from playlake.operators.frames import create_literal_df, union_all

# The fact table's foreign key column for each dimension.
FOREIGN_KEYS = {
    "songs": "song_id",
    "artists": "artist_id",
    "users": "user_id",
    "time": "start_time",
}

# Unused song and artist counts depend on how ambiguous matches were resolved, so they are not meaningful.
_REPORT_UNUSED_DIMENSIONS = ("users", "time")


class IntegrityError(Exception):
    """Raised for incomplete table writes, duplicate keys or facts that reference a missing dimension row."""


def build_integrity_report(spark: SparkSession, lake: Lake) -> DataFrame:
    """Count total rows, null keys, duplicate keys, orphaned facts and unreferenced rows per table."""
    facts_df = lake.read(spark, "songplays")
    dimension_reports = [
        _check_dimension(name, lake.table(name).read_whole(spark), facts_df)
        for name in FOREIGN_KEYS
    ]
    fact_report_df = _aggregate_totals(
        "songplays", _count_keys("songplays", facts_df).drop(*TABLE_KEYS["songplays"])
    )
    return union_all(
        [*dimension_reports, fact_report_df.withColumn("orphans", F.lit(0))]
    ).select(
        "table_name",
        "total_rows",
        "null_keys",
        "repeated_keys",
        "orphans",
        "unused_rows",
    )


def verify_integrity(spark: SparkSession, lake: Lake) -> DataFrame:
    """Return the integrity report with one row per table, or raise ``IntegrityError`` if a check fails."""
    if incomplete_tables := [
        name for name in TABLE_KEYS if not lake.table(name).is_complete(spark)
    ]:
        raise IntegrityError(
            f"{', '.join(incomplete_tables)}: the last write did not finish"
        )
    report_df = build_integrity_report(spark, lake)
    rows = report_df.collect()
    violations = [
        f"{row.table_name}: {row.repeated_keys} repeated keys, {row.orphans} orphaned facts"
        for row in rows
        if row.repeated_keys or row.orphans
    ]
    if violations:
        raise IntegrityError("; ".join(violations))
    return create_literal_df(spark, rows, report_df.schema.toDDL())


def _count_keys(table_name: str, df: DataFrame) -> DataFrame:
    key_cols = TABLE_KEYS[table_name]
    has_null_key = F.array_contains(
        F.array(*(F.col(column).isNull() for column in key_cols)), True
    )
    return (
        df.groupBy(*key_cols)
        .agg(F.count("*").alias("total_rows"))
        .withColumn("null_keys", F.when(has_null_key, F.col("total_rows")))
        .withColumn("repeated_keys", (F.col("total_rows") > 1).cast("long"))
    )


def _check_dimension(
    table_name: str, dimension_df: DataFrame, facts_df: DataFrame
) -> DataFrame:
    """Check a dimension against the facts with a union and group-by, so nulls match and hot keys aggregate map-side."""
    foreign_key = FOREIGN_KEYS[table_name]
    combined_df = union_all(
        [
            _count_keys(table_name, dimension_df),
            facts_df.select(foreign_key, F.lit(1).alias("facts")),
        ]
    )
    key_counts_df = combined_df.groupBy(foreign_key).agg(
        *(
            F.sum(column).alias(column)
            for column in ("total_rows", "null_keys", "repeated_keys", "facts")
        )
    )
    checks = {"orphans": F.when(F.col("total_rows").isNull(), F.col("facts"))}
    if table_name in _REPORT_UNUSED_DIMENSIONS:
        checks["unused_rows"] = F.when(F.col("facts").isNull(), F.col("total_rows"))
    return _aggregate_totals(
        table_name, key_counts_df.withColumns(checks).drop(foreign_key, "facts")
    )


def _aggregate_totals(table_name: str, counts_df: DataFrame) -> DataFrame:
    sums = (zero_if_null(F.sum(column)).alias(column) for column in counts_df.columns)
    return counts_df.agg(F.lit(table_name).alias("table_name"), *sums)
