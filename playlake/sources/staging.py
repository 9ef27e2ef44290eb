"""Staging tables, stored as one Parquet file or directory per table in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playlake import schemas
from playlake.sources import archive, json_files
from playlake.storage.tables import Table

SCHEMAS = {
    "activity_log": schemas.ACTIVITY_LOG,
    "song_catalog": schemas.CATALOG,
    "catalog_updates": schemas.CATALOG_UPDATE,
    "log_lines": "file_path string, line_no bigint, body string",
    "song_files": "file_path string, body string",
}


def table(data_dir: str, name: str) -> Table:
    return Table(f"{data_dir}/{name}.parquet", SCHEMAS[name])


def stage_files(
    spark: SparkSession, catalog_glob: str, log_glob: str, data_dir: str
) -> dict[str, int]:
    """Parse raw files into the catalog and log tables of a new data directory, and return their row counts."""
    parsed_tables = {
        "song_catalog": json_files.read_catalog(spark, catalog_glob),
        "activity_log": json_files.read_dated_log(spark, log_glob),
    }
    return {
        name: table(data_dir, name).write_new(df) for name, df in parsed_tables.items()
    }


def activity_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read parsed app events. All columns except ``file_date`` are nullable, and rows may be duplicated."""
    return table(data_dir, "activity_log").read(spark)


def song_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read parsed song records. All columns are nullable, and IDs, titles and names may be duplicated."""
    return table(data_dir, "song_catalog").read(spark)


def read_log_and_catalog(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return activity_log(spark, data_dir), song_catalog(spark, data_dir)


def catalog_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read full song records delivered after the initial catalog, each with a unique ``track_id``."""
    return table(data_dir, "catalog_updates").read(spark)


def log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archive of raw log files, with one row per line."""
    return table(data_dir, "log_lines").read(spark)


def song_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archive of raw catalog files, with one row per single-line file."""
    return table(data_dir, "song_files").read(spark)


def restored_log_glob(spark: SparkSession, data_dir: str) -> str:
    """Restore the archived log files to scratch space and return a glob matching the restored files."""
    return f"{archive.restore_logs(log_lines(spark, data_dir))}/{json_files.LOG_GLOB}"


def restored_catalog_glob(spark: SparkSession, data_dir: str) -> str:
    """Restore the archived catalog files to scratch space and return a glob matching the restored files."""
    return f"{archive.restore_catalog(song_files(spark, data_dir))}/{json_files.CATALOG_GLOB}"
