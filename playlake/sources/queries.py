"""Queries that restore the archived raw files in a data directory and read the restored files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playlake.sources import json_files
from playlake.sources.staging import restored_catalog_glob, restored_log_glob


def read_catalog_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the catalog files with an explicit schema; a malformed file produces a row of nulls."""
    return json_files.read_catalog(spark, restored_catalog_glob(spark, data_dir))


def read_log_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the log files matching the glob with an explicit schema."""
    return json_files.read_log(spark, restored_log_glob(spark, data_dir))


def read_log_inferred(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the log files with schema inference, for exploring data whose schema is unknown."""
    return json_files.read_inferred(spark, restored_log_glob(spark, data_dir))
