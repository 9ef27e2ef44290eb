"""Audit a delivery's raw files before staging or loading them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playlake.audits import candidates, keys, profiling, summary
from playlake.sources import json_files
from playlake.storage.workspace import materialize, scratch_scope


def audit_files(
    spark: SparkSession, catalog_glob: str, log_glob: str, output_dir: str
) -> dict[str, DataFrame]:
    """Write each full audit result to a new Parquet table under ``output_dir`` and return the tables by name.

    Both inputs are parsed once into scratch tables, which are released when the audit finishes.
    """
    with scratch_scope():
        catalog = materialize(json_files.read_catalog(spark, catalog_glob))
        log = materialize(json_files.read_log(spark, log_glob))
        results = {
            "log_fields": profiling.profile_json_fields(
                json_files.read_lines(spark, log_glob)
            ),
            "shared_instants": candidates.shared_instants(log),
            "matched_users": candidates.get_matched_users(log, catalog),
            "multiname_artists": keys.multiname_artists(catalog),
            "artist_aliases": keys.artist_aliases(catalog),
            "counts": summary.summarize_staging(log, catalog),
        }
        for name, df in results.items():
            df.write.parquet(f"{output_dir}/{name}")
    return {
        name: spark.read.schema(df.schema).parquet(f"{output_dir}/{name}")
        for name, df in results.items()
    }
