"""Upserts of catalog updates into a stored songs table."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from playlake import schemas
from playlake.operators.ranking import keep_first
from playlake.plans import dimensions
from playlake.storage.tables import Table
from playlake.storage.versions import VersionedTable

_SONG_COLUMNS = ("song_id", "title", "artist_id", "year", "duration")


@dataclass(frozen=True)
class SongStore:
    """A songs table that supports upserts, with a separate table for rejected updates.

    A merge writes only the songs it changes. Each row records its source delivery, so merges
    are idempotent and deliveries can be applied in any order.
    """

    root: str

    @property
    def songs(self) -> VersionedTable:
        schema = f"{schemas.SONGS}, in_catalog boolean, delivered_at timestamp, track_id string"
        return VersionedTable(
            Table(f"{self.root}/song_versions", schema), _get_latest_songs
        )

    @property
    def set_aside(self) -> VersionedTable:
        table = Table(f"{self.root}/updates_without_id", schemas.CATALOG_UPDATE)
        return VersionedTable(
            table,
            lambda df: keep_first(df, ["track_id"], dimensions.latest_delivery_first()),
        )

    def create(self, catalog: DataFrame) -> None:
        """Initialize the table with one row per non-null catalog song ID, unless it is already initialized."""
        table = self.songs.versions
        initial_songs = dimensions.songs(catalog.dropna(subset="song_id")).withColumn(
            "in_catalog", F.lit(True)
        )
        table.revise(
            catalog.sparkSession,
            lambda: initial_songs.to(StructType.fromDDL(table.schema)),
            "catalog",
        )

    def merge(self, updates: DataFrame) -> None:
        """Upsert the latest record for each song, replacing the entire row. No rows are deleted."""
        self.set_aside.add(updates.where(F.col("song_id").isNull()))
        self.songs.add(
            dimensions.get_latest_deliveries(updates).withColumn(
                "in_catalog", F.lit(False)
            )
        )

    def read(self, spark: SparkSession) -> DataFrame:
        """Return the current songs with their merge ``outcome``: kept from the catalog, updated or inserted."""
        outcome = (
            F.when(F.col("delivered_at").isNull(), "kept")
            .when(F.col("in_catalog"), "updated")
            .otherwise("inserted")
        )
        return self.songs.read(spark).select(*_SONG_COLUMNS, outcome.alias("outcome"))


def _get_latest_songs(versions: DataFrame) -> DataFrame:
    in_catalog = F.max("in_catalog").over(Window.partitionBy("song_id"))
    return keep_first(
        versions.withColumn("in_catalog", in_catalog),
        ["song_id"],
        dimensions.latest_delivery_first(),
    )
