"""User-level sampling for small trial datasets that preserve joins between the log and the catalog."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame

from playlake.functions.hashing import hash_bucket
from playlake.operators.joins import lookup
from playlake.plans.plays import TRACK_KEY, plays
from playlake.sources import staging
from playlake.storage.tables import Table

_SAMPLE_BUCKETS = 1_000_000


@dataclass(frozen=True)
class UserSample:
    """A sample of users with all their events and the catalog records for the tracks they played.

    Users are selected by a hash of their ID, so the sample is deterministic and a larger ``fraction``
    yields a superset of any smaller one. ``root`` can itself be used as a data directory.
    """

    root: str
    fraction: float = 0.1
    seed: int = 0

    @property
    def log(self) -> Table:
        return staging.table(self.root, "activity_log")

    @property
    def catalog(self) -> Table:
        return staging.table(self.root, "song_catalog")

    def is_drawn(self) -> Column:
        return (
            hash_bucket("userid", _SAMPLE_BUCKETS, self.seed)
            < self.fraction * _SAMPLE_BUCKETS
        )

    def write(self, log: DataFrame, catalog: DataFrame) -> dict[str, int]:
        log_count = self.log.write_new(log.where(self.is_drawn()))
        played_tracks = (
            plays(self.log.read(log.sparkSession))
            .select(*TRACK_KEY)
            .distinct()
            .toDF("title", "artist_name")
        )
        catalog_count = self.catalog.write_new(
            lookup(catalog, played_tracks, played_tracks.columns, "left_semi")
        )
        return {"log_rows": log_count, "catalog_rows": catalog_count}
