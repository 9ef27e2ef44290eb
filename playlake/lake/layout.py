"""Keys, partitioning and storage paths of the lake's five tables."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from itertools import permutations
from pathlib import PurePosixPath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlake import schemas
from playlake.operators.frames import union_all
from playlake.plans.plays import FACT_KEY
from playlake.storage.tables import Table

MONTH_PARTITION_COLUMNS = ("year", "month")

# Key columns for each table, with tables listed in write order.
TABLE_KEYS = {
    "songs": ("song_id",),
    "artists": ("artist_id", "name"),
    "users": ("user_id",),
    "time": ("start_time",),
    "songplays": FACT_KEY,
}


@dataclass(frozen=True)
class Lake:
    """An output root with one prefix per table, defaulting to the table name.

    A refresh overwrites everything under the prefixes, so prefixes that resolve to the root,
    point outside it or overlap are rejected.
    """

    root: str
    prefixes: Mapping[str, str] = field(default_factory=dict)
    songs_partition_by: tuple[str, ...] = ("year", "artist_id")

    def __post_init__(self) -> None:
        if not self.root:
            raise ValueError("A lake needs a root.")
        if unknown_tables := set(self.prefixes) - set(TABLE_KEYS):
            raise ValueError(f"Prefixes name unknown tables: {sorted(unknown_tables)}")
        for name in TABLE_KEYS:
            prefix = self._prefix(name)
            if prefix.is_absolute() or not prefix.parts or ".." in prefix.parts:
                raise ValueError(
                    f"The prefix of {name} must be a folder below the root, not '{prefix}'."
                )
        for inner, outer in permutations(TABLE_KEYS, 2):
            if self._prefix(inner).is_relative_to(self._prefix(outer)):
                raise ValueError(f"The prefix of {inner} lies inside that of {outer}.")

    def table(self, name: str) -> Table:
        path = f"{self.root.rstrip('/')}/{self._prefix(name)}"
        return {
            "songs": Table(
                path, schemas.SONGS, self.songs_partition_by, range_key="song_id"
            ),
            "artists": Table(path, schemas.ARTISTS),
            "users": Table(path, schemas.USERS),
            "time": Table(path, schemas.TIME, MONTH_PARTITION_COLUMNS),
            "songplays": Table(path, schemas.SONGPLAYS, MONTH_PARTITION_COLUMNS),
        }[name]

    def read(self, spark: SparkSession, name: str) -> DataFrame:
        return self.table(name).read(spark)

    def row_counts(self, spark: SparkSession) -> DataFrame:
        """Return row counts per table, broken down by month for tables partitioned by month."""

        def count_rows(name: str) -> DataFrame:
            month_cols = (
                MONTH_PARTITION_COLUMNS
                if self.table(name).partition_by == MONTH_PARTITION_COLUMNS
                else ()
            )
            return (
                self.table(name)
                .read_whole(spark)
                .groupBy(F.lit(name).alias("table_name"), *month_cols)
                .count()
            )

        return union_all(map(count_rows, TABLE_KEYS)).select(
            "table_name", *MONTH_PARTITION_COLUMNS, F.col("count").alias("n")
        )

    def _prefix(self, name: str) -> PurePosixPath:
        return PurePosixPath(self.prefixes.get(name, name))
