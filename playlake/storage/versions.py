"""A merge-on-read table whose write cost scales with the update size rather than the table size."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from playlake.storage import files
from playlake.storage.tables import Table


@dataclass(frozen=True)
class VersionedTable:
    """A table that appends row versions to ``versions`` and uses ``resolve`` to select one per key on read.

    ``resolve`` must tolerate duplicate versions and being applied incrementally, so that updates can be
    added in any order and any number of times. To keep reads cheap, the table is compacted when its
    size has more than doubled or its file count has grown by more than ``spare_files``.
    """

    versions: Table
    resolve: Callable[[DataFrame], DataFrame]
    spare_files: int = 1000

    def create(self, spark: SparkSession) -> None:
        self.versions.create(spark)

    def read(self, spark: SparkSession) -> DataFrame:
        return self.resolve(self.versions.read(spark))

    def add(self, df: DataFrame) -> int:
        """Resolve ``df`` to one version per key, append the result and return its row count."""
        spark = df.sparkSession
        self.versions.finish_revision(spark)
        row_count = self.versions.append(self.resolve(df))
        if baseline := files.read_marker(spark, self._marker):
            baseline_bytes, baseline_file_count = map(int, baseline.split())
            size_bytes, file_count = files.get_disk_usage(spark, self.versions.path)
            if (
                size_bytes > 2 * baseline_bytes
                or file_count > baseline_file_count + self.spare_files
            ):
                self.fold(spark)
        else:
            self._note_size(spark)
        return row_count

    def fold(self, spark: SparkSession) -> None:
        """Compact the table to one row per key, after which it also reads correctly as plain Parquet."""
        self.versions.revise(spark, lambda: self.read(spark))
        self._note_size(spark)

    @property
    def _marker(self) -> str:
        return f"{self.versions.path}/_FOLDED_SIZE"

    def _note_size(self, spark: SparkSession) -> None:
        files.write_marker(
            spark,
            self._marker,
            "{} {}".format(*files.get_disk_usage(spark, self.versions.path)),
        )
