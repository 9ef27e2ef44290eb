"""Read and write Parquet tables with Hive-style partitioning."""

from __future__ import annotations

import secrets
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from playlake.functions.columns import ColumnOrName
from playlake.operators.frames import create_literal_df, get_shuffle_partitions
from playlake.operators.joins import lookup
from playlake.operators.ranking import keep_first
from playlake.session import configured
from playlake.storage import files
from playlake.storage.folders import (
    format_partition_path,
    read_partitions,
    write_partitions,
)

# Entries allowed in a table directory: markers, checksums, partition directories and data files.
_TABLE_ENTRY_GLOB = "{_*,.*,*=*,part-*.parquet}"

_SUCCESS_MARKER_SETTING = "mapreduce.fileoutputcommitter.marksuccessfuljobs"

# A task that writes only a few partitions keeps a file open for each instead of sorting its rows by partition.
_CONCURRENT_WRITER_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "16"}


class ForeignDataError(ValueError):
    """Raised when the directory to overwrite is not a table."""


@dataclass(frozen=True)
class StagedPartitions:
    """Fully written partitions in a journal with the same schema and partitioning as the target table."""

    spark: SparkSession
    journal: Table
    folders: Sequence[str]

    def move_into(self, table: Table) -> int:
        """Move the files remaining in the journal into ``table`` and return their row count."""
        row_count = self.journal._read_folders(self.spark, self.folders).count()
        for partition in self.folders:
            files.publish(
                self.spark,
                f"{self.journal.path}/{partition}",
                f"{table.path}/{partition}",
            )
        files.write_marker(self.spark, f"{table.path}/_SUCCESS")
        self.spark.catalog.refreshByPath(table.path)
        return row_count


@dataclass(frozen=True)
class Table:
    """A table's location, schema and partitioning. Supports only one writer at a time.

    ``range_key`` is for tables with many small partitions, where opening files costs more than the
    data volume. Rows are range-partitioned on the partition columns and this unique key, which keeps
    all tasks busy however small the data is. On a mounted disk, such tables are written by ``write_partitions``.
    """

    path: str
    schema: str
    partition_by: tuple[str, ...] = ()
    range_key: str | None = None

    @property
    def columns(self) -> list[str]:
        return StructType.fromDDL(self.schema).fieldNames()

    def create(self, spark: SparkSession) -> None:
        """Create the table directory if needed, so that an unwritten table reads as empty."""
        files.make_dir(spark, self.path)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the table with the declared types and column order. Empty partition values are read as null."""
        return spark.read.schema(self.schema).parquet(self.path).select(*self.columns)

    def read_whole(self, spark: SparkSession) -> DataFrame:
        """Like ``read``, but add each row's source path as ``_file``. Intended for full table scans.

        For tables with many small partitions on a mounted disk, the tasks list and open the files
        themselves, so filters do not prune partitions.
        """
        if root := self._scattered_root(spark):
            return read_partitions(spark, root, self.schema)
        return self.read(spark).withColumn("_file", F.col("_metadata.file_path"))

    def read_touched(self, df: DataFrame) -> DataFrame:
        """Read only the partitions whose values appear in ``df``, without listing any others."""
        return self._read_folders(
            df.sparkSession, self._folders_of(df) if self.partition_by else [""]
        )

    def is_complete(self, spark: SparkSession) -> bool:
        """Return False if the table was never written, or if an overwrite or revision was interrupted."""
        return files.exists(
            spark, f"{self.path}/_SUCCESS"
        ) and not self._unfinished_change(spark)

    def arrange(self, df: DataFrame) -> DataFrame:
        """Repartition ``df`` by the partition columns, splitting partitions that are too large for one task."""
        if self.range_key:
            return df.repartitionByRange(
                get_shuffle_partitions(df), *self.partition_by, self.range_key
            )
        return df.hint("rebalance", *self.partition_by) if self.partition_by else df

    def write_new(self, df: DataFrame, arranged: bool = False) -> int:
        """Write a new table and return the row count. The table directory must not already exist.

        For any write, set ``arranged`` to skip the shuffle if ``df`` is already clustered by partition.
        """
        return self._write_whole(df, "errorifexists", {}, arranged)

    def overwrite(self, df: DataFrame, arranged: bool = False) -> int:
        """Overwrite the entire table, removing stale partitions."""
        self.require_replaceable(df.sparkSession)
        return self._write_whole(
            df, "overwrite", {"partitionOverwriteMode": "static"}, arranged
        )

    def overwrite_touched(self, df: DataFrame, arranged: bool = False) -> int:
        """Overwrite only the partitions present in ``df`` (dynamic partition overwrite)."""
        if not self.partition_by:
            return self.overwrite(df)
        return self._write(
            df, "overwrite", {"partitionOverwriteMode": "dynamic"}, arranged
        )

    def require_replaceable(self, spark: SparkSession) -> None:
        """Raise if the directory contains anything but a Parquet table, as the path is then likely mistyped."""
        if files.count_glob_matches(spark, self.path, "*") > files.count_glob_matches(
            spark, self.path, _TABLE_ENTRY_GLOB
        ):
            raise ForeignDataError(
                f"{self.path} holds files that belong to no table, so it is not replaced."
            )

    def append(
        self, source: DataFrame | StagedPartitions, arranged: bool = False
    ) -> int:
        """Append rows to the table. Files in staged partitions are moved rather than rewritten."""
        if isinstance(source, StagedPartitions):
            return source.move_into(self)
        # With a shared attempt ID, the commit would also publish output left behind by a killed job.
        attempt_options = {
            "mapreduce.job.application.attempt.id": str(secrets.randbits(30))
        }
        return self._write(source, "append", attempt_options, arranged)

    def revise(
        self,
        spark: SparkSession,
        build_replacement: Callable[[], DataFrame],
        change_id: str | None = None,
    ) -> None:
        """Overwrite partitions with rows computed from the table itself, with crash recovery.

        The new rows are written to a journal next to the table before any existing file is modified,
        and the next call completes an interrupted copy. Each ``change_id`` is applied only once, so
        retries with the same ID are idempotent.
        """
        self.finish_revision(spark)
        change_id = change_id or uuid.uuid4().hex
        if not self._is_applied(spark, change_id):
            self._journal_rows.overwrite(build_replacement())
            self._commit(spark, change_id)

    def finish_revision(self, spark: SparkSession) -> None:
        """Apply the journal's pending change to the table, if there is one."""
        if pending_change := self._unfinished_change(spark):
            change_id, *partitions_to_clear = pending_change
            if not partitions_to_clear:
                self.overwrite_touched(self._journal_rows.read(spark))
            elif files.exists(spark, self._journal_folders.path):
                # Once files start moving, the table holds their only copy and must not be cleared again.
                if not files.exists(
                    spark, marker_path := f"{self._journal}/cleared/{change_id}"
                ):
                    self._clear(spark, partitions_to_clear)
                    files.write_marker(spark, marker_path)
                self.append(
                    StagedPartitions(spark, self._journal_folders, partitions_to_clear)
                )
            else:
                # Backward compatibility: earlier versions used the unpartitioned journal for deletes.
                self._clear(spark, partitions_to_clear)
                self.append(self._journal_rows.read(spark))
            files.write_marker(spark, f"{self._journal}/applied/{change_id}")

    def erase(self, keys_df: DataFrame) -> None:
        """Delete rows matching ``keys_df`` by rewriting their partitions, with the same crash recovery as ``revise``.

        Retained rows are written once, without a shuffle, to a journal partitioned like the table, and
        the files are then moved into place. No copy of the data remains in the journals afterwards.
        """
        spark = keys_df.sparkSession
        self.finish_revision(spark)
        if partitions := self._folders_of(
            lookup(self.read(spark), keys_df, keys_df.columns, "left_semi")
        ):
            self.require_replaceable(spark)
            retained_df = lookup(
                self._read_folders(spark, partitions),
                keys_df,
                keys_df.columns,
                "left_anti",
            )
            # Rewriting a file takes far longer than scanning it, so use several tasks per core to balance the load.
            parallelism_settings = {
                "spark.sql.files.minPartitionNum": str(
                    4 * spark.sparkContext.defaultParallelism
                )
            }
            with configured(spark, _CONCURRENT_WRITER_SETTINGS | parallelism_settings):
                self._journal_folders.overwrite(retained_df, arranged=True)
            self._commit(spark, uuid.uuid4().hex, partitions)
        for journal in (self._journal_rows, self._journal_folders):
            if files.exists(spark, journal.path) and not (
                journal.is_complete(spark) and journal.read(spark).isEmpty()
            ):
                journal.overwrite(create_literal_df(spark, [], self.schema))

    def upsert(
        self,
        df: DataFrame,
        key_columns: Sequence[str],
        order_by: Sequence[ColumnOrName],
    ) -> None:
        """Merge ``df`` into the table, keeping the first existing or new row per key according to ``order_by``.

        A key must always map to the same partition. Upserts are idempotent.
        """

        def merge_rows() -> DataFrame:
            return keep_first(
                self.read_touched(df).unionByName(df.select(*self.columns)),
                key_columns,
                order_by,
            )

        self.revise(df.sparkSession, merge_rows)

    @property
    def _journal(self) -> str:
        return f"{self.path.rstrip('/')}.journal"

    @property
    def _journal_rows(self) -> Table:
        return Table(f"{self._journal}/rows", self.schema)

    @property
    def _journal_folders(self) -> Table:
        return Table(f"{self._journal}/folders", self.schema, self.partition_by)

    def _is_applied(self, spark: SparkSession, change_id: str) -> bool:
        return files.exists(spark, f"{self._journal}/applied/{change_id}")

    def _commit(
        self,
        spark: SparkSession,
        change_id: str,
        partitions_to_clear: Sequence[str] = (),
    ) -> None:
        files.write_marker(
            spark,
            f"{self._journal}/pending",
            "\n".join([change_id, *partitions_to_clear]),
        )
        self.finish_revision(spark)

    def _clear(self, spark: SparkSession, partitions: Sequence[str]) -> None:
        """Truncate partitions by path, since a dynamic overwrite would skip those left with no rows."""
        empty_df = create_literal_df(spark, [], self.schema).drop(*self.partition_by)
        for partition in partitions:
            empty_df.write.mode("overwrite").parquet(f"{self.path}/{partition}")

    def _unfinished_change(self, spark: SparkSession) -> list[str]:
        """Return the pending change's ID followed by the partitions it clears, or an empty list if there is none."""
        change = files.read_marker(spark, f"{self._journal}/pending").split("\n")
        return change if change[0] and not self._is_applied(spark, change[0]) else []

    def _folders_of(self, df: DataFrame) -> list[str]:
        """Return the partition paths for ``df``, relative to the table root and using Spark's escaping rules."""
        partition_values = (
            df.select(*(F.col(name).cast("string") for name in self.partition_by))
            .distinct()
            .collect()
        )
        return sorted(
            {format_partition_path(self.partition_by, row) for row in partition_values}
        )

    def _read_folders(
        self, spark: SparkSession, partitions: Sequence[str]
    ) -> DataFrame:
        paths = [
            path
            for path in (f"{self.path}/{partition}" for partition in partitions)
            if files.exists(spark, path)
        ]
        if not paths:
            return create_literal_df(spark, [], self.schema)
        return (
            spark.read.schema(self.schema)
            .option("basePath", self.path)
            .parquet(*paths)
            .select(*self.columns)
        )

    def _scattered_root(self, spark: SparkSession) -> str | None:
        """Return the local path of a partitioned table with a ``range_key`` on a mounted disk, otherwise None."""
        return (
            files.get_local_path(spark, self.path)
            if self.range_key and self.partition_by
            else None
        )

    def _write_whole(
        self, df: DataFrame, mode: str, options: dict[str, str], arranged: bool
    ) -> int:
        spark = df.sparkSession
        if not (root := self._scattered_root(spark)):
            return self._write(df, mode, options, arranged)
        df = df.select(*self.columns)
        # Write an empty DataFrame so that Spark fails on or overwrites existing output according to ``mode``.
        empty_writer = (
            df.limit(0)
            .write.mode(mode)
            .options(**options)
            .option(_SUCCESS_MARKER_SETTING, "false")
        )
        empty_writer.partitionBy(*self.partition_by).parquet(self.path)
        row_count = write_partitions(
            df if arranged else self.arrange(df), root, self.partition_by
        )
        files.write_marker(spark, f"{self.path}/_SUCCESS")
        spark.catalog.refreshByPath(self.path)
        return row_count

    def _write(
        self, df: DataFrame, mode: str, options: dict[str, str], arranged: bool
    ) -> int:
        df = df.select(*self.columns)
        observation = Observation()
        observed_df = (df if arranged else self.arrange(df)).observe(
            observation, F.count("*").alias("rows")
        )
        options = {**options, _SUCCESS_MARKER_SETTING: "true"}
        observed_df.write.mode(mode).options(**options).partitionBy(
            *self.partition_by
        ).parquet(self.path)
        return observation.get["rows"]
