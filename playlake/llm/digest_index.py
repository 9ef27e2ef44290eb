"""Incremental exact deduplication against a persistent index of all texts ingested into a corpus."""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlake.llm.corpus import (
    ascii_lower,
    select_unique_by_key,
    row_key,
    text_or_empty,
)
from playlake.operators.joins import lookup
from playlake.operators.ranking import keep_first
from playlake.storage import files
from playlake.storage.workspace import materialize, materialized, scratch_scope


def digests(docs: DataFrame) -> DataFrame:
    """Return each row's ``key``, ``doc_id`` and ``digest``, the SHA-256 of its ASCII-lowercased text.

    Each text is read once, and only these narrow rows are ever shuffled.
    """
    digest = F.unhex(F.sha2(ascii_lower(text_or_empty()), 256))
    return materialize(
        docs.select(row_key().alias("key"), "doc_id", digest.alias("digest"))
    )


@dataclass(frozen=True)
class DigestIndex:
    """An on-disk index from ``digest`` to the retained document's id (``keep_id``), bucketed and sorted by digest.

    Each batch is repartitioned to match the buckets and sort-merge joined, so the index is never shuffled.
    All state is in the index directory, so any session can open it. Only one writer at a time is supported.
    """

    path: str
    buckets: int = 4096

    def deduplicate(self, docs: DataFrame) -> DataFrame:
        """Add a batch's new texts to the index and return one unchanged row for each.

        Texts from earlier batches are dropped. Within a batch the largest ``doc_id`` is kept, with null
        ranked lowest, and duplicate rows are returned once. Null and empty texts are equal. Reprocessing
        a batch is idempotent, even after an interruption: it returns the same rows and adds nothing twice.
        """
        batch_digests = digests(docs)
        self.append(batch_digests)
        return select_unique_by_key(
            docs,
            keep_first(self.resolve(batch_digests).where("kept"), ["digest"], ["key"]),
        )

    def append(self, batch_digests: DataFrame) -> None:
        """Insert the ``digests`` missing from the index, each with its largest ``doc_id``."""
        with scratch_scope():
            self.unseen(batch_digests).write.insertInto(
                self._table(batch_digests.sparkSession)
            )

    def unseen(self, batch_digests: DataFrame) -> DataFrame:
        """Return the entries that ``append`` would insert, using a sort-merge anti-join."""
        # Without materializing, Spark joins before aggregating and sends all duplicates of a text to one task.
        entries = materialize(
            batch_digests.groupBy("digest").agg(F.max("doc_id").alias("keep_id"))
        )
        return self._merged(entries, "left_anti")

    @materialized
    def resolve(self, batch_digests: DataFrame) -> DataFrame:
        """Add ``keep_id``, a ``kept`` flag and the in-batch ``group_size`` to already appended ``digests``."""
        groups = self._merged(
            batch_digests.groupBy("digest").agg(F.count("*").alias("group_size")),
            "inner",
        )
        # Retrying a killed append can leave duplicate entries.
        keep_ids = groups.groupBy("digest", "group_size").agg(
            F.max("keep_id").alias("keep_id")
        )
        resolved = lookup(batch_digests, keep_ids, ["digest"])
        return resolved.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("keep_id")))

    def copy_into(self, spark: SparkSession, target: DigestIndex) -> None:
        """Copy missing entries into ``target``. This index is only read, and an interrupted copy can be retried.

        Every batch adds a file to each bucket. Copying into a new directory compacts the index to
        one file per bucket, and the target may use more buckets if the index has grown too large.
        """
        target.append(self.read(spark).withColumnRenamed("keep_id", "doc_id"))

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the current entries as a bucketed table."""
        return spark.table(self._table(spark))

    def _merged(self, entries: DataFrame, how: str) -> DataFrame:
        index_entries = self.read(entries.sparkSession)
        return entries.repartition(self.buckets, "digest").join(
            index_entries.hint("merge"), "digest", how
        )

    def _table(self, spark: SparkSession) -> str:
        """Register the directory as an external table, the only way to declare its bucketing to Spark."""
        marker_path = f"{self.path}/_buckets"
        stored_buckets = files.read_marker(spark, marker_path)
        if not stored_buckets:
            files.write_marker(spark, marker_path, str(self.buckets))
        elif int(stored_buckets) != self.buckets:
            raise ValueError(
                f"The index in {self.path} has {stored_buckets} buckets, not {self.buckets}."
            )
        location = files.qualify_path(spark, self.path)
        table = f"playlake_digests_{hashlib.sha256(location.encode()).hexdigest()[:16]}"
        escaped_location = location.replace("\\", "\\\\").replace("'", "\\'")
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {table} (digest binary, keep_id bigint) USING parquet"
            f" CLUSTERED BY (digest) SORTED BY (digest) INTO {self.buckets} BUCKETS LOCATION '{escaped_location}'"
        )
        spark.catalog.refreshTable(table)
        return table
