"""Full refresh of the lake, with catalog and log stages that run separately or together."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlake.functions.columns import to_sort_keys
from playlake.lake.layout import TABLE_KEYS, Lake
from playlake.operators.frames import cached, digest
from playlake.operators.ranking import PartitionSize
from playlake.plans import dimensions, facts
from playlake.plans.plays import plays
from playlake.session import configured
from playlake.sources import json_files
from playlake.storage import files
from playlake.storage.workspace import materialize, scratch_scope

TRIAL_ROW_LIMIT = 5

ProgressCallback = Callable[[str, int], None]

_UNUSED_COLUMNS = ("num_songs", "iteminsession", "length", "file_date")

# Use a shuffled hash join when the catalog partitions fit this threshold, to avoid sorting the plays.
_HASH_JOIN_CONF = {"spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64MB"}


class EmptyInputError(ValueError):
    """Raised when an input has no records to load and continuing would empty the lake."""


@dataclass(frozen=True)
class RefreshOptions:
    """Write options for a refresh.

    row_limit: write at most this many rows per table, in key order; 0 or less writes all rows.
        Tables are still built and counted in full.
    run_id: makes the run restartable. A rerun with the same ID and input skips tables that were
        already completed. Without an ID, every table is written.
    allow_empty: continue even if there are no catalog records or no plays.
    concurrent: write tables in parallel to keep executors busy while a table is being committed.
    dense_ids: assign deterministic, consecutive fact IDs from 0 in key order. This requires a sort
        and a scratch copy of the largest table; otherwise, IDs are unique but have gaps.
    stored_inputs: the inputs are Parquet tables outside the lake, so materializing them would not
        speed up reads. They are read in place and must not change during the run.
    """

    row_limit: int = 0
    run_id: str | None = None
    allow_empty: bool = False
    concurrent: bool = True
    dense_ids: bool = False
    stored_inputs: bool = False


class Refresh:
    """A single refresh of a lake. ``counts`` holds the input record counts and each table's full row count.

    Raw inputs are parsed once into scratch tables, from which each lake table reads only the columns it needs.
    ``progress`` is called with each entry of ``counts`` as soon as it is available.
    """

    def __init__(
        self,
        lake: Lake,
        options: RefreshOptions | None = None,
        progress: ProgressCallback | None = None,
    ):
        self.lake = lake
        self.options = options or RefreshOptions()
        self.counts: dict[str, int] = {}
        self._progress = progress
        output_settings = (
            self.options.row_limit,
            self.options.dense_ids,
            lake.songs_partition_by,
        )
        self._stamp = f"{self.options.run_id} {output_settings}"

    def load_all(self, catalog: DataFrame, log: DataFrame) -> dict[str, int]:
        """Overwrite all five tables. Both inputs are read in full before any existing output is modified."""
        with scratch_scope():
            tables = _build_catalog_tables(self._stage_catalog(catalog))
            plays_df, months = self._stage_plays(log)
            with cached(tables["songs"]), cached(tables["artists"]):
                self._write_all(tables | _build_log_tables(plays_df, months, **tables))
        return self.counts

    def load_catalog(self, catalog: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Overwrite songs and artists, and return both in full regardless of the row limit."""
        tables = _build_catalog_tables(self._stage_catalog(catalog))
        self._write_all(tables)
        return tables["songs"], tables["artists"]

    def load_log(self, log: DataFrame, songs: DataFrame, artists: DataFrame) -> None:
        """Overwrite users, time and songplays, matching plays against the catalog stage's tables."""
        self._add_to_stamp(songs, artists)
        with scratch_scope():
            self._write_all(_build_log_tables(*self._stage_plays(log), songs, artists))

    def _stage_catalog(self, catalog: DataFrame) -> DataFrame:
        staged_df, needs_full_scan = self._stage(catalog)
        self._accept(
            "catalog_records",
            staged_df,
            _count_with_full_scan(staged_df) if needs_full_scan else staged_df.count(),
        )
        return staged_df

    def _stage_plays(self, log: DataFrame) -> tuple[DataFrame, list[PartitionSize]]:
        """Return the plays and monthly partition sizes. The sizing pass also counts plays and detects corruption."""
        plays_df, needs_full_scan = self._stage(plays(log))
        months = facts.compute_month_sizes(
            plays_df, also_read=plays_df.columns if needs_full_scan else ()
        )
        self._accept("plays", plays_df, sum(month.rows for month in months))
        return plays_df, months

    def _stage(self, rows: DataFrame) -> tuple[DataFrame, bool]:
        """Return the staged rows and whether they need a corruption check before existing output is overwritten."""
        staged_df = rows.drop(*_UNUSED_COLUMNS)
        if not self.options.stored_inputs:
            return materialize(staged_df), False
        return staged_df, self._has_output(rows.sparkSession)

    def _accept(self, item: str, staged_df: DataFrame, size: int) -> None:
        if not size and not self.options.allow_empty:
            raise EmptyInputError(
                f"Found no {item.replace('_', ' ')}; the stored tables are left as they were."
            )
        self._add_to_stamp(staged_df)
        self._report(item, size)

    def _has_output(self, spark: SparkSession) -> bool:
        return any(
            files.exists(spark, self.lake.table(name).path) for name in TABLE_KEYS
        )

    def _add_to_stamp(self, *inputs: DataFrame) -> None:
        """Add input fingerprints to a restartable run's markers so that changed input is reloaded."""
        if self.options.run_id:
            self._stamp += "".join(f" {digest(rows).fingerprint}" for rows in inputs)

    def _write_all(self, tables: dict[str, DataFrame]) -> None:
        spark = next(iter(tables.values())).sparkSession
        for name in tables:
            self.lake.table(name).require_replaceable(spark)
        with configured(spark, _HASH_JOIN_CONF), ThreadPoolExecutor(
            len(tables)
        ) as pool:
            if self.options.concurrent:
                futures = [
                    pool.submit(inheritable_thread_target(spark)(self._write), *args)
                    for args in tables.items()
                ]
                row_counts = (future.result() for future in futures)
            else:
                row_counts = (self._write(name, rows) for name, rows in tables.items())
            for name, size in zip(tables, row_counts, strict=True):
                self._report(name, size)

    def _write(self, name: str, rows: DataFrame) -> int:
        """Write a table unless its marker file shows that this run has already completed it."""
        if not self.options.run_id:
            return self._replace(name, rows)
        marker_path = f"{self.lake.table(name).path}/_RUN"
        stored_stamp, _, size = files.read_marker(
            rows.sparkSession, marker_path
        ).rpartition("\n")
        if stored_stamp != self._stamp:
            size = self._replace(name, rows)
            files.write_marker(rows.sparkSession, marker_path, f"{self._stamp}\n{size}")
        return int(size)

    def _replace(self, name: str, rows: DataFrame) -> int:
        table = self.lake.table(name)
        limit = self.options.row_limit
        # Complete any interrupted revision first, or it would later overwrite the new rows.
        table.finish_revision(rows.sparkSession)
        output_df = (
            rows.orderBy(*to_sort_keys(*TABLE_KEYS[name])).limit(limit)
            if limit > 0
            else rows
        )
        if name != "songplays":
            written_count = table.overwrite(output_df)
        elif self.options.dense_ids:
            # Assigning dense IDs sorts by time, which already clusters the rows by month.
            with scratch_scope():
                written_count = table.overwrite(
                    facts.with_dense_ids(output_df), arranged=True
                )
        else:
            # The fact rows are already clustered by month when they are built.
            written_count = table.overwrite(
                facts.with_unique_ids(output_df), arranged=True
            )
        return rows.count() if limit > 0 else written_count

    def _report(self, item: str, size: int) -> None:
        self.counts[item] = size
        if self._progress:
            self._progress(item, size)


def _count_with_full_scan(rows: DataFrame) -> int:
    """Count rows by scanning every column so that corrupt files fail early; a plain count reads no columns."""
    return rows.agg(F.count("*"), *map(F.count, rows.columns)).first()[0]


def _build_catalog_tables(catalog: DataFrame) -> dict[str, DataFrame]:
    return {"songs": dimensions.songs(catalog), "artists": dimensions.artists(catalog)}


def _build_log_tables(
    plays_df: DataFrame,
    months: list[PartitionSize],
    songs: DataFrame,
    artists: DataFrame,
) -> dict[str, DataFrame]:
    return {
        "users": dimensions.users(plays_df),
        "time": dimensions.time(plays_df),
        "songplays": facts.build_independent_facts(
            plays_df, songs, artists, by_month=True, months=months
        ),
    }


def refresh_from_files(
    spark: SparkSession,
    catalog_glob: str,
    log_glob: str,
    lake: Lake,
    options: RefreshOptions | None = None,
    progress: ProgressCallback | None = None,
) -> dict[str, int]:
    """Rebuild the lake from raw JSON files, and return the input record counts and each table's row count."""
    catalog = json_files.read_catalog(spark, catalog_glob)
    log = json_files.read_log(spark, log_glob)
    return Refresh(lake, options, progress).load_all(catalog, log)
