"""Size-balanced sharding using histogram sort (Kalé and Krishnan, ICPP 1993).

Splitters come from exact counts rather than sampling. Each pass sums the bytes between probe keys
on a narrow table, and refines the probes only where a splitter is still outside the tolerance. The
documents themselves are shuffled only once.
"""

from __future__ import annotations

import bisect
import itertools
import math
from collections import Counter
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playlake.functions.columns import array_literal, zero_if_null
from playlake.functions.hashing import row_hash
from playlake.llm.corpus import (
    alias_columns_by_position,
    restore_columns,
    text_or_empty,
)
from playlake.operators.frames import get_shuffle_partitions
from playlake.storage.workspace import materialize, scratch_scope

_PROBES_PER_SPLITTER = 16

_TIEBREAK_BITS = 24


class Splitter(NamedTuple):
    """A range boundary: the first key after it, if any, and the number of rows before it."""

    key: int | None
    rows_below: int


class _HistogramBin(NamedTuple):
    """Key range, total size and row count between two probe keys."""

    low: int
    high: int
    size: int
    rows: int


def random_sort_key(seed: int = 0) -> Column:
    """Return a sort key that orders documents pseudo-randomly."""
    return row_hash("doc_id", text_or_empty(), seed=seed)


def content_sort_key(seed: int = 0) -> Column:
    """Return a pseudo-random sort key that keeps identical texts adjacent. They span shards only for balance."""
    text_hash = F.shiftleft(row_hash(text_or_empty(), seed=seed), _TIEBREAK_BITS)
    return text_hash.bitwiseOR(F.pmod(row_hash("doc_id", seed=seed), 2**_TIEBREAK_BITS))


def assign_shards(
    docs: DataFrame,
    shards: int,
    key: Column | None = None,
    row_overhead: int = 8,
    tolerance: float = 0.001,
) -> DataFrame:
    """Add ``size`` (UTF-8 text bytes plus ``row_overhead``), ``shard`` and ``slot`` (gapless index in the shard).

    Shards are contiguous ranges of ``key``, a 64-bit integer (null is treated as 0) that defaults to
    ``random_sort_key``. Each boundary is within ``tolerance`` (a fraction of the shard size) of its
    ideal position, or else at the nearest key change. Shards are subdivided to use all of the
    session's shuffle partitions, so a few large shards still use the whole cluster.

    Rows with equal keys, such as duplicates, share a shard and get distinct slots. If ``key`` is omitted,
    they are scattered within their partition so that upsampled copies do not fill one training batch.
    Null and empty texts count only the overhead. Some shards stay empty if a text exceeds the target
    shard size or there are too few rows. Existing columns with the output names are overwritten.
    """
    if shards < 1 or row_overhead < 1:
        raise ValueError("shards and row_overhead must be positive")
    keyed = alias_columns_by_position(
        docs,
        key=zero_if_null(random_sort_key() if key is None else key).cast("long"),
        tie=random_sort_key(seed=1),
        size=F.octet_length(text_or_empty()).cast("long") + row_overhead,
    )
    partitions_per_shard = math.ceil(get_shuffle_partitions(docs) / shards)
    with scratch_scope():
        splitters = find_splitters(
            materialize(keyed.select("key", "size")),
            shards * partitions_per_shard,
            tolerance,
        )
    row_offsets = [0, *(splitter.rows_below for splitter in splitters)]
    slot_offsets = [
        offset - row_offsets[i - i % partitions_per_shard]
        for i, offset in enumerate(row_offsets)
    ]
    partition_id = _search_sorted_bounds(
        [splitter.key for splitter in splitters if splitter.key is not None]
    )
    partition_window = Window.partitionBy("part").orderBy("key", "tie")
    partitioned = keyed.withColumn("part", partition_id).repartitionById(
        shards * partitions_per_shard, "part"
    )
    if key is None:
        duplicate_idx = F.row_number().over(partition_window) - F.rank().over(
            partition_window
        )
        partitioned = partitioned.withColumn("key", F.xxhash64("key", duplicate_idx))
    slot = (
        array_literal(slot_offsets, "array<bigint>")[F.col("part")]
        + F.row_number().over(partition_window)
        - 1
    )
    assigned = partitioned.withColumns(
        {
            "slot": slot,
            "shard": F.floor(F.col("part") / partitions_per_shard).cast("int"),
        }
    )
    return restore_columns(assigned, docs, ["size", "shard", "slot"])


def write_shards(assigned: DataFrame, path: str) -> DataFrame:
    """Write the output of ``assign_shards`` to a new Parquet directory partitioned by shard, and read it back.

    Each file is sorted by slot. Its slots are consecutive if the input comes directly from ``assign_shards``.
    """
    assigned.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )
    return assigned.sparkSession.read.schema(assigned.schema).parquet(path)


def find_splitters(
    key_sizes: DataFrame, num_ranges: int, tolerance: float
) -> list[Splitter]:
    """Find boundaries that split (``key``, ``size``) rows into ``num_ranges`` ranges of roughly equal total size.

    Only the histogram is collected to the driver. It grows with the number of ranges, not the row count.
    """
    probes: list[int] = []
    while True:
        bins = _build_histogram(key_sizes, probes)
        if not bins:
            return [Splitter(None, 0)] * (num_ranges - 1)
        byte_offsets = [0, *itertools.accumulate(cell.size for cell in bins)]
        bytes_per_range = byte_offsets[-1] / num_ranges
        edges, bins_to_refine = [], []
        for target in (bytes_per_range * i for i in range(1, num_ranges)):
            bin_idx = bisect.bisect_right(byte_offsets, target) - 1
            edges.append(
                bin_idx
                + (byte_offsets[bin_idx + 1] - target < target - byte_offsets[bin_idx])
            )
            if (
                abs(byte_offsets[edges[-1]] - target) > tolerance * bytes_per_range
                and bins[bin_idx].low < bins[bin_idx].high
            ):
                bins_to_refine.append(bins[bin_idx])
        lower_bounds = [cell.low for cell in bins]
        if not bins_to_refine:
            row_offsets = [0, *itertools.accumulate(cell.rows for cell in bins)]
            return [
                Splitter(
                    lower_bounds[edge] if edge < len(lower_bounds) else None,
                    row_offsets[edge],
                )
                for edge in edges
            ]
        boundary_probes = {
            low for edge in edges for low in lower_bounds[max(edge - 1, 0) : edge + 2]
        }
        probes = sorted(
            boundary_probes.union(
                *itertools.starmap(_generate_probes, Counter(bins_to_refine).items())
            )
        )


def _build_histogram(key_sizes: DataFrame, probes: list[int]) -> list[_HistogramBin]:
    by_bin = key_sizes.groupBy(_search_sorted_bounds(probes).alias("cell"))
    bin_stats = by_bin.agg(
        F.min("key"), F.max("key"), F.sum("size"), F.count("*")
    ).drop("cell")
    return sorted(_HistogramBin(*row) for row in bin_stats.collect())


def _generate_probes(cell: _HistogramBin, splitters: int) -> set[int]:
    """Return evenly spaced probe keys in the interval ``(cell.low, cell.high]``."""
    num_probes = splitters * _PROBES_PER_SPLITTER
    return {
        cell.high - (cell.high - cell.low) * step // num_probes
        for step in range(num_probes)
    }


def _search_sorted_bounds(bounds: list[int]) -> Column:
    """Count the sorted ``bounds`` that are less than or equal to ``key``, using binary search."""
    bounds_array = array_literal(bounds, "array<bigint>")
    steps = array_literal(
        [2**bit for bit in reversed(range(len(bounds).bit_length()))], "array<int>"
    )

    def advance(rank: Column, step: Column) -> Column:
        return F.when(
            F.get(bounds_array, rank + step - 1) <= F.col("key"), rank + step
        ).otherwise(rank)

    return F.aggregate(steps, F.lit(0), advance)
