"""Mix sources to target weights by systematic sampling, using only DataFrame operations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playlake.functions.columns import array_literal, zero_if_null, sum_if
from playlake.functions.hashing import row_hash
from playlake.llm.corpus import (
    join_annotations,
    content_key,
    alias_columns_by_position,
    restore_columns,
    text_or_empty,
    word_count,
)
from playlake.operators.joins import lookup
from playlake.operators.numbering import number_rows
from playlake.storage.workspace import materialize, materialized

# Expected copy counts are fixed-point multiples of 2 ** -24, so their sums are exact in any order.
_FRACTION_BITS = 24


def assign_cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` from ``cycle``, round-robin in code point order with null last."""
    sources = number_rows(docs.select("source").distinct(), ["source"], "place")
    weight = array_literal(list(cycle), "array<double>")[
        (F.col("place") % len(cycle)).cast("int")
    ]
    return sources.select("source", weight.alias("weight"))


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    budget: float = 1.0,
    max_epochs: float = 2.0,
    seed: int = 0,
) -> DataFrame:
    """Add each document's ``size`` in words, its ``source_size`` and ``target``, and its number of ``copies``.

    Allocates ``budget`` times the corpus word count across sources by ``weights`` (``source``,
    ``weight``). Targets are capped at ``max_epochs`` times the source size, and the excess is redistributed.
    A document's copy count is its source's sampling rate rounded down or up, and a source misses its target
    by less than its longest document. The sample depends on the rows and the seed, not on partitioning.

    Null is treated as a regular source. Sources without a positive weight get no copies, and duplicate
    weight entries are summed. Null and empty texts get no copies. Duplicate rows each count towards
    their source size and are sampled together, as if they were one longer document. Input columns with
    the same names as the output columns are replaced.
    """
    return join_annotations(
        docs,
        _document_key(),
        _sample_copy_counts(docs, weights, budget, max_epochs, seed),
    )


def mix(
    docs: DataFrame,
    weights: DataFrame,
    budget: float = 1.0,
    max_epochs: float = 2.0,
    seed: int = 0,
) -> DataFrame:
    """Repeat each row, unchanged, according to the copy count that ``plan_mix`` assigns it."""
    copy_counts = _sample_copy_counts(docs, weights, budget, max_epochs, seed).where(
        F.col("copies") > 0
    )
    sampled_docs = lookup(
        alias_columns_by_position(docs, key=_document_key()), copy_counts, ["key"]
    )
    return restore_columns(
        sampled_docs.withColumn("copy", F.explode(F.sequence(F.lit(1), "copies"))), docs
    )


def _document_key() -> Column:
    return content_key("doc_id", "source")


@materialized
def _sample_copy_counts(
    docs: DataFrame, weights: DataFrame, budget: float, max_epochs: float, seed: int
) -> DataFrame:
    if budget < 0 or max_epochs <= 0:
        raise ValueError("budget must not be negative, and max_epochs must be positive")
    doc_sizes = materialize(
        docs.select(
            _document_key().alias("key"),
            "source",
            word_count(text_or_empty()).alias("size"),
        )
    )
    sampling_rate = F.floor(F.try_divide("target", "source_size") * 2**_FRACTION_BITS)
    with_targets = lookup(
        doc_sizes.distinct(),
        _allocate_source_targets(doc_sizes, weights, budget, max_epochs),
        ["source"],
        nulls_match=True,
    )
    with_prefix_sums = _add_prefix_sums(
        with_targets.withColumn(
            "expected", F.when(F.col("size") > 0, sampling_rate).otherwise(0)
        )
    )
    interval_end = F.col("prefix_sum") + F.pmod(
        row_hash("source", seed=seed), 2**_FRACTION_BITS
    )
    copy_count = F.shiftright(interval_end, _FRACTION_BITS) - F.shiftright(
        interval_end - F.col("expected"), _FRACTION_BITS
    )
    return with_prefix_sums.select(
        "key", "size", "source_size", "target", copy_count.cast("int").alias("copies")
    )


def _allocate_source_targets(
    doc_sizes: DataFrame, weights: DataFrame, budget: float, max_epochs: float
) -> DataFrame:
    """Allocate targets by water-filling: raise words per unit weight until uncapped sources use the remaining budget."""
    source_sizes = doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    source_weights = (
        weights.where(F.col("weight") > 0)
        .groupBy("source")
        .agg(F.sum("weight").cast("double").alias("weight"))
    )
    sources = materialize(
        lookup(
            source_sizes, source_weights, ["source"], "left", nulls_match=True
        ).fillna({"weight": 0.0})
    )
    capacity = F.col("source_size") * float(max_epochs)
    words_per_weight = 0.0
    while True:
        is_capped = F.col("weight") * words_per_weight > capacity
        remaining_budget = zero_if_null(F.sum("source_size")) * float(budget) - sum_if(
            is_capped, capacity
        )
        next_words_per_weight = sources.agg(
            F.try_divide(remaining_budget, sum_if(~is_capped, "weight"))
        ).first()[0]
        if next_words_per_weight is None or next_words_per_weight <= words_per_weight:
            return sources.select(
                "source",
                "source_size",
                F.least(capacity, F.col("weight") * words_per_weight).alias("target"),
            )
        words_per_weight = next_words_per_weight


def _add_prefix_sums(expected_copies: DataFrame) -> DataFrame:
    """Add a running total of ``expected`` per source, ordered by size to spread rounding evenly across sizes.

    Range partitioning splits a large source across many partitions. Each partition is summed
    independently and offset by the total of the preceding partitions.
    """
    partitioned = materialize(
        expected_copies.repartitionByRange("source", "size", "key").withColumn(
            "part", F.spark_partition_id()
        )
    )
    preceding_partitions = (
        Window.partitionBy("source")
        .orderBy("part")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    partition_offsets = (
        partitioned.groupBy("source", "part")
        .agg(F.sum("expected").alias("expected"))
        .select(
            "source",
            "part",
            zero_if_null(F.sum("expected").over(preceding_partitions)).alias("start"),
        )
    )
    cumulative_window = (
        Window.partitionBy("source", "part")
        .orderBy("size", "key")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    with_offsets = lookup(
        partitioned, partition_offsets, ["source", "part"], nulls_match=True
    )
    return with_offsets.withColumn(
        "prefix_sum", F.col("start") + F.sum("expected").over(cumulative_window)
    )
