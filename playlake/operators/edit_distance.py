"""An exact edit-distance join that avoids comparing all pairs.

Based on the partitioning scheme of Pass-Join (Li et al., VLDB 2012). Each string is split into
segments, and two edits can change at most two of them. Each way of omitting two segments gives a
signature, and only strings that share a signature are compared.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlake.functions.columns import array_literal
from playlake.operators.frames import get_shuffle_partitions
from playlake.operators.joins import lookup, tiled_join
from playlake.storage.workspace import materialize

MAX_EDITS = 2

# Fewer segments produce fewer signatures. More segments distinguish similar strings, such as numbered tracks.
_COARSE_PIECES, _FINE_PIECES = 4, 16


def edit_distance_join(
    probes: DataFrame,
    probe_col: str,
    reference: DataFrame,
    reference_col: str,
    on: Sequence[str],
    skew_threshold: int = 200,
) -> DataFrame:
    """Join rows that match on the ``on`` columns and whose strings are at most two edits apart.

    An edit inserts, deletes or replaces one code point; the edit count is added as ``distance``. When
    more than ``skew_threshold`` reference strings share a signature, all strings with that signature
    are rematched on finer segments. The threshold affects only the strategy, not the result.
    """
    join_keys = ["_signature", *on]

    def add_signatures(
        probe_df: DataFrame, reference_df: DataFrame, num_segments: int
    ) -> tuple[DataFrame, DataFrame]:
        omitted_pairs = list(combinations(range(num_segments), 2))
        probe_variants = [
            (*pair, *deltas)
            for pair in omitted_pairs
            for deltas in _get_length_deltas(*pair)
        ]
        reference_variants = [(*pair, 0, 0) for pair in omitted_pairs]
        return (
            _with_signatures(
                materialize(probe_df), probe_col, probe_variants, num_segments
            ),
            _with_signatures(
                materialize(reference_df),
                reference_col,
                reference_variants,
                num_segments,
            ),
        )

    coarse_probes, coarse_reference = coarse_sides = add_signatures(
        probes, reference, _COARSE_PIECES
    )
    hot_keys = materialize(
        coarse_reference.groupBy(*join_keys)
        .count()
        .where(F.col("count") > skew_threshold)
    )
    pairs = lookup(
        coarse_probes,
        lookup(coarse_reference, hot_keys, join_keys, "left_anti"),
        join_keys,
    )
    if not hot_keys.isEmpty():
        skewed_sides = (
            lookup(side, hot_keys, join_keys, "left_semi").drop("_signature").distinct()
            for side in coarse_sides
        )
        pairs = pairs.unionByName(
            tiled_join(*add_signatures(*skewed_sides, _FINE_PIECES), join_keys)
        )
    distance = F.levenshtein(probe_col, reference_col, MAX_EDITS)
    return (
        pairs.withColumn("distance", distance)
        .where(F.col("distance") >= 0)
        .drop("_signature")
        .distinct()
    )


def _get_length_deltas(first: int, second: int) -> list[tuple[int, int]]:
    """Return the possible length changes of the two omitted segments in the edited string.

    Two edits in one segment are covered by omitting it together with an adjacent segment. Adjacent
    segments form a single gap, so only their combined length change matters.
    """
    if second == first + 1:
        return [(0, delta) for delta in range(-MAX_EDITS, MAX_EDITS + 1)]
    return list(product((-1, 0, 1), repeat=2))


def _with_signatures(
    df: DataFrame,
    text_col: str,
    variants: list[tuple[int, int, int, int]],
    num_segments: int,
) -> DataFrame:
    """Return one row per variant, with a signature hashing its implied original length and unedited segments."""
    first, second, first_delta, second_delta = (
        F.col("_variant")[index] for index in range(4)
    )
    original_length = F.col("_length") - first_delta - second_delta

    def segment_offset(segment: Column) -> Column:
        return (original_length * segment / num_segments).cast("int")

    prefix = F.substr(text_col, F.lit(1), segment_offset(first))
    middle = F.substr(
        text_col,
        segment_offset(first + 1) + first_delta + 1,
        segment_offset(second) - segment_offset(first + 1),
    )
    suffix = F.right(text_col, original_length - segment_offset(second + 1))
    # Spark's size estimates ignore the fan-out from explode, so repartition across all tasks first
    # and use a merge hint to prevent the result from being broadcast.
    return (
        df.repartition(get_shuffle_partitions(df), *df.columns)
        .withColumn("_length", F.length(text_col))
        .withColumn("_variant", F.explode(array_literal(variants, "array<array<int>>")))
        .select(
            *df.columns,
            F.xxhash64(original_length, first, second, prefix, middle, suffix).alias(
                "_signature"
            ),
        )
        .hint("merge")
    )
