"""Joins that stay balanced when the join keys are skewed."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlake.operators.frames import get_shuffle_partitions


def lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    nulls_match: bool = False,
) -> DataFrame:
    """Join ``df``, which may have hot keys, to ``lookup_df``, which has few rows per key.

    ``how`` is inner, left, left_semi or left_anti. There is no broadcast hint: Spark broadcasts the
    lookup table if its size is under the session's threshold. Otherwise both sides are shuffled,
    and adaptive query execution (AQE) splits the skewed partitions.

    AQE only splits joins that read both sides directly from a shuffle, and a lookup table just
    aggregated on the join keys would get no shuffle of its own. Also joining on the keys' hash
    forces one; the keys must therefore have the same types on both sides.
    """
    lookup_keys = [f"_lookup_{key}" for key in on]
    conditions = [
        (
            F.col(key).eqNullSafe(F.col(lookup_key))
            if nulls_match
            else F.col(key) == F.col(lookup_key)
        )
        for key, lookup_key in zip(on, lookup_keys, strict=True)
    ]
    if how == "inner" and not nulls_match:
        df = df.where(reduce(and_, (F.col(key).isNotNull() for key in on)))
    key_hash = F.xxhash64(*on)
    hashed = lookup_df.withColumn("_lookup", key_hash).withColumnsRenamed(
        dict(zip(on, lookup_keys, strict=True))
    )
    joined = df.join(
        hashed,
        [key_hash == F.col("_lookup"), *conditions],
        "left" if how == "inner" else how,
    )
    if how == "inner":
        # Filter a left join: in a true inner join Spark may broadcast ``df``, which looks small if it compresses well.
        joined = joined.where(key_hash.eqNullSafe(F.col("_lookup")))
    return joined.drop("_lookup", *lookup_keys)


def with_match_flag(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str], flag_col: str
) -> DataFrame:
    """Add a boolean ``flag_col`` indicating whether the row's key exists in ``lookup_df``. Null keys never match."""
    keys = lookup_df.select(*on).distinct().withColumn(flag_col, F.lit(True))
    return lookup(df, keys, on, "left").withColumn(
        flag_col, F.col(flag_col).isNotNull()
    )


def tiled_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], tile_rows: int = 500
) -> DataFrame:
    """Run a salted many-to-many inner join for keys that may be skewed on both sides.

    On each side, a key's rows are salted into buckets of about ``tile_rows``, and each pair of left
    and right buckets forms a tile. Tiles are spread over all tasks, and small keys are not replicated.
    ``right`` is checked first: if none of its keys exceeds ``tile_rows``, this falls back to ``lookup``.
    """
    if right.groupBy(*on).count().where(F.col("count") > tile_rows).isEmpty():
        return lookup(left, right, on)
    all_keys = left.select(*on, F.lit(True).alias("_left")).unionByName(
        right.select(*on, F.lit(False).alias("_left"))
    )
    salt_counts = (
        all_keys.groupBy(*on)
        .agg(
            F.ceil(F.count_if("_left") / tile_rows).alias("_height"),
            F.ceil(F.count_if(~F.col("_left")) / tile_rows).alias("_width"),
        )
        .where((F.col("_height") > 0) & (F.col("_width") > 0))
    )
    salted_keys = [*on, "_tile_row", "_tile_column"]
    # Fix the partition count: a tile's cost depends on its output size, which AQE coalescing cannot see.
    num_partitions = get_shuffle_partitions(left)

    def add_salt(
        df: DataFrame,
        salt_col: str,
        count_col: str,
        other_salt_col: str,
        other_count_col: str,
    ) -> DataFrame:
        salt = F.pmod(F.xxhash64(*df.columns), F.col(count_col))
        return (
            lookup(df, salt_counts, on)
            .select(
                *df.columns,
                salt.alias(salt_col),
                _explode_range(F.col(other_count_col)).alias(other_salt_col),
            )
            .repartition(num_partitions, *salted_keys)
        )

    salted_left = add_salt(left, "_tile_row", "_height", "_tile_column", "_width")
    salted_right = add_salt(right, "_tile_column", "_width", "_tile_row", "_height")
    return salted_left.join(salted_right.hint("merge"), salted_keys).drop(
        "_tile_row", "_tile_column"
    )


def _explode_range(count: Column) -> Column:
    return F.explode(F.sequence(F.lit(0).cast("long"), count - 1))
