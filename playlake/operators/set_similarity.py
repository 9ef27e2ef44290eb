"""Near-duplicate set detection using MinHash LSH banding (Broder, 1997) followed by exact verification.

Sets are stored as one row per element and never collected, so their size is unbounded.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlake.functions.hashing import set_fingerprint
from playlake.operators.frames import get_shuffle_partitions, union_all
from playlake.operators.joins import lookup, tiled_join
from playlake.storage.workspace import materialize

_ELEMENTS_PER_CHUNK = 10_000


def find_similar_sets(
    members: DataFrame,
    threshold: float,
    min_size: int = 1,
    recall: float = 0.999,
    rows_per_band: int = 6,
) -> DataFrame:
    """Return owner pairs ``a`` < ``b`` with their ``shared`` element count and a ``jaccard`` of at least ``threshold``.

    ``members`` has the columns ``owner`` and ``element``. All returned pairs and metrics are exact. A
    pair right at the threshold is found with probability ``recall``, and identical sets always are:
    they are deduplicated before the search and expanded afterwards. A higher ``rows_per_band`` costs
    more hashing but sends fewer false positives to verification.
    """
    members = materialize(members.distinct())
    owners = members.groupBy("owner").agg(
        F.count("*").alias("size"), set_fingerprint("element").alias("set_id")
    )
    owners = materialize(owners.where(F.col("size") >= min_size))
    sets = owners.groupBy("set_id", "size").agg(
        F.min("owner").alias("owner"), F.count("*").alias("copies")
    )
    elements = materialize(
        lookup(members, sets, ["owner"]).select("set_id", "size", "element")
    )

    num_bands = (
        math.ceil(math.log(1 - recall) / math.log(1 - threshold**rows_per_band))
        if threshold < 1
        else 1
    )
    scored = _verify_candidates(
        _find_lsh_candidates(elements, threshold, num_bands, rows_per_band), elements
    )
    exact_matches = (
        sets.where(F.col("copies") > 1)
        .select("set_id", "set_id", "size", F.lit(1.0))
        .toDF(*scored.columns)
    )
    matches = materialize(
        union_all([scored.where(F.col("jaccard") >= threshold), exact_matches])
    )

    def select_owners(side: str) -> DataFrame:
        return owners.select(
            F.col("set_id").alias(f"set_{side}"), F.col("owner").alias(side)
        )

    with_owner_a = materialize(tiled_join(matches, select_owners("a"), ["set_a"]))
    return (
        tiled_join(with_owner_a, select_owners("b"), ["set_b"])
        .where((F.col("set_a") != F.col("set_b")) | (F.col("a") < F.col("b")))
        .select(
            F.least("a", "b").alias("a"),
            F.greatest("a", "b").alias("b"),
            "shared",
            "jaccard",
        )
    )


def _find_lsh_candidates(
    elements: DataFrame, threshold: float, num_bands: int, rows_per_band: int
) -> DataFrame:
    """Return set pairs that match on a full MinHash band and whose size ratio is at least ``threshold``."""
    minhashes = (
        F.min(F.xxhash64("hash", "band", F.lit(row))) for row in range(rows_per_band)
    )
    buckets = materialize(
        elements.select("set_id", "size", F.xxhash64("element").alias("hash"))
        # Co-locate each set in one task (a few for large sets) so its MinHashes are aggregated map-side.
        .repartition(
            get_shuffle_partitions(elements),
            "set_id",
            F.pmod("hash", F.ceil(F.col("size") / _ELEMENTS_PER_CHUNK)),
        )
        .withColumn("band", F.explode(F.sequence(F.lit(1), F.lit(num_bands))))
        .groupBy("set_id", "size", "band")
        .agg(F.xxhash64(*minhashes).alias("bucket"))
        .drop("band")
    )
    is_similar_size = (
        F.least("size_a", "size_b") / F.greatest("size_a", "size_b") >= threshold
    )
    pairs = tiled_join(
        buckets.toDF("set_a", "size_a", "bucket"),
        buckets.toDF("set_b", "size_b", "bucket"),
        ["bucket"],
    )
    return materialize(
        pairs.where((F.col("set_a") < F.col("set_b")) & is_similar_size)
        .drop("bucket")
        .distinct()
    )


def _verify_candidates(candidates: DataFrame, elements: DataFrame) -> DataFrame:
    probes = tiled_join(
        candidates,
        elements.select(F.col("set_id").alias("set_a"), "element"),
        ["set_a"],
    )
    elements_b = elements.select(F.col("set_id").alias("set_b"), "element")
    union_size = F.col("size_a") + F.col("size_b") - F.col("shared")
    return (
        lookup(probes, elements_b, ["set_b", "element"], "left_semi")
        .groupBy(*candidates.columns)
        .agg(F.count("*").alias("shared"))
        .select(
            "set_a", "set_b", "shared", (F.col("shared") / union_size).alias("jaccard")
        )
    )
