"""Exact top-k item neighbours by basket co-occurrence, for baskets of any size.

Small baskets are exploded into pairs, which produces a bounded number of rows per item. For large
baskets, items are grouped by their basket set (``kind``), the exact set of large baskets that contain
them. Three rules prune the search without losing a neighbour:

* A pair with m shared baskets shares one that is not among the m - 1 largest of either item.
* An item can skip its large baskets if they alone cannot beat its current k-th neighbour.
  For other items, that neighbour's score raises m and bounds the size of the candidates.
* Candidates that co-occur only in large baskets and have the same basket set rank by basket count,
  so only the top few of each basket set can qualify.

A few very large baskets are therefore cheap. Pruning is ineffective when dozens of very large,
dissimilar baskets dominate the data; their basket sets are then compared pairwise in a tiled join.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlake.functions.columns import zero_if_null
from playlake.functions.hashing import set_fingerprint
from playlake.operators.frames import union_all
from playlake.operators.graphs import join_node_attributes, add_reverse_edges
from playlake.operators.joins import lookup, tiled_join
from playlake.operators.numbering import number_rows
from playlake.operators.ranking import MAX_TOP_N, top_per_group
from playlake.storage.workspace import materialize

MAX_SMALL_BASKET_SIZE = 128

_ROUNDING_TOLERANCE = 1e-6


def find_top_cooccurrences(
    basket_items: DataFrame,
    places: int,
    min_shared: int,
    short_basket: int = MAX_SMALL_BASKET_SIZE,
) -> DataFrame:
    """Return the top neighbours ``dst`` of each item ``src`` by ``jaccard``, with ``shared`` and ``place``.

    ``basket_items`` has the columns ``node`` and ``basket``. Pairs must share at least ``min_shared``
    baskets, and ties go to the smaller ``dst``. ``short_basket`` affects only the strategy, not the result.
    """
    basket_items = materialize(basket_items.distinct())
    ranker = _JaccardRanker(
        materialize(basket_items.groupBy("node").agg(F.count("*").alias("size"))),
        places,
        min_shared,
    )
    basket_sizes = basket_items.groupBy("basket").agg(F.count("*").alias("length"))
    large_baskets = materialize(basket_sizes.where(F.col("length") > short_basket))
    pairs = _count_pairs(lookup(basket_items, large_baskets, ["basket"], "left_anti"))
    if large_baskets.isEmpty():
        return ranker.best(pairs)

    pairs = materialize(pairs)
    large_basket_items = lookup(basket_items, large_baskets, ["basket"])
    node_sets = materialize(
        lookup(_assign_basket_set_ids(large_basket_items), ranker.sizes, ["node"])
    )
    set_baskets = materialize(
        lookup(large_basket_items, node_sets, ["node"])
        .select("kind", "basket", "length")
        .distinct()
    )
    can_reach_threshold = F.col("long_baskets") / F.col("size") >= zero_if_null("bar")
    probe_nodes = materialize(
        lookup(node_sets, ranker.bars(pairs), ["node"], "left").where(
            can_reach_threshold
        )
    )
    all_pairs = union_all(
        [
            pairs,
            _find_large_basket_candidates(set_baskets, node_sets, probe_nodes, ranker),
        ]
    )
    small_basket_overlap = all_pairs.groupBy("src", "dst").agg(
        zero_if_null(F.sum("shared")).alias("shared")
    )
    return ranker.best(
        _add_large_basket_overlap(
            small_basket_overlap,
            set_baskets.drop("length"),
            node_sets.select("node", "kind"),
        )
    )


@dataclass(frozen=True)
class _JaccardRanker:
    """Ranks pairs by Jaccard similarity, given their ``shared`` baskets and each node's basket count (``size``)."""

    sizes: DataFrame
    places: int
    min_shared: int

    def scored(self, pairs: DataFrame) -> DataFrame:
        with_sizes = join_node_attributes(
            pairs.where(F.col("shared") >= self.min_shared), self.sizes, "src", "dst"
        )
        jaccard = F.col("shared") / (
            F.col("src_size") + F.col("dst_size") - F.col("shared")
        )
        return with_sizes.select("src", "dst", "shared", jaccard.alias("jaccard"))

    def best(self, pairs: DataFrame) -> DataFrame:
        return top_per_group(
            self.scored(pairs), ["src"], [F.desc("jaccard"), "dst"], self.places
        )

    def bars(self, pairs: DataFrame) -> DataFrame:
        """Return each node's k-th best score, if any, as a threshold. More baskets or pairs can only raise it."""
        return (
            self.best(pairs)
            .where(F.col("place") == self.places)
            .select("src", "jaccard")
            .toDF("node", "bar")
        )


def _count_pairs(basket_items: DataFrame) -> DataFrame:
    baskets = basket_items.groupBy("basket").agg(
        F.sort_array(F.collect_list("node")).alias("nodes")
    )
    exploded = baskets.select("nodes", F.posexplode("nodes").alias("position", "src"))
    pairs = exploded.select(
        "src", F.explode(F.slice("nodes", 1, F.col("position"))).alias("dst")
    )
    return add_reverse_edges(
        pairs.groupBy("src", "dst").agg(F.count("*").alias("shared"))
    )


def _assign_basket_set_ids(large_basket_items: DataFrame) -> DataFrame:
    """Return each node's ``long_baskets`` count and basket set ID (``kind``). Smaller sets get lower IDs."""
    set_key = ["long_baskets", "fingerprint"]
    nodes = (
        large_basket_items.groupBy("node")
        .agg(F.count("*"), set_fingerprint("basket"))
        .toDF("node", *set_key)
    )
    return lookup(
        nodes, number_rows(nodes.select(*set_key).distinct(), set_key, "kind"), set_key
    ).drop("fingerprint")


def _find_large_basket_candidates(
    set_baskets: DataFrame,
    node_sets: DataFrame,
    probe_nodes: DataFrame,
    ranker: _JaccardRanker,
) -> DataFrame:
    """Find pairs that could enter a probe node's top k through large baskets alone."""
    # An item's score threshold implies a minimum overlap and a maximum neighbour size.
    min_overlap = F.greatest(
        F.ceil(F.col("bar") * F.col("size") - _ROUNDING_TOLERANCE),
        F.lit(ranker.min_shared),
    )
    max_size = F.coalesce(
        F.col("long_baskets") / F.col("bar") + _ROUNDING_TOLERANCE, F.lit(float("inf"))
    )
    probe_bounds = probe_nodes.groupBy("kind").agg(
        F.min(min_overlap).alias("needed"), F.max(max_size).alias("largest")
    )
    index_bounds = node_sets.groupBy("kind", "long_baskets").agg(
        F.min("size").alias("smallest")
    )
    largest_baskets = top_per_group(
        set_baskets, ["kind"], [F.desc("length"), "basket"], MAX_TOP_N
    ).drop("length")
    ranked_baskets = materialize(
        lookup(set_baskets, largest_baskets, ["kind", "basket"], "left").fillna(
            {"place": 2**31 - 1}
        )
    )
    probe_baskets = lookup(ranked_baskets, probe_bounds, ["kind"]).where(
        F.col("place") >= F.col("needed")
    )
    index_baskets = lookup(ranked_baskets, index_bounds, ["kind"]).where(
        F.col("place") >= ranker.min_shared
    )
    matches = tiled_join(
        probe_baskets.select("basket", "kind", "needed", "largest"),
        index_baskets.select(
            "basket", F.col("kind").alias("other_kind"), "long_baskets", "smallest"
        ),
        ["basket"],
    ).where(
        (F.col("long_baskets") >= F.col("needed"))
        & (F.col("smallest") <= F.col("largest"))
    )
    set_overlaps = matches.groupBy("kind", "other_kind", "needed").agg(
        F.count("*").alias("shared")
    )

    # Keep k + 1 nodes, since an item may be among the top nodes of its own basket set.
    top_nodes = top_per_group(
        node_sets, ["kind"], ["size", "node"], ranker.places + 1
    ).select("kind", "node")
    set_candidates = materialize(
        lookup(set_overlaps, top_nodes.toDF("other_kind", "dst"), ["other_kind"]).drop(
            "other_kind"
        )
    )
    candidate_pairs = tiled_join(
        set_candidates, probe_nodes.select("kind", F.col("node").alias("src")), ["kind"]
    ).where("src != dst")

    # The counts omit at most the skipped baskets; prune pairs that miss the threshold even with those added.
    upper_bounds = ranker.scored(
        candidate_pairs.withColumn("shared", F.col("shared") + F.col("needed") - 1)
    )
    with_thresholds = join_node_attributes(
        upper_bounds, materialize(ranker.bars(candidate_pairs)), "src", how="left"
    )
    return with_thresholds.where(F.col("jaccard") >= zero_if_null("src_bar")).select(
        "src", "dst"
    )


def _add_large_basket_overlap(
    pairs: DataFrame, set_baskets: DataFrame, node_sets: DataFrame
) -> DataFrame:
    """Add large-basket overlap to ``shared``, computed once per pair of basket sets from the smaller set."""
    both_in_large_baskets = (
        F.col("src_kind").isNotNull() & F.col("dst_kind").isNotNull()
    )
    with_set_ids = materialize(
        join_node_attributes(pairs, node_sets, "src", "dst", how="left").select(
            *pairs.columns,
            F.when(both_in_large_baskets, F.least("src_kind", "dst_kind")).alias(
                "fewer"
            ),
            F.when(both_in_large_baskets, F.greatest("src_kind", "dst_kind")).alias(
                "more"
            ),
        )
    )
    # Most pairs have an item with no large baskets. Their null join keys would all land in one partition.
    keyed_pairs = with_set_ids.where(F.col("fewer").isNotNull())
    null_key_pairs = with_set_ids.where(F.col("fewer").isNull())
    probes = tiled_join(
        keyed_pairs.select("fewer", "more").distinct(),
        set_baskets.toDF("fewer", "basket"),
        ["fewer"],
    )
    shared_baskets = lookup(
        probes, set_baskets.toDF("more", "basket"), ["more", "basket"], "left_semi"
    )
    with_counts = lookup(
        keyed_pairs,
        shared_baskets.groupBy("fewer", "more").count(),
        ["fewer", "more"],
        "left",
    )
    updated_pairs = with_counts.withColumn(
        "shared", F.col("shared") + zero_if_null("count")
    )
    return union_all([updated_pairs, null_key_pairs]).select("src", "dst", "shared")
