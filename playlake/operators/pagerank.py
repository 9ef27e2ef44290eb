"""Weighted PageRank, iterated until its error bound is within tolerance."""

from __future__ import annotations

from itertools import pairwise

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlake.operators.frames import union_all
from playlake.operators.graphs import join_node_attributes, compute_degrees
from playlake.storage.workspace import materialize, release

# Iterations that run as one query plan, sharing one shuffle of the edges, before the lineage is truncated.
_ITERATIONS_PER_ROUND = 8


def pagerank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-9
) -> DataFrame:
    """Compute the PageRank ``score`` of each ``node``. Edge weights must be positive.

    The random walk follows an edge with probability ``damping``; otherwise, and from a dangling node,
    it teleports to any node. Uniform teleportation only scales the solution, so it is left to the
    final normalization. The L1 error of the scores is at most ``tolerance``.
    """
    edge_transitions = join_node_attributes(
        edges, compute_degrees(edges), "src"
    ).select(
        "src", "dst", (damping * F.col("weight") / F.col("src_degree")).alias("share")
    )
    # A zero-weight self-loop keeps each node in every iteration and carries its previous ranks forward.
    self_loops = nodes.select(
        F.col("node").alias("src"),
        F.col("node").alias("dst"),
        F.lit(0.0).alias("share"),
    )
    transitions = materialize(union_all([edge_transitions, self_loops]))
    ranks = transitions.where(F.col("share") == 0).select(
        F.col("src").alias("node"), F.lit(1.0).alias("rank_0")
    )
    if ranks.isEmpty():
        return ranks.toDF("node", "score")
    history = ranks
    while True:
        prev_history = history
        history = materialize(_iterate(transitions, ranks))
        release(prev_history)
        rank, residual, rank_sum = _extrapolate(history)
        if 2 * residual / (1 - damping) <= tolerance * rank_sum:
            release(transitions)
            return history.select("node", (rank / rank_sum).alias("score"))
        ranks = history.select("node", rank.alias("rank_0"))


def _iterate(transitions: DataFrame, ranks: DataFrame) -> DataFrame:
    """Run one round of iterations from ``rank_0``, appending a rank column for each."""
    for step in range(_ITERATIONS_PER_ROUND):
        prev_ranks = [
            F.max(F.when(F.col("share") == 0, F.col(f"src_{name}"))).alias(name)
            for name in ranks.columns[1:]
        ]
        next_rank = 1 + F.sum(F.col("share") * F.col(f"src_rank_{step}"))
        contributions = join_node_attributes(transitions, ranks, "src").groupBy(
            F.col("dst").alias("node")
        )
        ranks = contributions.agg(*prev_ranks, next_rank.alias(f"rank_{step + 1}"))
    return ranks


def _extrapolate(history: DataFrame) -> tuple[Column, float, float]:
    """Return the best rank estimate from the iteration history, its L1 residual, and its sum.

    Reduced rank extrapolation finds the combination of iterates that minimizes the residual, which
    saves about half of the iterations. The last iterate is used if it is better, guaranteeing progress.
    """
    ranks = [F.col(name) for name in history.columns[1:]]
    deltas = [after - before for before, after in pairwise(ranks)]
    gram = np.reshape(
        history.agg(*(F.sum(a * b) for a in deltas for b in deltas)).first(),
        (_ITERATIONS_PER_ROUND, _ITERATIONS_PER_ROUND),
    )
    candidate_coeffs = [np.eye(_ITERATIONS_PER_ROUND)[-1]]
    norms = np.sqrt(gram.diagonal())
    if norms.all():
        cosines = gram / np.outer(norms, norms) + 1e-12 * np.eye(_ITERATIONS_PER_ROUND)
        weights = np.linalg.solve(cosines, 1 / norms) / norms
        candidate_coeffs.append(weights / weights.sum())

    def weighted_sum(coeffs: np.ndarray, columns: list[Column]) -> Column:
        return sum(
            column * float(coeff) for column, coeff in zip(columns, coeffs, strict=True)
        )

    candidates = [
        (weighted_sum(coeffs, ranks[1:]), F.abs(weighted_sum(coeffs, deltas)))
        for coeffs in candidate_coeffs
    ]
    sums = history.agg(
        *(F.array(F.sum(residual), F.sum(rank)) for rank, residual in candidates)
    ).first()
    best_index = min(range(len(candidates)), key=lambda i: sums[i][0])
    return candidates[best_index][0], *sums[best_index]
