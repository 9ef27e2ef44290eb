"""Brute-force reference implementations for checking the algorithms on small inputs."""

from __future__ import annotations

import itertools
from collections import Counter, defaultdict

import numpy as np
import pandas as pd


def edit_distance(a: str, b: str) -> int:
    previous_row = list(range(len(b) + 1))
    for row, x in enumerate(a, start=1):
        current_row = [row]
        for column, y in enumerate(b):
            current_row.append(
                min(
                    previous_row[column] + (x != y),
                    previous_row[column + 1] + 1,
                    current_row[-1] + 1,
                )
            )
        previous_row = current_row
    return previous_row[-1]


def jaccard_pairs(memberships: list[tuple]) -> list[tuple]:
    """Given (set ID, element) rows, return each ordered pair of sets with its intersection size and Jaccard similarity."""
    sets = defaultdict(set)
    for set_id, element in memberships:
        sets[set_id].add(element)
    return [
        (a, b, len(sets[a] & sets[b]), len(sets[a] & sets[b]) / len(sets[a] | sets[b]))
        for a, b in itertools.permutations(sets, 2)
    ]


def exact_pagerank(nodes: list, edges: list[tuple]) -> dict:
    """Compute PageRank by solving directly for the random walk's stationary distribution."""
    index = {node: position for position, node in enumerate(nodes)}
    weights = np.zeros((len(nodes), len(nodes)))
    for src, dst, weight in edges:
        weights[index[src], index[dst]] += weight
    weights[weights.sum(axis=1) == 0] = 1
    transition_matrix = weights / weights.sum(axis=1, keepdims=True)
    ranks = np.linalg.solve(
        np.eye(len(nodes)) - 0.85 * transition_matrix.T,
        np.full(len(nodes), 0.15 / len(nodes)),
    )
    return dict(zip(nodes, ranks, strict=True))


def modularity(edges: list[tuple], community: dict) -> float:
    num_internal_edges = sum(community[a] == community[b] for a, b in edges)
    volumes = Counter(community[node] for edge in edges for node in edge)
    return num_internal_edges / len(edges) - sum(
        (volume / (2 * len(edges))) ** 2 for volume in volumes.values()
    )


def area_under_curve(labels, scores) -> float:
    """Compute ROC AUC: the probability that a positive example scores higher than a negative one."""
    labels = np.asarray(labels)
    ranks = pd.Series(scores).rank().to_numpy()
    num_positives = labels.sum()
    return (ranks[labels].sum() - num_positives * (num_positives + 1) / 2) / (
        num_positives * (len(labels) - num_positives)
    )


def squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return ((points[:, None] - centroids[None]) ** 2).sum(axis=2)


def k_means_cost(points: np.ndarray, num_clusters: int, seed: int) -> float:
    centroids = np.random.default_rng(seed).choice(
        np.unique(points, axis=0), num_clusters, replace=False
    )
    for _ in range(100):
        assignments = squared_distances(points, centroids).argmin(axis=1)
        centroids = np.array(
            [
                points[assignments == cluster].mean(axis=0)
                for cluster in np.unique(assignments)
            ]
        )
    return squared_distances(points, centroids).min(axis=1).sum()
