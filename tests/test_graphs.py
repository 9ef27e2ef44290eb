import itertools
import random

import numpy as np
import pytest

from playlake.operators.communities import communities
from playlake.operators.components import connected_components
from playlake.operators.embedding import embed
from playlake.operators.frames import create_literal_df
from playlake.operators.graphs import to_undirected
from playlake.operators.pagerank import pagerank
from tests.brute_force import exact_pagerank
from tests.compare import collect_rows

EDGE_SCHEMA = "src int, dst int, weight bigint"


def create_nodes_df(spark, nodes):
    return create_literal_df(spark, [(node,) for node in nodes], "node int")


def create_ring_of_cliques(spark, num_cliques, size=8):
    """Build a ring of cliques joined by single low-weight edges. Node ``n`` belongs to clique ``n // size``."""
    clique_edges = [
        (src, dst, 5)
        for src, dst in itertools.combinations(range(num_cliques * size), 2)
        if src // size == dst // size
    ]
    ring_edges = [
        (clique * size, (clique + 1) % num_cliques * size + 1, 1)
        for clique in range(num_cliques)
    ]
    return to_undirected(
        create_literal_df(spark, clique_edges + ring_edges, EDGE_SCHEMA)
    )


@pytest.mark.parametrize("last_pass_links", [0, 100, 10_000])
def test_connected_components_handles_long_chain_star_and_isolated_nodes(
    spark, last_pass_links
):
    chain = random.Random(5).sample(range(600), 600)
    edges = [
        *itertools.pairwise(chain),
        *((900, leaf) for leaf in range(700, 900)),
        (950, 950),
    ]
    nodes_df = create_nodes_df(spark, [*range(600), *range(700, 901), 950, 951])
    expected = [(n, 0, 600) for n in range(600)] + [
        (n, 700, 201) for n in range(700, 901)
    ]
    components_df = connected_components(
        nodes_df,
        create_literal_df(spark, edges * 2, "src int, dst int"),
        last_pass_links,
    )
    assert collect_rows(components_df) == [*expected, (950, 950, 1), (951, 951, 1)]


def test_pagerank_converges_with_cycle_dangling_and_isolated_nodes(spark):
    rng = random.Random(6)
    edges = [(n, (n + 1) % 12, 1) for n in range(12)] + [(12, 0, 1), (13, 13, 4)]
    edges += [
        (rng.randrange(12, 30), rng.randrange(12, 36), rng.randrange(1, 50))
        for _ in range(60)
    ]
    scores = dict(
        collect_rows(
            pagerank(
                create_nodes_df(spark, range(40)),
                create_literal_df(spark, edges, EDGE_SCHEMA),
            )
        )
    )
    assert scores == pytest.approx(exact_pagerank(list(range(40)), edges), abs=1e-9)


def test_pagerank_is_uniform_without_edges(spark):
    assert collect_rows(
        pagerank(
            create_nodes_df(spark, [1, 2]), create_literal_df(spark, [], EDGE_SCHEMA)
        )
    ) == [(1, 0.5), (2, 0.5)]


def test_detects_one_community_per_clique(spark):
    assignments = collect_rows(communities(create_ring_of_cliques(spark, 6)))
    assert len(assignments) == 48
    assert (
        len({community for _, community in assignments})
        == len({(node // 8, community) for node, community in assignments})
        == 6
    )


def test_connected_pair_converges_to_one_community_without_oscillating(spark):
    (_, first_label), (_, second_label) = collect_rows(
        communities(to_undirected(create_literal_df(spark, [(1, 2, 3)], EDGE_SCHEMA)))
    )
    assert first_label == second_label


def test_embedding_nearest_neighbors_are_in_same_clique(spark):
    vectors = np.array(
        [
            vector
            for _, vector in collect_rows(
                embed(create_ring_of_cliques(spark, 12), dimensions=8)
            )
        ]
    )
    assert np.linalg.norm(vectors, axis=1) == pytest.approx(1, abs=1e-5)
    nearest_neighbors = np.argsort(-vectors @ vectors.T)[:, :8]
    assert (nearest_neighbors // 8 == np.arange(96)[:, None] // 8).all()


def test_embedding_converges_to_leading_eigenvectors(spark):
    edges = collect_rows(create_ring_of_cliques(spark, 5, size=4))
    adjacency = np.zeros((20, 20))
    for src, dst, weight in edges:
        adjacency[src, dst] = weight
    scale = np.sqrt(adjacency.sum(axis=1) + adjacency.sum(axis=1).mean() / 2)
    eigenvectors = np.linalg.eigh(adjacency / np.outer(scale, scale))[1][:, -5:]
    eigenvectors /= np.linalg.norm(eigenvectors, axis=1, keepdims=True)
    vectors = np.array(
        [
            vector
            for _, vector in collect_rows(
                embed(create_literal_df(spark, edges, EDGE_SCHEMA), 5, tolerance=1e-6)
            )
        ]
    )
    assert vectors @ vectors.T == pytest.approx(eigenvectors @ eigenvectors.T, abs=2e-3)


def test_detects_communities_when_all_simultaneous_moves_fail(spark, monkeypatch):
    monkeypatch.setattr("playlake.operators.communities._ACTIVE_PERCENTS", (100,))
    (_, first_label), (_, second_label) = collect_rows(
        communities(to_undirected(create_literal_df(spark, [(1, 2, 3)], EDGE_SCHEMA)))
    )
    assert first_label == second_label


def test_embedding_is_independent_of_tiling(spark, monkeypatch):
    edges_df = create_ring_of_cliques(spark, 5, size=5)
    baseline = collect_rows(embed(edges_df, 5, tolerance=0.05))
    for name, limit in {
        "_BLOCK_BYTES": 200,
        "_STRIP_BYTES": 70,
        "_LANE_LINKS": 20,
    }.items():
        monkeypatch.setattr(f"playlake.operators.embedding.{name}", limit)
    tiled = collect_rows(embed(edges_df, 5, tolerance=0.05))
    assert [node for node, _ in tiled] == list(range(25))
    assert np.array([row[1] for row in tiled]) == pytest.approx(
        np.array([row[1] for row in baseline]), abs=1e-5
    )
