"""Test graph-based embedding deduplication against brute-force pairwise comparison. All vectors are synthetic."""

import numpy as np
import pytest

from cytotally.llm.embedding_dedup import GraphSettings, embedding_groups
from cytotally.llm.proximity_graph import (
    PRUNE_ALPHA,
    build_graph,
    range_search,
    build_bidirectional_graph,
    unit_vectors,
)
from cytotally.llm.vector_shards import build_overlapping_shards
from cytotally.workspace import create_local_table
from tests.llm.support import brute_force_components, with_conflicting_columns
from tests.support import assert_same_rows, collect_rows


def make_embeddings_df(spark, rows):
    return with_conflicting_columns(
        create_local_table(
            spark, rows, "vec_id long, embedding array<float>, label int"
        )
    )


def generate_clustered_unit_vectors(num_singletons, cluster_specs, seed=0):
    """Generate independent random unit vectors, followed by one cluster per ``(size, spread)`` spec."""
    rng = np.random.default_rng(seed)
    clusters = [
        rng.normal(size=32) + spread * rng.normal(size=(size, 32))
        for size, spread in cluster_specs
    ]
    return unit_vectors(
        np.vstack([rng.normal(size=(num_singletons, 32)), *clusters])
    ).astype(np.float32)


def generate_paired_unit_vectors(num_pairs, cosine=0.935, seed=1):
    """Generate independent random unit vectors, followed by one neighbour for each at the given cosine similarity."""
    base, orthogonal = map(
        unit_vectors, np.random.default_rng(seed).normal(size=(2, num_pairs, 32))
    )
    orthogonal = unit_vectors(
        orthogonal - (orthogonal * base).sum(axis=1, keepdims=True) * base
    )
    return np.vstack(
        [base, cosine * base + np.sqrt(1 - cosine**2) * orthogonal]
    ).astype(np.float32)


def test_pruning_keeps_nearest_neighbour_and_drops_redundant_edges():
    vectors = generate_clustered_unit_vectors(50, [(30, 0.1), (30, 0.4)])
    distances = np.linalg.norm(vectors[:, None] - vectors, axis=2)
    for node, neighbours in enumerate(build_graph(vectors, 8)):
        neighbours = neighbours[neighbours >= 0]
        assert neighbours[0] == np.argsort(distances[node])[1]
        for rank, neighbour in enumerate(neighbours):
            assert (
                PRUNE_ALPHA * distances[neighbours[:rank], neighbour]
                >= distances[node, neighbour] - 1e-4
            ).all()


def test_range_search_expands_to_cover_large_cluster():
    vectors = generate_clustered_unit_vectors(
        300, [(200, 0.1), (40, 0.27), *[(2, 0.25)] * 20]
    )
    graph = build_graph(vectors, 16)
    sources, ranks = np.nonzero(graph >= 0)
    graph = build_bidirectional_graph(
        len(vectors), sources, graph[sources, ranks], ranks, 32
    )
    actual_pairs = {
        (node, neighbour)
        for node, neighbours in range_search(vectors, graph, 0.93, beam=8)
        for neighbour in neighbours
    }
    expected_pairs = set(zip(*np.nonzero(np.triu(vectors @ vectors.T >= 0.93, 1))))
    assert actual_pairs <= expected_pairs and len(actual_pairs) >= 0.999 * len(
        expected_pairs
    )


def test_shards_are_bounded_and_overlap_even_for_parallel_vectors(cluster_like):
    rows = [(0, node, [1.0 + node, 0.0]) for node in range(300)] + [
        (1, 300, [0.0, 1.0])
    ]
    vectors_df = create_local_table(
        cluster_like, rows, "shard long, node long, embedding array<float>"
    )
    shards = (
        build_overlapping_shards(vectors_df, shard_size=64, overlap=2)
        .toArrow()
        .to_pandas()
    )
    shards_per_node = shards.groupby("node").size()
    assert shards.groupby("shard").size().max() <= 64
    assert (
        len(shards_per_node) == 301
        and shards_per_node[:300].min() >= 2
        and shards_per_node[300] == 1
    )


def test_failed_audit_retries_with_wider_search_until_recall_is_met(cluster_like):
    vectors = generate_clustered_unit_vectors(
        200, [(60, 0.1), (30, 0.27), *[(3, 0.25)] * 30]
    )
    similarities = unit_vectors(vectors) @ unit_vectors(vectors).T
    embeddings_df = make_embeddings_df(
        cluster_like,
        [(vec_id, vector.tolist(), 1) for vec_id, vector in enumerate(vectors)],
    )
    with pytest.raises(RuntimeError, match="recall"):
        embedding_groups(
            embeddings_df, settings=GraphSettings(shard_size=64, overlap=1, attempts=1)
        )

    groups_df = embedding_groups(
        embeddings_df, settings=GraphSettings(shard_size=128, overlap=2)
    )
    _, degrees, components, _, recalls = map(
        np.array, zip(*sorted(collect_rows(groups_df)))
    )
    expected_degrees, expected_components = np.array(
        brute_force_components(
            range(len(vectors)), lambda *pair: similarities[pair] >= 0.93
        )
    ).T
    assert (
        degrees <= expected_degrees
    ).all() and degrees.sum() / expected_degrees.sum() >= recalls[0] >= 0.97
    assert (expected_components[components] == expected_components).all() and np.mean(
        components == expected_components
    ) >= 0.97


def test_cluster_larger_than_shard_has_exact_link_counts_on_first_attempt(cluster_like):
    vectors = generate_clustered_unit_vectors(20, [(300, 0.1)])
    embeddings_df = make_embeddings_df(
        cluster_like,
        [(vec_id, vector.tolist(), 1) for vec_id, vector in enumerate(vectors)],
    )
    groups_df = embedding_groups(
        embeddings_df, settings=GraphSettings(shard_size=64, attempts=1)
    )
    expected = [
        (vec_id, 0, vec_id) if vec_id < 20 else (vec_id, 299, 20)
        for vec_id in range(320)
    ]
    assert_same_rows(groups_df.select("vec_id", "n_links", "component_id"), expected)


def test_cross_shard_pairs_are_linked_through_neighbours(cluster_like):
    vectors = generate_paired_unit_vectors(1000)
    # The first vector of each pair has an exact duplicate, so every row has two links.
    rows = [
        (vec_id, vector.tolist(), 1)
        for vec_id, vector in enumerate([*vectors, *vectors[:1000]])
    ]
    settings = GraphSettings(shard_size=256, overlap=2, attempts=1)
    groups_df = embedding_groups(
        make_embeddings_df(cluster_like, rows), settings=settings
    )
    vec_ids, degrees, components = map(
        np.array,
        zip(*collect_rows(groups_df.select("vec_id", "n_links", "component_id"))),
    )
    assert (degrees <= 2).all() and (components % 1000 == vec_ids % 1000).all()
    assert np.mean((degrees == 2) & (components < 1000)) >= 0.995


def test_audit_samples_more_probes_until_recall_is_measurable(cluster_like):
    vectors = np.vstack(
        [generate_paired_unit_vectors(12), generate_clustered_unit_vectors(1000, [])]
    )
    embeddings_df = make_embeddings_df(
        cluster_like,
        [(vec_id, vector.tolist(), 1) for vec_id, vector in enumerate(vectors)],
    )
    # Non-overlapping shards split some of the pairs, and the first few probes have no links.
    settings = GraphSettings(shard_size=128, overlap=1, probes=4, min_recall=0.0)
    _, degrees, _, _, recalls = map(
        np.array, zip(*collect_rows(embedding_groups(embeddings_df, settings=settings)))
    )
    assert degrees.sum() < 24 and recalls[0] == pytest.approx(degrees.sum() / 24)


def test_audit_detects_missed_pairs_despite_dense_cluster(cluster_like):
    dense_cluster = generate_clustered_unit_vectors(0, [(250, 0.1)])
    scattered_vectors = np.vstack(
        [generate_paired_unit_vectors(12), generate_clustered_unit_vectors(1000, [])]
    )
    rows = [
        (vec_id, vector.tolist(), int(vec_id < len(dense_cluster)))
        for vec_id, vector in enumerate([*dense_cluster, *scattered_vectors])
    ]
    settings = GraphSettings(shard_size=256, overlap=1, min_recall=0.95, attempts=1)
    with pytest.raises(RuntimeError, match="recall"):
        embedding_groups(make_embeddings_df(cluster_like, rows), settings=settings)


def test_handles_edge_case_rows(spark):
    rows = [
        (1, [1.0, 0.0], 1),
        (2, [5e30, 1e30], 1),
        (3, [1e-30, 0.45e-30], 1),
        (4, [1.0, 0.0], 2),
        (5, [1.0, 0.0, 0.0], 1),
        *[(6, [0.0, 1.0], 2)] * 2,
        (None, [0.0, 1.0], 2),
    ]
    invalid_values = [
        ([1.0, 0.0], None),
        (None, 1),
        ([], 1),
        ([0.0, 0.0], 1),
        ([1.0, None], 1),
    ]
    invalid_values += [([1.0, float("nan")], 1), ([float("inf"), 0.0], 1)]
    singleton_rows = [(10 + i, *row) for i, row in enumerate(invalid_values * 2)]
    expected = [
        (1, 1, 1, True),
        (2, 2, 1, False),
        (3, 1, 1, False),
        (4, 0, 4, True),
        (5, 0, 5, True),
    ]
    expected += [
        (6, 2, 6, True),
        (6, 2, 6, True),
        (None, 2, 6, False),
        *((row[0], 0, row[0], True) for row in singleton_rows),
    ]
    assert_same_rows(
        embedding_groups(make_embeddings_df(spark, rows + singleton_rows)).drop(
            "audited_recall"
        ),
        expected,
    )


def test_empty_input_returns_no_groups(spark):
    assert embedding_groups(make_embeddings_df(spark, [])).isEmpty()
