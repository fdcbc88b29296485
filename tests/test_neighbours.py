"""Tests that nearest-neighbour search is exact across many cells and probes few per point. All points are synthetic."""

import numpy as np

from cytotally.operators import neighbours
from cytotally.workspace import create_local_table, stage
from tests.support import assert_same_rows

AXES = list("abcde")


def assert_exact_neighbours(spark, points, candidate_count, k):
    """Assert that each point's ``k`` nearest neighbours among the first ``candidate_count`` match brute force."""
    schema = ", ".join(["id int", *(f"{axis} double" for axis in AXES)])
    points_df = create_local_table(spark, zip(range(len(points)), *points.T), schema)
    expected = []
    for point_id, point in enumerate(points):
        distances = np.linalg.norm(points[:candidate_count] - point, axis=1)
        nearest = [
            idx
            for idx in np.argsort(distances.round(9), kind="stable")[: k + 1]
            if idx != point_id
        ][:k]
        expected += [
            (point_id, rank, idx, distances[idx])
            for rank, idx in enumerate(nearest, start=1)
        ]
    candidates_df = points_df.filter(points_df.id < candidate_count)
    assert_same_rows(
        neighbours.nearest_neighbours(points_df, candidates_df, "id", AXES, k), expected
    )


def test_search_probes_few_cells_per_point_in_five_dimensions(spark, monkeypatch):
    staged_tables = []

    def stage_spy(*args, **kwargs):
        staged_tables.append(stage(*args, **kwargs))
        return staged_tables[-1]

    monkeypatch.setattr(neighbours, "stage", stage_spy)
    points = 100 * np.random.default_rng(0).dirichlet([10, 20, 30, 15, 25], 4000)
    assert_exact_neighbours(spark, points, 3000, 5)
    assert max(table.row_count for table in staged_tables) < 8 * len(points)


def test_search_is_exact_with_cross_cell_ties_and_probe_skew(cluster_like, monkeypatch):
    monkeypatch.setattr(neighbours, "_PROBES_PER_GROUP", 100)
    rng = np.random.default_rng(0)
    lattice = rng.integers(0, 3, (900, 5)) + rng.uniform(0, 1e-13, (900, 5))
    assert_exact_neighbours(
        cluster_like, np.vstack([lattice, rng.normal(50, 1, (500, 5))]), 700, 5
    )
