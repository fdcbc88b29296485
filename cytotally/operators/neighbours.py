"""Exact k-nearest-neighbour search for low-dimensional points, in two passes over balanced k-d tree cells.

The tree splits at the medians of a sample of the candidates, so cells are smaller in dense regions.
The first pass searches each query point's own cell, giving an upper bound on the distance to its k-th neighbour. The
second searches the few other cells within that bound. Only points and their neighbours are shuffled, never the compared
pairs. The sample affects partitioning only, not the result.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    col,
    count,
    expr,
    lit,
    row_number,
    struct,
)
from pyspark.sql.types import ArrayType, StructType

from cytotally.operators.joins import join_lookups
from cytotally.session import register_pickle_by_value
from cytotally.workspace import Measured, checkpoint_and_measure, stage

register_pickle_by_value(__name__)

# Distances that are equal when rounded to this many decimal places are treated as ties.
TIE_DECIMALS = 9

# The sample size is capped, so cells start to exceed their target size at tens of millions of candidates.
_MAX_SAMPLE = 2**19
_SAMPLED_PER_CELL = 16
_PROBES_PER_GROUP = 2**14
_PAIR_BATCH_SIZE = 2**16


@dataclass(frozen=True)
class _Cut:
    """A k-d tree split. Points less than ``value`` on ``axis`` go to ``below``, and the rest to ``above``.

    Each child is either another split or a leaf cell ID.
    """

    axis: int
    value: float
    below: "_Cut | int"
    above: "_Cut | int"


def _build_kd_tree(sample: np.ndarray, least: int, cell_id: int = 0) -> _Cut | int:
    """Recursively split near the median while both children retain at least ``least`` sampled points."""
    if len(sample) < 2 * least:
        return cell_id
    sorted_coords = np.sort(sample, axis=0)
    q1_index = len(sample) // 4
    for axis in np.argsort(sorted_coords[q1_index] - sorted_coords[-1 - q1_index]):
        split_indices = (
            np.flatnonzero(
                np.diff(sorted_coords[least - 1 : len(sample) - least + 1, axis])
            )
            + least
        )
        if len(split_indices):
            mid = int(split_indices[np.abs(2 * split_indices - len(sample)).argmin()])
            mask = sample[:, axis] < sorted_coords[mid, axis]
            children = _build_kd_tree(sample[mask], least, cell_id), _build_kd_tree(
                sample[~mask], least, cell_id + mid
            )
            return _Cut(int(axis), float(sorted_coords[mid, axis]), *children)
    return cell_id


def _cells_within(
    tree: _Cut | int, points: np.ndarray, radii: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each cell within the search radius of any point, along with the indices of those points."""
    stack = [(tree, np.arange(len(points)), np.zeros_like(points))]
    while stack:
        node, indices, axis_distances = stack.pop()
        if isinstance(node, int):
            yield node, indices
            continue
        offsets = points[indices, node.axis] - node.value
        for child, signed_distances in ((node.below, offsets), (node.above, -offsets)):
            child_distances = axis_distances.copy()
            child_distances[:, node.axis] = np.maximum(
                axis_distances[:, node.axis], signed_distances
            )
            in_radius = np.linalg.norm(child_distances, axis=1) <= radii[indices]
            if in_radius.any():
                stack.append((child, indices[in_radius], child_distances[in_radius]))


def _assign_cells(tree: _Cut | int, points: np.ndarray) -> np.ndarray:
    """Return the ID of the cell containing each point."""
    cell_ids = np.zeros(len(points), np.int64)
    stack = [(tree, np.arange(len(points)))]
    while stack:
        node, indices = stack.pop()
        if isinstance(node, int):
            cell_ids[indices] = node
        elif len(indices):
            mask = points[indices, node.axis] < node.value
            stack += [(node.below, indices[mask]), (node.above, indices[~mask])]
    return cell_ids


def _coordinates(points: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.column_stack(
        [axis.to_numpy(zero_copy_only=False) for axis in points.flatten()]
    )


def _tie_inclusive_radii(distances: np.ndarray) -> np.ndarray:
    """Return search radii padded to include any ties with the given distances."""
    return distances * (1 + 2.0**-40) + 2 * 10.0**-TIE_DECIMALS


def _nearest_in_cell(probes: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    """Return the query points that have candidates within their ``bound``, with the ``k`` nearest in ``found``."""
    candidates = candidates.sort_by("neighbour_id", null_placement="at_start")
    query_coords = _coordinates(probes["point"])
    candidate_coords = _coordinates(candidates["point"]).T.copy()
    bounds = probes["bound"].to_numpy()
    kth = min(k, len(candidates)) - 1
    batch_size = max(_PAIR_BATCH_SIZE // len(candidates), 1)
    pairs = []
    for start in range(0, len(query_coords), batch_size):
        batch = slice(start, start + batch_size)
        sq_distances = sum(
            (x[:, None] - y) ** 2
            for x, y in zip(query_coords[batch].T, candidate_coords)
        )
        radii = _tie_inclusive_radii(
            np.minimum(
                bounds[batch], np.sqrt(np.partition(sq_distances, kth, axis=1)[:, kth])
            )
        )
        query_idx, candidate_idx = np.nonzero(sq_distances <= radii[:, None] ** 2)
        distances = np.sqrt(sq_distances[query_idx, candidate_idx])
        order = np.lexsort(
            (candidate_idx, np.rint(distances * 10.0**TIE_DECIMALS), query_idx)
        )
        top_k = order[
            np.arange(len(query_idx)) - np.searchsorted(query_idx, query_idx) < k
        ]
        pairs.append((start + query_idx[top_k], candidate_idx[top_k], distances[top_k]))

    query_idx, candidate_idx, distances = map(np.concatenate, zip(*pairs))
    matched_idx, offsets = np.unique(query_idx, return_index=True)
    ids = candidates["neighbour_id"].combine_chunks().take(candidate_idx)
    neighbours = pa.StructArray.from_arrays(
        [ids, pa.array(distances)], ["neighbour_id", "distance"]
    )
    neighbour_lists = pa.ListArray.from_arrays(
        np.append(offsets, len(query_idx)), neighbours
    )
    return (
        probes.select(["point", "cell"])
        .take(matched_idx)
        .append_column("found", neighbour_lists)
    )


def _search_cells(probes: DataFrame, candidates: DataFrame, k: int) -> DataFrame:
    """Return each query ``point`` with its neighbours in ``cell`` as ``found``. Cells with many queries are sharded."""
    shards = checkpoint_and_measure(
        probes.groupBy("cell").agg(ceil(count("*") / _PROBES_PER_GROUP).alias("shards"))
    )
    queries = join_lookups(probes, shards, on="cell").withColumn(
        "shard", expr("pmod(xxhash64(point), shards)")
    )
    replicas = join_lookups(candidates, shards, on="cell").withColumn(
        "shard", expr("explode(sequence(0L, shards - 1))")
    )
    fields = candidates.schema
    neighbour_type = StructType([fields["neighbour_id"]]).add("distance", "double")
    schema = StructType([fields["point"], fields["cell"]]).add(
        "found", ArrayType(neighbour_type)
    )

    def search_shard(left: pa.Table, right: pa.Table) -> pa.Table:
        return (
            _nearest_in_cell(left, right, k)
            if len(left) and len(right)
            else pa.table({})
        )

    groups = [df.drop("shards").groupBy("cell", "shard") for df in (queries, replicas)]
    return groups[0].cogroup(groups[1]).applyInArrow(search_shard, schema)


def _partition_space(candidates: Measured, k: int, cell_size: int) -> _Cut | int:
    """Build a k-d tree with enough cells for all cores and at most about ``cell_size`` candidates per cell.

    If there are multiple cells, each contains at least ``k`` candidates.
    """
    total = max(candidates.row_count, 1)
    cores = candidates.rows.sparkSession.sparkContext.defaultParallelism
    sample_size = min(
        _SAMPLED_PER_CELL * max(total / cell_size, cores), total / 4, _MAX_SAMPLE
    )
    sample = (
        candidates.rows.select("point").sample(sample_size / total, seed=0).toArrow()
    )
    return _build_kd_tree(
        _coordinates(sample["point"]), max(k, 2 * _SAMPLED_PER_CELL // 3)
    )


def _neighbours_of_points(
    points: DataFrame, candidates: Measured, k: int, cell_size: int
) -> DataFrame:
    """Return each ``point`` with its ``k`` nearest candidates in ``found``, ordered by distance and then ID."""
    tree = _partition_space(candidates, k, cell_size)

    @arrow_udf("bigint")
    def assign_cell(point: pa.Array) -> pa.Array:
        return pa.array(_assign_cells(tree, _coordinates(point)))

    def fan_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            searched_cells = batch["cell"].to_numpy()
            radii = _tie_inclusive_radii(batch["bound"].to_numpy())
            for cell_id, indices in _cells_within(
                tree, _coordinates(batch["point"]), radii
            ):
                cell_probes = batch.drop_columns("cell").take(
                    indices[searched_cells[indices] != cell_id]
                )
                yield cell_probes.append_column(
                    "cell", pa.array(np.full(len(cell_probes), cell_id))
                )

    indexed = stage(
        candidates.rows.withColumn("cell", assign_cell("point")), "placed-candidates"
    ).rows
    probes = stage(
        points.withColumn("cell", assign_cell("point")), "placed-points"
    ).rows
    first_pass = stage(
        _search_cells(probes.withColumn("bound", lit(np.inf)), indexed, k),
        "found-in-own-cells",
    ).rows
    bounded = first_pass.selectExpr(
        "point", "array_max(found.distance) AS bound", "cell"
    )
    second_pass = _search_cells(
        stage(bounded.mapInArrow(fan_out, bounded.schema), "reached-cells").rows,
        indexed,
        k,
    )

    sort_key = f"each -> struct(rint(each.distance * 1e{TIE_DECIMALS}) AS rounded, each.neighbour_id, each.distance)"
    top_k_sql = f"slice(sort_array(transform(flatten(collect_list(found)), {sort_key})), 1, {k:d}) AS found"
    return first_pass.unionByName(second_pass).groupBy("point").agg(expr(top_k_sql))


def nearest_neighbours(
    rows: DataFrame,
    candidates: DataFrame,
    key: str,
    columns: Sequence[str],
    k: int,
    cell_size: int = 1024,
) -> DataFrame:
    """Find up to ``k`` nearest ``candidates`` for each row, excluding candidates with the same ``key``.

    Returns ``key``, a 1-based ``position``, ``neighbour_id`` and the Euclidean ``distance`` over ``columns``, which must
    be finite. Ties are broken by lowest ID. Duplicate points are searched once, and only their lowest IDs can be
    neighbours. ``cell_size`` only affects performance: larger cells compare more pairs but shuffle fewer points.
    """
    point = struct(*((col(name) + 0.0).alias(name) for name in columns)).alias("point")
    queries = stage(rows.select(key, point), "points")
    # Search for k + 1 neighbours, since a row may match itself.
    id_rank = row_number().over(Window.partitionBy("point").orderBy("neighbour_id"))
    ranked_candidates = candidates.select(
        col(key).alias("neighbour_id"), point
    ).withColumn("turn", id_rank)
    ranked_candidates = stage(
        ranked_candidates.filter(col("turn") <= k + 1).drop("turn"), "candidates"
    )

    neighbours = _neighbours_of_points(
        queries.rows.select("point").distinct(), ranked_candidates, k + 1, cell_size
    )
    exclude_self_sql = (
        f"slice(filter(found, neighbour -> neighbour.neighbour_id != {key}), 1, {k:d})"
    )
    return (
        join_lookups(queries.rows, stage(neighbours, "neighbours"), on="point")
        .selectExpr(key, f"posexplode({exclude_self_sql})")
        .selectExpr(key, "pos + 1 AS position", "col.neighbour_id", "col.distance")
    )
