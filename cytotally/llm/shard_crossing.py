"""Find links between vectors that share no shard by comparing two-hop neighbours in the merged graph.

Edges from all shards are treated as undirected, and all vectors adjacent to the same node are compared pairwise.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    ceil,
    coalesce,
    collect_set,
    explode,
    flatten,
    pmod,
    size,
    xxhash64,
)

from cytotally.llm.arrays import IntersectionCounter, from_list_array, to_padded_matrix
from cytotally.llm.proximity_graph import (
    SEARCH_MARGIN,
    cosine_similarities,
    rescale_vectors,
    unit_vectors,
)
from cytotally.operators.joins import join_lookups
from cytotally.workspace import checkpoint_and_measure

_EDGES_PER_TASK = 2**16
_ROW_BATCH_SIZE = 1024
_PAIR_COLUMNS = ("node", "other", "copies", "other_copies")


def _group_by_key(
    keys: np.ndarray, values: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    """Group values by key, preserving their input order within each group."""
    order = np.argsort(keys, kind="stable")
    unique_keys, starts = np.unique(keys[order], return_index=True)
    return zip(unique_keys.tolist(), np.split(values[order], starts[1:]))


def _find_candidate_pairs(nodes: pa.Table, threshold: float) -> np.ndarray:
    """Return row index pairs, one per column, that share a neighbour and pass an approximate similarity check.

    Pairs within the same recounted component are excluded because they have already been counted.
    """
    num_rows = nodes.num_rows
    components = nodes["component"].to_numpy()
    is_recounted = nodes["is_recounted"].to_numpy()
    batches = nodes.select(["embedding"]).to_batches(_ROW_BATCH_SIZE)
    normalised = np.vstack(
        [
            unit_vectors(to_padded_matrix(batch["embedding"])).astype(np.float32)
            for batch in batches
        ]
    )
    row_indices = np.repeat(np.arange(num_rows), pc.list_value_length(nodes["vias"]))
    pairs = [np.empty(0, np.int64)]
    for _, neighbours in _group_by_key(
        pc.list_flatten(nodes["vias"]).to_numpy(), row_indices
    ):
        vectors = normalised[neighbours]
        for start in range(0, len(neighbours), _ROW_BATCH_SIZE):
            is_similar = (
                vectors[start : start + _ROW_BATCH_SIZE] @ vectors.T
                >= threshold - SEARCH_MARGIN
            )
            left, right = np.divmod(np.flatnonzero(is_similar), len(neighbours))
            if len(left) > len(is_similar):
                left = neighbours[start + left]
                right = neighbours[right]
                is_candidate = (left < right) & ~(
                    is_recounted[left] & (components[left] == components[right])
                )
                pairs.append(left[is_candidate] * num_rows + right[is_candidate])
    return np.stack(np.divmod(np.unique(np.concatenate(pairs)), num_rows))


def _find_new_links(nodes: pa.Table, threshold: float) -> pa.Table:
    """Return verified pairs that span two components or share no shard, and so cannot have been counted yet."""
    nodes = nodes.sort_by("node")
    row_indices, candidates = np.unique(
        _find_candidate_pairs(nodes, threshold).ravel(), return_inverse=True
    )
    nodes = nodes.take(row_indices)
    pairs = [np.empty((2, 0), np.int64)]
    if len(row_indices):
        vectors = rescale_vectors(to_padded_matrix(nodes["embedding"]))
        components = nodes["component"].to_numpy()
        shared_shards = IntersectionCounter(from_list_array(nodes["shards"]))
        for source, targets in _group_by_key(*candidates.reshape(2, -1)):
            targets = targets[
                (components[targets] != components[source])
                | (shared_shards.between(source, targets) == 0)
            ]
            targets = targets[
                cosine_similarities(vectors[[source]], vectors[targets])[0] >= threshold
            ]
            pairs.append(np.stack([np.full(len(targets), source), targets]))
    endpoints = np.hstack(pairs)
    return pa.table(
        [*nodes["node"].to_numpy()[endpoints], *nodes["copies"].to_numpy()[endpoints]],
        names=_PAIR_COLUMNS,
    )


def find_cross_shard_links(
    nodes: DataFrame, graph: DataFrame, linked_nodes: DataFrame, threshold: float
) -> DataFrame:
    """Return ``LINK_RESULTS_SCHEMA`` rows for both endpoints of each two-hop link missing from ``linked_nodes``.

    ``graph`` holds each ``node`` with its ``space``, its ``shards`` and one ``adjacency`` list per shard.
    """
    merged_graph = graph.select(
        "space", "node", array_distinct(flatten("adjacency")).alias("neighbours")
    )
    task_counts = checkpoint_and_measure(
        merged_graph.groupBy("space").agg(
            ceil(F.sum(size("neighbours")) / _EDGES_PER_TASK).alias("tasks")
        )
    )
    task_assignments = (
        join_lookups(merged_graph, task_counts, on="space")
        .select("tasks", "node", explode("neighbours").alias("neighbour"))
        .selectExpr(
            "tasks", "stack(2, node, neighbour, neighbour, node) AS (node, via)"
        )
        .repartition("node")
        .groupBy("node", pmod(xxhash64("via"), "tasks").alias("task"))
        .agg(collect_set("via").alias("vias"))
    )
    enriched_nodes = (
        nodes.select("node", "space", "copies", "embedding")
        .join(graph.select("node", "shards"), "node")
        .join(linked_nodes.select("node", "component", "is_recounted"), "node", "left")
        .withColumn("component", coalesce("component", "node"))
        .fillna({"is_recounted": False})
    )
    return (
        enriched_nodes.join(task_assignments, "node")
        .groupBy("space", "task")
        .applyInArrow(
            lambda group: _find_new_links(group, threshold),
            ", ".join(f"{name} long" for name in _PAIR_COLUMNS),
        )
        .distinct()
        .selectExpr(
            "stack(2, node, other, other_copies, other, node, copies) AS (node, reaches, n_links)"
        )
    )
