"""Assign each row a group label from per-task link results, without materializing the linked pairs.

Identical rows are first deduplicated into one ``node``. For each node, a comparison task emits only its number of
linked rows and one reachable node. This output is linear in the task's input, and sufficient for connected components.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit

from cytotally.operators.components import connected_components
from cytotally.operators.joins import join_lookups
from cytotally.workspace import checkpoint, checkpoint_and_measure

LINK_RESULTS_SCHEMA = "node long, reaches long, n_links long"


class LinkResults:
    """Link counts and local components for a task's ``nodes``. ``copies`` is the number of rows per node."""

    def __init__(self, nodes: np.ndarray, copies: np.ndarray):
        self._nodes, self._copies = nodes, copies
        self._links = np.zeros(len(nodes), np.int64)
        self._groups = np.arange(len(nodes))

    def link(self, source: int, targets: np.ndarray) -> None:
        """Record links from the node at index ``source`` to distinct ``targets``. Each pair may be passed only once."""
        if not len(targets):
            return
        self._links[source] += self._copies[targets].sum()
        self._links[targets] += self._copies[source]
        merge_mask = np.zeros(len(self._nodes), bool)
        merge_mask[self._groups[targets]] = True
        self._groups[merge_mask[self._groups]] = self._groups[source]

    def table(self) -> pa.Table:
        """Return one ``LINK_RESULTS_SCHEMA`` row per linked node."""
        all_nodes = pa.table(
            {
                "node": self._nodes,
                "reaches": self._nodes[self._groups],
                "n_links": self._links,
            }
        )
        return all_nodes.filter(self._links > 0)


def in_tile_pairs(
    members: DataFrame, is_core: str = "false", core_tiles: str = "0"
) -> DataFrame:
    """Hash each ``node`` to a ``tile`` among its group's ``tiles``, and replicate it for each tile pair it belongs to.

    Also grouping by ``low`` and ``high`` then bounds the task size for groups of any size. Nodes matching the SQL
    predicate ``is_core`` need not be compared with each other: they go to additional ``core_tiles``, which are paired
    only with non-core tiles.
    """
    tiled = members.selectExpr(
        "*",
        f"if({is_core}, tiles + pmod(xxhash64(node), {core_tiles}), pmod(xxhash64(node), tiles)) AS tile",
        f"explode(sequence(0, tiles + if({is_core}, 0, {core_tiles}) - 1)) AS other",
    )
    return tiled.selectExpr(
        "* EXCEPT (tiles, other)",
        "least(tile, other) AS low",
        "greatest(tile, other) AS high",
    )


def find_linked_components(link_results: DataFrame) -> DataFrame:
    """Return each linked ``node`` with its connected ``component`` and its number of linked rows, ``found``."""
    components = connected_components(link_results.select("node", "reaches"))
    return (
        link_results.groupBy("node")
        .agg(F.sum("n_links").alias("found"))
        .join(components, "node")
    )


def label_groups(
    df: DataFrame, id_col: str, nodes: DataFrame, linked: DataFrame
) -> DataFrame:
    """Add ``n_links`` (the number of other rows linked directly) and ``component_id`` (the component's smallest id).

    ``df`` has a ``digest`` column, which is null for rows that cannot be linked. ``nodes`` maps each digest to its
    ``node``, number of ``copies`` and ``first_id``. ``linked`` is the output of :func:`find_linked_components`.
    """
    members = checkpoint(
        nodes.join(linked, "node", "left")
        .selectExpr(
            "digest",
            "first_id",
            "copies - 1 + coalesce(found, 0) AS n_links",
            "coalesce(component, node) AS component",
        )
        .filter("n_links > 0")
    )
    component_ids = checkpoint_and_measure(
        members.groupBy("component").agg(F.min("first_id").alias("component_id"))
    )
    labels = checkpoint_and_measure(
        join_lookups(members, component_ids, on="component").select(
            "digest", "n_links", "component_id"
        )
    )
    return join_lookups(df, labels, on="digest", how="left").withColumns(
        {
            "n_links": coalesce("n_links", lit(0)),
            "component_id": coalesce("component_id", id_col),
        }
    )
