"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020).

In each step every node merges into the member of its neighbourhood with the lowest hash. That shrinks the graph by
a constant factor in expectation, so even long chains take a logarithmic number of steps, each cheaper than the last.

Edges and labels are staged as Parquet between steps so that Spark has accurate size statistics. A checkpoint would
inherit the size estimate of its upstream joins, and each step would compound those estimates, to thousands of digits.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, min_by, xxhash64

from cytotally.operators.joins import join_lookups
from cytotally.workspace import Measured, checkpoint, checkpoint_and_measure, stage


def _simplify_edges(edges: DataFrame) -> Measured:
    """Drop self-loops, deduplicate the undirected edges between ``a`` and ``b``, and stage the result."""
    return stage(
        edges.filter("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct(),
        "edges",
    )


def _find_merges(edges: DataFrame, step: int) -> Measured:
    """Map each ``node`` to the ``component`` that it merges into in this step."""
    neighbourhoods = edges.selectExpr(
        "stack(4, a, a, a, b, b, a, b, b) AS (node, member)"
    )
    representative = min_by("member", xxhash64(lit(step), "member"))
    return checkpoint_and_measure(
        neighbourhoods.groupBy("node").agg(representative.alias("component"))
    )


def _contract_edges(edges: DataFrame, merges: Measured) -> Measured:
    a_relabelled = join_lookups(edges.toDF("node", "b"), merges, on="node").selectExpr(
        "component AS a", "b AS node"
    )
    return _simplify_edges(
        join_lookups(checkpoint(a_relabelled), merges, on="node").selectExpr(
            "a", "component AS b"
        )
    )


def connected_components(links: DataFrame) -> DataFrame:
    """Return a ``component`` label for each ``node`` connected to another in the two-column edge list ``links``.

    The label is an arbitrary member of the component. The graph is contracted until no edges remain, whatever its size.
    """
    edges = _simplify_edges(links.toDF("a", "b"))
    merge_history: list[Measured] = []
    while edges.row_count:
        merge_history.append(_find_merges(edges.rows, len(merge_history)))
        edges = _contract_edges(edges.rows, merge_history[-1])

    labels = (
        merge_history.pop()
        if merge_history
        else edges.rename({"a": "node", "b": "component"})
    )
    for merges in reversed(merge_history):
        final_labels = labels.rename({"component": "final", "node": "component"})
        joined = join_lookups(merges.rows, final_labels, on="component", how="left")
        labels = stage(
            joined.selectExpr("node", "coalesce(final, component) AS component"),
            "components",
        )
    return labels.rows
