"""Near-duplicate embedding detection using a proximity graph with robust pruning.

1. Deduplicate identical vectors into one node, and partition each label's nodes into overlapping shards by clustering.
2. Build a pruned graph per shard, and merge each node's adjacency lists across its shards.
3. In each shard, run a greedy search of the merged graph from the medoid for every node, expanding all nodes in range.
4. Verify candidates in double precision, so no link is below the threshold. Sharding can split a large component, so
   links within each small or dense component are then recounted exactly.
5. Follow the merged edges across shards: verify two-hop neighbours, and recount the components that the new links
   connect.
6. Audit recall by comparing probe vectors with all others by brute force, until enough probes outside the exactly
   counted components have links. If recall is too low, inside or outside those components, retry with more overlap
   and a wider beam.
"""

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    exists,
    explode,
    expr,
    first,
    lit,
    monotonically_increasing_id,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from cytotally.llm.arrays import (
    IntersectionCounter,
    to_list_array,
    from_list_array,
    to_padded_matrix,
    positions_in_runs,
)
from cytotally.llm.frames import is_finite_vector
from cytotally.llm.groups import (
    LINK_RESULTS_SCHEMA,
    LinkResults,
    in_tile_pairs,
    label_groups,
    find_linked_components,
)
from cytotally.llm.proximity_graph import (
    SEARCH_MARGIN,
    build_graph,
    cosine_similarities,
    range_search,
    rescale_vectors,
    build_bidirectional_graph,
    unit_vectors,
)
from cytotally.llm.recall_audit import RecallAudit
from cytotally.llm.shard_crossing import find_cross_shard_links
from cytotally.llm.vector_shards import build_overlapping_shards
from cytotally.operators.joins import join_lookups
from cytotally.workspace import Measured, checkpoint, checkpoint_and_measure, stage

# Maximum rows and columns in one block of the exact cosine similarity matrix.
_BLOCK_SIZE = 1024
# A component is dense if it has at most this many pairs per link found, which bounds the cost of recounting it.
_PAIRS_PER_LINK = 256


@dataclass(frozen=True)
class GraphSettings:
    """Settings for graph construction, search and the recall audit.

    ``shard_size`` is the maximum number of nodes per shard, ``overlap`` the number of shards a node is assigned to at
    each split, ``degree`` its number of edges per shard, and ``beam`` the search beam width.

    The audit starts with about ``probes`` nodes, and samples more until ``linked_probes`` of them have true links and
    lie outside the exactly counted components, or none remain. ``min_recall`` must be reached within ``attempts`` runs.
    """

    shard_size: int = 4096
    overlap: int = 3
    degree: int = 16
    beam: int = 16
    probes: int = 2048
    min_recall: float = 0.97
    attempts: int = 6
    linked_probes: int = 256


def _build_shard_graph(shard: pa.Table, degree: int) -> pa.Table:
    shard = shard.sort_by("node")
    nodes = shard["node"].to_numpy()
    graph = build_graph(
        unit_vectors(to_padded_matrix(shard["embedding"])).astype(np.float32), degree
    )
    neighbours = to_list_array([nodes[edges[edges >= 0]] for edges in graph], np.int64)
    return shard.select(["space", "node", "shard"]).append_column(
        "neighbours", neighbours
    )


def _merge_shard_edges(shard: pa.Table, degree: int) -> np.ndarray:
    """Merge the edges between a shard's nodes, regardless of which shard produced them.

    Edges that leave the shard are handled by :func:`_add_cross_shard_links`.
    """
    adjacency_lists = pc.list_flatten(shard["adjacency"])
    lengths = pc.list_value_length(adjacency_lists).to_numpy()
    sources = np.repeat(
        np.repeat(np.arange(shard.num_rows), pc.list_value_length(shard["adjacency"])),
        lengths,
    )
    targets = (
        pc.index_in(pc.list_flatten(adjacency_lists), shard["node"])
        .fill_null(-1)
        .to_numpy()
        .astype(np.int64)
    )
    in_shard = targets >= 0
    return build_bidirectional_graph(
        shard.num_rows,
        sources[in_shard],
        targets[in_shard],
        positions_in_runs(lengths)[in_shard],
        2 * degree,
    )


def _search_shard(
    shard: pa.Table, threshold: float, settings: GraphSettings
) -> pa.Table:
    """Return the verified links within a shard. Pairs that also share a lower-numbered shard are handled there."""
    shard = shard.sort_by("node")
    vectors = rescale_vectors(to_padded_matrix(shard["embedding"]))
    normalized = unit_vectors(vectors).astype(np.float32)
    graph = _merge_shard_edges(shard, settings.degree)
    shared_shards = IntersectionCounter(from_list_array(shard["lower_shards"]))
    link_results = LinkResults(shard["node"].to_numpy(), shard["copies"].to_numpy())
    for source, targets in range_search(
        normalized, graph, threshold - SEARCH_MARGIN, settings.beam
    ):
        targets = targets[shared_shards.between(source, targets) == 0]
        link_results.link(
            source,
            targets[
                cosine_similarities(vectors[[source]], vectors[targets])[0] >= threshold
            ],
        )
    return link_results.table()


def _build_merged_graph(nodes: DataFrame, settings: GraphSettings) -> Measured:
    """Return each node's ``shards`` and per-shard ``adjacency`` lists. ``bridges`` counts nodes in multiple shards."""
    initial_shards = nodes.selectExpr(
        "xxhash64(space) AS shard", "node", "space", "embedding"
    )
    schema = "space string, node long, shard long, neighbours array<long>"
    adjacency = (
        build_overlapping_shards(initial_shards, settings.shard_size, settings.overlap)
        .groupBy("space", "shard")
        .applyInArrow(lambda shard: _build_shard_graph(shard, settings.degree), schema)
        .groupBy("space", "node")
        .agg(
            collect_list("shard").alias("shards"),
            sort_array(collect_list("neighbours")).alias("adjacency"),
        )
    )
    return stage(adjacency, "united-graph", bridges="count_if(size(shards) > 1)")


def _search_shards(
    nodes: DataFrame, graph: DataFrame, threshold: float, settings: GraphSettings
) -> DataFrame:
    link_results = (
        nodes.join(graph.drop("space"), "node")
        .select(
            "space",
            "node",
            "copies",
            "embedding",
            "adjacency",
            "shards",
            explode("shards").alias("shard"),
        )
        .withColumn("lower_shards", expr("filter(shards, lower -> lower < shard)"))
        .drop("shards")
        .groupBy("space", "shard")
        .applyInArrow(
            lambda shard: _search_shard(shard, threshold, settings), LINK_RESULTS_SCHEMA
        )
    )
    return checkpoint(find_linked_components(stage(link_results, "links").rows))


def _count_links(members: pa.Table, threshold: float) -> pa.Table:
    """Return each member's exact link count within one tile or between two tiles."""
    vectors = rescale_vectors(to_padded_matrix(members["embedding"]))
    copies = members["copies"].to_numpy()
    low, high = (
        np.flatnonzero(pc.equal(members["tile"], members[side]))
        for side in ("low", "high")
    )
    is_linked = (cosine_similarities(vectors[low], vectors[high]) >= threshold) & (
        low[:, None] != high
    )
    counts = np.zeros(len(copies), np.int64)
    counts[low], counts[high] = is_linked @ copies[high], copies[low] @ is_linked
    return pa.table({"node": members["node"], "counted": counts})


def _recount_links(
    nodes: DataFrame, linked: DataFrame, threshold: float, tile_size: int
) -> DataFrame:
    """Replace ``found`` with exact link counts within small or dense components, flagged by ``is_recounted``."""
    dense_components = (
        linked.groupBy("component")
        .agg(count("*").alias("size"), avg("found").alias("degree"))
        .filter(f"size BETWEEN 3 AND degree * {_PAIRS_PER_LINK}")
        .select("component", ceil(col("size") / tile_size).alias("tiles"))
    )
    members = join_lookups(
        linked, checkpoint_and_measure(dense_components), on="component"
    ).join(nodes.select("node", "copies", "embedding"), "node")
    counts = (
        in_tile_pairs(members)
        .groupBy("component", "low", "high")
        .applyInArrow(
            lambda tile_pair: _count_links(tile_pair, threshold),
            "node long, counted long",
        )
        .groupBy("node")
        .agg(F.sum("counted").alias("counted"))
    )
    recounted = linked.join(counts, "node", "left").withColumn(
        "found", coalesce("counted", "found")
    )
    return checkpoint(
        recounted.selectExpr(
            "node", "component", "found", "counted IS NOT NULL AS is_recounted"
        )
    )


def _add_cross_shard_links(
    nodes: DataFrame,
    graph: DataFrame,
    linked: DataFrame,
    threshold: float,
    tile_size: int,
) -> DataFrame:
    """Add cross-shard links to the linked nodes, recomputing only the affected components."""
    cross_links = stage(
        find_cross_shard_links(nodes, graph, linked, threshold), "crossing-links"
    )
    if not cross_links.row_count:
        return linked
    affected = checkpoint_and_measure(
        linked.join(cross_links.rows, "node", "semi").select("component").distinct()
    )
    changed, unchanged = (
        join_lookups(linked, affected, on="component", how=how)
        for how in ("semi", "anti")
    )
    link_results = changed.selectExpr(
        "node", "component AS reaches", "found AS n_links"
    ).unionByName(cross_links.rows)
    merged = checkpoint(find_linked_components(checkpoint(link_results)))
    return unchanged.unionByName(_recount_links(nodes, merged, threshold, tile_size))


def _find_links(
    nodes: DataFrame, threshold: float, settings: GraphSettings
) -> DataFrame:
    graph = _build_merged_graph(nodes, settings)
    tile_size = min(settings.shard_size, _BLOCK_SIZE)
    linked = _recount_links(
        nodes,
        _search_shards(nodes, graph.rows, threshold, settings),
        threshold,
        tile_size,
    )
    if not graph.figures["bridges"]:
        return linked
    return _add_cross_shard_links(
        nodes, graph.rows.filter("size(shards) > 1"), linked, threshold, tile_size
    )


def embedding_groups(
    embeddings: DataFrame,
    threshold: float = 0.93,
    settings: GraphSettings = GraphSettings(),
) -> DataFrame:
    """Link rows with the same ``label`` whose ``embedding`` vectors have a cosine similarity of at least ``threshold``.

    Returns one row per input row: ``vec_id``, ``n_links`` (the number of other rows linked directly), ``component_id``
    (the smallest id in its connected component), ``kept`` (whether that is its own id) and the run's
    ``audited_recall``. Raises ``RuntimeError`` if ``settings.min_recall`` is not reached.

    A row has no links if its label is null, or its vector is null, empty, zero or has a null or non-finite element.
    Vectors of different lengths are never linked. Duplicate rows are linked to each other, and a null id never counts
    as the smallest. Other columns are ignored, and empty input gives empty output.
    """
    vector = col("embedding")
    is_valid = (
        col("label").isNotNull()
        & is_finite_vector(vector)
        & exists(vector, lambda x: x != 0)
    )
    # Blocking key: only vectors with the same dimension and label are compared.
    space = concat_ws(":", size(vector), col("label").cast("string"))
    digest = struct(
        xxhash64(space, vector).alias("low"), xxhash64(vector, space).alias("high")
    )
    rows = embeddings.select(
        "vec_id",
        space.alias("space"),
        "embedding",
        when(is_valid, digest).alias("digest"),
    )
    deduplicated = (
        rows.filter("digest IS NOT NULL")
        .groupBy("digest", "space")
        .agg(
            first("embedding").alias("embedding"),
            count("*").alias("copies"),
            F.min("vec_id").alias("first_id"),
        )
    )
    distinct = stage(
        deduplicated.withColumn("node", monotonically_increasing_id()),
        "distinct-vectors",
    )

    nodes = distinct.rows
    audit = RecallAudit(distinct, threshold, settings.probes, settings.linked_probes)
    for _ in range(settings.attempts):
        linked = _find_links(nodes, threshold, settings)
        if (recall := audit.recall(linked)) >= settings.min_recall:
            groups = label_groups(
                rows.select("vec_id", "digest"), "vec_id", nodes, linked
            )
            is_kept = expr("vec_id <=> component_id AS kept")
            return groups.select(
                "vec_id",
                "n_links",
                "component_id",
                is_kept,
                lit(recall).alias("audited_recall"),
            )
        settings = replace(
            settings, overlap=2 * settings.overlap, beam=2 * settings.beam
        )
    raise RuntimeError(
        f"The graph's recall stayed below {settings.min_recall}. Use larger shards or more attempts."
    )
