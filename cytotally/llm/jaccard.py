"""Exact Jaccard similarity self-join of documents on word shingles, using parity sketches.

1. Deduplicate documents with identical shingle sets into one node.
2. Match nodes on equal sketch blocks within each size band. By the pigeonhole principle every similar pair matches,
   even after dropping each node's most frequent blocks, which come from boilerplate.
3. Bucket each shared block by its lowest node id (``host``), so a text is shuffled to a few buckets rather than once
   per block.
4. In a hot bucket, prove that the candidates close to one template form a clique, so their pairs need no comparison.
5. Compare all other candidate pairs in tiles of bounded size: by set size, by Hamming distance, and then exactly.

Shingles are compared as 64-bit hashes. Nothing is capped, so the cost of a near-duplicate group grows with its size
times the number of members outside the clique. That work is distributed across tasks and pairs are never materialized.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    size,
    sort_array,
    struct,
    when,
)

from cytotally.llm.arrays import (
    IntersectionCounter,
    to_list_array,
    from_list_array,
    batch_slices,
    encode_utf8,
)
from cytotally.llm.cliques import find_cliques, assign_hot_buckets
from cytotally.llm.frames import row_key, repartition_if_small
from cytotally.llm.groups import (
    LINK_RESULTS_SCHEMA,
    LinkResults,
    in_tile_pairs,
    label_groups,
    find_linked_components,
)
from cytotally.llm.parity_sketch import (
    BAND_BITS,
    PigeonholeSignatures,
    build_parity_sketch,
    hash_shingles,
)
from cytotally.operators.joins import join_lookups, unique_column_name
from cytotally.workspace import Measured, stage

# Target number of shingles per tile. Each set counts as at least _MIN_WEIGHT shingles.
TILE_SHINGLES = 2**18
_MIN_WEIGHT = 256


def _compute_sketches(
    documents: DataFrame, width: int, scheme: PigeonholeSignatures
) -> DataFrame:
    """Return each row's ``key``, ``n_shingles``, shingle set ``digest`` (null if empty) and ``signatures``."""

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in batch_slices(batch["text"]):
                shingle_sets = [
                    hash_shingles(text, width)
                    for text in encode_utf8(batch["text"][rows])
                ]
                digests = [
                    xxhash.xxh3_128_digest(hashes) if len(hashes) else None
                    for hashes in shingle_sets
                ]
                yield pa.record_batch(
                    {
                        "key": batch["key"][rows],
                        "n_shingles": pa.array(map(len, shingle_sets), pa.int64()),
                        "digest": pa.array(digests, pa.binary()),
                        "signatures": to_list_array(
                            [scheme.signatures(hashes) for hashes in shingle_sets],
                            np.int64,
                        ),
                    }
                )

    key_type = documents.schema["key"].dataType.simpleString()
    return documents.mapInArrow(
        sketch_batches,
        f"key {key_type}, n_shingles long, digest binary, signatures array<long>",
    )


def _assign_candidate_buckets(
    sketches: DataFrame, scheme: PigeonholeSignatures
) -> DataFrame:
    """Assign each candidate ``node`` to buckets (``hosts``) so that every similar pair shares at least one."""
    blocks = sketches.select("node", explode("signatures").alias("signature"))
    block_counts = blocks.groupBy("signature").agg(
        count("*").alias("sharers"), F.min("node").alias("host")
    )
    shared_blocks = block_counts.filter("sharers > 1")
    matched_blocks = join_lookups(
        blocks, stage(shared_blocks, "shared-blocks").rows, on="signature"
    )
    rarest_first = matched_blocks.groupBy(
        "node", expr(f"INT(signature & {2**BAND_BITS - 1}) AS band")
    ).agg(
        sort_array(collect_list(struct("sharers", "signature", "host"))).alias("blocks")
    )
    num_redundant = lit([scheme.spare(band) for band in range(2**BAND_BITS)])[
        col("band")
    ]
    required_buckets = F.slice(
        "blocks.host", 1, greatest(size("blocks") - num_redundant, lit(0))
    )
    return (
        rarest_first.select(
            "node", explode(array_distinct(required_buckets)).alias("host")
        )
        .groupBy("node")
        .agg(collect_set("host").alias("hosts"))
    )


def _enrich_candidates(
    candidates: DataFrame, documents: DataFrame, tile_shingles: int
) -> DataFrame:
    """Add each candidate's ``text``, tile ``weight`` and hot bucket assignment."""
    weight = least(greatest("n_shingles", lit(_MIN_WEIGHT)), lit(tile_shingles))
    weighted = stage(
        candidates.withColumn("weight", weight).drop("n_shingles"), "candidates"
    ).rows
    assigned = stage(assign_hot_buckets(weighted, tile_shingles), "candidate-crowds")
    return stage(
        join_lookups(documents, assigned, on="key")
        .drop("key")
        .dropDuplicates(["node"]),
        "candidate-texts",
    ).rows


def _plan_bucket_tiles(visits: DataFrame, tile_shingles: int) -> DataFrame:
    """Return the largest clique (``core``) and the core and non-core tile counts per bucket with pairs to compare."""
    largest_clique = F.max(when(col("clique").isNotNull(), struct("weight", "clique")))
    core_weight = coalesce("largest.weight", lit(0))
    return (
        visits.groupBy("host", "clique")
        .agg(F.sum("weight").alias("weight"), count("*").alias("guests"))
        .groupBy("host")
        .agg(
            largest_clique.alias("largest"),
            F.sum("weight").alias("weight"),
            F.sum("guests").alias("guests"),
        )
        .filter((col("guests") > 1) & (col("weight") > core_weight))
        .select(
            "host",
            col("largest.clique").alias("core"),
            ceil(core_weight / tile_shingles).alias("core_tiles"),
            ceil((col("weight") - core_weight) / tile_shingles).alias("tiles"),
        )
    )


def _assign_tile_pairs(
    candidates: DataFrame, cliques: Measured, tile_shingles: int
) -> DataFrame:
    """Return each candidate's text and ``tile``, once per bucket (``host``) and tile pair (``low``, ``high``).

    A candidate outside every clique is treated as a singleton ``clique``.
    """
    hot_candidates = join_lookups(
        candidates.filter("crowd IS NOT NULL"),
        cliques.select("node", "clique"),
        on="node",
        how="left",
    )
    all_candidates = hot_candidates.unionByName(
        candidates.filter("crowd IS NULL"), allowMissingColumns=True
    )
    bucket_members = all_candidates.withColumn("host", explode("hosts"))
    with_tile_counts = join_lookups(
        bucket_members,
        stage(_plan_bucket_tiles(bucket_members, tile_shingles), "hosts"),
        on="host",
    )
    return in_tile_pairs(
        with_tile_counts, is_core="clique = core", core_tiles="core_tiles"
    ).selectExpr(
        *("host", "low", "high", "tile", "node", "copies", "text"),
        "coalesce(clique, node) AS clique",
        "filter(hosts, lower -> lower < host) AS lower_hosts",
    )


def _compare_tiles(candidates: pa.Table, width: int, percent: int) -> pa.Table:
    """Find links within one tile or between two, skipping pairs that share a clique or a lower-numbered bucket."""
    shingle_sets = [
        hash_shingles(text, width) for text in encode_utf8(candidates["text"])
    ]
    shared_shingles = IntersectionCounter(shingle_sets)
    shared_buckets = IntersectionCounter(from_list_array(candidates["lower_hosts"]))
    sizes = shared_shingles.sizes
    tiles = candidates["tile"].to_numpy()
    cliques = candidates["clique"].to_numpy()
    sketches = np.stack(
        [
            build_parity_sketch(hashes, int(sizes.max()) // 32 + 1)
            for hashes in shingle_sets
        ]
    )
    link_results = LinkResults(
        candidates["node"].to_numpy(), candidates["copies"].to_numpy()
    )

    low = candidates["low"][0].as_py()
    high = candidates["high"][0].as_py()
    high_indices = np.flatnonzero(tiles == high)
    for source in np.flatnonzero(tiles == low).tolist():
        targets = high_indices[source + 1 :] if low == high else high_indices
        targets = targets[cliques[targets] != cliques[source]]
        hamming_distances = np.bitwise_count(sketches[targets] ^ sketches[source]).sum(
            axis=1, dtype=np.int64
        )
        lower_bounds = np.maximum(
            hamming_distances, np.abs(sizes[targets] - sizes[source])
        )
        targets = targets[
            lower_bounds * (100 + percent)
            <= (sizes[targets] + sizes[source]) * (100 - percent)
        ]
        targets = targets[shared_buckets.between(source, targets) == 0]
        overlaps = shared_shingles.between(source, targets)
        link_results.link(
            source,
            targets[
                100 * overlaps >= percent * (sizes[targets] + sizes[source] - overlaps)
            ],
        )
    return link_results.table()


def _similarity_join(
    documents: DataFrame, width: int, percent: int, tile_shingles: int
) -> DataFrame:
    if not 0 < percent <= 100 or width < 1:
        raise ValueError(
            "The similarity must be from 1 to 100 percent, and a shingle one word or more."
        )
    scheme = PigeonholeSignatures(percent)
    texts = repartition_if_small(documents).select(
        row_key("doc_id", "text").alias("key"), "text"
    )
    sketches = _compute_sketches(texts, width, scheme).withColumn(
        "node", monotonically_increasing_id()
    )
    sketches = stage(sketches, "parity-sketches").rows

    first = F.min(struct("key", "node", "n_shingles")).alias("first")
    by_digest = sketches.filter("digest IS NOT NULL").groupBy("digest")
    deduplicated = by_digest.agg(
        first, count("*").alias("copies"), F.min("key.id").alias("first_id")
    )
    nodes = stage(
        deduplicated.select("digest", "first.*", "copies", "first_id"), "distinct-sets"
    ).rows

    distinct = join_lookups(
        sketches, stage(nodes.select("node"), "distinct-nodes"), on="node", how="semi"
    )
    candidates = nodes.select("node", "key", "copies", "n_shingles").join(
        _assign_candidate_buckets(distinct, scheme), "node"
    )
    enriched = _enrich_candidates(candidates, texts, tile_shingles)
    cliques = find_cliques(enriched.filter("crowd IS NOT NULL"), width, percent)
    link_results = (
        _assign_tile_pairs(enriched, cliques, tile_shingles)
        .groupBy("host", "low", "high")
        .applyInArrow(
            lambda tile_pair: _compare_tiles(tile_pair, width, percent),
            LINK_RESULTS_SCHEMA,
        )
        .unionByName(cliques.rows.withColumnRenamed("clique", "reaches"))
    )
    rows = sketches.select("key", col("key.id").alias("doc_id"), "n_shingles", "digest")
    return label_groups(
        rows, "doc_id", nodes, find_linked_components(stage(link_results, "links").rows)
    )


def jaccard_groups(
    documents: DataFrame,
    width: int = 5,
    percent: int = 80,
    tile_shingles: int = TILE_SHINGLES,
) -> DataFrame:
    """Link documents whose sets of ``width``-word shingles have a Jaccard similarity of at least ``percent``.

    Returns one row per input row: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in its connected
    component) and ``n_links`` (the number of other rows linked directly).

    A text shorter than ``width`` words forms one shingle. A text that is null or has no words has no shingles or links.
    The threshold is inclusive, and duplicate rows are linked to each other. A null id never counts as the smallest.
    Other columns are ignored, and empty input gives empty output.
    """
    return _similarity_join(documents, width, percent, tile_shingles).select(
        "doc_id", "n_shingles", "component_id", "n_links"
    )


def drop_near_duplicates(
    documents: DataFrame, width: int = 5, percent: int = 80
) -> DataFrame:
    """Deduplicate documents, keeping unlinked rows and the row with the smallest id per :func:`jaccard_groups` group.

    Rows are returned unchanged. If the retained row has duplicates, only one copy is kept.
    """
    key_col = unique_column_name("key", documents)
    keep_col = unique_column_name("verdict", documents)
    keep_flags = (
        _similarity_join(documents, width, percent, TILE_SHINGLES)
        .filter("n_links > 0")
        .groupBy(col("key").alias(key_col), expr("doc_id <=> component_id AS stays"))
        .count()
        .filter("NOT stays OR count > 1")
        .select(key_col, col("stays").alias(keep_col))
    )
    keep_flags = stage(keep_flags, "near-copies", repeated=f"count_if({keep_col})")
    flagged = join_lookups(
        documents.withColumn(key_col, row_key("doc_id", "text")),
        keep_flags,
        on=key_col,
        how="left",
    )
    deduplicated = flagged.filter(col(keep_col).isNull())
    if keep_flags.figures["repeated"]:
        deduplicated = deduplicated.union(
            flagged.filter(col(keep_col)).dropDuplicates([key_col])
        )
    return deduplicated.drop(key_col, keep_col)
