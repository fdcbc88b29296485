"""Find cliques of near-duplicates in hot buckets, using one comparison per member.

Jaccard distance satisfies the triangle inequality, so sets within half the distance threshold of a common centre are
all pairwise linked, and their links can be counted with a sum. A bucket's centre is the set of shingles found in the
majority of a bounded sample of its members. A poor centre only leaves more pairs to compare; it cannot change results.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, explode, pmod, struct, xxhash64

from cytotally.llm.arrays import (
    to_list_array,
    from_list_array,
    batch_slices,
    encode_utf8,
)
from cytotally.llm.parity_sketch import hash_shingles
from cytotally.operators.joins import join_lookups
from cytotally.workspace import Measured, checkpoint_and_measure, stage


def assign_hot_buckets(nodes: DataFrame, tile_weight: int) -> DataFrame:
    """Add a ``crowd`` column with the heaviest hot bucket in each node's ``hosts``, or null if none is hot.

    A bucket is hot if its total ``weight`` exceeds ``tile_weight``. ``is_sampled`` flags a sample of each hot bucket
    with a total weight of about twice ``tile_weight``.
    """
    memberships = nodes.select("node", "weight", explode("hosts").alias("crowd"))
    hot_buckets = (
        memberships.groupBy("crowd")
        .agg(F.sum("weight").alias("load"))
        .filter(col("load") > tile_weight)
    )
    is_sampled = pmod(xxhash64("node"), col("busiest.load")) < 2 * tile_weight
    assignments = (
        join_lookups(memberships, checkpoint_and_measure(hot_buckets), on="crowd")
        .groupBy("node")
        .agg(F.max(struct("load", "crowd")).alias("busiest"))
        .select("node", "busiest.crowd", is_sampled.alias("is_sampled"))
    )
    return join_lookups(
        nodes, checkpoint_and_measure(assignments), on="node", how="left"
    )


def _compute_centre(sample: pa.Table, shingle_size: int) -> pa.Table:
    shingle_sets = [
        hash_shingles(text, shingle_size) for text in encode_utf8(sample["text"])
    ]
    hashes, doc_counts = np.unique(np.concatenate(shingle_sets), return_counts=True)
    return pa.table(
        {
            "crowd": sample["crowd"][:1],
            "centre": to_list_array(
                [hashes[2 * doc_counts > len(shingle_sets)]], np.int64
            ),
        }
    )


def is_central(hashes: np.ndarray, centre: np.ndarray, similarity_pct: int) -> bool:
    """Check whether a set's Jaccard distance from the centre is at most half that allowed by ``similarity_pct``."""
    intersection_size = len(np.intersect1d(hashes, centre, assume_unique=True))
    return 200 * intersection_size >= (100 + similarity_pct) * (
        len(hashes) + len(centre) - intersection_size
    )


def find_cliques(
    bucketed_nodes: DataFrame, shingle_size: int, similarity_pct: int
) -> Measured:
    """Return each ``node`` whose ``text`` is close enough to its bucket's centre to belong to a clique.

    ``clique`` is the lowest node id in the clique, and ``n_links`` is the node's link count within it.
    """

    @arrow_udf("boolean")
    def is_central_udf(texts: pa.Array, centres: pa.Array) -> pa.Array:
        flags = [
            is_central(
                hash_shingles(text, shingle_size),
                centre.view(np.uint64),
                similarity_pct,
            )
            for row_slice in batch_slices(texts)
            for text, centre in zip(
                encode_utf8(texts[row_slice]), from_list_array(centres[row_slice])
            )
        ]
        return pa.array(flags, pa.bool_())

    samples = (
        bucketed_nodes.filter("is_sampled").select("crowd", "text").groupBy("crowd")
    )
    centres = samples.applyInArrow(
        lambda sample: _compute_centre(sample, shingle_size),
        "crowd long, centre array<long>",
    )
    central_nodes = join_lookups(
        bucketed_nodes, stage(centres, "centres"), on="crowd"
    ).filter(is_central_udf("text", "centre"))
    members = stage(
        central_nodes.select("node", "crowd", "copies"), "central-sets"
    ).rows
    totals = checkpoint_and_measure(
        members.groupBy("crowd").agg(
            F.min("node").alias("clique"), F.sum("copies").alias("total")
        )
    )
    return checkpoint_and_measure(
        join_lookups(members, totals, on="crowd").selectExpr(
            "node", "clique", "total - copies AS n_links"
        )
    )
