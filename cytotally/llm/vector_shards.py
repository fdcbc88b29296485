"""Cluster vectors into overlapping shards of bounded size.

An oversized shard is split by sampling some of its vectors as leaders (cluster centres) and assigning each vector to
its nearest few. This repeats until all shards are within the size limit. Leaders are replicated only to the chunks of
their own shard, so no vectors are collected to the driver.
"""

from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from cytotally.llm.arrays import to_padded_matrix, splitmix64_mix
from cytotally.llm.proximity_graph import unit_vectors
from cytotally.operators.joins import join_lookups
from cytotally.workspace import checkpoint_and_measure, stage

_LEADERS_PER_OVERLAP = 64


def _assign_to_leaders(
    members: pa.Table, candidates: pa.Table, overlap: int
) -> pa.Table:
    """Assign each member to its ``overlap`` nearest leaders, returning a row per pair with the new ``shard`` id."""
    if not members.num_rows or not candidates.num_rows:
        return members.drop_columns("chunk")
    leaders = candidates.sort_by("lot").slice(0, candidates["leaders"][0].as_py())
    shard_ids = leaders["lot"].to_numpy()
    similarities = (
        unit_vectors(to_padded_matrix(members["embedding"]))
        @ unit_vectors(to_padded_matrix(leaders["embedding"])).T
    )
    # Break ties with per-member jitter, so that even parallel vectors are split across shards.
    similarities += splitmix64_mix(
        (members["node"].to_numpy()[:, None] ^ shard_ids).view(np.uint64)
    ) * (1e-12 / 2**64)
    nearest = np.argsort(-similarities, axis=1)[:, :overlap]
    replicated = members.take(np.repeat(np.arange(len(nearest)), nearest.shape[1]))
    return replicated.drop_columns(["shard", "chunk"]).add_column(
        0, "shard", pa.array(shard_ids[nearest.ravel()])
    )


def _split_shards(
    oversized: DataFrame, shard_size: int, overlap: int, depth: int
) -> DataFrame:
    """Split shards, whose row counts are in ``size``, into shards that average half of ``shard_size``."""
    num_chunks = ceil(col("size") / shard_size)
    num_leaders = least(
        ceil(2 * overlap * col("size") / shard_size),
        lit(_LEADERS_PER_OVERLAP * overlap),
    )
    sampling_hash = xxhash64("shard", "node", lit(depth))
    candidates = oversized.filter(
        sampling_hash / 2.0**64 + 0.5 < (2 * num_leaders + 16) / col("size")
    ).select(
        "shard",
        explode(sequence(lit(0), num_chunks - 1)).alias("chunk"),
        sampling_hash.alias("lot"),
        num_leaders.alias("leaders"),
        "embedding",
    )
    members = oversized.withColumn("chunk", pmod(xxhash64("node"), num_chunks)).drop(
        "size"
    )
    return (
        members.groupBy("shard", "chunk")
        .cogroup(stage(candidates, "shard-leaders").rows.groupBy("shard", "chunk"))
        .applyInArrow(
            lambda chunk, leaders: _assign_to_leaders(chunk, leaders, overlap),
            oversized.drop("size").schema,
        )
    )


def build_overlapping_shards(
    vectors: DataFrame, shard_size: int, overlap: int
) -> DataFrame:
    """Split shards repeatedly until none has more than ``shard_size`` rows.

    ``vectors`` must have ``shard`` as its first column, a unique ``node`` and a non-zero ``embedding``. Each split
    assigns a row to ``overlap`` new shards.
    """
    completed = []
    for depth in count():
        oversized = checkpoint_and_measure(
            vectors.groupBy("shard")
            .agg(F.count("*").alias("size"))
            .filter(col("size") > shard_size)
        )
        if not oversized.row_count:
            break
        completed.append(join_lookups(vectors, oversized, on="shard", how="anti"))
        vectors = stage(
            _split_shards(
                join_lookups(vectors, oversized, on="shard"), shard_size, overlap, depth
            ),
            "shards",
        ).rows
    return reduce(DataFrame.unionByName, completed, vectors)
