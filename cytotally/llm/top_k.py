"""Exact top-k search by integer inner product, score-at-a-time over an impact-ordered index (Anh and Moffat, 2006).

Rows are hash-partitioned into shards and queries into blocks, both of bounded size. Each task runs one query block
against one shard's index, and only each shard's top ``k`` results per query are merged.
"""

from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    floor,
    lit,
    pmod,
    row_number,
    sequence,
    transform,
    when,
    xxhash64,
)

from cytotally.llm.arrays import to_padded_matrix
from cytotally.llm.frames import arrow_schema, is_finite_vector
from cytotally.workspace import stage

_HITS_SCHEMA = "query_id long, vec_id long, score long"
_IMPACT_LEVELS = 64
# Scoring terminates early once at most this many candidates remain per requested result.
_RESCORED_PER_RESULT = 16
_LONG = np.iinfo(np.int64)


def quantise_vector(vector: Column, scale: float = 1024) -> Column:
    """Quantise each component to ``floor(scale * x)``; return null for a null vector or a null/non-finite component."""
    return when(
        is_finite_vector(vector),
        transform(vector, lambda x: floor(x.cast("double") * float(scale))),
    )


class ImpactIndex:
    """An inverted index for one shard, with postings segmented by dimension and signed, quantised impact.

    The quantisation error is at most half a ``step``. Components with zero impact have no postings.
    """

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        self._largest = np.abs(vectors.astype(np.float64)).max(initial=0)
        self.step = max(self._largest / _IMPACT_LEVELS, 1.0)
        levels = np.rint(vectors / self.step).astype(np.int64)
        rows, dimensions = np.nonzero(levels)
        keys = dimensions * (2 * _IMPACT_LEVELS + 1) + levels[rows, dimensions]
        order = np.argsort(keys, kind="stable")
        _, starts, self._lengths = np.unique(
            keys[order], return_index=True, return_counts=True
        )
        self._postings = np.split(rows[order], starts[1:])
        self._dimensions = dimensions[order[starts]]
        self._impacts = levels[rows[order[starts]], self._dimensions] * self.step

    def possible_members(
        self, query: np.ndarray, k: int, eligible_rows: np.ndarray
    ) -> np.ndarray:
        """Return the top-k candidates in ``eligible_rows``; every pruned row provably scores below ``k`` of them.

        Segments are accumulated in descending order of absolute contribution. In each dimension, the error is at most
        half a step for rows already scored, or the largest remaining impact plus half a step for the rest. The
        query-weighted sum of these bounds each row's score error, so a row is pruned if it is more than twice that
        bound below the k-th best score.
        """
        if len(eligible_rows) <= k:
            return eligible_rows
        weights = np.abs(query.astype(np.float64))
        contributions = query[self._dimensions] * self._impacts
        pending = np.argsort(-np.abs(contributions))[: np.count_nonzero(contributions)]
        scores = np.zeros(len(self.ids))
        while True:
            batch, pending = np.split(pending, [-(-len(pending) * 3 // 4)])
            if len(batch):
                rows = np.concatenate(
                    [self._postings[segment] for segment in batch.tolist()]
                )
                scores += np.bincount(
                    rows,
                    np.repeat(contributions[batch], self._lengths[batch]),
                    len(scores),
                )
            max_pending_impacts = np.zeros(len(query))
            np.maximum.at(
                max_pending_impacts,
                self._dimensions[pending],
                np.abs(self._impacts[pending]),
            )
            error_bound = weights @ (max_pending_impacts + self.step / 2) * (1 + 1e-6)
            partial_scores = scores[eligible_rows]
            candidates = eligible_rows[
                partial_scores >= np.partition(partial_scores, -k)[-k] - 2 * error_bound
            ]
            if len(candidates) <= _RESCORED_PER_RESULT * k or not len(pending):
                return candidates

    def search(
        self, query_id: int, query: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and exact scores of the top ``k`` rows, excluding rows whose id is ``query_id``."""
        num_dims = self.vectors.shape[1]
        query = np.pad(query[:num_dims], (0, max(num_dims - len(query), 0)))
        candidates = self.possible_members(
            query, k, np.flatnonzero(self.ids != query_id)
        )
        if np.abs(query.astype(np.float64)).sum() * self._largest < _LONG.max / 2:
            scores = self.vectors[candidates] @ query
        else:
            unclipped_scores = self.vectors[candidates].astype(object) @ query.astype(
                object
            )
            scores = unclipped_scores.clip(_LONG.min, _LONG.max).astype(np.int64)
        top_indices = np.lexsort((self.ids[candidates], ~scores))[:k]
        return self.ids[candidates[top_indices]], scores[top_indices]


def top_k(
    corpus: DataFrame,
    queries: DataFrame,
    k: int = 10,
    shard_size: int = 4096,
    block_size: int = 2048,
) -> DataFrame:
    """Return up to ``k`` highest inner products per query as ``query_id``, ``rank`` (1-based), ``vec_id``, ``score``.

    Both inputs need a ``vec_id`` and an integer ``vector``; see :func:`quantise_vector`. Rows with the query's own id
    are excluded, and ties go to the smaller id. Rows with a null id, vector or component are dropped. Shorter vectors
    are zero-padded, and scores that overflow 64 bits are clipped. Duplicate corpus rows are all candidates, whereas
    queries are deduplicated by id, keeping the smallest vector. Other columns are ignored, and empty input gives empty
    output.
    """

    def select_valid_vectors(df: DataFrame) -> DataFrame:
        typed_df = df.selectExpr(
            "BIGINT(vec_id) AS vec_id", "CAST(vector AS array<long>) AS vector"
        )
        return typed_df.filter(
            "vec_id IS NOT NULL AND forall(vector, x -> x IS NOT NULL)"
        )

    def search_shard(shard: pa.Table, block: pa.Table) -> pa.Table:
        if not shard.num_rows or not block.num_rows:
            return schema.empty_table()
        index = ImpactIndex(
            shard["vec_id"].to_numpy(), to_padded_matrix(shard["vector"])
        )
        query_ids = block["vec_id"].to_numpy()
        ids, scores = zip(
            *(
                index.search(*query, k)
                for query in zip(query_ids, to_padded_matrix(block["vector"]))
            )
        )
        repeated_query_ids = np.repeat(query_ids, [len(hit_ids) for hit_ids in ids])
        return pa.table(
            [repeated_query_ids, np.concatenate(ids), np.concatenate(scores)], schema
        )

    def partition_and_replicate(
        df: DataFrame, partition_col: str, replica_col: str
    ) -> DataFrame:
        partitioned_df = df.withColumn(
            partition_col,
            pmod(xxhash64("vec_id", "vector"), lit(num_partitions[partition_col])).cast(
                "int"
            ),
        )
        return partitioned_df.withColumn(
            replica_col, explode(sequence(lit(0), lit(num_partitions[replica_col] - 1)))
        )

    schema = arrow_schema(_HITS_SCHEMA)
    # A query can return at most k duplicates of a row, so drop the rest to avoid shard skew.
    duplicate_counts = select_valid_vectors(corpus).groupBy("vec_id", "vector").count()
    candidates = duplicate_counts.selectExpr(
        "vec_id", f"explode(array_repeat(vector, INT(least(count, {k:d})))) AS vector"
    )
    staged_corpus = stage(candidates, "indexed-vectors")
    staged_queries = stage(
        select_valid_vectors(queries)
        .groupBy("vec_id")
        .agg(F.min("vector").alias("vector")),
        "query-vectors",
    )
    num_partitions = {
        "shard": ceil(staged_corpus.row_count / shard_size) or 1,
        "block": ceil(staged_queries.row_count / block_size) or 1,
    }
    shards = partition_and_replicate(staged_corpus.rows, "shard", "block").groupBy(
        "shard", "block"
    )
    blocks = partition_and_replicate(staged_queries.rows, "block", "shard").groupBy(
        "shard", "block"
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    hits = shards.cogroup(blocks).applyInArrow(search_shard, _HITS_SCHEMA)
    return hits.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )
