"""Estimate the recall of a vector similarity search against brute-force ground truth for a sample of probes."""

from collections.abc import Iterator
from itertools import product

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit, pmod, xxhash64

from cytotally.llm.arrays import to_padded_matrix
from cytotally.llm.proximity_graph import cosine_similarities, rescale_vectors
from cytotally.workspace import Measured, stage

# Number of rows and columns in each block of the exact cosine similarity matrix.
_BLOCK_SIZE = 256
# Probes are serialised with the tasks, so each batch is capped at roughly this size. The batch count is unbounded.
_PROBE_BATCH_BYTES = 16 * 2**20
_HASH_RANGE = 2**62
_RECALL = "least(sum(found) / sum(in_range), avg(found / in_range))"


def _count_true_neighbours(
    vectors: DataFrame, probes: pa.Table, threshold: float
) -> DataFrame:
    """Count the rows of other nodes that are ``in_range`` of each probe, omitting probes that have none."""

    def iter_blocks(table: pa.Table | pa.RecordBatch, space: str) -> Iterator[tuple]:
        rows = table.filter(pc.equal(table["space"], space))
        for start in range(0, rows.num_rows, _BLOCK_SIZE):
            block = rows.slice(start, _BLOCK_SIZE)
            yield block["node"].to_numpy(), rescale_vectors(
                to_padded_matrix(block["embedding"])
            ), block["copies"].to_numpy()

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spaces = set(probes["space"].unique().to_pylist())
        for batch in batches:
            for space in spaces.intersection(batch["space"].unique().to_pylist()):
                for (probe_ids, queries, _), (node_ids, candidates, copies) in product(
                    iter_blocks(probes, space), iter_blocks(batch, space)
                ):
                    in_range = (
                        (cosine_similarities(queries, candidates) >= threshold)
                        & (probe_ids[:, None] != node_ids)
                    ) @ copies
                    if in_range.any():
                        yield pa.record_batch(
                            {
                                "node": probe_ids[in_range > 0],
                                "in_range": in_range[in_range > 0],
                            }
                        )

    return (
        vectors.mapInArrow(scan_partition, "node long, in_range long")
        .groupBy("node")
        .agg(F.sum("in_range").alias("in_range"))
    )


class RecallAudit:
    """Recall estimator over a hash-based sample of ``nodes`` that starts at about ``probes`` and grows on demand.

    Groups that were counted exactly give no information about search quality. Sampling therefore continues until
    ``min_probes`` probes outside those groups have true links, or until every node is sampled and the recall is exact.
    """

    def __init__(self, nodes: Measured, threshold: float, probes: int, min_probes: int):
        self._vectors = nodes.rows.select("node", "space", "copies", "embedding")
        self._threshold = threshold
        self._enough = min_probes
        self._fewest_lots = _HASH_RANGE * max(probes, 1) // max(nodes.row_count, 1)
        self._most_lots = (
            _HASH_RANGE * _PROBE_BATCH_BYTES // max(nodes.size_in_bytes, 1)
        )
        self._drawn_lots, self._links = 0, None
        self._draw()

    def _draw(self) -> None:
        start = self._drawn_lots
        self._drawn_lots = min(
            start + max(self._fewest_lots, min(3 * start, self._most_lots)), _HASH_RANGE
        )
        hash_bucket = pmod(xxhash64("embedding", "space"), lit(_HASH_RANGE))
        probes = self._vectors.filter(
            hash_bucket.between(start, self._drawn_lots - 1)
        ).toArrow()
        true_counts = _count_true_neighbours(self._vectors, probes, self._threshold)
        self._links = stage(
            true_counts.unionByName(self._links) if start else true_counts,
            "audited-links",
        ).rows

    def _figures(self, linked_nodes: DataFrame) -> dict[bool | None, Row]:
        """Return the number of linked ``probes`` and their ``recall`` by ``is_recounted``; ``None`` holds the total."""
        probe_results = self._links.join(linked_nodes, "node", "left").fillna(
            {"found": 0, "is_recounted": False}
        )
        metrics = probe_results.rollup("is_recounted").agg(
            count("*").alias("probes"), expr(_RECALL).alias("recall")
        )
        return {row.is_recounted: row for row in metrics.collect()}

    def recall(self, linked_nodes: DataFrame) -> float:
        """Return the lower of the micro-averaged (per link) and macro-averaged (per probe) recall.

        Recall is computed inside the recounted groups, outside them and overall, and the minimum is returned. If no
        node has a true link, the result is 1.
        """
        while True:
            metrics = self._figures(linked_nodes)
            not_recounted = metrics.get(False)
            if (
                self._drawn_lots == _HASH_RANGE
                or not_recounted
                and not_recounted.probes >= self._enough
            ):
                return min((row.recall for row in metrics.values()), default=1.0)
            self._draw()
