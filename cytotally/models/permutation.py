"""A permutation test of the mean difference between responders and non-responders.

Permuting all responses is equivalent to sampling how many ``yes`` labels each block of subjects receives and then
permuting within the blocks. This keeps the group sizes exact while each task processes only one block at a time.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cytotally.models.resampling import (
    SUMS_SCHEMA,
    resampled_differences,
    observed_differences,
    subject_matrix,
    sums_batch,
)
from cytotally.operators.ordering import number_rows
from cytotally.schema import POPULATIONS
from cytotally.session import register_pickle_by_value, get_shuffle_partitions
from cytotally.workspace import create_local_table

register_pickle_by_value(__name__)

BLOCK_SUBJECTS = 2048
_SCHEMA = "population string, mean_difference double, p_value double, p_adjusted double"
# A permutation that ties with the observed difference may deviate by this much because of summation order.
_TIE_TOLERANCE = 1e-10


def _sample_hypergeometric(
    rng: np.random.Generator, responders: np.ndarray, total: int, sample_size: int
) -> np.ndarray:
    """Draw exact hypergeometric counts of ``responders`` among ``sample_size`` of ``total`` subjects, at any size.

    Each round takes a binomial sample of the pool. If the sample is too small, it is accepted and the next round
    samples the rest of the pool. If it is too large, it becomes the new pool.
    """
    pool = np.stack([responders, total - responders])
    remaining = np.full(len(responders), sample_size)
    drawn = np.zeros_like(remaining)
    while remaining.any():
        candidates = rng.binomial(pool, remaining / np.maximum(pool.sum(axis=0), 1))
        accepted = candidates.sum(axis=0) <= remaining
        drawn += accepted * candidates[0]
        remaining -= accepted * candidates.sum(axis=0)
        pool = np.where(accepted, pool - candidates, candidates)
    return drawn


def sample_block_responders(
    block_id: int,
    block_size: int,
    n_subjects: int,
    responders: int,
    shuffles: int,
    seed: int,
) -> np.ndarray:
    """Sample the number of ``yes`` labels that a block of consecutive subjects receives in each permutation.

    The labels are split recursively between halves of the block range. Every block replays the same seeded splits
    along its path from the root, so the counts sum to ``responders`` without coordination between tasks.
    """
    start, end = 0, math.ceil(n_subjects / block_size)
    counts = np.full(shuffles, responders)
    while end - start > 1:
        middle = (start + end) // 2
        total = min(end * block_size, n_subjects) - start * block_size
        left = _sample_hypergeometric(
            np.random.default_rng([seed, start, end]),
            counts,
            total,
            (middle - start) * block_size,
        )
        if block_id < middle:
            end, counts = middle, left
        else:
            start, counts = middle, counts - left
    return counts


def _p_values(statistics: np.ndarray, observed: np.ndarray) -> np.ndarray:
    """Return the fraction of permutations at least as extreme as ``observed``, counting the original data as one."""
    return (1 + (statistics >= observed - _TIE_TOLERANCE).sum(axis=0)) / (
        1 + len(statistics)
    )


def permutation_test(
    profiles: DataFrame,
    shuffles: int = 1000,
    seed: int = 0,
    block_size: int = BLOCK_SUBJECTS,
) -> DataFrame:
    """Compute p-values per population, given one row per subject with a ``response`` of ``yes`` or ``no``.

    ``p_adjusted`` corrects for multiple testing across populations using each permutation's largest absolute difference.
    """
    subjects = number_rows(
        profiles.select("subject_id", "response", *POPULATIONS),
        ["subject_id"],
        "place",
        start=0,
    )
    observed = observed_differences(subjects)
    if not observed:
        return create_local_table(profiles.sparkSession, [], _SCHEMA)
    responders = observed[0].responder_n
    n_subjects = responders + observed[0].non_responder_n

    def permute_block(block: pa.Table) -> pa.Table:
        block_id = block["block"][0].as_py()
        values = subject_matrix(block.sort_by("place"))
        responder_counts = sample_block_responders(
            block_id, block_size, n_subjects, responders, shuffles, seed
        )
        labels = (np.arange(len(values)) < responder_counts[:, None]).astype(float)
        yes_sums = (
            np.random.default_rng([seed, block_id, block_id + 1]).permuted(
                labels, axis=1, out=labels
            )
            @ values
        )
        return pa.Table.from_batches(
            [sums_batch(yes_sums, values.sum(axis=0) - yes_sums)]
        )

    blocks = subjects.selectExpr(
        f"place div {block_size} AS block", "place", *POPULATIONS
    )
    # Blocks are small but CPU-intensive, so fix the partition count to stop Spark from coalescing partitions.
    repartitioned = blocks.repartition(
        get_shuffle_partitions(blocks.sparkSession), "block"
    )
    permuted = np.abs(
        resampled_differences(
            repartitioned.groupBy("block").applyInArrow(permute_block, SUMS_SCHEMA)
        )
    )
    diffs = np.array([row.mean_difference for row in observed])
    p_raw = _p_values(permuted, abs(diffs))
    p_adjusted = _p_values(permuted.max(axis=1, keepdims=True), abs(diffs))
    return create_local_table(
        profiles.sparkSession,
        zip(POPULATIONS, diffs, p_raw, p_adjusted, strict=True),
        _SCHEMA,
    )
