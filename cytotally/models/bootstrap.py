"""Poisson bootstrap confidence intervals for the mean difference between responders and non-responders.

Each subject gets an independent Poisson(1) weight in every resample, so tasks do not need to coordinate.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, xxhash64

from cytotally.models.randomness import random_poissons
from cytotally.models.resampling import (
    SUMS_SCHEMA,
    resampled_differences,
    observed_differences,
    subject_matrix,
    sums_batch,
)
from cytotally.schema import POPULATIONS
from cytotally.session import register_pickle_by_value
from cytotally.workspace import checkpoint, create_local_table

register_pickle_by_value(__name__)

_SCHEMA = "population string, responders bigint, non_responders bigint, mean_difference double, ci_low double, ci_high double"
# Generate weights for this many subjects at a time, so the weight matrix fits in the CPU cache.
_CHUNK_SUBJECTS = 128


def _resample(
    batches: Iterator[pa.RecordBatch], resamples: int
) -> Iterator[pa.RecordBatch]:
    responder_sums, non_responder_sums = np.zeros((2, resamples, 1 + len(POPULATIONS)))
    for batch in batches:
        for start in range(0, batch.num_rows, _CHUNK_SUBJECTS):
            chunk = batch.slice(start, _CHUNK_SUBJECTS)
            weights = random_poissons(chunk["key"].to_numpy(), resamples).T
            values = subject_matrix(chunk)
            is_responder = (
                chunk["response"].to_numpy(zero_copy_only=False)[:, None] == "yes"
            )
            responder_sums += weights @ (values * is_responder)
            non_responder_sums += weights @ (values * ~is_responder)
    yield sums_batch(responder_sums, non_responder_sums)


def bootstrap_gaps(
    profiles: DataFrame, resamples: int = 1000, level: float = 0.95, seed: int = 0
) -> DataFrame:
    """Compute a percentile confidence interval for each population's mean difference.

    ``profiles`` must have one row per subject, with a ``response`` of ``yes`` or ``no``.
    """
    subjects = checkpoint(
        profiles.select(
            xxhash64(lit(seed), "subject_id").alias("key"), "response", *POPULATIONS
        )
    )
    rows = []
    if observed := observed_differences(subjects):
        differences = resampled_differences(
            subjects.mapInArrow(partial(_resample, resamples=resamples), SUMS_SCHEMA)
        )
        intervals = np.quantile(
            differences, [(1 - level) / 2, (1 + level) / 2], axis=0
        ).T
        for row, interval in zip(observed, intervals, strict=True):
            rows.append(
                (
                    row.population,
                    row.responder_n,
                    row.non_responder_n,
                    row.mean_difference,
                    *interval,
                )
            )
    return create_local_table(profiles.sparkSession, rows, _SCHEMA)
