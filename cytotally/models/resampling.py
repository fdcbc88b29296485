"""Shared bootstrap and permutation test helpers that compute many differences in response group means in one pass.

Each task builds one weight matrix with all draws for its subjects and emits only the weighted sums per draw, so
subject rows are never duplicated per draw.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row

from cytotally.operators.reshape import per_population
from cytotally.plans.comparison import compare_responses
from cytotally.schema import POPULATIONS
from cytotally.session import register_pickle_by_value

register_pickle_by_value(__name__)

_SUM_COLUMNS = [
    f"{response}_{name}" for response in ("yes", "no") for name in ("n", *POPULATIONS)
]
SUMS_SCHEMA = ", ".join(["draw bigint", *(f"{name} double" for name in _SUM_COLUMNS)])


def subject_matrix(subjects: pa.RecordBatch | pa.Table) -> np.ndarray:
    """Build a matrix with one row per subject: a constant 1 for counting, followed by its percentages."""
    return np.column_stack(
        [
            np.ones(subjects.num_rows),
            *(subjects[name].to_numpy() for name in POPULATIONS),
        ]
    )


def sums_batch(yes_sums: np.ndarray, no_sums: np.ndarray) -> pa.RecordBatch:
    """Build a ``SUMS_SCHEMA`` batch, one row per draw, from each group's weighted sums of a :func:`subject_matrix`."""
    return pa.record_batch(
        [np.arange(len(yes_sums)), *yes_sums.T, *no_sums.T], ["draw", *_SUM_COLUMNS]
    )


def resampled_differences(sums: DataFrame) -> np.ndarray:
    """Return one row of mean differences for each draw in which both groups are non-empty."""

    def build_difference_expr(name: str) -> str:
        return f"try_divide(sum(yes_{name}), sum(yes_n)) - try_divide(sum(no_{name}), sum(no_n))"

    return np.array(
        sums.groupBy("draw")
        .agg(*per_population(build_difference_expr))
        .drop("draw")
        .dropna()
        .collect()
    )


def observed_differences(profiles: DataFrame) -> list[Row]:
    """Return the observed comparison in declared population order, or an empty list if either group is empty."""
    return compare_responses(profiles).filter("mean_difference IS NOT NULL").collect()
