"""Principal component analysis (PCA) and Mahalanobis outlier detection on the population percentages."""

from collections.abc import Sequence
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from cytotally.functions.sql import double, to_aliased_columns
from cytotally.operators.joins import join_lookups
from cytotally.schema import POPULATIONS
from cytotally.workspace import create_local_table, checkpoint_and_measure

MIN_VARIANCE = 1e-9
# The 99.9th percentile of chi-squared with four degrees of freedom.
OUTLIER_THRESHOLD = 18.467

_COMPONENTS_SCHEMA = ", ".join(
    [
        "component int",
        *(f"{name} double" for name in ("variance", "variance_share", *POPULATIONS)),
    ]
)


def _upper_triangle(size: int) -> list[tuple[int, int]]:
    return list(combinations_with_replacement(range(size), 2))


def _moments(
    df: DataFrame, group_cols: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Compute each group's count ``n``, means ``mean_i`` and sample covariances ``cov_i_j`` (upper triangle only)."""
    means = {f"mean_{i}": f"avg({name})" for i, name in enumerate(columns)}
    covariances = {
        f"cov_{i}_{j}": f"covar_samp({columns[i]}, {columns[j]})"
        for i, j in _upper_triangle(len(columns))
    }
    return df.groupBy(*group_cols).agg(
        *to_aliased_columns(n="count(*)", **means, **covariances)
    )


def principal_components(
    percentages: DataFrame, id_col: str = "treatment_id"
) -> tuple[DataFrame, DataFrame]:
    """Return the principal components with their loadings, in descending order of variance, and each row's scores.

    Percentages are centred but not scaled. Each component's sign is chosen so that its largest loading is positive.
    The last component is dropped: percentages sum to 100, so it has zero variance.
    """
    size = len(POPULATIONS)
    moments = _moments(percentages, [], POPULATIONS).first()
    covariance = np.zeros((size, size))
    for i, j in _upper_triangle(size):
        covariance[i, j] = covariance[j, i] = moments[f"cov_{i}_{j}"] or 0.0
    eigenvalues, eigenvectors = np.linalg.eigh(covariance)

    components, scores = [], {}
    for component_id in range(1, size):
        variance = eigenvalues[-component_id]
        eigenvector = eigenvectors[:, -component_id]
        if variance > MIN_VARIANCE:
            loadings = eigenvector * np.sign(
                eigenvector[np.abs(eigenvector).round(12).argmax()]
            )
            components.append(
                (component_id, variance, variance / covariance.trace(), *loadings)
            )
            centred = (
                f"({name} - {double(moments[f'mean_{i}'])})"
                for i, name in enumerate(POPULATIONS)
            )
            terms = (
                f"{value} * {double(loading)}"
                for value, loading in zip(centred, loadings)
            )
            scores[f"component_{component_id}"] = " + ".join(terms)
    components_df = create_local_table(
        percentages.sparkSession, components, _COMPONENTS_SCHEMA
    )
    return components_df, percentages.select(id_col, *to_aliased_columns(**scores))


def _gaussian_eliminate(
    matrices: DataFrame, prefixes: Sequence[str], size: int
) -> DataFrame:
    """Run Gaussian elimination on symmetric matrices in ``<prefix>_i_j`` columns, leaving pivots on the diagonal."""
    for k in range(size - 1):
        matrices = matrices.withColumns(
            {
                f"{m}_{i}_{j}": expr(
                    f"{m}_{i}_{j} - try_divide({m}_{k}_{i} * {m}_{k}_{j}, {m}_{k}_{k})"
                )
                for m in prefixes
                for i, j in _upper_triangle(size)
                if i > k
            }
        )
    return matrices


def find_mahalanobis_outliers(
    percentages: DataFrame,
    group_cols: Sequence[str],
    threshold: float = OUTLIER_THRESHOLD,
) -> DataFrame:
    """Return rows whose squared Mahalanobis distance from the group mean, ``distance_squared``, exceeds ``threshold``.

    Groups with too few rows or too little variance for an invertible covariance matrix are skipped. The matrices are
    factorised with column expressions, so the work stays on the executors and scales to any number of groups.
    """
    columns = POPULATIONS[:-1]
    size = len(columns)
    # All eigenvalues exceed MIN_VARIANCE if and only if all pivots of (covariance - MIN_VARIANCE * I) are positive.
    shift = MIN_VARIANCE * np.eye(size)
    shifted_cov = {
        f"low_{i}_{j}": f"cov_{i}_{j} - {double(shift[i, j])}"
        for i, j in _upper_triangle(size)
    }
    matrices = _moments(percentages, group_cols, columns).select(
        "*", *to_aliased_columns(**shifted_cov)
    )
    is_invertible = " AND ".join(
        [f"n > {size}", *(f"low_{k}_{k} > 0" for k in range(size))]
    )
    factors = _gaussian_eliminate(matrices, ["cov", "low"], size).withColumn(
        "invertible", expr(is_invertible)
    )

    # Forward substitution gives each column's residual given the earlier ones; the pivots are the residual variances.
    df = join_lookups(
        percentages,
        checkpoint_and_measure(factors.drop("n", *shifted_cov)).filter("invertible"),
        on=group_cols,
    )
    for j, name in enumerate(columns):
        explained = "".join(
            f" - residual_{k} * cov_{k}_{j} / cov_{k}_{k}" for k in range(j)
        )
        df = df.withColumn(f"residual_{j}", expr(f"{name} - mean_{j}{explained}"))
    distance_sql = " + ".join(
        f"pow(residual_{k}, 2) / cov_{k}_{k}" for k in range(size)
    )
    outliers = df.withColumn("distance_squared", expr(distance_sql)).filter(
        col("distance_squared") > threshold
    )
    return outliers.select(*percentages.columns, "distance_squared")
