"""Compare responders and non-responders at planned visits, using multiple imputation for missed visits.

Within a response group, a subject's percentages across visits are assumed jointly normal and missing at random:
drop-out may depend on earlier or later observations. Each imputation fits that distribution with its own bootstrap
weights (Honaker and King, 2010) and samples the missed visits conditional on the attended ones. The results are
pooled using Rubin's rules (1987).

All imputations share two passes over the subjects: one aggregates the sufficient statistics for the fit, and the other
imputes visits and aggregates the completed groups. Neither duplicates a subject's row per imputation.
"""

from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import posexplode_outer

from cytotally.functions.probability import student_p_value
from cytotally.functions.sql import array_of, to_aliased_columns
from cytotally.models.normal import Normal, MissingnessPattern, fit_normal
from cytotally.models.randomness import random_normals, random_uniforms
from cytotally.plans.comparison import per_response_group, with_mean_difference
from cytotally.plans.longitudinal import get_visit_column_name
from cytotally.schema import POPULATIONS
from cytotally.session import register_pickle_by_value
from cytotally.workspace import checkpoint

register_pickle_by_value(__name__)

# The last percentage is derived as 100 minus the others, so imputed visits sum to 100 like measured ones.
_MODELLED_POPULATIONS = POPULATIONS[:-1]


class _SubjectGroup(NamedTuple):
    """The random ``keys`` and ``vectors`` of subjects with the same response and attendance pattern."""

    response: str
    attended: int
    keys: np.ndarray
    vectors: np.ndarray


def _to_subject_vectors(visits: DataFrame, days: Sequence[int], seed: int) -> DataFrame:
    """Encode each subject's visits as an ``attended`` bitmask and a single ``vector`` of percentages."""
    columns = [get_visit_column_name(day) for day in days]
    return visits.select(
        "response",
        *to_aliased_columns(
            attended=" + ".join(
                f"IF({visit} IS NULL, 0, {1 << bit}L)"
                for bit, visit in enumerate(columns)
            ),
            key=f"xxhash64({seed}, subject_id)",
            vector=array_of(
                f"coalesce({visit}.{name}, 0)"
                for visit in columns
                for name in _MODELLED_POPULATIONS
            ),
        ),
    )


def _attendance_mask(attended: int, days: Sequence[int]) -> np.ndarray:
    return np.array([bool(attended >> bit & 1) for bit in range(len(days))])


def _group_subjects(batches: Iterator[pa.RecordBatch]) -> Iterator[_SubjectGroup]:
    for batch in batches:
        keys = batch["key"].to_numpy()
        vectors = batch["vector"].flatten().to_numpy().reshape(batch.num_rows, -1)
        groups = (
            batch.select(["response", "attended"])
            .to_pandas()
            .groupby(["response", "attended"])
        )
        for (response, attended), indices in groups.indices.items():
            yield _SubjectGroup(
                response, int(attended), keys[indices], vectors[indices]
            )


def _fit_models(
    subjects: DataFrame, days: Sequence[int], imputations: int
) -> dict[str, Normal]:
    """Fit one distribution per response and imputation. The data collected grows with visits, not subjects."""

    def sum_cross_products(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = defaultdict(float)
        for group in _group_subjects(batches):
            rows = np.column_stack([np.ones(len(group.keys)), group.vectors])
            weight_matrix = -np.log(random_uniforms(group.keys, imputations)).T
            sums[group.response, group.attended] += np.stack(
                [(rows.T * weights) @ rows for weights in weight_matrix]
            )
        for (response, attended), products in sums.items():
            yield pa.record_batch(
                {
                    "response": [response],
                    "attended": [attended],
                    "products": [products.ravel()],
                }
            )

    totals = (
        subjects.mapInArrow(
            sum_cross_products,
            "response string, attended bigint, products array<double>",
        )
        .select(
            "response",
            "attended",
            posexplode_outer("products").alias("place", "product"),
        )
        .filter("product != 0")
        .groupBy("response", "attended", "place")
        .agg(F.sum("product").alias("product"))
    )
    size = 1 + len(days) * len(_MODELLED_POPULATIONS)
    patterns = defaultdict(list)
    for (response, attended), entries in (
        totals.toArrow().to_pandas().groupby(["response", "attended"])
    ):
        products = np.zeros((imputations, size, size))
        products.flat[entries["place"].to_numpy()] = entries["product"].to_numpy()
        patterns[response].append(
            MissingnessPattern(
                _attendance_mask(attended, days).repeat(len(_MODELLED_POPULATIONS)),
                products,
            )
        )
    return {
        response: fit_normal(group_patterns)
        for response, group_patterns in patterns.items()
    }


def _impute_group(
    group: _SubjectGroup, model: Normal, days: Sequence[int]
) -> np.ndarray:
    """Return observed and imputed percentages, indexed by subject, imputation, visit and population."""
    observed = _attendance_mask(group.attended, days).repeat(len(_MODELLED_POPULATIONS))
    n_subjects = len(group.keys)
    imputations = len(model.mean)
    n_missing = int((~observed).sum())
    # Invert the keys so the draws are independent of the subjects' bootstrap weights.
    noise = random_normals(~group.keys, imputations * n_missing).reshape(
        n_subjects, imputations, n_missing
    )
    completed = model.complete(group.vectors, observed, noise.swapaxes(0, 1)).swapaxes(
        0, 1
    )
    modelled = completed.reshape(
        n_subjects, imputations, len(days), len(_MODELLED_POPULATIONS)
    )
    return np.concatenate(
        [modelled, 100 - modelled.sum(axis=-1, keepdims=True)], axis=-1
    )


def _summarise_imputed_groups(
    subjects: DataFrame,
    models: Mapping[str, Normal],
    days: Sequence[int],
    imputations: int,
) -> DataFrame:
    """Compute the ``mean`` and its sampling ``variance`` per response, imputation, day and population."""
    keys = {
        "response": "string",
        "imputation": "bigint",
        "day": "bigint",
        "population": "string",
    }
    metrics = ("n", "total", "squares", "measured", "measured_total")

    def impute_and_aggregate(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = defaultdict(float)
        for group in _group_subjects(batches):
            values = _impute_group(group, models[group.response], days)
            n = len(values)
            total = values.sum(axis=0)
            measured = _attendance_mask(group.attended, days)[:, None]
            partial_sums = np.broadcast_arrays(
                n, total, (values**2).sum(axis=0), n * measured, total * measured
            )
            sums[group.response] += np.reshape(partial_sums, (len(metrics), -1))
        for response, metric_columns in sums.items():
            key_columns = zip(
                *product([response], range(imputations), days, POPULATIONS)
            )
            yield pa.record_batch(
                [*map(list, key_columns), *metric_columns], [*keys, *metrics]
            )

    schema = ", ".join(
        f"{name} {dtype}"
        for name, dtype in (keys | dict.fromkeys(metrics, "double")).items()
    )
    squared_deviations = "greatest(sum(squares) - pow(sum(total), 2) / sum(n), 0)"
    return (
        subjects.mapInArrow(impute_and_aggregate, schema)
        .groupBy(*keys)
        .agg(
            *to_aliased_columns(
                n="BIGINT(sum(n))",
                imputed="BIGINT(sum(n) - sum(measured))",
                observed="try_divide(sum(measured_total), sum(measured))",
                mean="IF(sum(measured) < 2, NULL, sum(total) / sum(n))",
                variance=f"try_divide({squared_deviations}, sum(n) * (sum(n) - 1))",
            )
        )
    )


def _pool_imputations(groups: DataFrame, imputations: int) -> DataFrame:
    """Pool by Rubin's rules, adding the within-imputation (``sampling``) and between (``imputing``) variances."""
    aggs = per_response_group(
        **{
            name: f"max({name})"
            for name in ("n", "imputed", "observed", "mean", "variance")
        }
    )
    compared = with_mean_difference(
        groups.groupBy("day", "population", "imputation").agg(
            *to_aliased_columns(**aggs)
        )
    )
    pooled = compared.groupBy("day", "population").agg(
        *to_aliased_columns(
            responders="coalesce(max(responder_n), 0)",
            non_responders="coalesce(max(non_responder_n), 0)",
            imputed_responders="coalesce(max(responder_imputed), 0)",
            imputed_non_responders="coalesce(max(non_responder_imputed), 0)",
            observed_difference="max(responder_observed - non_responder_observed)",
            responder_mean="avg(responder_mean)",
            non_responder_mean="avg(non_responder_mean)",
            mean_difference="avg(mean_difference)",
            sampling="avg(responder_variance + non_responder_variance)",
            imputing=f"(1 + 1 / {imputations}) * var_samp(mean_difference)",
        )
    )
    # Small-sample degrees of freedom (Barnard and Rubin, 1999).
    complete_dof = "(responders + non_responders - 2.0D)"
    observed_dof = f"{complete_dof} * ({complete_dof} + 1) / ({complete_dof} + 3) * (1 - missing_information)"
    estimates = pooled.selectExpr(
        "* EXCEPT (sampling, imputing)",
        "sqrt(sampling + imputing) AS standard_error",
        "try_divide(imputing, sampling + imputing) AS missing_information",
        f"try_divide(1, pow(missing_information, 2) / {imputations - 1} + try_divide(1, {observed_dof})) AS df",
    )
    return estimates.withColumn(
        "p_value", student_p_value("try_divide(mean_difference, standard_error)", "df")
    )


def compare_imputed(
    visits: DataFrame, days: Sequence[int], imputations: int = 20, seed: int = 0
) -> DataFrame:
    """Compare groups per planned day and population, given landmark visits with a ``response`` of ``yes`` or ``no``.

    ``observed_difference`` uses attended visits only; ``mean_difference`` and its ``standard_error``, ``df`` and
    ``p_value`` use all subjects. ``missing_information`` is the fraction of the variance due to missed visits.
    The estimates are null unless each group has at least two subjects measured on that day.
    """
    if imputations < 2:
        raise ValueError("Multiple imputation needs at least two imputations.")
    subjects = checkpoint(_to_subject_vectors(visits, days, seed))
    models = _fit_models(subjects, days, imputations)
    return _pool_imputations(
        _summarise_imputed_groups(subjects, models, days, imputations), imputations
    )
