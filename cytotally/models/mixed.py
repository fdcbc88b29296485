"""A linear mixed model of each percentage over time, with a random intercept per subject.

The likelihood depends on the data only through sums over subjects with the same response and sample count.
N samples allow fewer than sqrt(2N) distinct sample counts, so one Spark pass reduces any cohort to a small table,
on which the variance ratio is found by a one-dimensional search.
"""

from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from cytotally.functions.sql import NamedExpressions, to_aliased_columns
from cytotally.operators.reshape import aggregate_populations, per_population
from cytotally.plans.cohorts import Cohort, with_cohort_attributes
from cytotally.plans.longitudinal import get_percentages_by_day
from cytotally.sources.tables import Study
from cytotally.workspace import create_local_table

_SCHEMA = (
    "population string, n bigint, subjects bigint, intercept double, response_effect double, day_slope double, "
    "interaction double, subject_variance double, residual_variance double"
)
# Grid of subject-to-residual variance ratios used to bracket the maxima of the likelihood.
_VARIANCE_RATIOS = np.concatenate([[0.0], np.logspace(-10, 16, 105)])
_BISECTIONS = 45
# Days are integers, so the sum of their squared deviations is either 0 or at least 0.5.
_SAME_DAY_TOLERANCE = 0.25
# A residual sum of squares below this fraction of max(total sum of squares, 1) is treated as rounding error.
_ROUNDING_TOLERANCE = 1e-13

# The columns of :func:`_aggregate_strata` for one population and response.
Strata = dict[str, np.ndarray]


def _aggregate_strata(study: Study, cohort: Cohort) -> DataFrame:
    """Compute within/between-subject sums of squares of day (x) and percentage (y) per response and sample count."""

    def build_aggregates(name: str) -> NamedExpressions:
        return {
            "subjects": "count(*)",
            "x": "avg(x)",
            "y": f"avg({name}_y)",
            "within_xx": "sum(visits * xx)",
            "within_xy": f"sum(visits * {name}_xy)",
            "within_yy": f"sum(visits * {name}_yy)",
            "between_xx": "count(*) * var_pop(x)",
            "between_xy": f"count(*) * covar_pop(x, {name}_y)",
            "between_yy": f"count(*) * var_pop({name}_y)",
        }

    visits = get_percentages_by_day(
        study.treatments.filter(cohort.sample_test())
    ).filter("day >= 0")
    per_subject = visits.groupBy("subject_id").agg(
        *to_aliased_columns(visits="count(*)", x="avg(day)", xx="var_pop(day)"),
        *per_population(lambda name: f"avg({name})", "_y"),
        *per_population(lambda name: f"covar_pop(day, {name})", "_xy"),
        *per_population(lambda name: f"var_pop({name})", "_yy"),
    )
    subjects = with_cohort_attributes(per_subject, study, cohort.with_clear_response())
    subjects = subjects.withColumn("responds", col("response") == "yes")
    return aggregate_populations(subjects, ["responds", "visits"], build_aggregates)


class _LineFit(NamedTuple):
    """A fitted line, its weighted residual sum of ``squares``, and that sum's derivative in the variance ratio."""

    intercept: float
    slope: float
    squares: float
    squares_derivative: float


def _fit_line(group: Strata, ratio: float) -> _LineFit:
    """Fit one response group's line by generalised least squares, given the subject-to-residual variance ratio."""
    weight = group["visits"] / (1 + group["visits"] * ratio)
    stratum_weight = weight * group["subjects"]
    means = {axis: stratum_weight @ group[axis] / stratum_weight.sum() for axis in "xy"}
    between = {
        a
        + b: group[f"between_{a}{b}"]
        + group["subjects"] * (group[a] - means[a]) * (group[b] - means[b])
        for a, b in ("xx", "xy", "yy")
    }
    total = {
        pair: group[f"within_{pair}"].sum() + weight @ between[pair] for pair in between
    }
    slope = total["xy"] / total["xx"]
    between_rss = between["yy"] - 2 * slope * between["xy"] + slope**2 * between["xx"]
    return _LineFit(
        means["y"] - slope * means["x"],
        slope,
        total["yy"] - slope * total["xy"],
        -(weight**2) @ between_rss,
    )


def _has_maximum(groups: list[Strata]) -> bool:
    """Check that both lines are identifiable and that within-subject residual variation bounds the likelihood."""
    if len(groups) < 2:
        return False
    unexplained = variation = 0.0
    for group in groups:
        xx, xy, yy = (group[f"within_{pair}"].sum() for pair in ("xx", "xy", "yy"))
        if xx + group["between_xx"].sum() + np.ptp(group["x"]) < _SAME_DAY_TOLERANCE:
            return False
        variation += yy
        unexplained += yy - (xy**2 / xx if xx > _SAME_DAY_TOLERANCE else 0.0)
    return unexplained > _ROUNDING_TOLERANCE * max(variation, 1)


def _maximise_likelihood(strata: pd.DataFrame) -> tuple | None:
    """Return one population's estimates in output schema order, or ``None`` if there is no unique finite maximum."""
    groups = [
        {name: rows[name].to_numpy() for name in rows}
        for _, rows in strata.groupby("responds")
    ]
    if not _has_maximum(groups):
        return None
    visits = strata["visits"].to_numpy()
    subjects = strata["subjects"].to_numpy()
    n = int(visits @ subjects)

    def compute_deviance(ratio: float) -> float:
        rss = sum(_fit_line(group, ratio).squares for group in groups)
        return n * np.log(rss) + subjects @ np.log1p(visits * ratio)

    def is_deviance_increasing(ratio: float) -> bool:
        lines = [_fit_line(group, ratio) for group in groups]
        log_rss_derivative = sum(line.squares_derivative for line in lines) / sum(
            line.squares for line in lines
        )
        return n * log_rss_derivative + subjects @ (visits / (1 + visits * ratio)) > 0

    def find_minimum(low: float, high: float) -> float:
        for _ in range(_BISECTIONS):
            middle = (low + high) / 2
            low, high = (
                (low, middle) if is_deviance_increasing(middle) else (middle, high)
            )
        return high

    increasing = np.array([is_deviance_increasing(ratio) for ratio in _VARIANCE_RATIOS])
    bracket_starts = np.flatnonzero(~increasing[:-1] & increasing[1:])
    ratio = min(
        [0.0, *(find_minimum(*_VARIANCE_RATIOS[i : i + 2]) for i in bracket_starts)],
        key=compute_deviance,
    )
    no_fit, yes_fit = (_fit_line(group, ratio) for group in groups)
    residual_variance = (no_fit.squares + yes_fit.squares) / n
    effects = (
        no_fit.intercept,
        yes_fit.intercept - no_fit.intercept,
        no_fit.slope,
        yes_fit.slope - no_fit.slope,
    )
    return (
        n,
        int(subjects.sum()),
        *effects,
        ratio * residual_variance,
        residual_variance,
    )


def fit_mixed_model(study: Study, cohort: Cohort) -> DataFrame:
    """Fit ``percentage ~ response * day + (1 | subject)`` by maximum likelihood, using visits from day 0 onwards.

    Populations whose likelihood has no unique finite maximum are omitted.
    """
    strata = _aggregate_strata(study, cohort).toArrow().to_pandas()
    fits = {
        population: _maximise_likelihood(rows)
        for population, rows in strata.groupby("population", sort=False)
    }
    return create_local_table(
        study.treatments.sparkSession,
        [(name, *fit) for name, fit in fits.items() if fit],
        _SCHEMA,
    )
