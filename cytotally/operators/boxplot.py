"""Exact box-plot statistics (Tukey, 1977) for rows with one percentage per population.

A *limits* table has one row per group, in which each population is a struct with at least ``low`` and ``high``.
Limits are joined before unpivoting, which takes one lookup per row instead of one per population.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from cytotally.functions.sql import NamedExpressions, double, struct_of
from cytotally.operators.joins import join_lookups
from cytotally.operators.quantiles import exact_quantiles
from cytotally.operators.reshape import (
    aggregate_populations,
    per_population,
    stack_populations,
)
from cytotally.schema import POPULATIONS
from cytotally.workspace import Measured

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}
FENCE_FACTOR = 1.5


def box_fences(
    percentages: DataFrame, by: Sequence[str], method: str = "linear"
) -> DataFrame:
    """Return a limits table with each group's quartiles and Tukey fences, 1.5 IQR below Q1 and above Q3."""

    def build_fences(population: str) -> str:
        quartiles = {name: f"{population}.{name}" for name in QUARTILES}
        margin = f"{double(FENCE_FACTOR)} * ({quartiles['q3']} - {quartiles['q1']})"
        return struct_of(
            {
                **quartiles,
                "low": f"{quartiles['q1']} - {margin}",
                "high": f"{quartiles['q3']} + {margin}",
            }
        )

    return exact_quantiles(percentages, by, POPULATIONS, QUARTILES, method).select(
        *by, *per_population(build_fences)
    )


def with_limits(
    percentages: DataFrame, limits: Measured, by: Sequence[str]
) -> DataFrame:
    """Join each population's limits as ``<population>_limits``, dropping rows whose group has none."""
    return join_lookups(
        percentages,
        limits.rename({name: f"{name}_limits" for name in POPULATIONS}),
        on=by,
    )


def is_within_limits(population: str) -> str:
    """Build a SQL predicate on :func:`with_limits` output that checks a percentage is within its limits, inclusive."""
    return f"({population} >= {population}_limits.low AND {population} <= {population}_limits.high)"


def box_summary(
    percentages: DataFrame, fences: Measured, by: Sequence[str]
) -> DataFrame:
    """Compute ``n``, quartiles, whiskers and outlier count per group and population. No whisker ends inside the box."""

    def build_aggregates(population: str) -> NamedExpressions:
        quartiles = {name: f"max({population}_limits.{name})" for name in QUARTILES}
        inlier_filter = f"FILTER (WHERE {is_within_limits(population)})"
        return {
            "n": "count(*)",
            **quartiles,
            "whisker_low": f"least({quartiles['q1']}, min({population}) {inlier_filter})",
            "whisker_high": f"greatest({quartiles['q3']}, max({population}) {inlier_filter})",
            "outlier_count": f"count(*) - count(*) {inlier_filter}",
        }

    return aggregate_populations(
        with_limits(percentages, fences, by), by, build_aggregates
    )


def find_outliers(
    percentages: DataFrame,
    limits: Measured,
    by: Sequence[str],
    id_columns: Sequence[str],
) -> DataFrame:
    """Return one row per ``percentage`` strictly outside its limits, with its ``population``, ``low`` and ``high``."""

    def build_columns(population: str) -> NamedExpressions:
        return {
            "percentage": population,
            "low": f"{population}_limits.low",
            "high": f"{population}_limits.high",
        }

    all_within = " AND ".join(map(is_within_limits, POPULATIONS))
    outlier_rows = with_limits(percentages, limits, by).filter(f"NOT ({all_within})")
    return stack_populations(outlier_rows, id_columns, build_columns).filter(
        "percentage < low OR percentage > high"
    )
