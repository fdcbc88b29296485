"""Longitudinal analysis of each subject's cell composition. Sample inputs must contain raw counts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from cytotally.functions.sql import NamedExpressions, to_aliased_columns
from cytotally.operators.joins import join_lookups
from cytotally.operators.reshape import (
    aggregate_populations,
    emit_rows,
    per_population,
    stack_populations,
    to_percentages,
)
from cytotally.schema import DAY, POPULATIONS

PLANNED_DAYS = (0, 7, 14, 28)
VISIT_WINDOW = 3


def get_percentages_by_day(samples: DataFrame) -> DataFrame:
    """Convert counts to percentages and rename the time column to ``day``."""
    return to_percentages(samples).withColumnRenamed(DAY, "day")


def compute_baseline_ratios(samples: DataFrame) -> DataFrame:
    """Compute the ratio of each on-treatment percentage to the day-0 mean for the same subject and sample type."""

    def build_ratio_exprs(name: str) -> NamedExpressions:
        baseline = f"{name}_baseline"
        return {
            "percentage": name,
            "baseline_percentage": baseline,
            "ratio": f"try_divide({name}, {baseline})",
        }

    join_keys = ["subject_id", "sample_type"]
    visits = get_percentages_by_day(samples)
    baselines = (
        visits.filter("day = 0")
        .groupBy(*join_keys)
        .agg(*per_population(lambda name: f"avg({name})", "_baseline"))
    )
    follow_ups = join_lookups(
        visits.filter("day > 0"), baselines, on=join_keys, how="left"
    )
    ratios = stack_populations(
        follow_ups, ["treatment_id", *join_keys, "day"], build_ratio_exprs
    )
    return ratios.select(
        "treatment_id",
        "population",
        *join_keys,
        "day",
        "percentage",
        "baseline_percentage",
        "ratio",
    )


def get_visit_column_name(planned_day: int) -> str:
    """Return the column name for a planned day's visit, such as ``day_7`` or ``day_minus_14``."""
    return f"day_{planned_day}".replace("-", "minus_")


def select_landmark_visits(
    samples: DataFrame,
    days: Sequence[int] = PLANNED_DAYS,
    window_days: int = VISIT_WINDOW,
) -> DataFrame:
    """Return one row per subject with a struct of percentages for each planned day, or null for a missed visit.

    Each planned day uses the nearest sample within ``window_days``, except day 0, which requires an exact match. Ties
    are broken by the earlier day, then by the lowest ``treatment_id``.
    """

    def build_day_filter(planned_day: int) -> str:
        return (
            f"day BETWEEN {planned_day - window_days} AND {planned_day + window_days}"
            if planned_day
            else "day = 0"
        )

    def build_visit_expr(planned_day: int) -> str:
        sort_key = f"struct(abs(day - ({planned_day})), day, treatment_id)"
        return f"min_by(struct({', '.join(POPULATIONS)}), {sort_key}) FILTER (WHERE {build_day_filter(planned_day)})"

    candidates = get_percentages_by_day(samples).filter(
        " OR ".join(map(build_day_filter, days))
    )
    return candidates.groupBy("subject_id").agg(
        *to_aliased_columns(
            **{get_visit_column_name(day): build_visit_expr(day) for day in days}
        )
    )


def build_visit_matrix(
    samples: DataFrame,
    days: Sequence[int] = PLANNED_DAYS,
    window_days: int = VISIT_WINDOW,
) -> DataFrame:
    """Reshape :func:`select_landmark_visits` to a row per subject and population, with a percentage per planned day."""
    visits = select_landmark_visits(samples, days, window_days)
    columns = [get_visit_column_name(day) for day in days]
    return stack_populations(
        visits,
        ["subject_id"],
        lambda name: {column: f"{column}.{name}" for column in columns},
    )


def compute_changes_from_baseline(
    visits: DataFrame, id_columns: Sequence[str], days: Sequence[int]
) -> DataFrame:
    """Compute each population's percentage-point change from day 0 to each attended visit in ``days``.

    ``visits`` is the output of :func:`select_landmark_visits`.
    """
    change_exprs = [
        {
            "day": f"{day}L",
            **{
                name: f"{get_visit_column_name(day)}.{name} - {get_visit_column_name(0)}.{name}"
                for name in POPULATIONS
            },
        }
        for day in days
    ]
    return emit_rows(visits, id_columns, change_exprs).dropna(subset=list(POPULATIONS))


def fit_linear_trends(samples: DataFrame) -> DataFrame:
    """Fit a least-squares regression of each percentage on day, per subject sampled on two or more days from day 0."""

    def build_trend_exprs(name: str) -> NamedExpressions:
        slope = f"try_divide(covar_pop(day, {name}), var_pop(day))"
        return {
            "n": "count(*)",
            "first_day": "min(day)",
            "last_day": "max(day)",
            "slope": slope,
            "intercept": f"avg({name}) - {slope} * avg(day)",
        }

    visits = get_percentages_by_day(samples).filter("day >= 0")
    return aggregate_populations(visits, ["subject_id"], build_trend_exprs).filter(
        "first_day < last_day"
    )
