"""Distributions of population percentages by response: box plots, histograms and correlations.

``percentages`` has one row per sample, with a ``response`` of ``yes`` or ``no`` and a percentage per population.
"""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from cytotally.functions.categories import category_at, category_position
from cytotally.functions.composition import floor_percent
from cytotally.functions.sql import NamedExpressions, double, to_aliased_columns
from cytotally.operators.boxplot import (
    QUARTILES,
    find_outliers,
    box_fences,
    box_summary,
)
from cytotally.operators.joins import join_lookups
from cytotally.operators.ordering import mean_ranks
from cytotally.operators.quantiles import exact_quantiles
from cytotally.operators.reshape import (
    aggregate_to_rows,
    per_population,
    stack_populations,
    unpivot_by_position,
)
from cytotally.operators.sketches import build_partial_sketches
from cytotally.operators.trimming import trimming_limits
from cytotally.plans.cohorts import ALL_SUBJECTS, Cohort, cohort_percentages
from cytotally.plans.comparison import population_position, with_response_labels
from cytotally.plans.summary import summarize_samples
from cytotally.schema import POPULATIONS, RESPONSE_LABELS
from cytotally.sources.tables import Study
from cytotally.workspace import checkpoint, checkpoint_and_measure, stage

BOX_KEYS = ("population", "response")
POINT_COLUMNS = ("treatment_id", "sample")

# A KLL sketch (Karnin, Lang and Liberty, 2016) of this size has a rank error below 0.0004 with 99% confidence.
_SKETCH_SIZE = 8192


def box_position() -> Column:
    """Return a box's 1-based plot position: populations in declared order, with responders first within each."""
    labels = list(RESPONSE_LABELS.values())
    return (population_position() - 1) * len(labels) + category_position(
        "response", labels
    )


class BoxPlot:
    """Exact box plot statistics per population and response.

    ``method`` is the quartile method, ``linear`` or ``hazen``. Outliers are identified by ``point_columns``.
    The cohort is read several times, so its join is materialised once as ``percentages``.
    """

    def __init__(
        self,
        percentages: DataFrame,
        method: str = "linear",
        point_columns: Sequence[str] = (),
    ):
        self.percentages = stage(
            percentages.select(*point_columns, "response", *POPULATIONS), "cohort"
        ).rows
        self._point_columns = point_columns
        self._fences = checkpoint_and_measure(
            box_fences(self.percentages, ["response"], method)
        )

    def boxes(self) -> DataFrame:
        """Return each box's sample count, quartiles, whiskers and outlier count."""
        boxes = with_response_labels(
            box_summary(self.percentages, self._fences, ["response"])
        )
        return boxes.select(
            *BOX_KEYS, "n", *QUARTILES, "whisker_low", "whisker_high", "outlier_count"
        )

    def outliers(self) -> DataFrame:
        """Return the points outside the whiskers."""
        points = find_outliers(
            self.percentages,
            self._fences,
            ["response"],
            [*self._point_columns, "response"],
        )
        return with_response_labels(points).select(
            *self._point_columns, *BOX_KEYS, "percentage"
        )


def approximate_boxes(percentages: DataFrame) -> DataFrame:
    """Compute approximate quartiles and the exact ``n``, minimum and maximum, per project and overall, in one pass.

    Each value is added to one sketch. The overall rows (null ``project``) come from merging the per-project sketches.
    """
    group_keys = ["project", "response"]
    per_project = build_partial_sketches(
        percentages,
        group_keys,
        count("*").alias("n"),
        *per_population(lambda name: f"min({name})", "_min"),
        *per_population(lambda name: f"max({name})", "_max"),
        *per_population(lambda name: f"kll_sketch_agg_double({name}, {_SKETCH_SIZE})"),
    )
    with_totals = per_project.groupingSets([group_keys, ["response"]], *group_keys).agg(
        F.sum("n").alias("n"),
        *per_population(lambda name: f"min({name}_min)", "_min"),
        *per_population(lambda name: f"max({name}_max)", "_max"),
        *per_population(lambda name: f"kll_merge_agg_double({name}, {_SKETCH_SIZE})"),
    )

    def build_box_exprs(name: str) -> NamedExpressions:
        quartiles = {
            alias: f"kll_sketch_get_quantile_double({name}, {double(p)})"
            for alias, p in QUARTILES.items()
        }
        return {
            "n": "n",
            "minimum": f"{name}_min",
            **quartiles,
            "maximum": f"{name}_max",
        }

    return stack_populations(with_totals, group_keys, build_box_exprs)


def histogram(samples: DataFrame) -> DataFrame:
    """Compute counts and shares per population, response and 1% ``bin``, from sample rows with raw counts."""
    values = summarize_samples(samples, ["response"]).filter("total_count != 0")
    bins = values.groupBy(
        *BOX_KEYS, floor_percent("count", "total_count").alias("bin")
    ).agg(count("*").alias("n"))
    window = Window.partitionBy(*BOX_KEYS)
    total = F.sum("n").over(window)
    return bins.withColumns(
        {
            "share": bins.n / total,
            "cumulative_share": F.sum("n").over(window.orderBy("bin")) / total,
        }
    )


def _grouped_values(percentages: DataFrame, *id_columns: str) -> DataFrame:
    """Unpivot to ``group`` and ``value``. The group is the population's position, negated for non-responders."""
    unpivoted = unpivot_by_position(percentages, [*id_columns, "response"])
    return unpivoted.selectExpr(
        *id_columns, "IF(response = 'yes', position, -position) AS group", "value"
    )


_GROUP_RESPONSE = "IF(group > 0, 'yes', 'no') AS response"


def _pairwise_correlations(df: DataFrame, output_column: str) -> DataFrame:
    def build_pair_exprs(a: str, b: str) -> NamedExpressions:
        # For a constant column, ``corr`` would divide by zero or by floating-point rounding error.
        both_vary = f"min({a}) < max({a}) AND min({b}) < max({b})"
        correlation = f"IF({both_vary}, try_divide(covar_pop({a}, {b}), sqrt(var_pop({a}) * var_pop({b}))), NULL)"
        return {
            "population_a": f"'{a}'",
            "population_b": f"'{b}'",
            "n": "count(*)",
            output_column: correlation,
        }

    return aggregate_to_rows(
        df,
        ["response"],
        [build_pair_exprs(a, b) for a, b in combinations(POPULATIONS, 2)],
    )


def correlations(percentages: DataFrame) -> DataFrame:
    """Compute Pearson and Spearman correlations for each pair of populations, per response."""
    samples = checkpoint(percentages.select("treatment_id", "response", *POPULATIONS))
    ranked = mean_ranks(
        _grouped_values(samples, "treatment_id"),
        ["group"],
        "value",
        "treatment_id",
        "mean_rank",
    )
    # A sample's five ranks are in different partitions, so map-side aggregation would not reduce the shuffle.
    by_sample = (
        ranked.drop("value")
        .repartition("treatment_id")
        .groupBy("treatment_id", expr(_GROUP_RESPONSE))
    )
    ranks = by_sample.agg(
        *per_population(
            lambda name: f"max(mean_rank) FILTER (WHERE abs(group) = {POPULATIONS.index(name) + 1})"
        )
    )
    pearson = _pairwise_correlations(samples, "pearson")
    spearman = _pairwise_correlations(ranks, "spearman")
    return pearson.join(spearman, ["response", "population_a", "population_b", "n"])


def trimmed_means(percentages: DataFrame) -> DataFrame:
    """Compute mean and standard deviation per population and response after iteratively removing box plot outliers."""
    values = _grouped_values(checkpoint(percentages.select("response", *POPULATIONS)))
    with_limits = join_lookups(values, trimming_limits(values), on="group")
    agg_exprs = {
        "n_kept": "count(kept)",
        "n_removed": "count(*) - count(kept)",
        "rounds": "max(steps)",
        "mean": "avg(kept)",
        "std": "stddev_samp(kept)",
    }
    return (
        with_limits.selectExpr(
            "group",
            "steps",
            "IF(value BETWEEN keep_from AND keep_to, value, NULL) AS kept",
        )
        .groupBy("group")
        .agg(F.abs("group").alias("position"), *to_aliased_columns(**agg_exprs))
        .select(
            category_at("position", POPULATIONS).alias("population"),
            expr(_GROUP_RESPONSE),
            *agg_exprs,
        )
    )


def find_out_of_range(
    study: Study, control: str = "healthy", low: float = 0.025, high: float = 0.975
) -> DataFrame:
    """Find non-control percentages outside the reference range of the ``control`` condition, per sample type."""
    group_keys = ["sample_type"]
    controls = checkpoint(
        cohort_percentages(study, Cohort(control), []).select(*group_keys, *POPULATIONS)
    )
    ranges = checkpoint_and_measure(
        exact_quantiles(controls, group_keys, POPULATIONS, {"low": low, "high": high})
    )
    non_controls = cohort_percentages(study, ALL_SUBJECTS, ["condition"]).filter(
        col("condition") != control
    )
    return find_outliers(
        non_controls, ranges, group_keys, ["treatment_id", "subject_id", *group_keys]
    ).select(
        "treatment_id",
        "population",
        "subject_id",
        "sample_type",
        "percentage",
        *to_aliased_columns(
            range_low="low",
            range_high="high",
            flag="IF(percentage < low, 'low', 'high')",
        ),
    )
