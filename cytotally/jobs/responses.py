"""Descriptive statistics jobs that compare responders with non-responders."""

from pyspark.sql import DataFrame, SparkSession

from cytotally.operators.reshape import to_percentages
from cytotally.plans import comparison, distribution
from cytotally.plans.cohorts import (
    ALL_SUBJECTS,
    RESPONSE,
    Cohort,
    cohort_percentages,
    cohort_samples,
)
from cytotally.schema import DAY
from cytotally.sources.sinks import ReportFolder
from cytotally.sources.tables import open_study
from cytotally.workspace import checkpoint


def _load_percentages(
    spark: SparkSession, data_dir: str, cohort: Cohort, keep_empty: bool = False
) -> DataFrame:
    samples = cohort_samples(open_study(spark, data_dir), cohort.with_clear_response())
    return to_percentages(samples, keep_empty=keep_empty)


def response_frequencies(
    spark: SparkSession, data_dir: str, cohort: Cohort = RESPONSE
) -> DataFrame:
    """Return the cohort's per-sample percentages by population name, labelled responder or non-responder."""
    return comparison.labelled_frequencies(
        _load_percentages(spark, data_dir, cohort, keep_empty=True)
    )


def response_comparison(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cohort: Cohort = RESPONSE,
) -> DataFrame:
    """Compare each population's mean and standard deviation between response groups and write the result as CSV."""
    comparison_df = checkpoint(
        comparison.comparison_table(_load_percentages(spark, data_dir, cohort))
    )
    ReportFolder(spark, output).write_csv("response_comparison", comparison_df)
    return comparison_df


def response_comparison_by_day(
    spark: SparkSession, data_dir: str, cohort: Cohort = RESPONSE
) -> DataFrame:
    """Compare responders with non-responders for each day, where day 0 is the baseline."""
    visits = _load_percentages(
        spark, data_dir, cohort, keep_empty=True
    ).withColumnRenamed(DAY, "day")
    return comparison.compare_responses(visits, ["day"])


def rounded_gaps(
    spark: SparkSession, data_dir: str, cohort: Cohort = RESPONSE
) -> DataFrame:
    """Return each population's signed and absolute mean difference between response groups, to two decimals."""
    return comparison.compare_responses(
        _load_percentages(spark, data_dir, cohort)
    ).selectExpr(
        "population",
        "round(mean_difference, 2) AS gap",
        "round(abs(mean_difference), 2) AS absolute_gap",
    )


def largest_mean_gap(
    spark: SparkSession, data_dir: str, cohort: Cohort = RESPONSE
) -> DataFrame:
    """Find the population whose mean percentage differs most between responders and non-responders."""
    return comparison.largest_gap(
        comparison.comparison_table(_load_percentages(spark, data_dir, cohort))
    )


def group_mean_std(
    spark: SparkSession, data_dir: str, cohort: Cohort = ALL_SUBJECTS
) -> DataFrame:
    """Summarise each population's percentage by condition, treatment, sample type and response."""
    percentages = cohort_percentages(
        open_study(spark, data_dir), cohort, ["condition", "treatment", "response"]
    )
    return comparison.describe_groups(
        percentages, ["condition", "treatment", "sample_type", "response"]
    )


def box_stats(
    spark: SparkSession, data_dir: str, cohort: Cohort = RESPONSE
) -> DataFrame:
    """Compute exact box-plot statistics per population and response, with linearly interpolated quartiles."""
    return distribution.BoxPlot(_load_percentages(spark, data_dir, cohort)).boxes()


def box_stats_hazen(
    spark: SparkSession, data_dir: str, cohort: Cohort = RESPONSE
) -> DataFrame:
    """Compute exact box-plot statistics and box positions, using Hazen quartiles to match the dashboard."""
    boxes = distribution.BoxPlot(
        _load_percentages(spark, data_dir, cohort), "hazen"
    ).boxes()
    return boxes.select(
        *boxes.columns[:2],
        distribution.box_position().alias("position"),
        *boxes.columns[2:]
    )


def box_outliers(
    spark: SparkSession, data_dir: str, cohort: Cohort = RESPONSE
) -> DataFrame:
    """Return the sample percentages that fall outside the box-plot whiskers."""
    return distribution.BoxPlot(
        _load_percentages(spark, data_dir, cohort), "linear", distribution.POINT_COLUMNS
    ).outliers()


def box_stats_approx(
    spark: SparkSession, data_dir: str, cohort: Cohort = RESPONSE
) -> DataFrame:
    """Estimate quartiles per project and overall in a single pass, with a rank error of 0.001."""
    percentages = cohort_percentages(
        open_study(spark, data_dir), cohort, ["response", "project"]
    )
    return distribution.approximate_boxes(percentages)


def percentage_histogram(
    spark: SparkSession, data_dir: str, cohort: Cohort = RESPONSE
) -> DataFrame:
    """Bin each population's percentages by response. The result is small enough to plot for any input size."""
    return distribution.histogram(cohort_samples(open_study(spark, data_dir), cohort))


def population_correlations(
    spark: SparkSession, data_dir: str, cohort: Cohort = RESPONSE
) -> DataFrame:
    """Compute pairwise correlations between populations within each response group."""
    return distribution.correlations(_load_percentages(spark, data_dir, cohort))


def trimmed_response_means(
    spark: SparkSession, data_dir: str, cohort: Cohort = RESPONSE
) -> DataFrame:
    """Compute response group means after iteratively removing box-plot outliers until none remain."""
    return distribution.trimmed_means(_load_percentages(spark, data_dir, cohort))


def healthy_range_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag patients' percentages outside the central 95% range of healthy subjects."""
    return distribution.find_out_of_range(open_study(spark, data_dir))
