"""Statistical inference jobs for differences between responders and non-responders."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cytotally.models import bootstrap, imputation, mixed, permutation
from cytotally.operators.dedup import keep_first
from cytotally.operators.reshape import to_percentages
from cytotally.plans import benefit, significance
from cytotally.plans.cohorts import (
    BASELINE_RESPONSE,
    RESPONSE,
    Cohort,
    cohort_percentages,
    subject_profiles,
    with_cohort_attributes,
)
from cytotally.plans.longitudinal import (
    PLANNED_DAYS,
    select_landmark_visits,
    compute_changes_from_baseline,
)
from cytotally.schema import POPULATIONS
from cytotally.sources.tables import open_study


def _load_subject_profiles(
    spark: SparkSession, data_dir: str, cohort: Cohort, *attributes: str
) -> DataFrame:
    return subject_profiles(
        open_study(spark, data_dir),
        cohort.with_clear_response(),
        ["response", *attributes],
    )


def _load_visits(
    spark: SparkSession, data_dir: str, cohort: Cohort, days: Sequence[int]
) -> DataFrame:
    study = open_study(spark, data_dir)
    visits_df = select_landmark_visits(
        study.treatments.filter(cohort.sample_test()), days
    )
    return with_cohort_attributes(visits_df, study, cohort.with_clear_response())


def _load_first_samples(
    spark: SparkSession, data_dir: str, cohort: Cohort, *attributes: str
) -> DataFrame:
    study = open_study(spark, data_dir)
    samples_df = to_percentages(study.treatments.filter(cohort.sample_test()))
    first_samples_df = keep_first(
        samples_df.select("subject_id", "treatment_id", *POPULATIONS),
        ["subject_id"],
        ["treatment_id"],
    )
    return with_cohort_attributes(
        first_samples_df, study, cohort.with_clear_response(), ["response", *attributes]
    )


def subject_welch_test(
    spark: SparkSession, data_dir: str, cohort: Cohort = RESPONSE
) -> DataFrame:
    """Run Welch's t-test between response groups for each population, with one observation per subject."""
    return significance.welch_test(_load_subject_profiles(spark, data_dir, cohort))


def visit_change_test(
    spark: SparkSession,
    data_dir: str,
    cohort: Cohort = RESPONSE,
    days: Sequence[int] = PLANNED_DAYS[1:],
) -> DataFrame:
    """Test whether change from baseline differs between responders and non-responders at each planned visit."""
    changes_df = compute_changes_from_baseline(
        _load_visits(spark, data_dir, cohort, [0, *days]), ["response"], days
    )
    return significance.welch_test(changes_df, ["day"])


def response_rank_test(
    spark: SparkSession, data_dir: str, cohort: Cohort = RESPONSE
) -> DataFrame:
    """Compare sample percentages between response groups with a rank test, which is robust to outliers."""
    return significance.rank_test(
        cohort_percentages(open_study(spark, data_dir), cohort.with_clear_response())
    )


def project_gap_screen(
    spark: SparkSession, data_dir: str, cohort: Cohort = RESPONSE
) -> DataFrame:
    """Test for a response group difference per project and population, controlling the false discovery rate."""
    return significance.screen_projects(
        _load_subject_profiles(spark, data_dir, cohort, "project")
    )


def pooled_project_gap(
    spark: SparkSession, data_dir: str, cohort: Cohort = RESPONSE
) -> DataFrame:
    """Pool the within-project mean differences into one estimate and measure between-project heterogeneity."""
    return significance.pool_project_effects(
        _load_subject_profiles(spark, data_dir, cohort, "project")
    )


def baseline_marker_cutoffs(
    spark: SparkSession, data_dir: str, cohort: Cohort = BASELINE_RESPONSE
) -> DataFrame:
    """Find the cutoff per population that best predicts response, using each subject's first baseline sample."""
    return significance.find_optimal_cutoffs(
        _load_first_samples(spark, data_dir, cohort)
    )


def drug_benefit_by_marker(
    spark: SparkSession,
    data_dir: str,
    cohort: Cohort = BASELINE_RESPONSE,
    control: str = "placebo",
) -> DataFrame:
    """Compare response rates between the treatment and control arms by baseline quartile of each population."""
    subjects_df = _load_first_samples(
        spark, data_dir, replace(cohort, treatment=None), "treatment"
    )
    arm_subjects_df = subjects_df.filter(
        col("treatment").isin(cohort.treatment, control)
    )
    return benefit.benefit_by_quartile(
        arm_subjects_df.withColumn("on_drug", col("treatment") == cohort.treatment)
    )


def gap_bootstrap_interval(
    spark: SparkSession, data_dir: str, cohort: Cohort = RESPONSE, resamples: int = 1000
) -> DataFrame:
    """Compute a 95% bootstrap confidence interval for each population's mean difference by resampling subjects."""
    return bootstrap.bootstrap_gaps(
        _load_subject_profiles(spark, data_dir, cohort), resamples
    )


def gap_permutation_test(
    spark: SparkSession, data_dir: str, cohort: Cohort = RESPONSE, shuffles: int = 1000
) -> DataFrame:
    """Run a permutation test on the largest mean difference, adjusting for its selection from five populations."""
    return permutation.permutation_test(
        _load_subject_profiles(spark, data_dir, cohort), shuffles
    )


def response_mixed_model(
    spark: SparkSession, data_dir: str, cohort: Cohort = RESPONSE
) -> DataFrame:
    """Estimate the response group difference and its change over time with a repeated-measures mixed model."""
    return mixed.fit_mixed_model(open_study(spark, data_dir), cohort)


def imputed_visit_comparison(
    spark: SparkSession,
    data_dir: str,
    cohort: Cohort = RESPONSE,
    days: Sequence[int] = PLANNED_DAYS,
    imputations: int = 20,
) -> DataFrame:
    """Compare response groups at planned visits, imputing missing samples to avoid dropout bias."""
    return imputation.compare_imputed(
        _load_visits(spark, data_dir, cohort, days), days, imputations
    )
