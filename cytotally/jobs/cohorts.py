"""Jobs for cohort selection and enrolment counts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnull

from cytotally.functions.categories import is_in, recode
from cytotally.plans import enrolment
from cytotally.plans.cohorts import (
    BASELINE,
    ALL_SUBJECTS,
    MALE_RESPONDERS,
    MALES,
    RESPONSE,
    Cohort,
    cohort_samples,
)
from cytotally.plans.reports import (
    B_CELL_REPORT,
    build_breakdown_reports,
    write_csv_reports,
)
from cytotally.plans.saved_cohorts import SavedCohorts
from cytotally.schema import PATIENT_ATTRIBUTES, RESPONSE_LABELS, SCHEMAS
from cytotally.sources.sinks import ReportFolder
from cytotally.sources.tables import open_study, read_table
from cytotally.workspace import checkpoint


def _load_cohort_cells(spark: SparkSession, data_dir: str, cohort: Cohort) -> DataFrame:
    return enrolment.cohort_cells(open_study(spark, data_dir), cohort)


def _load_saved_cohorts(spark: SparkSession, data_dir: str) -> SavedCohorts:
    return SavedCohorts(
        open_study(spark, data_dir), read_table(spark, data_dir, "saved_cohorts")
    )


def cohort_members(
    spark: SparkSession, data_dir: str, cohort: Cohort = RESPONSE
) -> DataFrame:
    """Return the stored samples that match all cohort criteria, joined with patient attributes."""
    samples_df = cohort_samples(open_study(spark, data_dir), cohort, PATIENT_ATTRIBUTES)
    return samples_df.select(*SCHEMAS["treatments"].names, *PATIENT_ATTRIBUTES)


def samples_with_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join the stored samples with patient attributes."""
    return cohort_members(spark, data_dir, ALL_SUBJECTS)


def patients_without_clear_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the patients excluded from the responder comparison because their response is neither yes nor no."""
    return open_study(spark, data_dir).patients.filter(
        isnull("response") | ~is_in("response", RESPONSE_LABELS)
    )


def strict_response_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each patient as responder or non-responder; any other response gets a null label."""
    label = recode("response", RESPONSE_LABELS)
    return open_study(spark, data_dir).patients.select(
        "patient_id", "response", label.alias("label")
    )


def display_response_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each patient as responder or non-responder; any other response is passed through unchanged."""
    label = recode("response", RESPONSE_LABELS, keep_others=True)
    return open_study(spark, data_dir).patients.select(
        "patient_id", "response", label.alias("label")
    )


def baseline_cohort(
    spark: SparkSession, data_dir: str, cohort: Cohort = BASELINE
) -> DataFrame:
    """Return the baseline samples of treated melanoma patients with project, response and sex."""
    attributes = list(enrolment.BREAKDOWNS)
    return cohort_samples(open_study(spark, data_dir), cohort, attributes).select(
        "sample", "subject_id", *attributes
    )


def baseline_total(
    spark: SparkSession, data_dir: str, cohort: Cohort = BASELINE
) -> DataFrame:
    """Count the baseline cohort's samples."""
    return enrolment.total_samples(_load_cohort_cells(spark, data_dir, cohort))


def baseline_by_project(
    spark: SparkSession, data_dir: str, cohort: Cohort = BASELINE
) -> DataFrame:
    """Count the baseline cohort's samples per project."""
    return enrolment.breakdown_by(
        _load_cohort_cells(spark, data_dir, cohort), "project"
    )


def baseline_by_response(
    spark: SparkSession, data_dir: str, cohort: Cohort = BASELINE
) -> DataFrame:
    """Count the baseline cohort's distinct subjects per stored response."""
    return enrolment.breakdown_by(
        _load_cohort_cells(spark, data_dir, cohort), "response"
    )


def baseline_by_sex(
    spark: SparkSession, data_dir: str, cohort: Cohort = BASELINE
) -> DataFrame:
    """Count the baseline cohort's distinct subjects per sex."""
    return enrolment.breakdown_by(_load_cohort_cells(spark, data_dir, cohort), "sex")


def baseline_breakdown(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cohort: Cohort = BASELINE,
) -> DataFrame:
    """Write the three baseline breakdowns as CSV and return their union with the cohort total."""
    cells_df = checkpoint(_load_cohort_cells(spark, data_dir, cohort))
    write_csv_reports(ReportFolder(spark, output), build_breakdown_reports(cells_df))
    return enrolment.stacked_breakdown(cells_df)


def baseline_crosstab(
    spark: SparkSession, data_dir: str, cohort: Cohort = BASELINE
) -> DataFrame:
    """Cross-tabulate the baseline cohort by project, response and sex, including all subtotals."""
    return enrolment.crosstab(_load_cohort_cells(spark, data_dir, cohort))


def baseline_attrition(
    spark: SparkSession, data_dir: str, cohort: Cohort = BASELINE
) -> DataFrame:
    """Count the samples and subjects remaining after each inclusion criterion of the baseline cohort."""
    return enrolment.attrition(open_study(spark, data_dir), cohort)


def cohort_mean(
    spark: SparkSession,
    data_dir: str,
    cohort: Cohort = MALE_RESPONDERS,
    population: str = "b_cell",
) -> DataFrame:
    """Compute one population's mean raw count over a cohort, rounded to two decimal places."""
    return enrolment.mean_count(open_study(spark, data_dir), cohort, population)


def male_responder_b_cells(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute the mean raw B-cell count of male melanoma responders at baseline and write it as text."""
    mean_df = checkpoint(cohort_mean(spark, data_dir))
    ReportFolder(spark, output).write_key_values(B_CELL_REPORT, mean_df)
    return mean_df


def cohort_diagnostics(
    spark: SparkSession, data_dir: str, cohort: Cohort = MALES
) -> DataFrame:
    """Count the baseline samples of male melanoma patients that lack a B-cell count or a usable response."""
    return enrolment.diagnostics(open_study(spark, data_dir), cohort)


def arm_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize size, age, sex and response rate per project and treatment arm."""
    return enrolment.demographics(open_study(spark, data_dir))


def visit_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute subject retention over time, since differential dropout biases pooled comparisons."""
    return enrolment.retention(open_study(spark, data_dir))


def distinct_counts_approx(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write mergeable sketches per project and sample type, and estimate distinct subject and sample counts."""
    folder = ReportFolder(spark, output)
    folder.write_parquet(
        "distinct_sketches", enrolment.distinct_sketches(open_study(spark, data_dir))
    )
    return enrolment.combine_sketches(folder.read_parquet("distinct_sketches"))


def saved_cohort_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the size, mean raw counts and mean percentages of every saved cohort."""
    return _load_saved_cohorts(spark, data_dir).means()


def saved_cohort_largest_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the population whose mean differs most between responders and non-responders in each saved cohort."""
    return _load_saved_cohorts(spark, data_dir).largest_gaps()


def saved_cohort_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the samples and subjects shared by saved cohorts, so their findings are not treated as independent."""
    return _load_saved_cohorts(spark, data_dir).overlaps()
