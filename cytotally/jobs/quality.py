"""Data quality jobs for exports, the sample feed and the store."""

from pyspark.sql import DataFrame, SparkSession

from cytotally.plans import quality
from cytotally.plans.exports import clean_text
from cytotally.sources.tables import open_study, read_table


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per required column, the missing or invalid values that would stop the flat export from loading."""
    return quality.build_required_value_report(
        read_table(spark, data_dir, "cell_counts")
    )


def check_primary_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate message ids, and subject ids that a blind append of the export would duplicate."""
    incoming_ids = (
        clean_text(read_table(spark, data_dir, "cell_counts"))
        .select("subject_id")
        .dropna()
        .distinct()
    )
    return quality.build_duplicate_key_report(
        {
            "projects.subject_id": open_study(spark, data_dir)
            .projects.select("subject_id")
            .union(incoming_ids),
            "sample_feed.message_id": read_table(spark, data_dir, "sample_feed").select(
                "message_id"
            ),
        }
    )


def check_foreign_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report subject ids in ``patients``, ``treatments`` and ``sample_feed`` that have no match in ``projects``."""
    study = open_study(spark, data_dir)
    child_tables = {
        "patients": (study.patients, "patient_id"),
        "treatments": (study.treatments, "treatment_id"),
        "sample_feed": (read_table(spark, data_dir, "sample_feed"), "message_id"),
    }
    return quality.build_orphan_report(study.projects, child_tables)


def export_store_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which samples the flat export adds, changes or drops for the subjects that it covers."""
    return quality.classify_sample_changes(
        read_table(spark, data_dir, "cell_counts"),
        open_study(spark, data_dir).treatments,
    )


def export_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift between the flat export's percentages and the store's, which can reveal swapped count columns."""
    return quality.compute_drift(
        read_table(spark, data_dir, "cell_counts"),
        open_study(spark, data_dir).treatments,
    )


def subject_attribute_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find subjects whose later export rows conflict with their first row. Loading silently ignores these conflicts."""
    return quality.find_attribute_conflicts(read_table(spark, data_dir, "cell_counts"))


def repeated_sample_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate sample names and classify them as exact copies, reruns or shared across subjects."""
    return quality.find_duplicate_samples(open_study(spark, data_dir).treatments)


def linked_subjects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of subject ids linked by shared sample names; each may represent a single person."""
    return quality.find_connected_subjects(open_study(spark, data_dir).treatments)


def category_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find category spelling variants that exact-match cohort filters miss, with the most common spelling of each."""
    return quality.find_spelling_variants(open_study(spark, data_dir))


def project_quality_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per project, the samples and subjects that would distort or be excluded from the analyses."""
    return quality.build_quality_scorecard(open_study(spark, data_dir))
