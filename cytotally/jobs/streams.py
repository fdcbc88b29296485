"""Streaming jobs that process all available input and return the current result.

When rerun with the same ``output``, each job resumes from its checkpoint and reads only new input.
"""

from pyspark.sql import DataFrame, SparkSession

from cytotally.schema import SUBJECT_ATTRIBUTES
from cytotally.sources.deliveries import restore_deliveries
from cytotally.sources.tables import open_study, read_table
from cytotally.streaming import monitors, results
from cytotally.streaming.file_load import build_file_load_job
from cytotally.streaming.runner import read_feed
from cytotally.workspace import make_scratch_path


def _read_sample_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_feed(spark, f"{data_dir}/sample_feed.parquet")


def _resolve_output_path(spark: SparkSession, output: str | None) -> str:
    return output or make_scratch_path(spark, "stream")


def stream_file_load(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally load CSV exports into a store and return one row per stored subject."""
    output_path = _resolve_output_path(spark, output)
    landing_dir = restore_deliveries(
        read_table(spark, data_dir, "count_files"), f"{output_path}/landing"
    )
    subjects = build_file_load_job(landing_dir, output_path).catch_up()
    return subjects.select(
        "subject_id", *SUBJECT_ATTRIBUTES, "first_file_id", "sample_count", "cell_total"
    )


def stream_upsert_recounts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert incoming results and recounts, keeping the latest measurement per sample."""
    treatments = open_study(spark, data_dir).treatments
    return results.build_current_measurements_job(
        _read_sample_feed(spark, data_dir),
        treatments,
        _resolve_output_path(spark, output),
    ).catch_up()


def stream_population_summary(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish each sample's population percentages as its result arrives."""
    return results.build_sample_summary_job(
        _read_sample_feed(spark, data_dir), _resolve_output_path(spark, output)
    ).catch_up()


def stream_outlier_alerts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Emit an alert when an incoming result falls outside the box-plot fences of the stored samples."""
    treatments = open_study(spark, data_dir).treatments
    return results.build_outlier_alert_job(
        _read_sample_feed(spark, data_dir),
        treatments,
        _resolve_output_path(spark, output),
    ).catch_up()


def stream_subject_progress(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Track each subject's latest and baseline percentages, even when the baseline arrives out of order."""
    return results.build_subject_progress_job(
        _read_sample_feed(spark, data_dir), _resolve_output_path(spark, output)
    ).catch_up()


def stream_response_comparison(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally update the responder comparison as results arrive."""
    patients = open_study(spark, data_dir).patients
    return monitors.response_comparison(
        _read_sample_feed(spark, data_dir),
        patients,
        _resolve_output_path(spark, output),
    ).catch_up()


def stream_baseline_breakdown(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain running counts of baseline samples and distinct subjects per project, response and sex."""
    study = open_study(spark, data_dir)
    return monitors.build_baseline_enrolment_job(
        _read_sample_feed(spark, data_dir), study, _resolve_output_path(spark, output)
    ).catch_up()


def stream_daily_intake(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count results per measurement date and project, including how many are late, incomplete or have a zero total."""
    projects = open_study(spark, data_dir).projects
    return monitors.build_daily_intake_job(
        _read_sample_feed(spark, data_dir),
        projects,
        _resolve_output_path(spark, output),
    ).catch_up()
