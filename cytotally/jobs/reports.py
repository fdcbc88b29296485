"""Jobs that write reports and dashboard data."""

from pyspark.sql import DataFrame, SparkSession

from cytotally.jobs.locations import open_store, load_store_from_deliveries
from cytotally.plans import enrolment, loading, reports
from cytotally.plans.cohorts import MALES
from cytotally.plans.summary import summary_size
from cytotally.schema import PRIMARY_KEYS
from cytotally.sources.sinks import ReportFolder
from cytotally.sources.tables import Study, open_study, read_table
from cytotally.workspace import checkpoint


def report_export(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write all reports for a study, and return a listing of them."""
    folder = ReportFolder(spark, output)
    return reports.list_reports(
        folder, reports.export_reports(open_study(spark, data_dir), folder)
    )


def csv_to_report(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    store: str | None = None,
) -> DataFrame:
    """Load the delivered CSV exports, write every report from the new store, and return the saved comparison."""
    study = Study(load_store_from_deliveries(spark, data_dir, store).read)
    return reports.export_reports(study, ReportFolder(spark, output))[
        "response_comparison"
    ]


def report_republish(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    store: str | None = None,
) -> DataFrame:
    """Publish a study's reports, reload from the flat export, overwrite them, and compare old and new metrics."""
    folder = ReportFolder(spark, output)
    target = open_store(spark, store)

    def publish_and_snapshot(study: Study, value_column: str) -> DataFrame:
        metrics = reports.extract_report_metrics(reports.export_reports(study, folder))
        return checkpoint(metrics.withColumnRenamed("value", value_column))

    old_metrics = publish_and_snapshot(open_study(spark, data_dir), "old_value")
    loading.load_export(target, read_table(spark, data_dir, "cell_counts"))
    return old_metrics.join(
        publish_and_snapshot(Study(target.read), "new_value"),
        ["report", "item"],
        "full",
    )


def dashboard_figures(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the dashboard tables, and return the formatted headline metrics."""
    return reports.publish_dashboard(
        open_study(spark, data_dir), ReportFolder(spark, output)
    )


def summary_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows of the population summary without computing it."""
    return summary_size(open_study(spark, data_dir).treatments)


def table_as_csv(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    table: str = "patients",
) -> DataFrame:
    """Write a study table as CSV sorted by primary key, then read it back."""
    df = open_study(spark, data_dir).tables()[table]
    folder = ReportFolder(spark, output)
    folder.write_csv(table, df.orderBy(PRIMARY_KEYS[table]))
    return folder.read_csv(table, df.schema)


def diagnostics_as_text(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the cohort diagnostics as ``name=value`` lines, then read them back."""
    folder = ReportFolder(spark, output)
    folder.write_key_values(
        "cohort_diagnostics", enrolment.diagnostics(open_study(spark, data_dir), MALES)
    )
    return folder.read_lines("cohort_diagnostics").toDF("line")
