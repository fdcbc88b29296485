"""Standard reports and dashboard tables. Shared inputs are computed once and writes run concurrently."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from cytotally.functions.categories import recode
from cytotally.functions.formatting import two_decimals, with_thousands
from cytotally.operators.reshape import union_all
from cytotally.plans import enrolment
from cytotally.plans.cohorts import (
    BASELINE,
    MALE_RESPONDERS,
    RESPONSE,
    cohort_percentages,
)
from cytotally.plans.comparison import comparison_table, format_comparison, largest_gap
from cytotally.plans.distribution import POINT_COLUMNS, BoxPlot, box_position
from cytotally.plans.summary import sorted_summary, summary_size
from cytotally.schema import RESPONSE_LABELS
from cytotally.session import run_concurrently
from cytotally.sources.sinks import ReportFolder
from cytotally.sources.tables import Study
from cytotally.workspace import checkpoint

B_CELL_REPORT = "bonus_avg_b_cell"

Reports = dict[str, DataFrame]


def write_csv_reports(folder: ReportFolder, reports: Mapping[str, DataFrame]) -> None:
    """Write several CSV reports concurrently."""
    run_concurrently(
        folder.spark,
        *(partial(folder.write_csv, name, df) for name, df in reports.items()),
    )


def build_breakdown_reports(cohort_counts: DataFrame) -> Reports:
    """Build the three baseline breakdowns, keyed by report name. Each is small, so it is coalesced to one file."""
    return {
        f"baseline_by_{dimension}": enrolment.breakdown_by(cohort_counts, dimension)
        .coalesce(1)
        .sortWithinPartitions(dimension)
        for dimension in enrolment.BREAKDOWNS
    }


def _build_box_plot_reports(plot: BoxPlot) -> Reports:
    return {
        "box_stats": plot.boxes().coalesce(1).sortWithinPartitions(box_position()),
        "box_outliers": plot.outliers().orderBy(box_position(), "treatment_id"),
    }


def export_reports(study: Study, folder: ReportFolder) -> Reports:
    """Write the eight standard reports, then read them back and return them keyed by name."""

    def write_and_read_back(reports: Reports) -> Reports:
        write_csv_reports(folder, reports)
        return {name: folder.read_csv(name, df.schema) for name, df in reports.items()}

    def write_summary() -> Reports:
        return write_and_read_back(
            {"population_summary": sorted_summary(study.treatments)}
        )

    def write_baseline() -> Reports:
        return write_and_read_back(
            build_breakdown_reports(checkpoint(enrolment.cohort_cells(study, BASELINE)))
        )

    def write_b_cell_mean() -> Reports:
        folder.write_key_values(
            B_CELL_REPORT, enrolment.mean_count(study, MALE_RESPONDERS)
        )
        return {B_CELL_REPORT: folder.read_lines(B_CELL_REPORT)}

    def write_response_reports() -> Reports:
        plot = BoxPlot(cohort_percentages(study, RESPONSE), "linear", POINT_COLUMNS)
        return write_and_read_back(
            {
                "response_comparison": comparison_table(plot.percentages),
                **_build_box_plot_reports(plot),
            }
        )

    sections = run_concurrently(
        folder.spark,
        write_response_reports,
        write_baseline,
        write_b_cell_mean,
        write_summary,
    )
    return {name: df for section in sections for name, df in section.items()}


def list_reports(folder: ReportFolder, reports: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per ``report`` with its ``path`` and ``row_count``."""
    entries = (
        df.select(lit(name), lit(folder.path(name)), count("*"))
        for name, df in reports.items()
    )
    return union_all(entry.toDF("report", "path", "row_count") for entry in entries)


def extract_report_metrics(reports: Mapping[str, DataFrame]) -> DataFrame:
    """Return standard report metrics as ``report``, ``item`` and ``value``. Long reports give only a row count."""

    def select_metrics(name: str, df: DataFrame) -> DataFrame:
        if name == B_CELL_REPORT:
            return df.selectExpr(
                "split_part(value, '=', 1)", "nullif(split_part(value, '=', 2), '')"
            )
        if name.startswith("baseline_by_") or name == "response_comparison":
            return df.select(df.columns[0], df.columns[-1])
        return df.select(lit("rows"), count("*"))

    metrics = {
        name: select_metrics(name, df).toDF("item", "value")
        for name, df in reports.items()
    }
    value = col("value").cast("double")
    return union_all(
        df.select(lit(name).alias("report"), "item", value)
        for name, df in metrics.items()
    )


def publish_dashboard(study: Study, folder: ReportFolder) -> DataFrame:
    """Write the dashboard tables formatted for display, then write and return one row of ``headline`` metrics.

    Each section writes its tables and returns at most one row of its own metrics.
    """

    def write_summary() -> DataFrame:
        folder.write_csv("population_summary", sorted_summary(study.treatments))
        return summary_size(study.treatments).select(
            with_thousands("row_count").alias("summary_rows")
        )

    def write_baseline() -> DataFrame:
        cohort_counts = checkpoint(enrolment.cohort_cells(study, BASELINE))
        tables = build_breakdown_reports(cohort_counts)
        labels = recode("response", RESPONSE_LABELS, keep_others=True)
        tables["baseline_by_response"] = tables["baseline_by_response"].withColumn(
            "response", labels
        )
        write_csv_reports(folder, tables)
        return enrolment.total_samples(cohort_counts).toDF("baseline_samples")

    def write_response_reports() -> DataFrame:
        plot = BoxPlot(cohort_percentages(study, RESPONSE), "hazen", POINT_COLUMNS)
        comparison = checkpoint(comparison_table(plot.percentages))
        write_csv_reports(
            folder,
            {
                "response_comparison": format_comparison(comparison),
                **_build_box_plot_reports(plot),
            },
        )
        difference = two_decimals("mean_difference", signed=True)
        return (
            largest_gap(comparison)
            .select("population", difference)
            .toDF("gap_population", "gap")
        )

    def compute_b_cell_mean() -> DataFrame:
        mean = checkpoint(enrolment.mean_count(study, MALE_RESPONDERS))
        return mean.select(two_decimals("avg_b_cell"), "sample_count").toDF(
            "avg_b_cell", "b_cell_samples"
        )

    metrics = union_all(
        run_concurrently(
            folder.spark,
            write_summary,
            write_baseline,
            write_response_reports,
            compute_b_cell_mean,
        ),
        fill_missing=True,
    )
    headline = checkpoint(
        metrics.select(*(F.max(name).alias(name) for name in metrics.columns))
    )
    folder.write_csv("headline", headline)
    return headline
