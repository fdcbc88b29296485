"""Load immune-cell counts, analyse cohorts and write reports."""

import argparse
import inspect
import json
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from cytotally.jobs import (
    cohorts,
    inference,
    learning,
    loading,
    quality,
    reports,
    responses,
    samples,
    streams,
)
from cytotally.plans import updates
from cytotally.plans.cohorts import RESPONSE, Cohort, cohort_percentages
from cytotally.plans.comparison import comparison_table, format_comparison, largest_gap
from cytotally.plans.delivery import Delivery, DeliveryRefused, read_flat_export
from cytotally.plans.loading import ensure_loaded, table_sizes
from cytotally.session import create_session
from cytotally.sources.csv_exports import ExportFolder
from cytotally.sources.sinks import ReportFolder
from cytotally.sources.store import Tables, TableStore
from cytotally.sources.tables import open_study
from cytotally.streaming.file_load import build_file_load_job
from cytotally.workspace import checkpoint, create_local_table

# Every public function of the job modules, by name.
JOBS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (
        loading,
        quality,
        samples,
        cohorts,
        responses,
        inference,
        learning,
        reports,
        streams,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}

_ARGUMENT_HELP = {
    "exports": "a CSV export, or a folder of them",
    "store": "the location of the store",
    "output": "the folder for the reports",
    "location": "a store or a folder of reports",
    "statement": "a Spark SQL statement",
}


def load(
    spark: SparkSession, exports: str, store: str, strict: bool, if_absent: bool = False
) -> Tables:
    """Load CSV exports into a store, replacing what it holds. If none is sound, fail and leave it as it is."""

    def replace(target: TableStore) -> None:
        Delivery(ExportFolder(spark, exports)).load(target, strict)

    target = TableStore(spark, store)
    if if_absent:
        ensure_loaded(target, replace)
    else:
        replace(target)
    return {
        "tables": table_sizes(target),
        "rejected_files": target.read("rejected_files", "file_name string"),
    }


def append(spark: SparkSession, exports: str, store: str) -> Tables:
    """Add the good rows of CSV exports to a store, and quarantine the others."""
    target = TableStore(spark, store)
    updates.append(target, read_flat_export(ExportFolder(spark, exports)))
    return {"tables": table_sizes(target), "quarantine": target.read("quarantine")}


def merge(spark: SparkSession, exports: str, store: str) -> Tables:
    """Merge corrected CSV exports into a store: update what it has, insert what is new, quarantine bad rows."""
    target = TableStore(spark, store)
    updates.merge(target, read_flat_export(ExportFolder(spark, exports)))
    return {"tables": table_sizes(target), "quarantine": target.read("quarantine")}


def report(spark: SparkSession, store: str, output: str) -> Tables:
    """Write the standard reports from a store."""
    return {"reports": reports.report_export(spark, store, output)}


def run(
    spark: SparkSession, exports: str, store: str, output: str, strict: bool
) -> Tables:
    """Load CSV exports into a store, then write the standard reports."""
    return {**load(spark, exports, store, strict), **report(spark, store, output)}


def dashboard(spark: SparkSession, store: str, output: str) -> Tables:
    """Write the dashboard's tables from a store, and print its headline figures."""
    return {"headline": reports.dashboard_figures(spark, store, output)}


def findings(spark: SparkSession, store: str) -> Tables:
    """Print a store's responder comparison, baseline breakdown and B-cell mean."""
    comparison = checkpoint(
        comparison_table(cohort_percentages(open_study(spark, store), RESPONSE))
    )
    return {
        "response_comparison": format_comparison(comparison),
        "largest_gap": format_comparison(largest_gap(comparison)),
        "baseline_breakdown": cohorts.baseline_breakdown(spark, store)
        .orderBy("dimension", "value")
        .drop("value"),
        "male_responder_b_cells": cohorts.cohort_mean(spark, store),
    }


def sql(spark: SparkSession, store: str, statement: str) -> Tables:
    """Run Spark SQL over a store's projects, patients and treatments, or their join, flat_samples."""
    return {"result": loading.store_sql_extract(spark, store, statement)}


def watch(spark: SparkSession, exports: str, store: str, every: str | None) -> Tables:
    """Load the CSV exports that have landed in a folder since the last time."""
    loader = build_file_load_job(ExportFolder(spark, exports), store)
    return {
        "subjects": loader.run(processingTime=every) if every else loader.catch_up()
    }


def compact(spark: SparkSession, store: str) -> Tables:
    """Rewrite the tables that many small updates have scattered, and list the folders that this leaves unused."""
    TableStore(spark, store).compact()
    return unused(spark, store)


def unused(spark: SparkSession, location: str) -> Tables:
    """List the folders of a store, or the editions of reports, that are replaced or unfinished."""
    folders = (
        TableStore(spark, location).unused_folders()
        + ReportFolder(spark, location).unused_folders()
    )
    return {"unused_folders": create_local_table(spark, zip(folders), "folder string")}


def job(spark: SparkSession, name: str, data: str, options: dict) -> Tables:
    """Run any job by name."""
    if "cohort" in options:
        options = {**options, "cohort": Cohort(**options["cohort"])}
    return {name: JOBS[name](spark, data, **options)}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="cytotally", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(command: Callable[..., Tables], *arguments: str) -> argparse.ArgumentParser:
        added = commands.add_parser(
            command.__name__, help=command.__doc__, description=command.__doc__
        )
        added.set_defaults(command=command)
        for name in arguments:
            added.add_argument(name, help=_ARGUMENT_HELP[name])
        added.add_argument(
            "--rows", type=int, default=50, help="how many rows of each result to print"
        )
        added.add_argument(
            "--save", metavar="FOLDER", help="write whole results there as CSV instead"
        )
        return added

    loads = add(load, "exports", "store"), add(run, "exports", "store", "output")
    for full_load in loads:
        full_load.add_argument(
            "--strict", action="store_true", help="load nothing if any file is rejected"
        )
    loads[0].add_argument(
        "--if-absent", action="store_true", help="leave a complete store alone"
    )
    add(append, "exports", "store")
    add(merge, "exports", "store")
    add(report, "store", "output")
    add(dashboard, "store", "output")
    add(findings, "store")
    add(sql, "store", "statement")
    add(watch, "exports", "store").add_argument(
        "--every", metavar="INTERVAL", help="keep running, as in '1 minute'"
    )
    add(compact, "store")
    add(unused, "location")

    any_job = add(job)
    any_job.add_argument(
        "name", choices=JOBS, metavar="name", help="one of the jobs listed below"
    )
    any_job.add_argument("data", help="a store, or a folder of <table>.parquet inputs")
    any_job.add_argument(
        "--options",
        type=json.loads,
        default={},
        help="the job's other arguments, as a JSON object",
    )
    any_job.formatter_class = argparse.RawDescriptionHelpFormatter
    any_job.epilog = "\n".join(
        f"{name}\n    {function.__doc__}" for name, function in JOBS.items()
    )
    return parser


def _output_results(results: Tables, rows: int, save: str | None) -> None:
    for title, result in results.items():
        if save:
            folder = ReportFolder(result.sparkSession, save)
            folder.write_csv(title, result)
            print(folder.path(title))
        else:
            print(title)
            result.show(rows, truncate=False)


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command, and print or save its results. A refused delivery ends in its reasons and a failure status."""
    arguments = vars(_build_parser().parse_args(argv))
    command, rows, save = (arguments.pop(name) for name in ("command", "rows", "save"))
    spark = SparkSession.getActiveSession() or create_session()
    try:
        _output_results(command(spark, **arguments), rows, save)
    except DeliveryRefused as refusal:
        _output_results({"rejected_files": refusal.rejected_files}, rows, save)
        raise SystemExit(str(refusal)) from refusal
