"""Jobs that ingest exports and build or update a store."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from cytotally.jobs.locations import (
    restore_delivered_files,
    open_store,
    load_store_from_deliveries,
    open_store_for_update,
)
from cytotally.operators.joins import join_lookups
from cytotally.operators.ordering import number_rows
from cytotally.operators.reshape import union_all
from cytotally.plans import curation, exports, loading, updates
from cytotally.schema import (
    EXPORT_COLUMNS,
    MEASUREMENT_COLUMNS,
    SAMPLE_COLUMNS,
    SUBJECT_ATTRIBUTES,
)
from cytotally.sources.csv_exports import parse_exports
from cytotally.sources.sinks import ReportFolder
from cytotally.sources.tables import Study, open_study, read_table

_ROW_COLUMNS = ("subject_id", *SUBJECT_ATTRIBUTES, "sample", *MEASUREMENT_COLUMNS)

FLAT_EXTRACT = """
SELECT treatment_id, subject_id AS subject, project, condition, age, sex, treatment, response,
       sample, sample_type, time_from_treatment_start, b_cell, cd8_t_cell, cd4_t_cell, nk_cell, monocyte
FROM flat_samples
"""


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read CSV exports with differing layouts into one DataFrame of strings, matching columns by name."""
    records = exports.nullify_missing_markers(
        restore_delivered_files(spark, data_dir).records()
    )
    return records.filter("record_no > 0").select(
        "file_id", "record_no", *EXPORT_COLUMNS
    )


def file_acceptance_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which delivered files pass validation and why the others are rejected."""
    records = parse_exports(read_table(spark, data_dir, "count_files"))
    return exports.validate_files(exports.conform_to_schema(records)).drop("reason")


def select_rename(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the flat export's sample columns and rename them to match the store schema, without casting."""
    return exports.clean_text(read_table(spark, data_dir, "cell_counts")).select(
        "source_order", *SAMPLE_COLUMNS
    )


def conform_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the flat export to its declared types and list the columns that fail to cast in each row."""
    typed = exports.conform_to_schema(read_table(spark, data_dir, "cell_counts"))
    return typed.select(
        "source_order",
        *_ROW_COLUMNS,
        exports.invalid_columns().alias("invalid_columns")
    )


def fill_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each export row's response, filling missing values with ``unknown``."""
    cleaned = exports.clean_text(read_table(spark, data_dir, "cell_counts"))
    return exports.fill_response(cleaned).select(
        "source_order", "subject_id", "response"
    )


def dedup_keep_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the flat export by subject, keeping the first row and adding the subject's row count."""
    cleaned = exports.clean_text(read_table(spark, data_dir, "cell_counts"))
    return exports.first_row_per_subject(
        cleaned.filter("subject_id IS NOT NULL"), expr("count(*) AS row_count")
    )


def surrogate_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign consecutive surrogate keys to the flat export's rows in source order, starting at 1."""
    df = read_table(spark, data_dir, "cell_counts").select("source_order", "sample")
    return number_rows(df, ["source_order"], "row_id")


def normalize_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize the export's valid rows into the three tables and rejoin them, as a dry run that writes no store."""
    validated = exports.validate_export(read_table(spark, data_dir, "cell_counts"))
    tables = loading.build_study_tables(
        *loading.assign_ids(validated.subjects, validated.samples)
    )
    return (
        Study.of(**tables)
        .flat_samples()
        .select("treatment_id", "patient_id", *_ROW_COLUMNS)
    )


def load_csv_store(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Load the delivered CSV exports into a validated store, and return its three tables joined."""
    target = load_store_from_deliveries(spark, data_dir, store)
    return (
        Study(target.read)
        .flat_samples()
        .select("treatment_id", "patient_id", *_ROW_COLUMNS)
    )


def table_refresh(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Overwrite a store with the three tables in ``data_dir``, and return the stored row counts."""
    target = open_store(spark, store)
    target.rebuild(open_study(spark, data_dir).tables())
    return loading.table_sizes(target)


def refresh_store(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Rebuild a store from the flat export, quarantining invalid rows, and return one row per stored subject."""
    target = open_store(spark, store)
    if not target.is_complete:
        # Seed a new store with the current study so that it can still serve reads if the refresh fails.
        target.rebuild(open_study(spark, data_dir).tables())
    loading.load_export(target, read_table(spark, data_dir, "cell_counts"))
    return loading.subject_overview(Study(target.read))


def strict_reload(
    spark: SparkSession,
    data_dir: str,
    store: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Reload a store from the flat export only if no row violates a constraint, and write a violations report."""
    target = open_store_for_update(spark, data_dir, store)
    report = loading.load_export_strictly(
        target, read_table(spark, data_dir, "cell_counts")
    )
    ReportFolder(spark, output).write_csv("violations", report.coalesce(1))
    row_counts = loading.table_sizes(target).withColumnRenamed(
        "row_count", "stored_rows"
    )
    return report.drop("violations").join(row_counts, "table_name")


def append_export(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Append the flat export to a store, and return the new samples joined to the updated subject tables."""
    target = open_store_for_update(spark, data_dir, store)
    appended = updates.append(target, read_table(spark, data_dir, "cell_counts"))
    patients = target.read("patients").select("subject_id", "patient_id", "response")
    joined = join_lookups(appended, patients, target.read("projects"), on="subject_id")
    return joined.select(*appended.columns, "patient_id", "project", "response")


def merge_export(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Upsert a corrected flat export into a store, and return every stored sample with its merge action."""
    target = open_store_for_update(spark, data_dir, store)
    actions = updates.merge(target, read_table(spark, data_dir, "cell_counts"))
    return updates.get_merged_samples(target, actions).select(
        *SAMPLE_COLUMNS, "project", "response", "action"
    )


def backfill_responses(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Backfill a store's unknown responses with values from the flat export."""
    target = open_store_for_update(spark, data_dir, store)
    patients = updates.backfill(target, read_table(spark, data_dir, "cell_counts"))
    return patients.select(
        "patient_id", "subject_id", "old_response", "response", "source_order"
    )


def curate_store(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Write an analysis-ready copy of a study, and return every sample with its status and standardized categories."""
    target = open_store(spark, store)
    curation.curate(open_study(spark, data_dir), target)
    samples = (
        target.read("treatments")
        .withColumn("status", lit("kept"))
        .unionByName(target.read("set_aside"))
    )
    return join_lookups(
        samples, target.read("patients"), on="subject_id", how="left"
    ).select(
        "treatment_id",
        "subject_id",
        "sample",
        "status",
        "sample_type",
        "condition",
        "sex",
        "treatment",
        "response",
    )


def archive_project(
    spark: SparkSession,
    data_dir: str,
    projects: Sequence[str] | None = None,
    store: str | None = None,
    archive: str | None = None,
) -> DataFrame:
    """Move closed projects (by default the largest) from a store to an archive, and return each store's subjects."""
    stores = {
        "live": open_store_for_update(spark, data_dir, store),
        "archive": open_store(spark, archive),
    }
    closed_projects = (
        curation.largest_project(open_study(spark, data_dir))
        if projects is None
        else projects
    )
    curation.archive_projects(closed_projects, **stores)
    return union_all(
        curation.subject_inventory(Study(table_store.read)).select(
            lit(name).alias("store"), "*"
        )
        for name, table_store in stores.items()
    )


def store_sql_extract(
    spark: SparkSession, data_dir: str, statement: str = FLAT_EXTRACT
) -> DataFrame:
    """Run Spark SQL over a study's tables by name; by default, rebuild the one-row-per-sample extract."""
    return open_study(spark, data_dir).sql(statement)


def table_scan(
    spark: SparkSession, data_dir: str, table: str = "treatments"
) -> DataFrame:
    """Read one of a study's tables by name, with its declared schema."""
    return open_study(spark, data_dir).tables()[table]
