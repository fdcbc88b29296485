"""Build a study's stored tables and run full loads from flat exports."""

import logging
from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from cytotally.functions.composition import row_total
from cytotally.functions.sql import NamedExpressions
from cytotally.operators.constraints import (
    find_orphan_keys,
    find_duplicate_keys,
    find_rows_with_nulls,
)
from cytotally.operators.ordering import number_rows
from cytotally.operators.reshape import aggregate_to_rows, union_all
from cytotally.plans import exports, faults
from cytotally.schema import (
    DAY,
    PATIENT_ATTRIBUTES,
    PRIMARY_KEYS,
    SCHEMAS,
    STUDY_TABLES,
    SUBJECT_ATTRIBUTES,
)
from cytotally.session import run_concurrently
from cytotally.sources.store import Tables, TableStore
from cytotally.sources.tables import Study
from cytotally.workspace import create_local_table

_log = logging.getLogger(__name__)


class ConstraintViolation(ValueError):
    """Tables violated a constraint and were not published."""


def audit_study(tables: Tables) -> None:
    """Raise :class:`ConstraintViolation` for nulls, duplicate primary keys and subjects without a project."""
    violations = {}
    for name, key in PRIMARY_KEYS.items():
        violations[f"null in {name}"] = find_rows_with_nulls(tables[name])
        violations[f"repeated {name}.{key}"] = find_duplicate_keys(tables[name], key)
    subjects = union_all(
        tables[name].select("subject_id") for name in ("patients", "treatments")
    )
    violations["subject without a project"] = find_orphan_keys(
        subjects, tables["projects"], "subject_id"
    )

    all_violations = union_all(
        df.select(lit(kind).alias("kind")) for kind, df in violations.items()
    )
    if violation_counts := sorted(all_violations.groupBy("kind").count().collect()):
        raise ConstraintViolation(
            "; ".join(f"{count} x {kind}" for kind, count in violation_counts)
        )


def to_stored_table(table_name: str, *dfs: DataFrame) -> DataFrame:
    """Project ``dfs`` to the table's columns and union them.

    Samples are sorted by type and day within each file, so cohort scans can skip data using Parquet statistics.
    """
    combined = union_all(df.select(*SCHEMAS[table_name].names) for df in dfs)
    return (
        combined.sortWithinPartitions("sample_type", DAY)
        if table_name == "treatments"
        else combined
    )


def build_study_tables(subjects: DataFrame, samples: DataFrame) -> dict[str, DataFrame]:
    """Build the three stored tables from subjects and samples that already have IDs."""
    sources = {"projects": subjects, "patients": subjects, "treatments": samples}
    return {name: to_stored_table(name, df) for name, df in sources.items()}


def assign_ids(
    subjects: DataFrame, samples: DataFrame, first_ids: Mapping[str, int] | None = None
) -> list[DataFrame]:
    """Assign surrogate keys to subjects and samples by ``source_order``, starting at 1 or at ``first_ids``."""

    def add_primary_key(name: str, df: DataFrame) -> DataFrame:
        return number_rows(
            df,
            ["source_order"],
            PRIMARY_KEYS[name],
            first_ids[name] if first_ids else 1,
        )

    spark = samples.sparkSession
    return run_concurrently(
        spark,
        partial(add_primary_key, "patients", subjects),
        partial(add_primary_key, "treatments", samples),
    )


def next_ids(store: TableStore) -> dict[str, int]:
    """Return the store's next available patient and sample IDs, keyed by table name."""
    return {
        name: store.next_id(name, PRIMARY_KEYS[name])
        for name in ("patients", "treatments")
    }


def table_sizes(store: TableStore) -> DataFrame:
    """Return the ``row_count`` of each stored study table."""
    return union_all(
        store.read(name).select(
            lit(name).alias("table_name"), F.count("*").alias("row_count")
        )
        for name in STUDY_TABLES
    )


def subject_overview(study: Study) -> DataFrame:
    """Return one row per sampled subject with its attributes, ``sample_count`` and ``cell_total`` across samples."""
    totals = study.treatments.groupBy("subject_id").agg(
        F.count("*").alias("sample_count"), F.sum(row_total()).alias("cell_total")
    )
    joined = totals.join(study.patients, "subject_id").join(
        study.projects, "subject_id"
    )
    return joined.select(
        "subject_id", "patient_id", *SUBJECT_ATTRIBUTES, "sample_count", "cell_total"
    )


def load_export(store: TableStore, export: DataFrame) -> None:
    """Overwrite the store with the valid rows of a flat export and write the rest to the ``quarantine`` table."""
    validated = exports.validate_export(export)
    tables = build_study_tables(*assign_ids(validated.subjects, validated.samples))
    store.rebuild(
        {**tables, "quarantine": validated.quarantine},
        applied={validated.export_id: 0},
        audit=audit_study,
    )


def _candidate_report(export: DataFrame) -> DataFrame:
    """Report the row counts and violations each study table would have if the entire export were loaded."""

    def build_report_exprs(name: str, count_column: str, mask: int) -> NamedExpressions:
        return {
            "table_name": f"'{name}'",
            "candidate_rows": f"coalesce(sum({count_column}), 0)",
            "violating_rows": f"coalesce(sum({count_column}) FILTER (WHERE {faults.has_any_fault(mask)}), 0)",
            "faults": f"bit_or(faults & {mask}) FILTER (WHERE {count_column} > 0)",
        }

    report_exprs = [
        build_report_exprs(
            "projects", "subjects", faults.fault_mask("subject", "project")
        ),
        build_report_exprs(
            "patients", "subjects", faults.fault_mask("subject", *PATIENT_ATTRIBUTES)
        ),
        build_report_exprs("treatments", "row_count", faults.SAMPLE_FAULT_MASK),
    ]
    report = aggregate_to_rows(exports.summarise_faults(export), [], report_exprs)
    return report.selectExpr(
        "* EXCEPT (faults)", f"{faults.describe_faults()} AS violations"
    )


def load_export_strictly(store: TableStore, export: DataFrame) -> DataFrame:
    """Overwrite the store only if no row would violate a constraint.

    Returns one row per table with ``candidate_rows``, ``violating_rows``, the ``violations`` by column, and ``loaded``.
    """
    report = _candidate_report(export)
    report_rows = report.collect()
    invalid_tables = [row for row in report_rows if row.violating_rows]
    for row in invalid_tables:
        _log.warning(
            "Export rejected: %s would have %s", row.table_name, row.violations
        )
    if not invalid_tables:
        load_export(store, export)
    return create_local_table(store.spark, report_rows, report.schema).withColumn(
        "loaded", lit(not invalid_tables)
    )


def ensure_loaded(store: TableStore, load_fn: Callable[[TableStore], None]) -> bool:
    """Run ``load_fn`` unless the store already has a completed load. Return whether it ran."""
    if store.is_complete:
        return False
    load_fn(store)
    return True
