"""Curation jobs that build an analysis-ready copy of a study and archive closed projects."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, desc

from cytotally.operators.joins import join_lookups
from cytotally.plans.loading import to_stored_table, next_ids
from cytotally.plans.quality import find_spelling_variants
from cytotally.schema import POPULATIONS, SAMPLE_KEY, SCHEMAS
from cytotally.sources.store import Changes, TableStore
from cytotally.sources.tables import Study
from cytotally.workspace import Measured, checkpoint_and_measure, stage

_HAS_FAILED = (
    f"(least({', '.join(POPULATIONS)}) < 0 OR greatest({', '.join(POPULATIONS)}) = 0)"
)


def _standardise_spellings(
    df: DataFrame, variants: Measured, *columns: str
) -> DataFrame:
    for column in columns:
        spelling_lookup = variants.filter(col("column_name") == column).select(
            col("value").alias(column), "usual_value"
        )
        df = join_lookups(df, spelling_lookup, on=column, how="left")
        df = df.withColumn(column, coalesce("usual_value", column)).drop("usual_value")
    return df


def _with_status(study: Study) -> DataFrame:
    """Add a ``status`` to each sample. In order of precedence: ``orphan``, ``failed``, ``superseded``, ``kept``."""
    valid_by_key = study.treatments.filter(f"NOT {_HAS_FAILED}").groupBy(*SAMPLE_KEY)
    duplicates = valid_by_key.agg(
        F.max("treatment_id").alias("last_id"), count("*").alias("runs")
    ).filter("runs > 1")
    flagged_samples = study.with_subjects(
        study.treatments,
        study.patients.selectExpr("subject_id", "true AS has_patient"),
        study.projects.selectExpr("subject_id", "true AS has_project"),
        how="left",
    )
    status_expr = f"""CASE WHEN has_patient IS NULL OR has_project IS NULL THEN 'orphan'
                      WHEN {_HAS_FAILED} THEN 'failed'
                      WHEN treatment_id < last_id THEN 'superseded'
                      ELSE 'kept' END AS status"""
    joined = join_lookups(
        flagged_samples,
        stage(duplicates, "repeated-samples"),
        on=SAMPLE_KEY,
        how="left",
    )
    return joined.selectExpr(*study.treatments.columns, status_expr)


def curate(study: Study, target_store: TableStore) -> None:
    """Overwrite ``target_store`` with the study, standardising category spellings and keeping only valid samples.

    Orphaned, failed and superseded samples are written to the ``set_aside`` table.
    """
    variants = checkpoint_and_measure(find_spelling_variants(study))
    samples = stage(
        _standardise_spellings(_with_status(study), variants, "sample_type"),
        "judged-samples",
    ).rows
    patients = _standardise_spellings(
        study.patients, variants, "condition", "sex", "treatment", "response"
    )
    target_store.rebuild(
        {
            "projects": study.projects,
            "patients": to_stored_table("patients", patients),
            "treatments": to_stored_table(
                "treatments", samples.filter("status = 'kept'")
            ),
            "set_aside": samples.filter("status != 'kept'"),
        }
    )


def largest_project(study: Study) -> list[str]:
    """Return a list of the project with the most subjects (first by name on ties), empty if there are no projects."""
    subject_counts = study.projects.groupBy("project").count()
    return [
        row.project for row in subject_counts.orderBy(desc("count"), "project").take(1)
    ]


def archive_projects(
    projects: Sequence[str], live: TableStore, archive: TableStore
) -> None:
    """Move all rows for the subjects in ``projects`` from the live store to the archive, unchanged.

    The archive commits first, so a failure between the commits leaves rows in both stores but loses no data. A rerun
    appends only the rows missing from the archive and completes the move.
    """
    if live.location == archive.location:
        raise ValueError("The archive must be another store than the live one.")
    study = Study(live.read)
    subject_ids = checkpoint_and_measure(
        study.projects.filter(col("project").isin(list(projects))).select("subject_id")
    )
    to_archive, to_retain = (
        {
            name: join_lookups(df, subject_ids, on="subject_id", how=join_type)
            for name, df in study.tables().items()
        }
        for join_type in ("semi", "anti")
    )
    to_append = {
        name: df.join(archive.read(name, SCHEMAS[name]), df.columns, "anti")
        for name, df in to_archive.items()
    }
    if subject_ids.row_count or not archive.is_complete:
        archive.commit(
            Changes(
                append={
                    name: to_stored_table(name, df) for name, df in to_append.items()
                }
            )
        )
    if subject_ids.row_count:
        live_tables = {
            name: to_stored_table(name, df) for name, df in to_retain.items()
        }
        live.commit(Changes(replace=live_tables, next_ids=next_ids(live)))


def subject_inventory(study: Study) -> DataFrame:
    """Return ``project``, ``patient_id``, ``sample_count`` and ``last_treatment_id`` for each subject in any table."""
    sample_stats = study.treatments.groupBy("subject_id").agg(
        count("*").alias("sample_count"),
        F.max("treatment_id").alias("last_treatment_id"),
    )
    subjects = study.projects.join(
        study.patients.select("subject_id", "patient_id"), "subject_id", "full"
    )
    return subjects.join(sample_stats, "subject_id", "full").fillna({"sample_count": 0})
