"""Incremental updates to an existing store. Each update is a single commit and is idempotent."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from cytotally.operators.dedup import keep_first, keep_last
from cytotally.operators.joins import HotKeys, join_lookups
from cytotally.plans.exports import ValidatedExport, clean_text, validate_export
from cytotally.plans.loading import to_stored_table, assign_ids, next_ids
from cytotally.schema import SAMPLE_KEY, UNKNOWN_RESPONSE
from cytotally.sources.store import Changes, Revision, TableStore
from cytotally.sources.tables import Study
from cytotally.workspace import checkpoint, checkpoint_and_measure, stage

# Maps each appended sample to its source row in the export.
_LINEAGE_SCHEMA = "export_id string, treatment_id bigint, source_order bigint, subject_id string, sample string"


def _assign_ids(
    store: TableStore, subjects: DataFrame, samples: DataFrame
) -> tuple[DataFrame, DataFrame, dict]:
    """Assign the store's next ids to new subjects and samples, and return both with the next available ids."""
    first_ids = next_ids(store)
    with_ids = assign_ids(subjects, samples, first_ids)
    return *with_ids, {
        name: first_id + df.count()
        for (name, first_id), df in zip(first_ids.items(), with_ids)
    }


def _get_new_quarantine_rows(
    store: TableStore, validated: ValidatedExport
) -> DataFrame:
    """Return invalid export rows that are not yet quarantined. An append accepts some rows that a merge rejects."""
    existing = store.read("quarantine", validated.quarantine.schema).filter(
        col("export_id") == validated.export_id
    )
    return validated.quarantine.join(existing, ["export_id", "source_order"], "anti")


def append(store: TableStore, export: DataFrame) -> DataFrame:
    """Append an export's valid rows and new subjects without modifying stored rows.

    An export that has already been applied adds nothing. Returns the ``treatment_id``, ``source_order``,
    subject and sample of the rows appended from it, in this run or an earlier one.
    """
    study = Study(store.read)
    validated = validate_export(
        export, trusted=study.projects.join(study.patients, "subject_id", "semi")
    )
    export_id = lit(validated.export_id)
    if not store.has_applied(validated.export_id):
        new_patients = validated.subjects.join(study.patients, "subject_id", "anti")
        patients, samples, updated_next_ids = _assign_ids(
            store, new_patients, validated.samples
        )
        additions = {
            "projects": to_stored_table(
                "projects",
                validated.subjects.join(study.projects, "subject_id", "anti"),
            ),
            "patients": to_stored_table("patients", patients),
            "treatments": to_stored_table("treatments", samples),
            "quarantine": _get_new_quarantine_rows(store, validated),
            "appended": samples.select(
                export_id.alias("export_id"),
                "treatment_id",
                "source_order",
                *SAMPLE_KEY,
            ),
        }
        store.commit(
            Changes(append=additions, next_ids=updated_next_ids),
            applied={validated.export_id: 0},
        )
    return (
        store.read("appended", _LINEAGE_SCHEMA)
        .filter(col("export_id") == export_id)
        .drop("export_id")
    )


def merge(store: TableStore, export: DataFrame) -> DataFrame:
    """Upsert an export's subjects, and its last valid row for each subject and sample.

    That row replaces all stored rows with its key and takes the lowest of their ids; existing patients keep their ids.
    Only changes are written, as revisions. Returns the ``treatment_id`` and ``action`` (``replaced`` or
    ``inserted``) of every upserted row.
    """
    study = Study(store.read)
    validated = validate_export(export)
    subject_ids = checkpoint_and_measure(validated.subjects.select("subject_id"))
    subjects = validated.subjects
    for table, lookup_expr in (
        (study.patients, "patient_id"),
        (study.projects, "true AS enrolled"),
    ):
        existing = join_lookups(
            table.selectExpr("subject_id", lookup_expr),
            subject_ids,
            on="subject_id",
            how="semi",
        )
        subjects = subjects.join(existing, "subject_id", "left")
    subjects = checkpoint(subjects)

    subject_samples = study.with_subjects(
        study.treatments.select("treatment_id", *SAMPLE_KEY), subject_ids, how="semi"
    )
    stored = stage(subject_samples, "stored-samples").rows
    # A single shuffle finds both the last export row and the lowest stored id per sample key.
    combined = validated.samples.unionByName(stored, allowMissingColumns=True)
    latest = keep_last(
        combined, SAMPLE_KEY, ["source_order"], F.min("treatment_id").alias("first_id")
    )
    exported = latest.filter("source_order IS NOT NULL").drop("treatment_id")
    samples = stage(
        exported.withColumnRenamed("first_id", "treatment_id"), "merged-samples"
    )
    replaced = samples.filter("treatment_id IS NOT NULL")
    versions = join_lookups(
        stored,
        replaced.select(*SAMPLE_KEY, col("treatment_id").alias("kept_id")),
        on=SAMPLE_KEY,
    )
    duplicate_ids = versions.filter("treatment_id != kept_id").select("treatment_id")
    new_patients, inserted, updated_next_ids = _assign_ids(
        store,
        subjects.filter("patient_id IS NULL"),
        samples.rows.filter("treatment_id IS NULL"),
    )
    changes = Changes(
        append={
            "projects": to_stored_table(
                "projects", subjects.filter("enrolled IS NULL")
            ),
            "patients": to_stored_table("patients", new_patients),
            "treatments": to_stored_table("treatments", inserted),
            "quarantine": _get_new_quarantine_rows(store, validated),
        },
        revise={
            "projects": Revision(
                "subject_id", to_stored_table("projects", subjects.filter("enrolled"))
            ),
            "patients": Revision(
                "subject_id",
                to_stored_table("patients", subjects.filter("patient_id IS NOT NULL")),
            ),
            "treatments": Revision(
                "treatment_id",
                to_stored_table("treatments", replaced.rows),
                removed=duplicate_ids,
            ),
        },
        next_ids=updated_next_ids,
    )
    store.commit(changes, applied={validated.export_id: 0})
    actions = replaced.rows.selectExpr("treatment_id", "'replaced' AS action")
    return actions.union(inserted.selectExpr("treatment_id", "'inserted'"))


def get_merged_samples(store: TableStore, actions: DataFrame) -> DataFrame:
    """Return all stored samples with ``project``, ``response`` and ``action``, after the merge that gave ``actions``.

    The full table is shuffled at most once, by subject. Only potentially revised rows are joined by id, and inserted
    rows need no join because a merge assigns them contiguous ids.
    """
    study = Study(store.read)
    files = store.tables["treatments"]
    inserted_id = "IF(action = 'inserted', treatment_id, NULL)"
    upserted = checkpoint_and_measure(
        actions, first=f"min({inserted_id})", last=f"max({inserted_id})"
    )
    replaced = checkpoint_and_measure(upserted.rows.filter("action = 'replaced'"))
    is_inserted = col("treatment_id").between(
        upserted.figures["first"], upserted.figures["last"]
    )

    # Detect hot keys on the unrevised files, since probing the joined rows would recompute their joins.
    unrevised = files.read_unrevised(store.spark)
    candidates, unaffected = files.read_sifted(
        store.spark, replaced.rows.select("treatment_id")
    )
    with_action = join_lookups(
        candidates,
        replaced,
        on="treatment_id",
        how="left",
        hot_keys=HotKeys(unrevised, ["treatment_id"]),
    )
    samples = with_action.unionByName(unaffected, allowMissingColumns=True).withColumn(
        "action", when(is_inserted, "inserted").otherwise(col("action"))
    )
    lookups = study.projects, study.patients.select("subject_id", "response")
    joined = join_lookups(
        samples,
        *lookups,
        on="subject_id",
        how="left",
        hot_keys=HotKeys(unrevised, ["subject_id"]),
    )
    return joined.fillna({"action": "kept"})


def backfill(store: TableStore, export: DataFrame) -> DataFrame:
    """Backfill each ``unknown`` response with the patient's first known response in the export.

    Returns every patient with ``old_response``, and the ``source_order`` of the row used, if any.
    """
    is_unknown = col("response") == UNKNOWN_RESPONSE
    patients = store.read("patients")
    responses = (
        clean_text(export)
        .filter(~is_unknown)
        .selectExpr("subject_id", "source_order", "response AS reported")
    )
    candidates = join_lookups(
        responses,
        patients.filter(is_unknown).select("subject_id"),
        on="subject_id",
        how="semi",
    )
    response_updates = checkpoint_and_measure(
        keep_first(candidates, ["subject_id"], ["source_order"])
    )

    updated = join_lookups(
        patients, response_updates, on="subject_id", how="left"
    ).withColumns(
        {"old_response": col("response"), "response": coalesce("reported", "response")}
    )
    if response_updates.row_count:
        backfilled = to_stored_table("patients", updated.filter("reported IS NOT NULL"))
        store.commit(Changes(revise={"patients": Revision("subject_id", backfilled)}))
    return updated.drop("reported")
