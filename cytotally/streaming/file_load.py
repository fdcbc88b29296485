"""Incrementally load CSV exports into a store as they land in a folder, handling out-of-order arrival."""

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from cytotally.functions.sql import to_aliased_columns
from cytotally.operators.joins import join_lookups
from cytotally.operators.ordering import number_rows
from cytotally.operators.reshape import union_all
from cytotally.plans.delivery import Delivery
from cytotally.plans.exports import first_row_per_subject
from cytotally.plans.loading import to_stored_table, next_ids, subject_overview
from cytotally.schema import SCHEMAS
from cytotally.session import get_shuffle_partitions
from cytotally.sources.csv_exports import ExportFolder
from cytotally.sources.files import Folder, literal_path
from cytotally.sources.store import Changes, Revision, TableStore
from cytotally.sources.tables import Study
from cytotally.streaming.runner import (
    MAX_FILE_AGE,
    MicroBatch,
    StreamJob,
    get_checkpoint_path,
    commit_batches,
)
from cytotally.workspace import checkpoint_with_metrics, checkpoint_and_measure

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
# Tracks the source record of each subject's attributes, so a late-arriving file that sorts earlier can correct them.
_ORIGINS_SCHEMA = "subject_id string, origin struct<file_id: bigint, file_name: string, record_no: bigint>"


def _study(store: TableStore) -> Study:
    return Study(lambda name: store.read(name, SCHEMAS[name]))


def _read_file_stream(folder: ExportFolder, files_per_batch: int) -> DataFrame:
    """Return a stream with one row per file. Large files have null ``content``, so that they can be read in blocks."""
    reader = folder.spark.readStream.format("binaryFile").schema(_BINARY_FILE_SCHEMA)
    reader = reader.options(
        maxFilesPerTrigger=files_per_batch,
        maxFileAge=MAX_FILE_AGE,
        recursiveFileLookup=True,
    )
    files_by_size = folder.by_size(reader.load(literal_path(folder.location)))
    return union_all(
        (
            files.coalesce(get_shuffle_partitions(folder.spark))
            for files in files_by_size
        ),
        fill_missing=True,
    )


def _list_batch_files(spark: SparkSession, location: str, batch_id: int) -> DataFrame:
    """Return each ``path`` in a batch from the file source's metadata log, the only place that lists empty files."""
    source_log = Folder(spark, f"{get_checkpoint_path(location)}/sources/0")
    log_file = str(batch_id) if source_log.has(str(batch_id)) else f"{batch_id}.compact"
    files = spark.read.schema("path string, batchId bigint").json(
        literal_path(f"{source_log.uri}/{log_file}")
    )
    return files.filter(col("batchId") == batch_id).select("path")


def _records(
    folder: ExportFolder, listed_files: DataFrame, batch_df: DataFrame
) -> DataFrame:
    """Parse one micro-batch from :func:`_read_file_stream` into records."""
    files = batch_df.groupBy("path").agg(
        *to_aliased_columns(is_large="count(content) = 0", is_repeated="count(*) > 1")
    )
    flagged_files = files.filter("is_large OR is_repeated").collect()
    # Spark's file source duplicates a batch's files if any of their paths contains a glob character such as "[".
    if any(file.is_repeated for file in flagged_files):
        batch_df = batch_df.dropDuplicates(["path"])
    small_files = batch_df.filter("content IS NOT NULL")
    large_files = batch_df.filter("content IS NULL").select("path")
    return folder.read(
        listed_files,
        small_files,
        large_files,
        [unquote(file.path) for file in flagged_files if file.is_large],
    )


def _build_delivery_changes(store: TableStore, delivery: Delivery) -> Changes:
    """Build changes that append a delivery's samples and new subjects, and update subjects sourced from a later file."""
    study, start_ids = _study(store), next_ids(store)
    stored_tables = {
        "projects": study.projects,
        "patients": study.patients,
        "origins": store.read("origins", _ORIGINS_SCHEMA),
    }
    samples = delivery.samples(start_ids["treatments"])
    with_origin = samples.withColumn(
        "origin", struct("file_id", "file_name", "record_no")
    )
    incoming = checkpoint_and_measure(
        first_row_per_subject(with_origin, order="treatment_id", carry=["origin"])
    )

    subjects = incoming.rows
    for name, lookup_expr in {
        "projects": "true AS enrolled",
        "patients": "patient_id",
        "origins": "origin AS former",
    }.items():
        existing = join_lookups(
            stored_tables[name],
            incoming.select("subject_id"),
            on="subject_id",
            how="semi",
        )
        subjects = subjects.join(
            existing.selectExpr("subject_id", lookup_expr), "subject_id", "left"
        )
    subjects, metrics = checkpoint_with_metrics(
        subjects,
        corrected="count_if(origin < former)",
        new="count_if(patient_id IS NULL)",
    )

    new_subjects = number_rows(
        subjects.filter("patient_id IS NULL"),
        ["treatment_id"],
        "patient_id",
        start_ids["patients"],
    )
    inserts = {
        "projects": new_subjects.filter("enrolled IS NULL"),
        "patients": new_subjects,
        "origins": new_subjects,
    }
    updates = subjects.filter("origin < former")
    revisions = {
        name: Revision("subject_id", updates.select(*df.columns))
        for name, df in stored_tables.items()
    }
    return Changes(
        append={
            **{
                name: df.select(*stored_tables[name].columns)
                for name, df in inserts.items()
            },
            "treatments": to_stored_table("treatments", samples),
            "rejected_files": delivery.rejected_files(),
        },
        revise=revisions if metrics["corrected"] else {},
        next_ids={
            "patients": start_ids["patients"] + metrics["new"],
            "treatments": start_ids["treatments"] + delivery.sample_count,
        },
    )


def build_file_load_job(
    folder: ExportFolder, location: str, files_per_batch: int = 100_000
) -> StreamJob:
    """Build a streaming job that loads each new file in ``folder`` into the store at ``location``.

    Invalid files are recorded in ``rejected_files``. Each micro-batch writes only its own rows. A subject is updated
    when a late-arriving file sorts before the one its attributes came from; subjects from other loads are unchanged.
    Files must be placed in the folder atomically, for example by a rename.
    """
    spark = folder.spark

    def process_batch(batch: MicroBatch, store: TableStore) -> Changes:
        return _build_delivery_changes(
            store,
            Delivery(
                folder,
                _records(
                    folder, _list_batch_files(spark, location, batch.number), batch.rows
                ),
            ),
        )

    def read_result() -> DataFrame:
        store = TableStore(spark, location)
        first_files = store.read("origins", _ORIGINS_SCHEMA).selectExpr(
            "subject_id", "origin.file_id AS first_file_id"
        )
        return subject_overview(_study(store)).join(first_files, "subject_id", "left")

    return StreamJob(
        spark,
        [
            commit_batches(
                _read_file_stream(folder, files_per_batch),
                location,
                "file_load",
                process_batch,
            )
        ],
        read_result,
    )
