"""Load a delivery of CSV files, accepting or rejecting each file as a whole."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from cytotally.operators.joins import join_lookups
from cytotally.operators.ordering import number_rows, running_sum
from cytotally.plans import exports
from cytotally.plans.loading import audit_study, build_study_tables
from cytotally.schema import SCHEMAS
from cytotally.sources.csv_exports import FILE_KEY, ExportFolder
from cytotally.sources.store import TableStore
from cytotally.workspace import checkpoint_with_metrics, checkpoint_and_measure, stage


class DeliveryRefused(ValueError):
    """A delivery was rejected and the store is unchanged. ``rejected_files`` lists each invalid file and the reason."""

    def __init__(self, message: str, rejected_files: DataFrame):
        super().__init__(message)
        self.rejected_files = rejected_files


def _number_in_file_order(
    records: DataFrame, files: DataFrame, output_column: str, start: int = 1
) -> DataFrame:
    """Assign consecutive row numbers to the data records of ``files``, in file and record order.

    Each record's position in its file is offset by the record count of all earlier files, so records need no sort.
    """
    running_totals = running_sum(
        files.select(*FILE_KEY, "records"), [], FILE_KEY, so_far="records"
    )
    offsets = checkpoint_and_measure(
        running_totals.selectExpr(*FILE_KEY, "so_far - records AS earlier_records")
    )
    with_offsets = join_lookups(records.filter("record_no > 0"), offsets, on=FILE_KEY)
    return with_offsets.withColumn(
        output_column, expr("earlier_records + record_no") + (start - 1)
    )


class Delivery:
    """A batch of CSV files with per-file validation results, read from a folder or from the given ``records``.

    ``files`` counts all files, ``bad_files`` the rejected files, and ``sample_count`` the records in accepted files.
    """

    def __init__(self, folder: ExportFolder, records: DataFrame | None = None):
        self._folder = folder
        self._records = stage(
            exports.conform_to_schema(folder.records() if records is None else records),
            "csv-records",
        ).rows
        self._verdicts, metrics = checkpoint_with_metrics(
            exports.validate_files(self._records),
            files="count(*)",
            bad_files="count_if(NOT accepted)",
            sample_count="coalesce(sum(IF(accepted, records, 0)), 0)",
        )
        self.files = metrics["files"]
        self.bad_files = metrics["bad_files"]
        self.sample_count = metrics["sample_count"]

    def rejected_files(self) -> DataFrame:
        """Return the rejected files with their original names and rejection reasons."""
        rejected = self._verdicts.filter("NOT accepted").select(
            *FILE_KEY, "records", "bad_records", "reason"
        )
        return self._folder.as_delivered(rejected)

    def samples(self, first_id: int = 1) -> DataFrame:
        """Return the records of the accepted files, with a consecutive ``treatment_id`` in file and record order."""
        return _number_in_file_order(
            self._records, self._verdicts.filter("accepted"), "treatment_id", first_id
        )

    def load(
        self, store: TableStore, strict: bool = False, allow_empty: bool = False
    ) -> None:
        """Overwrite the store with the accepted files and list the rest in the ``rejected_files`` table.

        Raises :class:`DeliveryRefused` if no file is accepted and ``allow_empty`` is false, or if any file is
        rejected and ``strict`` is true.
        """
        if (
            strict
            and self.bad_files
            or self.bad_files == self.files
            and not allow_empty
        ):
            summary = f"{self.bad_files} of the {self.files} files in {self._folder.location} were rejected"
            raise DeliveryRefused(
                f"Nothing was loaded: {summary}.", self.rejected_files()
            )
        samples = self.samples()
        subjects = number_rows(
            exports.first_row_per_subject(samples, order="treatment_id"),
            ["treatment_id"],
            "patient_id",
        )
        store.rebuild(
            {
                **build_study_tables(subjects, samples),
                "rejected_files": self.rejected_files(),
            },
            audit=audit_study,
        )


def read_flat_export(folder: ExportFolder) -> DataFrame:
    """Read CSV files as one flat export with a ``source_order`` column, for updates that use row-level validation.

    Raises :class:`DeliveryRefused` if a file cannot be read as a table because it has a file-level error
    (``flaw``), a missing column, or a record with more fields than the header.
    """
    records = stage(folder.records(), "csv-records").rows
    reason_expr = """coalesce(max(flaw), concat('the header lacks ', nullif(max(absent), '')),
                         concat('record ', min(record_no) FILTER (WHERE overlong), ': more fields than the header'))"""
    files, metrics = checkpoint_with_metrics(
        records.groupBy(*FILE_KEY).agg(
            F.max("record_no").alias("records"), expr(reason_expr).alias("reason")
        ),
        unreadable="count(reason)",
    )
    if metrics["unreadable"]:
        message = f"Nothing was loaded: {metrics['unreadable']} files in {folder.location} cannot be read as exports."
        raise DeliveryRefused(
            message, folder.as_delivered(files.filter("reason IS NOT NULL"))
        )
    return _number_in_file_order(records, files, "source_order").select(
        *SCHEMAS["cell_counts"].names
    )
