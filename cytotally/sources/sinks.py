"""Report sinks. A report is a folder of part files that preserve row order when read in file name order.

Each report has its own folder, ``<folder>/<name>``. A new version is staged under ``_drafts`` and moved into place once
complete, while the previous version moves to ``_superseded``. The ``_SUCCESS`` marker is written last, so an
interrupted write leaves the old report, the new one, or none marked as complete. Nothing is ever deleted.
"""

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    explode,
    format_string,
    lit,
    regexp_replace,
    when,
)
from pyspark.sql.types import DoubleType, StructType

from cytotally.sources.files import Folder, literal_path
from cytotally.workspace import create_local_table, make_scratch_path

# RFC 4180 quoting, with leading and trailing whitespace preserved.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# An unquoted empty field is always read as null. Using a Unicode noncharacter as nullValue keeps "" an empty string.
_CSV_READ_OPTIONS = {**_CSV_OPTIONS, "multiLine": True, "nullValue": "\ufdd0"}
_DRAFTS, _SUPERSEDED = "_drafts", "_superseded"

# Fields may contain line breaks, so CSV part files are not splittable. Rows beyond this limit roll over to a new file.
ROWS_PER_PART = 10**6


def _format_as_text(df: DataFrame, column: str) -> Column:
    """Cast a column to string, formatting doubles without scientific notation."""
    text = col(column).cast("string")
    if not isinstance(df.schema[column].dataType, DoubleType):
        return text
    fixed_point = regexp_replace(format_string("%.340f", column), r"(?<=\d)0+$", "")
    return when(text.contains("E"), fixed_point).otherwise(text)


class ReportFolder:
    """A folder of named reports. ``location`` defaults to a new scratch path in the shared folder."""

    def __init__(self, spark: SparkSession, location: str | None = None):
        self.spark = spark
        self.location = (location or make_scratch_path(spark, "reports")).rstrip("/")
        self._root = Folder(spark, self.location)

    def path(self, name: str) -> str:
        """Return the path of a completed report. Raises ``LookupError`` if there is none with that name."""
        if not self._root.has(f"{name}/_SUCCESS"):
            raise LookupError(f"{self.location} holds no finished report named {name}")
        return f"{self.location}/{name}"

    def unused_folders(self) -> list[str]:
        """List superseded and incomplete report versions. They are safe to delete once no job reads or writes them."""
        parents = [
            f"{self._root.uri}/{subfolder}" for subfolder in (_DRAFTS, _SUPERSEDED)
        ]
        return [
            f"{parent}/{version}"
            for parent in parents
            for version in Folder(self.spark, parent).names()
        ]

    def write_csv(self, name: str, df: DataFrame) -> None:
        """Write CSV with a header and no index column. An empty report contains only the header."""
        self._publish(
            name,
            df.write.format("csv").options(
                **_CSV_OPTIONS, maxRecordsPerFile=ROWS_PER_PART
            ),
        )

    def write_parquet(self, name: str, df: DataFrame) -> None:
        """Write a Parquet table for downstream jobs."""
        self._publish(name, df.write.format("parquet"))

    def write_lines(
        self, name: str, lines: DataFrame, heading: Sequence[str] = ()
    ) -> None:
        """Write a single string column as text, preceded by any ``heading`` lines."""
        if heading:
            lines = create_local_table(
                self.spark, [("\n".join(heading),)], "line string"
            ).union(lines)
        self._publish(name, lines.write.format("text"))

    def write_key_values(self, name: str, df: DataFrame) -> None:
        """Write a single-row DataFrame as ``column=value`` lines. Nulls are written as empty values."""
        lines = [
            concat_ws("", lit(f"{column}="), _format_as_text(df, column))
            for column in df.columns
        ]
        self.write_lines(name, df.select(explode(array(*lines))))

    def read_csv(self, name: str, schema: StructType | str) -> DataFrame:
        """Read a CSV report with the given schema."""
        return (
            self.spark.read.schema(schema)
            .options(**_CSV_READ_OPTIONS)
            .csv(literal_path(self.path(name)))
        )

    def read_parquet(self, name: str) -> DataFrame:
        """Read a Parquet report."""
        return self.spark.read.parquet(literal_path(self.path(name)))

    def read_lines(self, name: str) -> DataFrame:
        """Read a text report into a ``value`` column, one row per line."""
        return self.spark.read.text(literal_path(self.path(name)))

    def _publish(self, name: str, writer: DataFrameWriter) -> None:
        version = f"{name}-{uuid.uuid4().hex}"
        staging_writer = writer.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
        )
        staging_writer.save(f"{self.location}/{_DRAFTS}/{version}")
        if self._root.has(name):
            self._root.move(name, f"{_SUPERSEDED}/{version}")
        self._root.move(f"{_DRAFTS}/{version}", name)
        self._root.publish_text(f"{name}/_SUCCESS", "")
