"""Readers for laboratory CSV exports, where each file has its own column layout.

Spark's CSV source applies one schema to every file by position, cannot number records, and does not split files in
multiline mode. The exports are therefore read as text and parsed with built-in expressions.

All readers return *records* with the same schema: ``file_id``, ``file_name``, ``record_no``, the export columns as
unquoted strings, ``overlong`` (more fields than the header), ``absent`` (a string listing the export columns missing
from the header) and ``flaw`` (the file-level error, if any). Data records are numbered from 1, and every file has a
header row numbered 0.

The parsing rules do not depend on file size. A record ends at LF or CRLF outside quotes, and a lone CR is treated as
data. A file with unbalanced quotes is flagged in ``flaw`` and parsed as one record per line. Compressed files are not
read.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, octet_length, when

from cytotally.functions.sql import array_of
from cytotally.operators.joins import join_lookups
from cytotally.schema import EXPORT_COLUMNS
from cytotally.session import get_shuffle_partitions
from cytotally.sources.csv_blocks import extract_numbered_records
from cytotally.sources.files import (
    Folder,
    estimate_size_in_bytes,
    list_input_files,
    literal_path,
)
from cytotally.workspace import checkpoint_and_measure

FILE_KEY = ("file_id", "file_name")
# Files up to this size are parsed by the task that reads them; larger files are split across tasks.
MAX_WHOLE_FILE_BYTES = 16 * 2**20
_BYTES_PER_TASK = 32 * 2**20

# The record and field patterns ignore delimiters inside double quotes.
_RECORD_PATTERN = r'(?:[^"\r\n]++|\r(?!\n|\z)|"[^"]*+")++'
_FIELD_PATTERN = r',((?:[^",]++|"[^"]*+"?)*+)'
_LINE_PATTERN = r"(?:[^\r\n]++|\r(?!\n|\z))++"
_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"
# Extensions that make Spark decompress a file, which would prevent splitting it across tasks.
_COMPRESSED_FILE_PATTERN = r"(?i)\.(bz2|deflate|gz|gzip|lz4|snappy|zst|zstd)$"
_UNBALANCED_QUOTES_EXPR = "IF(unbalanced, 'the quotes do not balance', NULL) AS flaw"


def _split_fields_sql(record_expr: str) -> str:
    """Build SQL that splits a record into unquoted fields. A field missing its closing quote is left unchanged."""
    unquote_expr = """IF(field LIKE '"%"', replace(substr(field, 2, length(field) - 2), '""', '"'), field)"""
    quote_aware_split = f"transform(regexp_extract_all(concat(',', {record_expr}), r'{_FIELD_PATTERN}', 1), field -> {unquote_expr})"
    return f"""IF(contains({record_expr}, '"'), {quote_aware_split}, split({record_expr}, ',', -1))"""


def _with_header_layout(files: DataFrame, header_expr: str) -> DataFrame:
    """Add the header's field count (``width``), the export column ``positions`` and the missing columns (``absent``)."""
    expected_cols = array_of(f"'{name}'" for name in EXPORT_COLUMNS)
    return files.selectExpr(
        "*", f"coalesce({_split_fields_sql(header_expr)}, array()) AS titles"
    ).selectExpr(
        "* EXCEPT (titles)",
        "size(titles) AS width",
        f"transform({expected_cols}, name -> INT(array_position(titles, name) - 1)) AS positions",
        f"array_join(array_except({expected_cols}, titles), ', ') AS absent",
    )


def _extract_export_columns(records: DataFrame) -> DataFrame:
    """Split each ``record`` into fields and select the export columns using its file's header layout."""
    return records.selectExpr(
        "*", f"IF(record_no > 0, {_split_fields_sql('record')}, array()) AS fields"
    ).selectExpr(
        *FILE_KEY,
        "BIGINT(coalesce(record_no, 0)) AS record_no",
        *(
            f"get(fields, positions[{index}]) AS {name}"
            for index, name in enumerate(EXPORT_COLUMNS)
        ),
        "size(fields) > width AS overlong",
        "absent",
        "flaw",
    )


def _split_records(files: DataFrame) -> DataFrame:
    """Explode each file's ``content`` into one row per ``record``, with the file's header layout."""
    content_expr = (
        f"IF(startswith(content, '{_BYTE_ORDER_MARK}'), substr(content, 2), content)"
    )
    with_records = files.selectExpr(
        "*",
        """(octet_length(content) - octet_length(replace(content, '"'))) % 2 = 1 AS unbalanced""",
    ).selectExpr(
        *FILE_KEY,
        _UNBALANCED_QUOTES_EXPR,
        f"regexp_extract_all({content_expr}, IF(unbalanced, r'{_LINE_PATTERN}', r'{_RECORD_PATTERN}'), 0) AS records",
    )
    with_layout = _with_header_layout(with_records, "get(records, 0)")
    return with_layout.selectExpr(
        "* EXCEPT (records)", "posexplode_outer(records) AS (record_no, record)"
    )


def parse_small_exports(files: DataFrame) -> DataFrame:
    """Parse rows of ``file_id``, ``file_name`` and full file ``content`` into records, without a shuffle."""
    return _extract_export_columns(_split_records(files))


def parse_exports(
    files: DataFrame, whole_file_bytes: int = MAX_WHOLE_FILE_BYTES
) -> DataFrame:
    """Parse files of any size like :func:`parse_small_exports`, repartitioning the records of large files."""
    is_large = coalesce(octet_length("content"), lit(0)) > whole_file_bytes
    if files.filter(is_large).isEmpty():
        return parse_small_exports(files)
    repartitioned = _split_records(files.filter(is_large)).repartition(
        get_shuffle_partitions(files.sparkSession), "record_no"
    )
    return _extract_export_columns(
        _split_records(files.filter(~is_large)).union(repartitioned)
    )


class ExportFolder:
    """A folder of CSV exports, read recursively, or a single export file.

    ``file_name`` is a file's path relative to the folder, and ``file_id`` is the numeric prefix of its base name, or 0
    if there is none. Loads order files by id and then by name. Files and folders whose names start with ``_`` or ``.``
    are treated as incomplete uploads or marker files and are excluded from the delivery.

    ``names`` maps each ``file_id`` to its original ``file_name``, for files that were delivered under other names.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        whole_file_bytes: int = MAX_WHOLE_FILE_BYTES,
        names: DataFrame | None = None,
    ):
        self.spark, self.location = spark, location
        self._whole_file_bytes = whole_file_bytes
        self._names = names
        self._depth = Folder(spark, location).depth

    def records(self) -> DataFrame:
        """Read the records of all files currently in the folder."""
        binary_files = self.spark.read.format("binaryFile").load(
            literal_path(self.location), recursiveFileLookup=True
        )
        total_bytes = estimate_size_in_bytes(binary_files)
        # Spark packs only a few dozen files into a partition, however small, and each task writes its own output files.
        num_partitions = max(
            self.spark.sparkContext.defaultParallelism, total_bytes // _BYTES_PER_TASK
        )
        small_files, large_files = (
            files.coalesce(num_partitions) for files in self.by_size(binary_files)
        )
        has_large_files = (
            total_bytes > self._whole_file_bytes and not large_files.isEmpty()
        )
        return self.read(
            list_input_files(binary_files),
            small_files,
            large_files,
            [self.location] if has_large_files else [],
        )

    def by_size(self, binary_files: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split a ``binaryFile`` scan into small files (``path`` and ``content``) and large files (``path`` only)."""
        path = col("_metadata.file_path").alias("path")
        files = binary_files.filter(
            ~col("_metadata.file_name").rlike(_COMPRESSED_FILE_PATTERN)
        )
        is_small = col("length") <= self._whole_file_bytes
        small_files = files.filter(is_small).select(path, col("content").cast("string"))
        return small_files, files.filter(~is_small).select(path)

    def read(
        self,
        listed_files: DataFrame,
        small_files: DataFrame,
        large_files: DataFrame,
        large_locations: Sequence[str],
    ) -> DataFrame:
        """Read the records of ``listed_files``, given their :meth:`by_size` split and the locations of the large files.

        Spark lists empty files but never scans them, so files that are neither small nor large get a placeholder row.
        """
        records = parse_small_exports(self._keyed(small_files))
        scanned_files = small_files.select("path")
        if large_locations:
            records = records.unionByName(
                self._read_in_blocks(large_files, large_locations)
            )
            scanned_files = scanned_files.union(large_files)
        skipped_files = self._keyed(listed_files).join(
            self._keyed(scanned_files), list(FILE_KEY), "anti"
        )
        skip_reason = when(
            col("path").rlike(_COMPRESSED_FILE_PATTERN), "the file is compressed"
        ).otherwise("the file is empty")
        placeholders = skipped_files.withColumn("flaw", skip_reason).selectExpr(
            *FILE_KEY,
            "0L AS record_no",
            "false AS overlong",
            f"'{', '.join(EXPORT_COLUMNS)}' AS absent",
            "flaw",
        )
        return records.unionByName(placeholders, allowMissingColumns=True)

    def as_delivered(self, files: DataFrame) -> DataFrame:
        """Restore the original ``file_name`` values in a DataFrame with one row per file."""
        if self._names is None:
            return files
        joined = files.join(
            self._names.selectExpr("file_id", "file_name AS delivered"),
            "file_id",
            "left",
        )
        return joined.withColumn(
            "file_name", coalesce("delivered", "file_name")
        ).select(*files.columns)

    def _keyed(self, files: DataFrame) -> DataFrame:
        """Add the file key columns, derived from the URL-encoded ``path``."""
        relative_path_expr = (
            f"regexp_replace(path, '^[^:/]+:(//[^/]*)?(/[^/]+){{{self._depth}}}/', '')"
        )
        return files.selectExpr(
            "coalesce(try_cast(regexp_substr(substring_index(path, '/', -1), '^-?[0-9]+') AS BIGINT), 0) AS file_id",
            f"url_decode(replace({relative_path_expr}, '+', '%2B')) AS file_name",
            "*",
        )

    def _read_in_blocks(
        self, large_files: DataFrame, locations: Sequence[str]
    ) -> DataFrame:
        text_df = self.spark.read.text(
            list(map(literal_path, locations)), lineSep="\n", recursiveFileLookup=True
        )
        is_large = col("_metadata.file_size") > self._whole_file_bytes
        headers, records = extract_numbered_records(
            text_df.filter(
                is_large & ~col("_metadata.file_name").rlike(_COMPRESSED_FILE_PATTERN)
            )
        )
        headers = self._keyed(headers.withColumn("path", col("file")))
        with_headers = self._keyed(large_files).join(headers, list(FILE_KEY), "left")
        layouts = _with_header_layout(
            with_headers.selectExpr(
                "file", *FILE_KEY, "record", _UNBALANCED_QUOTES_EXPR
            ),
            "record",
        ).drop("record")
        layouts = checkpoint_and_measure(layouts)
        return _extract_export_columns(
            join_lookups(records, layouts, on="file").unionByName(
                layouts.rows, allowMissingColumns=True
            )
        )
