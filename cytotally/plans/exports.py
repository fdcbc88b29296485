"""Clean, cast and validate raw export rows before they are loaded into the store."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit

from cytotally.functions.parsing import is_present, parse_integer, null_if_missing
from cytotally.functions.sql import to_aliased_columns
from cytotally.operators.dedup import keep_first
from cytotally.operators.joins import join_lookups
from cytotally.plans import faults
from cytotally.schema import (
    EXPORT_COLUMNS,
    INTEGER_COLUMNS,
    SAMPLE_COLUMNS,
    SUBJECT_ATTRIBUTES,
    UNKNOWN_RESPONSE,
)
from cytotally.sources.csv_exports import FILE_KEY
from cytotally.workspace import checkpoint, checkpoint_and_measure, stage


def nullify_missing_markers(export: DataFrame) -> DataFrame:
    """Replace the export's missing-value markers with null."""
    return export.withColumns({name: null_if_missing(name) for name in EXPORT_COLUMNS})


def clean_text(export: DataFrame) -> DataFrame:
    """Apply :func:`nullify_missing_markers` and rename ``subject`` to ``subject_id``."""
    return nullify_missing_markers(export).withColumnRenamed("subject", "subject_id")


def conform_to_schema(export: DataFrame) -> DataFrame:
    """Rename and cast columns to the store's schema and add a ``faults`` bitmask. Invalid numbers become null."""

    def parse_column(name: str) -> Column:
        return parse_integer(name) if name in INTEGER_COLUMNS else null_if_missing(name)

    def build_fault_expr(name: str) -> str:
        fault = faults.missing_bit(name)
        if name in INTEGER_COLUMNS:
            fault = f"IF({is_present(name)}, {faults.invalid_bit(name)}, {fault})"
        return f"IF(typed_{name} IS NULL, {fault}, 0)"

    conformed = export.withColumns(
        {f"typed_{name}": parse_column(name) for name in EXPORT_COLUMNS}
    ).selectExpr(
        *(
            f"typed_{name} AS {name}" if name in EXPORT_COLUMNS else name
            for name in export.columns
        ),
        f"{' | '.join(map(build_fault_expr, faults.REQUIRED))} AS faults",
    )
    return conformed.withColumnRenamed("subject", "subject_id")


def invalid_columns() -> Column:
    """Return the comma-separated names of a conformed row's invalid columns."""
    name_exprs = (
        f"IF({faults.has_any_fault(faults.invalid_bit(name))}, '{name}', NULL)"
        for name in INTEGER_COLUMNS
    )
    return expr(f"concat_ws(',', {', '.join(name_exprs)})")


def fill_response(subjects: DataFrame) -> DataFrame:
    """Fill null responses with ``unknown``, leaving all other values unchanged."""
    return subjects.fillna({"response": UNKNOWN_RESPONSE})


def first_row_per_subject(
    df: DataFrame,
    *extra_aggs: Column,
    order: str = "source_order",
    carry: Sequence[str] = (),
) -> DataFrame:
    """Return the attributes and ``carry`` columns from each subject's first row, along with ``extra_aggs``.

    Null responses are filled after deduplication, so a later row's response never replaces a missing one.
    """
    attributes = df.select("subject_id", order, *SUBJECT_ATTRIBUTES, *carry)
    return fill_response(keep_first(attributes, ["subject_id"], [order], *extra_aggs))


def summarise_faults(export: DataFrame) -> DataFrame:
    """Aggregate the export in a single scan to one row per distinct ``faults`` bitmask.

    ``row_count`` is the number of rows with that bitmask and ``first_row`` is the earliest. ``subjects`` and
    ``first_opening`` are the same metrics over each subject's first row. Rows with a null subject count as one subject.
    """
    per_subject = (
        conform_to_schema(export)
        .groupBy("subject_id", "faults")
        .agg(*to_aliased_columns(row_count="count(*)", first_row="min(source_order)"))
        .selectExpr(
            "*", "first_row = min(first_row) OVER (PARTITION BY subject_id) AS opens"
        )
    )
    return per_subject.groupBy("faults").agg(
        *to_aliased_columns(
            row_count="sum(row_count)",
            first_row="min(first_row)",
            subjects="count_if(opens)",
            first_opening="min(first_row) FILTER (WHERE opens)",
        )
    )


@dataclass(frozen=True)
class ValidatedExport:
    """An export split into valid ``samples``, their ``subjects``, and the invalid rows in ``quarantine``.

    ``export_id`` is a content hash that is independent of row order and partitioning.
    """

    export_id: str
    subjects: DataFrame
    samples: DataFrame
    quarantine: DataFrame


def validate_export(
    export: DataFrame, trusted: DataFrame | None = None
) -> ValidatedExport:
    """Quarantine rows with an invalid sample value, and all rows of subjects whose first row has an invalid attribute.

    Attribute validation is skipped for the subjects in ``trusted``.
    """
    staged = stage(
        conform_to_schema(export).withColumn("row_hash", expr("xxhash64(*)")),
        "export-rows",
        export_id="md5(concat_ws(':', count(*), bit_xor(row_hash)))",
    )
    conformed = staged.rows
    export_id = staged.figures["export_id"]
    has_valid_sample = expr(
        f"any(NOT {faults.has_any_fault(faults.SAMPLE_FAULT_MASK)}) AS sampled"
    )
    subjects = first_row_per_subject(
        conformed.filter("subject_id IS NOT NULL"), has_valid_sample, carry=["faults"]
    )
    attribute_faults_expr = f"faults & {faults.ATTRIBUTE_FAULT_MASK}"
    if trusted is not None:
        subjects = subjects.join(
            trusted.selectExpr("subject_id", "true AS trusted"), "subject_id", "left"
        )
        attribute_faults_expr = f"IF(trusted, 0, {attribute_faults_expr})"
    subjects = checkpoint(subjects.withColumn("inherited", expr(attribute_faults_expr)))

    invalid_subjects = checkpoint_and_measure(
        subjects.filter("inherited != 0").select("subject_id", "inherited")
    )
    validated = join_lookups(
        conformed, invalid_subjects, on="subject_id", how="left"
    ).withColumn(
        "faults",
        expr(f"(faults & {faults.SAMPLE_FAULT_MASK}) | coalesce(inherited, 0)"),
    )
    return ValidatedExport(
        export_id=export_id,
        subjects=subjects.filter("sampled AND inherited = 0").select(
            "subject_id", "source_order", *SUBJECT_ATTRIBUTES
        ),
        samples=validated.filter("faults = 0").select("source_order", *SAMPLE_COLUMNS),
        quarantine=validated.filter("faults != 0").select(
            lit(export_id).alias("export_id"),
            "source_order",
            "subject_id",
            "sample",
            expr(faults.describe_faults()).alias("reason"),
        ),
    )


def validate_files(records: DataFrame) -> DataFrame:
    """Validate conformed CSV records and return one result per file.

    A record is invalid if it has more fields than the header, has an invalid sample value, or is a subject's first in
    the file and has an invalid attribute. A file is ``accepted`` if it has every column, no file-level error (``flaw``)
    and no invalid records; otherwise ``reason`` explains the rejection. First records are found with a two-stage
    aggregation, which avoids a window over a very large file or subject.
    """
    record_faults = records.selectExpr(
        *FILE_KEY,
        "absent",
        "flaw",
        "subject_id",
        "nullif(record_no, 0) AS place",
        f"IF(record_no = 0, 0, IF(overlong, {faults.EXTRA_FIELDS_BIT}, faults & {faults.SAMPLE_FAULT_MASK})) AS anywhere",
        f"faults & {faults.ATTRIBUTE_FAULT_MASK} AS if_opening",
    )
    per_subject = record_faults.groupBy(*FILE_KEY, "absent", "flaw", "subject_id").agg(
        *to_aliased_columns(
            records="count(place)",
            faulty="count_if(anywhere != 0)",
            first_faulty="min(place) FILTER (WHERE anywhere != 0)",
            first_faults="min_by(anywhere, place) FILTER (WHERE anywhere != 0)",
            opening="min(place)",
            opening_faults="min_by(IF(anywhere = 0, if_opening, 0), place)",
        )
    )
    first_bad_expr = "IF(opening_faults != 0, opening, first_faulty)"
    per_file = per_subject.groupBy(*FILE_KEY, "absent", "flaw").agg(
        *to_aliased_columns(
            records="sum(records)",
            bad="sum(faulty) + count_if(opening_faults != 0)",
            first_bad=f"min({first_bad_expr})",
            faults=f"min_by(IF(opening_faults != 0, opening_faults, first_faults), {first_bad_expr})",
        )
    )
    return per_file.select(
        *FILE_KEY,
        "records",
        *to_aliased_columns(
            absent_columns="BIGINT(IF(absent = '', 0, size(split(absent, ','))))",
            bad_records="IF(absent = '', bad, NULL)",
            first_bad_record="IF(absent = '', first_bad, NULL)",
            accepted="flaw IS NULL AND absent = '' AND bad = 0",
            reason=f"""CASE WHEN flaw IS NOT NULL THEN flaw
                            WHEN absent != '' THEN concat('the header lacks ', absent)
                            ELSE concat('record ', first_bad, ': ', {faults.describe_faults()}) END""",
        ),
    )
