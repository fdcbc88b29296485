"""Column names, table schemas and key constraints."""

from pyspark.sql.types import (
    ArrayType,
    DataType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Cell population count columns, in report order.
POPULATIONS = ("b_cell", "cd8_t_cell", "cd4_t_cell", "nk_cell", "monocyte")
DAY = "time_from_treatment_start"

RESPONSE_LABELS = {"yes": "Responder", "no": "Non-responder"}
UNKNOWN_RESPONSE = "unknown"

PATIENT_ATTRIBUTES = ("condition", "age", "sex", "treatment", "response")
SUBJECT_ATTRIBUTES = ("project", *PATIENT_ATTRIBUTES)
MEASUREMENT_COLUMNS = ("sample_type", DAY, *POPULATIONS)
SAMPLE_KEY = ("subject_id", "sample")
SAMPLE_COLUMNS = (*SAMPLE_KEY, *MEASUREMENT_COLUMNS)

EXPORT_COLUMNS = (
    "project",
    "subject",
    *PATIENT_ATTRIBUTES,
    "sample",
    *MEASUREMENT_COLUMNS,
)
INTEGER_COLUMNS = ("age", DAY, *POPULATIONS)

_ID_COLUMNS = ("patient_id", "treatment_id", "source_order", "file_id", "message_id")
_COLUMN_TYPES: dict[str, DataType] = {
    **dict.fromkeys((*INTEGER_COLUMNS, *_ID_COLUMNS), LongType()),
    **dict.fromkeys(("received_at", "sent_at", "measured_at"), TimestampType()),
    "responses": ArrayType(StringType()),
}


def _build_schema(*columns: str) -> StructType:
    return StructType(
        [StructField(name, _COLUMN_TYPES.get(name, StringType())) for name in columns]
    )


SCHEMAS = {
    "projects": _build_schema("subject_id", "project"),
    "patients": _build_schema("patient_id", "subject_id", *PATIENT_ATTRIBUTES),
    "treatments": _build_schema("treatment_id", *SAMPLE_COLUMNS),
    "cell_counts": StructType(
        [
            StructField("source_order", LongType()),
            *(StructField(c, StringType()) for c in EXPORT_COLUMNS),
        ]
    ),
    "count_files": _build_schema("file_id", "file_name", "received_at", "content"),
    "sample_feed": _build_schema(
        "message_id", "sent_at", "measured_at", *SAMPLE_COLUMNS
    ),
    "saved_cohorts": _build_schema(
        "cohort", "condition", "treatment", "sample_type", DAY, "sex", "responses"
    ),
}

# Primary keys of the three study tables. No column may be null, and every subject_id in
# patients and treatments must exist in projects.
PRIMARY_KEYS = {
    "projects": "subject_id",
    "patients": "patient_id",
    "treatments": "treatment_id",
}
STUDY_TABLES = tuple(PRIMARY_KEYS)
