"""DuckDB reference queries for the expected output of the loading jobs."""

from cytotally.jobs.shared_sql import (
    ATTRIBUTES,
    COUNT_COLUMNS,
    MEASUREMENT,
    TOTAL_COUNT,
    WITH_PROJECTS,
)

_COLUMNS = f"project, subject, condition, age, sex, treatment, response, sample, {MEASUREMENT}".split(
    ", "
)
_NUMERIC_COLUMNS = f"age, time_from_treatment_start, {COUNT_COLUMNS}".split(", ")
_MISSING_MARKERS = """(
    '', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'None',
    'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'
)"""
_FILLED_ATTRIBUTES = (
    "project, condition, age, sex, treatment, coalesce(response, 'unknown') AS response"
)


def _all_not_null(columns: str) -> str:
    return (
        "(" + " AND ".join(f"{name} IS NOT NULL" for name in columns.split(", ")) + ")"
    )


_SAMPLE_OK = _all_not_null(f"subject_id, sample, {MEASUREMENT}")
_ATTRIBUTES_OK = _all_not_null("project, condition, age, sex, treatment")


def parse_integer_sql(text: str) -> str:
    """Return a SQL expression that parses a string as an integer, yielding null if it is invalid."""
    digits = f"split_part(trim({text}), '.', 1)"
    return rf"IF(regexp_full_match({text}, ' *[+-]?[0-9]+(\.0*)? *'), TRY_CAST({digits} AS BIGINT), NULL)"


def _cleaning_ctes(source: str) -> str:
    """Build the CTEs ``cleaned`` (missing-value markers set to null) and ``typed`` (numeric columns also cast)."""
    nullify_exprs = ", ".join(
        f"IF({name} IN {_MISSING_MARKERS}, NULL, {name}) AS {name}" for name in _COLUMNS
    )
    cast_exprs = ", ".join(
        f"{parse_integer_sql(name)} AS {name}" for name in _NUMERIC_COLUMNS
    )
    invalid_exprs = ", ".join(
        f"IF({name} IS NOT NULL AND {parse_integer_sql(name)} IS NULL, '{name}', NULL)"
        for name in _NUMERIC_COLUMNS
    )
    return f"""
cleaned AS (SELECT * EXCLUDE (subject), subject AS subject_id FROM (SELECT * REPLACE ({nullify_exprs}) FROM {source})),
typed AS (SELECT * REPLACE ({cast_exprs}), concat_ws(',', {invalid_exprs}) AS invalid_columns FROM cleaned)"""


def first_rows(source: str, order_by: str = "source_order") -> str:
    """Return a subquery that selects each subject's first row."""
    return f"(SELECT * FROM {source} QUALIFY row_number() OVER (PARTITION BY subject_id ORDER BY {order_by}) = 1)"


TYPED_EXPORT = _cleaning_ctes("cell_counts")


def _validation_ctes(subject_predicate: str) -> str:
    return f"""{TYPED_EXPORT},
firsts AS {first_rows("typed")},
good AS (SELECT * FROM typed WHERE {_SAMPLE_OK} AND subject_id IN (SELECT subject_id FROM firsts WHERE {subject_predicate})),
subjects AS (SELECT subject_id, source_order, {_FILLED_ATTRIBUTES} FROM firsts SEMI JOIN good USING (subject_id))"""


VALIDATED_EXPORT = _validation_ctes(_ATTRIBUTES_OK)

_FIELDS_BY_HEADER = ", ".join(
    f"r.fields[list_position(h.fields, '{name}')] AS {name}" for name in _COLUMNS
)
VALIDATED_FILES = rf"""
split AS (
    SELECT file_id, regexp_extract_all(regexp_replace(content, '^\x{{FEFF}}', ''), '(?:"[^"]*"|[^"\r\n])+') AS texts
    FROM count_files
),
parsed AS (
    SELECT file_id, place - 1 AS record_no, [
        IF(f LIKE '"%', replace(f[2:-2], '""', '"'), f)
        FOR f IN regexp_extract_all(text || ',', '((?:"[^"]*"|[^",])*),', 1)
    ] AS fields
    FROM (SELECT file_id, unnest(texts) AS text, generate_subscripts(texts, 1) AS place FROM split)
),
headers AS (SELECT * FROM parsed WHERE record_no = 0),
records AS (
    SELECT file_id, r.record_no, len(r.fields) > len(h.fields) AS overlong, {_FIELDS_BY_HEADER}
    FROM parsed r JOIN headers h USING (file_id) WHERE r.record_no > 0
),
{_cleaning_ctes("records")},
marked AS (
    SELECT file_id, record_no, overlong OR NOT {_SAMPLE_OK}
        OR (record_no = min(record_no) OVER (PARTITION BY file_id, subject_id) AND NOT {_ATTRIBUTES_OK}) AS bad
    FROM typed
),
verdicts AS (
    SELECT file_id, file_name, count(m.record_no) AS records, absent_columns,
           IF(absent_columns = 0, count(*) FILTER (bad), NULL) AS bad_records,
           IF(absent_columns = 0, min(m.record_no) FILTER (bad), NULL) AS first_bad_record,
           coalesce(bad_records = 0, false) AS accepted
    FROM (
        SELECT file_id, file_name, 15 - coalesce(len(list_intersect({_COLUMNS}, fields)), 0) AS absent_columns
        FROM count_files LEFT JOIN headers USING (file_id)
    ) LEFT JOIN marked m USING (file_id)
    GROUP BY file_id, file_name, absent_columns
),
loaded AS (
    SELECT *, row_number() OVER (ORDER BY file_id, record_no) AS treatment_id
    FROM typed WHERE file_id IN (SELECT file_id FROM verdicts WHERE accepted)
),
subjects AS (
    SELECT subject_id, row_number() OVER (ORDER BY treatment_id) AS patient_id, file_id AS first_file_id, {_FILLED_ATTRIBUTES}
    FROM {first_rows("loaded", "treatment_id")}
),
flat AS (SELECT treatment_id, subjects.*, sample, {MEASUREMENT} FROM loaded JOIN subjects USING (subject_id))"""

CSV_RECORDS = f"""
WITH {VALIDATED_FILES}
SELECT file_id, record_no, project, subject_id AS subject, {", ".join(_COLUMNS[2:])} FROM cleaned
"""

FILE_VALIDATION_RESULTS = f"WITH {VALIDATED_FILES} SELECT * FROM verdicts"

LOADED_RECORDS = f"WITH {VALIDATED_FILES} SELECT * EXCLUDE (first_file_id) FROM flat"

SAMPLE_TEXT = f"WITH {TYPED_EXPORT} SELECT source_order, subject_id, sample, {MEASUREMENT} FROM cleaned"

TYPED_ROWS = f"WITH {TYPED_EXPORT} SELECT * FROM typed"

FILLED_RESPONSES = f"""
WITH {TYPED_EXPORT} SELECT source_order, subject_id, coalesce(response, 'unknown') AS response FROM cleaned
"""

FIRST_ROW_PER_SUBJECT = f"""
WITH {TYPED_EXPORT},
counted AS (SELECT *, count(*) OVER (PARTITION BY subject_id) AS row_count FROM cleaned WHERE subject_id IS NOT NULL)
SELECT subject_id, source_order, {_FILLED_ATTRIBUTES}, row_count FROM {first_rows("counted")}
"""

NUMBERED_ROWS = "SELECT source_order, sample, row_number() OVER (ORDER BY source_order) AS row_id FROM cell_counts"

_NUMBERED_SUBJECTS = f"""
(SELECT subject_id, row_number() OVER (ORDER BY source_order) AS patient_id, {ATTRIBUTES} FROM subjects)"""

NORMALIZED_ROWS = f"""
WITH {VALIDATED_EXPORT}
SELECT row_number() OVER (ORDER BY source_order) AS treatment_id, s.*, sample, {MEASUREMENT}
FROM good JOIN {_NUMBERED_SUBJECTS} s USING (subject_id)
"""

REFRESHED_SUBJECTS = f"""
WITH {VALIDATED_EXPORT}
SELECT s.*, count(*) AS sample_count, sum({TOTAL_COUNT})::BIGINT AS cell_total
FROM good JOIN {_NUMBERED_SUBJECTS} s USING (subject_id) GROUP BY ALL
"""

TABLE_SIZES = """
SELECT 'projects' AS table_name, count(*) AS row_count FROM projects
UNION ALL SELECT 'patients', count(*) FROM patients
UNION ALL SELECT 'treatments', count(*) FROM treatments
"""

STRICT_RELOAD_OUTCOME = f"""
WITH {TYPED_EXPORT},
firsts AS {first_rows("typed")},
census AS (
    SELECT 'treatments' AS table_name, count(*) AS candidate_rows, count(*) FILTER (NOT {_SAMPLE_OK}) AS violating_rows
    FROM typed
    UNION ALL SELECT 'projects', count(*), count(*) FILTER (NOT {_all_not_null("subject_id, project")}) FROM firsts
    UNION ALL
    SELECT 'patients', count(*), count(*) FILTER (NOT {_all_not_null("subject_id, condition, age, sex, treatment")})
    FROM firsts
)
SELECT c.*, IF(loaded, candidate_rows, row_count) AS stored_rows
FROM (SELECT *, sum(violating_rows) OVER () = 0 AS loaded FROM census) c JOIN ({TABLE_SIZES}) USING (table_name)
"""

_REGISTERED = (
    "subject_id IN (SELECT subject_id FROM projects JOIN patients USING (subject_id))"
)
APPENDED_ROWS = f"""
WITH {_validation_ctes(f"{_ATTRIBUTES_OK} OR {_REGISTERED}")},
all_patients AS (
    SELECT subject_id, patient_id, response FROM patients
    UNION ALL
    SELECT subject_id, (SELECT coalesce(max(patient_id), 0) FROM patients) + row_number() OVER (ORDER BY source_order),
           response
    FROM subjects ANTI JOIN patients USING (subject_id)
),
all_projects AS (FROM projects UNION ALL SELECT subject_id, project FROM subjects ANTI JOIN projects USING (subject_id))
SELECT (SELECT coalesce(max(treatment_id), 0) FROM treatments) + row_number() OVER (ORDER BY source_order)
           AS treatment_id,
       source_order, subject_id, sample, patient_id, all_projects.project, all_patients.response
FROM good JOIN all_patients USING (subject_id) JOIN all_projects USING (subject_id)
"""

MERGED_ROWS = f"""
WITH {VALIDATED_EXPORT},
latest AS (FROM good QUALIFY source_order = max(source_order) OVER (PARTITION BY subject_id, sample)),
merged AS (
    SELECT subject_id, sample, {MEASUREMENT}, 'kept' AS action
    FROM treatments ANTI JOIN latest USING (subject_id, sample)
    UNION ALL
    SELECT subject_id, sample, {MEASUREMENT}, 'replaced' FROM latest SEMI JOIN treatments USING (subject_id, sample)
    UNION ALL
    SELECT subject_id, sample, {MEASUREMENT}, 'inserted' FROM latest ANTI JOIN treatments USING (subject_id, sample)
)
SELECT merged.*, coalesce(s.project, projects.project) AS project, coalesce(s.response, patients.response) AS response
FROM merged
LEFT JOIN subjects s USING (subject_id) LEFT JOIN projects USING (subject_id) LEFT JOIN patients USING (subject_id)
"""

BACKFILLED_PATIENTS = f"""
WITH {TYPED_EXPORT}, news AS {first_rows("cleaned WHERE response <> 'unknown'")}
SELECT patient_id, p.subject_id, p.response AS old_response, coalesce(n.response, p.response) AS response, source_order
FROM patients p LEFT JOIN news n ON n.subject_id = IF(p.response = 'unknown', p.subject_id, NULL)
"""

FLAT_SAMPLES = f"SELECT treatment_id, subject_id AS subject, {ATTRIBUTES}, sample, {MEASUREMENT} FROM {WITH_PROJECTS}"

STORED_SAMPLES = "SELECT * FROM treatments"


def _most_common_spelling(column: str) -> str:
    """Return SQL for each value's most common spelling. Requires per-spelling row counts in ``<column>_rows``."""
    key = f"translate(trim({column}, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
    return f"first({column}) OVER (PARTITION BY {key} ORDER BY {column}_rows DESC, {column}) AS {column}"


def _standardize_spellings(table: str, *columns: str) -> str:
    count_exprs = ", ".join(
        f"count(*) OVER (PARTITION BY {column}) AS {column}_rows" for column in columns
    )
    return f"(SELECT * REPLACE ({', '.join(map(_most_common_spelling, columns))}) FROM (SELECT *, {count_exprs} FROM {table}))"


_INVALID_COUNTS = f"(least({COUNT_COLUMNS}) < 0 OR ({COUNT_COLUMNS}) = (0, 0, 0, 0, 0))"
CURATED_SAMPLES = f"""
SELECT treatment_id, subject_id, sample,
       CASE WHEN patient_id IS NULL OR project IS NULL THEN 'orphan'
            WHEN {_INVALID_COUNTS} THEN 'failed'
            WHEN treatment_id < max(treatment_id) FILTER (NOT {_INVALID_COUNTS}) OVER (PARTITION BY subject_id, sample)
            THEN 'superseded'
            ELSE 'kept' END AS status,
       sample_type, condition, sex, treatment, response
FROM {_standardize_spellings("treatments", "sample_type")}
LEFT JOIN {_standardize_spellings("patients", "condition", "sex", "treatment", "response")} USING (subject_id)
LEFT JOIN projects USING (subject_id)
"""

SUBJECTS_AFTER_ARCHIVING = """
SELECT IF(project = (SELECT project FROM projects GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1), 'archive', 'live')
           AS store,
       subject_id, project, patient_id, count(treatment_id) AS sample_count, max(treatment_id) AS last_treatment_id
FROM projects FULL JOIN patients USING (subject_id) FULL JOIN treatments USING (subject_id)
GROUP BY 2, 3, 4
"""
