"""DuckDB reference queries for the expected output of the data quality jobs."""

from cytotally.jobs.loading_sql import TYPED_EXPORT, first_rows, parse_integer_sql
from cytotally.jobs.shared_sql import (
    ATTRIBUTES,
    COUNT_COLUMNS,
    MEASUREMENT,
    TOTAL_COUNT,
    percentages,
)


def _null_check_sql(column: str, source: str) -> str:
    is_invalid = f"list_contains(string_split(invalid_columns, ','), '{column}')"
    return f"""
SELECT '{column.removesuffix("_id")}' AS column_name, count(*) AS checked_rows,
       count(*) FILTER ({column} IS NULL AND NOT {is_invalid}) AS missing_rows,
       count(*) FILTER ({is_invalid}) AS invalid_rows, min(source_order) FILTER ({column} IS NULL) AS first_violation
FROM {source}"""


_NULL_CHECKS = [
    *(
        _null_check_sql(column, "typed")
        for column in f"subject_id, sample, {MEASUREMENT}".split(", ")
    ),
    *(
        _null_check_sql(column, "firsts")
        for column in ("project", "condition", "age", "sex", "treatment")
    ),
]
REQUIRED_VALUE_COUNTS = f"""
WITH {TYPED_EXPORT}, firsts AS {first_rows("typed WHERE subject_id IS NOT NULL")}
{" UNION ALL ".join(_NULL_CHECKS)}
"""

REPEATED_KEYS = f"""
WITH {TYPED_EXPORT}
SELECT key_name, key_value, count(*) AS occurrences
FROM (
    SELECT 'projects.subject_id' AS key_name, subject_id AS key_value FROM projects
    UNION ALL SELECT DISTINCT 'projects.subject_id', subject_id FROM cleaned WHERE subject_id IS NOT NULL
    UNION ALL SELECT 'sample_feed.message_id', message_id::VARCHAR FROM sample_feed
)
GROUP BY ALL HAVING count(*) > 1
"""

ORPHANS = """
SELECT table_name, subject_id, count(*) AS orphan_rows, min(id) AS first_id
FROM (
    SELECT 'patients' AS table_name, subject_id, patient_id AS id FROM patients
    UNION ALL SELECT 'treatments', subject_id, treatment_id FROM treatments
    UNION ALL SELECT 'sample_feed', subject_id, message_id FROM sample_feed
) ANTI JOIN projects USING (subject_id)
WHERE subject_id IS NOT NULL GROUP BY ALL
"""

SAMPLE_CHANGES = f"""
WITH {TYPED_EXPORT},
incoming AS (
    SELECT subject_id, sample, list_sort(list(struct_pack({MEASUREMENT}))) AS contents
    FROM typed WHERE subject_id IS NOT NULL AND sample IS NOT NULL GROUP BY ALL
),
held AS (
    SELECT subject_id, sample, list_sort(list(struct_pack({MEASUREMENT}))) AS contents
    FROM treatments SEMI JOIN incoming USING (subject_id) GROUP BY ALL
)
SELECT subject_id, sample, coalesce(len(h.contents), 0) AS stored_rows, coalesce(len(i.contents), 0) AS export_rows,
       CASE WHEN stored_rows = 0 THEN 'added' WHEN export_rows = 0 THEN 'dropped'
            WHEN h.contents = i.contents THEN 'same' ELSE 'changed' END AS status
FROM held h FULL JOIN incoming i USING (subject_id, sample)
"""

MEAN_SHIFTS = f"""
WITH {TYPED_EXPORT},
incoming AS (
    SELECT sample_type, population, count(*) AS export_n, avg(percentage) AS export_mean
    FROM {percentages("typed WHERE sample_type IS NOT NULL")} GROUP BY ALL
),
held AS (
    SELECT sample_type, population, count(*) AS n, avg(percentage) AS stored_mean, stddev_samp(percentage) AS std
    FROM {percentages("treatments")} GROUP BY ALL
)
SELECT incoming.*, coalesce(n, 0) AS stored_n, stored_mean, (export_mean - stored_mean) / nullif(std, 0) AS shift
FROM incoming LEFT JOIN held USING (sample_type, population)
"""

ATTRIBUTE_CONFLICTS = f"""
WITH {TYPED_EXPORT},
stated AS (
    SELECT *, first_value(value) OVER (PARTITION BY subject_id, attribute ORDER BY source_order) AS kept_value
    FROM (
        SELECT subject_id, source_order, unnest({ATTRIBUTES.split(", ")}) AS attribute, unnest([{ATTRIBUTES}]) AS value
        FROM cleaned WHERE subject_id IS NOT NULL
    )
)
SELECT subject_id, attribute, kept_value, arg_min(value, source_order) AS other_value,
       min(source_order) AS first_conflict, count(*) AS conflict_rows
FROM stated
WHERE value IS NOT NULL AND value IS DISTINCT FROM kept_value
  AND NOT coalesce(attribute = 'age' AND {parse_integer_sql("value")} = {parse_integer_sql("kept_value")}, false)
GROUP BY ALL
"""

REPEATED_SAMPLES = f"""
SELECT sample, count(*) AS row_count, count(DISTINCT subject_id) AS subject_count,
       count(DISTINCT (subject_id, {MEASUREMENT})) AS version_count,
       min(treatment_id) AS first_id, max(treatment_id) AS last_id,
       CASE WHEN subject_count > 1 THEN 'shared' WHEN version_count = 1 THEN 'copy' ELSE 'rerun' END AS kind
FROM treatments GROUP BY sample HAVING count(*) > 1
"""

SUBJECT_GROUPS = """
WITH RECURSIVE uses AS (SELECT DISTINCT sample, subject_id FROM treatments),
links AS (
    SELECT DISTINCT a.subject_id, b.subject_id AS other
    FROM uses a JOIN uses b ON a.sample = b.sample AND a.subject_id <> b.subject_id
),
reached AS (
    SELECT * FROM links
    UNION SELECT reached.subject_id, links.other FROM reached JOIN links ON links.subject_id = reached.other
)
SELECT subject_id, min(other) AS group_id, count(*) AS group_size FROM reached GROUP BY subject_id
"""

SPELLING_VARIANTS = """
WITH counted AS (
    SELECT column_name, value, count(*) AS row_count
    FROM (
        SELECT unnest(['condition', 'sex', 'treatment', 'response']) AS column_name,
               unnest([condition, sex, treatment, response]) AS value
        FROM patients
        UNION ALL SELECT 'sample_type', sample_type FROM treatments
    )
    GROUP BY ALL
)
SELECT *, first_value(value) OVER variants AS usual_value, first_value(row_count) OVER variants AS usual_count
FROM counted
WINDOW variants AS (
    PARTITION BY column_name, translate(trim(value, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
    ORDER BY row_count DESC, value
)
QUALIFY value <> usual_value
"""

PROJECT_SCORECARD = f"""
WITH enrolled AS (
    SELECT project, count(*) AS subjects, count(*) FILTER (response = 'unknown') AS unknown_response,
           count(*) FILTER (subject_id NOT IN (
               SELECT subject_id FROM treatments WHERE sample_type = 'PBMC' AND time_from_treatment_start = 0
           )) AS without_baseline
    FROM projects LEFT JOIN patients USING (subject_id) GROUP BY project
),
measured AS (
    SELECT project, count(treatment_id) AS samples, count(*) FILTER ({TOTAL_COUNT} = 0) AS zero_total,
           count(*) FILTER (least({COUNT_COLUMNS}) < 0) AS negative_count, median({TOTAL_COUNT}::DOUBLE) AS median_total
    FROM projects LEFT JOIN treatments USING (subject_id) GROUP BY project
)
SELECT * FROM enrolled JOIN measured USING (project)
"""
