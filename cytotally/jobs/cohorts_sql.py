"""DuckDB reference queries defining the expected results of the cohort jobs."""

from cytotally.jobs.shared_sql import (
    BASELINE_ROWS,
    RESPONSE_LABEL,
    MALE_ROWS,
    POPULATION_NAMES,
    POPULATION_POSITION,
    RESPONSE_ROWS,
    RESPONSE_GROUP_STATS,
    RESPONSE_GROUP_SIZES,
    TREATED_FILTER,
    WITH_PATIENTS,
    WITH_PROJECTS,
    percentages,
    ratio_text,
    unpivoted,
)

COHORT_MEMBERS = f"SELECT * EXCLUDE (patient_id) FROM {RESPONSE_ROWS}"

SAMPLES_WITH_PATIENTS = f"SELECT * EXCLUDE (patient_id) FROM {WITH_PATIENTS}"

UNCLEAR_RESPONSES = (
    "SELECT * FROM patients WHERE response IS NULL OR response NOT IN ('yes', 'no')"
)

STRICT_LABELS = f"SELECT patient_id, response, {RESPONSE_LABEL} AS label FROM patients"

DISPLAY_LABELS = f"SELECT patient_id, response, coalesce({RESPONSE_LABEL}, response) AS label FROM patients"

BASELINE_SAMPLES = (
    f"SELECT sample, subject_id, project, response, sex FROM {BASELINE_ROWS}"
)

BASELINE_TOTAL = f"SELECT count(*) AS total_samples FROM {BASELINE_ROWS}"

SAMPLES_BY_PROJECT = (
    f"SELECT project, count(*) AS sample_count FROM {BASELINE_ROWS} GROUP BY ALL"
)

SUBJECTS_BY_RESPONSE = f"SELECT response, count(DISTINCT subject_id) AS subject_count FROM {BASELINE_ROWS} GROUP BY ALL"

SUBJECTS_BY_SEX = f"SELECT sex, count(DISTINCT subject_id) AS subject_count FROM {BASELINE_ROWS} GROUP BY ALL"

STACKED_BREAKDOWN = f"""
SELECT 'total' AS dimension, 'all' AS value, 'all' AS label, total_samples AS n FROM ({BASELINE_TOTAL})
UNION ALL SELECT 'project', project, project, sample_count FROM ({SAMPLES_BY_PROJECT})
UNION ALL SELECT 'response', response, coalesce({RESPONSE_LABEL}, response), subject_count FROM ({SUBJECTS_BY_RESPONSE})
UNION ALL SELECT 'sex', sex, sex, subject_count FROM ({SUBJECTS_BY_SEX})
"""

CROSSTAB = f"""
SELECT project, response, sex, count(*) AS sample_count, count(DISTINCT subject_id) AS subject_count
FROM {BASELINE_ROWS} GROUP BY CUBE (project, response, sex)
"""

_ATTRITION_STEPS = {
    "all": "treatments",
    "registered": WITH_PROJECTS,
    "condition": f"{WITH_PROJECTS} WHERE condition = 'melanoma'",
    "treatment": f"{WITH_PROJECTS} WHERE condition = 'melanoma' AND treatment = 'miraclib'",
    "sample_type": f"{WITH_PROJECTS} WHERE {TREATED_FILTER}",
    "baseline": BASELINE_ROWS,
}
_STEP_COUNTS = " UNION ALL ".join(
    f"""SELECT {step} AS step, '{criterion}' AS criterion, count(*) AS sample_count,
               count(DISTINCT subject_id) AS subject_count FROM {from_clause}"""
    for step, (criterion, from_clause) in enumerate(_ATTRITION_STEPS.items(), start=1)
)
ATTRITION = f"""
SELECT *, coalesce(lag(sample_count) OVER (ORDER BY step) - sample_count, 0) AS samples_lost,
       coalesce(lag(subject_count) OVER (ORDER BY step) - subject_count, 0) AS subjects_lost
FROM ({_STEP_COUNTS})
"""

MEAN_B_CELLS = f"""
SELECT {ratio_text("sum(b_cell)", "count(*)")}::DOUBLE AS avg_b_cell, count(*) AS sample_count
FROM {MALE_ROWS} AND response = 'yes'
"""

DIAGNOSTICS = f"""
SELECT count(*) AS samples_in_cohort, sum((b_cell IS NULL)::INT)::BIGINT AS null_b_cell,
       sum((response = 'unknown')::INT)::BIGINT AS unknown_response,
       sum((response NOT IN ('yes', 'no', 'unknown'))::INT)::BIGINT AS other_response
FROM {MALE_ROWS}
"""

ARM_DEMOGRAPHICS = """
SELECT project, condition, treatment, count(*) AS subjects,
       count(*) FILTER (sex = 'M') AS males, count(*) FILTER (sex = 'F') AS females,
       count(*) FILTER (response = 'yes') AS responders, count(*) FILTER (response = 'no') AS non_responders,
       responders / nullif(responders + non_responders, 0) AS response_rate,
       avg(age) AS age_mean, stddev_samp(age) AS age_std, median(age::DOUBLE) AS age_median
FROM patients JOIN projects USING (subject_id) GROUP BY project, condition, treatment
"""

RETENTION = f"""
WITH visits AS (
    SELECT DISTINCT treatment, response, subject_id, time_from_treatment_start AS day
    FROM {WITH_PATIENTS} WHERE time_from_treatment_start >= 0
),
days AS (SELECT treatment, response, day, count(*) AS sampled_subjects FROM visits GROUP BY ALL),
stays AS (SELECT treatment, response, subject_id, max(day) AS last_day FROM visits GROUP BY ALL)
SELECT days.*, count(*) FILTER (last_day >= day) AS remaining_subjects, remaining_subjects / count(*) AS retention
FROM days JOIN stays USING (treatment, response) GROUP BY treatment, response, day, sampled_subjects
"""

_MEMBERS_CTE = """
members AS (
    SELECT cohort, p.response, t.*
    FROM treatments t JOIN patients p USING (subject_id) JOIN saved_cohorts c
      ON coalesce(c.condition = p.condition, true) AND coalesce(c.treatment = p.treatment, true)
     AND coalesce(c.sample_type = t.sample_type, true) AND coalesce(c.sex = p.sex, true)
     AND coalesce(c.time_from_treatment_start = t.time_from_treatment_start, true)
     AND (c.responses IS NULL OR list_contains(c.responses, p.response))
)"""

SAVED_COHORT_MEANS = f"""
WITH {_MEMBERS_CTE}
SELECT cohort, population, count(treatment_id) AS sample_count, count(DISTINCT subject_id) AS subject_count,
       avg(count) AS mean_count, avg(percentage) AS mean_percentage
FROM (SELECT cohort, unnest({POPULATION_NAMES}) AS population FROM saved_cohorts)
LEFT JOIN {unpivoted("members")} USING (cohort, population)
GROUP BY ALL
"""

SAVED_COHORT_GAPS = f"""
WITH {_MEMBERS_CTE}
SELECT cohort, population, responder_n, non_responder_n, mean_difference
FROM (SELECT cohort, population, {RESPONSE_GROUP_SIZES}, {RESPONSE_GROUP_STATS} FROM {percentages("members")} GROUP BY cohort, population)
WHERE mean_difference IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY cohort ORDER BY round(abs(mean_difference), 10) DESC, {POPULATION_POSITION}) = 1
"""

SAVED_COHORT_OVERLAPS = f"""
WITH {_MEMBERS_CTE},
people AS (
    SELECT *, count(*) OVER (PARTITION BY cohort) AS size FROM (SELECT DISTINCT cohort, subject_id FROM members)
),
samples AS (
    SELECT a.cohort AS cohort_a, b.cohort AS cohort_b, count(*) AS shared
    FROM members a JOIN members b ON a.treatment_id = b.treatment_id AND a.cohort < b.cohort GROUP BY ALL
),
subjects AS (
    SELECT a.cohort AS cohort_a, b.cohort AS cohort_b, count(*) AS shared_subjects,
           count(*) / (max(a.size + b.size) - count(*)) AS subject_jaccard
    FROM people a JOIN people b ON a.subject_id = b.subject_id AND a.cohort < b.cohort GROUP BY ALL
)
SELECT subjects.*, coalesce(shared, 0) AS shared_samples FROM subjects LEFT JOIN samples USING (cohort_a, cohort_b)
"""
