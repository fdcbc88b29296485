"""DuckDB reference queries that define the expected results of the streaming jobs after all input is processed."""

from cytotally.jobs.loading_sql import VALIDATED_FILES
from cytotally.jobs.responses_sql import comparison_sql
from cytotally.jobs.shared_sql import (
    ATTRIBUTES,
    MEASUREMENT,
    RESPONSE_GROUP_STATS,
    RESPONSE_GROUP_SIZES,
    TOTAL_COUNT,
    TREATED_FILTER,
    fences,
    percentages,
    unpivoted,
)

_MESSAGES = "(SELECT DISTINCT * FROM sample_feed)"
_REQUIRED_NOT_NULL = " AND ".join(
    f"{name} IS NOT NULL" for name in f"subject_id, sample, {MEASUREMENT}".split(", ")
)

LOADED_SUBJECTS = f"""
WITH {VALIDATED_FILES}
SELECT subject_id, {ATTRIBUTES}, first_file_id, count(*) AS sample_count, sum({TOTAL_COUNT})::BIGINT AS cell_total
FROM flat GROUP BY ALL
"""

CURRENT_MEASUREMENTS = f"""
WITH sent AS (
    SELECT subject_id, sample, {MEASUREMENT}, message_id FROM sample_feed WHERE {_REQUIRED_NOT_NULL}
    QUALIFY row_number() OVER (
        PARTITION BY subject_id, sample ORDER BY measured_at DESC NULLS LAST, message_id DESC
    ) = 1
)
SELECT * FROM sent
UNION ALL
SELECT subject_id, sample, {MEASUREMENT}, NULL FROM treatments ANTI JOIN sent USING (subject_id, sample)
QUALIFY treatment_id = max(treatment_id) OVER (PARTITION BY subject_id, sample)
"""

MESSAGE_SUMMARIES = f"""
SELECT message_id, sample, total_count, population, count, percentage FROM {unpivoted(f"{_MESSAGES} WHERE {_REQUIRED_NOT_NULL}")}
"""

OUTLIER_ALERTS = f"""
SELECT message_id, population, subject_id, sample, percentage, fence_low, fence_high
FROM {percentages(_MESSAGES)}
JOIN {fences(percentages("treatments"), "sample_type, population")} USING (sample_type, population)
WHERE percentage < fence_low OR percentage > fence_high
"""

SUBJECT_PROGRESS = f"""
WITH chosen AS (
    SELECT *, time_from_treatment_start AS day FROM {percentages(_MESSAGES)}
    WHERE sample_type = 'PBMC' AND subject_id IS NOT NULL AND day >= 0
    QUALIFY row_number() OVER (PARTITION BY subject_id, population, day = 0 ORDER BY day DESC, message_id DESC) = 1
)
SELECT subject_id, population, max(percentage) FILTER (day = 0) AS baseline_percentage,
       max(day) FILTER (day > 0) AS latest_day, max(percentage) FILTER (day > 0) AS latest_percentage,
       latest_percentage / nullif(baseline_percentage, 0) AS ratio
FROM chosen GROUP BY subject_id, population
"""

FEED_COMPARISON = comparison_sql(
    percentages(f"{_MESSAGES} JOIN patients USING (subject_id) WHERE {TREATED_FILTER}"),
    f"{RESPONSE_GROUP_SIZES}, {RESPONSE_GROUP_STATS}",
)

FEED_ENROLMENT = f"""
SELECT project, response, sex, count(*) AS sample_count, count(DISTINCT subject_id) AS subject_count
FROM {_MESSAGES} JOIN patients USING (subject_id) JOIN projects USING (subject_id)
WHERE {TREATED_FILTER} AND time_from_treatment_start = 0 GROUP BY ALL
"""

DAILY_INTAKE = f"""
SELECT make_timestamp(epoch_us(coalesce(measured_at, sent_at)))::DATE AS measured_on, project, count(*) AS messages,
       count(*) FILTER (epoch_us(sent_at) - epoch_us(measured_at) > 86400000000) AS late,
       count(*) FILTER (NOT ({_REQUIRED_NOT_NULL})) AS incomplete, count(*) FILTER ({TOTAL_COUNT} = 0) AS zero_total
FROM {_MESSAGES} LEFT JOIN projects USING (subject_id) GROUP BY ALL
"""
