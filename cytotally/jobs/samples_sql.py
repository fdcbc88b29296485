"""DuckDB reference queries that define the expected results of the per-sample jobs."""

from cytotally.jobs.shared_sql import (
    COUNT_COLUMNS,
    POPULATION_POSITION,
    TOTAL_COUNT,
    percentages,
    ratio_text,
    unpivoted,
)

_SUMMARY = unpivoted("treatments")
_PBMC_PERCENTAGES = percentages("treatments WHERE sample_type = 'PBMC'")
_ROW_NUMBER = "row_number() OVER (ORDER BY sample, population, treatment_id)"
_PERCENT_TEXT = ratio_text("100 * count::HUGEINT", "total_count")


def _pad_field(field: str) -> str:
    return f"rpad({field}::VARCHAR, greatest(length({field}::VARCHAR), 15)::INT, ' ')"


SAMPLE_TOTALS = (
    f"SELECT treatment_id, sample, {TOTAL_COUNT} AS total_count FROM treatments"
)

_PERCENTAGE_COLUMNS = ", ".join(
    f"100 * {name}::DOUBLE / nullif({TOTAL_COUNT}, 0) AS {name}"
    for name in COUNT_COLUMNS.split(", ")
)
SAMPLE_PERCENTAGES = (
    f"SELECT treatment_id, sample, {_PERCENTAGE_COLUMNS} FROM treatments"
)

LONG_COUNTS = f"SELECT treatment_id, sample, population, count FROM {_SUMMARY}"

POSITIONED_COUNTS = f"SELECT *, {POPULATION_POSITION} AS position FROM ({LONG_COUNTS})"

POPULATION_SUMMARY = (
    f"SELECT sample, total_count, population, count, percentage FROM {_SUMMARY}"
)

NUMBERED_SUMMARY = f"SELECT sample, total_count, population, count, percentage, {_ROW_NUMBER} AS position FROM {_SUMMARY}"

FORMATTED_SUMMARY = f"""
SELECT treatment_id, {_pad_field("population")} AS population, format('{{:,}}', count) AS cells,
       {_PERCENT_TEXT} AS percentage,
       IF(5 * count >= total_count, '+', '') || {ratio_text("5 * count - total_count", "5")} AS from_even_share
FROM {_SUMMARY}
"""

_FIELDS = (
    "sample",
    "total_count",
    "population",
    "count",
    f"coalesce({_PERCENT_TEXT}, '')",
)
SUMMARY_LINES = f"SELECT {_ROW_NUMBER} AS line_no, {' || '.join(map(_pad_field, _FIELDS))} AS line FROM {_SUMMARY}"

BASELINE_RATIOS = f"""
WITH visits AS (SELECT *, time_from_treatment_start AS day FROM {percentages("treatments")}),
baselines AS (
    SELECT subject_id, sample_type, population, avg(percentage) AS baseline_percentage
    FROM visits WHERE day = 0 GROUP BY ALL
)
SELECT treatment_id, population, subject_id, sample_type, day, percentage, baseline_percentage,
       percentage / nullif(baseline_percentage, 0) AS ratio
FROM visits LEFT JOIN baselines USING (subject_id, sample_type, population) WHERE day > 0
"""

VISIT_MATRIX = f"""
WITH candidates AS (SELECT *, time_from_treatment_start AS day, unnest([0, 7, 14, 28]) AS planned FROM {_PBMC_PERCENTAGES}),
chosen AS (
    SELECT * FROM candidates WHERE abs(day - planned) <= IF(planned = 0, 0, 3)
    QUALIFY row_number() OVER (
        PARTITION BY subject_id, population, planned ORDER BY abs(day - planned), day, treatment_id
    ) = 1
)
SELECT subject_id, population,
       max(percentage) FILTER (planned = 0) AS day_0, max(percentage) FILTER (planned = 7) AS day_7,
       max(percentage) FILTER (planned = 14) AS day_14, max(percentage) FILTER (planned = 28) AS day_28
FROM chosen GROUP BY ALL
"""

TREND_LINES = f"""
SELECT subject_id, population, count(*) AS n, min(day) AS first_day, max(day) AS last_day,
       regr_slope(percentage, day) AS slope, regr_intercept(percentage, day) AS intercept
FROM (SELECT *, time_from_treatment_start AS day FROM {_PBMC_PERCENTAGES}) WHERE day >= 0
GROUP BY ALL HAVING count(DISTINCT day) > 1
"""
