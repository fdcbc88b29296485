"""DuckDB reference queries that define the expected results of the descriptive response jobs."""

from cytotally.jobs.shared_sql import (
    ALL_POPULATIONS,
    RESPONSE_LABEL,
    POPULATION_POSITION,
    RESPONSE_ROWS,
    RESPONSE_GROUP_STATS,
    RESPONSE_GROUP_SIZES,
    WITH_PATIENTS,
    fences,
    percentages,
    sorted_groups,
    unpivoted,
    value_at_rank,
)

_RESPONSE_PERCENTAGES = percentages(RESPONSE_ROWS)
_LABELLED_PERCENTAGES = (
    f"(SELECT * REPLACE ({RESPONSE_LABEL} AS response) FROM {_RESPONSE_PERCENTAGES})"
)
_LINEAR_FENCES = fences(_LABELLED_PERCENTAGES, "population, response")
_HAZEN_FENCES = fences(
    _LABELLED_PERCENTAGES,
    "population, response",
    "least(greatest(n * {p} + 0.5, 1), n)",
)


def comparison_sql(source: str, aggregates: str = RESPONSE_GROUP_STATS) -> str:
    """Build a query comparing response groups over a percentages subquery, with one row per population."""
    return f"SELECT population, {aggregates} FROM {ALL_POPULATIONS} LEFT JOIN {source} USING (population) GROUP BY 1"


def _box_stats_sql(fences_sql: str) -> str:
    return f"""
SELECT population, response, n, q1, median, q3,
       least(q1, min(percentage) FILTER (percentage >= fence_low)) AS whisker_low,
       greatest(q3, max(percentage) FILTER (percentage <= fence_high)) AS whisker_high,
       count(*) FILTER (percentage < fence_low OR percentage > fence_high) AS outlier_count
FROM {_LABELLED_PERCENTAGES} JOIN {fences_sql} USING (population, response) GROUP BY population, response, n, q1, median, q3
"""


LABELLED_FREQUENCIES = f"SELECT sample, {RESPONSE_LABEL} AS response, population, percentage FROM {unpivoted(RESPONSE_ROWS)}"

RESPONSE_COMPARISON = comparison_sql(_RESPONSE_PERCENTAGES)

DAILY_COMPARISON = f"""
SELECT time_from_treatment_start AS day, population, {RESPONSE_GROUP_SIZES}, {RESPONSE_GROUP_STATS}
FROM {unpivoted(RESPONSE_ROWS)} GROUP BY 1, 2
"""

ROUNDED_GAPS = f"""
SELECT population, round(mean_difference, 2) AS gap, abs(gap) AS absolute_gap FROM ({RESPONSE_COMPARISON})
"""

LARGEST_GAP = f"""
SELECT * FROM ({RESPONSE_COMPARISON}) WHERE mean_difference IS NOT NULL
ORDER BY round(abs(mean_difference), 10) DESC, {POPULATION_POSITION} LIMIT 1
"""

GROUP_MEANS = f"""
SELECT condition, treatment, sample_type, response, population,
       count(*) AS n, avg(percentage) AS mean, stddev_samp(percentage) AS std
FROM {percentages(WITH_PATIENTS)} GROUP BY ALL
"""

LINEAR_BOXES = _box_stats_sql(_LINEAR_FENCES)

HAZEN_BOXES = f"SELECT *, 2 * {POPULATION_POSITION} - IF(response = 'Responder', 1, 0) AS position FROM ({_box_stats_sql(_HAZEN_FENCES)})"

BOX_OUTLIERS = f"""
SELECT treatment_id, sample, population, response, percentage
FROM {_LABELLED_PERCENTAGES} JOIN {_LINEAR_FENCES} USING (population, response)
WHERE percentage < fence_low OR percentage > fence_high
"""

HISTOGRAM = f"""
SELECT *, n / sum(n) OVER box AS share, sum(n) OVER (box ORDER BY bin) / sum(n) OVER box AS cumulative_share
FROM (
    SELECT population, response, least(greatest(100 * count::HUGEINT // total_count, 0), 99)::INT AS bin, count(*) AS n
    FROM {_RESPONSE_PERCENTAGES} GROUP BY ALL
)
WINDOW box AS (PARTITION BY population, response)
"""

CORRELATIONS = f"""
WITH ranked AS (
    SELECT treatment_id, response, population, {POPULATION_POSITION} AS place, percentage,
           rank() OVER (PARTITION BY response, population ORDER BY percentage)
               + (count(*) OVER (PARTITION BY response, population, percentage) - 1) / 2 AS mean_rank
    FROM {_RESPONSE_PERCENTAGES}
)
SELECT a.response, a.population AS population_a, b.population AS population_b, count(*) AS n,
       nullif(corr(a.percentage, b.percentage), 'NaN'::DOUBLE) AS pearson,
       nullif(corr(a.mean_rank, b.mean_rank), 'NaN'::DOUBLE) AS spearman
FROM ranked a JOIN ranked b ON a.treatment_id = b.treatment_id AND a.place < b.place GROUP BY ALL
"""

OUT_OF_RANGE = f"""
WITH measured AS {percentages(WITH_PATIENTS)},
ranges AS (
    SELECT sample_type, population,
           {value_at_rank("1 + (n - 1) * 0.025")} AS range_low, {value_at_rank("1 + (n - 1) * 0.975")} AS range_high
    FROM {sorted_groups("measured WHERE condition = 'healthy'", "sample_type, population")}
)
SELECT treatment_id, population, subject_id, sample_type, percentage, range_low, range_high,
       CASE WHEN percentage < range_low THEN 'low' WHEN percentage > range_high THEN 'high' END AS flag
FROM measured JOIN ranges USING (sample_type, population) WHERE condition <> 'healthy' AND flag IS NOT NULL
"""
