"""DuckDB reference queries for the expected output of the non-iterative machine learning jobs."""

from cytotally.jobs.shared_sql import (
    POPULATION_POSITION,
    TREATED_FILTER,
    WITH_PATIENTS,
    percentages,
)

NEAREST_PATIENTS = f"""
WITH means AS (
    SELECT subject_id, response, population, avg(percentage) AS mean
    FROM {percentages(f"{WITH_PATIENTS} WHERE {TREATED_FILTER} AND time_from_treatment_start = 0")} GROUP BY ALL
),
profiles AS (SELECT subject_id, response, list(mean ORDER BY {POPULATION_POSITION}) AS profile FROM means GROUP BY ALL),
pairs AS (
    SELECT a.subject_id, b.subject_id AS neighbour_id, b.response AS neighbour_response,
           list_distance(a.profile, b.profile) AS distance
    FROM profiles a JOIN profiles b ON a.subject_id <> b.subject_id AND b.response IN ('yes', 'no')
)
SELECT *, (row_number() OVER (PARTITION BY subject_id ORDER BY round(distance, 9), neighbour_id))::INT AS position
FROM pairs QUALIFY position <= 5
"""
