"""DuckDB reference queries for the expected output of the report jobs."""

from cytotally.jobs.cohorts_sql import (
    BASELINE_TOTAL,
    DIAGNOSTICS,
    MEAN_B_CELLS,
    STACKED_BREAKDOWN,
)
from cytotally.jobs.loading_sql import VALIDATED_FILES, NORMALIZED_ROWS
from cytotally.jobs.responses_sql import (
    BOX_OUTLIERS,
    LARGEST_GAP,
    LINEAR_BOXES,
    RESPONSE_COMPARISON,
    comparison_sql,
)
from cytotally.jobs.shared_sql import (
    MALE_ROWS,
    MEASUREMENT,
    TREATED_FILTER,
    percentages,
    ratio_text,
)

LOADED_COMPARISON = f"WITH {VALIDATED_FILES} {comparison_sql(percentages(f'flat WHERE {TREATED_FILTER}'))}"

HEADLINE_METRICS = f"""
WITH largest AS ({LARGEST_GAP})
SELECT (SELECT format('{{:,}}', 5 * count(*)) FROM treatments) AS summary_rows,
       ({BASELINE_TOTAL}) AS baseline_samples,
       (SELECT population FROM largest) AS gap_population,
       (SELECT IF(mean_difference < 0, '-', '+') || abs(mean_difference)::DECIMAL(30, 10)::DECIMAL(30, 2) FROM largest)
           AS gap,
       {ratio_text("sum(b_cell)", "count(*)")} AS avg_b_cell, count(*) AS b_cell_samples
FROM {MALE_ROWS} AND response = 'yes'
"""

_REPORT_METRICS = f"""
SELECT 'baseline_by_' || dimension AS report, value AS item, n::DOUBLE AS figure
FROM ({STACKED_BREAKDOWN}) WHERE dimension <> 'total'
UNION ALL SELECT 'response_comparison', population, mean_difference FROM ({RESPONSE_COMPARISON})
UNION ALL SELECT 'bonus_avg_b_cell', 'avg_b_cell', avg_b_cell FROM ({MEAN_B_CELLS})
UNION ALL SELECT 'bonus_avg_b_cell', 'sample_count', sample_count FROM ({MEAN_B_CELLS})
UNION ALL SELECT 'population_summary', 'rows', 5 * count(*) FROM treatments
UNION ALL SELECT 'box_stats', 'rows', count(*) FROM ({LINEAR_BOXES})
UNION ALL SELECT 'box_outliers', 'rows', count(*) FROM ({BOX_OUTLIERS})
"""

REPUBLISHED_METRICS = f"""
WITH reloaded AS ({NORMALIZED_ROWS}),
first_edition AS ({_REPORT_METRICS}),
second_edition AS (
    WITH projects AS (SELECT DISTINCT subject_id, project FROM reloaded),
    patients AS (SELECT DISTINCT patient_id, subject_id, condition, age, sex, treatment, response FROM reloaded),
    treatments AS (SELECT treatment_id, subject_id, sample, {MEASUREMENT} FROM reloaded)
    {_REPORT_METRICS}
)
SELECT report, item, first_edition.figure AS old_value, second_edition.figure AS new_value
FROM first_edition FULL JOIN second_edition USING (report, item)
"""

SUMMARY_SIZE = "SELECT 5 * count(*) AS row_count FROM treatments"

STORED_PATIENTS = "SELECT * FROM patients"

DIAGNOSTIC_LINES = f"""
SELECT unnest([
    concat('samples_in_cohort=', samples_in_cohort), concat('null_b_cell=', null_b_cell),
    concat('unknown_response=', unknown_response), concat('other_response=', other_response)
]) AS line
FROM ({DIAGNOSTICS})
"""
