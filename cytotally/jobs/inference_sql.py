"""DuckDB reference queries for the inference jobs that need no special functions or iteration."""

from cytotally.jobs.shared_sql import RESPONSE_ROWS, WITH_PATIENTS, percentages

POOLED_GAPS = f"""
WITH subjects AS (
    SELECT project, population, response, subject_id, avg(percentage) AS value
    FROM {percentages(RESPONSE_ROWS)} JOIN projects USING (subject_id) GROUP BY ALL
),
arms AS (
    SELECT project, population, response, avg(value) AS mean, var_samp(value) / count(*) AS v
    FROM subjects GROUP BY ALL HAVING count(*) > 1
),
gaps AS (
    SELECT population, sum(IF(response = 'yes', mean, -mean)) AS d, 1 / sum(v) AS w
    FROM arms GROUP BY project, population HAVING count(*) = 2 AND sum(v) > 0
),
pooled AS (SELECT population, sum(w * d) / sum(w) AS pooled_difference FROM gaps GROUP BY ALL)
SELECT population, count(*) AS project_count, pooled_difference, sqrt(1 / sum(w)) AS standard_error,
       IF(min(d) = max(d), 0, sum(w * (d - pooled_difference) ^ 2)) AS q,
       IF(q = 0, 0, greatest(0, (q - project_count + 1) / q)) AS i_squared
FROM gaps JOIN pooled USING (population) GROUP BY population, pooled_difference
"""

BEST_CUTOFFS = f"""
WITH firsts AS (
    SELECT population, percentage AS cutoff, (response = 'yes')::INT AS responds
    FROM {percentages(f"{RESPONSE_ROWS} AND time_from_treatment_start = 0")}
    QUALIFY treatment_id = min(treatment_id) OVER (PARTITION BY subject_id)
),
scored AS (
    SELECT population, direction, cutoff,
           sum(responds) OVER everyone AS responders, sum(1 - responds) OVER everyone AS rest,
           sum(responds) OVER predicted AS caught, rest - sum(1 - responds) OVER predicted AS cleared
    FROM (SELECT *, unnest(['high', 'low']) AS direction FROM firsts)
    WINDOW everyone AS (PARTITION BY population, direction),
           predicted AS (PARTITION BY population, direction ORDER BY IF(direction = 'low', cutoff, -cutoff))
)
SELECT population, direction, cutoff, caught / responders AS sensitivity, cleared / rest AS specificity
FROM scored WHERE responders > 0 AND rest > 0
QUALIFY row_number() OVER (
    PARTITION BY population ORDER BY caught * rest + cleared * responders DESC, direction, cutoff
) = 1
"""

_BOTH_ARMS = f"""{WITH_PATIENTS} WHERE sample_type = 'PBMC' AND time_from_treatment_start = 0 AND condition = 'melanoma'
    AND response IN ('yes', 'no') AND treatment IN ('miraclib', 'placebo')"""

BENEFIT_BY_QUARTILE = f"""
WITH firsts AS (
    SELECT population, percentage, treatment = 'miraclib' AS on_drug, (response = 'yes')::INT AS responds
    FROM {percentages(_BOTH_ARMS)} QUALIFY treatment_id = min(treatment_id) OVER (PARTITION BY subject_id)
),
placed AS (
    SELECT *, 1 + 4 * (rank() OVER (everyone ORDER BY percentage) - 1) // count(*) OVER everyone AS quarter
    FROM firsts WINDOW everyone AS (PARTITION BY population)
)
SELECT population, quarter::INT AS quarter, min(percentage) AS percentage_low, max(percentage) AS percentage_high,
       count(*) FILTER (on_drug) AS drug_n, count(*) FILTER (NOT on_drug) AS control_n,
       avg(responds) FILTER (on_drug) AS drug_rate, avg(responds) FILTER (NOT on_drug) AS control_rate,
       drug_rate - control_rate AS benefit,
       sqrt(drug_rate * (1 - drug_rate) / drug_n + control_rate * (1 - control_rate) / control_n) AS standard_error
FROM placed GROUP BY 1, 2
"""
