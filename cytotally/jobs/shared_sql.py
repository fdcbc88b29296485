"""Shared SQL fragments for the DuckDB reference queries used to test the jobs.

The queries hardcode their constants and use the simplest implementation of each result, so that they stay
independent of the Spark code under test.
"""

COUNT_COLUMNS = "b_cell, cd8_t_cell, cd4_t_cell, nk_cell, monocyte"
TOTAL_COUNT = "(b_cell + cd8_t_cell + cd4_t_cell + nk_cell + monocyte)"
POPULATION_NAMES = "['b_cell', 'cd8_t_cell', 'cd4_t_cell', 'nk_cell', 'monocyte']"
MEASUREMENT = f"sample_type, time_from_treatment_start, {COUNT_COLUMNS}"
ATTRIBUTES = "project, condition, age, sex, treatment, response"

POPULATION_POSITION = f"list_position({POPULATION_NAMES}, population)"
RESPONSE_LABEL = (
    "CASE response WHEN 'yes' THEN 'Responder' WHEN 'no' THEN 'Non-responder' END"
)
ALL_POPULATIONS = f"(SELECT unnest({POPULATION_NAMES}) AS population)"

TREATED_FILTER = (
    "sample_type = 'PBMC' AND condition = 'melanoma' AND treatment = 'miraclib'"
)
WITH_PATIENTS = "treatments JOIN patients USING (subject_id)"
WITH_PROJECTS = f"{WITH_PATIENTS} JOIN projects USING (subject_id)"
RESPONSE_ROWS = f"{WITH_PATIENTS} WHERE {TREATED_FILTER} AND response IN ('yes', 'no')"
BASELINE_ROWS = (
    f"{WITH_PROJECTS} WHERE {TREATED_FILTER} AND time_from_treatment_start = 0"
)
MALE_ROWS = f"{WITH_PATIENTS} WHERE condition = 'melanoma' AND sex = 'M' AND time_from_treatment_start = 0"

RESPONSE_GROUP_SIZES = """
    count(percentage) FILTER (response = 'yes') AS responder_n,
    count(percentage) FILTER (response = 'no') AS non_responder_n"""
RESPONSE_GROUP_STATS = """
    avg(percentage) FILTER (response = 'yes') AS responder_mean,
    stddev_samp(percentage) FILTER (response = 'yes') AS responder_std,
    avg(percentage) FILTER (response = 'no') AS non_responder_mean,
    stddev_samp(percentage) FILTER (response = 'no') AS non_responder_std,
    responder_mean - non_responder_mean AS mean_difference"""


def unpivoted(source: str) -> str:
    """Build a subquery that unpivots each ``source`` row by population. The percentage is null for a zero total."""
    return f"""(
        SELECT *, 100 * count::DOUBLE / nullif(total_count, 0) AS percentage
        FROM (
            SELECT *, {TOTAL_COUNT} AS total_count, unnest({POPULATION_NAMES}) AS population, unnest([{COUNT_COLUMNS}]) AS count FROM {source}
        )
    )"""


def percentages(source: str) -> str:
    """Build the :func:`unpivoted` subquery, excluding rows whose total is zero."""
    return f"(SELECT * FROM {unpivoted(source)} WHERE total_count <> 0)"


def hundredths(numerator: str, denominator: str) -> str:
    """Build an expression for the absolute ratio of two integers in hundredths, rounded half up."""
    return f"((200 * abs({numerator})::HUGEINT + abs({denominator})) // (2 * nullif(abs({denominator}), 0)))"


def ratio_text(numerator: str, denominator: str) -> str:
    """Build an expression that formats the ratio of two integers to two decimal places."""
    abs_hundredths = hundredths(numerator, denominator)
    sign = f"IF(sign({numerator}) * sign({denominator}) < 0, '-', '')"
    return f"({sign} || ({abs_hundredths} // 100) || '.' || lpad(({abs_hundredths} % 100)::VARCHAR, 2, '0'))"


def value_at_rank(rank: str) -> str:
    """Build an expression that linearly interpolates the sorted list ``v`` at a fractional rank."""
    lower = f"v[floor({rank})::BIGINT]"
    upper = f"v[ceil({rank})::BIGINT]"
    return f"{lower} + ({upper} - {lower}) * (({rank}) - floor({rank}))::DOUBLE"


def sorted_groups(source: str, group_keys: str) -> str:
    """Build a subquery with each group's row count ``n`` and sorted percentages ``v``."""
    return f"(SELECT {group_keys}, count(*) AS n, list(percentage ORDER BY percentage) AS v FROM {source} GROUP BY ALL)"


def fences(
    source: str, group_keys: str, rank_template: str = "1 + (n - 1) * {p}"
) -> str:
    """Build a subquery with each group's row count, quartiles and box-plot fences."""
    q1, median, q3 = (
        value_at_rank(rank_template.format(p=p)) for p in (0.25, 0.5, 0.75)
    )
    return f"""(
        SELECT {group_keys}, n, {q1} AS q1, {median} AS median, {q3} AS q3,
               q1 - 1.5 * (q3 - q1) AS fence_low, q3 + 1.5 * (q3 - q1) AS fence_high
        FROM {sorted_groups(source, group_keys)}
    )"""
