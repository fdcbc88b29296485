"""Significance tests for differences between responders and non-responders.

``profiles`` has one row per subject and ``percentages`` one row per sample, each with a ``response`` of ``yes`` or
``no`` and a percentage per population.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, desc, expr, lit

from cytotally.functions.categories import category_at
from cytotally.functions.probability import normal_p_value, student_p_value
from cytotally.functions.sql import to_aliased_columns
from cytotally.operators.dedup import keep_first
from cytotally.operators.ordering import number_rows, running_min, running_sum
from cytotally.operators.reshape import (
    aggregate_populations,
    emit_rows,
    unpivot_by_position,
)
from cytotally.plans.comparison import per_response_group, with_mean_difference
from cytotally.schema import POPULATIONS
from cytotally.workspace import (
    checkpoint,
    checkpoint_with_metrics,
    create_local_table,
    checkpoint_and_measure,
)

# Percentage differences below this tolerance are treated as floating-point summation error.
_NOISE_TOLERANCE = 1e-12


def _compute_mean_differences(profiles: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute the mean difference with its ``variance`` and Welch's ``df``, both null where no test is possible."""
    response_stats = aggregate_populations(
        profiles,
        by,
        lambda name: per_response_group(
            n="count(*)", mean=f"avg({name})", var=f"var_samp({name})"
        ),
    )
    differences = with_mean_difference(response_stats).withColumnsRenamed(
        {"responder_n": "responders", "non_responder_n": "non_responders"}
    )
    yes_mean_var = "responder_var / responders"
    no_mean_var = "non_responder_var / non_responders"
    has_variance = f"responder_var + non_responder_var > {_NOISE_TOLERANCE**2}"
    degrees_of_freedom = f"pow({yes_mean_var} + {no_mean_var}, 2) / (pow({yes_mean_var}, 2) / (responders - 1) + pow({no_mean_var}, 2) / (non_responders - 1))"
    return differences.select(
        *by,
        "population",
        "responders",
        "non_responders",
        "mean_difference",
        *to_aliased_columns(
            variance=f"IF({has_variance}, {yes_mean_var} + {no_mean_var}, NULL)",
            df=f"IF({has_variance}, {degrees_of_freedom}, NULL)",
        ),
    )


def welch_test(profiles: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Run Welch's two-sided t-test per group and population."""
    test_stats = _compute_mean_differences(profiles, by).selectExpr(
        "* EXCEPT (variance, df)", "mean_difference / sqrt(variance) AS t", "df"
    )
    return test_stats.withColumn("p_value", student_p_value("t", "df"))


def with_q_values(test_results: DataFrame, key: Sequence[str]) -> DataFrame:
    """Add the Benjamini-Hochberg adjusted ``q_value`` over all rows. ``key`` must uniquely identify a row."""
    checkpointed = checkpoint_and_measure(test_results)
    ranked = number_rows(checkpointed.rows, ["p_value", *key], "_rank")
    scaled = ranked.withColumn(
        "_scaled", expr(f"least(p_value * {checkpointed.row_count} / _rank, 1.0D)")
    )
    return running_min(scaled, [], [desc("_rank")], q_value="_scaled").drop(
        "_rank", "_scaled"
    )


def screen_projects(profiles: DataFrame) -> DataFrame:
    """Run Welch's test for every testable project and population, controlling the false discovery rate."""
    return with_q_values(
        welch_test(profiles, ["project"]).filter("t IS NOT NULL"),
        ["project", "population"],
    )


def pool_project_effects(profiles: DataFrame) -> DataFrame:
    """Pool project mean differences per population by inverse variance, with Cochran's ``q`` and ``i_squared``."""
    effects = checkpoint(
        _compute_mean_differences(profiles, ["project"])
        .filter("variance IS NOT NULL")
        .selectExpr("population", "mean_difference AS gap", "1 / variance AS weight")
    )
    weighted_means = effects.groupBy("population").agg(
        expr("sum(weight * gap) / sum(weight) AS pooled")
    )
    pooled = (
        effects.join(broadcast(weighted_means), "population")
        .groupBy("population")
        .agg(
            *to_aliased_columns(
                project_count="count(*)",
                pooled_difference="max(pooled)",
                standard_error="sqrt(1 / sum(weight))",
                q=f"IF(max(gap) - min(gap) > {_NOISE_TOLERANCE}, sum(weight * pow(gap - pooled, 2)), 0.0D)",
            )
        )
    )
    return pooled.selectExpr(
        "*", "greatest(0.0D, try_divide(q - project_count + 1, q)) AS i_squared"
    )


def _compute_cumulative_counts(percentages: DataFrame) -> DataFrame:
    """Count ``yes`` and ``no`` responses per population ``position`` and distinct ``value``, with running totals."""
    value_counts = (
        unpivot_by_position(
            percentages.withColumn("responds", expr("response = 'yes'")), ["responds"]
        )
        .groupBy("position", "value")
        .agg(*to_aliased_columns(yes="count_if(responds)", no="count_if(NOT responds)"))
    )
    return running_sum(
        value_counts, ["position"], ["value"], yes_upto="yes", no_upto="no"
    )


def rank_test(percentages: DataFrame) -> DataFrame:
    """Run the tie-corrected Mann-Whitney U test per population, using running totals to avoid materializing pairs."""
    sums = (
        _compute_cumulative_counts(percentages)
        .groupBy("position")
        .agg(
            *to_aliased_columns(
                responder_n="sum(yes)",
                non_responder_n="sum(no)",
                n="DOUBLE(sum(yes) + sum(no))",
                pairs="nullif(DOUBLE(sum(yes)) * sum(no), 0)",
                wins="sum(yes * (no_upto - no / 2))",
                ties="sum(pow(yes + no, 3) - (yes + no))",
                varies="count(*) > 1",
            )
        )
    )
    populations = create_local_table(
        percentages.sparkSession,
        enumerate(POPULATIONS, 1),
        "position int, population string",
    )
    variance = "pairs / 12 * (n + 1 - ties / (n * (n - 1)))"
    test_stats = populations.join(sums, "position", "left").select(
        "population",
        *to_aliased_columns(
            responder_n="coalesce(responder_n, 0)",
            non_responder_n="coalesce(non_responder_n, 0)",
            u="IF(pairs IS NULL, NULL, wins)",
            auc="wins / pairs",
            z=f"IF(varies, (wins - pairs / 2) / sqrt({variance}), NULL)",
        ),
    )
    return test_stats.withColumn("p_value", normal_p_value("z"))


def find_optimal_cutoffs(profiles: DataFrame) -> DataFrame:
    """Find the observed threshold per population that maximizes sensitivity plus specificity (Youden, 1950).

    ``high`` predicts a responder at or above the cutoff and ``low`` at or below it. Candidates are compared using
    integer arithmetic; ties go to ``high`` and then to the smallest cutoff.
    """
    subjects, response_counts = checkpoint_with_metrics(
        profiles.select("response", *POPULATIONS),
        yes="count_if(response = 'yes')",
        no="count_if(response = 'no')",
    )
    responder_n = response_counts["yes"]
    non_responder_n = response_counts["no"]
    # ``caught`` counts a candidate's true positives and ``cleared`` its true negatives.
    directions = [
        {
            "direction": "'high'",
            "caught": f"{responder_n} - yes_upto + yes",
            "cleared": "no_upto - no",
        },
        {
            "direction": "'low'",
            "caught": "yes_upto",
            "cleared": f"{non_responder_n} - no_upto",
        },
    ]
    literal_suffix = "L" if 2 * responder_n * non_responder_n < 2**63 else "BD"
    candidates = (
        emit_rows(
            _compute_cumulative_counts(subjects), ["position", "value"], directions
        )
        .filter(lit(responder_n > 0 and non_responder_n > 0))
        .withColumn(
            "loss",
            expr(
                f"-(caught * {non_responder_n}{literal_suffix} + cleared * {responder_n}{literal_suffix})"
            ),
        )
    )
    return keep_first(candidates, ["position"], ["loss", "direction", "value"]).select(
        category_at("position", POPULATIONS).alias("population"),
        "direction",
        *to_aliased_columns(
            cutoff="value",
            sensitivity=f"caught / {responder_n}",
            specificity=f"cleared / {non_responder_n}",
        ),
    )
