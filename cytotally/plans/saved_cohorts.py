"""Batch evaluation of any number of saved cohorts.

A definition consists of a patient rule and a visit rule, in which null is a wildcard. Samples and subjects are first
pre-aggregated into groups whose members match the same rules. Each group then enumerates the few rules that it matches
and is equi-joined to the cohorts on those rules, so samples are never duplicated per cohort.
"""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    collect_list,
    collect_set,
    count,
    explode,
    expr,
    sort_array,
    struct,
)

from cytotally.functions.composition import percent_of_total, row_total
from cytotally.functions.sql import (
    NamedExpressions,
    array_of,
    to_aliased_columns,
    struct_of,
)
from cytotally.operators.joins import join_lookups
from cytotally.operators.reshape import aggregate_populations, per_population, union_all
from cytotally.plans.comparison import per_response_group, largest_gap
from cytotally.schema import DAY, POPULATIONS
from cytotally.sources.tables import Study
from cytotally.workspace import checkpoint, checkpoint_and_measure

_PATIENT_FILTERS = ("condition", "treatment", "sex", "response")
_VISIT_FILTERS = ("sample_type", DAY)


def _enumerate_matching_rules(columns: Sequence[str]) -> Column:
    """Return all rules over ``columns`` that match a row: every combination of its values and null wildcards."""
    combinations = product(*((name, "NULL") for name in columns))
    return array_distinct(
        expr(array_of(struct_of(dict(zip(columns, values))) for values in combinations))
    )


class SavedCohorts:
    """The saved cohorts of a study."""

    def __init__(self, study: Study, definitions: DataFrame):
        self._study = study
        self._definitions = definitions
        allowed_responses = "IF(responses IS NULL, array(NULL), array_distinct(array_compact(responses)))"
        rules = struct(*_PATIENT_FILTERS).alias("patient_rule"), struct(
            *_VISIT_FILTERS
        ).alias("visit_rule")
        self._rules = checkpoint_and_measure(
            definitions.withColumn("response", explode(expr(allowed_responses))).select(
                "cohort", *rules
            )
        )

    def means(self) -> DataFrame:
        """Return the size, mean raw count and mean percentage per cohort and population, including empty cohorts."""

        def build_metrics(population: str) -> NamedExpressions:
            return {
                "sample_count": "coalesce(sum(samples), 0)",
                "subject_count": "coalesce(sum(subjects), 0)",
                "mean_count": f"sum({population}) / sum(samples)",
                "mean_percentage": f"try_divide(sum({population}_share), sum(usable))",
            }

        matched_groups = self._by_cohort(
            union_all([self._sample_sums(), self._subject_counts()], fill_missing=True)
        )
        all_cohorts = union_all(
            [matched_groups, self._definitions.select("cohort")], fill_missing=True
        )
        return aggregate_populations(all_cohorts, ["cohort"], build_metrics)

    def largest_gaps(self) -> DataFrame:
        """Return the population whose mean percentage differs most by response, per cohort with both responses."""
        sums = self._by_cohort(self._sample_sums().filter("response IN ('yes', 'no')"))
        response_stats = aggregate_populations(
            sums,
            ["cohort"],
            lambda name: per_response_group(n="sum(usable)", sum=f"sum({name}_share)"),
        )
        difference_expr = "try_divide(responder_sum, responder_n) - try_divide(non_responder_sum, non_responder_n)"
        differences = response_stats.selectExpr(
            "cohort",
            "population",
            "responder_n",
            "non_responder_n",
            f"{difference_expr} AS mean_difference",
        )
        return largest_gap(differences, ["cohort"])

    def overlaps(self) -> DataFrame:
        """Count shared subjects and samples for each pair of cohorts with a subject in common."""
        group_cols = [*_PATIENT_FILTERS, "visit_rules"]
        groups = union_all(
            [
                self._subject_counts(),
                self._sample_sums().select(*group_cols, "samples"),
            ],
            fill_missing=True,
        )
        pair_counts = checkpoint(
            self._by_cohort(groups)
            .groupBy(*group_cols, "subjects", "samples")
            .agg(collect_list("cohort").alias("members"))
            .withColumn("cohort_a", explode("members"))
            .selectExpr(
                "*", "explode(filter(members, name -> name >= cohort_a)) AS cohort_b"
            )
            .groupBy("cohort_a", "cohort_b")
            .agg(
                *to_aliased_columns(
                    shared_subjects="sum(subjects)",
                    shared_samples="coalesce(sum(samples), 0)",
                )
            )
        )
        cohort_sizes = pair_counts.filter("cohort_a = cohort_b")
        return (
            pair_counts.filter("cohort_a < cohort_b")
            .join(
                cohort_sizes.selectExpr("cohort_a", "shared_subjects AS size_a"),
                "cohort_a",
            )
            .join(
                cohort_sizes.selectExpr("cohort_b", "shared_subjects AS size_b"),
                "cohort_b",
            )
            .selectExpr(
                *pair_counts.columns,
                "shared_subjects / (size_a + size_b - shared_subjects) AS subject_jaccard",
            )
        )

    @property
    def _patients(self) -> DataFrame:
        return self._study.patients.select("subject_id", *_PATIENT_FILTERS)

    def _by_cohort(self, groups: DataFrame) -> DataFrame:
        """Join groups to cohorts on patient attributes and ``visit_rules``, giving one row per group and cohort."""
        with_visit_rule = groups.withColumn("visit_rule", explode("visit_rules"))
        with_rules = with_visit_rule.withColumn(
            "patient_rule", explode(_enumerate_matching_rules(_PATIENT_FILTERS))
        )
        return join_lookups(with_rules, self._rules, on=["patient_rule", "visit_rule"])

    def _sample_sums(self) -> DataFrame:
        """Per group, count ``samples`` and ``usable`` samples (non-zero total), and sum the counts and percentages."""
        percentage_cols = {
            f"{name}_share": percent_of_total(name, "total_count")
            for name in POPULATIONS
        }
        return (
            self._study.with_subjects(self._study.treatments, self._patients)
            .withColumn("total_count", row_total())
            .withColumns(percentage_cols)
            .groupBy(*_PATIENT_FILTERS, *_VISIT_FILTERS)
            .agg(
                *to_aliased_columns(
                    samples="count(*)", usable="count_if(total_count != 0)"
                ),
                *per_population(lambda name: f"sum(DOUBLE({name}))"),
                *per_population(lambda name: f"sum({name}_share)", "_share"),
            )
            .withColumn("visit_rules", _enumerate_matching_rules(_VISIT_FILTERS))
        )

    def _subject_counts(self) -> DataFrame:
        """Count ``subjects`` by patient attributes and the set of saved visit rules that their samples match."""
        visits = self._study.treatments.select(
            "subject_id",
            explode(_enumerate_matching_rules(_VISIT_FILTERS)).alias("visit_rule"),
        )
        return (
            join_lookups(
                visits, self._rules.select("visit_rule"), on="visit_rule", how="semi"
            )
            .groupBy("subject_id")
            .agg(sort_array(collect_set("visit_rule")).alias("visit_rules"))
            .join(self._patients, "subject_id")
            .groupBy(*_PATIENT_FILTERS, "visit_rules")
            .agg(count("*").alias("subjects"))
        )
