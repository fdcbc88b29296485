"""Cohort enrolment statistics: subject counts, breakdowns, demographics and attrition.

Samples are pre-aggregated to one row per subject before any join. This avoids a distinct count of subjects and limits
skew, since a subject with many samples contributes only a few rows to the shuffle.
"""

from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnull,
    lit,
    when,
    xxhash64,
)

from cytotally.functions.categories import is_in, recode
from cytotally.functions.composition import rounded_ratio
from cytotally.functions.sql import to_aliased_columns
from cytotally.operators.joins import join_lookups
from cytotally.operators.quantiles import with_median_share
from cytotally.operators.reshape import aggregate_to_rows, emit_rows, union_all
from cytotally.operators.sketches import build_partial_sketches
from cytotally.plans.cohorts import (
    ALL_SUBJECTS,
    Cohort,
    cohort_samples,
    with_cohort_attributes,
)
from cytotally.schema import DAY, RESPONSE_LABELS, UNKNOWN_RESPONSE
from cytotally.sources.tables import Study

# Maps each dimension of the cohort breakdown to its measure column.
BREAKDOWNS = {
    "project": "sample_count",
    "response": "subject_count",
    "sex": "subject_count",
}

# HyperLogLog sketches of 2**14 registers take at most 16 kB and have a standard error of 0.8%.
_SKETCH_BITS = 14
_SKETCH_KEYS = ("project", "sample_type")
_SKETCHED = {"subjects": "subject_id", "samples": "sample"}


def cohort_cells(study: Study, cohort: Cohort) -> DataFrame:
    """Compute ``sample_count`` and ``subject_count`` per project, response and sex. Both measures are additive."""
    per_subject = (
        study.treatments.filter(cohort.sample_test()).groupBy("subject_id").count()
    )
    subjects = with_cohort_attributes(per_subject, study, cohort, list(BREAKDOWNS))
    return subjects.groupBy(*BREAKDOWNS).agg(
        *to_aliased_columns(sample_count="sum(count)", subject_count="count(*)")
    )


def total_samples(cohort_counts: DataFrame) -> DataFrame:
    """Return one row with the cohort's ``total_samples``, which is 0 for an empty cohort."""
    return cohort_counts.selectExpr("coalesce(sum(sample_count), 0) AS total_samples")


def breakdown_by(cohort_counts: DataFrame, dimension: str) -> DataFrame:
    """Count samples per project, or subjects per response or sex, ordered by ``dimension``."""
    measure = BREAKDOWNS[dimension]
    return (
        cohort_counts.groupBy(dimension)
        .agg(F.sum(measure).alias(measure))
        .orderBy(dimension)
    )


def stacked_breakdown(cohort_counts: DataFrame) -> DataFrame:
    """Return the total and all breakdowns in long format: ``dimension``, ``value``, display ``label`` and ``n``."""
    projections = [
        {"dimension": f"'{name}'", "value": name, "n": measure}
        for name, measure in BREAKDOWNS.items()
    ]
    breakdowns = (
        emit_rows(cohort_counts, [], projections)
        .groupBy("dimension", "value")
        .agg(F.sum("n").alias("n"))
    )
    total = total_samples(cohort_counts).selectExpr(
        "'total' AS dimension", "'all' AS value", "total_samples AS n"
    )
    label = when(col("dimension") == "response", recode("value", RESPONSE_LABELS))
    return total.unionByName(breakdowns).select(
        "dimension", "value", coalesce(label, "value").alias("label"), "n"
    )


def crosstab(cohort_counts: DataFrame) -> DataFrame:
    """Compute all subtotals, with null for rolled-up dimensions. An empty cohort still has a grand total row."""
    sums = to_aliased_columns(
        sample_count="sum(sample_count)", subject_count="sum(subject_count)"
    )
    zero_row = cohort_counts.sparkSession.sql(
        "SELECT 0L AS sample_count, 0L AS subject_count"
    )
    subtotals = union_all(
        [cohort_counts.cube(*BREAKDOWNS).agg(*sums), zero_row], fill_missing=True
    )
    return subtotals.groupBy(*BREAKDOWNS).agg(*sums)


def attrition(study: Study, cohort: Cohort) -> DataFrame:
    """Count samples and subjects left after each filter: registration, condition, treatment, sample type and day."""
    per_subject = study.treatments.groupBy("subject_id").agg(
        count("*").alias("samples"),
        count_if(Cohort(sample_type=cohort.sample_type).sample_test()).alias("of_type"),
        count_if(cohort.sample_test()).alias("on_day"),
    )
    registered = study.patients.join(study.projects, "subject_id", "semi").select(
        "subject_id",
        lit(True).alias("registered"),
        Cohort(condition=cohort.condition).patient_test().alias("diagnosed"),
        cohort.patient_test().alias("treated"),
    )
    # Number of samples remaining per subject after each criterion.
    criteria = {
        "all": "samples",
        "registered": "IF(registered, samples, 0)",
        "condition": "IF(diagnosed, samples, 0)",
        "treatment": "IF(treated, samples, 0)",
        "sample_type": "IF(treated, of_type, 0)",
        "baseline": "IF(treated, on_day, 0)",
    }
    steps, previous = [], "samples"
    for criterion, remaining in criteria.items():
        steps.append(
            {
                "step": str(len(steps) + 1),
                "criterion": f"'{criterion}'",
                "sample_count": f"coalesce(sum({remaining}), 0)",
                "subject_count": f"count_if({remaining} > 0)",
                "samples_lost": f"coalesce(sum({previous}) - sum({remaining}), 0)",
                "subjects_lost": f"count_if({previous} > 0) - count_if({remaining} > 0)",
            }
        )
        previous = remaining
    return aggregate_to_rows(
        per_subject.join(registered, "subject_id", "left"), [], steps
    )


def mean_count(study: Study, cohort: Cohort, population: str = "b_cell") -> DataFrame:
    """Return one row with ``avg_<population>`` (the mean raw count to two decimals) and ``sample_count``."""
    sums = cohort_samples(study, cohort, []).agg(
        F.sum(col(population).cast("decimal(22, 0)")).alias("cells"),
        count("*").alias("sample_count"),
    )
    return sums.select(
        rounded_ratio("cells", "sample_count").alias(f"avg_{population}"),
        "sample_count",
    )


def diagnostics(study: Study, cohort: Cohort, population: str = "b_cell") -> DataFrame:
    """Return one row counting the cohort's samples and those with a null count or an unusable response."""
    checks = {
        f"null_{population}": isnull(population),
        "unknown_response": is_in("response", [UNKNOWN_RESPONSE]),
        "other_response": ~is_in("response", [*RESPONSE_LABELS, UNKNOWN_RESPONSE]),
    }
    counts = [
        F.sum(when(predicate, 1).otherwise(0)).alias(name)
        for name, predicate in checks.items()
    ]
    return cohort_samples(study, cohort).agg(
        count("*").alias("samples_in_cohort"), *counts
    )


def demographics(study: Study) -> DataFrame:
    """Compute subject counts, sex breakdown, response rate and age statistics per project, condition and treatment.

    Patients are pre-aggregated by age, so each window partition has one row per distinct age instead of per patient.
    """
    arm_keys = ["project", "condition", "treatment"]
    count_exprs = {
        "subjects": "count(*)",
        "males": "count_if(sex = 'M')",
        "females": "count_if(sex = 'F')",
        "responders": "count_if(response = 'yes')",
        "non_responders": "count_if(response = 'no')",
    }
    by_age = (
        study.patients.join(study.projects, "subject_id")
        .groupBy(*arm_keys, "age")
        .agg(*to_aliased_columns(**count_exprs))
    )
    over_clause = f"OVER (PARTITION BY {', '.join(arm_keys)})"
    with_age_stats = with_median_share(by_age, arm_keys, "age", "subjects").withColumn(
        "age_mean",
        expr(
            f"sum(DOUBLE(age) * subjects) {over_clause} / sum(subjects) {over_clause}"
        ),
    )
    return with_age_stats.groupBy(*arm_keys).agg(
        *to_aliased_columns(
            **{name: f"sum({name})" for name in count_exprs},
            response_rate="try_divide(sum(responders), sum(responders + non_responders))",
            age_mean="max(age_mean)",
            age_std="sqrt(try_divide(sum(subjects * pow(age - age_mean, 2)), sum(subjects) - 1))",
            age_median="sum(median_share)",
        )
    )


def retention(study: Study) -> DataFrame:
    """Count subjects sampled on, and on or after, each day from day 0, per treatment and response."""
    visits = (
        study.treatments.filter(f"{DAY} >= 0")
        .selectExpr("subject_id", f"{DAY} AS day")
        .distinct()
    )
    flagged_visits = visits.selectExpr(
        "*", "day = max(day) OVER (PARTITION BY subject_id) AS is_last"
    )
    daily_counts = (
        with_cohort_attributes(
            flagged_visits, study, ALL_SUBJECTS, ["treatment", "response"]
        )
        .groupBy("treatment", "response", "day")
        .agg(
            *to_aliased_columns(
                sampled_subjects="count(*)", leaving="count_if(is_last)"
            )
        )
    )
    arm_window = Window.partitionBy("treatment", "response")
    remaining = F.sum("leaving").over(arm_window.orderBy(desc("day")))
    enrolled = F.sum("leaving").over(arm_window)
    return daily_counts.withColumns(
        {"remaining_subjects": remaining, "retention": remaining / enrolled}
    ).drop("leaving")


def _merge_sketches(grouped: GroupedData) -> DataFrame:
    return grouped.agg(
        F.sum("row_count").alias("row_count"),
        *(hll_union_agg(name).alias(name) for name in _SKETCHED),
    )


def distinct_sketches(study: Study) -> DataFrame:
    """Compute ``row_count`` and mergeable HLL sketches of ``subjects`` and ``samples`` per project and sample type."""
    # Values are hashed first because the sketch would skip an empty string.
    sketches = [
        hll_sketch_agg(xxhash64(column), _SKETCH_BITS).alias(name)
        for name, column in _SKETCHED.items()
    ]
    samples = join_lookups(study.treatments, study.projects, on="subject_id")
    partial_sketches = build_partial_sketches(
        samples, _SKETCH_KEYS, count("*").alias("row_count"), *sketches
    )
    return _merge_sketches(partial_sketches.groupBy(*_SKETCH_KEYS))


def combine_sketches(*sketches: DataFrame) -> DataFrame:
    """Merge one or more results of :func:`distinct_sketches` into approximate distinct counts with all subtotals."""
    merged = _merge_sketches(union_all(sketches).cube(*_SKETCH_KEYS))
    return merged.withColumns({name: hll_sketch_estimate(name) for name in _SKETCHED})
