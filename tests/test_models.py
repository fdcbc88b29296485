"""Tests for model properties that the end-to-end job comparisons do not cover. All subjects are synthetic."""

from dataclasses import replace
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from cytotally.jobs import inference, responses
from cytotally.models import (
    bootstrap,
    clusters,
    effects,
    imputation,
    mixed,
    normal,
    permutation,
    response,
)
from cytotally.plans import distribution, enrolment, significance
from cytotally.plans.cohorts import BASELINE, ALL_SUBJECTS, RESPONSE, cohort_percentages
from cytotally.sources.tables import Study, open_study
from tests import brute_force
from tests.brute_force import POPULATION_NAMES
from tests.support import assert_same_rows, collect_rows, write_tables


def make_profiles_df(spark, values, labels="yes"):
    pdf = pd.DataFrame(np.asarray(values, float), columns=POPULATION_NAMES)
    pdf = pdf.assign(subject_id=[f"s{i:05}" for i in pdf.index], response=labels)
    return spark.createDataFrame(pa.table(pdf))


def generate_profiles(n_profiles, seed=0):
    return 100 * np.random.default_rng(seed).dirichlet([10, 25, 30, 15, 20], n_profiles)


def test_permutation_test_matches_exact_enumeration_across_blocks(spark):
    values = generate_profiles(9)
    profiles_df = make_profiles_df(spark, values, ["yes"] * 3 + ["no"] * 6)
    result = permutation.permutation_test(
        profiles_df, shuffles=20_000, block_size=2
    ).toArrow()

    responder_masks = [
        np.isin(range(9), indices) for indices in combinations(range(9), 3)
    ]
    diffs = np.abs(
        [
            values[mask].mean(axis=0) - values[~mask].mean(axis=0)
            for mask in responder_masks
        ]
    )
    assert result["p_value"].to_pylist() == pytest.approx(
        (diffs >= diffs[0]).mean(axis=0), abs=0.015
    )
    max_diffs = diffs.max(axis=1, keepdims=True)
    assert result["p_adjusted"].to_pylist() == pytest.approx(
        (max_diffs >= diffs[0]).mean(axis=0), abs=0.015
    )


@pytest.mark.parametrize(
    ("subjects", "block_size"), [(10, 3), (1000, 64), (5 * 10**9, 3 * 10**8)]
)
def test_block_responder_counts_preserve_group_sizes(subjects, block_size):
    blocks = range(-(-subjects // block_size))
    counts = [
        permutation.sample_block_responders(
            block, block_size, subjects, subjects // 3, 50, seed=1
        )
        for block in blocks
    ]
    assert (sum(counts) == subjects // 3).all()
    assert 0 <= np.min(counts) and np.max(counts) <= block_size


def test_rare_responder_counts_follow_exact_distribution_with_billions_of_subjects():
    counts = permutation.sample_block_responders(
        0, 10**9, 8 * 10**9, responders=3, shuffles=200_000, seed=1
    )
    assert np.bincount(counts) / len(counts) == pytest.approx(
        np.array([343, 147, 21, 1]) / 512, abs=0.003
    )


@pytest.mark.parametrize(
    "estimate",
    [
        bootstrap.bootstrap_gaps,
        permutation.permutation_test,
        lambda df: clusters.cluster_profiles(df)[0],
    ],
    ids=["bootstrap", "permutation", "clusters"],
)
def test_random_results_do_not_depend_on_partitioning(spark, estimate):
    profiles_df = make_profiles_df(
        spark, generate_profiles(300), ["yes", "no", "no"] * 100
    )
    assert_same_rows(
        estimate(profiles_df.coalesce(1)),
        collect_rows(estimate(profiles_df.repartition(3))),
    )


def test_fewer_distinct_profiles_than_clusters(spark):
    low = [10, 20, 30, 20, 20]
    high = [60, 10, 10, 10, 10]
    clustered_df, centroids = clusters.cluster_profiles(
        make_profiles_df(spark, [high, low, low, high])
    )
    assert [row.cluster for row in clustered_df.orderBy("subject_id").collect()] == [
        0,
        1,
        1,
        0,
    ]

    assigned_df = clusters.assign_clusters(
        make_profiles_df(spark, [[15, 20, 25, 20, 20], [90, 4, 2, 2, 2]]), centroids
    )
    assert [row.cluster for row in assigned_df.collect()] == [1, 0]


def test_rare_profiles_get_separate_clusters_in_skewed_data(spark):
    rare_profiles = [
        [20 + step / 100, 20 - step / 100, 20, 20, 20] for step in (1, 2, 3)
    ]
    clustered_df, _ = clusters.cluster_profiles(
        make_profiles_df(spark, [[20] * 5] * 300 + rare_profiles)
    )
    assert sorted(collect_rows(clustered_df.groupBy("cluster").count())) == [
        (0, 300),
        (1, 1),
        (2, 1),
        (3, 1),
    ]


def test_cross_fit_has_no_label_leakage(spark, small):
    examples_df = response.build_examples(open_study(spark, small), BASELINE)
    subject_id = examples_df.filter("label = 1").agg(F.min("subject_id")).first()[0]
    flipped_df = examples_df.withColumn(
        "label", when(col("subject_id") == subject_id, 0).otherwise(col("label"))
    )

    def predict_probabilities(df):
        return dict(
            collect_rows(response.cross_fit(df)[0].select("subject_id", "probability"))
        )

    before = predict_probabilities(examples_df)
    after = predict_probabilities(flipped_df)
    assert after[subject_id] == pytest.approx(before[subject_id], abs=1e-12)
    assert after != pytest.approx(before)


def test_adjusted_means_with_high_cardinality_factors(spark, tmp_path):
    counts = np.random.default_rng(0).integers(1, 50, (2400, 5)).tolist()
    data_dir = write_tables(
        tmp_path,
        {
            "projects": [(f"s{i}", f"p{i % 3}") for i in range(600)],
            "patients": [
                (i, f"s{i}", f"c{i}", 50, "M", f"drug {i % 2}", "yes")
                for i in range(600)
            ],
            "treatments": [
                (i, f"s{i % 600}", f"t{i}", "PBMC", 0, *row)
                for i, row in enumerate(counts)
            ],
        },
    )
    attributes = ["project", "condition", "treatment"]
    percentages_df = cohort_percentages(
        open_study(spark, data_dir), ALL_SUBJECTS, attributes
    )
    adjusted_df = effects.adjusted_means(percentages_df, [*attributes, "sample_type"])
    assert_same_rows(adjusted_df, brute_force.adjusted_means(data_dir))


def test_fit_normal_raises_when_not_converged():
    vectors = np.column_stack([np.ones(400), generate_profiles(400)[:, :2]])
    rows_by_pattern = {True: vectors[:5], False: vectors[5:] * [1, 1, 0]}
    patterns = [
        normal.MissingnessPattern(np.array([True, observed]), (rows.T @ rows)[None])
        for observed, rows in rows_by_pattern.items()
    ]
    assert normal.fit_normal(patterns).mean[0, 0] == pytest.approx(vectors[:, 1].mean())
    with pytest.raises(ArithmeticError):
        normal.fit_normal(patterns, max_steps=20)


@pytest.mark.parametrize(
    ("days", "codes"),
    [([0], ["yes", "no"]), ([7, 7], ["yes", "no"]), ([0, 7, 14], ["yes"])],
    ids=["one sample each", "one day only", "one response only"],
)
def test_unidentifiable_mixed_model_returns_no_rows(spark, tmp_path, days, codes):
    rng = np.random.default_rng(0)
    visits = [(f"s{subject}", day) for subject in range(8) for day in days]
    tables = {
        "patients": [
            (i, f"s{i}", "melanoma", 50, "M", "miraclib", codes[i % len(codes)])
            for i in range(8)
        ],
        "treatments": [
            (i, subject, "tube", "PBMC", day, *rng.integers(1, 50, 5))
            for i, (subject, day) in enumerate(visits)
        ],
    }
    assert mixed.fit_mixed_model(
        open_study(spark, write_tables(tmp_path, tables)), RESPONSE
    ).isEmpty()


def test_imputation_corrects_selective_dropout_bias(spark):
    n_subjects, rng = 6000, np.random.default_rng(0)
    baseline = generate_profiles(n_subjects)
    follow_up = 0.8 * baseline + 0.2 * generate_profiles(n_subjects, seed=1)
    is_responder = np.arange(n_subjects) % 2 == 0
    is_dropout = is_responder & (baseline[:, 0] > 10) & (rng.random(n_subjects) < 0.8)
    visits = pa.table(
        {
            "subject_id": [f"s{i}" for i in range(n_subjects)],
            "response": np.where(is_responder, "yes", "no"),
            "day_0": pa.StructArray.from_arrays(list(baseline.T), POPULATION_NAMES),
            "day_7": pa.StructArray.from_arrays(
                list(follow_up.T), POPULATION_NAMES, mask=pa.array(is_dropout)
            ),
        }
    )
    comparison_df = imputation.compare_imputed(spark.createDataFrame(visits), [0, 7])
    complete, imputed = sorted(comparison_df.filter("population = 'b_cell'").collect())

    true_diff = follow_up[is_responder, 0].mean() - follow_up[~is_responder, 0].mean()
    assert imputed.observed_difference < true_diff - 1
    assert imputed.mean_difference == pytest.approx(true_diff, abs=0.05)
    assert complete.mean_difference == pytest.approx(complete.observed_difference)
    assert (
        complete.missing_information == pytest.approx(0, abs=1e-12)
        and imputed.missing_information > 0.01
    )


@pytest.mark.parametrize(
    ("job", "version"),
    [
        (inference.response_rank_test, brute_force.rank_tests),
        (responses.trimmed_response_means, brute_force.trimmed_means),
    ],
)
def test_unknown_responses_in_wider_cohort_are_not_counted_as_non_responders(
    spark, awkward, job, version
):
    assert_same_rows(
        job(spark, awkward, replace(RESPONSE, responses=None)), version(awkward)
    )


def test_significance_statistics_are_null_with_zero_variance(spark):
    profiles_df = make_profiles_df(spark, [[20] * 5] * 4, ["yes", "yes", "no", "no"])
    assert_same_rows(
        significance.welch_test(profiles_df),
        [(name, 2, 2, 0.0, None, None, None) for name in POPULATION_NAMES],
    )
    assert_same_rows(
        significance.rank_test(profiles_df),
        [(name, 2, 2, 2.0, 0.5, None, None) for name in POPULATION_NAMES],
    )


def test_constant_column_correlation_is_null_despite_rounding_across_partitions(
    cluster_like,
):
    constant_exprs = (
        f"100.0D / {divisor} AS {name}"
        for name, divisor in zip(POPULATION_NAMES[1:], (3, 7, 11, 13))
    )
    df = cluster_like.range(0, 245, 1, 5).selectExpr(
        "id AS treatment_id",
        "'yes' AS response",
        "DOUBLE(id) AS b_cell",
        *constant_exprs,
    )
    assert (
        collect_rows(distribution.correlations(df).select("n", "pearson", "spearman"))
        == [(245, None, None)] * 10
    )


def test_approximate_quartiles_stay_within_rank_error_beyond_sketch_capacity(spark):
    n_rows = 400_000
    ranks_df = spark.range(1, n_rows + 1).selectExpr(
        "STRING(id % 3) AS project",
        "'yes' AS response",
        *(f"DOUBLE(id) AS {name}" for name in POPULATION_NAMES),
    )
    for row in distribution.approximate_boxes(ranks_df).collect():
        assert [row.q1 / n_rows, row.median / n_rows, row.q3 / n_rows] == pytest.approx(
            [0.25, 0.5, 0.75], abs=0.001
        )


def test_merged_batch_sketches_match_full_dataset_sketch(spark, small):
    study = open_study(spark, small)
    batches = [
        study.treatments.filter(f"treatment_id % 2 = {parity}") for parity in (0, 1)
    ]
    sketches = [
        enrolment.distinct_sketches(Study.of(treatments=df, projects=study.projects))
        for df in batches
    ]
    expected_df = enrolment.combine_sketches(enrolment.distinct_sketches(study))
    assert_same_rows(
        enrolment.combine_sketches(*sketches).drop("samples"),
        collect_rows(expected_df.drop("samples")),
    )
