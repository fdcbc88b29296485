"""Tests that sketch, resampling and ML jobs stay within error bounds on realistic, edge-case, tiny and empty data."""

import math

import numpy as np
import pandas as pd
import pytest

from cytotally.jobs import cohorts, inference, learning, responses
from cytotally.jobs.loading_sql import NORMALIZED_ROWS
from cytotally.jobs.samples_sql import VISIT_MATRIX
from tests import brute_force
from tests.brute_force import (
    PBMC_FILTER,
    LABELLED_FILTER,
    POPULATION_NAMES,
    TREATED_FILTER,
)
from tests.support import assert_same_rows, run_selected_cases, query_pandas


def check_quartile_ranks(result, folder):
    percentages = brute_force.percentages(
        folder, f"{LABELLED_FILTER} AND project IS NOT NULL"
    )
    groups = dict(list(percentages.groupby(["project", "response"])))
    groups |= {
        (None, response): group for response, group in percentages.groupby("response")
    }
    assert len(result) == len(POPULATION_NAMES) * len(groups)
    for row in result.itertuples():
        values = np.sort(groups[row.project, row.response][row.population])
        n = len(values)
        assert (row.n, row.minimum, row.maximum) == (n, values[0], values[-1])
        for p, estimate in {0.25: row.q1, 0.5: row.median, 0.75: row.q3}.items():
            min_rank, max_rank = np.clip(
                [math.floor((p - 0.001) * n), math.ceil((p + 0.001) * n) + 1], 1, n
            )
            assert values[min_rank - 1] <= estimate <= values[max_rank - 1]


def check_distinct_counts(result, folder):
    exact_counts = query_pandas(
        folder,
        """SELECT project, sample_type, count(*) AS row_count,
                  count(DISTINCT subject_id) AS true_subjects, count(DISTINCT sample) AS true_samples
           FROM treatments JOIN projects USING (subject_id)
           GROUP BY CUBE (project, sample_type) HAVING row_count > 0""",
    )
    joined = result.merge(exact_counts, on=["project", "sample_type", "row_count"])
    assert len(joined) == len(result) == len(exact_counts)
    for name in ("subjects", "samples"):
        assert (
            abs(joined[name] - joined[f"true_{name}"])
            <= np.maximum(2, 0.05 * joined[f"true_{name}"])
        ).all()


def standard_error(values):
    return values.std(ddof=1) / math.sqrt(len(values)) if len(values) > 1 else 0.0


def check_bootstrap_intervals(result, folder):
    subjects = brute_force.load_subject_profiles(folder, LABELLED_FILTER)
    assert list(result.population) == (
        POPULATION_NAMES if subjects.response.nunique() == 2 else []
    )
    for row in result.itertuples():
        yes, no = brute_force.split_by_response(subjects, row.population)
        mean_diff = yes.mean() - no.mean()
        se = math.hypot(standard_error(yes), standard_error(no))
        assert (row.responders, row.non_responders, row.mean_difference) == (
            len(yes),
            len(no),
            pytest.approx(mean_diff),
        )
        normal_interval = pytest.approx(
            [mean_diff - 1.96 * se, mean_diff + 1.96 * se], abs=0.5 * se, rel=1e-12
        )
        assert [row.ci_low, row.ci_high] == normal_interval


def check_permutation_p_values(result, folder):
    subjects = brute_force.load_subject_profiles(folder, LABELLED_FILTER)
    if subjects.response.nunique() < 2:
        assert result.empty
        return
    is_responder = (subjects.response == "yes").to_numpy()
    contrast = is_responder / is_responder.sum() - ~is_responder / (~is_responder).sum()
    permuted = np.random.default_rng(0).permuted(np.tile(contrast, (20_000, 1)), axis=1)
    observed = contrast @ subjects[POPULATION_NAMES].to_numpy()
    null_diffs = np.abs(permuted @ subjects[POPULATION_NAMES].to_numpy())
    assert list(result.mean_difference) == pytest.approx(observed)
    for estimates, statistic in (
        (result.p_value, null_diffs),
        (result.p_adjusted, null_diffs.max(axis=1, keepdims=True)),
    ):
        p = (statistic >= np.abs(observed)).mean(axis=0)
        assert (abs(estimates - p) <= 0.004 + 0.14 * np.sqrt(p * (1 - p))).all()
    assert (result.p_value <= result.p_adjusted).all()


def compute_auc(predictions):
    positive_scores, negative_scores = brute_force.split_by_response(
        predictions, "probability"
    )
    return np.mean(positive_scores[:, None] > negative_scores)


def check_held_out_predictions(result, folder):
    subjects = brute_force.load_subject_profiles(
        folder, f"{TREATED_FILTER} AND day = 0"
    )
    assert dict(zip(result.subject_id, result.response)) == subjects.response.to_dict()
    labelled = subjects[subjects.response.isin(["yes", "no"])]
    assert result.probability.dropna().between(0, 1).all()
    # With only two labelled subjects, holding one out leaves a single class to train on.
    assert result.probability.notna().all() or len(labelled) <= 2
    if len(labelled) >= 500:
        reference = labelled.assign(
            probability=brute_force.predict_probabilities(
                labelled, brute_force.fit_logistic_regression(labelled, 0)
            )
        )
        assert compute_auc(result) >= compute_auc(reference) - 0.03
        mean_probability = result[
            result.response.isin(["yes", "no"])
        ].probability.mean()
        assert mean_probability == pytest.approx(
            (labelled.response == "yes").mean(), abs=0.02
        )


def check_clusters(result, folder):
    subjects = brute_force.load_subject_profiles(folder, f"{PBMC_FILTER} AND day = 0")
    assert_same_rows(
        result[["subject_id", *POPULATION_NAMES]].itertuples(index=False),
        subjects[POPULATION_NAMES].itertuples(),
    )
    if subjects.empty:
        return
    k = min(4, len(subjects.drop_duplicates(POPULATION_NAMES)))
    sizes = result.groupby("cluster").size()
    assert list(sizes.index) == list(range(k)) and sizes.is_monotonic_decreasing
    points = result[POPULATION_NAMES].to_numpy()
    centroids = result.groupby("cluster")[POPULATION_NAMES].mean().to_numpy()
    sq_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (sq_distances.argmin(axis=1) == result.cluster).all()
    assert np.choose(
        result.cluster, sq_distances.T
    ).sum() <= 1.1 * brute_force.compute_best_kmeans_cost(points, k)


def check_imputed_visits(result, folder):
    visits = query_pandas(
        folder,
        f"""SELECT * FROM ({VISIT_MATRIX}) JOIN patients USING (subject_id)
            WHERE condition = 'melanoma' AND treatment = 'miraclib' AND response IN ('yes', 'no')""",
    )
    assert len(result) == (20 if len(visits) else 0)
    for row in result.itertuples():
        yes, no = brute_force.split_by_response(
            visits[visits.population == row.population], f"day_{row.day}"
        )
        assert (row.responders, row.non_responders) == (len(yes), len(no))
        assert (row.imputed_responders, row.imputed_non_responders) == (
            np.isnan(yes).sum(),
            np.isnan(no).sum(),
        )
        if min(np.isfinite(yes).sum(), np.isfinite(no).sum()) < 2:
            assert pd.isna([row.mean_difference, row.standard_error, row.p_value]).all()
            continue
        assert row.observed_difference == pytest.approx(
            np.nanmean(yes) - np.nanmean(no)
        )
        assert (
            row.standard_error > 0
            and 0 <= row.missing_information < 1
            and 0 <= row.p_value <= 1
        )
    assert np.allclose(
        result.dropna(subset="responder_mean").groupby("day").responder_mean.sum(), 100
    )


def load_export_profiles(folder, predicate):
    samples = query_pandas(
        folder,
        f"SELECT * FROM ({NORMALIZED_ROWS}) WHERE {predicate} AND time_from_treatment_start = 0",
    )
    totals = samples[POPULATION_NAMES].sum(axis=1)
    samples[POPULATION_NAMES] = 100 * samples[POPULATION_NAMES].div(totals, axis=0)
    return (
        samples[totals != 0]
        .assign(male=samples.sex == "M")
        .groupby("subject_id")[[*POPULATION_NAMES, "age", "male"]]
        .mean()
    )


def check_export_scores(result, folder):
    patients = load_export_profiles(folder, TREATED_FILTER)
    assert sorted(result.subject_id) == list(patients.index)
    if len(patients):
        weights = brute_force.fit_logistic_regression(
            brute_force.load_subject_profiles(folder, f"{LABELLED_FILTER} AND day = 0")
        )
        expected = pd.Series(
            brute_force.predict_probabilities(patients, weights), patients.index
        )
        assert list(result.probability) == pytest.approx(
            list(expected[result.subject_id])
        )


def check_export_types(result, folder):
    expected = load_export_profiles(folder, PBMC_FILTER)[POPULATION_NAMES]
    assert_same_rows(
        result[["subject_id", *POPULATION_NAMES]].itertuples(index=False),
        expected.itertuples(),
    )
    assert result.cluster.isin(range(4)).all()


CHECKS = {
    responses.box_stats_approx: check_quartile_ranks,
    cohorts.distinct_counts_approx: check_distinct_counts,
    inference.gap_bootstrap_interval: check_bootstrap_intervals,
    inference.gap_permutation_test: check_permutation_p_values,
    inference.imputed_visit_comparison: check_imputed_visits,
    learning.response_prediction: check_held_out_predictions,
    learning.immune_profile_clusters: check_clusters,
    learning.export_response_scores: check_export_scores,
    learning.export_immune_types: check_export_types,
}


def check(job, spark, folder):
    CHECKS[job](job(spark, folder).toArrow().to_pandas(), folder)


@pytest.fixture(scope="module")
def outcomes(request):
    yield from run_selected_cases(request, check)


@pytest.mark.parametrize(
    "dataset", ["medium", "awkward", "one_each", "one_sided", "empty"]
)
@pytest.mark.parametrize("job", CHECKS)
def test_estimate_is_within_error_bounds(outcomes, job, dataset):
    outcomes[job, dataset].result()
