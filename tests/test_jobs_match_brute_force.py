"""Tests that exact jobs with no SQL equivalent match reference results on realistic, edge-case, tiny and empty data."""

import pytest

from cytotally.jobs import inference, learning, responses
from tests import brute_force
from tests.support import assert_same_rows, run_selected_cases

# Maps each job to (reference implementation, tolerance). Tolerances reflect how tightly both implementations converge.
REFERENCE_IMPLEMENTATIONS = {
    responses.trimmed_response_means: (brute_force.trimmed_means, 1e-9),
    inference.subject_welch_test: (brute_force.welch_tests, 1e-9),
    inference.visit_change_test: (brute_force.change_tests, 1e-9),
    inference.project_gap_screen: (brute_force.screened_projects, 1e-9),
    inference.response_rank_test: (brute_force.rank_tests, 1e-9),
    inference.response_mixed_model: (brute_force.mixed_models, 1e-5),
    learning.response_model_fit: (brute_force.odds_ratios, 1e-7),
    learning.response_model_validation: (brute_force.held_out_losses, 1e-7),
    learning.composition_components: (brute_force.components, 1e-9),
    learning.unusual_samples: (brute_force.distant_samples, 1e-9),
    learning.project_batch_effects: (brute_force.adjusted_means, 1e-9),
}


def compare(job, spark, folder):
    reference_impl, tolerance = REFERENCE_IMPLEMENTATIONS[job]
    assert_same_rows(job(spark, folder), reference_impl(folder), tolerance)


@pytest.fixture(scope="module")
def comparisons(request):
    yield from run_selected_cases(request, compare)


@pytest.mark.parametrize(
    "dataset", ["medium", "awkward", "one_each", "one_sided", "empty"]
)
@pytest.mark.parametrize("job", REFERENCE_IMPLEMENTATIONS)
def test_job_matches_brute_force(comparisons, job, dataset):
    comparisons[job, dataset].result()
