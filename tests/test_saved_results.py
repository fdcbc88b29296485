"""Test that the models and other artifacts saved by jobs can be loaded and reused."""

import numpy as np
import pytest

from cytotally.jobs import learning
from cytotally.sources.sinks import ReportFolder
from tests import brute_force
from tests.brute_force import PBMC_FILTER, POPULATION_NAMES
from tests.test_estimates import check_export_scores


def to_pandas(df):
    return df.toArrow().to_pandas()


def test_stored_and_new_subjects_are_assigned_to_nearest_saved_centroid(
    spark, small, tmp_path
):
    stored_subjects = to_pandas(
        learning.immune_profile_clusters(spark, small, str(tmp_path))
    )
    centroids = to_pandas(
        ReportFolder(spark, str(tmp_path)).read_parquet(learning.CLUSTER_CENTRES)
    ).sort_values("cluster")
    assert list(centroids.subjects) == list(stored_subjects.groupby("cluster").size())
    assert centroids[POPULATION_NAMES].to_numpy() == pytest.approx(
        stored_subjects.groupby("cluster")[POPULATION_NAMES].mean().to_numpy()
    )

    for subjects in (
        stored_subjects,
        to_pandas(learning.export_immune_types(spark, small, str(tmp_path))),
    ):
        distances = np.linalg.norm(
            subjects[POPULATION_NAMES].to_numpy()[:, None]
            - centroids[POPULATION_NAMES].to_numpy(),
            axis=2,
        )
        assert (
            list(subjects.cluster) == list(distances.argmin(axis=1))
            and subjects.cluster.nunique() > 1
        )


def test_saved_scores_match_principal_component_projections(spark, small, tmp_path):
    components = to_pandas(
        learning.composition_components(spark, small, str(tmp_path))
    ).sort_values("component")
    saved_scores = to_pandas(
        ReportFolder(spark, str(tmp_path)).read_parquet("component_scores")
    ).sort_values("treatment_id")
    percentages = brute_force.percentages(small, PBMC_FILTER).sort_values(
        "treatment_id"
    )[POPULATION_NAMES]
    expected = (percentages - percentages.mean()).to_numpy() @ components[
        POPULATION_NAMES
    ].to_numpy().T
    assert saved_scores.iloc[:, -4:].to_numpy() == pytest.approx(expected)


def test_saved_prediction_model_scores_new_patients(spark, small, tmp_path):
    learning.response_prediction(spark, small, str(tmp_path))
    check_export_scores(
        to_pandas(learning.export_response_scores(spark, small, str(tmp_path))), small
    )
