"""Test predicate pushdown, column pruning and shared scratch folder configuration."""

import re
from types import SimpleNamespace

import pytest

from cytotally.jobs import cohorts, responses
from cytotally.workspace import make_scratch_path, get_shared_folder
from tests.support import get_physical_plan


def test_cohort_mean_pushes_down_filters_and_prunes_columns(cluster_like, small):
    plan = get_physical_plan(cohorts.cohort_mean(cluster_like, small))
    pushed_filters = " ".join(re.findall("PushedFilters: .*", plan))
    for predicate in (
        "time_from_treatment_start,0",
        "condition,melanoma",
        "sex,M",
        "response,yes",
    ):
        assert f"EqualTo({predicate})" in pushed_filters
    assert (
        "ReadSchema: struct<subject_id:string,time_from_treatment_start:bigint,b_cell:bigint>"
        in plan
    )


def test_scratch_path_uses_session_checkpoint_dir(spark, tmp_path):
    get_shared_folder(spark)
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set("spark.checkpoint.dir", str(tmp_path))
    assert make_scratch_path(session, "reports").startswith(f"{tmp_path}/")


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    unconfigured_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(unconfigured_session)
