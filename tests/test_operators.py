"""Test that operators return exact results on their large-data code paths and handle key skew."""

import random
from itertools import accumulate

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import spark_partition_id

from cytotally.operators import joins
from cytotally.operators.components import connected_components
from cytotally.operators.dedup import keep_first, keep_last
from cytotally.operators.joins import join_lookups
from cytotally.operators.neighbours import nearest_neighbours
from cytotally.operators.ordering import (
    mean_ranks,
    number_rows,
    running_min,
    running_sum,
)
from cytotally.operators.quantiles import exact_quantiles
from cytotally.operators.trimming import trimming_limits
from cytotally.plans.quality import find_connected_subjects
from cytotally.sources.files import estimate_size_in_bytes
from cytotally.sources.tables import open_study
from cytotally.workspace import create_local_table, checkpoint_and_measure
from tests import brute_force
from tests.support import assert_same_rows, get_physical_plan, collect_rows


def make_skewed_facts_df(spark):
    """Return 30,000 rows in eight partitions, with half of the rows on key 0."""
    return spark.range(0, 30_000, 1, 8).selectExpr("id", "IF(id % 2 = 0, 0, id) AS key")


def get_max_partition_fraction(df):
    sizes = [size for _, size in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def generate_edge_case_groups():
    rng = np.random.default_rng(0)
    return [
        np.array([7.0]),
        np.array([1.0, 2.0]),
        np.full(50, 20.0),
        rng.integers(0, 4, 200) * 25.0,
        50 + rng.normal(0, 1e-9, 301),
        rng.standard_cauchy(500) * 200,
    ]


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_unsalted_join(cluster_like, how):
    facts_df = make_skewed_facts_df(cluster_like)
    lookup_df = cluster_like.range(0, 30_000, 3).selectExpr(
        "id AS key", "-id AS payload"
    )
    assert sorted(
        collect_rows(join_lookups(facts_df, lookup_df, on="key", how=how))
    ) == sorted(collect_rows(facts_df.join(lookup_df, "key", how)))


def test_salted_join_reduces_partition_skew(cluster_like):
    facts_df = make_skewed_facts_df(cluster_like)
    lookup_df = cluster_like.range(30_000).toDF("key")
    assert get_max_partition_fraction(facts_df.join(lookup_df, "key")) > 0.5
    assert get_max_partition_fraction(join_lookups(facts_df, lookup_df, on="key")) < 0.4


def test_lookup_is_broadcast_only_below_size_threshold(cluster_like, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 10_000)

    def get_join_plan(text_length):
        lookup_df = cluster_like.range(10).selectExpr(
            "id AS key", f"struct(repeat('x', {text_length}) AS text) AS note"
        )
        return get_physical_plan(
            join_lookups(
                make_skewed_facts_df(cluster_like),
                checkpoint_and_measure(lookup_df),
                on="key",
            )
        )

    assert "Broadcast" in get_join_plan(10)
    assert "Broadcast" not in get_join_plan(5_000)


def test_deduplication_keeps_rows_intact(spark):
    df = create_local_table(
        spark,
        [("a", 2, "late"), ("a", 1, None), (None, 3, "x")],
        "key string, place int, text string",
    )
    assert_same_rows(
        keep_first(df, ["key"], ["place"]), [("a", 1, None), (None, 3, "x")]
    )
    assert_same_rows(
        keep_last(df, ["key"], ["place"]), [("a", 2, "late"), (None, 3, "x")]
    )
    assert keep_first(df.filter("false"), [], ["place"]).isEmpty()


def test_row_numbers_are_consecutive_across_partitions(cluster_like):
    keys = random.Random(0).sample(range(-(10**12), 10**12), 1000)
    numbered_df = number_rows(
        create_local_table(cluster_like, zip(keys), "key bigint"),
        ["key"],
        "number",
        start=41,
    )
    assert sorted(collect_rows(numbered_df)) == list(zip(sorted(keys), range(41, 1041)))


def test_running_aggregates_accumulate_across_partitions(cluster_like):
    rng = random.Random(0)
    groups = {
        name: [rng.randint(-999, 999) for _ in range(size)]
        for name, size in {"a": 3, "b": 900, "c": 1}.items()
    }
    rows = [
        (name, position, value)
        for name, values in groups.items()
        for position, value in enumerate(values)
    ]
    df = create_local_table(
        cluster_like,
        rng.sample(rows, len(rows)),
        "name string, place int, value bigint",
    )
    for running_agg, combine in ((running_sum, None), (running_min, min)):
        result_df = running_agg(df, ["name"], ["place"], so_far="value")
        expected = [
            value for values in groups.values() for value in accumulate(values, combine)
        ]
        assert [row[-1] for row in sorted(collect_rows(result_df))] == expected
        assert get_max_partition_fraction(result_df.filter("so_far IS NOT NULL")) < 0.4


def test_ties_get_mean_rank_across_partitions(cluster_like):
    values = pd.Series([5.0] * 300 + random.Random(0).choices(range(100), k=200))
    df = create_local_table(cluster_like, values.items(), "id int, value double")
    assert_same_rows(
        mean_ranks(df, [], "value", "id", "rank").drop("value"), values.rank().items()
    )


@pytest.mark.parametrize("method", ["linear", "hazen"])
def test_quantiles_are_exact_after_several_refinements(spark, method):
    groups = generate_edge_case_groups()
    probabilities = {"least": 0, "low": 0.025, "q1": 0.25, "median": 0.5, "most": 1}
    rows = [
        (group_id, value, -value)
        for group_id, values in enumerate(groups)
        for value in values
    ] + [(0, None, None)]
    df = create_local_table(spark, rows, "number int, x double, y double")
    actual = sorted(
        exact_quantiles(
            df, ["number"], ["x", "y"], probabilities, method, buckets=4
        ).collect()
    )
    for row, values in zip(actual, groups, strict=True):
        for quantiles, column_values in ((row.x, values), (row.y, -values)):
            expected = np.quantile(
                column_values, list(probabilities.values()), method=method
            )
            assert list(quantiles) == pytest.approx(expected, rel=1e-13)


def test_trimming_is_exact_on_coarse_histograms(spark):
    groups = generate_edge_case_groups()
    rows = [
        (group_id, value) for group_id, values in enumerate(groups) for value in values
    ]
    limits = sorted(
        trimming_limits(
            create_local_table(spark, rows, "group int, value double"), buckets=16
        ).collect()
    )
    for row, values in zip(limits, groups, strict=True):
        expected_inliers, expected_steps = brute_force.trim_outliers(values)
        assert list(
            values[(values >= row.keep_from) & (values <= row.keep_to)]
        ) == list(expected_inliers)
        assert row.steps == expected_steps


def test_connected_components_handles_long_chains_and_star_graphs(spark):
    chain = [f"n{i}" for i in random.Random(0).sample(range(1000), 120)]
    leaves = [f"leaf{i}" for i in range(60)]
    edges = [
        *zip(chain, chain[1:]),
        *(("hub", leaf) for leaf in leaves),
        ("x", "y"),
        ("y", "x"),
        ("alone", "alone"),
    ]
    components_df = connected_components(
        create_local_table(spark, edges, "a string, b string")
    )
    nodes_by_component = (
        components_df.toArrow().to_pandas().groupby("component").node.apply(frozenset)
    )
    assert set(nodes_by_component) == {
        frozenset(chain),
        frozenset(["hub", *leaves]),
        frozenset("xy"),
    }


def test_long_subject_chain_is_grouped_with_bounded_size_estimate(spark):
    sample_subject_pairs = [
        (f"tube{i}", f"s{i + offset:03d}") for i in range(300) for offset in (0, 1)
    ]
    groups_df = find_connected_subjects(
        create_local_table(
            spark, sample_subject_pairs, "sample string, subject_id string"
        )
    )
    assert_same_rows(groups_df, [(f"s{i:03d}", "s000", 301) for i in range(301)])
    assert estimate_size_in_bytes(groups_df) < 2**63


def test_nearest_neighbours_are_exact_with_duplicates_ties_and_outliers(cluster_like):
    rng = np.random.default_rng(0)
    points = np.vstack(
        [
            rng.normal(0, 1, (300, 3)),
            rng.integers(-2, 3, (100, 3)),
            np.zeros((200, 3)),
            [[1e9, -1e9, 0]],
        ]
    )
    df = create_local_table(
        cluster_like, zip(range(601), *points.T), "id int, x double, y double, z double"
    )
    expected = []
    for i, point in enumerate(points):
        distances = np.linalg.norm(points - point, axis=1)
        nearest = sorted(
            (distances[j].round(9), j) for j in range(1, 601, 2) if j != i
        )[:4]
        expected += [
            (i, rank, j, distances[j]) for rank, (_, j) in enumerate(nearest, start=1)
        ]
    assert_same_rows(
        nearest_neighbours(df, df.filter("id % 2 = 1"), "id", ["x", "y", "z"], 4),
        expected,
    )


def test_hot_key_detection_runs_once_per_study(cluster_like, awkward, monkeypatch):
    calls = []
    monkeypatch.setattr(joins, "hot_key_test", lambda df, keys: calls.append(keys))
    study = open_study(cluster_like, awkward)
    study.flat_samples()
    study.with_subjects(study.treatments.filter("sample_type = 'PBMC'"), study.patients)
    assert calls == [["subject_id"]]
