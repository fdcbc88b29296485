"""Tests that score-at-a-time top-k search exactly matches brute-force scoring. All vectors are synthetic."""

import numpy as np
import pytest
from pyspark.sql.functions import col

from cytotally.llm.top_k import ImpactIndex, quantise_vector, top_k
from cytotally.workspace import create_local_table
from tests.llm.support import with_conflicting_columns
from tests.support import assert_same_rows, collect_rows


def make_vectors_df(spark, rows):
    return with_conflicting_columns(
        create_local_table(spark, rows, "vec_id long, vector array<long>")
    )


def brute_force_top_k(rows, queries, k):
    results = []
    for query_id, query in queries:
        scores = [
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in rows
            if vec_id != query_id
        ]
        results += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(sorted(scores)[:k], 1)
        ]
    return results


@pytest.mark.parametrize(
    "spread", [0.3, 2, 128, 10**7], ids=["sparse", "tied", "usual", "large"]
)
def test_index_search_matches_brute_force(spread):
    vectors = (
        np.random.default_rng(0).normal(0, spread, (700, 24)).round().astype(np.int64)
    )
    index = ImpactIndex(np.arange(700), vectors)
    rows = list(enumerate(vectors.tolist()))
    for query_id in range(0, 700, 35):
        expected = [row[2:] for row in brute_force_top_k(rows, [rows[query_id]], 5)]
        assert list(zip(*index.search(query_id, vectors[query_id], 5))) == expected


def test_pruning_leaves_few_candidates_to_rescore():
    vectors = np.random.default_rng(0).normal(0, 128, (4000, 64)).astype(np.int64)
    assert (
        len(
            ImpactIndex(np.arange(4000), vectors).possible_members(
                vectors[0], 10, np.arange(1, 4000)
            )
        )
        <= 160
    )


def test_top_k_matches_brute_force_across_shards_and_blocks(cluster_like):
    rows = list(
        enumerate(
            np.random.default_rng(0).integers(-3, 4, (200, 4)).tolist(), start=-50
        )
    )
    rows += [(300, [9, 9, 9, 9])] * 5 + [(301, []), (302, [7]), (303, [0, 0, 0, 0, 5])]
    queries = [*rows[:200:20], *rows[-4:]]
    invalid = [(None, [99] * 4), (400, None), (401, [99, None])]
    result_df = top_k(
        make_vectors_df(cluster_like, rows + invalid),
        make_vectors_df(cluster_like, queries * 2 + invalid),
        3,
        32,
        4,
    )
    assert_same_rows(result_df, brute_force_top_k(rows, queries, 3))


def test_returns_all_candidates_when_fewer_than_k_and_clips_overflowing_scores(spark):
    vectors_df = make_vectors_df(
        spark, [(0, [2**40, 1]), (1, [2**40, 0]), (2, [-(2**40), 0]), (3, [2**22, 1])]
    )
    expected = [(0, 1, 1, 2**63 - 1), (0, 2, 3, 2**62 + 1), (0, 3, 2, -(2**63))]
    assert_same_rows(top_k(vectors_df, vectors_df.filter("vec_id = 0")), expected)


def test_quantisation_floors_components_and_returns_null_for_invalid_vectors(spark):
    embeddings = [
        [0.5, -0.0001, 0.0],
        None,
        [1.0, None],
        [float("nan")],
        [float("-inf")],
    ]
    df = create_local_table(spark, zip(embeddings), "embedding array<float>").select(
        quantise_vector(col("embedding"))
    )
    assert collect_rows(df) == [([512, -1, 0],)] + [(None,)] * 4


def test_returns_empty_without_candidates_or_queries(spark):
    empty_df = make_vectors_df(spark, [])
    single_df = make_vectors_df(spark, [(1, [1])])
    assert (
        top_k(empty_df, single_df).isEmpty()
        and top_k(single_df, empty_df).isEmpty()
        and top_k(single_df, single_df).isEmpty()
    )
