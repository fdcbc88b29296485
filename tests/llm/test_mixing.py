"""Test mixture targets and sampled sizes against a reference implementation. All documents are synthetic."""

import random
from collections import Counter

import pytest

from cytotally.llm.mixing import MixtureConfig, mix_documents, plan_mixture
from tests.llm.support import make_documents_df, make_edge_case_documents
from tests.support import assert_same_rows, collect_rows


def compute_expected_targets(sizes, weights, volume=1.5, max_epochs=2):
    """Allocate the word budget by weight, redistributing the excess until no source exceeds its epoch cap."""
    targets, word_budget = {}, volume * sum(sizes.values())
    while uncapped := [source for source in sizes if source not in targets]:
        words_per_weight = (word_budget - sum(targets.values())) / sum(
            weights[source] for source in uncapped
        )
        over_cap = [
            source
            for source in uncapped
            if words_per_weight * weights[source] > max_epochs * sizes[source]
        ]
        targets |= {
            source: min(words_per_weight * weights[source], max_epochs * sizes[source])
            for source in over_cap or uncapped
        }
    return targets


def assert_meets_targets(plan_df):
    """Assert that each source meets its default-mixture target to within the size of its largest document."""
    rows = plan_df.select("source", "size", "source_size", "target", "copies").collect()
    sources = sorted(
        {row.source for row in rows}, key=lambda source: (source is None, source)
    )
    rows_by_source = {
        source: [row for row in rows if row.source == source] for source in sources
    }
    sizes = {
        source: sum(row.size for row in source_rows)
        for source, source_rows in rows_by_source.items()
    }
    targets = compute_expected_targets(
        sizes, {source: (3, 1, 2)[i % 3] for i, source in enumerate(sources)}
    )
    for source, source_rows in rows_by_source.items():
        assert all(
            (row.source_size, row.target)
            == (sizes[source], pytest.approx(targets[source]))
            for row in source_rows
        )
        assert all(
            abs(row.copies - targets[source] / (sizes[source] or 1)) < 1
            for row in source_rows
        )
        assert abs(
            sum(row.size * row.copies for row in source_rows) - targets[source]
        ) <= max(row.size for row in source_rows)


def make_corpus():
    rng = random.Random(0)
    sources = rng.choices(
        ["B", "a", "b", "é", "￮", "𝔱", None], [1, 20, 6, 2, 8, 4, 5], k=600
    )
    rows = [
        (100 + i, "w\tw w " * rng.randint(0, 60), source)
        for i, source in enumerate(sources)
    ]
    return [*rows, (1, None, "wordless"), (2, " ", "wordless")]


def test_sources_meet_redistributed_targets_regardless_of_partitioning(
    cluster_like, spark
):
    plan_df = plan_mixture(
        make_documents_df(cluster_like, make_corpus(), "source string")
    )
    assert_meets_targets(plan_df)
    assert_same_rows(
        plan_mixture(make_documents_df(spark, make_corpus()[::-1], "source string")),
        collect_rows(plan_df),
    )


def test_mixture_respects_custom_weights_and_seed(spark):
    rows = [(doc_id, "one two", "abc"[doc_id % 3]) for doc_id in range(300)]
    documents_df = make_documents_df(spark, rows, "source string")
    samples = [
        collect_rows(
            mix_documents(
                documents_df, MixtureConfig({"a": 3, "b": 1}, volume=0.6, seed=seed)
            ).select("source", "doc_id")
        )
        for seed in (1, 2)
    ]
    assert all(
        Counter(source for source, _ in sample) == {"a": 135, "b": 45}
        for sample in samples
    )
    assert set(samples[0]) != set(samples[1])


def test_edge_case_rows_are_emitted_unchanged_with_planned_copy_counts(spark):
    documents_df = make_documents_df(
        spark, [(*row, None) for row in make_edge_case_documents()], "source string"
    )
    assert_same_rows(
        mix_documents(documents_df, MixtureConfig(volume=5)),
        collect_rows(documents_df) * 2,
    )
    plan_rows = collect_rows(plan_mixture(documents_df).select("doc_id", "copies"))
    assert (
        len(plan_rows) == len(make_edge_case_documents())
        and len({copies for doc_id, copies in plan_rows if doc_id == 3}) == 1
    )
    assert_same_rows(
        mix_documents(documents_df).select("doc_id"),
        [(doc_id,) for doc_id, copies in plan_rows for _ in range(copies)],
    )


def test_empty_input_returns_empty_plan(spark):
    assert plan_mixture(make_documents_df(spark, [], "source string")).isEmpty()
