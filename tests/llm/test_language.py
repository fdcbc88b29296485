"""Test the recurrent network's gradients and language identification. All texts are synthetic."""

import random

import numpy as np
import pytest

from cytotally.llm.language import (
    fit_language_model,
    identify_languages,
    filter_by_language,
)
from cytotally.llm.recurrent import PADDING, ByteTagger
from cytotally.llm.training_sample import SampleBounds, sampling_columns, sample_texts
from tests.llm.support import make_documents_df, make_edge_case_documents
from tests.support import assert_same_rows, collect_rows

# Both languages have the same character frequencies, so only character order distinguishes them.
SYLLABLES = {"up": ["abc", "def", "ghé"], "down": ["cba", "fed", "éhg"]}


def prose(language, num_words, seed=0):
    return " ".join(random.Random(seed).choices(SYLLABLES[language], k=num_words))


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (seed, prose(language, 40, seed), language)
        for language in SYLLABLES
        for seed in range(20)
    ]
    invalid_rows = [
        (1, None, "null text"),
        (2, "123", "no letter"),
        (3, prose("up", 9), None),
    ]
    return fit_language_model(
        make_documents_df(spark, rows + invalid_rows, "lang string"), units=8, steps=60
    )


def test_backpropagation_matches_finite_differences():
    rng = np.random.default_rng(0)
    tagger = ByteTagger.random(3, 4, rng, np.float64)
    labels = np.array([0, 2, 1])
    windows = rng.integers(0, 5, (6, 3))
    windows[4:, 1] = PADDING

    def compute_loss():
        return -np.log(
            tagger.probabilities(windows)[labels, :, range(3)].T[windows != PADDING]
        ).mean()

    for weights, gradient in zip(tagger.weights, tagger.gradients(windows, labels)):
        perturbation = 1e-7 * rng.normal(size=weights.shape)
        baseline_loss = compute_loss()
        weights += perturbation
        assert compute_loss() - baseline_loss == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-4
        )
        weights -= perturbation


def test_padding_does_not_affect_predictions():
    tagger = ByteTagger.random(3, 4, np.random.default_rng(0))
    padded = np.array([[5], [9], [2], [PADDING], [PADDING]])
    assert tagger.probabilities(padded)[:, :3] == pytest.approx(
        tagger.probabilities(padded[:3]), abs=1e-6
    )


def test_every_byte_is_labelled(model):
    up_text = prose("up", 50)
    down_text = prose("down", 70)
    labels = model.label_bytes(f"{up_text} {down_text}")
    boundary = len(up_text.encode())
    assert model.languages == ("down", "up") and len(labels) == boundary + 1 + len(
        down_text.encode()
    )
    assert set(labels[: boundary - 64]) == {"up"} and set(labels[boundary + 64 :]) == {
        "down"
    }


def test_batched_scores_equal_individual_scores(model):
    texts = [
        prose("up", num_words, seed=num_words).encode() for num_words in range(1, 120)
    ]
    individual_scores = [model.probabilities([text])[0] for text in texts]
    assert np.array_equal(model.probabilities(texts), individual_scores)


def test_prediction_uses_full_text_not_just_prefix(spark, model):
    rows = [
        (1, prose("up", 20_000) + " " + prose("down", 30_000)),
        (2, prose("up", 3, seed=99)),
    ]
    predictions_df = identify_languages(make_documents_df(spark, rows), model).select(
        "doc_id", "lang_pred", "score"
    )
    (_, long_doc_language, long_doc_score), (_, short_doc_language, _) = sorted(
        collect_rows(predictions_df)
    )
    assert (long_doc_language, short_doc_language) == (
        "down",
        "up",
    ) and long_doc_score == pytest.approx(0.6, abs=0.02)


def test_handles_edge_case_rows(cluster_like, model):
    documents_df = make_documents_df(cluster_like, make_edge_case_documents())
    predictions = collect_rows(
        identify_languages(documents_df, model).select("text", "lang_pred", "score")
    )
    assert len(predictions) == len(make_edge_case_documents())
    for text, language, score in predictions:
        if any(map(str.isalpha, text or "")):
            assert language in model.languages and 0.5 <= score <= 1
        else:
            assert (language, score) == ("und", 0)


def test_language_filter_returns_matching_rows_unchanged(spark, model):
    documents_df = make_documents_df(
        spark, [(1, prose("up", 30)), (2, prose("down", 30)), (3, "%%%"), (4, None)]
    )
    assert_same_rows(
        filter_by_language(documents_df, model),
        collect_rows(documents_df.filter("doc_id < 3")),
    )
    assert collect_rows(
        filter_by_language(documents_df, model, languages=["up"]).select("doc_id")
    ) == [(1,)]
    assert identify_languages(documents_df.limit(0), model).isEmpty()


@pytest.mark.parametrize(
    ("rows", "expected"), [([], ("und", 0.0)), ([(1, "abc", "up")], ("up", 1.0))]
)
def test_fit_handles_zero_or_one_language(spark, rows, expected):
    model = fit_language_model(make_documents_df(spark, rows, "lang string"))
    predictions_df = identify_languages(make_documents_df(spark, [(1, "text")]), model)
    assert collect_rows(predictions_df.select("lang_pred", "score")) == [expected]


def test_sampling_respects_bounds_and_preserves_rare_labels(cluster_like):
    rows = [(doc_id, f"text {doc_id:05}", "common") for doc_id in range(300)] + [
        (0, "a copy", "rare")
    ] * 50
    documents_df = make_documents_df(cluster_like, rows, "label string")

    def draw_sample(df):
        return sample_texts(
            df.select("label", *sampling_columns("text")),
            df,
            SampleBounds(20, 100, 200),
        )

    sample = draw_sample(documents_df)
    assert sorted(label for _, label in sample) == ["common"] * 10 + ["rare"]
    assert draw_sample(documents_df.repartition(3)) == sample
