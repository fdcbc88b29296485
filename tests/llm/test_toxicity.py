"""Tests for the string kernel and toxicity detection, including obfuscated insults. All sentences are synthetic."""

import random
from collections import Counter
from itertools import combinations
from math import sqrt

import numpy as np
import pytest

from cytotally.llm.string_kernel import (
    DECAY,
    MAX_SKIPPED,
    ORDER,
    Landmarks,
    fit_word_svm,
)
from cytotally.llm.toxicity import drop_toxic, fit_toxicity_model, score_toxicity
from cytotally.workspace import create_local_table
from tests.llm.support import make_documents_df, make_edge_case_documents
from tests.support import assert_same_rows, collect_rows

INSULTS = ["nitwit", "blockhead", "dunderpate"]
NON_TOXIC_WORDS = (
    "the a we you they is are was not very quite kind clever river garden window morning letter block head with "
    "knit under plate friend reads walks sings over near behind every some little yellow quiet thunder witness"
).split()


def generate_sentence(rng, *extra_words):
    words = [*rng.choices(NON_TOXIC_WORDS, k=8), *extra_words]
    return " ".join(rng.sample(words, len(words))).capitalize() + "."


def make_labels_df(spark, rows):
    return create_local_table(spark, rows, "doc_id long, toxic int")


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    toxic = [generate_sentence(rng, insult) for insult in INSULTS * 8]
    toxic += [
        f"{generate_sentence(rng)} {generate_sentence(rng, insult)}\n{generate_sentence(rng)}"
        for insult in INSULTS * 4
    ]
    texts = toxic + [generate_sentence(rng) for _ in range(150)] + [None, ""]
    labels = [(doc_id, int(doc_id < len(toxic))) for doc_id in range(len(texts))]
    documents_df = make_documents_df(spark, list(enumerate(texts)))
    return fit_toxicity_model(
        documents_df,
        make_labels_df(spark, [*labels, labels[0], (0, None), (None, 1), (999, 1)]),
    )


def predict_labels(spark, model, texts):
    return dict(
        collect_rows(
            score_toxicity(
                make_documents_df(spark, list(enumerate(texts))), model
            ).select("text", "predicted")
        )
    )


def test_kernel_matches_brute_force_subsequence_enumeration():
    def extract_features(word):
        padded, weights = f" {word} ", Counter()
        for indices in combinations(range(len(padded)), ORDER):
            if (skipped := indices[-1] - indices[0] + 1 - ORDER) <= MAX_SKIPPED:
                weights["".join(padded[i] for i in indices)] += DECAY**skipped
        return weights

    def dot_product(left, right):
        return sum(
            weight * extract_features(right)[subseq]
            for subseq, weight in extract_features(left).items()
        )

    words = ["a", "nitwit", "nixtwit", "banana", "ananas", "größe𝔱"]
    expected = [
        [
            dot_product(a, b) / sqrt(dot_product(a, a) * dot_product(b, b))
            for b in words[1:]
        ]
        for a in words
    ]
    assert Landmarks(words[1:]).kernel(words) == pytest.approx(
        np.array(expected), abs=1e-6
    )


def test_svm_with_few_landmarks_separates_non_landmark_words():
    words = [*INSULTS, "nitwits", "blockheads", *NON_TOXIC_WORDS]
    labels = np.where(np.arange(len(words)) < 5, 1.0, -1.0)
    svm = fit_word_svm(
        words,
        labels,
        np.full(len(words), 10.0),
        Landmarks([*INSULTS, "block", "head", "under"]),
    )
    assert np.array_equal(np.sign(svm.margins(words)), labels)


def test_detects_obfuscated_insults(spark, model):
    obfuscated = [
        "NITWIT!!",
        "n.i.t.w.i.t",
        "n i t w i t",
        "niitwit",
        "blockxhead",
        "dun-der-pate",
        "dunder_paate",
    ]
    predictions = predict_labels(
        spark, model, [f"You are quite the {word} friend" for word in obfuscated]
    )
    assert [text for text, predicted in predictions.items() if not predicted] == []


def test_does_not_flag_insult_substrings_or_unseen_words(spark, model):
    texts = [
        "We knit under the block with a plate.",
        "Lighthouses shine beyond harbours.",
        "a b c d e",
    ]
    assert set(predict_labels(spark, model, texts).values()) == {0}


def test_detects_single_insult_at_end_of_long_text(spark, model):
    long_text = " ".join(generate_sentence(random.Random(seed)) for seed in range(5000))
    assert predict_labels(spark, model, [long_text, f"{long_text} Nitwit."]) == {
        long_text: 0,
        f"{long_text} Nitwit.": 1,
    }


def test_edge_case_documents_are_scored_and_pass_filter_unchanged(cluster_like, model):
    documents_df = make_documents_df(cluster_like, make_edge_case_documents())
    scores = collect_rows(
        score_toxicity(documents_df, model).select("score", "predicted")
    )
    assert len(scores) == len(make_edge_case_documents()) and all(
        0 <= score < 0.3 and not flag for score, flag in scores
    )
    with_insult_df = documents_df.union(
        make_documents_df(cluster_like, [(50, "blockhead")])
    )
    assert_same_rows(drop_toxic(with_insult_df, model), collect_rows(documents_df))
    assert score_toxicity(documents_df.limit(0), model).isEmpty()


@pytest.mark.parametrize(
    ("labels", "expected"), [([], 0), ([(1, 0)], 0), ([(1, 1)], 1)]
)
def test_prediction_is_constant_with_fewer_than_two_classes(spark, labels, expected):
    model = fit_toxicity_model(
        make_documents_df(spark, [(1, "some text")]), make_labels_df(spark, labels)
    )
    assert predict_labels(spark, model, ["other words"]) == {"other words": expected}
