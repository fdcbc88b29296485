"""Toxicity scoring with a string-kernel support vector machine (SVM) trained on labelled sentences.

Scores are max-pooled from words to sentences to documents, so one toxic word is not diluted by a long text. Training
is therefore a multiple-instance problem (Andrews et al., 2002): every word in a clean sentence is a negative instance,
and each toxic sentence has one positive instance, its witness. There is no built-in word list.
"""

import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import chain, takewhile
from math import inf, log, sqrt
from statistics import median_high

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, lit

from cytotally.llm.arrays import batch_slices, sigmoid
from cytotally.llm.frames import repartition_if_small
from cytotally.llm.parity_sketch import hash_shingles
from cytotally.llm.string_kernel import Landmarks, WordSVM, fit_word_svm
from cytotally.llm.training_sample import SampleBounds, sampling_columns, sample_texts

THRESHOLD = 0.3
SAMPLE = SampleBounds(texts_per_label=2000, texts=4000, bytes=12 * 2**20)

_SENTENCE_END = re.compile(r"(?<=[.!?])\s+|\n")
_WORD = re.compile(r"[^\W_]+")
# Longer alphanumeric runs are not real words, so they are split into overlapping windows of half this length.
_MAX_WORD_LENGTH = 24
# A run of at least this many single-letter tokens is also scored as one word.
_SPACED_LETTERS = 4
_NO_WORD_MARGIN = -2.0
_TOKEN_CACHE_SIZE = 2**18
# Assumed probability that a text is toxic, given that it contains an insult.
_INSULT_PURITY = 0.95
# Frequent witnesses are augmented by inserting "_" at each position; the variants share this fraction of the weight.
_STRETCHED_WEIGHT = 0.1
_MINING_PASSES = 3
_MINED_WORDS = 1000
_SLOPES = np.linspace(2, 6, 9)
_MIDPOINTS = np.linspace(-0.6, 0.6, 25)


def _token_variants(token: str) -> list[str]:
    """Return the candidate words for a lowercase token: its alphanumeric runs and their concatenation."""
    if token.isalnum() and len(token) <= _MAX_WORD_LENGTH:
        return [token]
    runs, words = _WORD.findall(token), []
    for run in runs + ["".join(runs)] * (len(runs) > 1):
        if len(run) <= _MAX_WORD_LENGTH:
            words.append(run)
        else:
            stride = _MAX_WORD_LENGTH // 4
            words += [
                run[start : start + 2 * stride]
                for start in range(0, len(run) - stride, stride)
            ]
    return words


def _extract_words(text: str) -> set[str]:
    return set(chain.from_iterable(map(_token_variants, set(text.lower().split()))))


class _Scorer:
    """Computes SVM margins for texts. Most tokens recur, so their margins are kept in a bounded cache."""

    def __init__(self, svm: WordSVM):
        self._machine = svm
        self._known: dict[str, float] = {}

    def _of_tokens(self, tokens: list[str]) -> np.ndarray:
        margins = np.array(list(map(self._known.get, tokens)), np.float64)
        cache_misses = np.flatnonzero(np.isnan(margins))
        uncached_tokens = [tokens[i] for i in cache_misses.tolist()]
        variants = list(map(_token_variants, uncached_tokens))
        margins[cache_misses] = _NO_WORD_MARGIN
        token_indices = np.repeat(
            cache_misses, np.fromiter(map(len, variants), np.int64)
        )
        np.maximum.at(
            margins,
            token_indices,
            self._machine.margins(list(chain.from_iterable(variants))),
        )
        if len(self._known) < _TOKEN_CACHE_SIZE:
            new_entries = zip(uncached_tokens, margins[cache_misses].tolist())
            self._known.update(
                entry for entry in new_entries if len(entry[0]) <= _MAX_WORD_LENGTH
            )
        return margins

    def _of_portion(self, texts: pa.Array) -> np.ndarray:
        tokenized = pc.utf8_split_whitespace(pc.utf8_lower(texts.fill_null("")))
        text_indices = pc.list_parent_indices(tokenized).to_numpy()
        tokens = tokenized.flatten().dictionary_encode()
        vocabulary = tokens.dictionary.to_numpy(False).tolist()
        token_ids = tokens.indices.to_numpy()
        margins = np.full(len(texts), _NO_WORD_MARGIN)
        np.maximum.at(margins, text_indices, self._of_tokens(vocabulary)[token_ids])

        is_letter = pc.match_substring_regex(
            tokens.dictionary, r"^\pP*\pL\pP*$"
        ).to_numpy(False)[token_ids]
        continues_run = (
            is_letter[1:] & is_letter[:-1] & (text_indices[1:] == text_indices[:-1])
        )
        runs = np.flatnonzero(
            np.diff(continues_run, prepend=False, append=False)
        ).reshape(-1, 2) + [0, 1]
        runs = runs[runs[:, 1] - runs[:, 0] >= _SPACED_LETTERS]
        joined_runs = [
            "".join(vocabulary[token_id] for token_id in token_ids[start:stop])
            for start, stop in runs
        ]
        np.maximum.at(margins, text_indices[runs[:, 0]], self._of_tokens(joined_runs))
        return margins

    def margins(self, texts: pa.Array) -> np.ndarray:
        """Return the maximum word margin for each text, without truncating it."""
        return np.concatenate(
            [
                np.empty(0),
                *(self._of_portion(texts[rows]) for rows in batch_slices(texts)),
            ]
        )


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted SVM (``machine``) with the ``slope`` and ``intercept`` that convert its margins to log odds.

    If training lacked examples of either class, ``machine`` is None and every text scores ``constant``.
    """

    machine: WordSVM | None
    slope: float = 1.0
    intercept: float = 0.0
    constant: float = 0.0

    def score(self, text: Column) -> Column:
        """Score the toxicity of the full text from 0 to 1. Null texts and texts with no words get the lowest score."""
        if self.machine is None:
            return lit(self.constant)

        @arrow_udf("double")
        def toxicity(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            scorer = _Scorer(self.machine)
            for texts in batches:
                yield pa.array(
                    sigmoid(self.slope * scorer.margins(texts) + self.intercept)
                )

        return toxicity(text)


def _drop_near_duplicates(texts: Sequence[str]) -> list[str]:
    """Drop near-duplicates of earlier texts, since their repeated rare words would all look like insults."""
    seen_hashes, deduplicated = set(), []
    for text in texts:
        sketch = hash_shingles(text.encode(), 4)[:32].tolist()
        if 3 * len(seen_hashes.intersection(sketch)) <= len(sketch):
            deduplicated.append(text)
        seen_hashes.update(sketch)
    return deduplicated


def _stems(word: str) -> Iterator[str]:
    """Yield the word with a space as an end marker, then its prefixes, down to half its length (minimum 3)."""
    min_length = max(len(word) // 2, 3)
    return chain(
        [f"{word} "], (word[:length] for length in range(len(word), min_length - 1, -1))
    )


class _InsultEvidence:
    """Scores the evidence that a word is an insult, from its document frequencies in toxic and clean texts.

    A stem's evidence is the log odds that its words occur almost only in toxic texts rather than regardless of label.
    A word takes the maximum over its stems, from longest to shortest, stopping at the first clearly non-toxic stem.
    Scores are corrected for vocabulary size, so a score above 0 is more than any word is expected to reach by chance.
    """

    def __init__(self, toxic_counts: Counter, clean_counts: Counter):
        prior = min(
            (toxic_counts.total() + 1)
            / (toxic_counts.total() + clean_counts.total() + 2),
            _INSULT_PURITY**2,
        )
        toxic_log_ratio = log(_INSULT_PURITY / prior)
        clean_log_ratio = log((1 - _INSULT_PURITY) / (1 - prior))
        evidence = Counter()
        for word, doc_freq in toxic_counts.items():
            for stem in _stems(word):
                evidence[stem] += doc_freq * toxic_log_ratio
        for word, doc_freq in clean_counts.items():
            for stem in evidence.keys() & _stems(word):
                evidence[stem] += doc_freq * clean_log_ratio

        def score_word(word: str) -> float:
            stem_scores = takewhile(
                lambda log_odds: log_odds > 1.5 * clean_log_ratio,
                map(evidence.get, _stems(word)),
            )
            return max(stem_scores, default=-inf) - log(len(toxic_counts))

        self.of = {word: score_word(word) for word in toxic_counts}.__getitem__


def _count_top_suspects(toxic: Sequence[str], evidence: _InsultEvidence) -> Counter:
    """Count, for each word, the toxic sentences in which it has the highest evidence score.

    A text's toxic label propagates to its sentences with a word that meets the evidence threshold; the rest stay
    unlabelled. With too few examples, the threshold is lowered from 0 until half of the texts contain such a word.
    """
    top_words = [
        [
            max(sorted(words), key=evidence.of)
            for words in map(_extract_words, _SENTENCE_END.split(text))
            if words
        ]
        for text in toxic
    ]
    threshold = min(
        median_high(
            [max(map(evidence.of, words)) for words in top_words if words] or [0]
        ),
        0,
    )
    return Counter(
        word
        for word in chain.from_iterable(top_words)
        if evidence.of(word) >= threshold
    )


def _calibrate(toxic: np.ndarray, clean: np.ndarray) -> tuple[float, float]:
    """Fit Platt scaling (Platt, 1999) to the margins of toxic and clean texts, and return its slope and intercept.

    Training texts are better separated than unseen ones, so the grid search caps the slope to avoid overconfidence.
    """
    slopes, midpoints = (axis.ravel() for axis in np.meshgrid(_SLOPES, _MIDPOINTS))
    labels = np.repeat([1, -1], [len(toxic), len(clean)])
    margins = np.concatenate([toxic, clean])
    losses = [
        np.logaddexp(0, -labels * slope * (margins - mid)).sum()
        for slope, mid in zip(slopes, midpoints)
    ]
    best = np.argmin(losses)
    return float(slopes[best]), float(-slopes[best] * midpoints[best])


def train(
    toxic: Sequence[str],
    clean: Sequence[str],
    num_landmarks: int = 512,
    cost: float = 2.0,
) -> ToxicityModel:
    """Train a model on toxic and clean sentences, or on longer texts whose labels propagate to their sentences.

    Each pass mines hard negatives: the clean words the SVM scores highest. Up to half of the ``num_landmarks`` kernel
    landmarks are the most frequent witnesses, and the rest are hard negatives. ``cost`` is the SVM's C parameter, which
    trades off training errors against margin width.
    """
    toxic = _drop_near_duplicates(toxic)
    toxic_counts, clean_counts = (
        Counter(chain.from_iterable(map(_extract_words, texts)))
        for texts in (toxic, clean)
    )
    witness_counts = _count_top_suspects(
        toxic, _InsultEvidence(toxic_counts, clean_counts)
    )
    if not witness_counts or not clean_counts:
        return ToxicityModel(None, constant=float(bool(witness_counts)))

    witnesses = [word for word, _ in witness_counts.most_common()]
    clean_words = sorted(clean_counts)
    positive_weights = {word: sqrt(witness_counts[word]) for word in witnesses}
    for word in witnesses[: num_landmarks // 2]:
        augmented = [f"{word[:i]}_{word[i:]}" for i in range(1, len(word))]
        positive_weights |= dict.fromkeys(
            augmented, _STRETCHED_WEIGHT * positive_weights[word] / len(word)
        )
    margins = np.array([clean_counts[word] for word in clean_words], np.float64)
    negatives = {}
    for _ in range(_MINING_PASSES):
        for rank, index in enumerate(
            np.argsort(-margins, kind="stable")[:_MINED_WORDS].tolist()
        ):
            negatives[clean_words[index]] = min(
                rank, negatives.get(clean_words[index], rank)
            )
        landmarks = list(
            dict.fromkeys(
                witnesses[: num_landmarks // 2] + sorted(negatives, key=negatives.get)
            )
        )[:num_landmarks]
        weights = np.array(
            [
                *positive_weights.values(),
                *(sqrt(clean_counts[word]) for word in negatives),
            ]
        )
        labels = np.repeat([1.0, -1.0], [len(positive_weights), len(negatives)])
        svm = fit_word_svm(
            [*positive_weights, *negatives],
            labels,
            cost * weights,
            Landmarks(landmarks),
        )
        margins = svm.margins(clean_words)

    word_margins = dict(zip(clean_words, margins.tolist()))
    word_margins.update(zip(toxic_counts, svm.margins(list(toxic_counts)).tolist()))

    def get_max_margins(texts: Sequence[str]) -> np.ndarray:
        return np.array(
            [
                max(
                    map(word_margins.get, _extract_words(text)), default=_NO_WORD_MARGIN
                )
                for text in texts
            ]
        )

    return ToxicityModel(
        svm, *_calibrate(get_max_margins(toxic), get_max_margins(clean))
    )


def fit_toxicity_model(
    documents: DataFrame, labels: DataFrame, bounds: SampleBounds = SAMPLE
) -> ToxicityModel:
    """Join ``documents`` to ``labels`` on ``doc_id`` and run :func:`train` on a sample limited by ``bounds``.

    Rows whose ``toxic`` label is not 0 or 1, empty texts and extra columns are ignored, and texts are deduplicated.
    With no toxic examples every text scores 0; with only toxic examples every text scores 1.
    """
    valid = (
        labels.filter(col("toxic").isin(0, 1))
        .select("doc_id", (col("toxic") == 1).alias("label"))
        .distinct()
    )
    sample = sample_texts(
        documents.select("doc_id", *sampling_columns("text")).join(valid, "doc_id"),
        documents,
        bounds,
    )
    return train(
        [text for text, is_toxic in sample if is_toxic],
        [text for text, is_toxic in sample if not is_toxic],
    )


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Add or overwrite the columns ``score`` and ``predicted`` (1 if the score is at least ``threshold``, else 0)."""
    scored = repartition_if_small(documents).withColumn(
        "score", model.score(col("text"))
    )
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows whose text scores below ``threshold``, with their columns unchanged."""
    return repartition_if_small(documents).filter(model.score(col("text")) < threshold)
