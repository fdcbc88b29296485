"""Language identification using a byte-level bidirectional recurrent network.

Each text is split into fixed-size windows, the network classifies every byte, and the document's probabilities are the
mean over all its bytes. Windowing lets long and short texts be batched together in the same arrays.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, lit, struct, when

from cytotally.llm.arrays import (
    lengths_to_offsets,
    positions_in_runs,
    batch_slices,
    encode_utf8,
)
from cytotally.llm.frames import repartition_if_small
from cytotally.llm.recurrent import PADDING, ByteTagger
from cytotally.llm.training_sample import SampleBounds, sampling_columns, sample_texts

UNDETERMINED = "und"
WINDOW_BYTES = 64
DEFAULT_SAMPLE_BOUNDS = SampleBounds(texts_per_label=500, texts=20_000, bytes=8 * 2**20)

_INFERENCE_BATCH_SIZE = 256
_TRAINING_BATCH_SIZE = 64


class _TextBuffer:
    """A contiguous byte buffer of concatenated texts, for slicing into windows."""

    def __init__(self, texts: Sequence[bytes]):
        self.lengths = np.array([len(text) for text in texts], np.int64)
        self._starts = lengths_to_offsets(self.lengths)
        self._bytes = np.frombuffer(b"".join(texts), np.uint8)

    def windows(self, rows: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return one byte window per text index in ``rows``, starting at ``offsets`` and padded past the text's end."""
        positions = offsets + np.arange(WINDOW_BYTES)[:, None]
        byte_values = self._bytes.take(self._starts[rows] + positions, mode="clip")
        return np.where(positions < self.lengths[rows], byte_values, np.int16(PADDING))

    def tiles(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of (text indices, windows) that cover every byte exactly once, in order.

        The last batch is padded with empty windows, so floating-point rounding never depends on the other texts.
        """
        window_counts = -(-self.lengths // WINDOW_BYTES)
        window_counts[-1:] += -window_counts.sum() % _INFERENCE_BATCH_SIZE
        rows = np.repeat(np.arange(len(window_counts)), window_counts)
        offsets = positions_in_runs(window_counts) * WINDOW_BYTES
        for start in range(0, len(rows), _INFERENCE_BATCH_SIZE):
            batch = slice(start, start + _INFERENCE_BATCH_SIZE)
            yield rows[batch], self.windows(rows[batch], offsets[batch])


def _has_letter(text: Column) -> Column:
    return text.rlike(r"\p{L}")


@dataclass(frozen=True)
class LanguageModel:
    """A trained language classifier and its ``languages``, sorted by code point."""

    languages: tuple[str, ...]
    tagger: ByteTagger

    def label_bytes(self, text: str) -> list[str]:
        """Return the most likely language for each byte, showing where a multilingual text switches language."""
        labels = []
        for _, windows in _TextBuffer([text.encode()]).tiles():
            predictions = self.tagger.probabilities(windows).argmax(axis=0)
            labels += [
                self.languages[label] for label in predictions.T[windows.T != PADDING]
            ]
        return labels

    def probabilities(self, texts: Sequence[bytes]) -> np.ndarray:
        """Return each text's language probabilities, averaged over its bytes. An empty text gets all zeros."""
        buffer = _TextBuffer(texts)
        totals = np.zeros((len(texts), len(self.languages)))
        for rows, windows in buffer.tiles():
            np.add.at(
                totals,
                rows,
                (self.tagger.probabilities(windows) * (windows != PADDING))
                .sum(axis=1)
                .T,
            )
        return np.minimum(totals / np.maximum(buffer.lengths, 1)[:, None], 1.0)

    def predict(self, text: Column) -> Column:
        """Return a struct of the whole text's most likely language, ``lang_pred``, and its probability, ``score``.

        Ties resolve to the first language. The result is ``und`` with a score of 0 if the text is null or has no
        letters, or if the model has no languages.
        """
        if not self.languages:
            return struct(lit(UNDETERMINED).alias("lang_pred"), lit(0.0).alias("score"))

        @arrow_udf("lang_pred string, score double")
        def predict_udf(texts: pa.Array) -> pa.Array:
            mean_probs = np.concatenate(
                [
                    self.probabilities(encode_utf8(texts[rows]))
                    for rows in batch_slices(texts)
                ]
            )
            scores = mean_probs.max(axis=1)
            labels = pa.array([UNDETERMINED, *self.languages]).take(
                np.where(scores > 0, mean_probs.argmax(axis=1) + 1, 0)
            )
            return pa.StructArray.from_arrays(
                [labels, pa.array(scores)], ["lang_pred", "score"]
            )

        return predict_udf(when(_has_letter(text), text))


def _training_batches(
    texts: _TextBuffer, labels: np.ndarray, rng: np.random.Generator
) -> Iterator[tuple]:
    """Yield batches of (windows, labels) at random offsets, sampling every language with equal probability."""
    weights = 1 / np.bincount(labels)[labels]
    while True:
        rows = rng.choice(len(labels), _TRAINING_BATCH_SIZE, p=weights / weights.sum())
        offsets = rng.integers(np.maximum(texts.lengths[rows] - WINDOW_BYTES // 2, 1))
        yield texts.windows(rows, offsets), labels[rows]


def fit_language_model(
    documents: DataFrame,
    sample: SampleBounds = DEFAULT_SAMPLE_BOUNDS,
    units: int = 16,
    steps: int = 300,
    seed: int = 0,
) -> LanguageModel:
    """Train a model to predict ``lang`` from ``text``, on a ``sample`` of labelled rows whose text contains a letter.

    The network has ``units`` hidden units per direction and trains for ``steps`` steps; raise both for many languages.
    Duplicates count once and other columns are ignored. If no rows qualify, the model has no languages.
    """
    valid_documents = documents.filter(_has_letter(col("text")))
    examples = sample_texts(
        valid_documents.select(
            col("lang").cast("string").alias("label"), *sampling_columns("text")
        ),
        valid_documents,
        sample,
    )
    languages = tuple(sorted({label for _, label in examples}))
    rng = np.random.default_rng(seed)
    tagger = ByteTagger.random(len(languages), units, rng)
    if len(languages) > 1:
        texts = _TextBuffer([text.encode() for text, _ in examples])
        labels = np.array([languages.index(label) for _, label in examples])
        tagger.train(
            _training_batches(texts, labels, rng),
            np.linspace(0.03, 0.002, steps).tolist(),
        )
    return LanguageModel(languages, tagger)


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add or overwrite the ``lang_pred`` and ``score`` columns (see :meth:`LanguageModel.predict`)."""
    prediction = model.predict(col("text"))
    return repartition_if_small(documents).withColumns(
        {"lang_pred": prediction["lang_pred"], "score": prediction["score"]}
    )


def filter_by_language(
    documents: DataFrame,
    model: LanguageModel,
    min_score: float = 0.4,
    languages: Sequence[str] | None = None,
) -> DataFrame:
    """Return the rows, unchanged, whose predicted language is in ``languages`` with a score of at least ``min_score``.

    ``languages`` defaults to all of the model's languages. The default ``min_score`` keeps texts that are evenly split
    between two languages.
    """
    prediction = model.predict(col("text"))
    allowed_languages = list(model.languages if languages is None else languages)
    return repartition_if_small(documents).filter(
        prediction["lang_pred"].isin(allowed_languages)
        & (prediction["score"] >= min_score)
    )
