"""A support vector machine (SVM) for words, using a string subsequence kernel with the Nyström approximation.

The kernel (Lodhi et al., 2002) compares the three-character subsequences of two words, each down-weighted by its gap
length, which makes it robust to inserted, repeated or substituted letters.
Words are projected onto the span of a few landmark words (Williams and Seeger, 2001), where a linear SVM is fitted.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

ORDER = 3
DECAY = 0.6
MAX_SKIPPED = 3

_WORD_BATCH_SIZE = 512
_BASE = 1_114_117


def _subsequences(length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions (one row per character) and weights of the subsequences in a string of this length."""
    offsets = np.array(
        [(0, *rest) for rest in combinations(range(1, ORDER + MAX_SKIPPED), ORDER - 1)]
    )
    positions = (np.arange(length)[:, None, None] + offsets).reshape(-1, ORDER)
    positions = positions[positions[:, -1] < length]
    return positions.T, DECAY ** (positions[:, -1] - positions[:, 0] + 1 - ORDER)


def _encode_subsequences(
    words: Sequence[str],
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield (word indices, subsequence codes, weights) for each batch of equal-length, space-padded words."""
    lengths = np.maximum(np.fromiter(map(len, words), np.int64, len(words)) + 2, ORDER)
    for length in np.unique(lengths).tolist():
        positions, weights = _subsequences(length)
        word_indices = np.flatnonzero(lengths == length)
        for batch in np.array_split(
            word_indices, -(-len(word_indices) // _WORD_BATCH_SIZE)
        ):
            encoded = "".join(
                [words[index].center(length) for index in batch.tolist()]
            ).encode("utf-32-le")
            code_points = (
                np.frombuffer(encoded, "<u4")
                .astype(np.int64)
                .reshape(len(batch), length)
            )
            yield batch, reduce(
                lambda acc, pos: acc * _BASE + code_points.take(pos, axis=1),
                positions,
                0,
            ), weights


def _norms(codes: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return the L2 norm of each word's feature vector, after summing the weights of duplicate subsequences."""
    order = codes.argsort(axis=1)
    starts = np.flatnonzero(
        np.diff(np.take_along_axis(codes, order, axis=1), axis=1, prepend=-1)
    )
    values = np.add.reduceat(weights[order.ravel()], starts)
    return np.sqrt(np.bincount(starts // len(weights), values * values))


def _look_up(vocabulary: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """Return the index of each code in ``vocabulary``, or ``len(vocabulary)`` for unknown codes."""
    return (
        pc.index_in(codes.ravel(), pa.array(vocabulary))
        .fill_null(len(vocabulary))
        .to_numpy()
        .reshape(codes.shape)
    )


class Landmarks:
    """Words whose span approximates the kernel's feature space, stored as unit ``vectors`` over subsequence ``codes``.

    The last row is all zeros and represents out-of-vocabulary subsequences.
    """

    def __init__(self, words: Sequence[str]):
        self.words = words
        batches = list(_encode_subsequences(words))
        self.codes = np.unique(
            np.concatenate([codes.ravel() for _, codes, _ in batches])
        )
        self.vectors = np.zeros((len(self.codes) + 1, len(words)), np.float32)
        for batch, codes, weights in batches:
            indices = _look_up(self.codes, codes), batch[:, None]
            np.add.at(self.vectors, indices, weights / _norms(codes, weights)[:, None])

    def kernel(self, words: Sequence[str]) -> np.ndarray:
        """Compute the normalised kernel between each word and each landmark."""
        similarities = np.empty((len(words), len(self.words)), np.float32)
        for batch, codes, weights in _encode_subsequences(words):
            active_features, columns = np.unique(
                _look_up(self.codes, codes), return_inverse=True
            )
            dense = np.zeros((len(batch), len(active_features)), np.float32)
            np.add.at(
                dense,
                (np.arange(len(batch))[:, None], columns),
                weights.astype(np.float32),
            )
            similarities[batch] = (
                dense @ self.vectors[active_features] / _norms(codes, weights)[:, None]
            )
        return similarities

    def whitening(self) -> np.ndarray:
        """Return the matrix that maps kernel values to coordinates in an orthonormal basis of the landmark span."""
        eigenvalues, eigenvectors = np.linalg.eigh(
            self.kernel(self.words).astype(np.float64)
        )
        above_tolerance = eigenvalues > 1e-4
        return eigenvectors[:, above_tolerance] / np.sqrt(eigenvalues[above_tolerance])


@dataclass(frozen=True)
class WordSVM:
    """A trained SVM, with its landmark coefficients collapsed into one weight per subsequence."""

    codes: np.ndarray
    weights: np.ndarray
    bias: float

    def margins(self, words: Sequence[str]) -> np.ndarray:
        """Return each word's decision value: about 1 or more for the positive class, clipped at -1 for the negative."""
        margins = np.full(len(words), -1.0)
        for batch, codes, weights in _encode_subsequences(words):
            dot_products = (self.weights[_look_up(self.codes, codes)] * weights).sum(
                axis=1
            )
            # Duplicate subsequences only increase the norm, so most words can be clipped to -1 without an exact norm.
            needs_norm = (
                self.bias + np.maximum(dot_products, 0) / np.linalg.norm(weights) > -1
            )
            if needs_norm.any():
                margins[batch[needs_norm]] = self.bias + dot_products[
                    needs_norm
                ] / _norms(codes[needs_norm], weights)
        return np.maximum(margins, -1.0)


def _fit_linear_svm(
    features: np.ndarray, labels: np.ndarray, costs: np.ndarray
) -> np.ndarray:
    """Minimise the L2-regularised squared hinge loss with Newton's method (Keerthi and DeCoste, 2005)."""

    def loss(weights: np.ndarray) -> float:
        return weights @ weights / 2 + costs @ np.square(
            np.maximum(1 - labels * (features @ weights), 0)
        )

    weights = np.zeros(features.shape[1])
    while True:
        is_active = labels * (features @ weights) < 1
        weighted = features[is_active].T * (2 * costs[is_active])
        newton_point = np.linalg.solve(
            np.eye(len(weights)) + weighted @ features[is_active],
            weighted @ labels[is_active],
        )
        best_weights = min(
            (
                weights + (newton_point - weights) / 2**halvings
                for halvings in range(12)
            ),
            key=loss,
        )
        if loss(best_weights) >= loss(weights) * (1 - 1e-6):
            return best_weights
        weights = best_weights


def fit_word_svm(
    words: Sequence[str], labels: np.ndarray, costs: np.ndarray, landmarks: Landmarks
) -> WordSVM:
    """Fit an SVM to words labelled 1 or -1, where ``costs`` holds each word's penalty for violating the margin."""
    whitening = landmarks.whitening()
    features = np.column_stack(
        [landmarks.kernel(words) @ whitening, np.ones(len(words))]
    )
    *coefficients, bias = _fit_linear_svm(features, labels, costs)
    return WordSVM(
        landmarks.codes,
        landmarks.vectors @ (whitening @ coefficients).astype(np.float32),
        float(bias),
    )
