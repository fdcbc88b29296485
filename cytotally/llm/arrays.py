"""NumPy and Arrow helpers for code that runs inside Spark tasks."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Process texts in batches of about this size, so a task's memory usage does not depend on Spark's batch size.
MAX_BATCH_BYTES = 2**21


def byte_lengths(texts: pa.Array) -> np.ndarray:
    """Return the UTF-8 byte length of each text, or 0 for null."""
    return pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)


def batch_slices(texts: pa.Array, max_bytes: int = MAX_BATCH_BYTES) -> Iterator[slice]:
    """Yield consecutive slices of ``texts`` of at most ``max_bytes`` each. An oversized text gets its own slice."""
    offsets = lengths_to_offsets(byte_lengths(texts))
    start = 0
    while start < len(texts):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def encode_utf8(texts: pa.Array) -> list[bytes]:
    """Return each text as UTF-8 bytes, with empty bytes for null."""
    return texts.cast(pa.large_binary()).fill_null(b"").to_pylist()


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert consecutive run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def positions_in_runs(lengths: np.ndarray) -> np.ndarray:
    """Return each element's index within its run, given the lengths of consecutive runs."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def to_list_array(rows: Sequence[np.ndarray], dtype: type) -> pa.ListArray:
    """Build an Arrow list column from one NumPy array per row."""
    values = np.concatenate([np.empty(0, dtype), *rows], dtype=dtype, casting="unsafe")
    return pa.ListArray.from_arrays(
        lengths_to_offsets([len(row) for row in rows]).astype(np.int32), values
    )


def from_list_array(column: pa.ChunkedArray) -> list[np.ndarray]:
    """Convert a list column without nulls to one NumPy array per row."""
    return np.split(
        pc.list_flatten(column).to_numpy(),
        np.cumsum(pc.list_value_length(column).to_numpy())[:-1],
    )


def to_padded_matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a list column without nulls to a matrix, right-padding short rows with zeros."""
    lengths = pc.list_value_length(column).to_numpy()
    values = pc.list_flatten(column).to_numpy()
    matrix = np.zeros((len(lengths), lengths.max(initial=0)), values.dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix


def splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective mixing function on unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * values)


class IntersectionCounter:
    """Computes exact intersection sizes between sets of integers."""

    def __init__(self, sets: Sequence[np.ndarray]):
        self.sizes = np.array([len(members) for members in sets], np.int64)
        vocabulary, codes = np.unique(np.concatenate(sets), return_inverse=True)
        self._codes = np.split(codes, np.cumsum(self.sizes)[:-1])
        self._marked = np.zeros(len(vocabulary), bool)

    def between(self, index: int, other_indices: np.ndarray) -> np.ndarray:
        """Return the intersection size of the set at ``index`` with each set at ``other_indices``."""
        if not len(other_indices) or not self.sizes[index]:
            return np.zeros(len(other_indices), np.int64)
        self._marked[self._codes[index]] = True
        cumulative_hits = lengths_to_offsets(
            self._marked[
                np.concatenate([self._codes[i] for i in other_indices.tolist()])
            ]
        )
        self._marked[self._codes[index]] = False
        return np.diff(cumulative_hits[lengths_to_offsets(self.sizes[other_indices])])
