"""Memory-efficient longest common subsequence (LCS) of two integer sequences."""

import numpy as np

# Inputs that need a larger dynamic programming table are split recursively (Hirschberg, 1975).
_MAX_DP_CELLS = 2**20


def _next_lcs_row(row: np.ndarray, matches: np.ndarray) -> np.ndarray:
    """Compute the next row of the standard dynamic programming table of LCS lengths."""
    return np.maximum.accumulate(
        np.concatenate([row[:1], np.maximum(row[1:], row[:-1] + matches)])
    )


def _last_lcs_row(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    row = np.zeros(len(right) + 1, np.int32)
    for item in left:
        row = _next_lcs_row(row, right == item)
    return row


def _backtrack_lcs(left: np.ndarray, right: np.ndarray) -> list[int]:
    table = [np.zeros(len(right) + 1, np.int32)]
    for item in left:
        table.append(_next_lcs_row(table[-1], right == item))
    indices, column = [], len(right)
    for i in reversed(range(len(left))):
        if (length := table[i + 1][column]) > table[i][column]:
            indices.append(i)
            column = int(table[i + 1].searchsorted(length)) - 1
    return indices[::-1]


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    length = min(len(left), len(right))
    return int(np.append(left[:length] != right[:length], True).argmax())


def longest_common_subsequence(
    left: np.ndarray, right: np.ndarray, max_cells: int = _MAX_DP_CELLS
) -> list[int]:
    """Return the ascending indices in ``left`` of an LCS with ``right``, including their common prefix and suffix."""
    prefix_len = _common_prefix_length(left, right)
    suffix_len = _common_prefix_length(
        left[prefix_len:][::-1], right[prefix_len:][::-1]
    )
    middle = _align(
        left[prefix_len : len(left) - suffix_len],
        right[prefix_len : len(right) - suffix_len],
        max_cells,
    )
    return [
        *range(prefix_len),
        *(prefix_len + i for i in middle),
        *range(len(left) - suffix_len, len(left)),
    ]


def _align(left: np.ndarray, right: np.ndarray, max_cells: int) -> list[int]:
    common = set(left.tolist()).intersection(right.tolist())
    indices = [i for i, item in enumerate(left.tolist()) if item in common]
    left, right = left[indices], np.array(
        [item for item in right.tolist() if item in common], left.dtype
    )
    if np.array_equal(left, right):
        return indices
    if len(left) == 1 or len(left) * len(right) <= max_cells:
        return [indices[i] for i in _backtrack_lcs(left, right)]
    mid = len(left) // 2
    split = int(
        np.argmax(
            _last_lcs_row(left[:mid], right)
            + _last_lcs_row(left[mid:][::-1], right[::-1])[::-1]
        )
    )
    first_half = _align(left[:mid], right[:split], max_cells)
    second_half = _align(left[mid:], right[split:], max_cells)
    return [indices[i] for i in first_half] + [indices[mid + i] for i in second_half]
