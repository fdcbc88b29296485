"""Test that each token is packed exactly once and lower bounds never exceed the optimum. All inputs are synthetic."""

from itertools import permutations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cytotally.llm.packing import (
    best_fit_decreasing,
    tokenize_and_split,
    bin_count_lower_bound,
    assemble_sequences,
    pack,
)
from cytotally.workspace import create_local_table
from tests.llm.support import (
    make_documents_df,
    make_edge_case_documents,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_rows


def brute_force_min_bins(lengths, capacity):
    def count_next_fit_bins(ordered_lengths):
        num_bins, remaining = 0, 0
        for length in ordered_lengths:
            num_bins, remaining = (
                (num_bins, remaining - length)
                if length <= remaining
                else (num_bins + 1, capacity - length)
            )
        return num_bins

    return min(map(count_next_fit_bins, permutations(lengths)))


def make_pieces_df(spark, lengths):
    return with_conflicting_columns(
        create_local_table(spark, zip(lengths), "length long")
    )


def assert_no_gaps(packing, capacity):
    placements = (
        packing.pieces.select("sequence_id", "offset", "length")
        .toArrow()
        .to_pandas()
        .fillna(0)
    )
    placements = placements.sort_values(["sequence_id", "offset", "length"])
    end_offsets = placements.groupby("sequence_id").length.cumsum()
    assert (
        placements.offset == end_offsets - placements.length
    ).all() and end_offsets.max() <= capacity
    assert placements.sequence_id.nunique() == packing.sequences


@settings(max_examples=150, deadline=None, derandomize=True, database=None)
@given(
    lengths=st.lists(st.integers(1, 19), min_size=1, max_size=6),
    capacity=st.integers(19, 24),
)
def test_optimum_is_between_lower_bound_and_best_fit(lengths, capacity):
    bin_ids = best_fit_decreasing(np.array(lengths), capacity)
    assert np.bincount(bin_ids, lengths).max() <= capacity
    assert (
        bin_count_lower_bound(np.array(lengths), capacity)
        <= brute_force_min_bins(lengths, capacity)
        <= bin_ids.max() + 1
    )


def test_best_fit_selects_tightest_bin_not_first():
    assert best_fit_decreasing(np.array([12, 9, 9, 2]), 20).tolist() == [0, 1, 1, 1]


@pytest.mark.parametrize(
    ("lengths", "bound"), [([51] * 10, 10), ([34] * 12, 6), ([70] * 4 + [35] * 4, 6)]
)
def test_lower_bound_is_tighter_than_total_length_bound(lengths, bound):
    assert (
        bin_count_lower_bound(np.array(lengths), 100) == bound > -(-sum(lengths) // 100)
    )


def test_exchanges_reduce_sequence_count_in_underfilled_partitions(cluster_like):
    lengths = np.random.default_rng(0).integers(18, 60, 1500).tolist()
    baseline, with_exchanges = (
        pack(make_pieces_df(cluster_like, lengths), 100, 50, exchanges)
        for exchanges in (0, 4)
    )
    assert (
        with_exchanges.sequences < baseline.sequences
        and with_exchanges.uncertified < baseline.uncertified
    )
    assert_same_rows(with_exchanges.pieces.select("length"), zip(lengths))
    assert_no_gaps(with_exchanges, 100)


def test_packed_sequences_preserve_document_tokens(cluster_like, tokenizer, library):
    rows = [
        *make_edge_case_documents(),
        (20, " a" * 255),
        (21, " a" * 256),
        (22, " a" * 511),
    ]
    expected = []
    for doc_id, text in rows:
        ids = np.array([*library.encode(text or "").ids, 0], "<u4")
        split_points = range(len(ids) % 256 or 256, len(ids), 256)
        for piece_index, (start, piece_tokens) in enumerate(
            zip([0, *split_points], np.split(ids, split_points))
        ):
            expected.append(
                (doc_id, piece_index, start, len(piece_tokens), piece_tokens.tobytes())
            )

    packing = pack(
        tokenize_and_split(make_documents_df(cluster_like, rows), tokenizer, 256), 256
    )
    sequences = dict(
        collect_rows(assemble_sequences(packing.pieces).select("sequence_id", "ids"))
    )
    actual = [
        (
            *piece_fields,
            length,
            sequences[sequence_id][4 * offset : 4 * (offset + length)],
        )
        for *piece_fields, length, _, sequence_id, offset in collect_rows(
            packing.pieces
        )
    ]
    assert_same_rows(actual, expected)
    assert_no_gaps(packing, 256)


def test_handles_edge_case_lengths_and_preserves_extra_columns(spark):
    pieces_df = make_pieces_df(spark, [None, 0, 5, 5, 10])
    packing = pack(pieces_df, 10)
    assert (packing.sequences, packing.uncertified) == (2, 0)
    assert_same_rows(
        packing.pieces.drop("sequence_id", "offset"),
        collect_rows(pieces_df.drop("offset")),
    )
    assert_no_gaps(packing, 10)
    with pytest.raises(ValueError, match="2 pieces"):
        pack(make_pieces_df(spark, [-1, 11]), 10)


def test_empty_input_returns_no_sequences(spark, tokenizer):
    packing = pack(tokenize_and_split(make_documents_df(spark, []), tokenizer))
    assert packing.sequences == 0 and packing.pieces.isEmpty()
