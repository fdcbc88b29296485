"""Test that the parity-sketch join exactly matches brute-force pairwise comparison. All texts are synthetic."""

import random
import re
from itertools import product

import numpy as np
import pytest

from cytotally.llm import jaccard
from cytotally.llm.cliques import is_central
from cytotally.llm.groups import in_tile_pairs
from cytotally.llm.jaccard import drop_near_duplicates, jaccard_groups
from cytotally.llm.parity_sketch import (
    BAND_BITS,
    PigeonholeSignatures,
    build_parity_sketch,
)
from tests.llm.support import (
    make_documents_df,
    brute_force_components,
    make_edge_case_documents,
)
from tests.support import assert_same_rows, collect_rows


def get_shingles(text, width):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def brute_force_jaccard(rows, width, percent):
    shingle_sets = [get_shingles(text, width) for _, text in rows]

    def is_linked(i, j):
        return shingle_sets[i] and 100 * len(
            shingle_sets[i] & shingle_sets[j]
        ) >= percent * len(shingle_sets[i] | shingle_sets[j])

    components = brute_force_components([doc_id for doc_id, _ in rows], is_linked)
    return [
        (row[0], len(shingles), component_id, degree)
        for row, shingles, (degree, component_id) in zip(rows, shingle_sets, components)
    ]


def generate_near_duplicate_chains():
    """Generate groups of successively edited texts, with lengths near band boundaries and a passage shared by many."""
    rng, texts = random.Random(0), []
    shared_passage = [f"shared{i}" for i in range(60)]
    for length in (6, 8, 9, 12, 19, 20, 34, 37, 66, 70, 128, 135, 300):
        variants = [
            [f"w{rng.randrange(10**6)}" for _ in range(length)]
            + shared_passage * (length % 3 == 0)
        ]
        for _ in range(14):
            words = list(rng.choice(variants))
            position = rng.choice([0, len(words), rng.randrange(len(words))])
            words[position : position + rng.randint(0, 2)] = [
                f"new{rng.random()}"
            ] * rng.randint(0, 1 + length // 16)
            variants.append(words or ["emptied"])
        texts += map(" ".join, variants)
    return list(zip(rng.sample(range(100, 1000), len(texts)), texts))


@pytest.mark.parametrize("percent", [50, 80, 95])
def test_shared_signatures_exceed_spare_count_at_threshold(percent):
    rng = np.random.default_rng(0)
    scheme = PigeonholeSignatures(percent)
    for intersection_size in [*range(1, 300), 1023, 1024, 5000]:
        difference_size = scheme.slack(intersection_size)
        hashes = rng.integers(
            2**64, size=intersection_size + difference_size, dtype=np.uint64
        )
        for num_left_only in {0, difference_size // 2} if difference_size else ():
            left = np.sort(hashes[: num_left_only + intersection_size])
            right = np.sort(hashes[num_left_only:])
            band = len(left).bit_length() - 1
            shared_signatures = np.intersect1d(
                scheme.signatures(left), scheme.signatures(right)
            )
            assert np.count_nonzero(
                shared_signatures % 2**BAND_BITS == band
            ) > scheme.spare(band)
            assert (
                np.bitwise_count(
                    build_parity_sketch(left, 3) ^ build_parity_sketch(right, 3)
                ).sum()
                <= difference_size
            )


@pytest.mark.parametrize(
    ("width", "percent", "tile_shingles"), [(5, 80, 1000), (2, 60, 2**18)]
)
def test_groups_and_link_counts_match_brute_force(
    cluster_like, width, percent, tile_shingles
):
    normalization_rows = [
        (20, "One TWO\tthree"),
        (21, "one two\n\nthree "),
        (22, "É"),
        (23, "é"),
        (24, "a b"),
        (25, "a b"),
    ]
    threshold_rows = [
        (30, "a b c d e f g h"),
        (31, "a b c d e f g h i"),
        (32, "b c d e f g h"),
    ]
    rows = [
        *make_edge_case_documents(),
        *normalization_rows,
        *threshold_rows,
        (None, "x"),
        *generate_near_duplicate_chains(),
    ]
    groups_df = jaccard_groups(
        make_documents_df(cluster_like, rows), width, percent, tile_shingles
    )
    assert_same_rows(groups_df, brute_force_jaccard(rows, width, percent))


def generate_template_variants(count, edits, seed):
    """Yield variants of a 120-word template, sampling the number of replaced words in each from ``edits``."""
    rng = random.Random(seed)
    for _ in range(count):
        replaced_positions = rng.sample(range(120), rng.choice(edits))
        yield " ".join(
            f"new{rng.random()}" if position in replaced_positions else f"t{position}"
            for position in range(120)
        )


@pytest.mark.parametrize("percent", [50, 80, 100])
def test_central_sets_form_a_clique(percent):
    centre = np.arange(20, 60)
    candidates = (
        np.arange(start, stop) for start, stop in product(range(8, 33), range(48, 73))
    )
    central_sets = [
        set(hashes.tolist())
        for hashes in candidates
        if is_central(hashes, centre, percent)
    ]
    assert central_sets
    assert all(
        100 * len(left & right) >= percent * len(left | right)
        for left, right in product(central_sets, repeat=2)
    )


def test_dense_cluster_with_clique_outliers_and_duplicates_matches_brute_force(
    cluster_like,
):
    texts = list(generate_template_variants(150, edits=[0, 1, 1, 1, 2, 3, 5], seed=1))
    rows = list(enumerate(texts + texts[:20]))
    assert_same_rows(
        jaccard_groups(make_documents_df(cluster_like, rows), tile_shingles=4000),
        brute_force_jaccard(rows, 5, 80),
    )


def test_tile_replication_is_linear_in_dense_cluster_size(spark, monkeypatch):
    replicated_row_counts = []

    def spy_in_tile_pairs(*args, **kwargs):
        replicated_df = in_tile_pairs(*args, **kwargs)
        replicated_row_counts.append(replicated_df.count())
        return replicated_df

    monkeypatch.setattr(jaccard, "in_tile_pairs", spy_in_tile_pairs)
    rows = list(
        enumerate(
            [
                *generate_template_variants(2000, edits=[1], seed=2),
                *generate_template_variants(3, edits=[2], seed=3),
            ]
        )
    )
    groups_df = jaccard_groups(make_documents_df(spark, rows), tile_shingles=4000)
    assert (
        groups_df.filter(
            "doc_id < 2000 AND component_id = 0 AND n_links >= 1999"
        ).count()
        == 2000
    )
    # The cluster spans 129 tiles, so pairing all tiles would replicate every text 129 times.
    assert replicated_row_counts[0] < 5 * len(rows)


def test_deduplication_keeps_one_row_per_group_with_all_columns(spark):
    text = " ".join(map(str, range(40)))
    expected_rows = [(1, text), (1, "the same id"), (5, None), (6, ""), (None, "no id")]
    documents_df = make_documents_df(
        spark, [*expected_rows, (1, text), (2, text), (3, f"{text} more"), (None, text)]
    )
    assert_same_rows(
        drop_near_duplicates(documents_df),
        collect_rows(make_documents_df(spark, expected_rows)),
    )


def test_empty_input_returns_no_groups(spark):
    assert jaccard_groups(make_documents_df(spark, [])).isEmpty()
