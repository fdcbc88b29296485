"""Tests that token IDs match each tokenizer's reference library and that cached token counts are reused."""

import os
from pathlib import Path

import pytest
import sentencepiece
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import trim

from cytotally.llm.token_counts import count_tokens
from cytotally.llm.tokenizer import Tokenizer
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_edge_case_documents,
)
from tests.support import assert_same_rows, get_file_mtimes, collect_rows

FRAGMENT_STRATEGY = st.sampled_from(
    [
        " ",
        "  ",
        "\n",
        "\r\n",
        " ",
        "\x1c",
        "'s",
        "'ll",
        "the",
        "42",
        "<|endoftext|>",
        "!",
    ]
)


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(text=st.lists(FRAGMENT_STRATEGY | st.text(max_size=3), max_size=12).map("".join))
def test_bpe_encoding_matches_reference_library(tokenizer, library, text):
    assert (
        tokenizer.encode(text).tolist()
        == library.encode(text, add_special_tokens=False).ids
    )
    assert tokenizer.decode(tokenizer.encode(text, literal=True)) == text


def test_long_texts_are_chunked_at_token_boundaries(tokenizer, library):
    text = "".join(
        f"w{i}{' \n '[i % 3] * (1 + i % 4)}<|endoftext|> " for i in range(4000)
    )
    assert (
        tokenizer.encode(text).tolist()
        == library.encode(text, add_special_tokens=False).ids
    )


def test_other_tokenizer_formats_delegate_to_their_libraries(spark):
    tokenizer_dir = Path(os.environ["TOKENIZER_DIR"])
    text = EDGE_CASE_TEXTS[5]
    hf_tokenizer = tokenizers.Tokenizer.from_file(
        str(tokenizer_dir / "word_bpe_49k.json")
    )
    sp_processor = sentencepiece.SentencePieceProcessor(
        model_file=str(tokenizer_dir / "piece_bpe_32k.model")
    )
    assert (
        Tokenizer(spark, "word_bpe_49k.json").encode(text).tolist()
        == hf_tokenizer.encode(text).ids
    )
    assert Tokenizer(spark, "piece_bpe_32k.model").encode(
        text
    ).tolist() == sp_processor.encode(text)
    with pytest.raises(ValueError, match="ends in"):
        Tokenizer(spark, "README.md")


def test_edge_case_token_counts_match_reference_library(
    cluster_like, tokenizer, library, tmp_path
):
    rows = make_edge_case_documents()
    expected = [
        (doc_id, len((text or "").encode()), len(library.encode(text or "").ids))
        for doc_id, text in rows
    ]
    assert_same_rows(
        count_tokens(make_documents_df(cluster_like, rows), tokenizer, str(tmp_path)),
        expected,
    )


def test_only_distinct_cache_misses_are_encoded_and_appended(
    spark, tokenizer, tmp_path
):
    def get_counts(texts, encoder=tokenizer):
        counts_df = count_tokens(
            make_documents_df(spark, list(enumerate(texts))),
            encoder,
            str(tmp_path),
            trim,
        )
        return [n_tokens for _, _, n_tokens in sorted(collect_rows(counts_df))]

    assert get_counts(["one two", " one two ", None, ""]) == [2, 2, 0, 0]
    assert spark.read.parquet(str(tmp_path)).count() == 2

    cache_mtimes = get_file_mtimes(tmp_path)
    assert (
        get_counts(["", "one two"]) == [0, 2]
        and get_file_mtimes(tmp_path) == cache_mtimes
    )
    assert (
        get_counts(["one two", "three"]) == [2, 1]
        and spark.read.parquet(str(tmp_path)).count() == 3
    )

    get_counts(["one two"], Tokenizer(spark, "piece_bpe_32k.model"))
    assert len(list(tmp_path.glob("tokenizer=*"))) == 2


def test_empty_input_returns_no_counts(spark, tokenizer, tmp_path):
    assert count_tokens(
        make_documents_df(spark, []), tokenizer, str(tmp_path)
    ).isEmpty()
