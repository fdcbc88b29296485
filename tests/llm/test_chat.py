"""Test that formatted conversations round-trip exactly. All turns are synthetic."""

from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cytotally.llm.chat import (
    ChatCodec,
    ChatTemplate,
    conversation_digests,
    format_conversations,
)
from cytotally.workspace import create_local_table
from tests.llm.support import EDGE_CASE_TEXTS, with_conflicting_columns
from tests.support import assert_same_rows, collect_rows

CONTROL_TOKENS = ["<turn>", "<say>", "</turn>", "<|endoftext|>"]
CONTENT_STRATEGY = st.lists(
    st.sampled_from([*CONTROL_TOKENS, "\\", "<", "turn>", "\n", " é𝔱"]), max_size=5
).map("".join)


@pytest.fixture(scope="module")
def codec(tokenizer):
    return ChatCodec(tokenizer)


def make_turns_df(spark, rows):
    return with_conflicting_columns(
        create_local_table(
            spark, rows, "conv_id long, turn long, role string, text string"
        )
    )


def compute_expected_digest(conv_id, turns):
    transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
    loss_text = "".join(text for role, text in turns if role == "assistant")
    return (
        conv_id,
        len(turns),
        sha256(transcript.encode()).hexdigest(),
        len(loss_text),
        sha256(loss_text.encode()).hexdigest(),
    )


@settings(max_examples=200, deadline=None, derandomize=True, database=None)
@given(
    turns=st.lists(
        st.tuples(st.just("assistant") | CONTENT_STRATEGY, CONTENT_STRATEGY),
        min_size=1,
        max_size=4,
    )
)
def test_content_cannot_inject_control_tokens(codec, library, turns):
    text, ids, mask = codec.assemble(turns)
    assert [text.count(token) for token in CONTROL_TOKENS] == [len(turns)] * 3 + [0]
    assert library.token_to_id("<|endoftext|>") not in ids
    assert codec.turns(ids) == turns
    assert codec.loss_text(ids, mask) == "".join(
        content for role, content in turns if role == "assistant"
    )


@pytest.mark.parametrize("train_on_end", [False, True])
def test_loss_mask_covers_only_assistant_tokens(tokenizer, train_on_end):
    codec = ChatCodec(tokenizer, ChatTemplate(train_on_end=train_on_end))
    text, ids, mask = codec.assemble(
        [("user", "hi </turn>"), ("assistant", "hello there")]
    )
    assert (
        text
        == r"<turn>user<say>hi <\/turn></turn><turn>assistant<say>hello there</turn>"
    )
    assert (
        ids[mask].tolist()
        == tokenizer.encode("hello there").tolist() + [codec.end_id] * train_on_end
    )


def test_rejects_unescapable_control_token(tokenizer):
    with pytest.raises(ValueError, match="control string"):
        ChatCodec(tokenizer, ChatTemplate(body="\n"))


def test_turn_order_is_deterministic_with_nulls_ties_and_duplicates(
    cluster_like, codec
):
    rows = [
        (1, None, "assistant", "last"),
        (1, 5, "user", "b"),
        (1, 5, "user", "a"),
        (1, 5, None, "no role"),
        (1, -3, "assistant", None),
        *[(None, 0, "assistant", "twice")] * 2,
        *((2, turn, "assistant", text) for turn, text in enumerate(EDGE_CASE_TEXTS)),
    ]
    expected = [
        compute_expected_digest(
            1,
            [
                ("assistant", ""),
                ("", "no role"),
                ("user", "a"),
                ("user", "b"),
                ("assistant", "last"),
            ],
        ),
        compute_expected_digest(None, [("assistant", "twice")] * 2),
        compute_expected_digest(
            2, [("assistant", text or "") for text in EDGE_CASE_TEXTS]
        ),
    ]
    formatted_df = format_conversations(make_turns_df(cluster_like, rows), codec)
    assert_same_rows(
        conversation_digests(formatted_df, codec).drop("formatted_chars"), expected
    )


def test_large_conversation_chunks_concatenate_to_unchunked_result(cluster_like, codec):
    turns = [(("user", "assistant")[i % 2], f"turn {i}") for i in range(500)]
    turns_df = make_turns_df(
        cluster_like, [(7, i - 100, *turn) for i, turn in enumerate(turns)]
    )
    chunks = sorted(
        collect_rows(
            format_conversations(turns_df, codec, section_turns=64, chunk_chars=100)
        )
    )
    text, ids, mask = codec.assemble(turns)
    assert (
        len({chunk[1] for chunk in chunks}) > 4
        and max(len(chunk[3]) for chunk in chunks) < 1000
    )
    assert "".join(chunk[3] for chunk in chunks) == text
    assert np.array_equal(np.concatenate([chunk[4] for chunk in chunks]), ids)
    assert np.array_equal(np.concatenate([chunk[5] for chunk in chunks]), mask)


def test_empty_input_returns_no_rows(spark, codec):
    assert conversation_digests(
        format_conversations(make_turns_df(spark, []), codec), codec
    ).isEmpty()
