"""Shared fixtures for the LLM operator tests."""

import os
from pathlib import Path

import pytest
import tokenizers

from cytotally.llm.tokenizer import DEFAULT_FILE, Tokenizer
from cytotally.operators import joins


@pytest.fixture(autouse=True)
def nothing_is_small_on_a_cluster(request, monkeypatch) -> None:
    """Disable size-based broadcasts in ``cluster_like`` tests so that joins shuffle, as they do for large inputs."""
    if "cluster_like" in request.fixturenames:
        monkeypatch.setattr(joins, "BROADCAST_BYTES", -1)


@pytest.fixture(scope="session")
def tokenizer(spark) -> Tokenizer:
    return Tokenizer(spark)


@pytest.fixture(scope="session")
def library() -> tokenizers.Tokenizer:
    return tokenizers.Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE))
    )
