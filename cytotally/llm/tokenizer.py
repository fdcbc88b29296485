"""A common interface for ``tokenizers`` (.json) and ``sentencepiece`` (.model) vocabulary files.

Plain byte-level BPE vocabularies use ``tiktoken``, which is several times faster, once it is verified to produce the
same ids. The vocabulary file is read on the driver and broadcast to the executors.
"""

import hashlib
import json
import os
import re
from collections.abc import Iterator
from importlib import metadata
from pathlib import Path

import numpy as np
import sentencepiece
import tiktoken
import tokenizers
from pyspark.sql import SparkSession

DEFAULT_FILE = "byte_bpe_50k.json"

# Split pattern of the byte-level pre-tokenizer. No match contains whitespace after a non-whitespace character.
_BYTE_LEVEL_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_WORD_END = re.compile(r"\S(?=[ \n])")
_CHUNK_CHARS = 2**13


def _byte_alphabet() -> dict[int, int]:
    """Map each code point in the byte-level alphabet to the byte it represents."""
    printable = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != ord(" ")
    ]
    non_printable = [byte for byte in range(256) if byte not in printable]
    return {byte: byte for byte in printable} | dict(
        enumerate(non_printable, start=256)
    )


def _merge_ranks(hf_tokenizer: tokenizers.Tokenizer) -> dict[bytes, int] | None:
    """Return the vocabulary as BPE ranks, or ``None`` if rank-based merging is not guaranteed to match the merge list.

    The ids match if they increase in merge order and every token encodes as itself: two adjacent tokens that
    concatenate to a vocabulary token can then only be that token's own merge pair.
    """
    config = json.loads(hf_tokenizer.to_str())
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    added_tokens = config["added_tokens"]
    is_plain_bpe = (
        model["type"] == "BPE"
        and config["normalizer"] is None
        and [
            pre_tokenizer.get(key) for key in ("type", "use_regex", "add_prefix_space")
        ]
        == ["ByteLevel", True, False]
        and not any(
            model.get(key)
            for key in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
        and not model.get("ignore_merges")
        and len(added_tokens) <= 1
        and all(
            token["special"]
            and not any(map(token.get, ("lstrip", "rstrip", "single_word")))
            for token in added_tokens
        )
    )
    if not is_plain_bpe:
        return None
    special_tokens = {token["content"] for token in added_tokens}
    vocabulary = {
        token: rank
        for token, rank in model["vocab"].items()
        if token not in special_tokens
    }
    merged_ids = [vocabulary[left + right] for left, right in model["merges"]]
    alphabet = _byte_alphabet()
    if merged_ids != sorted(set(merged_ids)) or any(
        chr(code_point) not in vocabulary for code_point in alphabet
    ):
        return None
    tokenize = hf_tokenizer.model.tokenize
    if any(len(tokenize(token)) != 1 for token in vocabulary):
        return None
    return {
        token.translate(alphabet).encode("latin-1"): rank
        for token, rank in vocabulary.items()
    }


def _split_into_chunks(text: str) -> Iterator[str]:
    """Split long text into chunks at word ends, so no byte-level token spans a chunk boundary."""
    start = 0
    while boundary := _WORD_END.search(text, start + _CHUNK_CHARS):
        yield text[start : boundary.end()]
        start = boundary.end()
    yield text[start:]


class _JsonVocabulary:
    def __init__(self, content: bytes):
        self.library = tokenizers.Tokenizer.from_buffer(content)
        self.library.no_truncation()
        self.library.no_padding()
        self.size = self.library.get_vocab_size()
        added_tokens = self.library.get_added_tokens_decoder()
        self.special_ids = {
            token.content: token_id
            for token_id, token in added_tokens.items()
            if token.special
        }

    def encode(self, text: str, literal: bool) -> np.ndarray:
        self.library.encode_special_tokens = literal
        return np.array(
            self.library.encode(text, add_special_tokens=False).ids, np.uint32
        )

    def decode(self, ids: list[int]) -> str:
        return self.library.decode(ids, skip_special_tokens=False)


class _RankedVocabulary:
    def __init__(
        self, content: bytes, ranks: dict[bytes, int], special_ids: dict[str, int]
    ):
        self._content, self._library = content, None
        self._ranked = tiktoken.Encoding(
            "byte-level",
            pat_str=_BYTE_LEVEL_PATTERN,
            mergeable_ranks=ranks,
            special_tokens=special_ids,
        )

    def _encode_stretch(self, text: str, literal: bool) -> np.ndarray:
        if len(text) <= 2 * _CHUNK_CHARS:
            allowed_special = set() if literal else "all"
            return self._ranked.encode_to_numpy(
                text, allowed_special=allowed_special, disallowed_special=()
            )
        # Rank-based merging takes quadratic time on very long words, so fall back to the merge list, which does not.
        self._library = self._library or _JsonVocabulary(self._content)
        return self._library.encode(text, literal)

    def encode(self, text: str, literal: bool) -> np.ndarray:
        return np.concatenate(
            [self._encode_stretch(chunk, literal) for chunk in _split_into_chunks(text)]
        )

    def decode(self, ids: list[int]) -> str:
        return self._ranked.decode(ids)


class _PieceVocabulary:
    def __init__(self, content: bytes):
        self._library = sentencepiece.SentencePieceProcessor(model_proto=content)
        self.size = self._library.vocab_size()
        self.special_ids: dict[str, int] = {}

    def encode(self, text: str, literal: bool) -> np.ndarray:
        return np.array(self._library.encode(text), np.uint32)

    def decode(self, ids: list[int]) -> str:
        return self._library.decode(ids)


_FORMATS = {
    ".json": ("tokenizers", _JsonVocabulary),
    ".model": ("sentencepiece", _PieceVocabulary),
}


class Tokenizer:
    """A tokenizer for use in Spark tasks. It does not add BOS or EOS tokens, truncate or pad.

    A relative ``file`` is resolved against ``directory``, which defaults to the ``TOKENIZER_DIR`` environment variable.
    ``version`` is a digest of the file contents and the library version, and ``size`` is the vocabulary size.
    """

    def __init__(
        self,
        spark: SparkSession,
        file: str = DEFAULT_FILE,
        directory: str | None = None,
    ):
        path = Path(directory or os.environ.get("TOKENIZER_DIR", ""), file)
        if path.suffix not in _FORMATS:
            raise ValueError(
                f"A vocabulary file ends in {' or '.join(_FORMATS)}, unlike {path}."
            )
        library, self._kind = _FORMATS[path.suffix]
        content = path.read_bytes()
        vocabulary = self._kind(content)
        init_args = [content]
        if self._kind is _JsonVocabulary and (
            ranks := _merge_ranks(vocabulary.library)
        ):
            self._kind = _RankedVocabulary
            init_args = [content, ranks, vocabulary.special_ids]
        self.size: int = vocabulary.size
        self.special_strings = tuple(vocabulary.special_ids)
        self.version = hashlib.sha256(
            f"{library} {metadata.version(library)}\n".encode() + content
        ).hexdigest()
        self._shared = spark.sparkContext.broadcast({"arguments": init_args})

    @property
    def _vocabulary(self) -> _JsonVocabulary | _RankedVocabulary | _PieceVocabulary:
        # Workers cache broadcast values across tasks, so the vocabulary is built once per process.
        worker_cache = self._shared.value
        if "built" not in worker_cache:
            worker_cache["built"] = self._kind(*worker_cache["arguments"])
        return worker_cache["built"]

    def encode(self, text: str | None, literal: bool = False) -> np.ndarray:
        """Encode the full text to token ids, treating null as empty. ``literal`` encodes special tokens as plain text."""
        return (
            self._vocabulary.encode(text, literal) if text else np.empty(0, np.uint32)
        )

    def decode(self, ids: np.ndarray) -> str:
        """Decode token ids to text."""
        return self._vocabulary.decode(ids.tolist())
