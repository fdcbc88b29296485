"""Encode conversations as token ids with a loss mask, and decode them.

A turn is formatted as ``<turn>role<say>text</turn>``. Roles and texts are escaped and tokenized separately, and the
three markers are inserted between them as special token ids outside the vocabulary. This prevents content from
injecting a marker as either text or ids, and ensures that no token spans a loss mask boundary.
"""

import hashlib
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import batched, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, coalesce, col, expr, length, lit

from cytotally.llm.arrays import (
    MAX_BATCH_BYTES,
    to_list_array,
    lengths_to_offsets,
    batch_slices,
)
from cytotally.llm.frames import arrow_schema
from cytotally.llm.tokenizer import Tokenizer

_FORMATTED_SCHEMA = "conv_id long, section long, chunk int, text string, input_ids array<int>, loss_mask array<boolean>"
_DECODED_SCHEMA = (
    "conv_id long, section long, chunk int, formatted_chars long, turns binary, learnt binary, n_turns long, "
    "loss_chars long"
)
_DIGESTS_SCHEMA = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
_ESCAPE_PATTERN = re.compile(r"\\(.)", re.DOTALL)
_LAST_SECTION = 2**63 - 1
_DIGESTS_PER_BATCH = 4096

Turn = tuple[str, str]


@dataclass(frozen=True)
class ChatTemplate:
    """Turn markers, the roles whose text contributes to the loss, and whether their end marker does too."""

    begin: str = "<turn>"
    body: str = "<say>"
    end: str = "</turn>"
    trained_roles: tuple[str, ...] = ("assistant",)
    train_on_end: bool = False


class ChatCodec:
    """Converts turns to and from text, token ids and a loss mask. Round trips are exact with a lossless tokenizer."""

    def __init__(self, tokenizer: Tokenizer, template: ChatTemplate = ChatTemplate()):
        control_strings = (
            template.begin,
            template.body,
            template.end,
            *tokenizer.special_strings,
        )
        if any(len(control) < 2 or "\\" in control for control in control_strings):
            raise ValueError(
                "A control string needs two characters or more, and no backslash."
            )
        self.tokenizer = tokenizer
        self.template = template
        self.begin_id, self.body_id, self.end_id = range(
            tokenizer.size, tokenizer.size + 3
        )
        start_patterns = (
            f"{re.escape(control[0])}(?={re.escape(control[1:])})"
            for control in control_strings
        )
        self._needs_escape = re.compile("|".join([r"\\", *start_patterns]))

    def escape(self, content: str) -> str:
        """Double each backslash, and break each control string with one after its first character."""
        return self._needs_escape.sub(r"\g<0>\\", content)

    @staticmethod
    def unescape(content: str) -> str:
        """Undo :meth:`escape`."""
        return _ESCAPE_PATTERN.sub(r"\1", content)

    def assemble(self, turns: list[Turn]) -> tuple[str, np.ndarray, np.ndarray]:
        """Return the formatted text, token ids and loss mask for one or more (role, text) turns."""
        template, text_parts, segments = self.template, [], []
        for turn in turns:
            role, text = map(self.escape, turn)
            role_ids, text_ids = (
                self.tokenizer.encode(content, literal=True) for content in (role, text)
            )
            text_parts += [template.begin, role, template.body, text, template.end]
            segments += [
                [self.begin_id],
                role_ids,
                [self.body_id],
                text_ids,
                [self.end_id],
            ]

        offsets = lengths_to_offsets([len(segment) for segment in segments])
        is_trained = np.array([role in template.trained_roles for role, _ in turns])
        *_, text_starts, end_starts = offsets[:-1].reshape(len(turns), -1)[is_trained].T
        mask_deltas = np.zeros(offsets[-1] + 1, np.int8)
        mask_deltas[text_starts] += 1
        mask_deltas[end_starts + template.train_on_end] -= 1
        return (
            "".join(text_parts),
            np.concatenate(segments).astype(np.int32),
            mask_deltas[:-1].cumsum() > 0,
        )

    def turns(self, ids: np.ndarray) -> list[Turn]:
        """Decode token ids into (role, text) turns."""
        return [
            (self._content(ids[begin + 1 : body]), self._content(ids[body + 1 : end]))
            for begin, body, end in np.flatnonzero(ids >= self.begin_id)
            .reshape(-1, 3)
            .tolist()
        ]

    def loss_text(self, ids: np.ndarray, mask: np.ndarray) -> str:
        """Decode the content selected by the loss mask and concatenate it in order."""
        spans = np.flatnonzero(
            np.diff(mask & (ids < self.begin_id), prepend=False, append=False)
        ).reshape(-1, 2)
        return "".join(self._content(ids[start:stop]) for start, stop in spans.tolist())

    def _content(self, ids: np.ndarray) -> str:
        return self.unescape(self.tokenizer.decode(ids))


def _rows(batches: Iterable[pa.RecordBatch], largest_column: str) -> Iterator[tuple]:
    for batch in batches:
        for row_slice in batch_slices(batch[largest_column]):
            yield from zip(*(column.to_pylist() for column in batch[row_slice].columns))


def _batch_by_chars(
    rows: Iterable[tuple], text_index: int, target_chars: int
) -> Iterator[list[tuple]]:
    """Batch consecutive rows, flushing once their texts reach ``target_chars``. Empty text counts as one character."""
    batch, batch_chars = [], 0
    for row in rows:
        batch.append(row)
        batch_chars += len(row[text_index]) or 1
        if batch_chars >= target_chars:
            yield batch
            batch, batch_chars = [], 0
    if batch:
        yield batch


def format_conversations(
    turns: DataFrame,
    codec: ChatCodec,
    section_turns: int = 1024,
    chunk_chars: int = 2**20,
) -> DataFrame:
    """Format rows of (``conv_id``, ``turn``, ``role``, ``text``) as ``text``, ``input_ids`` and ``loss_mask``.

    A conversation usually produces one row. Large conversations are partitioned into sections of ``section_turns``
    turn numbers, and each section is chunked at turn boundaries once ``chunk_chars`` is reached. Concatenating the rows
    in ``section`` and ``chunk`` order reconstructs the full conversation. Nothing is truncated.

    Turns are ordered by ``turn`` (nulls last), then by role and text. Duplicate rows are kept as repeated turns. A null
    role or text is treated as an empty string, and rows with a null ``conv_id`` form one conversation. Other columns
    are ignored, and empty input produces empty output.
    """

    def format_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for key, rows in groupby(_rows(batches, "text"), itemgetter(0, 1)):
            for chunk, chunk_turns in enumerate(
                _batch_by_chars((row[2:] for row in rows), 1, chunk_chars)
            ):
                yield *key, chunk, *codec.assemble(chunk_turns)

    def format_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _batch_by_chars(format_chunks(batches), 3, MAX_BATCH_BYTES):
            conv_id, section, chunk, text, ids, mask = zip(*rows)
            yield pa.record_batch(
                {
                    "conv_id": pa.array(conv_id, pa.int64()),
                    "section": pa.array(section, pa.int64()),
                    "chunk": pa.array(chunk, pa.int32()),
                    "text": pa.array(text, pa.string()),
                    "input_ids": to_list_array(ids, np.int32),
                    "loss_mask": to_list_array(mask, np.bool_),
                }
            )

    return (
        turns.select(
            col("conv_id").cast("long"),
            coalesce(
                expr(f"BIGINT(turn) DIV {section_turns:d}"), lit(_LAST_SECTION)
            ).alias("section"),
            "turn",
            *(coalesce(name, lit("")).alias(name) for name in ("role", "text")),
        )
        .repartition("conv_id", "section")
        .sortWithinPartitions(
            "conv_id", "section", asc_nulls_last("turn"), "role", "text"
        )
        .drop("turn")
        .mapInArrow(format_partition, _FORMATTED_SCHEMA)
    )


def _decode_formatted(formatted_df: DataFrame, codec: ChatCodec) -> DataFrame:
    """Decode each row's ids and mask into ``turns`` and ``learnt`` (loss text) bytes, with turn and character counts."""

    def decode_row(ids: pa.ListScalar, mask: pa.ListScalar) -> tuple:
        ids = ids.values.to_numpy()
        turns = codec.turns(ids)
        loss_text = codec.loss_text(ids, mask.values.to_numpy(zero_copy_only=False))
        return (
            "".join(f"{role}\n{text}\n" for role, text in turns).encode(),
            loss_text.encode(),
            len(turns),
            len(loss_text),
        )

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            decoded = zip(*map(decode_row, batch["input_ids"], batch["loss_mask"]))
            yield pa.record_batch(
                [*batch.drop_columns(["input_ids", "loss_mask"]).columns, *decoded],
                schema,
            )

    schema = arrow_schema(_DECODED_SCHEMA)
    formatted_chars = length("text").cast("long").alias("formatted_chars")
    encoded_df = formatted_df.select(
        "conv_id", "section", "chunk", formatted_chars, "input_ids", "loss_mask"
    )
    return encoded_df.mapInArrow(decode_partition, _DECODED_SCHEMA)


def conversation_digests(formatted_df: DataFrame, codec: ChatCodec) -> DataFrame:
    """Decode formatted conversations from their ids and masks, and compute digests to validate against the source.

    ``turns_sha256`` covers role, line feed, text and line feed for each of the ``n_turns``. ``loss_chars`` and
    ``loss_sha256`` cover the content selected by the loss mask. Rows are decoded before the shuffle. Only SHA-256 must
    run sequentially, so each conversation's bytes are hashed in order, one row at a time.
    """

    def digest_conversation(conv_id: int | None, rows: Iterator[tuple]) -> tuple:
        turns_hash = hashlib.sha256()
        loss_hash = hashlib.sha256()
        n_turns = loss_chars = formatted_chars = 0
        for (
            _,
            chunk_chars,
            turns_bytes,
            loss_bytes,
            turn_count,
            chunk_loss_chars,
        ) in rows:
            turns_hash.update(turns_bytes)
            loss_hash.update(loss_bytes)
            n_turns += turn_count
            loss_chars += chunk_loss_chars
            formatted_chars += chunk_chars
        return (
            conv_id,
            n_turns,
            turns_hash.hexdigest(),
            loss_chars,
            loss_hash.hexdigest(),
            formatted_chars,
        )

    def digest_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digests = (
            digest_conversation(*conversation)
            for conversation in groupby(_rows(batches, "turns"), itemgetter(0))
        )
        for rows in batched(digests, _DIGESTS_PER_BATCH):
            yield pa.record_batch(list(zip(*rows)), schema)

    schema = arrow_schema(_DIGESTS_SCHEMA)
    return (
        _decode_formatted(formatted_df, codec)
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "section", "chunk")
        .drop("section", "chunk")
        .mapInArrow(digest_partition, _DIGESTS_SCHEMA)
    )
