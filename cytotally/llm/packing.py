"""Pack documents into training sequences using best-fit decreasing, with lower bounds to certify optimality.

Pieces are hashed into partitions of bounded size, and each partition is packed independently. Dual-feasible functions
(Fekete and Schepers, 2001) give a lower bound on the number of sequences a partition needs. A partition that meets its
bound is certified optimal and is final. Other partitions keep their full sequences, and the remaining sequences are
reshuffled across partitions and repacked.
"""

from bisect import bisect_left, insort
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_sort,
    coalesce,
    col,
    collect_list,
    lit,
    monotonically_increasing_id,
    pmod,
    struct,
    xxhash64,
)

from cytotally.llm.arrays import lengths_to_offsets, batch_slices
from cytotally.llm.frames import arrow_schema, repartition_if_small
from cytotally.llm.tokenizer import Tokenizer
from cytotally.session import get_shuffle_partitions
from cytotally.workspace import Measured, stage

SEQUENCE_TOKENS = 2048

_PIECES_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
_DUAL_FEASIBLE_STEPS = range(1, 21)
_MAX_CUTOFFS = 256


def tokenize_and_split(
    documents: DataFrame,
    tokenizer: Tokenizer,
    capacity: int = SEQUENCE_TOKENS,
    eos_token_id: int = 0,
) -> DataFrame:
    """Tokenize each ``text`` in full, append ``eos_token_id``, and split into pieces of at most ``capacity`` tokens.

    Returns one row per ``doc_id`` and zero-based ``piece``, with its ``start`` offset in the document, its ``length``
    and its token ``ids`` as little-endian uint32 values. Only a document's first piece can be shorter than
    ``capacity``. Null or empty text yields only ``eos_token_id``. Duplicate rows and rows with a null ID each produce
    their own pieces. Other columns are ignored. Empty input gives empty output.
    """

    def iter_pieces(texts: pa.Array) -> Iterator[tuple]:
        for row_idx, text in enumerate(texts.to_pylist()):
            ids = np.append(tokenizer.encode(text), np.uint32(eos_token_id)).astype(
                "<u4", copy=False
            )
            for piece_idx, stop in enumerate(
                range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)
            ):
                start = max(stop - capacity, 0)
                yield row_idx, piece_idx, start, stop - start, ids[start:stop].tobytes()

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in batch_slices(batch["text"]):
                row_indices, *columns = zip(*iter_pieces(batch["text"][row_slice]))
                yield pa.record_batch(
                    [batch["doc_id"][row_slice].take(list(row_indices)), *columns],
                    schema,
                )

    schema = arrow_schema(_PIECES_SCHEMA)
    return (
        repartition_if_small(documents)
        .select(col("doc_id").cast("long"), "text")
        .mapInArrow(tokenize_batches, _PIECES_SCHEMA)
    )


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Return each item's zero-based bin index, assigning items longest first to the tightest bin that fits."""
    bins = np.empty(len(lengths), np.int64)
    free_capacities: list[int] = []
    bins_by_free_capacity: dict[int, list[int]] = {}
    num_bins = 0
    order = np.argsort(-lengths, kind="stable")
    for item, length in zip(order.tolist(), lengths[order].tolist()):
        best_fit_idx = bisect_left(free_capacities, length)
        if best_fit_idx == len(free_capacities):
            free_capacity = capacity
            bin_idx = num_bins
            num_bins = num_bins + 1
        else:
            free_capacity = free_capacities[best_fit_idx]
            bin_idx = bins_by_free_capacity[free_capacity].pop()
            if not bins_by_free_capacity[free_capacity]:
                del free_capacities[best_fit_idx], bins_by_free_capacity[free_capacity]
        bins[item] = bin_idx
        if free_capacity - length not in bins_by_free_capacity:
            insort(free_capacities, free_capacity - length)
        bins_by_free_capacity.setdefault(free_capacity - length, []).append(bin_idx)
    return bins


def bin_count_lower_bound(lengths: np.ndarray, capacity: int) -> int:
    """Return a lower bound on the number of bins needed to pack the items.

    A dual-feasible function maps sizes so that items that fit in one bin still fit, so the mapped total gives a lower
    bound. The functions used here zero out sizes below a cutoff, raise their complements to full capacity, and then
    round down with a step function.
    """
    sizes, counts = np.unique(lengths, return_counts=True)
    cutoffs = np.unique(
        np.linspace(0, (capacity + 1) // 2, _MAX_CUTOFFS).astype(np.int64)
    )[:, None]
    mapped = np.where(
        sizes > capacity - cutoffs, capacity, np.where(sizes < cutoffs, 0, sizes)
    )
    bound = ceil((mapped @ counts).max() / capacity)
    for num_steps in _DUAL_FEASIBLE_STEPS:
        step, remainder = np.divmod(mapped * (num_steps + 1), capacity)
        rounded = np.where(remainder == 0, mapped * num_steps, step * capacity)
        bound = max(bound, ceil((rounded @ counts).max() / (num_steps * capacity)))
    return bound


def _pack_partition(items: pa.Table, capacity: int) -> pa.Table:
    """Repack one partition, keeping the existing assignment unless the new one uses fewer sequences."""
    items = items.sort_by("item")
    item_ids = items["item"].to_numpy()
    lengths = items["length"].to_numpy()
    existing_bins = np.unique(items["sequence_id"].to_numpy(), return_inverse=True)[1]
    bins = min(existing_bins, best_fit_decreasing(lengths, capacity), key=np.max)
    loads = np.bincount(bins, lengths).astype(np.int64)

    order = np.lexsort((-lengths, bins))
    offsets = np.empty_like(lengths)
    offsets[order] = (
        lengths_to_offsets(lengths[order])[:-1] - lengths_to_offsets(loads)[bins[order]]
    )
    first_item_ids = item_ids[order[lengths_to_offsets(np.bincount(bins))[:-1]]]
    is_certified = len(loads) <= bin_count_lower_bound(lengths, capacity)
    return pa.table(
        {
            **{name: items[name] for name in ("item", "length", "row")},
            "sequence_id": first_item_ids[bins],
            "offset": offsets,
            "certified": is_certified | (loads[bins] == capacity),
        }
    )


def _run_packing_round(
    items: DataFrame,
    num_items: int,
    capacity: int,
    items_per_partition: int,
    round_idx: int,
) -> Measured:
    """Hash-partition items by sequence and pack each partition. Each sequence takes the ID of its first item."""
    num_partitions = max(ceil(num_items / items_per_partition), 1)
    schema = items.selectExpr(
        "item", "length", "row", "sequence_id", "0L AS offset", "true AS certified"
    ).schema
    packed_df = (
        items.select("item", "length", "row", "sequence_id")
        .withColumn(
            "partition",
            pmod(xxhash64("sequence_id", lit(round_idx)), lit(num_partitions)).cast(
                "int"
            ),
        )
        .repartitionById(
            min(num_partitions, get_shuffle_partitions(items.sparkSession)), "partition"
        )
        .groupBy("partition")
        .applyInArrow(
            lambda partition: _pack_partition(partition, capacity), schema.toNullable()
        )
    )
    return stage(
        packed_df,
        "packed-pieces",
        sequences="count_if(item = sequence_id)",
        open_sequences="count_if(item = sequence_id AND NOT certified)",
        open_items="count_if(NOT certified)",
    )


@dataclass(frozen=True)
class PackingResult:
    """The packed ``pieces`` and the total number of ``sequences``.

    ``uncertified`` counts the sequences that are neither full nor in a partition that meets its lower bound.
    """

    pieces: DataFrame
    sequences: int
    uncertified: int


def pack(
    pieces: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    items_per_partition: int = 2**14,
    max_repack_rounds: int = 4,
) -> PackingResult:
    """Bin-pack rows by ``length``, assigning each a ``sequence_id`` and a contiguous, zero-based ``offset`` within it.

    Each task holds about ``items_per_partition`` rows at a time. Repacking runs for up to ``max_repack_rounds`` rounds
    and stops early once a round saves no sequences. A round never increases the sequence count.

    All columns are preserved, except that existing ``sequence_id`` and ``offset`` columns are replaced. Duplicate rows
    are packed separately, ties in length are broken by read order, and a null length counts as 0. Raises ``ValueError``
    if a length is negative or exceeds ``capacity``. Empty input gives empty output.
    """
    passthrough_cols = [
        name for name in pieces.columns if name.lower() not in ("sequence_id", "offset")
    ]
    items = stage(
        pieces.select(
            monotonically_increasing_id().alias("item"),
            coalesce(col("length").cast("long"), lit(0)).alias("length"),
            struct(*(pieces[f"`{name}`"] for name in passthrough_cols)).alias("row"),
        ),
        "pieces",
        misfits=f"count_if(length NOT BETWEEN 0 AND {capacity:d})",
    )
    if items.figures["misfits"]:
        raise ValueError(
            f"{items.figures['misfits']} pieces have a length outside 0 to {capacity}."
        )

    singletons_df = items.rows.withColumn("sequence_id", col("item"))
    result = _run_packing_round(
        singletons_df, items.row_count, capacity, items_per_partition, 0
    )
    certified_dfs = []
    num_sequences = result.figures["sequences"]
    for round_idx in range(1, max_repack_rounds + 1):
        prev_metrics = result.figures
        if not prev_metrics["open_items"]:
            break
        certified_dfs.append(result.rows.filter("certified"))
        result = _run_packing_round(
            result.rows.filter("NOT certified"),
            prev_metrics["open_items"],
            capacity,
            items_per_partition,
            round_idx,
        )
        sequences_saved = prev_metrics["open_sequences"] - result.figures["sequences"]
        num_sequences -= sequences_saved
        if not sequences_saved:
            break
    packed_df = reduce(DataFrame.union, certified_dfs, result.rows).select(
        "row.*", "sequence_id", "offset"
    )
    return PackingResult(packed_df, num_sequences, result.figures["open_sequences"])


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Concatenate packed pieces into one row per sequence, with token ``ids``, ``doc_ids`` and piece ``offsets``."""
    pieces = array_sort(collect_list(struct("offset", "doc_id", "ids"))).alias("pieces")
    return (
        packed_df.groupBy("sequence_id")
        .agg(pieces)
        .selectExpr(
            "sequence_id",
            "aggregate(pieces.ids, X'', (joined, ids) -> concat(joined, ids)) AS ids",
            "pieces.doc_id AS doc_ids",
            "pieces.offset AS offsets",
        )
    )
