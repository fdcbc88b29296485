"""Mix sources to target weights using systematic sampling (Madow, 1949).

Within each source, the documents' expected copy counts are accumulated from a single random offset, and a document is
emitted once for every integer in its interval of the cumulative sum. Documents are sorted by size, so a source's
sampled word count differs from its target by less than the size of its largest document. The cumulative sums are
range-partitioned, so no source has to fit in a single task.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    explode,
    expr,
    floor,
    least,
    lit,
    pmod,
    regexp_count,
    struct,
    try_divide,
    when,
    xxhash64,
)

from cytotally.llm.frames import repartition_if_small
from cytotally.operators.joins import join_lookups, unique_column_name
from cytotally.operators.ordering import number_rows, running_sum
from cytotally.workspace import Measured, checkpoint_and_measure, stage

# Sum expected copy counts as fixed-point decimals, which are exact regardless of row order or data size.
_COPIES_TYPE = "decimal(22, 12)"
_OFFSET_RESOLUTION = 10**12


@dataclass(frozen=True)
class MixtureConfig:
    """Configuration for mixing sources.

    ``weights`` is either a mapping from source to weight (unlisted sources get 0) or a sequence that is cycled over the
    sources in code point order, nulls last. The total word budget is ``volume`` times the corpus word count and is
    allocated by weight. Each target is capped at ``max_epochs`` times its source's word count, and the excess is
    redistributed among the other sources.
    """

    weights: Mapping[str | None, float] | Sequence[float] = (3, 1, 2)
    volume: float = 1.5
    max_epochs: float = 2
    seed: int = 0


def word_count(text: Column) -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null."""
    return coalesce(regexp_count(text, lit(r"[^\x20\x09-\x0D]+")), lit(0)).cast("long")


def _assign_weights(
    sources: DataFrame, weights: Mapping[str | None, float] | Sequence[float]
) -> DataFrame:
    source_col = col("origin.source")
    if isinstance(weights, Mapping):
        cases = [
            when(source_col.eqNullSafe(source), float(weight))
            for source, weight in weights.items()
        ]
        return checkpoint_and_measure(
            sources.withColumn("weight", coalesce(*cases, lit(0.0)))
        ).rows
    numbered_df = number_rows(sources, [source_col.asc_nulls_last()], "place", start=0)
    weight_array = lit([float(weight) for weight in weights])
    return numbered_df.withColumn(
        "weight", weight_array[(col("place") % len(weights)).cast("int")]
    ).drop("place")


def _compute_targets(sizes: Measured, mixture: MixtureConfig) -> Measured:
    """Compute each source's ``target`` as its weight times a shared scale factor, limited to its cap.

    Sources reach their caps in ascending order of cap / weight. For each source, assuming that only the preceding
    sources are capped gives a candidate scale factor that is never too high and is exact for the first uncapped source.
    The scale factor is therefore the maximum of these candidates.
    """
    totals_df = sizes.rows.groupBy("origin").agg(F.sum("size").alias("source_size"))
    sources = _assign_weights(totals_df, mixture.weights).withColumn(
        "cap", col("source_size") * float(mixture.max_epochs)
    )
    weighted_df = sources.filter("weight > 0").withColumns(
        {"corpus": lit(0), "limit": expr("cap / weight")}
    )
    cumulative_df = running_sum(
        weighted_df, ["corpus"], ["limit", "origin"], caps="cap", weights="weight"
    )
    words_left = lit(mixture.volume * sizes.figures["words"]) - expr("caps - cap")
    weight_left = weighted_df.agg(F.sum("weight")).scalar() - expr("weights - weight")
    scale = (
        cumulative_df.select(try_divide(words_left, weight_left).alias("level"))
        .agg(F.max("level"))
        .first()[0]
    )
    target = least("cap", col("weight") * (scale or 0.0))
    return checkpoint_and_measure(
        sources.select("origin", "source_size", target.alias("target"))
    )


def _draw(sizes: DataFrame, targets: Measured, seed: int) -> Measured:
    """Sample the number of ``copies`` of each ``document``."""
    documents = sizes.groupBy("origin", "document").agg(F.sum("size").alias("size"))
    expected = coalesce(try_divide("target", "source_size"), lit(0.0)).cast(
        _COPIES_TYPE
    )
    expected_df = join_lookups(documents, targets, on="origin").select(
        "origin",
        "document",
        "size",
        xxhash64("document", lit(seed)).alias("lot"),
        expected.alias("expected"),
    )
    cumulative_df = running_sum(
        expected_df, ["origin"], ["size", "lot", "document"], reached="expected"
    )
    offset = (
        pmod(xxhash64("origin", lit(seed)), lit(_OFFSET_RESOLUTION))
        / _OFFSET_RESOLUTION
    ).cast(_COPIES_TYPE)
    interval_end = col("reached") + offset
    copies = (floor(interval_end) - floor(interval_end - col("expected"))).cast("int")
    return stage(cumulative_df.select("document", copies.alias("copies")), "mixture")


def _document_key() -> Column:
    return struct("doc_id", "source")


def _sizes(documents: DataFrame) -> Measured:
    # Wrap the join keys in structs so that joins are null-safe for IDs and sources.
    join_keys = _document_key().alias("document"), struct("source").alias("origin")
    sizes = repartition_if_small(documents).select(
        *join_keys, word_count(col("text")).alias("size")
    )
    return stage(sizes, "word-counts", words="coalesce(sum(size), 0)")


def plan_mixture(
    documents: DataFrame, mixture: MixtureConfig = MixtureConfig()
) -> DataFrame:
    """Return ``doc_id``, ``source``, ``size`` (in words), ``source_size``, ``target`` and ``copies`` for each row.

    ``copies`` is the source's ``target / source_size`` rounded up or down, and depends only on the input rows and the
    seed. Null text counts as zero words, a null source is treated as its own source, and a source with no words gets no
    copies. Ties in size are broken by a seeded hash. Rows with the same ``doc_id`` (including null) and source are
    sampled together and each get the same number of copies. Other columns are ignored. Empty input gives empty output.
    """
    sizes = _sizes(documents)
    targets = _compute_targets(sizes, mixture)
    copy_counts = _draw(sizes.rows, targets, mixture.seed).rows
    plan_df = join_lookups(
        join_lookups(sizes.rows, targets, on="origin"), copy_counts, on="document"
    )
    return plan_df.select("document.*", "size", "source_size", "target", "copies")


def mix_documents(
    documents: DataFrame, mixture: MixtureConfig = MixtureConfig()
) -> DataFrame:
    """Replicate each row of ``documents`` by its copy count from :func:`plan_mixture`, preserving all columns."""
    sizes = _sizes(documents)
    key_col = unique_column_name("document", documents)
    copies_col = unique_column_name("copies", documents)
    copy_counts = _draw(
        sizes.rows, _compute_targets(sizes, mixture), mixture.seed
    ).rename({"document": key_col, "copies": copies_col})
    joined_df = join_lookups(
        documents.withColumn(key_col, _document_key()), copy_counts, on=key_col
    )
    return joined_df.withColumn(
        copies_col, explode(array_repeat(lit(0), col(copies_col)))
    ).drop(key_col, copies_col)
