"""Bounded sampling of labelled texts. The sample is the only data that classifier training collects to the driver."""

from collections import Counter
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import broadcast, col, octet_length, row_number, xxhash64

from cytotally.operators.joins import join_lookups
from cytotally.workspace import create_local_table, checkpoint_and_measure, stage


@dataclass(frozen=True)
class SampleBounds:
    """Limits on texts per label, total texts and total bytes (split evenly across labels). Texts are not truncated."""

    texts_per_label: int
    texts: int
    bytes: int


def sampling_columns(text_col: str) -> list[Column]:
    """Return the ``fingerprint`` and ``n_bytes`` columns used to sample texts."""
    return [
        xxhash64(text_col).alias("fingerprint"),
        octet_length(text_col).alias("n_bytes"),
    ]


def sample_texts(
    labelled: DataFrame, documents: DataFrame, bounds: SampleBounds
) -> list[tuple[str, object]]:
    """Sample (text, label) pairs from ``labelled``, which needs ``label`` and the :func:`sampling_columns`.

    Texts are deduplicated and sampled by hash, so the result is independent of ids and partitioning. Empty texts and
    null labels are skipped. Only the sampled texts are then collected from ``documents``.
    """
    valid = labelled.filter("label IS NOT NULL AND n_bytes > 0").select(
        "label", "fingerprint", "n_bytes"
    )
    deduplicated = stage(valid.distinct(), "labelled-texts").rows
    # Hashes are uniform and only the lowest can be sampled, so prefilter to avoid sending a large label to one task.
    is_candidate = (col("fingerprint") / 2.0**64 + 0.5) * col(
        "count"
    ) <= 2 * bounds.texts_per_label + 100
    candidates = (
        join_lookups(
            deduplicated,
            checkpoint_and_measure(deduplicated.groupBy("label").count()),
            on="label",
        )
        .filter(is_candidate)
        .withColumn(
            "rank",
            row_number().over(Window.partitionBy("label").orderBy("fingerprint")),
        )
        .filter(col("rank") <= bounds.texts_per_label)
        .orderBy("rank", "fingerprint", "label")
        .limit(bounds.texts)
        .collect()
    )
    max_bytes_per_label = bounds.bytes / max(len({row.label for row in candidates}), 1)
    bytes_used, sampled_rows = Counter(), []
    for row in candidates:
        if bytes_used[row.label] + row.n_bytes <= max_bytes_per_label:
            bytes_used[row.label] += row.n_bytes
            sampled_rows.append(row)

    keys = create_local_table(
        documents.sparkSession,
        [(row.fingerprint,) for row in sampled_rows],
        "fingerprint long",
    )
    matched = documents.select("text", *sampling_columns("text")).join(
        broadcast(keys), "fingerprint", "semi"
    )
    text_by_fingerprint = dict(
        matched.select("fingerprint", "text").distinct().collect()
    )
    return [(text_by_fingerprint[row.fingerprint], row.label) for row in sampled_rows]
