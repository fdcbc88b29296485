"""Many-to-one joins that handle skewed join keys."""

from collections.abc import Sequence
from functools import cache, partial
from threading import Lock

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    greatest,
    lit,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from cytotally.session import get_shuffle_partitions
from cytotally.sources.files import estimate_size_in_bytes, is_under_broadcast_threshold
from cytotally.workspace import Measured

# Broadcast threshold for lookups whose size has been measured.
BROADCAST_BYTES = 16 * 2**20

_PROBE_FRACTION = 0.01
_MIN_PROBE_HITS = 20


def unique_column_name(base_name: str, *tables: DataFrame) -> str:
    """Return a temporary column name that does not collide with any column in ``tables``."""
    existing_names = {name.lower() for table in tables for name in table.columns}
    while base_name in existing_names:
        base_name = f"_{base_name}"
    return base_name


def hot_key_test(
    rows: DataFrame, keys: Sequence[str], partitions: int | None = None
) -> Column | None:
    """Return a predicate for keys that would fill at least half a shuffle partition, or ``None`` if there are none.

    There are at most two hot keys per partition. They are detected from a small sample of the key columns. The sample
    only affects partitioning, so false positives and false negatives cost time but never change the result.
    ``partitions`` defaults to the session's shuffle partition count.
    """
    key_hash = xxhash64(*keys)
    counts = (
        rows.select(key_hash.alias("key"))
        .sample(_PROBE_FRACTION, seed=0)
        .groupBy("key")
        .count()
    )
    threshold = counts.agg(F.sum("count")).scalar() / (
        2 * (partitions or get_shuffle_partitions(rows.sparkSession))
    )
    hot_rows = counts.filter(
        col("count") >= greatest(threshold, lit(_MIN_PROBE_HITS))
    ).collect()
    return key_hash.isin([row.key for row in hot_rows]) if hot_rows else None


class HotKeys:
    """Lazily compute and cache a table's :func:`hot_key_test`, so the table is sampled at most once."""

    def __init__(self, rows: DataFrame, keys: Sequence[str]):
        self._probe = cache(partial(hot_key_test, rows, keys))
        self._lock = Lock()

    def test(self) -> Column | None:
        """Return the hot key predicate, which can be reused for any subset of the table's rows."""
        with self._lock:
            return self._probe()


def _is_broadcastable(lookup: DataFrame | Measured) -> bool:
    if isinstance(lookup, Measured):
        return lookup.size_in_bytes <= BROADCAST_BYTES
    return (
        estimate_size_in_bytes(lookup) <= BROADCAST_BYTES
        if lookup.isLocal()
        else is_under_broadcast_threshold(lookup)
    )


def join_lookups(
    facts: DataFrame,
    *lookups: DataFrame | Measured,
    on: str | Sequence[str],
    how: str = "inner",
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Join ``facts`` to ``lookups`` that have few rows per key (``inner``, ``left``, ``semi`` or ``anti``).

    A lookup is broadcast only if its measured size is small or its files are under the session's broadcast
    threshold. Larger lookups share a single shuffle of the facts. Fact rows with hot keys are salted by input
    partition ID, and only the lookup rows for those keys are replicated across all salt values. Hot keys are detected
    by sampling the facts unless ``hot_keys`` is provided.
    """
    keys = [on] if isinstance(on, str) else list(on)
    joined, large_lookups = facts, []
    for lookup in lookups:
        lookup_df = lookup.rows if isinstance(lookup, Measured) else lookup
        if _is_broadcastable(lookup):
            joined = joined.join(broadcast(lookup_df), keys, how)
        else:
            large_lookups.append(lookup_df)

    is_hot_key = (
        (hot_keys or HotKeys(facts, keys)).test()
        if large_lookups and not facts.isStreaming
        else None
    )
    salt_col = unique_column_name("_salt", joined, *large_lookups)
    if is_hot_key is not None:
        num_salts = get_shuffle_partitions(facts.sparkSession)
        joined = joined.withColumn(
            salt_col, when(is_hot_key, spark_partition_id() % num_salts).otherwise(0)
        )
        salts = sequence(lit(0), when(is_hot_key, num_salts - 1).otherwise(0))
        large_lookups = [
            lookup_df.withColumn(salt_col, explode(salts))
            for lookup_df in large_lookups
        ]
        keys.append(salt_col)
    for lookup_df in large_lookups:
        joined = joined.join(lookup_df, keys, how)
    return joined.drop(salt_col)
