"""Deduplication operators that keep one whole row per key."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, max_by, min_by, struct, xxhash64


def _keep_one(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    agg_func: Callable,
    extra_aggs: Sequence[Column],
) -> DataFrame:
    value_columns = [name for name in df.columns if name not in keys]
    sort_key = struct(*order_by) if len(order_by) > 1 else order_by[0]
    # Spark uses a sort-based aggregate here. IDs often share a prefix, so a leading hash speeds up comparisons.
    groups = df.groupBy(xxhash64(*keys), *keys) if keys else df.groupBy(lit(True))
    deduped = groups.agg(
        agg_func(struct(*value_columns), sort_key).alias("_chosen"), *extra_aggs
    )
    return deduped.select(
        *keys, "_chosen.*", *deduped.columns[deduped.columns.index("_chosen") + 1 :]
    )


def keep_first(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Keep the first row per key by ``order_by`` (nulls first), computing ``extra_aggs`` over all of the key's rows.

    The row is kept intact: its nulls are never filled from later rows. Unlike a ranking window, this uses partial
    aggregation before the shuffle, so a hot key shuffles only one row per task.
    """
    return _keep_one(df, keys, order_by, min_by, extra_aggs)


def keep_last(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Keep the last row per key by ``order_by``. See :func:`keep_first`."""
    return _keep_one(df, keys, order_by, max_by, extra_aggs)
