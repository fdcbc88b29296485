"""Row numbers, running aggregates and ranks that avoid moving a whole table or group into one partition.

Each operator range-partitions the rows by sort order, computes results within each partition, and adjusts them using a
small summary of the preceding partitions. The partitions are checkpointed because Spark resamples the range boundaries
on every evaluation.
"""

from collections.abc import Callable, Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    expr,
    least,
    monotonically_increasing_id,
    spark_partition_id,
)

from cytotally.functions.sql import array_of, to_aliased_columns
from cytotally.operators.joins import join_lookups
from cytotally.workspace import checkpoint_with_metrics, checkpoint_and_measure

# Number of low bits in which monotonically_increasing_id() stores a row's offset within its partition.
_ROW_OFFSET_BITS = 33


def number_sorted(sorted_df: DataFrame, name: str, start: int = 1) -> DataFrame:
    """Add consecutive row numbers from ``start`` to an already sorted DataFrame, preserving its order."""
    partition_id = f"INT(shiftright({name}, {_ROW_OFFSET_BITS}))"
    offset = f"({name} & {2**_ROW_OFFSET_BITS - 1})"
    indexed, metrics = checkpoint_with_metrics(
        sorted_df.withColumn(name, monotonically_increasing_id()),
        last_partition=f"coalesce(max({partition_id}), 0)",
    )
    preceding_partitions = range(metrics["last_partition"])
    sizes = (
        dict(indexed.groupBy(expr(partition_id)).count().collect())
        if preceding_partitions
        else {}
    )
    start_numbers = accumulate(
        (sizes.get(index, 0) for index in preceding_partitions), initial=start
    )
    return indexed.withColumn(
        name,
        expr(f"{array_of(f'{n}L' for n in start_numbers)}[{partition_id}] + {offset}"),
    )


def number_rows(
    rows: DataFrame, order: Sequence[str | Column], name: str, start: int = 1
) -> DataFrame:
    """Add consecutive row numbers from ``start``. ``order`` must uniquely identify each row."""
    return number_sorted(rows.orderBy(*order), name, start)


def _running_aggregate(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str | Column],
    sources: Mapping[str, str],
    aggregate: Callable[[str], Column],
    combine: Callable[[Column, Column], Column],
) -> DataFrame:
    partitioned, metrics = checkpoint_with_metrics(
        rows.repartitionByRange(*keys, *order).withColumn(
            "_range", spark_partition_id()
        ),
        ranges="coalesce(max(_range), 0) + 1",
    )
    running_window = (
        Window.partitionBy("_range", *keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    partials = partitioned.repartitionById(metrics["ranges"], "_range").withColumns(
        {
            name: aggregate(source).over(running_window)
            for name, source in sources.items()
        }
    )
    if metrics["ranges"] == 1:
        return partials.drop("_range")

    # Only a partition's first group can start in an earlier partition, so at most one row per partition is broadcast.
    prior_window = (
        Window.partitionBy(*keys)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carry_cols = {name: f"_carried_{name}" for name in sources}
    carry_df = (
        partitioned.groupBy("_range", *keys)
        .agg(*(aggregate(source).alias(name) for name, source in sources.items()))
        .select(
            "_range",
            *keys,
            *(
                aggregate(name).over(prior_window).alias(carry)
                for name, carry in carry_cols.items()
            ),
        )
        .dropna(subset=list(carry_cols.values()))
    )
    return (
        partials.join(broadcast(carry_df), ["_range", *keys], "left")
        .withColumns(
            {
                name: coalesce(combine(col(name), col(carry)), name)
                for name, carry in carry_cols.items()
            }
        )
        .select(*rows.columns, *sources)
    )


def running_sum(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str | Column], **sources: str
) -> DataFrame:
    """Add cumulative sums per group, sorted by ``order`` and including the current row.

    ``sources`` maps output names to non-null columns. Keys must be non-null, and ``order`` must be unique within a group.
    """
    return _running_aggregate(
        rows,
        keys,
        order,
        sources,
        F.sum,
        lambda partial_sum, carry: partial_sum + carry,
    )


def running_min(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str | Column], **sources: str
) -> DataFrame:
    """Add cumulative minimums per group. Takes the same arguments as :func:`running_sum`."""
    return _running_aggregate(rows, keys, order, sources, F.min, least)


def mean_ranks(
    rows: DataFrame, keys: Sequence[str], value_col: str, id_col: str, name: str
) -> DataFrame:
    """Rank rows by ``keys`` and then ``value_col``, assigning the average rank to ties within a group.

    Ranks do not restart for each group, so they differ from within-group ranks by a constant offset.
    Including ``id_col`` in the sort spreads a frequent value across multiple tasks.
    """
    numbered = number_rows(rows, [*keys, value_col, id_col], "_place")
    ties = (
        numbered.groupBy(*keys, value_col)
        .agg(*to_aliased_columns(_first="min(_place)", _last="max(_place)"))
        .filter("_first < _last")
    )
    ranked = join_lookups(
        numbered, checkpoint_and_measure(ties), on=[*keys, value_col], how="left"
    )
    return ranked.selectExpr(
        *rows.columns, f"coalesce((_first + _last) / 2, _place) AS {name}"
    )
