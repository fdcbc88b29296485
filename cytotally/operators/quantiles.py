"""Exact quantiles for groups of any size, without sorting or collecting their values.

A histogram identifies the buckets containing the target ranks. Only those buckets are refined, until each contains one
distinct value. Tasks shuffle bucket counts rather than rows, and no window spans more than one histogram.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from cytotally.functions.sql import double, to_aliased_columns, struct_of
from cytotally.operators.joins import join_lookups
from cytotally.operators.reshape import unpivot_by_position
from cytotally.workspace import Measured, checkpoint, checkpoint_and_measure

PERCENT_SPAN = (0.0, 100.0)
BUCKETS = 2048
# Switch to per-value counts once splitting a bucket would average at most this many values per sub-bucket.
_VALUES_PER_PART = 16

# The rank of probability p among n values: types 7 and 5 of Hyndman and Fan (1996). Decimals keep ranks exact.
RANK_RULES = {
    "linear": "(1 + (n - 1) * {p}BD)",
    "hazen": "least(greatest(n * {p}BD + 0.5BD, 1), n)",
}


def _histogram(
    values: DataFrame, by: Sequence[str], subgroup_cols: Sequence[str], bucket_sql: str
) -> DataFrame:
    """Build one histogram per combination of ``by`` and ``subgroup_cols``.

    Each bucket has a count (``size``), minimum (``low``), maximum (``high``) and count of preceding values (``below``).
    """
    counts = values.groupBy(
        *by, *subgroup_cols, *to_aliased_columns(bucket=bucket_sql)
    ).agg(*to_aliased_columns(size="sum(copies)", low="min(value)", high="max(value)"))
    running_window = f"PARTITION BY {', '.join([*by, *subgroup_cols])} ORDER BY bucket ROWS UNBOUNDED PRECEDING"
    return counts.repartition(*by).selectExpr(
        "*", f"sum(size) OVER ({running_window}) - size AS below"
    )


def _locate_ranks(
    values: DataFrame,
    by: Sequence[str],
    ranks: Sequence[str],
    span: tuple[float, float],
    buckets: int,
) -> DataFrame:
    """Return single-valued buckets covering the floor and ceiling of each fractional rank.

    ``ranks`` are SQL expressions over the group size ``n``.
    """
    keys = [*by, "position"]
    contains_rank = " OR ".join(
        f"({rank} > below AND {rank} < below + size + 1)" for rank in ranks
    )

    def select_buckets(histogram: DataFrame) -> Measured:
        targets = histogram.filter(contains_rank).selectExpr(
            *keys, "n", "below AS skipped", "size", "low", "high"
        )
        return checkpoint_and_measure(
            targets, largest_mixed="coalesce(max(IF(low < high, size, 0)), 0)"
        )

    def filter_to_buckets(targets: Measured, df: DataFrame) -> DataFrame:
        return join_lookups(
            df.select(*keys, "value", "copies"), targets, on=keys
        ).filter("value BETWEEN low AND high")

    def refine_buckets(candidates: DataFrame, bucket_sql: str) -> DataFrame:
        refined = _histogram(candidates, by, ["position", "n", "skipped"], bucket_sql)
        return refined.withColumn("below", expr("skipped + below"))

    values = values.withColumn("copies", lit(1))
    lower_bound, upper_bound = map(double, span)
    coarse = _histogram(
        values,
        by,
        ["position"],
        f"width_bucket(value, {lower_bound}, {upper_bound}, {buckets})",
    )
    targets = select_buckets(
        coarse.withColumn("n", F.sum("size").over(Window.partitionBy(*keys)))
    )
    candidates = filter_to_buckets(targets, values)
    while targets.figures["largest_mixed"] > buckets * _VALUES_PER_PART:
        # Checkpoint so that later passes read only the remaining distinct values.
        candidates = checkpoint(
            candidates.groupBy(*targets.rows.columns, "value").agg(
                F.sum("copies").alias("copies")
            )
        )
        targets = select_buckets(
            refine_buckets(candidates, f"width_bucket(value, low, high, {buckets})")
        )
        candidates = filter_to_buckets(targets, candidates)
    return refine_buckets(candidates, "value")


def _value_at(rank: str) -> str:
    """Return a SQL aggregate that interpolates the value at a fractional rank from a group's located buckets."""
    lower = f"max(low) FILTER (WHERE floor({rank}) - below BETWEEN 1 AND size)"
    upper = f"max(low) FILTER (WHERE ceil({rank}) - below BETWEEN 1 AND size)"
    return f"{lower} + ({upper} - {lower}) * DOUBLE({rank} % 1)"


def exact_quantiles(
    df: DataFrame,
    by: Sequence[str],
    columns: Sequence[str],
    probabilities: Mapping[str, float],
    method: str = "linear",
    span: tuple[float, float] = PERCENT_SPAN,
    buckets: int = BUCKETS,
) -> DataFrame:
    """Return one row per group, with each of ``columns`` as a struct of the quantiles named in ``probabilities``.

    ``by`` must name one or more non-null columns. Values must be finite; nulls are ignored. ``span`` is the expected
    range of most values and only affects performance. ``df`` is scanned twice regardless of its size.
    """
    values = unpivot_by_position(df, by, columns).filter("value IS NOT NULL")
    ranks = {name: RANK_RULES[method].format(p=p) for name, p in probabilities.items()}
    rank_buckets = _locate_ranks(values, by, list(ranks.values()), span, buckets)
    quantiles = struct_of({name: _value_at(rank) for name, rank in ranks.items()})
    per_column = rank_buckets.groupBy(*by, "position", "n").agg(
        *to_aliased_columns(quantiles=quantiles)
    )
    pivot_exprs = {
        column: f"max(quantiles) FILTER (WHERE position = {i})"
        for i, column in enumerate(columns, start=1)
    }
    return per_column.groupBy(*by).agg(*to_aliased_columns(**pivot_exprs))


def with_median_share(
    counts: DataFrame, keys: Sequence[str], value: str, weight: str
) -> DataFrame:
    """Add a ``median_share`` column that sums to the exact median within each group.

    Intended for low-cardinality values such as ages. ``counts`` has one row per group and distinct value, with its
    frequency in the ``weight`` column.
    """
    window = Window.partitionBy(*keys)
    middle_ranks = ("(_n + 1) div 2", "_n div 2 + 1")
    middle_rank_count = " + ".join(
        f"INT({rank} BETWEEN _upto - {weight} + 1 AND _upto)" for rank in middle_ranks
    )
    return (
        counts.withColumns(
            {
                "_upto": F.sum(weight).over(window.orderBy(value)),
                "_n": F.sum(weight).over(window),
            }
        )
        .withColumn("median_share", expr(f"{value} * 0.5D * ({middle_rank_count})"))
        .drop("_upto", "_n")
    )
