"""Reshape between wide format (one column per population) and long format (one row per population)."""

from collections.abc import Callable, Iterable, Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame

from cytotally.functions.composition import percent_of_total, row_total
from cytotally.functions.sql import (
    NamedExpressions,
    array_of,
    to_aliased_columns,
    struct_of,
)
from cytotally.schema import POPULATIONS


def union_all(dfs: Iterable[DataFrame], fill_missing: bool = False) -> DataFrame:
    """Union DataFrames by column name. If ``fill_missing`` is set, missing columns are filled with nulls."""
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=fill_missing), dfs)


def per_population(build_sql: Callable[[str], str], suffix: str = "") -> list[Column]:
    """Return one column per population, defined by ``build_sql(population)`` and named ``<population><suffix>``."""
    return to_aliased_columns(
        **{f"{population}{suffix}": build_sql(population) for population in POPULATIONS}
    )


def to_percentages(
    samples: DataFrame, measures: Sequence[str] = POPULATIONS, keep_empty: bool = False
) -> DataFrame:
    """Convert each count to a percentage of the row total, and add that total as ``total_count``.

    Rows with a zero total are dropped, or kept with null percentages if ``keep_empty`` is set.
    """
    with_totals = samples.withColumn("total_count", row_total(measures))
    if not keep_empty:
        with_totals = with_totals.filter("total_count != 0")
    return with_totals.withColumns(
        {measure: percent_of_total(measure, "total_count") for measure in measures}
    )


def unpivot_measures(
    df: DataFrame,
    id_cols: Sequence[str],
    value_col: str,
    measures: Sequence[str] = POPULATIONS,
) -> DataFrame:
    """Unpivot to one row per input row and measure in a single scan, preserving nulls and duplicates."""
    return df.unpivot(list(id_cols), list(measures), "population", value_col)


def unpivot_by_position(
    df: DataFrame, id_cols: Sequence[str], measures: Sequence[str] = POPULATIONS
) -> DataFrame:
    """Unpivot to a 1-based ``position`` and a double ``value``. Integers are much cheaper to hash and sort than names."""
    exploded = df.selectExpr(
        *id_cols,
        f"posexplode({array_of(f'DOUBLE({measure})' for measure in measures)})",
    )
    return exploded.selectExpr(*id_cols, "pos + 1 AS position", "col AS value")


def emit_rows(
    df: DataFrame, id_cols: Sequence[str], row_exprs: Iterable[NamedExpressions]
) -> DataFrame:
    """Explode each input row into one output row per entry of ``row_exprs``."""
    return df.selectExpr(*id_cols, f"inline({array_of(map(struct_of, row_exprs))})")


def aggregate_to_rows(
    df: DataFrame, by: Sequence[str], row_exprs: Iterable[NamedExpressions]
) -> DataFrame:
    """Return one row per group for each set of aggregate expressions in ``row_exprs``.

    The input is aggregated in wide format before unpivoting, so each row is hashed only once.
    With no grouping columns, the output rows are returned even for empty input.
    """
    aggregated = df.groupBy(*by).agg(
        *to_aliased_columns(_rows=array_of(map(struct_of, row_exprs)))
    )
    return aggregated.selectExpr(*by, "inline_outer(_rows)")


def _population_rows(
    build_exprs: Callable[[str], NamedExpressions],
) -> list[NamedExpressions]:
    return [
        {"population": f"'{population}'", **build_exprs(population)}
        for population in POPULATIONS
    ]


def stack_populations(
    df: DataFrame,
    id_cols: Sequence[str],
    build_exprs: Callable[[str], NamedExpressions],
) -> DataFrame:
    """Return one row per input row and ``population``, with the columns from ``build_exprs(population)``."""
    return emit_rows(df, id_cols, _population_rows(build_exprs))


def aggregate_populations(
    df: DataFrame, by: Sequence[str], build_exprs: Callable[[str], NamedExpressions]
) -> DataFrame:
    """Return one row per group and ``population``, with the aggregates from ``build_exprs(population)``."""
    return aggregate_to_rows(df, by, _population_rows(build_exprs))
