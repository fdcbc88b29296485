"""Ridge regression (penalty 1) for the additive effects of categorical factors on each percentage.

Rows are first aggregated into *cells*, one per combination of levels, with a count ``n`` and sums of the centred
percentages. The conjugate gradient method then solves the normal equations for all populations at once, using each
level's ``n + 1`` as a Jacobi preconditioner. The solver state is a DataFrame with one row per level, so factors can
have any cardinality. For each population it stores the level's effect, the residual r (``_residual``), the search
direction p (``_direction``) and the matrix-vector product Ap (``_pull``).
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from cytotally.functions.sql import array_of, double, struct_of
from cytotally.operators.joins import join_lookups
from cytotally.operators.reshape import per_population, stack_populations
from cytotally.schema import POPULATIONS
from cytotally.workspace import (
    Measured,
    checkpoint_with_metrics,
    checkpoint_and_measure,
)

_LEVEL_KEYS = ("factor", "level")
_MAX_PASSES = 10_000
_CONVERGENCE_TOLERANCE = 1e-24

# Inner products for one conjugate gradient step, all computed in the same pass as the matrix-vector product.
_INNER_PRODUCTS = {
    f"{name}_{product}": f"coalesce(sum({term}), 0)"
    for name in POPULATIONS
    for product, term in {
        "error": f"{name}_residual * {name}_residual / (n + 1)",
        "curvature": f"{name}_direction * {name}_pull",
        "overlap": f"{name}_residual * {name}_pull / (n + 1)",
        "strength": f"{name}_pull * {name}_pull / (n + 1)",
    }.items()
}


def _sum_cells(cells: DataFrame, *group_cols: str) -> DataFrame:
    return cells.groupBy(*group_cols).agg(
        F.sum("n").alias("n"), *per_population(lambda name: f"sum({name})")
    )


def _explode_factors(cells: DataFrame, factors: Sequence[str]) -> DataFrame:
    """Explode each cell into one row per factor, adding ``factor`` and ``level`` columns."""
    levels = array_of(
        struct_of({"factor": f"'{factor}'", "level": factor}) for factor in factors
    )
    return cells.selectExpr("*", f"inline({levels})")


def _with_gradient(
    state: Measured, cells: DataFrame, factors: Sequence[str]
) -> Measured:
    directions = state.select(
        *_LEVEL_KEYS, *per_population(lambda name: f"{name}_direction")
    )
    cell_fits = (
        join_lookups(
            _explode_factors(cells.select(*factors, "n"), factors),
            directions,
            on=_LEVEL_KEYS,
        )
        .groupBy(*factors)
        .agg(*per_population(lambda name: f"sum(n * {name})"))
    )
    level_fits = (
        _explode_factors(cell_fits, factors)
        .groupBy(*_LEVEL_KEYS)
        .agg(*per_population(lambda name: f"sum({name})", "_fit"))
    )
    matvec_cols = per_population(lambda name: f"{name}_fit + {name}_direction", "_pull")
    return checkpoint_and_measure(
        join_lookups(level_fits, state, on=_LEVEL_KEYS).select(
            *state.rows.columns, *matvec_cols
        ),
        **_INNER_PRODUCTS,
    )


def _conjugate_gradient_step(state: Measured) -> Measured:
    """Update each population's effects by exact line search, then update its residual and search direction."""
    columns = []
    for name in POPULATIONS:
        residual_norm_sq, curvature, cross_term, matvec_norm_sq = (
            state.figures[f"{name}_{product}"]
            for product in ("error", "curvature", "overlap", "strength")
        )
        alpha = residual_norm_sq / curvature if curvature > 0 else 0
        beta = (
            max(
                1
                + alpha * (alpha * matvec_norm_sq - 2 * cross_term) / residual_norm_sq,
                0,
            )
            if residual_norm_sq > 0
            else 0
        )
        residual = f"({name}_residual - {double(alpha)} * {name}_pull)"
        columns += [
            f"{name} + {double(alpha)} * {name}_direction AS {name}",
            f"{residual} AS {name}_residual",
            f"{residual} / (n + 1) + {double(beta)} * {name}_direction AS {name}_direction",
        ]
    return state.select(*_LEVEL_KEYS, "n", *map(expr, columns))


def _solve(cells: DataFrame, factors: Sequence[str]) -> DataFrame:
    state = checkpoint_and_measure(
        _sum_cells(_explode_factors(cells, factors), *_LEVEL_KEYS).select(
            *_LEVEL_KEYS,
            "n",
            *per_population(lambda name: double(0)),
            *per_population(lambda name: name, "_residual"),
            *per_population(lambda name: f"{name} / (n + 1)", "_direction"),
        )
    )
    errors = []
    for _ in range(_MAX_PASSES):
        state_with_matvec = _with_gradient(state, cells, factors)
        errors.append(
            max(state_with_matvec.figures[f"{name}_error"] for name in POPULATIONS)
        )
        if errors[-1] <= _CONVERGENCE_TOLERANCE * errors[0]:
            return state_with_matvec.rows.select(*_LEVEL_KEYS, "n", *POPULATIONS)
        state = _conjugate_gradient_step(state_with_matvec)
    raise ArithmeticError(f"The effects did not converge in {_MAX_PASSES} passes.")


def adjusted_means(percentages: DataFrame, factors: Sequence[str]) -> DataFrame:
    """Return the row count ``n`` and ``adjusted_mean`` (overall mean plus effect) per population, factor and level.

    ``factors`` must name string columns without nulls.
    """
    sums, means = checkpoint_with_metrics(
        _sum_cells(percentages.withColumn("n", lit(1)), *factors),
        **{name: f"coalesce(sum({name}) / sum(n), 0)" for name in POPULATIONS},
    )
    cells = sums.select(
        *factors,
        "n",
        *per_population(lambda name: f"{name} - n * {double(means[name])}"),
    )
    effects = _solve(cells, factors)
    unpivoted = stack_populations(
        effects,
        [*_LEVEL_KEYS, "n"],
        lambda name: {"adjusted_mean": f"{name} + {double(means[name])}"},
    )
    return unpivoted.select("population", *_LEVEL_KEYS, "n", "adjusted_mean")
