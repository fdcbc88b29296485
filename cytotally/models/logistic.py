"""Fit several ridge logistic regressions to the same rows at once.

With a handful of terms, Newton's method needs about five passes over the rows. Each pass updates all folds and
penalties together and returns one small gradient and Hessian per model. MLlib's solver would take dozens of passes
per model.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, Row

from cytotally.functions.sql import array_of, to_aliased_columns
from cytotally.operators.joins import join_lookups
from cytotally.workspace import create_local_table

# SQL expressions over ``logit`` and a ``label`` of 0 or 1. The loss uses a numerically stable form to avoid overflow.
PROBABILITY = "1 / (1 + exp(-logit))"
LOG_LOSS = "greatest(logit, 0) - label * logit + log1p(exp(-abs(logit)))"

_MAX_PASSES = 200
# Stop after a step whose predicted relative decrease in the objective is below this tolerance.
_CONVERGENCE_TOLERANCE = 1e-10
_ROUNDING_TOLERANCE = 1e-12


class ModelSpec(NamedTuple):
    """The ridge penalty and held-out fold of a model to fit."""

    penalty: float
    held_out: int | None = None


def with_logit(rows: DataFrame, features: Sequence[str]) -> DataFrame:
    """Add a ``logit`` column using each row's ``weights``: the intercept, then one coefficient per feature."""
    terms = (
        f"weights[{index}] * {name}" for index, name in enumerate(("1", *features))
    )
    return rows.selectExpr("*", f"{' + '.join(terms)} AS logit")


class _NewtonSolver:
    """Newton's method for a single model, with step halving when the objective increases."""

    def __init__(self, penalty: float, n_features: int):
        self._ridge = np.array([0.0, *[penalty] * n_features])
        self.weights = np.zeros_like(self._ridge)
        self.converged = False
        self._best = self.weights
        self._best_objective = np.inf

    def advance(
        self, loss: float, gradient: Sequence[float], upper_hessian: Sequence[float]
    ) -> None:
        objective = loss + self._ridge @ self.weights**2 / 2
        if objective > self._best_objective * (1 + _ROUNDING_TOLERANCE):
            self.weights = (self.weights + self._best) / 2
            return
        self._best, self._best_objective = self.weights, objective
        hessian = np.zeros((len(gradient), len(gradient)))
        upper_indices = np.triu_indices(len(gradient))
        hessian[upper_indices] = hessian.T[upper_indices] = upper_hessian
        penalised_gradient = np.array(gradient) + self._ridge * self.weights
        step = np.linalg.solve(hessian + np.diag(self._ridge), penalised_gradient)
        self.weights = self.weights - step
        self.converged = penalised_gradient @ step < _CONVERGENCE_TOLERANCE * objective


class Trainer:
    """Fits models to checkpointed rows with ``features``, an integer ``fold`` and a nullable ``label``."""

    def __init__(self, rows: DataFrame, features: Sequence[str]):
        self._rows = rows.filter("label IS NOT NULL")
        self._features = features
        self._sizes = self._rows.groupBy("fold", "label").count().collect()
        self.folds = sorted({fold for fold, _, _ in self._sizes})

    def training_size(self, held_out: int | None = None) -> int:
        """Return the number of labelled rows outside the held-out fold."""
        return sum(size for fold, _, size in self._sizes if fold != held_out)

    def fit(self, specs: Sequence[ModelSpec]) -> dict[ModelSpec, list[float]]:
        """Return fitted weights for each spec whose training rows have both labels. The intercept is not penalised."""
        solvers = {
            spec: _NewtonSolver(spec.penalty, len(self._features))
            for spec in specs
            if len({label for fold, label, _ in self._sizes if fold != spec.held_out})
            == 2
        }
        for _ in range(_MAX_PASSES):
            pending = {
                spec: solver.weights
                for spec, solver in solvers.items()
                if not solver.converged
            }
            if not pending:
                return {
                    spec: solver.weights.tolist() for spec, solver in solvers.items()
                }
            for spec, sums in zip(pending, self._derivatives(pending), strict=True):
                solvers[spec].advance(sums.loss, sums.gradient, sums.upper_hessian)
        raise ArithmeticError(
            f"The logistic fit did not converge in {_MAX_PASSES} passes."
        )

    def _derivatives(self, models: Mapping[ModelSpec, np.ndarray]) -> list[Row]:
        """Aggregate each model's ``loss``, ``gradient`` and ``upper_hessian`` in one pass, preserving model order.

        The weights are joined rather than inlined as literals, so every pass reuses the same generated code.
        """
        weight_rows = [
            (fold, model_index, weights.tolist())
            for model_index, (spec, weights) in enumerate(models.items())
            for fold in self.folds
            if fold != spec.held_out
        ]
        lookup = create_local_table(
            self._rows.sparkSession,
            weight_rows,
            "fold int, model int, weights array<double>",
        )
        joined = join_lookups(self._rows, lookup, on="fold")
        scored = with_logit(joined, self._features).selectExpr(
            "*", f"{PROBABILITY} AS p"
        )
        x = ("1", *self._features)
        sums = to_aliased_columns(
            loss=f"sum({LOG_LOSS})",
            gradient=array_of(f"sum((p - label) * {term})" for term in x),
            upper_hessian=array_of(
                f"sum(p * (1 - p) * {x[i]} * {x[j]})"
                for i, j in zip(*np.triu_indices(len(x)))
            ),
        )
        return sorted(scored.groupBy("model").agg(*sums).collect())
