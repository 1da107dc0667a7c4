"""Fit multiple L2-regularised logistic regression models on one dataset using Newton's method.

With few features, a single aggregation computes the loss, gradient and Hessian for a batch of
models, which converges in about seven passes. MLlib's solver needs about twenty passes per
model, which is expensive for cross-validation and backtesting.
"""

import json
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, from_json, inline, lit

MODELS_PER_PASS = 32
MAX_PASSES = 200
# Convergence is quadratic, so the remaining error is roughly the square of the final step size.
STEP_TOLERANCE = 1e-5

_LOSS_NOISE = 1e-9
_TRIALS = "array<struct<model: int, before: int, without: int, class_weights: array<double>, beta: array<double>>>"


@dataclass(frozen=True)
class TrainingSplit:
    """Selects a model's training rows: those where ``part < before`` and ``part != without``."""

    before: int = 2**31 - 1
    without: int = 2**31 - 1


@dataclass(frozen=True)
class LogisticProblem:
    """A model's training split, class weights for labels 0 and 1, and per-feature means and scales."""

    parts: TrainingSplit
    class_weights: tuple[float, float]
    means: tuple[float, ...]
    scales: tuple[float, ...]

    @property
    def unscaling(self) -> np.ndarray:
        """Return the matrix that converts standardised coefficients to the original feature scale."""
        matrix = np.diag(1 / np.append(self.scales, 1))
        matrix[-1, :-1] = -np.divide(self.means, self.scales)
        return matrix


def fit_logistic(
    train_df: DataFrame,
    features: Sequence[str],
    problems: Sequence[LogisticProblem],
    penalty: float,
) -> np.ndarray:
    """Minimise each model's weighted log loss plus ``penalty / 2`` times its sum of squared coefficients.

    ``train_df`` must have the unscaled ``features``, a 0/1 ``label`` and an integer ``part``. Returns one row
    per problem: the standardised coefficients followed by the unpenalised intercept. Each batch is
    warm-started from the last model of the previous batch, and converged models are skipped in later passes.
    """
    coefficients = np.zeros((1, len(features) + 1))
    for offset in range(0, len(problems), MODELS_PER_PASS):
        batch = problems[offset : offset + MODELS_PER_PASS]
        coefficients = np.vstack(
            [
                coefficients,
                _fit_model_batch(train_df, features, batch, penalty, coefficients[-1]),
            ]
        )
    return coefficients[1:]


def _fit_model_batch(
    train_df: DataFrame,
    features: Sequence[str],
    problems: Sequence[LogisticProblem],
    penalty: float,
    initial: np.ndarray,
) -> np.ndarray:
    ridge = np.array([penalty] * len(features) + [0.0])
    best = np.tile(initial, (len(problems), 1))
    step = np.zeros((len(problems), len(ridge)))
    best_loss, active = np.full(len(problems), np.inf), np.arange(len(problems))
    for _ in range(MAX_PASSES):
        trial = (best + step)[active]
        loss, gradient, hessian = _compute_loss_and_derivatives(
            train_df, features, [problems[model] for model in active], trial
        )
        loss += trial**2 @ ridge / 2
        newton_step = -np.linalg.solve(
            hessian + np.diag(ridge), (gradient + trial * ridge)[..., None]
        )[..., 0]
        # Backtracking line search: if the loss increases, retry with half the step size.
        improved = loss <= best_loss[active] * (1 + _LOSS_NOISE)
        best[active[improved]], best_loss[active[improved]] = (
            trial[improved],
            loss[improved],
        )
        step[active] = np.where(improved[:, None], newton_step, step[active] / 2)
        if not (
            active := np.flatnonzero(np.abs(step).max(axis=1) >= STEP_TOLERANCE)
        ).size:
            return best + step
    raise ArithmeticError(
        f"Logistic regression did not converge in {MAX_PASSES} passes"
    )


def _compute_loss_and_derivatives(
    train_df: DataFrame,
    features: Sequence[str],
    problems: Sequence[LogisticProblem],
    coefficients: np.ndarray,
) -> tuple[np.ndarray, ...]:
    """Compute each model's weighted log loss, gradient and Hessian at ``coefficients`` in a single pass."""
    unscaling = np.array([problem.unscaling for problem in problems])
    trials = [
        vars(problem.parts)
        | {
            "model": model,
            "class_weights": problem.class_weights,
            "beta": beta.tolist(),
        }
        for model, (problem, beta) in enumerate(
            zip(problems, np.einsum("mij,mj->mi", unscaling, coefficients))
        )
    ]
    terms = [*features, "1"]
    gradient_exprs = (f"sum(weight * (p - label) * {a})" for a in terms)
    hessian_exprs = (
        f"sum(weight * p * (1 - p) * {a} * {b})"
        for a, b in combinations_with_replacement(terms, 2)
    )
    # A single JSON literal keeps the trial values out of the generated code, so all passes can reuse that code.
    sums_df = (
        train_df.select("*", inline(from_json(lit(json.dumps(trials)), _TRIALS)))
        .where("part < before AND part != without")
        .selectExpr(
            "*",
            " + ".join(f"beta[{index}] * {term}" for index, term in enumerate(terms))
            + " AS margin",
        )
        .selectExpr(
            "*", "1 / (1 + exp(-margin)) AS p", "class_weights[label] AS weight"
        )
        .groupBy("model")
        .agg(
            expr(
                "sum(weight * (greatest(margin, 0) + log1p(exp(-abs(margin))) - label * margin))"
            ),
            expr(f"array({', '.join(gradient_exprs)})"),
            expr(f"array({', '.join(hessian_exprs)})"),
        )
    )
    _, loss, gradient, upper_triangle = map(
        np.array, zip(*sorted(sums_df.collect()), strict=True)
    )
    hessian = np.empty_like(unscaling)
    row_idx, col_idx = np.triu_indices(len(terms))
    hessian[:, row_idx, col_idx] = hessian[:, col_idx, row_idx] = upper_triangle
    return (
        loss,
        np.einsum("mi,mij->mj", gradient, unscaling),
        unscaling.transpose(0, 2, 1) @ hessian @ unscaling,
    )
