"""Ridge logistic regression by Newton's method, fitting many models at once.

MLlib fits one model at a time and scans the data about a hundred times for each. With few features,
Newton's method needs fewer than ten passes, and all folds and penalties can share them.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from purser.operators.numeric import sum_over_blocks

# A model has converged when a full step's predicted decrease in the objective is below this.
TOLERANCE = 1e-12
MAX_PASSES = 200


class LogisticSpec(NamedTuple):
    """A model's L2 penalty and the optional fold to hold out from training."""

    penalty: float
    held_out: int = -1


def fit_logistic(
    df: DataFrame,
    label_col: str,
    fold_col: str,
    feature_cols: Sequence[str],
    specs: Sequence[LogisticSpec],
    weight_col: str | None = None,
) -> np.ndarray:
    """Fit one model per spec and return their coefficients, one row per model.

    The first feature must be the intercept, a column of ones. The objective is the mean log loss
    plus penalty / 2 times the sum of squared non-intercept coefficients. Each model's training data
    must contain both classes. `weight_col` names an optional column of frequency weights. The input
    is scanned once per iteration, with features max-abs scaled so that squaring cannot overflow.
    """
    scale = np.maximum(
        df.agg(*[F.max(F.abs(name)) for name in feature_cols]).first(), 1.0
    )
    scaled = {
        name: col(name) / max_abs for name, max_abs in zip(feature_cols, scale.tolist())
    }
    df = df.withColumns(scaled | {"_copies": col(weight_col) if weight_col else lit(1)})
    columns = ["_copies", label_col, fold_col, *feature_cols]
    penalty_factors = (np.arange(len(feature_cols)) > 0) / scale / scale
    ridge = np.outer([spec.penalty for spec in specs], penalty_factors)
    held_out = np.array([spec.held_out for spec in specs])
    best_coefs = np.zeros_like(ridge)
    step = np.zeros_like(ridge)
    best_objective = np.full(len(specs), np.inf)
    predicted_decrease = np.full(len(specs), np.inf)

    for _ in range(MAX_PASSES):
        trial_coefs = best_coefs + step
        loss, gradient, hessian = _loss_and_derivatives(
            df, columns, held_out, trial_coefs
        )
        objective = loss + (ridge * trial_coefs**2).sum(axis=1) / 2
        for model in range(len(specs)):
            if objective[model] <= best_objective[model]:
                best_coefs[model], best_objective[model] = (
                    trial_coefs[model],
                    objective[model],
                )
                penalised_gradient = gradient[model] + ridge[model] * trial_coefs[model]
                step[model] = -_solve(
                    hessian[model] + np.diag(ridge[model]), penalised_gradient
                )
                predicted_decrease[model] = -penalised_gradient @ step[model] / 2
            else:
                step[model] /= 2
                predicted_decrease[model] /= 2
        if (predicted_decrease < TOLERANCE).all():
            return best_coefs / scale
    raise RuntimeError(f"logistic regression did not converge in {MAX_PASSES} passes")


def _loss_and_derivatives(
    df: DataFrame,
    columns: Sequence[str],
    held_out: np.ndarray,
    coefficients: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Compute the mean log loss, gradient and Hessian of each model."""

    def summarise(block: np.ndarray) -> np.ndarray:
        y, x = block[:, 1], block[:, 3:]
        weights = block[:, 0] * (block[:, 2] != held_out[:, None])
        logits = coefficients @ x.T
        softplus = np.maximum(logits, 0) + np.log1p(np.exp(-np.abs(logits)))
        probability = np.exp(logits - softplus)
        outer_products = (x[:, :, None] * x[:, None, :]).reshape(len(x), -1)
        return np.column_stack(
            [
                weights.sum(axis=1),
                (weights * (softplus - y * logits)).sum(axis=1),
                (weights * (probability - y)) @ x,
                (weights * probability * (1 - probability)) @ outer_products,
            ]
        )

    num_models, dim = coefficients.shape
    sums = sum_over_blocks(df, columns, summarise).reshape(num_models, -1)
    means = sums[:, 1:] / sums[:, :1]
    return (
        means[:, 0],
        means[:, 1 : 1 + dim],
        means[:, 1 + dim :].reshape(num_models, dim, dim),
    )


def _solve(matrix: np.ndarray, vector: np.ndarray) -> np.ndarray:
    """Solve a symmetric system, scaling it to a unit diagonal because feature magnitudes differ."""
    scale = np.sqrt(np.maximum(np.diag(matrix), np.finfo(float).tiny))
    return np.linalg.lstsq(matrix / np.outer(scale, scale), vector / scale)[0] / scale
