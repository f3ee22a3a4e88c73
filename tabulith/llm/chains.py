"""Classifier chains (Read et al., 2011) of logistic regression models, fitted on a bounded sample."""

from collections.abc import Callable
from dataclasses import dataclass, replace

import numpy as np

_MAX_ITERATIONS = 200
_LBFGS_HISTORY_SIZE = 10
_TOLERANCE = 1e-6


@dataclass(frozen=True)
class CooMatrix:
    """A sparse matrix in coordinate (COO) format: the row, column and value of each stored entry."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Return the matrix-vector product ``A @ weights``."""
        return np.bincount(
            self.rows, self.values * weights[self.columns], minlength=self.shape[0]
        )

    def transposed_times(self, weights: np.ndarray) -> np.ndarray:
        """Return the transposed matrix-vector product ``A.T @ weights``."""
        return np.bincount(
            self.columns, self.values * weights[self.rows], minlength=self.shape[1]
        )


def fit_chain(
    features: CooMatrix,
    labels: np.ndarray,
    scales: np.ndarray,
    folds: np.ndarray,
    penalty: float,
) -> list[np.ndarray]:
    """Fit one weight vector per column of ``labels``, over the features, the intercept and all earlier probabilities.

    Each classifier is trained on the *out-of-fold* probabilities of the preceding ones. In-sample
    probabilities would be overly optimistic, causing it to rely on them too heavily for unseen texts.
    Labels are 0, 1 or NaN for missing. ``scales[c]`` is the prior scale of each feature's weight in
    classifier ``c``.
    """
    chain_weights = []
    chain_features = np.ones((len(labels), 1))
    for target, scale in zip(labels.T, scales):
        chain_weights.append(
            _fit_logistic_regression(features, chain_features, target, scale, penalty)
        )
        if len(chain_weights) < len(scales):
            oof_probs = np.zeros(len(labels))
            for fold in np.unique(folds):
                weights = _fit_logistic_regression(
                    features,
                    chain_features,
                    np.where(folds == fold, np.nan, target),
                    scale,
                    penalty,
                )
                oof_probs[folds == fold] = _sigmoid(
                    _compute_logits(features, chain_features, weights)
                )[folds == fold]
            chain_features = np.column_stack([chain_features, oof_probs])
    return chain_weights


def predict_chain(features: CooMatrix, chain_weights: list[np.ndarray]) -> np.ndarray:
    """Predict each row's category probabilities, feeding every classifier the outputs of the preceding ones."""
    chain_features = np.ones((features.shape[0], 1))
    for weights in chain_weights:
        chain_features = np.column_stack(
            [
                chain_features,
                _sigmoid(_compute_logits(features, chain_features, weights)),
            ]
        )
    return chain_features[:, 1:]


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _compute_logits(
    features: CooMatrix, chain_features: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    return (
        features.times(weights[: features.shape[1]])
        + chain_features @ weights[features.shape[1] :]
    )


def _fit_logistic_regression(
    features: CooMatrix,
    chain_features: np.ndarray,
    target: np.ndarray,
    scale: np.ndarray,
    penalty: float,
) -> np.ndarray:
    """Fit an L2-regularised logistic regression on the labelled rows; the model is constant if a class is missing."""
    is_labelled = ~np.isnan(target)
    is_positive = target == 1
    prior_std = np.concatenate([scale, np.ones(chain_features.shape[1])]) / np.sqrt(
        penalty
    )
    if not 0 < is_positive.sum() < is_labelled.sum():
        constant_weights = np.zeros(len(prior_std))
        constant_weights[len(scale)] = np.inf if is_positive.any() else -np.inf
        return constant_weights

    # Precondition each weight by its approximate curvature, so rare and common features converge at similar rates.
    sum_squares = replace(features, values=features.values**2).transposed_times(
        is_labelled
    )
    curvature = 1 + prior_std**2 * np.concatenate(
        [sum_squares, is_labelled @ chain_features**2]
    ) * np.var(is_positive[is_labelled])
    preconditioner = prior_std / np.sqrt(curvature)

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        logits = _compute_logits(features, chain_features, params * preconditioner)
        l2_gradient = params / curvature
        residuals = is_labelled * (_sigmoid(logits) - is_positive)
        gradient = (
            np.concatenate(
                [features.transposed_times(residuals), residuals @ chain_features]
            )
            * preconditioner
        )
        return (
            is_labelled @ (np.logaddexp(0, logits) - is_positive * logits)
            + params @ l2_gradient / 2,
            gradient + l2_gradient,
        )

    return _minimise_lbfgs(objective, np.zeros(len(prior_std))) * preconditioner


def _minimise_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]], params: np.ndarray
) -> np.ndarray:
    """Minimise a strictly convex objective using L-BFGS with a backtracking line search."""
    (loss, gradient), history = objective(params), []
    for _ in range(_MAX_ITERATIONS):
        direction, alphas = -gradient, []
        for step, grad_diff in reversed(history):
            alphas.append(step @ direction / (step @ grad_diff))
            direction -= alphas[-1] * grad_diff
        if history:
            direction *= np.dot(*history[-1]) / np.sum(history[-1][1] ** 2)
        else:
            direction /= 1 + np.linalg.norm(gradient)
        for (step, grad_diff), alpha in zip(history, reversed(alphas)):
            direction += (alpha - grad_diff @ direction / (step @ grad_diff)) * step
        while (trial := objective(params + direction))[
            0
        ] > loss + 1e-4 * gradient @ direction:
            direction /= 2
        params = params + direction
        if loss - trial[0] <= _TOLERANCE * loss:
            break
        history = [
            *history[1 - _LBFGS_HISTORY_SIZE :],
            (direction, trial[1] - gradient),
        ]
        loss, gradient = trial
    return params
