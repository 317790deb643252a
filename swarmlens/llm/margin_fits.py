"""Linear support vector machine training and Platt scaling of its margins, for samples of bounded size."""

from collections.abc import Callable

import numpy as np

_ROWS_PER_BATCH = 1024


def fit_svm(
    features: np.ndarray, is_positive: np.ndarray, penalty: float
) -> tuple[np.ndarray, float]:
    """Fit weights and bias with squared hinge loss, using the finite Newton method of Keerthi and DeCoste."""
    labels = np.where(is_positive, 1, -1)

    def hinge_losses(weights: np.ndarray) -> np.ndarray:
        return np.maximum(
            1 - labels * (features @ weights[:-1].astype(features.dtype) + weights[-1]),
            0,
        )

    def loss(weights: np.ndarray) -> float:
        return weights @ weights + penalty * np.sum(hinge_losses(weights) ** 2)

    def newton_step(weights: np.ndarray) -> np.ndarray:
        hessian = np.eye(len(weights)) / penalty
        rhs = np.zeros(len(weights))
        support_indices = np.flatnonzero(hinge_losses(weights) > 0)
        for batch_indices in np.array_split(
            support_indices, len(support_indices) // _ROWS_PER_BATCH + 1
        ):
            batch = np.column_stack(
                [features[batch_indices], np.ones(len(batch_indices))]
            )
            hessian += batch.T @ batch
            rhs += labels[batch_indices] @ batch
        return np.linalg.solve(hessian, rhs) - weights

    weights = _descend(loss, newton_step, features.shape[1] + 1)
    return weights[:-1], float(weights[-1])


def fit_platt(margins: np.ndarray, is_positive: np.ndarray) -> tuple[float, float]:
    """Fit the Platt scaling slope and intercept. Smoothed targets keep both finite on separable data."""
    targets = np.where(
        is_positive, 1 - 1 / (is_positive.sum() + 2), 1 / ((~is_positive).sum() + 2)
    )
    inputs = np.column_stack([margins, np.ones(len(margins))])

    def loss(weights: np.ndarray) -> float:
        return np.sum(np.logaddexp(0, inputs @ weights) - targets * (inputs @ weights))

    def newton_step(weights: np.ndarray) -> np.ndarray:
        probabilities = sigmoid(inputs @ weights)
        hessian = (
            inputs.T * probabilities * (1 - probabilities)
        ) @ inputs + 1e-9 * np.eye(2)
        return np.linalg.solve(hessian, (targets - probabilities) @ inputs)

    slope, intercept = _descend(loss, newton_step, 2)
    return float(slope), float(intercept)


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2


def _descend(
    loss_fn: Callable[[np.ndarray], float],
    step_fn: Callable[[np.ndarray], np.ndarray],
    n_weights: int,
) -> np.ndarray:
    """Minimize the loss from zero weights until convergence, halving any step that would increase it."""
    weights = np.zeros(n_weights)
    previous_loss = np.inf
    while (current_loss := loss_fn(weights)) < previous_loss * (1 - 1e-7):
        step = step_fn(weights)
        while loss_fn(weights + step) > current_loss:
            step /= 2
        weights = weights + step
        previous_loss = current_loss
    return weights
