"""Logistic regression on a bounded-size feature matrix, with Platt calibration of its margins."""

import numpy as np


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margins))


def compute_margins(features: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Compute the log-odds of each row. The last element of ``weights`` is the intercept."""
    return features @ weights[:-1].astype(features.dtype) + weights[-1]


def fit_logistic(
    features: np.ndarray,
    targets: np.ndarray,
    penalty: float,
    init_weights: np.ndarray | None = None,
) -> np.ndarray:
    """Minimize log loss plus ``penalty / 2`` times the squared weights, using Newton's method."""
    ridge = np.append(np.full(features.shape[1], penalty), 1e-3)

    def compute_loss(weights: np.ndarray) -> float:
        margins = compute_margins(features, weights)
        return (
            np.logaddexp(0, margins) - targets * margins
        ).sum() + ridge @ weights**2 / 2

    weights = np.zeros(len(ridge)) if init_weights is None else init_weights
    while True:
        gradient = ridge * weights
        hessian = np.diag(ridge)
        for start in range(0, len(targets), 4096):
            batch = features[start : start + 4096]
            probabilities = sigmoid(compute_margins(batch, weights))
            batch = np.column_stack([batch, np.ones(len(batch))])
            gradient += (probabilities - targets[start : start + 4096]) @ batch
            batch *= np.sqrt(probabilities * (1 - probabilities))[:, None]
            hessian += batch.T @ batch
        step = np.linalg.solve(hessian, gradient)
        current_loss = compute_loss(weights)
        while gradient @ step > 1e-3 and compute_loss(weights - step) >= current_loss:
            step /= 2
        if gradient @ step <= 1e-3:
            return weights - step
        weights = weights - step


def calibrate(margins: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit weights that map held-out margins (one column per classifier) to calibrated log-odds.

    Targets are smoothed away from 0 and 1, following Platt (1999), to avoid overconfidence on small
    samples that happen to be separable.
    """
    n_pos, n_neg = labels.sum(), (1 - labels).sum()
    return fit_logistic(
        margins, np.where(labels, (n_pos + 1) / (n_pos + 2), 1 / (n_neg + 2)), 0.1
    )
