"""Logistic regression for the small, bounded training sets used by this package's classifiers."""

import numpy as np


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(logits / 2)


def _coordinate_descent(
    hessian: np.ndarray,
    linear_term: np.ndarray,
    initial_weights: np.ndarray,
    l1_penalties: np.ndarray,
) -> np.ndarray:
    """Minimize ``b' hessian b / 2 - linear_term' b + l1_penalties' |b|`` by cyclic coordinate descent."""
    weights = initial_weights.copy()
    for _ in range(200):
        previous_weights = weights.copy()
        for i, row in enumerate(hessian):
            partial_residual = linear_term[i] - row @ weights + row[i] * weights[i]
            weights[i] = (
                np.copysign(
                    max(abs(partial_residual) - l1_penalties[i], 0), partial_residual
                )
                / row[i]
            )
        if np.abs(weights - previous_weights).max() < 1e-4:
            break
    return weights


def fit_logistic(
    features: np.ndarray,
    targets: np.ndarray,
    sample_counts: np.ndarray | None = None,
    lasso: float = 0.0,
    ridge: float = 1e-6,
) -> tuple[float, np.ndarray]:
    """Return the intercept and weights that minimize the regularized mean log loss, using proximal Newton steps.

    ``targets`` may be probabilities, and ``sample_counts`` are frequency weights. The intercept has no lasso penalty.
    """
    design_matrix = np.column_stack((np.ones(len(features)), features))
    sample_weights = (
        np.ones(len(design_matrix)) if sample_counts is None else sample_counts
    )
    sample_weights = sample_weights / max(sample_weights.sum(), 1)
    l1_penalties = np.r_[0, np.full(features.shape[1], lasso)]

    def compute_loss(weights: np.ndarray) -> float:
        logits = design_matrix @ weights
        log_loss = sample_weights @ (np.logaddexp(0, logits) - targets * logits)
        return log_loss + l1_penalties @ np.abs(weights) + ridge * weights @ weights / 2

    weights = np.zeros(design_matrix.shape[1])
    for _ in range(50):
        probabilities = sigmoid(design_matrix @ weights)
        hessian = (
            design_matrix.T * (sample_weights * probabilities * (1 - probabilities))
        ) @ design_matrix + ridge * np.eye(len(weights))
        linear_term = (
            hessian @ weights
            - design_matrix.T @ (sample_weights * (probabilities - targets))
            - ridge * weights
        )
        newton_weights = (
            _coordinate_descent(hessian, linear_term, weights, l1_penalties)
            if lasso
            else np.linalg.solve(hessian, linear_term)
        )
        best_weights = min(
            (
                weights + (newton_weights - weights) / 2**halvings
                for halvings in range(6)
            ),
            key=compute_loss,
        )
        if compute_loss(weights) - compute_loss(best_weights) < 1e-7:
            break
        weights = best_weights
    return float(weights[0]), weights[1:]
