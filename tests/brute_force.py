"""NumPy reference implementations of the models, written from their definitions to validate the Spark versions."""

import numpy as np


def squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.array([((right - row) ** 2).sum(axis=1) for row in left]).reshape(
        len(left), len(right)
    )


def add_intercept(features: np.ndarray) -> np.ndarray:
    return np.column_stack([features, np.ones(len(features))])


def probabilities(features: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-add_intercept(features) @ weights))


def fit_logistic_weights(
    features: np.ndarray, labels: np.ndarray, c: float = 1.0
) -> np.ndarray:
    """Fit L2-regularized logistic regression, iterating with a fixed Hessian bound until the gradient vanishes."""
    design_matrix = add_intercept(features)
    inverse_hessian_bound = np.linalg.inv(
        np.eye(design_matrix.shape[1]) + c * design_matrix.T @ design_matrix / 4
    )
    weights = np.zeros(design_matrix.shape[1])
    while (
        np.abs(
            gradient := weights
            + c * design_matrix.T @ (probabilities(features, weights) - labels)
        ).max()
        > 1e-8
    ):
        weights -= inverse_hessian_bound @ gradient
    return weights


def mean_log_loss(probability: np.ndarray, labels: np.ndarray) -> float:
    return float(-np.log(np.where(labels == 1, probability, 1 - probability)).mean())


def f1_and_accuracy(predictions: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    true_positives = (predictions * labels).sum()
    denominator = predictions.sum() + labels.sum()
    return float(2 * true_positives / denominator if denominator else 0), float(
        (predictions == labels).mean()
    )


def svm_margins(
    train_features: np.ndarray,
    labels: np.ndarray,
    test_features: np.ndarray,
    gamma: float,
) -> np.ndarray:
    """Return the margins of an exact RBF-kernel SVM with C = 1, fitted by sequential minimal optimization (SMO)."""
    kernel = np.exp(-gamma * squared_distances(train_features, train_features))
    signs = 2.0 * labels - 1
    lower = np.minimum(signs, 0)
    upper = np.maximum(signs, 0)
    dual = np.zeros(len(train_features))
    residual = signs.copy()
    while True:
        i = np.where(dual < upper, residual, -np.inf).argmax()
        j = np.where(dual > lower, residual, np.inf).argmin()
        if residual[i] - residual[j] < 1e-3:
            return (
                np.exp(-gamma * squared_distances(test_features, train_features)) @ dual
                + (residual[i] + residual[j]) / 2
            )
        unclipped_step = (residual[i] - residual[j]) / max(2 - 2 * kernel[i, j], 1e-12)
        step = min(unclipped_step, upper[i] - dual[i], dual[j] - lower[j])
        dual[[i, j]] += step, -step
        residual -= step * (kernel[i] - kernel[j])


def silhouette(profiles: np.ndarray, clusters: np.ndarray) -> float | None:
    if len(set(clusters)) < 2:
        return None
    scores = []
    for distances, own_cluster in zip(
        squared_distances(profiles, profiles), clusters, strict=True
    ):
        num_other_members = (clusters == own_cluster).sum() - 1
        a = distances[clusters == own_cluster].sum() / max(num_other_members, 1)
        b = min(
            distances[clusters == cluster].mean()
            for cluster in set(clusters) - {own_cluster}
        )
        scores.append((b - a) / max(a, b) if num_other_members and a != b else 0.0)
    return float(np.mean(scores))
