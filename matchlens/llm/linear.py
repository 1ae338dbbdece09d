"""Binary logistic regression for the size-limited training samples of the document classifiers."""

from collections.abc import Callable
from dataclasses import dataclass
from typing import Self

import numpy as np

MAX_NEWTON_STEPS = 50
GRADIENT_TOLERANCE = 1e-3


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities."""
    return 0.5 + 0.5 * np.tanh(0.5 * margins)


@dataclass(frozen=True)
class SparseMatrix:
    """A sparse matrix in coordinate (COO) format that supports matrix-vector multiplication with ``@``."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    def transpose(self) -> Self:
        return type(self)(self.columns, self.rows, self.values, self.shape[::-1])

    def __matmul__(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, self.values * vector[self.columns], self.shape[0])

    def with_column(self, values: np.ndarray) -> Self:
        """Return a new matrix with ``values`` appended as the last column."""
        num_rows, num_cols = self.shape
        rows = np.append(self.rows, np.arange(num_rows))
        columns = np.append(self.columns, np.full(num_rows, num_cols))
        return type(self)(
            rows, columns, np.append(self.values, values), (num_rows, num_cols + 1)
        )


def _solve_conjugate_gradient(
    matvec: Callable[[np.ndarray], np.ndarray], rhs: np.ndarray
) -> np.ndarray:
    """Approximately solve ``A @ x = rhs`` for a positive definite ``A``, where ``matvec(x)`` computes ``A @ x``."""
    solution = np.zeros_like(rhs)
    residual = rhs
    direction = rhs
    for _ in range(len(rhs)):
        product = matvec(direction)
        residual_sq_norm = residual @ residual
        step_size = residual_sq_norm / (direction @ product)
        solution = solution + step_size * direction
        residual = residual - step_size * product
        if residual @ residual < 0.01 * (rhs @ rhs):
            break
        direction = residual + (residual @ residual) / residual_sq_norm * direction
    return solution


@dataclass(frozen=True)
class LinearClassifier:
    """A logistic regression model. ``coefficients`` holds one value per feature, followed by the intercept."""

    coefficients: np.ndarray

    @classmethod
    def fit(
        cls,
        features: np.ndarray | SparseMatrix,
        targets: np.ndarray,
        penalty: float,
        weights: np.ndarray | float = 1.0,
    ) -> Self:
        """Minimise the weighted log loss plus an L2 ``penalty`` using the truncated Newton method.

        The intercept is also regularised, so single-class data has a finite solution and an empty training set
        gives a probability of 0.5.
        """

        def compute_loss(model: Self) -> float:
            margins = model.margins(features)
            log_loss = np.sum(weights * (np.logaddexp(0, margins) - targets * margins))
            return log_loss + penalty / 2 * model.coefficients @ model.coefficients

        def backpropagate(
            margin_grads: np.ndarray, coefficients: np.ndarray
        ) -> np.ndarray:
            return (
                np.append(features.transpose() @ margin_grads, margin_grads.sum())
                + penalty * coefficients
            )

        def compute_newton_step(probs: np.ndarray, gradient: np.ndarray) -> np.ndarray:
            curvature = weights * probs * (1 - probs)
            return _solve_conjugate_gradient(
                lambda v: backpropagate(curvature * cls(v).margins(features), v),
                gradient,
            )

        model = cls(np.zeros(features.shape[1] + 1))
        for _ in range(MAX_NEWTON_STEPS):
            probs = model.probabilities(features)
            gradient = backpropagate(weights * (probs - targets), model.coefficients)
            if np.abs(gradient).max() < GRADIENT_TOLERANCE:
                break
            step = compute_newton_step(probs, gradient)
            current_loss = compute_loss(model)
            while compute_loss(cls(model.coefficients - step)) > current_loss:
                step = step / 2
            model = cls(model.coefficients - step)
        return model

    def margins(self, features: np.ndarray | SparseMatrix) -> np.ndarray:
        """Return the log odds of class 1 for each row."""
        return features @ self.coefficients[:-1] + self.coefficients[-1]

    def probabilities(self, features: np.ndarray | SparseMatrix) -> np.ndarray:
        """Return the probability of class 1 for each row."""
        return sigmoid(self.margins(features))
