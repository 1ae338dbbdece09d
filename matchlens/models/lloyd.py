"""K-means solvers for two cases that MLlib's ``KMeans`` does not support: custom initial centres and per-group models."""

from dataclasses import dataclass

import numpy as np

# Squared distances below this are treated as floating-point error from averaging identical points.
SQUARED_DISTANCE_EPSILON = 1e-24

# The current centres and the number of completed iterations.
LloydState = tuple[np.ndarray, int]


def _assign_points(
    points: np.ndarray, centres: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sum and count of points per cluster, and each point's squared distance to its nearest centre."""
    distances = np.column_stack(
        [((points - centre) ** 2).sum(axis=1) for centre in centres]
    )
    membership = distances.argmin(axis=1) == np.arange(len(centres))[:, None]
    return membership @ points, membership.sum(axis=1), distances.min(axis=1)


@dataclass(frozen=True)
class LloydSolver:
    """Lloyd's algorithm from initial ``centres``, for at most ``iterations`` steps. Empty clusters keep their centre."""

    centres: np.ndarray
    iterations: int

    def start(self) -> LloydState:
        return self.centres, 0

    def summarise(self, state: LloydState, rows: np.ndarray) -> np.ndarray:
        sums, counts, _ = _assign_points(rows, state[0])
        return np.column_stack([sums, counts])

    def merge(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return left + right

    def advance(
        self, state: LloydState, summary: np.ndarray
    ) -> tuple[LloydState, np.ndarray | None]:
        centres, iteration = state
        sums, counts = summary[:, :-1], summary[:, -1:]
        new_centres = np.where(counts > 0, sums / np.maximum(counts, 1), centres)
        finished = iteration + 1 >= self.iterations or np.array_equal(
            new_centres, centres
        )
        return (new_centres, iteration + 1), (new_centres if finished else None)


# The sum and count of points per cluster, then the highest sampling priority and its candidate centre.
KMeansPlusPlusSummary = tuple[np.ndarray, np.ndarray, float, np.ndarray]


@dataclass(frozen=True)
class KMeansPlusPlusSolver:
    """K-means with k-means++ initialisation (Arthur and Vassilvitskii, 2007), for at most ``iterations`` steps.

    Each row holds a point followed by its own ``k`` uniform random values. A point's sampling priority is
    its squared distance divided by an exponential variate. Taking the highest priority samples a new centre
    in proportion to squared distance, regardless of partitioning. Centres of empty clusters are replaced.
    """

    k: int
    iterations: int

    def start(self) -> LloydState:
        return np.empty((0, 0)), 0

    def summarise(self, state: LloydState, rows: np.ndarray) -> KMeansPlusPlusSummary:
        centres, points = state[0], rows[:, : -self.k]
        if len(centres):
            sums, counts, distances = _assign_points(points, centres)
        else:
            sums = points[:0]
            counts = np.zeros(0)
            distances = np.ones(len(points))
        random_values = rows[:, min(len(centres), self.k - 1) - self.k]
        priorities = np.where(
            distances > SQUARED_DISTANCE_EPSILON,
            distances / -np.log(random_values),
            0.0,
        )
        return sums, counts, priorities.max(), points[priorities.argmax()]

    def merge(
        self, left: KMeansPlusPlusSummary, right: KMeansPlusPlusSummary
    ) -> KMeansPlusPlusSummary:
        best = max(left, right, key=lambda summary: summary[2])
        return left[0] + right[0], left[1] + right[1], best[2], best[3]

    def advance(
        self, state: LloydState, summary: KMeansPlusPlusSummary
    ) -> tuple[LloydState, np.ndarray | None]:
        centres, iteration = state
        sums, counts, priority, candidate = summary
        non_empty = counts > 0
        centres = centres[non_empty].reshape(-1, len(candidate))
        if len(centres) < self.k and priority > 0:
            return (np.vstack([centres, candidate]), iteration), None
        means = sums[non_empty] / counts[non_empty, None]
        if (
            iteration >= self.iterations
            or ((means - centres) ** 2).sum() <= SQUARED_DISTANCE_EPSILON
        ):
            return (centres, iteration), centres
        return (means, iteration + 1), None
