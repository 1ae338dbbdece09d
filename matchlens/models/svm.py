"""A support vector classifier with a Gaussian (RBF) kernel, approximated so that it trains in linear time.

The decision function is a sum of kernels centred on a few hundred landmark rows (the Nystroem method;
Williams and Seeger, 2001). It is fitted to all rows in the primal, using a hinge loss with progressively
less smoothing (after Chapelle, 2007). Kernel values are recomputed on each pass rather than stored.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.types import DoubleType, StructField, StructType

from matchlens.functions.hashing import hash_uniform
from matchlens.models.iterative import fit_solvers, pack_row_blocks, to_matrix
from matchlens.models.newton import Derivatives, Newton, softplus_loss
from matchlens.schema import FEATURE_COLUMNS, MATCH_KEY

GAMMA = 1 / len(FEATURE_COLUMNS)
NUM_LANDMARKS = 300
OVERSAMPLING_FACTOR = 20
SEED = 42
# Hinge loss smoothing for each stage of the fit. Each stage is warm-started from the previous weights.
SMOOTHING_SCHEDULE = (0.4, 0.12)
STAGE_TOLERANCE = 0.5
# Kernel eigenvalues below this fraction of the largest are discarded as numerical noise.
MIN_EIGENVALUE = 1e-10
# The intercept is effectively unregularised; a tiny penalty keeps it finite when only one class is present.
INTERCEPT_PENALTY = 1e-4


def _sample_landmarks(train: DataFrame, num_landmarks: int, seed: int) -> np.ndarray:
    """Return the features of the ``num_landmarks`` rows with the lowest seeded hash, pre-filtering to keep the sort small."""
    sample_key = hash_uniform(lit(seed), *MATCH_KEY)
    candidates = train.filter(
        sample_key * train.count() < OVERSAMPLING_FACTOR * num_landmarks
    )
    return to_matrix(
        candidates.orderBy(sample_key, *MATCH_KEY).limit(num_landmarks).toArrow(),
        FEATURE_COLUMNS,
    )


def _compute_kernel_features(
    points: np.ndarray, landmarks: np.ndarray, gamma: float
) -> np.ndarray:
    """Return the kernel matrix between points and landmarks, with a trailing column of ones for the intercept."""
    left = np.column_stack([points, (points**2).sum(axis=1), np.ones(len(points))])
    right = -gamma * np.column_stack(
        [-2 * landmarks, np.ones(len(landmarks)), (landmarks**2).sum(axis=1)]
    )
    exponents = left @ np.pad(right, [(0, 1), (0, 0)]).T
    return np.exp(exponents, out=exponents)


def _orthonormal_basis(landmarks: np.ndarray, gamma: float) -> np.ndarray:
    """Return the matrix mapping weights, whose L2 norm is the RKHS norm, to landmark coefficients and the intercept."""
    eigenvalues, eigenvectors = np.linalg.eigh(
        _compute_kernel_features(landmarks, landmarks, gamma)[:, :-1]
    )
    above_cutoff = eigenvalues > MIN_EIGENVALUE * eigenvalues.max()
    basis = np.pad(
        eigenvectors[:, above_cutoff] / np.sqrt(eigenvalues[above_cutoff]), (0, 1)
    )
    basis[-1, -1] = 1.0
    return basis


@dataclass(frozen=True)
class KernelSvm:
    """A fitted kernel SVM. ``coefficients`` holds one value per landmark, followed by the intercept."""

    landmarks: np.ndarray
    coefficients: np.ndarray
    gamma: float

    @classmethod
    def fit(
        cls,
        train: DataFrame,
        c: float = 1.0,
        gamma: float = GAMMA,
        num_landmarks: int = NUM_LANDMARKS,
        seed: int = SEED,
    ) -> Self:
        """Fit the soft-margin classifier to all of ``train``, using ``num_landmarks`` rows sampled with ``seed``."""
        landmarks = _sample_landmarks(train, num_landmarks, seed)
        if not len(landmarks):
            return cls(landmarks, np.zeros(1), gamma)
        basis = _orthonormal_basis(landmarks, gamma)

        def compute_loss(
            rows: np.ndarray, weights: np.ndarray, smoothing: float
        ) -> Derivatives:
            kernel_features = _compute_kernel_features(rows[:, :-1], landmarks, gamma)
            loss, gradient, hessian = softplus_loss(
                kernel_features, rows[:, -1], basis @ weights, 1.0, smoothing
            )
            return loss, basis.T @ gradient, basis.T @ hessian @ basis

        blocks = pack_row_blocks(train.select(*FEATURE_COLUMNS, "label"))
        weights = np.zeros(basis.shape[1])
        penalty = np.append(np.full(len(weights) - 1, 1 / c), INTERCEPT_PENALTY)
        for smoothing in SMOOTHING_SCHEDULE:
            solver = Newton(
                partial(compute_loss, smoothing=smoothing),
                penalty,
                weights,
                STAGE_TOLERANCE,
            )
            [weights] = fit_solvers(blocks, [solver])
        return cls(landmarks, basis @ weights, gamma)

    def transform(self, df: DataFrame) -> DataFrame:
        """Add the decision value ``margin`` and the 0/1 ``prediction``."""
        landmarks = self.landmarks
        coefficients = self.coefficients
        gamma = self.gamma

        def score_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                margins = (
                    _compute_kernel_features(
                        to_matrix(batch, FEATURE_COLUMNS), landmarks, gamma
                    )
                    @ coefficients
                )
                yield batch.append_column("margin", pa.array(margins))

        scored = df.mapInArrow(
            score_batches, StructType([*df.schema, StructField("margin", DoubleType())])
        )
        # Round so identical rows score the same: a matrix product's low-order bits depend on row position in the batch.
        rounded = scored.withColumn("margin", F.round("margin", 7))
        return rounded.withColumn("prediction", (col("margin") > 0).cast("int"))
