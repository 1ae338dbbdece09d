"""Encoding of the training table as numeric features for classifiers."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Self

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit, struct, var_pop

from matchlens.functions.scaling import min_max_scale, z_score
from matchlens.schema import INDICATORS, MATCH_KEY, RATE_COLUMNS


@dataclass(frozen=True)
class FeatureEncoder:
    """Standardises rates to z-scores and one-hot encodes form letters, without dropping a category.

    ``scaling`` maps each rate to its mean and population standard deviation; ``indicators`` maps each
    indicator to its form column and letter.
    """

    scaling: Mapping[str, tuple[float, float]]
    indicators: Mapping[str, tuple[str, str]] = field(
        default_factory=lambda: dict(INDICATORS)
    )

    @classmethod
    def fit(cls, training: DataFrame) -> Self:
        """Compute the means and standard deviations over all of ``training``."""
        return cls.from_moments(training.agg(*rate_moments()).collect())

    @classmethod
    def from_moments(cls, moments: list[Row]) -> Self:
        """Build an encoder by pooling the ``rate_moments`` of disjoint subsets of a table."""
        return cls(
            {
                name: _pool_moments([row[name] for row in moments if row[name].size])
                for name in RATE_COLUMNS
            }
        )

    def features(self) -> list[Column]:
        """Return the encoded feature columns in design matrix order."""
        z_scores = [
            z_score(col(name), *mean_std).alias(name)
            for name, mean_std in self.scaling.items()
        ]
        one_hot = [
            (col(form_col) == letter).cast("int").alias(name)
            for name, (form_col, letter) in self.indicators.items()
        ]
        return z_scores + one_hot

    def design_matrix(self, training: DataFrame) -> DataFrame:
        """Select the match key, the encoded features and ``label``."""
        return training.select(*MATCH_KEY, *self.features(), label())


def label() -> Column:
    """Return the ``label`` column: 1 for a home win and 0 otherwise, regardless of class frequency."""
    return (col("ftr") == "H").cast("int").alias("label")


def rate_moments() -> list[Column]:
    """Return one aggregate expression per rate: a struct of its count, mean, variance, minimum and maximum."""
    agg_fns = {
        "size": F.count,
        "mean": avg,
        "variance": var_pop,
        "low": F.min,
        "high": F.max,
    }
    return [
        struct(*(agg_fn(rate).alias(name) for name, agg_fn in agg_fns.items())).alias(
            rate
        )
        for rate in RATE_COLUMNS
    ]


def _pool_moments(moments: list[Row]) -> tuple[float, float]:
    if not moments:
        return 0.0, 0.0
    count = sum(row.size for row in moments)
    mean = sum(row.size * row.mean for row in moments) / count
    # Detect constant columns by comparing min and max, since a floating-point variance may not be exactly zero.
    if min(row.low for row in moments) == max(row.high for row in moments):
        return mean, 0.0
    return (
        mean,
        (
            sum(row.size * (row.variance + (row.mean - mean) ** 2) for row in moments)
            / count
        )
        ** 0.5,
    )


def with_min_max_scaled(df: DataFrame, column: str) -> DataFrame:
    """Add ``<column>_scaled``, min-max scaled to [0, 1] over the whole table; null if the column is constant."""
    low, high = df.agg(F.min(column), F.max(column)).first()
    bounds = (lit(bound).cast("double") for bound in (low, high))
    return df.withColumn(f"{column}_scaled", min_max_scale(col(column), *bounds))
