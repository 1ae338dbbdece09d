"""The encoded dataset and train/test split shared by all home-win classifiers."""

from dataclasses import dataclass
from fractions import Fraction
from typing import Protocol, Self

from pyspark.sql import DataFrame

from matchlens.operators.encoding import FeatureEncoder, label
from matchlens.operators.features import training_table
from matchlens.operators.split import SPLIT_SEED, TEST_FRACTION, with_split
from matchlens.schema import MATCH_KEY, STANDARD_LEAGUE, LeagueFormat


class Classifier(Protocol):
    """Interface implemented by all home-win models."""

    @classmethod
    def fit(cls, train_df: DataFrame) -> Self:
        """Fit the model to rows of the design matrix."""

    def transform(self, df: DataFrame) -> DataFrame:
        """Add a 0/1 ``prediction`` and the model's supporting scores to rows of the design matrix."""


@dataclass(frozen=True)
class Dataset:
    """The design matrix (``rows``) with its ``split`` column, and the fitted ``encoder``, reusable on new data."""

    encoder: FeatureEncoder
    rows: DataFrame

    @classmethod
    def from_matches(
        cls, matches: DataFrame, league: LeagueFormat = STANDARD_LEAGUE
    ) -> Self:
        """Build the training table once, then encode and split it."""
        return cls.from_training(training_table(matches, league))

    @classmethod
    def from_training(
        cls,
        training_df: DataFrame,
        test_fraction: Fraction = TEST_FRACTION,
        seed: int = SPLIT_SEED,
    ) -> Self:
        """Encode and split a training table. Scaling is fitted on all rows, including the test set."""
        split_df = with_split(training_df.select("*", label()), test_fraction, seed)
        encoder = FeatureEncoder.fit(split_df)
        return cls(
            encoder, split_df.select(*MATCH_KEY, "split", "label", *encoder.features())
        )

    @property
    def train(self) -> DataFrame:
        return self.rows.filter("split = 'train'")

    @property
    def test(self) -> DataFrame:
        return self.rows.filter("split = 'test'")
