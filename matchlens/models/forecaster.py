"""The home-win model, with its scaling, encoding and weights persisted as a single artifact."""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, least, when

from matchlens.models.dataset import Dataset
from matchlens.models.logistic import WEIGHT_NAMES, LogisticModel
from matchlens.operators.encoding import FeatureEncoder
from matchlens.schema import FORM_LENGTH, INDICATORS, RATE_COLUMNS
from matchlens.sources.store import StoredTable
from matchlens.sources.tables import create_small_df

SAVED_MODEL_SCHEMA = "feature string, mean double, deviation double, slot string, letter string, weight double"


@dataclass(frozen=True)
class Forecaster:
    """Forecasts upcoming matches using the feature scaling fitted at training time."""

    encoder: FeatureEncoder
    model: LogisticModel

    @classmethod
    def fit(cls, dataset: Dataset) -> Self:
        return cls(dataset.encoder, LogisticModel.fit(dataset.train))

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to ``path`` as a table with one row per weight."""
        null_pair = (None, None)
        rows = [
            (
                name,
                *self.encoder.scaling.get(name, null_pair),
                *self.encoder.indicators.get(name, null_pair),
                weight,
            )
            for name, weight in zip(WEIGHT_NAMES, self.model.weights, strict=True)
        ]
        StoredTable(spark, path).replace(
            create_small_df(spark, rows, SAVED_MODEL_SCHEMA)
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load the latest model saved to ``path``."""
        params = {row.feature: row for row in StoredTable(spark, path).read().collect()}
        encoder = FeatureEncoder(
            scaling={
                name: (params[name].mean, params[name].deviation)
                for name in RATE_COLUMNS
            },
            indicators={
                name: (params[name].slot, params[name].letter) for name in INDICATORS
            },
        )
        return cls(
            encoder, LogisticModel([params[name].weight for name in WEIGHT_NAMES])
        )

    def forecast(self, features: DataFrame) -> DataFrame:
        """Return ``probability`` and ``prediction`` per fixture; null if a team's form or goal difference is unknown."""
        has_form = (least("home_games", "away_games") >= FORM_LENGTH).alias("has_form")
        scored = self.model.transform(
            features.select("fixture_id", has_form, *self.encoder.features())
        )
        masked_columns = [
            when(col("has_form"), col(name)).alias(name)
            for name in ("probability", "prediction")
        ]
        return scored.select("fixture_id", *masked_columns)
