"""Queries that build and describe the training table and the design matrix."""

from pyspark.sql import DataFrame, SparkSession

from matchlens.jobs.tables import build_training_table, drop_collinear_features
from matchlens.models.metrics import rule_baselines
from matchlens.operators import exploration, features
from matchlens.operators.correlation import Correlations
from matchlens.operators.encoding import FeatureEncoder, label, with_min_max_scaled
from matchlens.operators.split import with_split
from matchlens.schema import MATCH_KEY
from matchlens.sources.scratch import materialize, new_scratch_path
from matchlens.sources.tables import load_table


def _load_training_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.training_table(load_table(spark, data_dir, "matches"))


def training_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build labelled rows for home-win prediction: per-week rates and form, excluding the first three weeks."""
    return build_training_table(
        load_table(spark, data_dir, "matches"), new_scratch_path(spark, "training")
    )


def dataset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size and class balance of the training table."""
    return exploration.dataset_summary(_load_training_table(spark, data_dir))


def form_home_win_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the home-win rate for each combination of recent home and away form."""
    return exploration.form_win_rates(_load_training_table(spark, data_dir))


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of the four numeric features, separately for home wins and other matches."""
    return exploration.rate_quantiles(_load_training_table(spark, data_dir))


def baseline_rule_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute confusion counts, F1 and accuracy for the rule-based baselines that the models must outperform."""
    return rule_baselines(_load_training_table(spark, data_dir))


def minmax_goal_difference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min-max scale the home team's goal difference rate to [0, 1]."""
    return with_min_max_scaled(
        materialize(_load_training_table(spark, data_dir).select(*MATCH_KEY, "htgd")),
        "htgd",
    )


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an exactly stratified 70/30 train/test split, deterministic across models, runs and partitionings."""
    return with_split(_load_training_table(spark, data_dir).select(*MATCH_KEY, label()))


def design_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the training table as four z-scores, 18 form indicators and a binary label."""
    training_df = materialize(_load_training_table(spark, data_dir))
    return FeatureEncoder.fit(training_df).design_matrix(training_df)


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise Pearson correlations among the 22 features and the label."""
    return Correlations.of(design_matrix(spark, data_dir)).matrix()


def top_correlated_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten columns most strongly correlated with a home win, including the label itself."""
    return Correlations.of(design_matrix(spark, data_dir)).top_features()


def top_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return signed pairwise correlations among the ten columns most strongly correlated with a home win."""
    return Correlations.of(design_matrix(spark, data_dir)).top_matrix()


def collinear_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which features are dropped from the design matrix for having |r| > 0.9 with an earlier feature."""
    return drop_collinear_features(
        design_matrix(spark, data_dir), new_scratch_path(spark, "design")
    )
