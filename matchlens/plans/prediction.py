"""Queries that fit, explain, compare and apply the home-win classifiers."""

from pyspark.sql import DataFrame, SparkSession

from matchlens.jobs import prediction
from matchlens.models import experiments
from matchlens.models.dataset import Classifier, Dataset
from matchlens.models.forecaster import Forecaster
from matchlens.models.logistic import LogisticModel
from matchlens.models.neighbours import (
    NearestNeighbours,
    RadiusNeighbours,
    SampledRadiusNeighbours,
    Sampling,
)
from matchlens.models.svm import KernelSvm
from matchlens.models.trees import BoostedTrees
from matchlens.plans.history import upcoming_match_features
from matchlens.plans.inputs import unpack_season_files
from matchlens.schema import MATCH_KEY
from matchlens.session import run_concurrently
from matchlens.sources.scratch import new_scratch_path
from matchlens.sources.tables import load_odds, load_table

# Minimum fraction of test matches whose neighbours must be verified as the exact nearest neighbours.
SIMILAR_MATCH_RECALL = 0.92
# On these features, 12 trees with a high learning rate score as well as the default 100, in 1/8 of the iterations.
SMALL_GBT_PARAMS = {"trees": 12, "learning_rate": 0.25}


def _load_dataset(spark: SparkSession, data_dir: str) -> Dataset:
    return Dataset.from_matches(load_table(spark, data_dir, "matches"))


def _fit_and_predict(
    spark: SparkSession,
    data_dir: str,
    classifier: type[Classifier],
    *evidence: str,
    **settings: float
) -> DataFrame:
    output_dir = new_scratch_path(spark, "scores")
    predictions = prediction.evaluate_classifier(
        _load_dataset(spark, data_dir), classifier, output_dir, **settings
    )
    return predictions.select(*MATCH_KEY, "split", "label", *evidence, "prediction")


def logistic_home_win(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each match's home-win probability with L2-regularised logistic regression."""
    return _fit_and_predict(spark, data_dir, LogisticModel, "probability")


def radius_neighbours_home_win(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict home wins with an exact radius neighbours classifier (radius 2.3)."""
    return _fit_and_predict(spark, data_dir, RadiusNeighbours)


def knn_home_win(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict home wins with an exact k-nearest neighbours classifier (k=3)."""
    return _fit_and_predict(spark, data_dir, NearestNeighbours, "home_votes")


def boosted_trees_home_win(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each match's home-win probability with 12 gradient-boosted trees."""
    return _fit_and_predict(
        spark, data_dir, BoostedTrees, "probability", **SMALL_GBT_PARAMS
    )


def rbf_svm_home_win(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict home wins with a support vector classifier using an approximate RBF kernel."""
    return _fit_and_predict(spark, data_dir, KernelSvm, "margin")


def logistic_odds_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the converged logistic regression coefficient and odds ratio for each feature."""
    return LogisticModel.fit(_load_dataset(spark, data_dir).train).odds_ratios(spark)


def boosted_trees_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the 22 features by normalised gain across 100 boosted trees; ties get the same rank."""
    return BoostedTrees.fit(_load_dataset(spark, data_dir).train).ranking(spark)


def forecast_odds_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark the logistic model's probabilities against bookmaker odds on the same held-out matches."""
    return experiments.odds_benchmark(
        _load_dataset(spark, data_dir), load_odds(spark, data_dir)
    )


def logistic_feature_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a feature ablation on the logistic model: without points, without form, and with form only."""
    return experiments.feature_ablation(_load_dataset(spark, data_dir))


def logistic_penalty_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune the logistic model's regularisation with five-fold cross-validation on the training set."""
    return experiments.penalty_search(_load_dataset(spark, data_dir).train)


def logistic_yearly_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the logistic model on each year, training only on earlier years."""
    return experiments.yearly_backtest(
        load_table(spark, data_dir, "matches"), load_table(spark, data_dir, "seasons")
    )


def logistic_per_league(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit one logistic model per league and compare each with the pooled model."""
    return experiments.league_models(
        _load_dataset(spark, data_dir), load_table(spark, data_dir, "seasons")
    )


def approx_radius_vote(
    spark: SparkSession, data_dir: str, sampling: Sampling = Sampling()
) -> DataFrame:
    """Estimate the fraction of home wins among each test match's radius neighbours by sampling them."""
    dataset = _load_dataset(spark, data_dir)
    predictions = SampledRadiusNeighbours.fit(
        dataset.train, sampling=sampling
    ).transform(dataset.test)
    return predictions.select(*MATCH_KEY, "label", "home_share", "prediction")


def approx_similar_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each test match's three approximate nearest neighbours in the training set, by pre-match features."""
    dataset = _load_dataset(spark, data_dir)
    return NearestNeighbours.fit(dataset.train).neighbours(
        dataset.test, SIMILAR_MATCH_RECALL
    )


def score_upcoming_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a forecaster, then reload it and score the upcoming matches."""
    model_dir = new_scratch_path(spark, "forecaster")
    features, _ = run_concurrently(
        spark,
        lambda: upcoming_match_features(spark, data_dir),
        lambda: Forecaster.fit(_load_dataset(spark, data_dir)).save(spark, model_dir),
    )
    return Forecaster.load(spark, model_dir).forecast(features)


def home_win_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the season files and report F1 and accuracy for logistic regression, radius neighbours and boosted trees."""
    job_dirs = unpack_season_files(spark, data_dir), new_scratch_path(spark, "study")
    return prediction.home_win_study(
        spark, *job_dirs, settings=prediction.StudySettings(**SMALL_GBT_PARAMS)
    )


def model_cost_comparison(
    spark: SparkSession, data_dir: str, runs: int = 20
) -> DataFrame:
    """Fit and evaluate the three classifiers ``runs`` times on the same split, reporting timings and metrics."""
    learners = prediction.StudySettings(**SMALL_GBT_PARAMS).learners()
    return prediction.compare_classifiers(
        _load_dataset(spark, data_dir), learners, runs
    )
