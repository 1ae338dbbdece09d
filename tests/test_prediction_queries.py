"""End-to-end tests of the prediction queries against NumPy reference models fitted on a DuckDB-built design matrix."""

import time

import numpy as np
import pytest
from matchlens.plans import feed, prediction
from matchlens.plans.archive_sql import SEASON_ARCHIVE_LOAD
from matchlens.plans.feed_sql import CURRENT_RESULTS
from matchlens.plans.history_sql import UPCOMING_MATCH_FEATURES
from matchlens.plans.training_sql import DESIGN_MATRIX, STRATIFIED_SPLIT, TRAINING_TABLE
from matchlens.schema import FEATURE_COLUMNS, INDICATORS, MATCH_KEY, RATE_COLUMNS
from tests.brute_force import (
    fit_logistic_weights,
    mean_log_loss,
    probabilities,
    squared_distances,
    svm_margins,
)
from tests.compare import run_sql

SPLIT_DESIGN = f"""
    SELECT * FROM ({DESIGN_MATRIX}) JOIN ({STRATIFIED_SPLIT}) USING (season_id, line_no, label)
    ORDER BY season_id, line_no
"""


@pytest.fixture(scope="module")
def design(awkward_dir):
    return run_sql(SPLIT_DESIGN, awkward_dir).to_pandas()


@pytest.fixture(scope="module")
def train(design):
    return design[design.split == "train"]


@pytest.fixture(scope="module")
def held_out(design):
    return design[design.split == "test"]


def matrix(pdf, columns=FEATURE_COLUMNS):
    return pdf[list(columns)].to_numpy(float)


def fit_and_score(train, eval_pdf, columns=FEATURE_COLUMNS, c=1.0):
    return probabilities(
        matrix(eval_pdf, columns),
        fit_logistic_weights(matrix(train, columns), train.label.to_numpy(), c),
    )


def encode(pdf, reference_pdf):
    z_scores = (pdf[RATE_COLUMNS] - reference_pdf[RATE_COLUMNS].mean()) / reference_pdf[
        RATE_COLUMNS
    ].std(ddof=0)
    return pdf.assign(
        **z_scores,
        **{
            name: pdf[column] == category
            for name, (column, category) in INDICATORS.items()
        },
    )


def to_sorted_pandas(df):
    return df.toPandas().sort_values(MATCH_KEY, ignore_index=True)


def compute_radius_vote_shares(train, eval_pdf, radius=2.3):
    in_radius = squared_distances(matrix(eval_pdf), matrix(train)) <= radius**2
    return np.where(
        in_radius.any(axis=1),
        in_radius @ train.label.to_numpy() / np.maximum(in_radius.sum(axis=1), 1),
        np.nan,
    )


def test_odds_ratios_match_reference(spark, awkward_dir, train):
    weights = fit_logistic_weights(matrix(train), train.label.to_numpy())
    actual = prediction.logistic_odds_ratios(spark, awkward_dir).toPandas()
    assert list(actual.feature) == [*FEATURE_COLUMNS, "intercept"]
    np.testing.assert_allclose(
        actual[["weight", "odds_ratio"]].T, [weights, np.exp(weights)], atol=1e-5
    )


def test_per_league_models_match_reference(spark, sample_dir):
    design = run_sql(
        f"FROM ({SPLIT_DESIGN}) LEFT JOIN seasons USING (season_id)", sample_dir
    ).to_pandas()
    actual = prediction.logistic_per_league(spark, sample_dir).collect()
    assert {row.league for row in actual} == set(design.league.dropna())
    for row in actual:
        league_train, league_test = (
            design[(design.league == row.league) & (design.split == split)]
            for split in ("train", "test")
        )
        pooled_train = design[design.split == "train"]
        losses = [
            mean_log_loss(fit_and_score(train_pdf, league_test), league_test.label)
            for train_pdf in (league_train, pooled_train)
        ]
        assert row[1:] == pytest.approx((len(league_train), len(league_test), *losses))


def test_radius_queries_match_reference(spark, awkward_dir, design, train):
    shares = compute_radius_vote_shares(train, design)
    exact = to_sorted_pandas(prediction.radius_neighbours_home_win(spark, awkward_dir))
    np.testing.assert_array_equal(
        exact.prediction, np.where(np.isnan(shares), np.nan, shares > 0.5)
    )
    estimated = to_sorted_pandas(prediction.approx_radius_vote(spark, awkward_dir))
    np.testing.assert_allclose(estimated.home_share, shares[design.split == "test"])


def test_approx_radius_vote_is_within_tolerance_for_most_rows(spark, large_sample_dir):
    design = run_sql(SPLIT_DESIGN, large_sample_dir).to_pandas()
    shares = compute_radius_vote_shares(
        design[design.split == "train"], design[design.split == "test"][::40]
    )
    estimated = to_sorted_pandas(
        prediction.approx_radius_vote(spark, large_sample_dir)
    ).home_share.to_numpy()[::40]
    np.testing.assert_array_equal(np.isnan(estimated), np.isnan(shares))
    errors = np.abs(estimated - shares)[~np.isnan(shares)]
    assert (errors > 1e-9).sum() > 100 and (
        errors[errors > 1e-9] <= 0.05
    ).mean() >= 0.95


def test_nearest_neighbour_queries_match_reference(spark, awkward_dir, design, train):
    distances = squared_distances(matrix(design), matrix(train))
    nearest = distances.round(9).argsort(axis=1, kind="stable")[:, :3]
    predictions = to_sorted_pandas(prediction.knn_home_win(spark, awkward_dir))
    np.testing.assert_array_equal(
        predictions.home_votes, train.label.to_numpy()[nearest].sum(axis=1)
    )
    similar_matches = (
        prediction.approx_similar_matches(spark, awkward_dir)
        .toPandas()
        .sort_values([*MATCH_KEY, "place"])
    )
    third_nearest_distance = np.sqrt(
        np.sort(distances[design.split == "test"], axis=1)[:, 2]
    )
    assert (
        similar_matches.distance <= third_nearest_distance.repeat(3) + 1e-6
    ).mean() >= 0.9


def test_svm_query_agrees_with_exact_classifier(spark, awkward_dir, design, train):
    exact_margins = svm_margins(
        matrix(train), train.label.to_numpy(), matrix(design), 1 / 22
    )
    assert (
        to_sorted_pandas(prediction.rbf_svm_home_win(spark, awkward_dir)).prediction
        == (exact_margins > 0)
    ).mean() >= 0.95


def test_boosted_trees_beat_base_rate_and_are_comparable_to_logistic_regression(
    spark, sample_dir
):
    design = run_sql(SPLIT_DESIGN, sample_dir).to_pandas()
    is_train = design.split == "train"
    labels = design.label
    scored = to_sorted_pandas(prediction.boosted_trees_home_win(spark, sample_dir))
    baseline_loss = mean_log_loss(labels[is_train].mean(), labels[is_train])
    assert mean_log_loss(scored.probability[is_train], labels[is_train]) < baseline_loss
    logistic_correct = (fit_and_score(design[is_train], design) > 0.5) == labels
    assert (scored.prediction == labels)[~is_train].mean() >= logistic_correct[
        ~is_train
    ].mean() - 0.02


def test_forecasts_and_monitoring_metrics_match_reference(spark, awkward_dir, train):
    upcoming = run_sql(
        f"FROM ({UPCOMING_MATCH_FEATURES}) JOIN upcoming_matches USING (fixture_id)",
        awkward_dir,
    )
    upcoming = upcoming.to_pandas().sort_values("fixture_id")
    home_win_probs = fit_and_score(
        train, encode(upcoming, run_sql(TRAINING_TABLE, awkward_dir).to_pandas())
    )
    upcoming["chance"] = np.where(
        np.minimum(upcoming.home_games, upcoming.away_games) >= 3,
        home_win_probs,
        np.nan,
    )
    actual = (
        prediction.score_upcoming_matches(spark, awkward_dir)
        .toPandas()
        .sort_values("fixture_id")
    )
    np.testing.assert_allclose(actual.probability, upcoming.chance, rtol=1e-5)
    assert (
        actual.prediction.isna().equals(actual.probability.isna())
        and actual.probability.isna().any()
    )

    join_keys = ["season_id", "home_team", "away_team"]
    forecasts = upcoming.dropna(subset="chance").drop_duplicates(join_keys)
    scored = (
        run_sql(CURRENT_RESULTS, awkward_dir).to_pandas().merge(forecasts, on=join_keys)
    )
    scored["won"] = (scored.result == "H").astype(int)
    expected = [
        (
            season_id,
            len(group),
            group.won.sum(),
            group.chance.mean(),
            ((group.chance - group.won) ** 2).mean(),
        )
        for season_id, group in scored.groupby("season_id")
    ]
    assert expected
    np.testing.assert_allclose(
        sorted(feed.stream_forecast_monitor(spark, awkward_dir).collect()),
        expected,
        rtol=1e-5,
    )


def test_repeated_runs_report_identical_scores_and_per_run_timings(spark, tiny_dir):
    runs = prediction.model_cost_comparison(spark, tiny_dir, runs=2).toPandas()
    assert len(runs) == 12 and (runs[["fit_seconds", "predict_seconds"]] > 0).all(
        axis=None
    )
    assert (runs.groupby(["model", "split"])[["f1", "accuracy"]].nunique() == 1).all(
        axis=None
    )
