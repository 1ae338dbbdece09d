"""Tests for the fitted home-win classifiers, checked against exact solutions and held-out rows."""

import numpy as np
import pytest
from matchlens.models.svm import GAMMA, KernelSvm
from tests import brute_force
from tests.leagues import make_design_matrix, make_random_features


@pytest.fixture(scope="module")
def noisy(spark):
    features = make_random_features(1_500, seed=1, copies=100)
    labels = (
        np.random.default_rng(2).logistic(size=1_500)
        < (features[:, 0] - features[:, 3]) / 2
    ).astype(int)
    return features, labels, make_design_matrix(spark, features, labels)


@pytest.fixture(scope="module")
def ring(spark):
    """Return a train/test split that is not linearly separable: home wins lie inside a circle."""
    features = make_random_features(3_000, seed=3)
    design_df = make_design_matrix(
        spark, features, np.hypot(features[:, 0], features[:, 1]) < 1.2
    )
    return design_df.where("line_no < 2000"), design_df.where("line_no >= 2000")


def test_svm_agrees_with_exact_classifier(noisy):
    features, labels, design_df = noisy
    scored = (
        KernelSvm.fit(design_df.where("line_no >= 500"))
        .transform(design_df)
        .toPandas()
        .sort_values("line_no")
    )
    exact_margins = brute_force.svm_margins(
        features[500:], labels[500:], features, GAMMA
    )
    assert (scored.prediction == (exact_margins > 0)).mean() >= 0.96
    assert scored.margin[-100:].nunique() == 1


def test_svm_trained_on_single_class_predicts_that_class(spark):
    design_df = make_design_matrix(
        spark, make_random_features(50, seed=1, copies=30), np.ones(50)
    )
    scored = KernelSvm.fit(design_df).transform(design_df).toPandas()
    assert np.isfinite(scored.margin).all() and scored.prediction.all()
