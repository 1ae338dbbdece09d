"""Tests for the toxicity classifier chain on held-out documents."""

import random

import numpy as np
import pytest

from matchlens.llm import queries
from matchlens.llm.linear import LinearClassifier, SparseMatrix
from matchlens.llm.tables import load_corpus_table
from matchlens.llm.toxicity import (
    ChainSettings,
    ToxicityChain,
    drop_toxic,
    fit_chain_classifiers,
    score_toxicity,
)
from matchlens.sources.tables import create_small_df
from tests.brute_force import fit_logistic_weights
from tests.compare import assert_same_rows
from tests.llm.corpora import make_documents, random_text

LABEL_SCHEMA = "doc_id bigint, rude int, menacing int, toxic int"


@pytest.fixture(scope="module")
def chain(spark):
    """Fit a chain on synthetic toxic text: words starting with "quorx" are rude and "thwack" is menacing."""
    rng, texts, labels = random.Random(1), [], []
    for doc_id in range(600):
        is_rude = rng.random() < 0.15
        is_menacing = rng.random() < 0.1
        texts.append(
            (
                doc_id,
                f"{random_text(doc_id, 40)} {f'Quorx{random_text(doc_id, 1)}!' * is_rude} {'thwack' * is_menacing}",
            )
        )
        labels.append(
            (doc_id, int(is_rude), int(is_menacing), int(is_rude or is_menacing))
        )
    labels += [labels[0], (1, None, None, None), (9_999, 1, 1, 1), (None, 1, 1, 1)]
    docs = make_documents(spark, [*texts, texts[0]])
    labels_df = create_small_df(spark, labels, LABEL_SCHEMA)
    return ToxicityChain.fit(
        docs, labels_df, ["rude", "menacing", "toxic"], {"blow": ["thwack"]}
    )


def test_learns_each_category_and_matches_unseen_words_by_stem(spark, chain):
    texts = [
        random_text("a", 40),
        f"{random_text('b', 40)} «QUORXNEW»",
        f"{random_text('c', 100_000)} thwack.",
    ]
    rows = sorted(
        score_toxicity(make_documents(spark, enumerate(texts)), chain).collect()
    )
    assert list(chain.links) == ["blow", "rude", "menacing", "toxic"]
    assert [[round(probability) for probability in row.categories] for row in rows] == [
        [0, 0, 0, 0],
        [0, 1, 0, 1],
        [1, 0, 1, 1],
    ]
    assert [row.toxic for row in rows] == [False, True, True]


def test_later_classifiers_use_earlier_predictions_as_features(chain):
    assert [
        len(classifier.coefficients) - len(chain.terms)
        for classifier in chain.links.values()
    ] == [1, 2, 3, 4]
    assert (chain.links["toxic"].coefficients[len(chain.terms) : -1] > 0).all()


def test_overfitted_classifier_gets_negligible_downstream_weight():
    row_indices = np.arange(400)
    identity_features = SparseMatrix(row_indices, row_indices, np.ones(400), (400, 400))
    noise_labels = row_indices // 4 % 2
    upstream, downstream = fit_chain_classifiers(
        identity_features,
        np.column_stack([noise_labels, noise_labels]),
        row_indices % 4,
        penalty=0.1,
    )
    assert ((upstream.probabilities(identity_features) > 0.5) == noise_labels).all()
    assert abs(downstream.coefficients[-2]) < 0.1


def test_linear_classifier_converges_to_regularised_optimum():
    rng = np.random.default_rng(1)
    features = rng.normal(size=(300, 5))
    labels = (features[:, 0] + rng.normal(size=300) > 1).astype(int)
    coefficients = LinearClassifier.fit(features, labels, penalty=0.5).coefficients
    np.testing.assert_allclose(
        coefficients, fit_logistic_weights(features, labels, c=2.0), atol=1e-3
    )


def test_edge_case_rows_are_non_toxic_and_unchanged(chain, odd_docs):
    assert_same_rows(drop_toxic(odd_docs, chain), odd_docs)
    assert (
        score_toxicity(odd_docs, chain).where("NOT toxic").count() == odd_docs.count()
    )


def test_nothing_is_flagged_without_positive_labels_or_documents(
    spark, odd_docs, no_docs
):
    untrained_chain = ToxicityChain.fit(
        no_docs, create_small_df(spark, [], LABEL_SCHEMA)
    )
    assert {
        (row.score, row.toxic)
        for row in score_toxicity(odd_docs, untrained_chain).collect()
    } == {(0.5, False)}
    assert drop_toxic(no_docs, untrained_chain).collect() == []
    negative_labels_df = create_small_df(
        spark, [(doc_id, 0, 0, 0) for doc_id in range(6)], LABEL_SCHEMA
    )
    chain = ToxicityChain.fit(
        odd_docs, negative_labels_df, settings=ChainSettings(sample_rows=4)
    )
    assert_same_rows(drop_toxic(odd_docs, chain), odd_docs)


def test_held_out_recall_and_false_positive_rate_on_sample_corpus(
    spark, large_sample_dir
):
    docs, labels = (
        load_corpus_table(spark, large_sample_dir, name)
        for name in ("documents", "labels")
    )
    scored = score_toxicity(
        docs, ToxicityChain.fit(docs, labels.where("doc_id % 4 != 0"))
    )
    held_out = scored.join(
        labels.where("doc_id % 4 = 0").selectExpr("doc_id", "toxic = 1 AS truth"),
        "doc_id",
    ).toPandas()
    assert (
        held_out.toxic[held_out.truth].mean() > 0.9
        and held_out.toxic[~held_out.truth].mean() < 0.01
    )


def test_query_scores_every_document(spark, tiny_dir):
    scores = queries.toxicity_scores(spark, tiny_dir).toPandas()
    assert (
        scores.doc_id.nunique()
        == load_corpus_table(spark, tiny_dir, "documents").count()
    )
    assert scores.score.between(0, 1).all() and scores.toxic.any()
