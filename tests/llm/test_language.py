"""Tests for language identification on held-out texts."""

import zlib

import numpy as np
import pyarrow as pa
import pytest

from matchlens.llm import queries
from matchlens.llm.language import (
    LanguageModel,
    LanguageSettings,
    TfIdfVectorizer,
    fit_temperature,
    compute_ftrl_weights,
    softmax,
)
from matchlens.llm.tables import load_corpus_table
from matchlens.sources.tables import create_small_df
from tests.compare import assert_same_rows
from tests.llm.corpora import make_documents, random_text

LATIN_TO_GREEK = str.maketrans("abdeiklmnoprstu", "αβδεικλμνοπρστυ")


def make_bilingual_corpus(spark, num_partitions):
    latin_rows = [(random_text(seed, 30), "la") for seed in range(60)]
    greek_rows = [(text.translate(LATIN_TO_GREEK), "el") for text, _ in latin_rows]
    invalid_rows = [(None, "xx"), ("123", "yy"), (random_text(1, 5), None)]
    return create_small_df(
        spark,
        latin_rows + greek_rows + latin_rows[:3] + invalid_rows,
        "text string, lang string",
    ).repartition(num_partitions)


@pytest.fixture(scope="module")
def model(spark):
    return LanguageModel.fit(make_bilingual_corpus(spark, 1))


def test_edge_case_rows_get_language_only_if_text_contains_letters(
    spark, model, odd_docs
):
    assert model.languages == ["el", "la"]
    expected = [
        (1, "und"),
        (2, "und"),
        (3, "und"),
        (4, "la"),
        (5, "la"),
        (5, "la"),
        (None, "la"),
    ]
    assert_same_rows(model.identify(odd_docs).select("doc_id", "lang_pred"), expected)
    greek_with_latin_prefix = (
        f"{random_text(1, 20)} " * 100
        + random_text(2, 5_000).translate(LATIN_TO_GREEK).upper()
    )
    predictions = sorted(
        model.identify(
            make_documents(spark, enumerate(["12 + 7!", "λ", greek_with_latin_prefix]))
        ).collect()
    )
    assert [(row.lang_pred, row.score > 0.5) for row in predictions] == [
        ("und", False),
        ("el", True),
        ("el", True),
    ]


def test_model_is_independent_of_partitioning(spark, model):
    np.testing.assert_allclose(
        LanguageModel.fit(make_bilingual_corpus(spark, 5)).weights,
        model.weights,
        atol=1e-5,
    )


def test_predicts_undetermined_without_training_data(model, odd_docs, no_docs):
    assert {
        row[1:] for row in LanguageModel.fit(odd_docs).identify(odd_docs).collect()
    } == {("und", 0.0)}
    assert (
        model.identify(no_docs).collect()
        == LanguageModel.fit(no_docs).identify(no_docs).collect()
        == []
    )


def test_tf_idf_matches_hand_computed_values(spark):
    tfidf = TfIdfVectorizer.fit(
        make_documents(spark, enumerate(["aa", "b", "b"])), count=3, longest_ngram=2
    )
    _, _, values = tfidf.vectors(pa.array(["aA"]))
    repeated_tf = 1 + np.log(2)
    rare_idf = 1 + np.log(4 / 2)
    space_letter_bigram_weights = np.array(
        [repeated_tf, repeated_tf * rare_idf, rare_idf, rare_idf, rare_idf]
    )
    expected = space_letter_bigram_weights / np.linalg.norm(space_letter_bigram_weights)
    np.testing.assert_allclose(np.sort(values), np.sort(expected), rtol=1e-5)


def test_ftrl_weights_minimise_elastic_net_objective_and_are_sparse():
    settings = LanguageSettings(alpha=0.5, beta=1.0, l1=1.0, l2=2.0)
    grid = np.linspace(-2, 2, 4001)
    linear_terms = np.array([-9.0, -0.9, 0.0, 1.0, 5.0])
    expected = [
        grid[np.argmin(z * grid + np.abs(grid) + (2 + (1 + 2) / 0.5) / 2 * grid**2)]
        for z in linear_terms
    ]
    actual = compute_ftrl_weights(linear_terms, np.full(5, 4.0), settings)
    np.testing.assert_allclose(actual, expected, atol=1e-3)
    assert not actual[1:4].any()


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(1)
    logits = rng.normal(scale=2, size=(5_000, 3))
    labels = (softmax(logits).cumsum(axis=1) < rng.random((5_000, 1))).sum(axis=1)
    assert fit_temperature(3 * logits, labels) == pytest.approx(3, rel=0.1)


def test_held_out_accuracy_and_calibration_on_sample_corpus(spark, sample_dir):
    docs = load_corpus_table(spark, sample_dir, "documents").select("doc_id", "lang")
    predictions = (
        queries.document_languages(spark, sample_dir).join(docs, "doc_id").toPandas()
    )
    assert list(predictions.held_out) == [
        zlib.crc32(str(doc_id).encode()) % 3 == 1 for doc_id in predictions.doc_id
    ]
    held_out = predictions[predictions.held_out]
    assert (
        len(predictions) == docs.count()
        and (held_out.lang_pred == held_out.lang).mean() > 0.99
    )
    assert held_out.score.mean() == pytest.approx(
        (held_out.lang_pred == held_out.lang).mean(), abs=0.01
    )
