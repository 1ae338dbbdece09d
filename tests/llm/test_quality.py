"""Tests for the co-trained quality model on unlabelled and held-out documents."""

import pytest

from matchlens.llm import queries
from matchlens.llm.quality import CoTrainingSettings, QualityModel, build_document_views
from matchlens.llm.tables import CORPUS_SCHEMAS, load_corpus_table
from matchlens.sources.tables import create_small_df
from tests.compare import assert_same_rows
from tests.llm.corpora import random_text

LABEL_SCHEMA = "doc_id bigint, quality int"


def test_page_view_pseudo_labels_train_content_view_on_unlabelled_noise_type(spark):
    # Deliberately corrupted text. The "farm" source has both noise types, but only the first is labelled.
    chars_by_source = {"journal": ["a"], "farm": ["#", "~"]}
    doc_specs = [
        (source, char)
        for source, chars in chars_by_source.items()
        for char in chars
        for _ in range(300 // len(chars))
    ]
    rows = [
        (n, random_text(n, 80).replace("e", char), "en", source, 0)
        for n, (source, char) in enumerate(doc_specs)
    ]
    labels = [
        (n, int(char == "a"))
        for n, (_, char) in enumerate(doc_specs)
        if char != "~" and n % 5 == 0
    ]
    views = build_document_views(
        create_small_df(spark, rows, CORPUS_SCHEMAS["documents"])
    )

    def score_unlabelled_noise(exchanges):
        model = QualityModel.fit(
            views,
            create_small_df(spark, labels, LABEL_SCHEMA),
            CoTrainingSettings(exchanges=exchanges, picks=60),
        )
        assert all(
            bool(count) == bool(exchanges) for count in model.pseudo_labels.values()
        )
        return model.score(views).where("doc_id >= 450").toPandas().content_score.mean()

    assert (
        score_unlabelled_noise(exchanges=2) < 0.25 < score_unlabelled_noise(exchanges=0)
    )


def test_held_out_accuracy_and_calibration_on_sample_corpus(spark, sample_dir):
    docs, labels = (
        load_corpus_table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    views = build_document_views(docs)
    scored = QualityModel.fit(views, labels.where("doc_id % 3 != 0")).score(views)
    held_out = scored.join(labels.where("doc_id % 3 = 0"), "doc_id").toPandas()
    assert (held_out.keep == held_out.quality).mean() > 0.97
    assert held_out.score.mean() == pytest.approx(held_out.quality.mean(), abs=0.03)


def test_blank_texts_score_zero_and_others_score_half_without_valid_labels(
    spark, odd_docs
):
    views = build_document_views(odd_docs)
    model = QualityModel.fit(
        views,
        create_small_df(spark, [(1, 1), (4, None), (None, 0)], LABEL_SCHEMA),
        CoTrainingSettings(exchanges=1),
    )
    expected = [(doc_id, 0.0, False) for doc_id in (1, 2, 3)] + [
        (doc_id, 0.5, True) for doc_id in (4, 5, 5, None)
    ]
    assert_same_rows(model.score(views).select("doc_id", "score", "keep"), expected)


def test_empty_table_has_no_scores(spark, no_docs):
    views = build_document_views(no_docs)
    assert (
        QualityModel.fit(
            views,
            create_small_df(spark, [], LABEL_SCHEMA),
            CoTrainingSettings(exchanges=1),
        )
        .score(views)
        .collect()
        == []
    )


def test_query_scores_every_document(spark, tiny_dir):
    scores = queries.quality_scores(spark, tiny_dir).toPandas()
    assert (
        scores.doc_id.nunique()
        == load_corpus_table(spark, tiny_dir, "documents").count()
    )
    assert scores.score.between(0, 1).all() and 0.7 < scores.keep.mean() < 1
