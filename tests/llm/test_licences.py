"""Tests that licence names and notices match at the correct offsets, and only when their key phrases are present."""

import pytest

from matchlens.llm import queries, queries_sql
from matchlens.llm.licence_templates import LicenceTemplate
from matchlens.llm.licences import LicenceIndex
from tests.compare import assert_same_rows
from tests.llm.corpora import assert_matches_corpus_sql, make_documents, random_text

BSD_LICENCE_TEXT = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
    "the following conditions are met"
)


def scan_licences(spark, *texts):
    docs = make_documents(spark, enumerate(texts), partitions=1)
    return [
        row.matches for row in sorted(LicenceIndex.build(docs).scan(docs).collect())
    ]


def test_finds_every_name_occurrence_without_crossing_document_boundaries(spark):
    texts = [
        "MIT-License; mit MIT\nlicense_apache",
        "license mit the license",
        "mit licenseé",
        "GNU General Public",
    ]
    matches_per_doc = scan_licences(
        spark,
        *texts,
        "License",
        random_text(1, 100_000) + " Lesser General Public License",
    )
    spans = [
        [(match.label, match.first_word, match.last_word) for match in matches]
        for matches in matches_per_doc
    ]
    trailing_spans = [("lgpl", 99_999, 100_003), ("gpl", 100_001, 100_003)]
    assert spans == [[("mit", 0, 1), ("mit", 3, 4)], [], [], [], [], trailing_spans]


def test_notice_match_tolerates_small_edits_but_requires_key_phrases(spark):
    edited_text = BSD_LICENCE_TEXT.replace("use in", "use, by anyone, in").replace(
        "permitted", "allowed"
    )
    only_key_phrases = "Redistribution and use in source and binary forms"
    exact_matches, fuzzy_matches, *non_matches = scan_licences(
        spark,
        BSD_LICENCE_TEXT,
        edited_text,
        BSD_LICENCE_TEXT.replace("binary", "other"),
        only_key_phrases,
    )
    assert [(match.label, match.base, match.score) for match in exact_matches] == [
        ("bsd", False, 1.0)
    ]
    assert [match.label for match in fuzzy_matches] == ["bsd"] and 0.8 < fuzzy_matches[
        0
    ].score < 1
    assert non_matches == [[], []]


def test_words_are_weighted_by_corpus_idf(spark):
    index = LicenceIndex.build(
        make_documents(spark, enumerate(["license license", "a license", "mit", None]))
    )
    idf = dict(zip(index.vocabulary.to_pylist(), index.idf, strict=True))
    assert idf["license"] < idf["mit"] < idf["apache"]


def test_rejects_template_without_key_phrase(no_docs):
    with pytest.raises(ValueError, match="key phrases"):
        LicenceIndex.build(no_docs, [LicenceTemplate("own", "no brackets here")])


def test_scan_handles_edge_case_rows_and_empty_table(odd_docs, no_docs):
    word_counts = [(1, 0), (2, 0), (3, 0), (4, 150_000), (5, 30), (5, 30), (None, 9)]
    assert_same_rows(
        LicenceIndex.build(odd_docs).scan(odd_docs), [(*row, []) for row in word_counts]
    )
    assert LicenceIndex.build(no_docs).scan(no_docs).collect() == []


def test_query_matches_sql_and_preserves_base_labels(spark, sample_dir):
    scan_df = queries.licence_scan(spark, sample_dir)
    assert_matches_corpus_sql(
        scan_df.drop("labels", "score"), queries_sql.NAMED_LICENCES_SQL, sample_dir
    )
    rows = scan_df.collect()
    assert all(
        set(row.base_labels.split(",")) <= {"", *row.labels.split(",")} for row in rows
    )
    assert all(row.score == bool(row.labels) for row in rows) and any(
        "cc-by-nc" in row.labels for row in rows
    )
