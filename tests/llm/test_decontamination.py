"""Benchmark items are found as they stand and with other parameters, and clean documents are left alone."""

import re

import pytest

from matchlens.llm import queries
from matchlens.llm.decontamination import drop_leaks, find_leaks
from matchlens.llm.tables import CORPUS_SCHEMAS, load_corpus_table
from matchlens.sources.tables import create_small_df
from tests.compare import assert_same_rows
from tests.llm.corpora import make_documents, random_text, random_words

# Synthetic benchmark questions.
WORD_PROBLEM_TEMPLATE = (
    "{0} runs {2} {4} before lunch while {1} walks only {3} {4} in the park, so how many more {5} than {6} does {7} "
    "cover if the ticket costs ${8}?"
)
BENCHMARK_ITEMS = [
    (
        1,
        WORD_PROBLEM_TEMPLATE.format(
            "Tom", "Ann", 12, 5, "miles", "miles", "Ann", "Tom", 3
        ),
    ),
    (2, "Which river flows through the old capital?"),
    (3, "2 3 5 7 11 13 17 19 23 29 31 37 41 43"),
    (4, "Is it so?"),
    (5, None),
    (6, ""),
]
TEXTS = {
    "plain": BENCHMARK_ITEMS[0][1],
    "shouted": "!! ".join(BENCHMARK_ITEMS[0][1].upper().split()),
    "lower case": BENCHMARK_ITEMS[0][1].lower().replace(" ", "\n"),
    "headline": BENCHMARK_ITEMS[0][1].title(),
    "other parameters": WORD_PROBLEM_TEMPLATE.format(
        "Zoë", "Raj", "1,500.5", 7, "km", "km", "Raj", "Zoë", 40
    ),
    "inconsistent names": WORD_PROBLEM_TEMPLATE.format(
        "Zoë", "Raj", 9, 7, "km", "km", "Kim", "Lee", 40
    ),
    "one name for two": WORD_PROBLEM_TEMPLATE.format(
        "Raj", "Raj", 9, 9, "km", "km", "Raj", "Raj", 40
    ),
    "other kind of unit": WORD_PROBLEM_TEMPLATE.format(
        "Tom", "Ann", 12, 5, "hours", "hours", "Ann", "Tom", 3
    ),
    "a fragment": "how many more miles than Ann does Tom cover",
    "short item": BENCHMARK_ITEMS[1][1],
    "the same figures": BENCHMARK_ITEMS[2][1],
    "other figures": " ".join(map(str, range(100, 140))),
    "too short to tell": BENCHMARK_ITEMS[3][1],
}
EXPECTED_LEAKS = {
    "plain": (1, 0),
    "shouted": (1, 0),
    "lower case": (1, 0),
    "headline": (1, 0),
    "other parameters": (1, 10),
    "short item": (2, 0),
    "the same figures": (3, 0),
}


def make_benchmark(spark, items):
    return create_small_df(spark, items, CORPUS_SCHEMAS["benchmark"])


def collect_leaks(spark, items, texts):
    """Return (matched_tokens, changed_slots) for each leak, keyed by (text index, item index)."""
    leaks = find_leaks(
        make_documents(spark, enumerate(texts)),
        make_benchmark(spark, list(enumerate(items))),
    ).collect()
    return {
        (leak.doc_id, leak.item_id): (leak.matched_tokens, leak.changed_slots)
        for leak in leaks
    }


@pytest.mark.parametrize("joins", ["broadcast", "shuffled"])
def test_leaks_require_same_template_and_consistent_slots(spark, request, joins):
    if joins == "shuffled":
        request.getfixturevalue("no_broadcast")
    case_names = list(TEXTS)
    docs = make_documents(
        spark,
        [
            (doc_id, f"{random_text(name, 20)}. {TEXTS[name]}")
            for doc_id, name in enumerate(case_names)
        ],
    )
    leaks = find_leaks(
        docs, make_benchmark(spark, BENCHMARK_ITEMS + BENCHMARK_ITEMS[:1])
    ).collect()
    assert sorted(
        (case_names[leak.doc_id], (leak.item_id, leak.changed_slots)) for leak in leaks
    ) == sorted(EXPECTED_LEAKS.items())
    for leak in leaks:
        assert (leak.first_token, leak.last_token, leak.matched_tokens) == (
            20,
            19 + leak.item_tokens,
            leak.item_tokens,
        )


def test_detects_slot_heavy_questions_but_not_unrelated_number_sequences(spark):
    # Synthetic questions and leaked copies.
    items = [
        "Tom drives 60 miles in 2 hours and Ann drives 90 miles in 3 hours. Who is faster?",
        "Tom ran 5 km and Ann ran 3 km on Monday. How far did Tom and Ann run?",
        "What is 15% of 80?",
        "2 3 5 7 11 13 17 and 19 23 29 31 37 41 43",
    ]
    texts = [
        "Raj drives 80 km in 4 hours and Zoe drives 70 km in 5 hours. Who is faster?",
        "Raj ran 8 miles and Zoe ran 6 miles on Friday. How far did Raj and Zoe run?",
        "What is 20% of 90?",
        items[3],
        "50 51 52 53 54 55 56 and 57 58 59 60 61 62 63",
        "Tom Drives 60 Miles in 2 Hours and Ann Drives 90 Miles in 3 Hours. Who is Faster?",
    ]
    expected = {
        (0, 0): (18, 8),
        (1, 1): (18, 9),
        (2, 2): (6, 2),
        (3, 3): (15, 0),
        (5, 0): (18, 0),
    }
    assert collect_leaks(spark, items, texts) == expected


def test_detects_verbatim_span_in_passage_with_inconsistent_slots(spark):
    # Synthetic question.
    question = (
        "A farmer packs {} boxes with 4 apples in each and then takes them all to the market, where he sells half of "
        "the boxes before noon. How many apples does he still have after that?"
    )
    texts = [question.format(6), question.format(6).partition(" to the market")[0]]
    assert collect_leaks(spark, [question.format(4)], texts) == {(0, 0): (32, 0)}


def test_detects_chinese_and_japanese_questions_embedded_in_text(spark):
    # Synthetic questions and leaked copies.
    items = [
        "哪一条河流经过这座古老的首都？",
        "古い首都のタワーの横を流れる川はどれですか。",
        "他买了5个苹果",
        "是吗？",
    ]
    texts = [
        f"老师问{items[0]}",
        f"ところでQ{items[1]}",
        "昨天他买了12个苹果和梨",
        items[3],
        "这座城市没有河流。",
    ]
    assert collect_leaks(spark, items, texts) == {
        (0, 0): (14, 0),
        (1, 1): (21, 0),
        (2, 2): (7, 1),
    }


def test_drop_leaks_checks_full_text_of_each_edge_case_row(spark, odd_docs):
    long_doc_suffix = " ".join(random_words("long", 150_000)[-15:])
    null_id_text = random_text("stray", 9)
    clean_df = drop_leaks(
        odd_docs, make_benchmark(spark, [(1, long_doc_suffix), (None, null_id_text)])
    )
    assert clean_df.columns == odd_docs.columns
    assert_same_rows(clean_df, odd_docs.filter("doc_id IN (1, 2, 3, 5)"))


def test_empty_tables_have_no_leaks(spark, no_docs):
    assert find_leaks(no_docs, make_benchmark(spark, BENCHMARK_ITEMS)).count() == 0
    assert drop_leaks(
        make_documents(spark, BENCHMARK_ITEMS), make_benchmark(spark, [])
    ).count() == len(BENCHMARK_ITEMS)


def test_query_matches_brute_force_13_gram_search(spark, sample_dir):
    def extract_ngrams(text):
        words = re.findall(r"\w+", text.upper())
        return {tuple(words[start : start + 13]) for start in range(len(words) - 12)}

    docs, items = (
        load_corpus_table(spark, sample_dir, name).collect()
        for name in ("documents", "benchmark")
    )
    item_ngrams = {item.item_id: extract_ngrams(item.text) for item in items}
    doc_ngrams = {doc.doc_id: extract_ngrams(doc.text) for doc in docs}
    expected = [
        (doc_id, item_id)
        for doc_id in doc_ngrams
        for item_id in item_ngrams
        if doc_ngrams[doc_id] & item_ngrams[item_id]
    ]
    leaks = queries.benchmark_leaks(spark, sample_dir)
    assert expected
    assert_same_rows(leaks.select("doc_id", "item_id"), expected)
