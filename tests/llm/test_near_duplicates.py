"""Tests for near-duplicate grouping, checked against brute-force pairwise Jaccard similarity."""

import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from matchlens.llm import near_duplicates as module
from matchlens.llm import queries, queries_sql
from matchlens.llm.components import connected_components
from matchlens.llm.minhash import SimilaritySettings, permute
from matchlens.llm.near_duplicates import drop_near_duplicates, near_duplicates
from matchlens.sources.tables import create_small_df
from tests.compare import assert_same_rows
from tests.llm.corpora import (
    assert_matches_corpus_sql,
    make_documents,
    random_text,
    random_words,
    with_conflicting_columns,
)


def shingles(text):
    words = re.findall(rb"[^ \t-\r]+", (text or "").encode().lower())
    return (
        {tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def reference_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def brute_force_near_duplicates(rows, threshold_percent):
    shingle_sets = {doc_id: shingles(text) for doc_id, text in rows}
    edges = [
        (a, b)
        for a, b in combinations(shingle_sets, 2)
        if shingle_sets[a] and shingle_sets[b]
    ]
    edges = [
        (a, b)
        for a, b in edges
        if 100 * len(shingle_sets[a] & shingle_sets[b])
        >= threshold_percent * len(shingle_sets[a] | shingle_sets[b])
    ]
    return [
        (node, len(shingle_sets[node]), component_id, node == component_id)
        for node, component_id in reference_connected_components(
            shingle_sets, edges
        ).items()
    ]


def make_overlapping_corpus():
    """Build groups that pivot comparisons cannot resolve: near-threshold copies, a chain and a widely shared passage."""
    rng = random.Random(1)

    def apply_random_edits(words, num_edits):
        replacements = dict.fromkeys(
            rng.sample(range(len(words)), num_edits), f"edit{rng.random()}"
        )
        return " ".join(
            replacements.get(position, word) for position, word in enumerate(words)
        )

    texts = [
        apply_random_edits(random_words("base", 200), rng.randint(1, 5))
        for _ in range(120)
    ]
    texts += [
        " ".join(random_words("chain", 400)[start : start + 150])
        for start in range(0, 120, 10)
    ]
    texts += [
        f"{random_text('shared', 80)} {random_text(seed, rng.choice([3, 7, 9, 12, 30]))}"
        for seed in range(120)
    ]
    texts += [
        random_text("edge", 21),
        random_text("edge", 24),
        random_text("beyond", 20),
        random_text("beyond", 23),
    ]
    texts += [
        "Two words",
        "two\tWORDS ",
        "two words more",
        "É",
        "é",
        "",
        "",
        None,
        *[texts[0]] * 60,
    ]
    rng.shuffle(texts)
    return list(enumerate(texts, start=-10))


@pytest.mark.parametrize(
    "layout", ["as in production", "tiny tiles and shuffled joins"]
)
def test_groups_match_brute_force_connected_components(
    spark, monkeypatch, request, layout
):
    if layout != "as in production":
        monkeypatch.setattr(module, "TILE_ROWS", 16)
        request.getfixturevalue("no_broadcast")
    rows = make_overlapping_corpus()
    assert_same_rows(
        near_duplicates(make_documents(spark, rows), SimilaritySettings(85)),
        brute_force_near_duplicates(rows, 85),
    )


def test_large_group_connected_only_by_last_member_takes_linear_work(
    spark, monkeypatch
):
    monkeypatch.setattr(module, "TILE_ROWS", 16)
    copies = [
        (doc_id, f"{random_text('original', 104)} {random_text(doc_id, 12)}")
        for doc_id in range(2_000)
    ]
    screened_counts = []
    original_plausible_pairs = module._plausible_pairs

    def spy_plausible_pairs(members, *args):
        screened_counts.append(
            members.filter("NOT in_main").groupBy().sum("members").first()[0] or 0
        )
        return original_plausible_pairs(members, *args)

    monkeypatch.setattr(module, "_plausible_pairs", spy_plausible_pairs)
    groups = near_duplicates(
        make_documents(spark, [*copies, (2_000, random_text("original", 104))]),
        SimilaritySettings(85),
    )
    assert {row.component_id for row in groups.collect()} == {0}
    assert sum(screened_counts) < 3 * SimilaritySettings(85).bands * len(copies)


def test_minhash_signatures_estimate_jaccard_similarity():
    settings = SimilaritySettings(percent=50)
    texts = [random_text(1, 1004), random_text(1, 604), random_text(2, 1000)]
    full_sig, prefix_sig, unrelated_sig = settings.signatures(
        settings.sets(pa.array(texts))
    )
    assert (full_sig == prefix_sig).mean() == pytest.approx(0.6, abs=0.04) and (
        full_sig == unrelated_sig
    ).mean() < 0.01


def test_permutations_are_injective_and_lsh_false_negative_rate_is_negligible():
    assert len(
        np.unique(permute(np.arange(0, 2**32, 4099, dtype=np.uint32), key=3))
    ) == len(range(0, 2**32, 4099))
    assert (1 - 0.85**5) ** SimilaritySettings(
        85
    ).bands < 1e-6 and SimilaritySettings(100).bands == 1
    with pytest.raises(ValueError, match="percent"):
        SimilaritySettings(0)


def test_connected_components_of_shuffled_path_star_and_cycles(spark, capsys):
    path = random.Random(1).sample(range(100, 124), 24)
    edges = [
        *zip(path, path[1:], strict=False),
        *((99, leaf) for leaf in range(50)),
        (70, 70),
        (71, 72),
        (72, 71),
    ]
    expected_components = reference_connected_components(range(124), edges)
    components_df = connected_components(
        create_small_df(spark, [*edges, (None, 80)], "one bigint, other bigint")
    )
    assert_same_rows(
        components_df,
        [
            (node, component)
            for node, component in expected_components.items()
            if node != component
        ],
    )
    components_df.explain("cost")
    assert re.search(
        r"sizeInBytes=[\d.]+ (B|KiB)", capsys.readouterr().out
    ), "the size estimate grew with the steps"


def test_deduplication_keeps_one_row_per_group_with_edge_case_rows(spark, odd_docs):
    extra_rows = [
        (6, random_text("long", 149_000)),
        (7, ""),
        (None, random_text("stray", 9)),
        (8, "first text"),
        (8, "second text"),
    ]
    docs = odd_docs.union(
        with_conflicting_columns(
            make_documents(spark, [*extra_rows, (9, "second text")])
        )
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    text_lengths = [
        (1, None),
        (2, 0),
        (3, 4),
        (4, len(random_text("long", 150_000))),
        (5, len(random_text("twice", 30))),
        (7, 0),
    ]
    expected = [
        *text_lengths,
        (8, len("first text")),
        *[(None, len(random_text("stray", 9)))] * 2,
    ]
    assert_same_rows(
        deduplicated_df.selectExpr("doc_id", "length(text)", "node"),
        [(*row, "own node") for row in expected],
    )


def test_empty_table_has_no_groups(no_docs):
    assert near_duplicates(no_docs).collect() == []


def test_query_matches_sql(spark, sample_dir):
    groups = queries.near_duplicate_groups(spark, sample_dir)
    assert_matches_corpus_sql(groups, queries_sql.NEAR_DUPLICATE_GROUPS_SQL, sample_dir)
