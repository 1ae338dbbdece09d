"""Tests for histogram-based top-k selection, checked against a full sort of all scores."""

import math
import random

import pytest

from matchlens.llm import queries, queries_sql
from matchlens.llm.tables import CORPUS_SCHEMAS
from matchlens.llm.top_k import quantise, top_k
from matchlens.sources.tables import create_small_df
from tests.compare import assert_same_rows
from tests.llm.corpora import assert_matches_corpus_sql, with_conflicting_columns


def search(spark, vectors, k, **options):
    vectors_df = with_conflicting_columns(
        create_small_df(spark, vectors.items(), "vec_id bigint, vector array<bigint>")
    )
    return top_k(vectors_df.filter("vec_id % 10 = 0"), vectors_df, k, **options)


def brute_force_top_k(vectors, k):
    for query_id in (vec_id for vec_id in vectors if vec_id % 10 == 0):
        scores = {
            vec_id: sum(map(int.__mul__, vectors[query_id], vector))
            for vec_id, vector in vectors.items()
        }
        top_ids = sorted(
            vectors.keys() - {query_id}, key=lambda vec_id: (-scores[vec_id], vec_id)
        )[:k]
        yield from (
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_ids, start=1)
        )


@pytest.mark.parametrize(
    "largest", [9, 10**8], ids=["many ties", "scores beyond doubles"]
)
def test_top_k_is_exact_across_tiles_with_duplicate_and_short_vectors(spark, largest):
    rng = random.Random(1)
    vectors = {
        vec_id: [rng.randint(-largest, largest) for _ in range(rng.randint(0, 4))]
        for vec_id in range(-50, 250)
    }
    vectors |= {
        vec_id: [largest, largest, 1, vec_id % 2] for vec_id in range(0, 250, 3)
    }
    assert_same_rows(
        search(spark, vectors, 5, block_cells=100), brute_force_top_k(vectors, 5)
    )


@pytest.mark.parametrize(
    "vectors",
    [{}, {0: [1]}, {0: [0], 1: [0]}, {0: [3], 1: [-3], 2: [3], 10: [-1]}],
    ids=len,
)
def test_returns_all_candidates_when_fewer_than_k(spark, vectors):
    assert_same_rows(search(spark, vectors, 5), brute_force_top_k(vectors, 5))


def test_invalid_vectors_are_filtered_out(spark):
    invalid_vectors = [None, [1.0, None], [math.nan], [math.inf], [-math.inf], [1e30]]
    rows = [
        *enumerate(invalid_vectors),
        (None, [1.0]),
        (7, [0.5, -0.001]),
        (7, [0.75]),
        (8, []),
    ]
    embeddings = with_conflicting_columns(
        create_small_df(spark, rows, CORPUS_SCHEMAS["embeddings"])
    )
    assert_same_rows(quantise(embeddings), [(7, [128, -1]), (8, [])])
    with pytest.raises(ValueError, match="at least 1"):
        top_k(embeddings, embeddings, 0)


def test_query_matches_sql(spark, sample_dir):
    assert_matches_corpus_sql(
        queries.nearest_embeddings(spark, sample_dir),
        queries_sql.NEAREST_EMBEDDINGS_SQL,
        sample_dir,
    )
