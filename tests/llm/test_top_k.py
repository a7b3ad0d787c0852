"""Tests for top-k vector search, checked against a brute-force implementation."""

import math
from operator import mul

import numpy as np
import pytest
from pyspark.sql.functions import col

from tests.comparison import assert_matches_sql, assert_rows_equal
from tests.llm.corpus import with_conflicting_columns
from tripscope.llm import queries
from tripscope.llm.top_k import SortedLists, quantize, top_k
from tripscope.sources.tables import create_small_dataframe


def create_vectors(spark, rows):
    return create_small_dataframe(
        spark, list(rows), {"vec_id": "BIGINT", "vector": "ARRAY<BIGINT>"}
    )


def brute_force_top_k(query_vectors: dict, corpus: dict, k: int) -> list[tuple]:
    results = []
    for query_id, query in query_vectors.items():
        scores = {
            i: sum(map(mul, query, v)) for i, v in corpus.items() if i != query_id
        }
        top_ids = sorted(scores, key=lambda i: (-scores[i], i))[:k]
        results += [(query_id, rank, i, scores[i]) for rank, i in enumerate(top_ids, 1)]
    return results


@pytest.mark.parametrize("limit", [1, 100, 10**9])
def test_sharded_block_search_matches_brute_force_with_ties_and_large_scores(
    spark, limit
):
    values = np.random.default_rng(limit).integers(-limit, limit + 1, (300, 6))
    values[::3] = values[0]
    corpus = dict(zip(range(-150, 150), values.tolist()))
    query_vectors = {i: vector for i, vector in corpus.items() if i % 10 == 0}
    result_df = top_k(
        create_vectors(spark, query_vectors.items()),
        create_vectors(spark, corpus.items()),
        5,
        64,
        8,
    )
    assert_rows_equal(result_df, brute_force_top_k(query_vectors, corpus, 5))


def test_search_stops_early_when_no_unseen_vector_can_qualify():
    corpus = np.random.default_rng(0).integers(-2, 3, (1600, 4)).astype(float)
    corpus[[7, 900]] = [[90, -80, 70, 0], [60, -90, 80, 5]]
    query = np.array([[1.0, -1, 1, 0]])
    excluded_mask = np.zeros((1, 1600), bool)
    top_k_mask, depth = SortedLists(corpus).search(query, excluded_mask, k=2)
    assert np.flatnonzero(top_k_mask).tolist() == [7, 900] and depth == 100


def test_handles_edge_case_vectors(spark):
    rows = [
        (1, [1, 2]),
        (1, [1, 2]),
        (2, [0]),
        (2, [3]),
        (3, []),
        (4, None),
        (5, [1, None]),
    ]
    df = with_conflicting_columns(
        create_vectors(spark, [*rows, (None, [9, 9])]), "score", "shard", "query_id"
    )
    valid_vectors = {1: [1, 2], 2: [3], 3: []}
    assert_rows_equal(
        top_k(df, df, 5, shard_rows=1),
        brute_force_top_k(valid_vectors, valid_vectors, 5),
    )
    assert top_k(df, df.limit(0), 5).isEmpty() and top_k(df.limit(0), df, 5).isEmpty()


def test_score_overflowing_int64_is_null_but_still_ranked(spark):
    corpus_df = create_vectors(spark, [(1, [1]), (2, [2**62]), (3, [-(2**62)])])
    result_df = top_k(create_vectors(spark, [(0, [8])]), corpus_df, 3)
    assert_rows_equal(result_df, [(0, 1, 2, None), (0, 2, 1, 8), (0, 3, 3, None)])


def test_quantize_rounds_down_and_returns_null_for_non_finite_input(spark):
    embeddings = [[-0.001, 0.5], [math.nan], [-math.inf], [None], None]
    df = create_small_dataframe(
        spark, list(enumerate(embeddings)), {"n": "INT", "x": "ARRAY<DOUBLE>"}
    )
    assert_rows_equal(
        df.select("n", quantize(col("x"), 256)), enumerate([[-1, 128], *[None] * 4])
    )


def test_nearest_embeddings_match_sql(spark, data_dir):
    result_df = queries.nearest_embeddings(spark, data_dir)
    assert_matches_sql(result_df, queries.NEAREST_EMBEDDINGS_SQL, data_dir)
