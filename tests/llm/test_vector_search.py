"""Test pivot-distance vector search against brute-force scoring of all pairs."""

import math

import numpy as np
import pytest

from stockloom.llm import vector_search
from stockloom.llm.vector_search import (
    build_index,
    quantize,
    compute_score_upper_bounds,
    top_inner_products,
)
from tests.helpers import evaluate, make_df, collect_sorted
from tests.llm.corpus import with_extra_columns

VECTOR_SCHEMA = "vec_id long, vector array<long>"


def brute_force_top_k(rows, queries, k):
    results = []
    for query_id, query in queries:
        scores = [
            (-sum(a * b for a, b in zip(query, v)), i) for i, v in rows if i != query_id
        ]
        results += [
            (query_id, n + 1, i, -score)
            for n, (score, i) in enumerate(sorted(scores)[:k])
        ]
    return results


def generate_clustered_vectors(count):
    rng = np.random.default_rng(0)
    centroids = rng.integers(-200, 200, (12, 6))
    return centroids[rng.integers(12, size=count)] + rng.integers(-4, 5, (count, 6))


@pytest.mark.parametrize("shard_rows", [5000, 400])
def test_results_are_exact_with_ties_and_many_duplicates(spark, shard_rows):
    vectors = generate_clustered_vectors(2000)
    vectors[::3] = vectors[0]
    vectors[50] = 0
    rows = list(enumerate(vectors.tolist()))
    vectors_df = make_df(spark, VECTOR_SCHEMA, rows)
    index = build_index(vectors_df, shard_rows=shard_rows, sample_rows=300)
    result_df = top_inner_products(
        index, vectors_df.filter("vec_id % 25 = 0"), 5, block_rows=30
    )
    assert collect_sorted(result_df) == brute_force_top_k(rows, rows[::25], 5)


def test_upper_bounds_are_valid_and_prune_most_annuli(spark):
    vectors = generate_clustered_vectors(3000)
    index = build_index(make_df(spark, VECTOR_SCHEMA, enumerate(vectors.tolist())))
    annuli = index.annuli.toArrow()
    queries = vectors[:50]
    annulus_matrices = [
        vector_search.get_annulus_rows(annuli, n, 6)[1] for n in range(len(annuli))
    ]
    assert {matrix.dtype.name for matrix in annulus_matrices} == {"int16"}
    max_scores = np.column_stack(
        [(queries @ matrix.T).max(axis=1) for matrix in annulus_matrices]
    )
    bounds = compute_score_upper_bounds(queries, annuli, index.pivots)
    assert (
        sum(map(len, annulus_matrices)) == len(vectors) and (bounds >= max_scores).all()
    )
    assert (bounds < max_scores.max(axis=1, keepdims=True)).mean() > 0.8


def test_queries_skip_most_shards(spark, monkeypatch):
    original_tiles = vector_search._tiles
    probe_counts = []

    def spy_on_tiles(*args):
        queries_df, annuli_df = original_tiles(*args)
        probe_counts.append(queries_df.count())
        return queries_df, annuli_df

    monkeypatch.setattr(vector_search, "_tiles", spy_on_tiles)
    rows = list(enumerate(generate_clustered_vectors(4000).tolist()))
    vectors_df = make_df(spark, VECTOR_SCHEMA, rows)
    result_df = top_inner_products(
        build_index(vectors_df, shard_rows=100), vectors_df.filter("vec_id < 50"), 5
    )
    assert collect_sorted(result_df) == brute_force_top_k(rows, rows[:50], 5)
    assert probe_counts[0] == 50 and sum(probe_counts) < 0.25 * 50 * 40


def test_handles_edge_case_vectors_and_fewer_than_k_candidates(spark):
    valid = [(1, [2**30 + 1, 1]), (2, [2**30 + 1, 2]), (3, [-1]), (4, [])]
    ignored = [(5, None), (6, [1, None]), (None, [9, 9]), valid[0]]
    vectors_df = with_extra_columns(
        make_df(spark, VECTOR_SCHEMA, valid + ignored), "id", "hash", "score"
    )
    assert collect_sorted(
        top_inner_products(build_index(vectors_df), vectors_df, 5)
    ) == brute_force_top_k(valid, valid, 5)
    assert top_inner_products(build_index(vectors_df.limit(0)), vectors_df, 5).isEmpty()
    assert top_inner_products(build_index(vectors_df), vectors_df.limit(0), 5).isEmpty()


def test_quantize_rounds_down_and_maps_non_finite_values_to_null(spark):
    vectors = [[0.5, -0.001, math.nan, -math.inf, None], None]
    quantized = evaluate(
        spark, lambda vector: quantize(vector, 256), "v array<float>", vectors
    )
    assert quantized == [[128, -1, None, None, None], None]
