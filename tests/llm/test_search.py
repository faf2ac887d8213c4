"""Tests for top-k inner product search against a brute-force, all-pairs reference."""

import numpy as np
import pytest

from tablewright.llm import queries, queries_sql
from tablewright.llm.search import NormSortedIndex, quantize, top_inner_products
from tests.comparison import rows_of, run_sql
from tests.llm.corpora import create_df


def reference_top_k(query_vectors, corpus_vectors, k, skip_own_id=True):
    results = []
    for query_id, query in query_vectors:
        scores = sorted(
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in corpus_vectors
            if not (skip_own_id and vec_id == query_id)
        )
        results += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(scores[:k], 1)
        ]
    return sorted(results)


@pytest.mark.parametrize(
    "shape", ["few values", "uneven lengths", "a third alike", "huge"]
)
def test_pruning_preserves_exact_top_k(shape):
    rng = np.random.default_rng(0)
    vectors = {
        "few values": rng.integers(-1, 2, (5000, 6)),
        "uneven lengths": rng.normal(size=(5000, 24)) * rng.lognormal(3, 1, (5000, 1)),
        "a third alike": np.where(
            np.arange(5000)[:, None] % 3, rng.normal(0, 30, (5000, 24)), 25
        ),
        "huge": 10**9 + rng.integers(0, 3, (5000, 8)),
    }[shape].astype(np.int64)
    vectors[100] = 0
    ids = rng.permutation(5000)
    index = NormSortedIndex(ids, vectors, k=5)
    rows, neighbor_ids, scores = index.search(vectors[::20], ids[::20])
    for row, query_index in enumerate(range(0, 5000, 20)):
        exact_scores = vectors @ vectors[query_index]
        top_indices = [
            i for i in np.lexsort([ids, -exact_scores])[:6] if i != query_index
        ][:5]
        assert neighbor_ids[rows == row].tolist() == ids[top_indices].tolist()
        assert scores[rows == row].tolist() == exact_scores[top_indices].tolist()
    assert shape == "huge" or index.scored_pairs < 0.1 * 250 * 5000


@pytest.mark.parametrize(("kind", "skip_own_id"), [("int", True), ("double", False)])
def test_search_with_query_and_corpus_blocks_matches_reference(
    spark, kind, skip_own_id
):
    rows = list(enumerate(np.random.default_rng(1).integers(-3, 4, (300, 4)).tolist()))
    vectors = create_df(spark, f"vec_id long, embedding array<{kind}>", rows)
    actual = top_inner_products(
        vectors.filter("vec_id % 2 = 0"), vectors, 3, skip_own_id, 200
    )
    assert rows_of(actual) == reference_top_k(rows[::2], rows, 3, skip_own_id)


def test_search_drops_invalid_vectors_and_deduplicates_ids(spark):
    valid_rows = [
        (0, [1.0, 2.0]),
        (1, [1.0, 2.0]),
        (2, [3.0]),
        (3, []),
        (4, [-1.0, 0.0, 9.0]),
    ]
    invalid_vectors = [
        None,
        [1.0, None],
        [float("nan")],
        [float("-inf")],
        [1e300],
        [1e10, 1e10],
    ]
    rows = [
        *valid_rows,
        valid_rows[0],
        (2, [2.0]),
        (None, [5.0]),
        *enumerate(invalid_vectors, start=5),
    ]
    vectors = create_df(spark, "vec_id long, embedding array<double>", rows)
    vectors = vectors.withColumn("embedding", quantize("embedding", scale=1))
    vectors = vectors.selectExpr("*", "'x' AS score", "'x' AS query_block")
    assert rows_of(top_inner_products(vectors, vectors, k=9)) == reference_top_k(
        valid_rows, valid_rows, 9
    )


def test_quantize_rounds_components_down(spark):
    vectors = create_df(spark, "embedding array<float>", [([0.5, -0.001, 0.0039],)])
    assert vectors.select(quantize("embedding")).first()[0] == [128, -1, 0]


def test_empty_queries_or_corpus_return_no_rows(spark):
    vectors = create_df(
        spark, "vec_id long, embedding array<int>", [(1, [1]), (2, [2])]
    )
    assert top_inner_products(vectors.limit(0), vectors).collect() == []
    assert top_inner_products(vectors, vectors.limit(0)).collect() == []


def test_query_matches_reference_sql(spark, large_sample_dir):
    expected = run_sql(large_sample_dir, queries_sql.NEAREST_VECTORS_SQL)
    assert rows_of(queries.nearest_vectors(spark, large_sample_dir)) == sorted(expected)
