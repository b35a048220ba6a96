"""Tests for exact top-k search against a brute-force reference."""

import math

import numpy as np
import pytest

from edgeloom import ConfigError
from edgeloom.llm import queries, top_k
from edgeloom.llm.kernels.branch_and_bound import (
    prune_candidate_pairs,
    to_vertical_layout,
)
from tests.compare import as_dict, assert_matches_sql, close_to, rows


def brute_force_search(query_vectors, corpus_vectors, k, score_fn, sign):
    results = {}
    for query_id, query in query_vectors.items():
        scored = [
            (sign * score_fn(query, vector), vec_id)
            for vec_id, vector in corpus_vectors.items()
            if vec_id != query_id
        ]
        results |= {
            (query_id, rank): (vec_id, sign * value)
            for rank, (value, vec_id) in enumerate(sorted(scored)[:k], 1)
        }
    return results


@pytest.mark.parametrize("block_rows", [8192, 50])
def test_integer_search_with_ties_and_heavily_duplicated_vector(table, block_rows):
    vectors = dict(enumerate(np.random.default_rng(1).integers(-3, 4, (1500, 10))))
    vectors |= dict.fromkeys(range(0, 1500, 3), vectors[1])
    corpus_df = table(
        "vec_id bigint, embedding array<int>",
        *[(n, vector.tolist()) for n, vector in vectors.items()]
    )
    result_df = top_k(
        corpus_df.filter("vec_id % 20 = 0"),
        corpus_df,
        5,
        block_rows=block_rows,
        block_dimensions=3,
    )
    query_vectors = {n: vectors[n] for n in range(0, 1500, 20)}
    assert as_dict(result_df, keys=2) == brute_force_search(
        query_vectors, vectors, 5, np.dot, -1
    )


def test_top_k_by_squared_distance(table):
    vectors = dict(
        enumerate(
            np.random.default_rng(2).normal(size=(2500, 12))
            * np.geomspace(0.01, 10, 12)
        )
    )
    corpus_df = table(
        "vec_id bigint, embedding array<double>",
        *[(n, vector.tolist()) for n, vector in vectors.items()]
    )
    result_df = top_k(
        corpus_df.filter("vec_id < 10"),
        corpus_df,
        3,
        "squared_distance",
        block_dimensions=4,
    )
    expected = brute_force_search(
        {n: vectors[n] for n in range(10)},
        vectors,
        3,
        lambda a, b: np.square(a - b).sum(),
        1,
    )
    assert as_dict(result_df, keys=2) == {
        key: (vec_id, close_to(score)) for key, (vec_id, score) in expected.items()
    }


def test_pruning_discards_most_pairs_and_retains_top_k():
    vectors = np.random.default_rng(3).normal(size=(1020, 32)) * np.geomspace(
        10, 0.01, 32
    )
    layout = np.split(np.arange(32), 4)
    query_blocks = to_vertical_layout(vectors[:20], layout)
    corpus_blocks = to_vertical_layout(vectors[20:], layout)
    query_indices, candidate_indices, _ = prune_candidate_pairs(
        query_blocks, corpus_blocks, np.full((20, 5), -np.inf), False
    )
    top_indices = np.argsort(-vectors[:20] @ vectors[20:].T)[:, :5]
    assert {
        (row, neighbour) for row in range(20) for neighbour in top_indices[row]
    } <= set(zip(query_indices, candidate_indices))
    assert len(query_indices) < 20 * 1000 / 20


def test_top_k_edge_cases(table):
    invalid_rows = [
        (None, [9.0]),
        ("x", None),
        ("y", [None, 1.0]),
        ("z", [math.nan]),
        ("w", [-math.inf, 1.0]),
    ]
    valid_rows = [("a", [1.0, 2.0]), ("b", [3.0]), ("b", [3.0]), ("c", [])]
    corpus_df = table(
        "vec_id string, embedding array<float>, score int",
        *[(*row, 0) for row in valid_rows + invalid_rows]
    )
    assert rows(top_k(corpus_df, corpus_df, 1)) == [
        ("a", 1, "b", 3.0),
        ("b", 1, "a", 3.0),
        ("c", 1, "a", 0.0),
    ]
    assert rows(
        top_k(corpus_df.filter("vec_id = 'a'"), corpus_df, 9, skip_own=False).select(
            "id"
        )
    ) == [("a",), ("b",), ("c",)]
    assert (
        rows(top_k(corpus_df.limit(0), corpus_df))
        == rows(top_k(corpus_df, corpus_df.limit(0)))
        == []
    )
    with pytest.raises(ConfigError, match="metric"):
        top_k(corpus_df, corpus_df, metric="cosine")


def test_large_integer_scores_are_exact(table):
    large_value = 2**30 + 1
    corpus_df = table(
        "vec_id int, embedding array<bigint>",
        (1, [large_value, 1]),
        (2, [large_value, 0]),
        (3, [large_value, 1]),
    )
    assert rows(top_k(corpus_df.filter("vec_id = 1"), corpus_df, 1)) == [
        (1, 1, 3, large_value**2 + 1)
    ]


def test_nearest_embeddings(spark, tables_dir):
    assert_matches_sql(
        queries.nearest_embeddings(spark, tables_dir),
        queries.NEAREST_EMBEDDINGS_SQL,
        tables_dir,
    )
