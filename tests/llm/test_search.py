"""Test top-k inner product search against brute-force scoring of all pairs."""

import random

import duckdb
import numpy as np
import pytest

from leadmill.llm.queries import best_matching_vectors
from leadmill.llm.queries_sql import TOP_INNER_PRODUCTS_SQL
from leadmill.llm.search import BallTreeNode, BallTreeSearch, top_inner_products
from tests.llm import brute_force
from tests.llm.corpus import write_corpus
from tests.support import assert_same_rows, rows

SCHEMA = "vec_id LONG, embedding ARRAY<LONG>"


def test_query_matches_sql_on_edge_cases(spark, corpus_dir):
    with duckdb.connect() as conn:
        conn.read_parquet(f"{corpus_dir}/embeddings.parquet").create_view("embeddings")
        expected = conn.sql(TOP_INNER_PRODUCTS_SQL).fetchall()
    assert len(expected) == 15 * 20
    assert_same_rows(best_matching_vectors(spark, corpus_dir).collect(), expected)


def test_sharded_search_handles_ties_duplicates_and_ragged_vectors(spark):
    rng = random.Random(0)
    corpus = [
        (vec_id, [rng.randint(-2, 2) for _ in range(rng.randrange(4))])
        for vec_id in range(300)
    ]
    corpus += [
        corpus[1],
        (400, [2**31 + 1, 1]),
        (401, [2**31 + 1, 2]),
        (402, [2**31 + 1, 3]),
    ]
    queries = [*corpus[:300:13], corpus[-1]]
    queries_df = spark.createDataFrame([*queries, queries[0]], SCHEMA)
    corpus += [(403, [0, 2**61]), (404, [1, 2**61 - 1])]
    corpus_df = spark.createDataFrame(corpus, SCHEMA)
    actual = top_inner_products(
        queries_df, corpus_df, 7, shard_rows=20, block_rows=10
    ).collect()
    assert_same_rows(actual, brute_force.top_inner_products(queries, corpus, 7))


def test_includes_finite_vectors_of_any_magnitude(spark, tmp_path):
    vectors = [
        (0, [1, 0]),
        (1, [5e7, 0]),
        (2, [0.5, 0, 2.0**100, -(2.0**99)]),
        (20, [0, 5e7, 1, 2]),
    ]
    quantized = [
        (vec_id, [int(64 * value) for value in vector]) for vec_id, vector in vectors
    ]
    actual = best_matching_vectors(
        spark, write_corpus(tmp_path, [], [], vectors)
    ).collect()
    assert len(actual) == 6
    assert_same_rows(
        actual, brute_force.top_inner_products(quantized[::3], quantized, 20)
    )


def test_overflow_raises_only_for_returned_scores(spark):
    vectors_df = spark.createDataFrame(
        [(1, [2**40]), (2, [3]), (3, [-(2**40)])], SCHEMA
    )
    assert rows(top_inner_products(vectors_df.limit(1), vectors_df, 1)) == [
        (1, 1, 2, 3 * 2**40)
    ]
    with pytest.raises(Exception, match="a score of query 1 does not fit a long"):
        top_inner_products(vectors_df.limit(1), vectors_df, 2).collect()


def test_float_vectors_with_fewer_than_k_candidates(spark):
    vectors_df = spark.createDataFrame(
        [(1, [0.5, 1.0]), (2, [-1.5, 0.25])], "vec_id LONG, embedding ARRAY<DOUBLE>"
    )
    assert_same_rows(
        top_inner_products(vectors_df, vectors_df, 5).collect(),
        [(1, 1, 2, -0.5), (2, 1, 1, -0.5)],
    )


def test_ball_tree_prunes_most_clustered_points():
    rng = np.random.default_rng(0)
    points = rng.integers(-500, 500, (32, 16)).repeat(128, axis=0) + rng.integers(
        -5, 5, (4096, 16)
    )
    search = BallTreeSearch(points[::100], np.full(41, -(2**62)), k=5)
    search.run(
        BallTreeNode(points, np.arange(4096), leaf_rows=32), points, np.arange(4096)
    )
    assert np.array_equal(search.scores, -np.sort(-points[::100] @ points.T)[:, :5])
    assert search.compared < 0.3 * 41 * 4096
