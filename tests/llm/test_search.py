import math

import numpy as np
import pytest

from roadtally.llm import ball_tree, queries
from roadtally.llm.search import quantize, top_k
from tests.helpers import assert_same_rows
from tests.llm.corpus import run_sql, with_conflicting_columns

VECTOR_SCHEMA = "vec_id bigint, vector array<bigint>"


def brute_force_top_k(rows, query_rows, k):
    for query_id, query in query_rows:
        scored = sorted(
            (-sum(a * b for a, b in zip(query, vector)), i)
            for i, vector in rows
            if i != query_id
        )
        yield from (
            (query_id, rank, i, -score) for rank, (score, i) in enumerate(scored[:k], 1)
        )


def test_query_matches_reference_sql(spark, corpus_dir):
    assert_same_rows(
        queries.nearest_vectors(spark, corpus_dir),
        run_sql(queries.NEAREST_VECTORS_SQL, corpus_dir),
    )


@pytest.mark.parametrize("k", [3, 70])
def test_sharded_search_matches_brute_force_with_ties_and_duplicates(spark, k):
    values = np.random.default_rng(1).integers(-2, 3, (600, 4))
    values[::3] = 2
    rows = [
        *enumerate(values.tolist()),
        (7, values[7].tolist()),
        (9, [2, 2, 2, 2]),
        (600, [9]),
        (601, []),
    ]
    vectors = with_conflicting_columns(
        spark.createDataFrame(rows, VECTOR_SCHEMA), "shard", "score"
    )
    result = top_k(
        vectors,
        vectors.filter("vec_id % 10 = 0"),
        k,
        shard_rows=50,
        block_rows=25,
        leaf_rows=4,
    )
    assert_same_rows(
        result, brute_force_top_k(rows, [row for row in rows if row[0] % 10 == 0], k)
    )


def test_scores_are_exact_beyond_double_precision(spark):
    rows = [(i, [2**31 - 1, i]) for i in range(1, 9)]
    vectors = spark.createDataFrame(rows, VECTOR_SCHEMA)
    assert_same_rows(
        top_k(vectors, vectors, 2, leaf_rows=1), brute_force_top_k(rows, rows, 2)
    )


def test_ball_tree_prunes_branches_using_clusters_and_score_threshold():
    rng = np.random.default_rng(2)
    vectors = np.repeat(rng.integers(-100, 100, (40, 8)), 100, axis=0) + rng.integers(
        -2, 3, (4000, 8)
    )
    ids = np.arange(4000)

    def count_computed_scores(min_score: int) -> int:
        top_results = ball_tree.TopKResults(
            5, np.array([min_score]), np.array([ball_tree.SENTINEL_ID])
        )
        return ball_tree.search(
            ids, vectors, ids[:1], vectors[:1], top_results, leaf_rows=16
        )

    assert 0 < count_computed_scores(ball_tree.SENTINEL_SCORE) < 800
    assert count_computed_scores(10**6) == 0


def test_excludes_invalid_embeddings(spark):
    invalid_embeddings = [
        None,
        [None, 1.0],
        [math.nan, 1.0],
        [-math.inf, 1.0],
        [1e30, 1.0],
    ]
    rows = [(0, [-0.001, 0.5]), (None, [1.0, 1.0]), *enumerate(invalid_embeddings, 1)]
    vectors = quantize(
        spark.createDataFrame(rows, "vec_id bigint, embedding array<float>")
    )
    assert_same_rows(vectors, [(0, [-1, 32])])
    assert top_k(vectors, vectors, 3).collect() == []


def test_handles_empty_inputs(spark):
    empty_df = spark.createDataFrame([], VECTOR_SCHEMA)
    single_row_df = spark.createDataFrame([(1, [1])], VECTOR_SCHEMA)
    assert (
        top_k(empty_df, single_row_df, 3).collect()
        == top_k(single_row_df, empty_df, 3).collect()
        == []
    )
