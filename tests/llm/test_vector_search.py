"""Test tiled top-k search against a brute-force ranking in exact integer arithmetic."""

import random

import pytest
from pyspark.sql import functions as F

from leadlight.llm.vector_search import quantize, find_top_k_matches
from tests.support import make_dataframe, to_sorted_tuples

SCHEMA = "vec_id long, vector array<long>"


def brute_force_top_k(queries, candidates, k):
    for query_id, query in queries:
        scores = [
            (n, sum(a * b for a, b in zip(query, vector))) for n, vector in candidates
        ]
        ranked = sorted(
            (-max(min(s, 2**63 - 1), -(2**63)), n) for n, s in scores if n != query_id
        )
        yield from (
            (query_id, rank, n, -s) for rank, (s, n) in enumerate(ranked[:k], 1)
        )


@pytest.mark.parametrize("size", [1, 3_000, 2**30, 2**40])
def test_results_are_exact_across_many_tiles_and_merges(spark, size):
    rng = random.Random(size)
    rows = [(n - 20, [rng.randint(-size, size) for _ in range(4)]) for n in range(150)]
    rows += [(n, rows[0][1]) for n in range(200, 260)]
    queries_df = make_dataframe(spark, SCHEMA, rows[::9])
    candidates_df = make_dataframe(spark, SCHEMA, rows)
    matches_df = find_top_k_matches(
        queries_df, candidates_df, 5, block_rows=10, shard_rows=30, fan_in=3
    )
    assert sorted(to_sorted_tuples(matches_df)) == sorted(
        brute_force_top_k(rows[::9], rows, 5)
    )


def test_handles_edge_case_vectors_duplicates_column_collisions_and_empty_tables(spark):
    valid_rows = [(1, [1, 2, 3]), (2, [-4]), (3, [])]
    rows = [*valid_rows, valid_rows[0], (4, None), (5, [1, None]), (None, [9, 9, 9])]
    df = make_dataframe(spark, SCHEMA, rows).withColumns(
        {"block": F.lit("a"), "score": F.lit("b")}
    )
    assert sorted(to_sorted_tuples(find_top_k_matches(df, df, 5))) == sorted(
        brute_force_top_k(valid_rows, valid_rows, 5)
    )
    assert find_top_k_matches(df.limit(0), df, 5).count() == 0
    assert find_top_k_matches(df, df.limit(0), 5).count() == 0


def test_quantize_rounds_down_and_rejects_non_finite_values(spark):
    embeddings = [[0.5, -0.001], [], None, [None], [float("nan")], [1.0, float("-inf")]]
    df = make_dataframe(spark, "embedding array<float>", zip(embeddings))
    actual = [row[0] for row in df.select(quantize(F.col("embedding"))).collect()]
    assert actual == [[128, -1], [], None, None, None, None]
