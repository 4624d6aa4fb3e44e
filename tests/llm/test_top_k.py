"""Tests for threshold-based top-k search against a brute-force reference."""

import math
import random

import pytest
from pyspark.sql import functions as F

from epitally.execution import create_small_dataframe
from epitally.llm.top_k import SearchSettings, quantize, top_k_search
from tests.support import assert_rows_equal


def brute_force_top_k(queries, candidates, k, skip_self):
    for query_id, query in queries:
        eligible = [row for row in candidates if not (skip_self and row[0] == query_id)]
        ranked = sorted(
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in eligible
        )
        yield from (
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(ranked[:k], 1)
        )


def search(spark, queries, candidates, *args):
    queries_df = create_small_dataframe(
        spark, queries, "query_id long, vector array<long>"
    )
    candidates_df = create_small_dataframe(
        spark, candidates, "vec_id long, vector array<long>"
    )
    return top_k_search(queries_df.withColumn("cutoff", F.lit(9)), candidates_df, *args)


@pytest.mark.parametrize(
    ("reach", "n_lists", "skip_self"),
    [(2, 2, True), (50_000, 3, False), (3 * 10**8, 9, True)],
)
def test_matches_brute_force_with_ties_and_large_scores(
    spark, reach, n_lists, skip_self
):
    rng = random.Random(reach)
    vectors = [[rng.randint(-reach, reach) for _ in range(7)] for _ in range(400)]
    candidates = list(enumerate(vectors + vectors[:1] * 200))
    queries = [*candidates[::40], (-1, [0] * 7)]
    result_df = search(
        spark, queries, candidates, 5, skip_self, SearchSettings(n_lists, 70, 6)
    )
    assert_rows_equal(result_df, brute_force_top_k(queries, candidates, 5, skip_self))


def test_handles_invalid_vectors_negative_scores_and_fewer_than_k_candidates(spark):
    valid_rows = [(1, [-3, -1, -2]), (2, [5]), (3, []), (4, [1, 1, 1, 1])]
    bad_rows = [
        (5, None),
        (6, [1, None]),
        (None, [9]),
        (7, [2**62]),
        (2, [5]),
        (2, [6]),
    ]
    assert_rows_equal(
        search(spark, valid_rows + bad_rows, valid_rows + bad_rows, 20, True),
        brute_force_top_k(valid_rows, valid_rows, 20, True),
    )


def test_quantize_rounds_down_and_nulls_non_finite_or_overflowing_values(spark):
    df = create_small_dataframe(
        spark, [([0.02, -0.001, math.nan, -math.inf, None, 1e30],)], "x array<float>"
    )
    assert df.select(quantize(F.col("x"), 64)).first()[0] == [
        1,
        -1,
        None,
        None,
        None,
        None,
    ]
