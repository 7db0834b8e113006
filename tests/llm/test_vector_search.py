"""Tests that branch-and-bound vector search exactly matches brute-force search."""

import math

import numpy as np
import pytest
from pyspark.errors import PythonException

from ridestitch.llm.vector_search import quantize_vectors, top_inner_products
from tests.llm.brute_force import top_k_by_dot_product
from tests.llm.builders import to_sorted_tuples, with_conflicting_columns


def run_vector_search(spark, queries, candidates, k, **options):
    input_dfs = (
        with_conflicting_columns(
            spark.createDataFrame(rows, "vec_id long, vector array<long>"),
            "score",
            "row",
        )
        for rows in (queries, candidates)
    )
    return to_sorted_tuples(
        top_inner_products(*input_dfs, k, **options),
        "query_id",
        "rank",
        "vec_id",
        "score",
    )


@pytest.mark.parametrize(
    "reach, dimensions, block", [(1, 5, 9000), (300, 64, 10**6), (10**8, 27, 10**6)]
)
def test_matches_brute_force_on_random_vectors_with_duplicates(
    spark, reach, dimensions, block
):
    vectors = np.random.default_rng(0).integers(-reach, reach + 1, (9000, dimensions))
    vectors[::3] = vectors[0]
    rows = list(enumerate(vectors.tolist(), -50))
    assert run_vector_search(
        spark, rows[::61], rows, 10, numbers_per_block=block
    ) == to_sorted_tuples(top_k_by_dot_product(rows[::61], rows, 10))


def test_edge_case_rows(spark):
    valid_rows = [
        (1, [1, 2]),
        (2, []),
        (3, [0] * 20),
        (4, [-5, 1, 7]),
        (4, [2]),
        (5, [1, 2]),
    ]
    rows = [*valid_rows, valid_rows[0], (None, [9, 9]), (6, None), (7, [1, None])]
    assert run_vector_search(spark, rows, rows, 10) == to_sorted_tuples(
        top_k_by_dot_product(valid_rows, valid_rows, 10)
    )
    assert (
        run_vector_search(spark, rows, [], 10)
        == run_vector_search(spark, [], rows, 10)
        == []
    )


def test_raises_when_scores_may_overflow_long(spark):
    with pytest.raises(PythonException, match="may not fit a long"):
        run_vector_search(spark, [(1, [2**40])], [(2, [2**40])], 1)


def test_quantization_rounds_down_and_drops_invalid_vectors(spark):
    vectors = [
        [0.5, -0.0001],
        None,
        [None],
        [math.nan],
        [1.0, math.inf],
        [-math.inf],
        [],
    ]
    df = spark.createDataFrame(
        list(enumerate(vectors)), "vec_id long, embedding array<float>"
    )
    assert to_sorted_tuples(quantize_vectors(df), "vec_id", "vector") == [
        (0, [512, -1]),
        (6, []),
    ]
