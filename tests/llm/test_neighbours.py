"""Test the nearest-neighbour block join against brute-force scoring of all pairs."""

import numpy as np
import pyarrow as pa
import pytest

from sanmetrics.llm.neighbours import (
    find_nearest_neighbours,
    quantise,
    compute_score_bounds,
)
from tests.llm.rows import table

VECTOR_OPTIONS = {
    "columns": ("vec_id", "embedding"),
    "types": (pa.int64(), pa.list_(pa.float32())),
}


@pytest.mark.parametrize("dimensions", [1, 64, 1500])
def test_score_bounds_are_valid_and_tight(dimensions):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(80, dimensions)) * 10.0 ** rng.integers(-30, 30, (80, 1))
    block = quantise(np.arange(80), vectors.astype(np.float32))
    lower, upper = compute_score_bounds(block, block)
    exact_scores = block.vectors.astype(float) @ block.vectors.astype(float).T
    assert np.all((lower <= exact_scores) & (exact_scores <= upper))
    assert np.all(upper - lower < 0.05 * np.outer(block.norms, block.norms))


@pytest.mark.parametrize("values_per_block", [100, 100_000])
def test_neighbours_match_brute_force_with_ties_and_varying_norms(
    spark, values_per_block
):
    rng = np.random.default_rng(1)
    vectors = (rng.normal(size=(600, 12)) * rng.lognormal(size=(600, 1))).astype(
        np.float32
    )
    vectors[::3] = vectors[0] * 8
    vectors[1::30] = vectors[0] + rng.normal(size=(20, 12)) * 1e-4
    vectors_df = table(spark, list(enumerate(vectors.tolist())), **VECTOR_OPTIONS)
    neighbours_df = find_nearest_neighbours(
        vectors_df.where("vec_id % 20 = 0"), vectors_df, 20, values_per_block
    )
    expected = []
    for query_id in range(0, 600, 20):
        scores = (vectors.astype(float) * vectors[query_id]).cumsum(1)[:, -1]
        top_ids = sorted(set(range(600)) - {query_id}, key=lambda n: (-scores[n], n))[
            :20
        ]
        expected += [
            (query_id, rank, n, scores[n]) for rank, n in enumerate(top_ids, 1)
        ]
    assert sorted(neighbours_df.collect()) == expected


def test_handles_invalid_and_duplicate_rows(spark):
    invalid_vectors = [None, [], [0, 0], [1, None], [np.nan, 1], [np.inf, 1]]
    rows = [*enumerate(invalid_vectors, 10), (None, [9, 9]), (4, [1, 1, 1])]
    rows += [(1, [1, 0]), (1, [1, 0]), (2, [3, 1]), (2, [2, 5]), (3, [-1, 1])]
    vectors_df = table(spark, rows, **VECTOR_OPTIONS)
    assert sorted(find_nearest_neighbours(vectors_df, vectors_df).collect()) == [
        (1, 1, 2, 2.0),
        (1, 2, 3, -1.0),
        (2, 1, 3, 3.0),
        (2, 2, 1, 2.0),
        (3, 1, 2, 3.0),
        (3, 2, 1, -1.0),
    ]


@pytest.mark.parametrize("rows", [[], [(1, [0.0])], [(1, [1.0])]])
def test_returns_no_neighbours_for_fewer_than_two_vectors(spark, rows):
    vectors_df = table(spark, rows, **VECTOR_OPTIONS)
    assert find_nearest_neighbours(vectors_df, vectors_df).count() == 0
