"""Test one-bit quantization and nearest-neighbour search against exact distances."""

import numpy as np
import pytest
from pyspark.sql.functions import lit

from candlemill.llm.neighbours import OneBitIndex
from candlemill.llm.one_bit_codes import Quantizer
from tests.llm.brute_force import compute_recall

SCHEMA = "vec_id long, embedding array<double>"


@pytest.mark.parametrize("dimensions", [64, 200])
def test_estimates_are_unbiased_and_lower_bounds_allow_pruning(dimensions):
    query, *vectors = 3 + np.random.default_rng(1).standard_normal((5000, dimensions))
    quantizer = Quantizer.around(np.full(dimensions, 3.0))
    estimates, lower_bounds = quantizer.squared_distances(
        quantizer.encode(np.array(vectors)), query, 2.5
    )
    exact_distances = ((vectors - query) ** 2).sum(axis=1)
    assert estimates.mean() == pytest.approx(exact_distances.mean(), rel=0.01)
    assert (lower_bounds <= exact_distances).mean() > 0.985
    assert (lower_bounds > np.sort(exact_distances)[9]).mean() > 0.7


@pytest.mark.parametrize(
    ("dimensions", "tile_values"), [(64, 2**21), (70, 2000), (3, 2**21)]
)
def test_recall_with_one_third_duplicate_vectors(spark, dimensions, tile_values):
    vectors = np.random.default_rng(2).standard_normal((1500, dimensions))
    vectors[::3], vectors[1] = vectors[0], 1e30
    embeddings_df = spark.createDataFrame(list(enumerate(vectors.tolist())), SCHEMA)
    queries_df = embeddings_df.filter("vec_id % 20 = 0")
    neighbours = (
        OneBitIndex.build(embeddings_df)
        .search(queries_df, tile_values=tile_values)
        .collect()
    )
    assert compute_recall(neighbours, vectors, range(0, 1500, 20)) >= 0.97


def test_ignores_invalid_rows_and_breaks_ties_by_lowest_id(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [np.nan, 1.0],
        [1.0, -np.inf],
        [1.0, 1.0, 1.0],
    ]
    rows = [
        (0, [1.0, 1.0]),
        (3, [1.0, 4.0]),
        (2, [4.0, 1.0]),
        (2, [4.0, 1.0]),
        (1, [4.0, 5.0]),
    ]
    rows += [(1, [9.0, 9.0]), (None, [1.0, 1.0]), *enumerate(invalid_vectors, start=10)]
    embeddings_df = spark.createDataFrame(rows, SCHEMA).withColumn("shard", lit("mine"))
    neighbours_df = OneBitIndex.build(embeddings_df).search(
        embeddings_df.filter("vec_id NOT IN (1, 2, 3)")
    )
    assert sorted(neighbours_df.collect()) == [
        (0, 1, 2, 3.0),
        (0, 2, 3, 3.0),
        (0, 3, 1, 5.0),
    ]


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_empty_or_single_vector_index_returns_no_neighbours(spark, rows):
    embeddings_df = spark.createDataFrame(rows, SCHEMA)
    assert OneBitIndex.build(embeddings_df).search(embeddings_df).collect() == []
