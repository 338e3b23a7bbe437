"""Principal component factors of daily returns.

Let X hold one L2-normalized row of log returns per symbol. The loadings are the top eigenvectors
of the symbol-by-symbol matrix X X', which is too large to materialize. The day-by-day Gram matrix
X' X has the same non-zero eigenvalues, and Spark can multiply it by a few trial vectors in one pass
over the symbols. Block Krylov iteration refines those vectors until they converge to eigenvectors.
Only day-indexed vectors are collected and broadcast, so the number of days bounds their size.
"""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    inline,
    lit,
    map_from_arrays,
    struct,
    try_element_at,
    zeroifnull,
)

from candlemill.operators.vectors import (
    split_into_blocks,
    filter_nonzero_vectors,
    build_return_vectors,
    to_normalized_matrix,
)
from candlemill.runtime import materialize

LOADINGS_SCHEMA = "symbol string, factor int, strength double, loading double"

# Extra trial vectors add little cost per pass and speed up convergence.
_OVERSAMPLING = 21
_MAX_ITERATIONS = 60
# Eigenvalues at or below this fraction of the largest are treated as zero.
_RANK_TOLERANCE = 1e-10


def factor_loadings(
    returns: DataFrame,
    num_factors: int = 3,
    min_returns: int = 60,
    tolerance: float = 2e-4,
) -> DataFrame:
    """Compute each symbol's ``loading`` on each factor, with the eigenvalue as ``strength``.

    Each factor's loadings have unit norm, a non-negative sum, and an eigenvector residual of at
    most ``tolerance`` times the eigenvalue. Missing returns are treated as zero.
    """
    vectors = filter_nonzero_vectors(build_return_vectors(returns), min_returns)
    vectors = materialize(vectors.select("symbol", "days", "log_returns"))
    first_vectors = vectors.orderBy("symbol").limit(num_factors).toArrow()
    if first_vectors.num_rows == 0:
        return returns.sparkSession.createDataFrame([], LOADINGS_SCHEMA)

    days, eigvals, eigvecs = _top_eigenpairs(vectors, first_vectors.num_rows, tolerance)
    projection_bc = returns.sparkSession.sparkContext.broadcast(
        (days, eigvecs / np.sqrt(eigvals))
    )

    def compute_loadings(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in split_into_blocks(batches):
            loadings = _project(*to_normalized_matrix(block), *projection_bc.value)
            yield pa.record_batch(
                {"symbol": block["symbol"], "loadings": list(loadings)}
            )

    columns = [(eigval, col("loadings")[index]) for index, eigval in enumerate(eigvals)]
    # If the rank is below the number of factors, the remaining eigenvalues are 0. Any vector
    # orthogonal to the non-zero factors is valid, so build them from the first few symbols only.
    left_vectors, _, _ = np.linalg.svd(
        _project(*to_normalized_matrix(first_vectors), *projection_bc.value)
    )
    for null_vector in left_vectors.T[len(eigvals) :]:
        weights = lit(
            (null_vector if null_vector.sum() >= 0 else -null_vector).tolist()
        )
        loading_by_symbol = map_from_arrays(
            lit(first_vectors["symbol"].to_pylist()), weights
        )
        columns.append((0.0, zeroifnull(try_element_at(loading_by_symbol, "symbol"))))
    factor_structs = (
        struct(lit(factor_id), lit(float(eigval)), loading)
        for factor_id, (eigval, loading) in enumerate(columns, start=1)
    )
    loadings_df = vectors.mapInArrow(
        compute_loadings, "symbol string, loadings array<double>"
    )
    return loadings_df.select(
        "symbol", inline(array(*factor_structs)).alias("factor", "strength", "loading")
    )


def _top_eigenpairs(
    vectors: DataFrame, num_factors: int, tolerance: float
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return all days, the top non-zero eigenvalues of X' X, and their eigenvectors as columns."""
    num_trials = num_factors + _OVERSAMPLING

    def init_weights(_: np.ndarray, matrix: np.ndarray) -> np.ndarray:
        noise = np.random.default_rng(0).standard_normal((len(matrix), num_trials - 1))
        return np.column_stack([np.ones(len(matrix)), noise])

    days, initial_trials = _sum_by_day(vectors, num_trials, init_weights)
    basis = gram_products = np.empty((len(days), 0))
    trials = initial_trials
    for _ in range(_MAX_ITERATIONS):
        trials = np.linalg.qr(np.hstack([basis, trials]))[0][:, basis.shape[1] :]
        basis = np.hstack([basis, trials])
        gram_products = np.hstack([gram_products, _gram_product(vectors, days, trials)])
        ritz_values, coeffs = np.linalg.eigh(basis.T @ gram_products)
        ritz_values = ritz_values[::-1][:num_trials]
        coeffs = coeffs[:, ::-1][:, :num_trials]
        eigvecs = basis @ coeffs
        trials = gram_products @ coeffs - eigvecs * ritz_values

        rank = np.count_nonzero(
            ritz_values[:num_factors] > _RANK_TOLERANCE * ritz_values[0]
        )
        eigvals = ritz_values[:rank]
        eigvecs = eigvecs[:, :rank]
        errors = np.linalg.norm(trials[:, :rank], axis=0) * np.sqrt(
            eigvals[0] / eigvals
        )
        if (errors <= tolerance * eigvals).all():
            # The first initial vector sums all symbols, so it gives the sign of each loading sum.
            return (
                days,
                eigvals,
                np.where(initial_trials[:, 0] @ eigvecs < 0, -eigvecs, eigvecs),
            )
    raise RuntimeError(f"The factors did not settle within {_MAX_ITERATIONS} passes.")


def _gram_product(
    vectors: DataFrame, days: np.ndarray, basis: np.ndarray
) -> np.ndarray:
    """Multiply the Gram matrix X' X by ``basis``."""
    basis_bc = vectors.sparkSession.sparkContext.broadcast((days, basis))
    _, product = _sum_by_day(
        vectors,
        basis.shape[1],
        lambda block_days, matrix: _project(block_days, matrix, *basis_bc.value),
    )
    basis_bc.unpersist()
    return product


def _project(
    block_days: np.ndarray, matrix: np.ndarray, days: np.ndarray, basis: np.ndarray
) -> np.ndarray:
    """Project the rows of ``matrix`` onto ``basis``, aligning ``block_days`` with ``days``."""
    return matrix @ basis[np.searchsorted(days, block_days)]


def _sum_by_day(
    vectors: DataFrame,
    num_weights: int,
    weight_fn: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted days and X' W, where ``weight_fn`` gives W's ``num_weights`` columns."""
    sum_cols = [f"sum_{index}" for index in range(num_weights)]

    def compute_partial_sums(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in split_into_blocks(batches):
            days, matrix = to_normalized_matrix(block)
            yield pa.record_batch(
                [days, *(weight_fn(days, matrix).T @ matrix)], ["day", *sum_cols]
            )

    schema = ", ".join(["day int", *(f"{name} double" for name in sum_cols)])
    totals = (
        vectors.mapInArrow(compute_partial_sums, schema).groupBy("day").sum(*sum_cols)
    )
    days, *sums = (
        column.to_numpy() for column in totals.toArrow().sort_by("day").columns
    )
    return days, np.column_stack(sums)
