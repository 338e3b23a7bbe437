"""Long-only minimum-variance portfolio, solved without materializing the covariance matrix.

The rows of X are the symbols' centered and scaled returns, d holds their variances, and the
covariance is C = s X X' + (1 - s) diag(d) for shrinkage s. When scaled so that every held symbol
has marginal variance 1, the optimal weights depend only on the portfolio return series z:
w = max(0, 1 - s X z) / ((1 - s) d). The solver therefore optimizes only z, which has one value per
date. The objective is smooth and convex, and its value and gradient take one pass over the symbols.
"""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, stddev_samp

from candlemill.operators.vectors import (
    split_into_blocks,
    to_return_matrix,
    build_return_vectors,
)
from candlemill.runtime import materialize_with_metrics

_SCHEMA = (
    "symbol string, observations bigint, weight double, marginal_variance double, "
    "portfolio_variance double"
)
_MIN_STDDEV = 0.0001
_MAX_ITERATIONS = 2000
# The line search evaluates all of these step sizes in a single pass.
_STEP_SIZES = 2.0 ** np.arange(-5, 3)

# Maps a block's X and d, and candidate return series (one per column), to its symbols' weights.
WeightFunction = Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]


def compute_min_variance_weights(
    returns: DataFrame,
    shrinkage: float = 0.9,
    tolerance: float = 0.01,
    min_returns: int = 60,
) -> DataFrame:
    """Compute each symbol's ``weight`` and ``marginal_variance``, and the ``portfolio_variance``.

    Symbols need at least ``min_returns`` non-constant log returns. No marginal variance is below
    the portfolio variance by more than the relative ``tolerance``, so the portfolio variance is
    within about twice ``tolerance`` of the minimum.
    """
    vectors = build_return_vectors(
        returns, stddev_samp("log_return").alias("deviation")
    )
    is_eligible = (col("observations") >= min_returns) & (
        col("deviation") > _MIN_STDDEV
    )
    vectors, metrics = materialize_with_metrics(
        vectors.filter(is_eligible), deviation="max(deviation)"
    )
    if metrics["deviation"] is None:
        return returns.sparkSession.createDataFrame([], _SCHEMA)
    days = np.sort(vectors.select(explode("days")).distinct().toArrow()[0].to_numpy())

    def compute_weights(
        matrix: np.ndarray, variances: np.ndarray, series: np.ndarray
    ) -> np.ndarray:
        return np.maximum(1 - shrinkage * matrix @ series, 0) / (
            (1 - shrinkage) * variances
        )

    def evaluate_objective(series: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        _, diag_variance, portfolio_returns = _compute_portfolio_sums(
            vectors, days, series, compute_weights
        )
        penalty = (1 - shrinkage) / shrinkage * diag_variance
        return ((series**2).sum(axis=0) + penalty) / 2, series - portfolio_returns

    # This gradient norm bounds the error in each marginal variance by half the tolerance.
    series = _minimise_lbfgs(
        evaluate_objective, len(days), tolerance / 2 / metrics["deviation"]
    )[:, None]
    (total_weight,), (diag_variance,), portfolio_returns = _compute_portfolio_sums(
        vectors, days, series, compute_weights
    )
    variance = (
        shrinkage * (portfolio_returns**2).sum() + (1 - shrinkage) * diag_variance
    ) / total_weight**2

    def build_output_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in split_into_blocks(batches):
            day_indices, matrix, variances = _scale_block(block, days)
            weights = compute_weights(matrix, variances, series[day_indices])
            marginal = (
                shrinkage * matrix @ portfolio_returns[day_indices]
                + (1 - shrinkage) * variances * weights
            )
            columns = {name: block[name] for name in ("symbol", "observations")} | {
                "weight": weights.ravel() / total_weight,
                "marginal_variance": marginal.ravel() / total_weight,
                "portfolio_variance": np.full(len(block), variance),
            }
            yield pa.record_batch(columns)

    return vectors.mapInArrow(build_output_batches, _SCHEMA)


def _scale_block(
    block: pa.RecordBatch, days: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a block's indices into ``days``, its rows of X, and its variances d as a column."""
    block_days, matrix = to_return_matrix(block)
    matrix = np.nan_to_num(
        matrix - np.nanmean(matrix, axis=1, keepdims=True), copy=False
    )
    matrix /= np.sqrt(block["observations"].to_numpy() - 1)[:, None]
    return (
        np.searchsorted(days, block_days),
        matrix,
        (matrix**2).sum(axis=1, keepdims=True),
    )


def _compute_portfolio_sums(
    vectors: DataFrame, days: np.ndarray, series: np.ndarray, weight_fn: WeightFunction
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Compute sum(w), sum(d * w**2) and X' w for the weights of each column of ``series``."""
    sum_cols = [f"sum_{index}" for index in range(series.shape[1])]

    def compute_partial_sums(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((2 + len(days), len(sum_cols)))
        for block in split_into_blocks(batches):
            day_indices, matrix, variances = _scale_block(block, days)
            weights = weight_fn(matrix, variances, series[day_indices])
            sums[:2] += weights.sum(axis=0), (variances * weights**2).sum(axis=0)
            sums[2 + day_indices] += matrix.T @ weights
        row_indices = np.flatnonzero(sums.any(axis=1))
        yield pa.record_batch([row_indices, *sums[row_indices].T], ["row", *sum_cols])

    schema = ", ".join(["row long", *(f"{name} double" for name in sum_cols)])
    row_indices, *columns = (
        vectors.mapInArrow(compute_partial_sums, schema)
        .groupBy("row")
        .sum(*sum_cols)
        .toArrow()
    )
    totals = np.zeros((2 + len(days), len(sum_cols)))
    totals[row_indices.to_numpy()] = np.column_stack(columns)
    return totals[0], totals[1], totals[2:]


def _minimise_lbfgs(
    objective_fn: Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]],
    size: int,
    tolerance: float,
) -> np.ndarray:
    """Run L-BFGS from the origin. ``objective_fn`` maps column points to values and gradients."""
    point, history, damping = np.zeros(size), [], 1.0
    (value,), gradients = objective_fn(point[:, None])
    gradient = gradients[:, 0]
    for _ in range(_MAX_ITERATIONS):
        if np.linalg.norm(gradient) <= tolerance:
            return point
        steps = -damping * np.outer(
            _apply_inverse_hessian(gradient, history[-100:]), _STEP_SIZES
        )
        values, gradients = objective_fn(point[:, None] + steps)
        best = values.argmin()
        if values[best] > value:
            damping *= _STEP_SIZES[0] / _STEP_SIZES[-1]
            continue
        history.append((steps[:, best], gradients[:, best] - gradient))
        point = point + steps[:, best]
        value = values[best]
        gradient = gradients[:, best]
        damping = 1.0
    raise RuntimeError(f"The weights did not settle within {_MAX_ITERATIONS} passes.")


def _apply_inverse_hessian(
    vector: np.ndarray, history: list[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    """Apply the L-BFGS two-loop recursion over a history of (step, gradient delta) pairs."""
    alphas = []
    for step, grad_delta in reversed(history):
        alphas.append(step @ vector / (step @ grad_delta))
        vector = vector - alphas[-1] * grad_delta
    for step, grad_delta in history[-1:]:
        vector = vector * (step @ grad_delta) / (grad_delta @ grad_delta)
    for (step, grad_delta), alpha in zip(history, reversed(alphas)):
        vector = vector + (alpha - grad_delta @ vector / (step @ grad_delta)) * step
    return vector
