"""A GARCH(1,1) volatility model per symbol.

With V the mean squared log return, the variance h starts at V and is updated after each return r to
``V * (1 - alpha - beta) + alpha * r**2 + beta * h``. The fit minimizes the mean of
``ln(h) + r**2 / h``. Stock splits and bad ticks create multiple local minima, so a coarse grid
search runs first, followed by a fine search around the best point.
"""

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import pandas_udf

from candlemill.operators.vectors import filter_nonzero_vectors, build_return_vectors

MAX_PERSISTENCE = 0.999

_COARSE_GRID = np.arange(50) * 0.02
_FINE_OFFSETS = np.arange(-4, 5) * 0.004


class GarchFit(NamedTuple):
    """Fitted parameters, loss and one-step-ahead volatility forecast for one symbol."""

    alpha: float
    beta: float
    loss: float
    next_volatility: float


def fit_symbols(returns: DataFrame, min_returns: int = 100) -> DataFrame:
    """Fit a model for each symbol with at least ``min_returns`` log returns, not all zero."""

    @pandas_udf(", ".join(f"{name} double" for name in GarchFit._fields))
    def fit_udf(histories: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(
            [fit(history) for history in histories], columns=GarchFit._fields
        )

    vectors = filter_nonzero_vectors(build_return_vectors(returns), min_returns)
    fitted = vectors.withColumn("fit", fit_udf("log_returns"))
    return fitted.select("symbol", "observations", "fit.*")


def fit(log_returns: np.ndarray) -> GarchFit:
    """Fit GARCH(1,1) to one symbol's log returns, which must be in date order."""
    coarse_fit = _grid_search(log_returns**2, _COARSE_GRID, _COARSE_GRID)
    alphas = coarse_fit.alpha + _FINE_OFFSETS
    betas = coarse_fit.beta + _FINE_OFFSETS
    return _grid_search(log_returns**2, alphas[alphas >= 0], betas[betas >= 0])


def _grid_search(
    squared_returns: np.ndarray, alphas: np.ndarray, betas: np.ndarray
) -> GarchFit:
    """Return the lowest-loss fit on the grid, subject to ``alpha + beta <= MAX_PERSISTENCE``."""
    long_run_variance = squared_returns.mean()
    squared_returns = squared_returns / long_run_variance

    def fit_each_beta() -> Iterable[GarchFit]:
        # Unrolled, h = V + alpha * (decayed sum of r**2 - V), so all alphas reuse one sum per beta.
        for beta, decayed_sums in zip(
            betas, _decayed_cumsum(squared_returns - 1, betas), strict=True
        ):
            valid_alphas = alphas[alphas + beta <= MAX_PERSISTENCE]
            if valid_alphas.size:
                variances = 1 + np.outer(valid_alphas, decayed_sums[:-1])
                losses = _log_sums(variances) + (squared_returns / variances).sum(
                    axis=1
                )
                alpha = valid_alphas[losses.argmin()]
                loss = losses.min() / len(squared_returns)
                next_variance = long_run_variance * (1 + alpha * decayed_sums[-1])
                yield GarchFit(
                    alpha,
                    beta,
                    loss + np.log(long_run_variance),
                    np.sqrt(next_variance),
                )

    return min(fit_each_beta(), key=lambda candidate: candidate.loss)


def _log_sums(values: np.ndarray) -> np.ndarray:
    """Sum the logs of each row. Assumes values near 1, multiplied in chunks to save log calls."""
    products = np.multiply.reduceat(values, np.arange(0, values.shape[1], 32), axis=1)
    return np.log(products).sum(axis=1)


def _decayed_cumsum(values: np.ndarray, rates: np.ndarray) -> np.ndarray:
    """Compute s[0] = 0, s[t + 1] = rate * s[t] + values[t] for each rate by recursive doubling."""
    sums = np.tile(np.concatenate([[0.0], values]), (len(rates), 1))
    lag = 1
    while lag < sums.shape[1]:
        sums[:, lag:] += rates[:, None] ** lag * sums[:, :-lag]
        lag *= 2
    return sums
