"""Means and covariances over long sliding windows, for use inside ``map_series``.

Spark recomputes a sliding frame for every row, which is fine for the standard indicators but
dominates runtime with many or long windows. This module merges each window from two halves using
the pairwise formulas of Chan, Golub and LeVeque (1979). Nothing is subtracted from a running total,
so a bad tick causes no rounding error after leaving the window, and constant values have exactly
zero variance.
"""

from typing import NamedTuple

import numpy as np


class Moments(NamedTuple):
    """Per-bar observation counts, means and co-moments (summed products of deviations)."""

    count: np.ndarray
    means: np.ndarray
    products: np.ndarray

    def mean(self) -> np.ndarray:
        """Return the mean of the first series, or NaN where there are no observations."""
        return np.where(self.count > 0, self.means[0], np.nan)

    def deviation(self) -> np.ndarray:
        """Return the sample standard deviation of the first series, or NaN where count < 2."""
        return np.sqrt(
            self.products[0, 0] / np.where(self.count > 1, self.count - 1, np.nan)
        )


def compute_rolling_moments(length: int, *series: np.ndarray) -> Moments:
    """Compute moments over the last ``length`` bars, skipping bars where any series is NaN.

    Incomplete windows have a count of zero.
    """
    if length < 1:
        raise ValueError(f"A window needs at least one bar, not {length}.")
    values = np.stack(series)
    is_valid = ~np.isnan(values).any(axis=0)
    bar_moments = Moments(
        1.0 * is_valid,
        np.where(is_valid, values, 0),
        np.zeros((len(series), *values.shape)),
    )
    window_moments = _accumulate_moments(bar_moments, length)
    window_moments.count[: length - 1] = 0
    return window_moments


def _accumulate_moments(bar_moments: Moments, length: int) -> Moments:
    if length == 1:
        return bar_moments
    half_moments = _accumulate_moments(bar_moments, length // 2)
    merged = _merge(half_moments, half_moments, length // 2)
    return _merge(merged, bar_moments, length - 1) if length % 2 else merged


def _merge(current: Moments, earlier: Moments, lag: int) -> Moments:
    """Merge each entry of ``current`` with the entry of ``earlier`` from ``lag`` bars before."""
    merged = Moments(*(field.copy() for field in current))
    count, means, products = (field[..., lag:] for field in merged)
    earlier = Moments(*(field[..., :-lag] for field in earlier))
    delta = earlier.means - means
    mean_update = delta * (earlier.count / np.maximum(count + earlier.count, 1))
    products += earlier.products + delta[:, None] * (mean_update * count)
    means += mean_update
    count += earlier.count
    return merged
