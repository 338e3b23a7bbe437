"""Tests that rolling moments merged from sub-windows match a direct per-window computation."""

import numpy as np
import pytest

from candlemill.operators.moments import compute_rolling_moments


@pytest.mark.parametrize("length", [1, 2, 3, 14, 50, 200, 301])
def test_rolling_mean_and_stddev_are_accurate_with_nans_and_extreme_outlier(length):
    values = np.random.default_rng(8).normal(100, 0.01, 300)
    values[[0, 7, *range(120, 140)]] = np.nan
    values[30] = 1e18

    moments = compute_rolling_moments(length, values)

    for end, (mean, stddev) in enumerate(
        zip(moments.mean(), moments.deviation()), start=1
    ):
        window = values[end - length : end] if end >= length else values[:0]
        non_nan = window[~np.isnan(window)]
        np.testing.assert_allclose(
            mean, non_nan.mean() if len(non_nan) else np.nan, rtol=1e-12
        )
        np.testing.assert_allclose(
            stddev, non_nan.std(ddof=1) if len(non_nan) > 1 else np.nan, 1e-9
        )


def test_constant_window_has_exact_mean_and_zero_stddev():
    moments = compute_rolling_moments(14, np.array([5.0] + [0.1] * 14))
    assert (moments.mean()[-1], moments.deviation()[-1]) == (0.1, 0.0)


def test_rolling_covariance_matches_numpy():
    series_pair = np.random.default_rng(9).normal(size=(2, 90))
    comoments = compute_rolling_moments(60, *series_pair).products[..., -1]
    np.testing.assert_allclose(comoments / 59, np.cov(series_pair[:, -60:]))
