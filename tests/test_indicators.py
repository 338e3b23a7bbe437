"""Test staging and indicators on series small enough to verify by hand."""

import math

import numpy as np
import pytest
from candlemill.operators.rolling import with_rolling_indicators
from candlemill.operators.smoothing import ema, compute_macd, rsi, smooth
from candlemill.operators.staging import stage_bars
from candlemill.sources.tables import read_table
from tests.building import (
    bar,
    bars,
    collect_column,
    day,
    make_source_df,
    make_returns_df,
)
from tests.comparing import assert_same_rows

GAP = math.nan


@pytest.mark.parametrize(
    ("prices", "averages"),
    [
        ([100, 102, 101, 101, 105], [100, 101, 101, 101, 103]),
        ([1, 2, GAP, GAP, 4, 3], [1, 1.5, 1.5, 1.5, 3.5, 3.25]),
        ([GAP, GAP, 4], [GAP, GAP, 4]),
    ],
)
def test_ema_with_span_three(prices, averages):
    np.testing.assert_allclose(ema(np.array(prices, float), 3), averages)


def test_smoothing_weights_decay_across_missing_values():
    weight = 0.75**3
    smoothed = smooth(np.array([1, 2, GAP, GAP, 4]), 0.25)
    assert smoothed[-1] == pytest.approx((weight * 1.25 + 0.25 * 4) / (weight + 0.25))


@pytest.mark.parametrize(
    ("returns", "strengths"),
    [
        (
            [GAP, 0, 0, 0.01, 0.02, -0.01, 0],
            [GAP, 100, 100, 100, 100, 73.1138546, 73.1138546],
        ),
        ([GAP, -0.01, -0.02], [GAP, 0, 0]),
    ],
)
def test_rsi_over_fourteen_bars(returns, strengths):
    np.testing.assert_allclose(rsi(np.array(returns), 14), strengths)


def test_staging_deduplicates_to_smallest_row_with_nulls_first(spark):
    rows = [
        *[bar("A", day(0), 2.0), bar("A", day(0), 1.0)] * 2,
        *[bar("A", day(1), 2.0), bar("A", day(1), 3.0, open=math.nan)],
        *[bar("A", day(2), 4.0), bar("A", day(2), 4.0, sector="banking")],
    ]
    staged_df = stage_bars(make_source_df(spark, "ohlcv_raw", rows))
    assert collect_column(staged_df, "close") == [1.0, 3.0, 4.0]
    assert collect_column(staged_df, "sector") == ["food", "food", "banking"]
    assert collect_column(staged_df, "ohlcv_id")[0] == "A-2025-01-06"
    assert_same_rows(stage_bars(staged_df), staged_df)


def test_null_zero_and_negative_closes_yield_nulls_without_raising(spark):
    returns_df = make_returns_df(
        spark, bars("A", [2.0, 0.0, 1.0, None, -1.0, -2.0, 2.0])
    )
    assert collect_column(returns_df, "daily_return") == [
        None,
        -1.0,
        None,
        None,
        None,
        1.0,
        -2.0,
    ]
    assert collect_column(returns_df, "log_return") == [None] * 5 + [
        pytest.approx(math.log(2)),
        None,
    ]


def test_sma_handles_nulls_and_extreme_outlier_across_window_sizes(spark):
    closes = [None if 20 <= offset < 33 else 10 + offset / 7 for offset in range(90)]
    closes[5], window_sizes = 1e18, [1, 7, 10, 11, 34, 50]
    sma_df = with_rolling_indicators(
        make_returns_df(spark, bars("A", closes)), window_sizes, []
    )
    for end, row in enumerate(sma_df.orderBy("trading_date").collect(), start=1):
        for size in window_sizes:
            window = closes[end - size : end] if end >= size else []
            non_null = [close for close in window if close is not None]
            assert row[f"sma_{size}"] == (
                pytest.approx(np.mean(non_null), 1e-12) if non_null else None
            )


def test_macd_histogram_is_exactly_zero_for_constant_price(spark):
    macd_df = compute_macd(make_returns_df(spark, bars("A", [12.34] * 40)))
    assert collect_column(macd_df, "histogram") == [None] * 33 + [0.0] * 7
