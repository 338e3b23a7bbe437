"""Test research and audit queries on small inputs against hand-computed results."""

from datetime import date, timedelta
from math import exp, log, sqrt

import pytest

from candlemill.catalog import QUERIES
from candlemill.research.pairs import compute_spread_statistics
from tests.building import (
    NOON,
    make_corporate_action,
    bar,
    bars,
    day,
    make_source_df,
    make_record,
    write_tables,
)


@pytest.fixture
def check(spark, tmp_path):
    """Return a helper that runs a query on the given tables and checks its sorted output."""

    def assert_query_result(name, expected, condition="true", **tables):
        rows = sorted(
            QUERIES[name](spark, write_tables(tmp_path, **tables))
            .filter(condition)
            .collect()
        )
        assert [tuple(row) for row in rows] == [
            pytest.approx(row, abs=1e-9) for row in expected
        ]

    return assert_query_result


def test_max_drawdown(check):
    raw = bars("A", [10.0, 20.0, 20.0, 0.0, 5.0, 20.0, 5.0, 15.0]) + bars(
        "UP", [1.0, 2.0]
    )
    expected = [
        ("A", 0.75, day(2), day(4), day(5), 0.25),
        ("UP", 0, None, None, None, 0),
    ]
    check("max_drawdown", expected, ohlcv_raw=raw)


def test_trailing_performance(check):
    closes = {0: 50.0, 7: 10.0, 364: 20.0, 365: 25.0}
    expected = [
        ("A", day(0), None, None, None, 50, 50, False),
        ("A", day(7), -0.8, None, None, 50, 10, False),
        ("A", day(364), 1, 1, None, 50, 10, False),
        ("A", day(365), 1.5, 1.5, -0.5, 25, 10, True),
    ]
    raw = [bar("A", day(offset), close) for offset, close in closes.items()]
    check("trailing_performance", expected, ohlcv_raw=raw)


def test_momentum_quintiles(check):
    months = [date(2024, 1, 31), date(2024, 7, 1), date(2024, 8, 15)]
    closes = {"FAST": [1.0, 4.0, 2.0], "SLOW": [1.0, 2.0, 6.0], "NEW": [None, 1.0, 1.0]}
    raw = [
        bar(symbol, *date_and_close)
        for symbol in closes
        for date_and_close in zip(months, closes[symbol])
    ]
    august = date(2024, 8, 1)
    expected = [(august, 1, 1, log(2), log(3)), (august, 3, 1, log(4), log(0.5))]
    check("momentum_quintiles", expected, ohlcv_raw=raw)


def test_volume_spikes(check):
    volumes = [10] * 10 + [30] * 10 + [0, 61, 90]
    raw = [
        bar("A", day(offset), volume=volume) for offset, volume in enumerate(volumes)
    ]
    check("volume_spikes", [("A", day(21), 61, 20, 3.05)], ohlcv_raw=raw)


def test_split_adjusted_closes(check):
    crash_bar = bar("A", day(3), 255.0, open=510.0)
    expected = [
        ("A", day(0), 100, 1, 500),
        ("A", day(1), 51, 2, 510),
        ("A", day(2), 510, 0.1, 510),
        ("A", day(3), 255, 1, 255),
    ]
    check(
        "split_adjusted_closes",
        expected,
        ohlcv_raw=[*bars("A", [100.0, 51.0, 510.0]), crash_bar],
    )


def test_yearly_risk_summary(check):
    raw = bars("A", [exp(log_price) for log_price in (0, 0.5, 0.8, 0.7)], first=-7)
    expected = [
        ("A", 2024, 1, 0.5, None, -0.5, -0.5),
        ("A", 2025, 2, 0.2, sqrt(0.08 * 252), 0.1, 0.1),
    ]
    check("yearly_risk_summary", expected, ohlcv_raw=raw)


def test_session_completeness(check):
    raw = [bar("GAP", day(0)), bar("GAP", day(2)), bar("NEW", day(2))]
    raw += bars("BNCHMK", [1.0] * 3) * 2
    expected = [(day(0), 2, 2, 1), (day(1), 2, 1, 0.5), (day(2), 3, 3, 1)]
    check("session_completeness", expected, ohlcv_raw=raw)


def test_frozen_price_runs(check):
    raw = bars("A", [1.0] * 4 + [None, 1.0] + [2.0] * 3) + bars(
        "A", [2.0] * 2, first=20, volume=0
    )
    check("frozen_price_runs", [("A", day(6), day(21), 2, 5, 3)], ohlcv_raw=raw)


def test_correction_impact(check):
    original = bar("A", day(30), 50.0)
    corrected = bar("A", day(30), 29.0)
    fetched = [
        make_record(1, NOON, original),
        make_record(2, NOON + timedelta(days=1), corrected),
    ]
    # The close drops by 21, so the EMA (alpha = 2/21) drops by 2 and the RSI goes from 100 to 0.
    expected = [("A", 1, 2, 100, 1)]
    check(
        "correction_impact",
        expected,
        ohlcv_raw=bars("A", [50.0] * 30),
        fetched_bars=fetched,
    )


def test_total_return_closes(check):
    actions = [
        make_corporate_action(1, "A", day(0), split_factor=7.0),
        make_corporate_action(2, "A", day(1), split_factor=3.0),
        make_corporate_action(3, "A", day(1), split_factor=2.0),
        make_corporate_action(4, "A", day(3), dividend=12.5),
        make_corporate_action(5, "A", day(9), split_factor=5.0),
    ]
    expected = [
        ("A", day(0), 100, 1, 0, 50, 40, 1, "none"),
        ("A", day(2), 50, 2, 0, 50, 40, 2, "confirmed"),
        ("A", day(3), 50, 1, 12.5, 50, 50, 1, "none"),
        ("A", day(4), 25, 1, 0, 25, 25, 2, "unrecorded"),
    ]
    raw = bars("A", [100.0, None, 50.0, 50.0, 25.0])
    check("total_return_closes", expected, ohlcv_raw=raw, corporate_actions=actions)


def test_corporate_action_study(check):
    benchmark_closes = [1.0, 1.1] * 71
    # The symbol has a beta of exactly 2 to the benchmark and pays a dividend of 10% of its price.
    raw = bars("BNCHMK", benchmark_closes) + bars(
        "A", [close**2 for close in benchmark_closes]
    )
    actions = [make_corporate_action(1, "A", day(131), dividend=0.121)]
    abnormal_return = log(1.1)
    expected = [
        (
            "dividend",
            offset,
            1,
            abnormal_return * (offset == 0),
            abnormal_return * (offset >= 0),
        )
        for offset in range(-10, 11)
    ]
    check("corporate_action_study", expected, ohlcv_raw=raw, corporate_actions=actions)


def test_portfolio_backtest(check):
    uptrend_bars = bars("A", [float(close) for close in range(41, 101)], first=-59)
    later_bars = [bar("A", day(1), 150.0), bar("A", day(20), 200.0)]
    benchmark_bars = [
        bar("BNCHMK", day(offset), 10.0 + offset) for offset in (0, 2, 30, 31)
    ]
    expected = [
        (day(0), 1, 1, 0.999, 1),
        (day(2), 1, 0, 0.999 * 1.5, 1.2),
        (day(30), 0, 1, 0.999 * 2 * 0.999, 4),
        (day(31), 0, 0, 0.999 * 2 * 0.999, 4.1),
    ]
    check(
        "portfolio_backtest",
        expected,
        ohlcv_raw=uptrend_bars + later_bars + benchmark_bars,
    )


def test_spread_statistics(spark):
    peer_log_prices = [0, 1, 2, 3, 4, 5]
    spread = [1, 0, -1, -1, 0, 1]
    log_prices = [
        2 * log_price + residual for log_price, residual in zip(peer_log_prices, spread)
    ]
    bars_df = make_source_df(
        spark,
        "ohlcv_raw",
        bars("A", map(exp, log_prices)) + bars("B", map(exp, peer_log_prices)),
    )
    pairs_df = spark.createDataFrame(
        [("A", "B"), ("A", "GONE")], "symbol string, peer string"
    )
    stats_df = compute_spread_statistics(
        pairs_df, bars_df.withColumnRenamed("close", "total_return_close")
    )
    matched, unmatched = sorted(stats_df.collect())
    assert matched[2:] == pytest.approx(
        (6, 2, -2 / 3, -sqrt(2), log(2) / log(3), 1 / sqrt(0.8))
    )
    assert unmatched[2:] == (0, None, None, None, None, None)
