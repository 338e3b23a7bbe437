"""Exponentially smoothed indicators: EMA, RSI, MACD and ATR.

The DataFrame functions take the output of ``with_returns``. An indicator of length k is null
before a symbol's k-th bar, although the earlier bars still contribute to its value.
"""

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, greatest, least, when

from candlemill.functions.windows import lag_bar
from candlemill.operators.series import mask_warmup, map_series
from candlemill.schemas import BAR_KEY

# State that the standard EMAs and the RSI carry from one bar to the next.
RUNNING_AVERAGES = ["ema_20", "ema_50", "mean_gain_14", "mean_loss_14"]


def smooth(values: np.ndarray, alpha: float, seed: float = np.nan) -> np.ndarray:
    """Apply exponential smoothing, starting from ``seed`` if given, else the first non-NaN value.

    Missing values forward-fill the last result while its weight keeps decaying, so the first value
    after a long gap is weighted more heavily.
    """
    if not np.isnan(seed):
        values = np.append(seed, values[1:])
    return pd.Series(values).ewm(alpha=alpha, adjust=False).mean().to_numpy()


def ema(prices: np.ndarray, length: int, seed: float = np.nan) -> np.ndarray:
    """Compute the exponential moving average with a span of ``length`` bars."""
    return smooth(prices, 2 / (length + 1), seed)


def mean_gain(returns: np.ndarray, length: int, seed: float = np.nan) -> np.ndarray:
    """Compute Wilder's moving average of the returns, with negative returns clipped to zero."""
    return smooth(np.maximum(returns, 0), 1 / length, seed)


def rsi(returns: np.ndarray, length: int) -> np.ndarray:
    """Compute Wilder's RSI: smoothed gains as a percentage of smoothed gains plus losses.

    The result is 100 when there are no losses, including when the price is constant.
    """
    return _rsi_from_averages(mean_gain(returns, length), mean_gain(-returns, length))


def with_ema_rsi(
    returns: DataFrame,
    ema_lengths: Sequence[int] = (20, 50),
    rsi_lengths: Sequence[int] = (14,),
    price_col: str = "close",
) -> DataFrame:
    """Add ``ema_<length>`` and ``rsi_<length>`` for each length in a single pass."""

    def compute(prices: np.ndarray, daily_returns: np.ndarray) -> list[np.ndarray]:
        ema_values = [
            mask_warmup(length, ema(prices, length)) for length in ema_lengths
        ]
        rsi_values = [
            mask_warmup(length, rsi(daily_returns, length)) for length in rsi_lengths
        ]
        return ema_values + rsi_values

    output_cols = [f"ema_{length}" for length in ema_lengths]
    output_cols += [f"rsi_{length}" for length in rsi_lengths]
    return map_series(returns, [price_col, "daily_return"], output_cols, compute)


def with_rsi(returns: DataFrame, *extra_cols: str) -> DataFrame:
    """Return each bar's key, close, daily return, ``extra_cols`` and ``rsi_14``."""
    return with_ema_rsi(
        returns.select(*BAR_KEY, "close", "daily_return", *extra_cols), ema_lengths=()
    )


def with_running_averages(
    returns: DataFrame, seed_cols: Sequence[str] = (), tasks: int | None = None
) -> DataFrame:
    """Add ``RUNNING_AVERAGES`` and ``rsi_14``. ``tasks`` is the partition count for ``map_series``.

    To resume a symbol mid-history, ``seed_cols`` names the columns that hold the running averages
    at its first input bar. They are null for symbols whose full history is provided.
    """

    def compute(
        row_nums: np.ndarray,
        closes: np.ndarray,
        daily_returns: np.ndarray,
        *seeds: np.ndarray,
    ) -> list[np.ndarray]:
        fast_seed, slow_seed, gain_seed, loss_seed = [
            column[0] for column in seeds
        ] or [np.nan] * 4
        gains = mean_gain(daily_returns, 14, gain_seed)
        losses = mean_gain(-daily_returns, 14, loss_seed)
        return [
            np.where(row_nums >= 20, ema(closes, 20, fast_seed), np.nan),
            np.where(row_nums >= 50, ema(closes, 50, slow_seed), np.nan),
            gains,
            losses,
            np.where(row_nums >= 14, _rsi_from_averages(gains, losses), np.nan),
        ]

    input_cols = ["ticker_row_num", "close", "daily_return", *seed_cols]
    return map_series(
        returns, input_cols, [*RUNNING_AVERAGES, "rsi_14"], compute, tasks
    )


def compute_macd(
    bars: DataFrame, fast: int = 12, slow: int = 26, signal: int = 9
) -> DataFrame:
    """Compute the MACD line (fast EMA minus slow EMA), its signal line and the histogram."""

    def compute(closes: np.ndarray) -> list[np.ndarray]:
        macd_line = mask_warmup(slow, ema(closes, fast) - ema(closes, slow))
        signal_line = mask_warmup(slow + signal - 1, ema(macd_line, signal))
        return [macd_line, signal_line, macd_line - signal_line]

    output_cols = ["macd_line", "signal_line", "histogram"]
    return map_series(
        bars.select(*BAR_KEY, "close"), ["close"], output_cols, compute
    ).drop("close")


def compute_true_ranges(bars: DataFrame, length: int = 14) -> DataFrame:
    """Compute the true range (high-low range extended to the previous close) and Wilder's ATR."""
    high = col("high")
    low = col("low")
    prev_close = lag_bar("close")
    true_range = when(high >= low, greatest(high, prev_close) - least(low, prev_close))
    return map_series(
        bars.select(*BAR_KEY, true_range.alias("true_range")),
        ["true_range"],
        [f"atr_{length}"],
        lambda true_ranges: [mask_warmup(length, smooth(true_ranges, 1 / length))],
    )


def _rsi_from_averages(gains: np.ndarray, losses: np.ndarray) -> np.ndarray:
    return 100 * np.divide(
        gains, gains + losses, out=np.ones_like(gains), where=losses != 0
    )
