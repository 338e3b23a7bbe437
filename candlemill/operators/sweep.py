"""Parameter sweep of the four indicators over window lengths, for research."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame

from candlemill.operators.moments import compute_rolling_moments
from candlemill.operators.series import mask_warmup, map_series
from candlemill.operators.smoothing import ema, rsi
from candlemill.schemas import BAR_KEY

_INDICATORS = ["sma", "volatility", "ema", "rsi"]


def sweep_window_lengths(
    returns: DataFrame, lengths: Sequence[int] = (5, 14, 20, 50, 200)
) -> DataFrame:
    """Compute SMA, volatility, EMA and RSI for every bar and window length in a single pass."""
    lengths = sorted(set(lengths))

    def compute(closes: np.ndarray, daily_returns: np.ndarray) -> list[np.ndarray]:
        return [
            values
            for length in lengths
            for values in (
                compute_rolling_moments(length, closes).mean(),
                compute_rolling_moments(length, daily_returns).deviation(),
                mask_warmup(length, ema(closes, length)),
                mask_warmup(length, rsi(daily_returns, length)),
            )
        ]

    def build_struct(length: int) -> str:
        fields = ", ".join(f"{name}_{length} AS {name}" for name in _INDICATORS)
        return f"struct({length} AS window_bars, {fields})"

    input_cols = ["close", "daily_return"]
    output_cols = [f"{name}_{length}" for length in lengths for name in _INDICATORS]
    wide = map_series(
        returns.select(*BAR_KEY, *input_cols), input_cols, output_cols, compute
    )
    return wide.selectExpr(
        *BAR_KEY, f"inline(array({', '.join(map(build_struct, lengths))}))"
    )
