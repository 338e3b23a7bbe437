"""Rolling-window indicators, computed on the output of ``with_returns``.

Window lengths count bars, not days or non-null values. Results are null until the window is full.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    expr,
    lag,
    stddev_pop,
    stddev_samp,
    try_divide,
)

from candlemill.functions.windows import (
    expanding_window,
    require_min_bars,
    rolling_window,
    series,
)
from candlemill.schemas import BAR_KEY

_CHUNK_BARS = 10


def volatility(length: int) -> Column:
    """Return the sample standard deviation of the last ``length`` daily returns, not annualised."""
    return require_min_bars(
        length, stddev_samp("daily_return").over(rolling_window(length))
    )


def with_rolling_indicators(
    returns: DataFrame,
    sma_lengths: Sequence[int] = (20, 50),
    volatility_lengths: Sequence[int] = (20,),
) -> DataFrame:
    """Add ``sma_<length>`` (mean close) and ``volatility_<length>d`` for each window length.

    Spark re-aggregates a sliding frame for every row. To reduce that cost, closes are summed once
    over short chunks, and each average is built from a few of those partial sums.
    """
    temp_cols = {
        "piece_sum": _sum_of_closes(_CHUNK_BARS),
        "closes_so_far": F.count("close").over(expanding_window()),
    }
    sma_cols = {f"sma_{length}": _chunked_sma(length) for length in sma_lengths}
    volatility_cols = {
        f"volatility_{length}d": volatility(length) for length in volatility_lengths
    }
    return (
        returns.withColumns(temp_cols)
        .withColumns(sma_cols | volatility_cols)
        .drop(*temp_cols)
    )


def bands(returns: DataFrame, length: int = 20, num_std: float = 2.0) -> DataFrame:
    """Compute Bollinger bands and ``percent_b``, the close's position relative to the bands."""
    band_cols = {
        "middle": require_min_bars(length, avg("close").over(rolling_window(length))),
        "spread": num_std * stddev_pop("close").over(rolling_window(length)),
    }
    middle = col("middle")
    upper = middle + col("spread")
    lower = middle - col("spread")
    return returns.withColumns(band_cols).select(
        *BAR_KEY,
        middle,
        upper.alias("upper_band"),
        lower.alias("lower_band"),
        try_divide(col("close") - lower, upper - lower).alias("percent_b"),
    )


def _sum_of_closes(length: int) -> Column:
    return F.sum(expr("nvl(close, 0)")).over(rolling_window(length))


def _chunked_sma(length: int) -> Column:
    if length < 1:
        raise ValueError(f"A window needs at least one bar, not {length}.")
    window = series()
    last_chunk_size = length % _CHUNK_BARS or _CHUNK_BARS
    total = (
        col("piece_sum")
        if last_chunk_size == _CHUNK_BARS
        else _sum_of_closes(last_chunk_size)
    )
    for offset in range(last_chunk_size, length, _CHUNK_BARS):
        total += lag("piece_sum", offset).over(window)
    count = col("closes_so_far") - lag("closes_so_far", length, 0).over(window)
    return require_min_bars(length, try_divide(total, count))
