"""Indicator-based trading signals and their performance. Inputs are bars with returns."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    floor,
    inline,
    least,
    lit,
    struct,
    when,
)

from candlemill.functions.prices import PRICE_TOLERANCE, log_return, rsi_zone, trend
from candlemill.functions.windows import lead_bar, lag_bar, series
from candlemill.operators.moments import compute_rolling_moments
from candlemill.operators.rolling import volatility, with_rolling_indicators
from candlemill.operators.smoothing import with_ema_rsi, with_rsi
from candlemill.schemas import BAR_KEY

CROSSOVER_RULES = ((5, 20), (20, 50), (50, 200))


def get_latest_signals(returns: DataFrame) -> DataFrame:
    """Return each symbol's latest bar with its EMA trend and RSI zone."""
    is_recent = lead_bar("trading_date", 20).isNull().alias("is_recent")
    bars = returns.select(
        *BAR_KEY, "sector", "close", "daily_return", "ticker_row_num", is_recent
    )
    recent_bars = with_ema_rsi(bars).filter("is_recent")
    indicators = recent_bars.select(
        "*", volatility(20).alias("volatility_20d"), _is_last_bar()
    )
    fast_ema = col("ema_20")
    slow_ema = col("ema_50")
    flat_trend = when(fast_ema.isNotNull() & slow_ema.isNotNull(), "flat")
    return indicators.filter("is_last").select(
        *BAR_KEY,
        "sector",
        "close",
        fast_ema,
        slow_ema,
        "rsi_14",
        "volatility_20d",
        coalesce(trend(fast_ema, slow_ema), flat_trend).alias("trend"),
        rsi_zone(col("rsi_14")).alias("rsi_zone"),
    )


def find_crossovers(returns: DataFrame, fast: int = 20, slow: int = 50) -> DataFrame:
    """Find the bars where the fast moving average crosses the slow one."""
    sma_cols = [col(f"sma_{fast}"), col(f"sma_{slow}")]
    return (
        with_rolling_indicators(returns, (fast, slow), ())
        .withColumn("direction", trend(*sma_cols))
        .filter(col("direction").isNotNull())
        .withColumn("crossed", col("direction") != lag_bar("direction"))
        .filter("crossed")
        .select(*BAR_KEY, "direction", *sma_cols)
        .withColumn("previous_cross_date", lag_bar("trading_date"))
    )


def find_rsi_episodes(returns: DataFrame) -> DataFrame:
    """Find each run of consecutive overbought or oversold bars, with its most extreme RSI."""
    zone = col("zone")
    extreme_rsi = when(zone == "overbought", F.max("rsi_14")).otherwise(F.min("rsi_14"))
    return (
        with_rsi(returns.select("*", _is_last_bar()), "ticker_row_num", "is_last")
        .withColumn("zone", rsi_zone(col("rsi_14")))
        .filter(zone != "neutral")
        .withColumn("continued", _continues_run(zone))
        .withColumn("episode", count_if(~col("continued")).over(series()))
        .groupBy("symbol", "episode", zone)
        .agg(
            F.min("trading_date").alias("start_date"),
            F.max("trading_date").alias("end_date"),
            count("*").alias("bars"),
            extreme_rsi.alias("extreme_rsi"),
            F.max("is_last").alias("ongoing"),
        )
        .select(
            "symbol", "start_date", "end_date", zone, "bars", "extreme_rsi", "ongoing"
        )
    )


def backtest_crossovers(
    returns: DataFrame, rules: Sequence[tuple[int, int]] = CROSSOVER_RULES
) -> DataFrame:
    """Backtest each (fast, slow) moving-average rule per symbol against buy-and-hold.

    A rule is long when the fast average was above the slow one on the previous bar, which avoids
    look-ahead bias. Transaction costs are ignored. All rules are evaluated in a single pass.
    """
    window_lengths = {length for rule in rules for length in rule}

    def backtest_symbol(bars: pa.Table) -> pa.Table:
        bars = bars.sort_by("trading_date")
        closes = bars["close"].to_numpy()
        log_returns = bars["log_return"].fill_null(0).to_numpy()
        averages = {
            length: compute_rolling_moments(length, closes).mean()
            for length in window_lengths
        }
        signals = np.array(
            [averages[fast] - averages[slow] > PRICE_TOLERANCE for fast, slow in rules]
        )
        is_long = np.pad(signals[:, :-1], ((0, 0), (1, 0)))
        return pa.table(
            {
                "symbol": pa.repeat(bars["symbol"][0], len(rules)),
                "fast_bars": pa.array([fast for fast, _ in rules], pa.int32()),
                "slow_bars": pa.array([slow for _, slow in rules], pa.int32()),
                "bars_held": is_long.sum(axis=1),
                "trades": (is_long[:, 1:] & ~is_long[:, :-1]).sum(axis=1),
                "rule_log_return": is_long @ log_returns,
                "hold_log_return": np.full(len(rules), log_returns.sum()),
            }
        )

    schema = (
        "symbol string, fast_bars int, slow_bars int, bars_held bigint, trades bigint, "
        "rule_log_return double, hold_log_return double"
    )
    bars_by_symbol = returns.select(*BAR_KEY, "close", "log_return").groupBy("symbol")
    return bars_by_symbol.applyInArrow(backtest_symbol, schema)


def compute_forward_returns_by_rsi(
    returns: DataFrame, horizons: Sequence[int] = (1, 5, 20)
) -> DataFrame:
    """Compute the mean forward log return by sector, 10-point RSI bucket and horizon."""
    lead_cols = {
        f"close_in_{horizon}": lead_bar("close", horizon) for horizon in horizons
    }
    horizon_structs = (
        struct(lit(horizon).alias("horizon_bars"), col(name).alias("later_close"))
        for horizon, name in zip(horizons, lead_cols, strict=True)
    )
    close = col("close")
    later_close = col("later_close")
    bucket = least(floor(F.round("rsi_14", 6) / 10), lit(9)).cast("int")
    return (
        with_rsi(returns.withColumns(lead_cols), "sector", *lead_cols)
        .filter(col("rsi_14").isNotNull() & (close > 0))
        .withColumn("rsi_bucket", bucket)
        .select("sector", "rsi_bucket", close, inline(array(*horizon_structs)))
        .filter(later_close > 0)
        .groupBy("sector", "rsi_bucket", "horizon_bars")
        .agg(
            count("*").alias("observations"),
            avg(log_return(later_close, close)).alias("mean_return"),
            avg((later_close > close).cast("int")).alias("share_up"),
        )
    )


def _is_last_bar() -> Column:
    return lead_bar("trading_date").isNull().alias("is_last")


def _continues_run(zone: Column) -> Column:
    is_consecutive = lag_bar("ticker_row_num") == col("ticker_row_num") - 1
    return (is_consecutive & (lag_bar(zone) == zone)).eqNullSafe(True)
