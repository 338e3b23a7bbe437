"""Risk measures per symbol: drawdowns, tail risk and market sensitivity."""

import math

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    ceil,
    col,
    collect_list,
    count,
    element_at,
    lit,
    max_by,
    size,
    sort_array,
    stddev_samp,
    struct,
    when,
    year,
)

from candlemill.functions.windows import expanding_window
from candlemill.operators.moments import compute_rolling_moments
from candlemill.operators.series import mask_warmup, map_series
from candlemill.research.sessions import BENCHMARK
from candlemill.schemas import BAR_KEY

SESSIONS_PER_YEAR = 252

# Drawdowns within this tolerance are treated as equal.
_DRAWDOWN_TOLERANCE = 1e-12


def compute_max_drawdowns(bars: DataFrame) -> DataFrame:
    """Compute each symbol's maximum drawdown, its key dates, and the current drawdown.

    Only positive closes are used. If several troughs tie, the earliest is reported.
    """
    trading_date = col("trading_date")
    close = col("close")
    drawdown = col("drawdown")
    symbol_window = Window.partitionBy("symbol")
    is_trough = (col("deepest") > 0) & (
        drawdown >= col("deepest") - _DRAWDOWN_TOLERANCE
    )
    trough = F.min(when(is_trough, struct(trading_date, "peak", "peak_date"))).over(
        symbol_window
    )
    is_recovered = (trading_date > col("trough.trading_date")) & (
        close >= col("trough.peak")
    )
    return (
        bars.filter(close > 0)
        .withColumn("peak", F.max(close).over(expanding_window()))
        .withColumn("drawdown", 1 - close / col("peak"))
        .withColumn(
            "peak_date",
            F.max(when(close == col("peak"), trading_date)).over(expanding_window()),
        )
        .withColumn("deepest", F.max(drawdown).over(symbol_window))
        .withColumn("trough", trough)
        .groupBy("symbol")
        .agg(
            F.max(drawdown).alias("max_drawdown"),
            F.max("trough.peak_date").alias("peak_date"),
            F.max("trough.trading_date").alias("trough_date"),
            F.min(when(is_recovered, trading_date)).alias("recovery_date"),
            max_by(drawdown, trading_date).alias("current_drawdown"),
        )
    )


def compute_yearly_risk(returns: DataFrame) -> DataFrame:
    """Compute log return, volatility, 95% VaR and expected shortfall per symbol and year.

    The tail metrics are exact, since each symbol has at most 366 returns per year to sort.
    """
    yearly_stats = (
        returns.filter(col("log_return").isNotNull())
        .groupBy("symbol", year("trading_date").alias("trading_year"))
        .agg(
            count("*").alias("observations"),
            F.sum("log_return").alias("total_log_return"),
            (stddev_samp("log_return") * math.sqrt(SESSIONS_PER_YEAR)).alias(
                "annual_volatility"
            ),
            sort_array(collect_list("log_return")).alias("tail"),
        )
        .withColumn(
            "tail", F.slice("tail", 1, ceil(col("observations") / 20).cast("int"))
        )
    )
    tail_sum = aggregate("tail", lit(0.0), lambda acc, x: acc + x)
    return yearly_stats.withColumns(
        {
            "value_at_risk_95": -element_at("tail", -1),
            "expected_shortfall_95": -tail_sum / size("tail"),
        }
    ).drop("tail")


def compute_rolling_beta(
    returns: DataFrame, benchmark: str = BENCHMARK, length: int = 60
) -> DataFrame:
    """Compute beta and correlation to the benchmark over the last ``length`` paired returns.

    The benchmark has one staged row per date, so the broadcast is bounded by the number of dates.
    """
    valid_returns = returns.filter(col("log_return").isNotNull()).select(
        *BAR_KEY, "log_return"
    )
    is_benchmark = col("symbol") == benchmark
    market_returns = valid_returns.filter(is_benchmark).select(
        "trading_date", col("log_return").alias("market")
    )

    def compute_comoments(*paired_returns: np.ndarray) -> list[np.ndarray]:
        comoments = compute_rolling_moments(length, *paired_returns).products
        return [mask_warmup(length, comoments[0, 1]), comoments[0, 0], comoments[1, 1]]

    observations = valid_returns.filter(~is_benchmark).join(
        broadcast(market_returns), "trading_date"
    )
    output_cols = ["joint_spread", "own_spread", "market_spread"]
    return (
        map_series(
            observations, ["log_return", "market"], output_cols, compute_comoments
        )
        .filter("joint_spread IS NOT NULL")
        .selectExpr(
            *BAR_KEY,
            "try_divide(joint_spread, market_spread) AS beta",
            "try_divide(joint_spread, sqrt(own_spread * market_spread)) AS correlation",
        )
    )
