"""Backtest a portfolio of all up-trending symbols, rebalanced monthly.

Weights do not depend on portfolio value, so each month's growth and turnover are simple sums over
symbols. Only the compounding is sequential. Any data that is broadcast or processed in a single
task has one row per date.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    first,
    lag,
    last,
    product,
    struct,
    trunc,
    try_divide,
    when,
)

from candlemill.functions.prices import exceeds
from candlemill.operators.rolling import with_rolling_indicators
from candlemill.research.sessions import BENCHMARK
from candlemill.runtime import materialize, spread_by
from candlemill.schemas import BAR_KEY

_MIN_VOLATILITY = 0.0001

# Repartitions by the given columns, with the partition count based on the size of the closes.
RepartitionFunction = Callable[..., DataFrame]


def backtest_trend_portfolio(
    returns: DataFrame,
    closes: DataFrame,
    cost_rate: float = 0.001,
    benchmark: str = BENCHMARK,
) -> DataFrame:
    """Compute portfolio and benchmark values per benchmark session, for an initial capital of 1.

    On each month's first session, the portfolio buys the symbols whose 20-bar SMA is above their
    50-bar SMA, weighted by inverse volatility, and pays ``cost_rate`` on turnover. Positions are
    valued at their latest ``compute_total_returns`` close. If no symbol qualifies, it holds cash.
    """
    repartition = partial(spread_by, sized_by=closes)
    prices = materialize(
        closes.select(*BAR_KEY, col("total_return_close").alias("price"))
    )
    is_benchmark = col("symbol") == benchmark
    sessions = materialize(_build_rebalance_calendar(prices.filter(is_benchmark)))
    buys = materialize(
        _select_holdings(returns.filter(~is_benchmark), prices, sessions, repartition)
    )
    positions = materialize(_value_positions(buys, prices, sessions, repartition))
    growth = materialize(
        positions.groupBy("trading_date").agg(F.sum("worth").alias("growth"))
    )

    rebalances = broadcast(sessions.filter("is_rebalance").join(growth, "trading_date"))
    sells = positions.join(rebalances, "trading_date").selectExpr(
        *BAR_KEY, "-worth / growth", "0"
    )
    trades = (
        repartition(
            buys.selectExpr(*BAR_KEY, "weight", "1 AS held").union(sells), *BAR_KEY
        )
        .groupBy(BAR_KEY)
        .agg(F.sum("held").alias("held"), F.abs(F.sum("weight")).alias("traded"))
        .groupBy("trading_date")
        .agg(F.sum("held").alias("holdings"), F.sum("traded").alias("turnover"))
    )

    daily_stats = sessions.join(growth, "trading_date", "left").join(
        trades, "trading_date", "left"
    )
    cumulative_window = Window.orderBy("trading_date")
    num_holdings = last(when(col("is_rebalance"), col("holdings")), ignorenulls=True)
    # Each month's growth is measured from its rebalance and realized at the next one.
    realized_growth = when(
        col("is_rebalance"), col("growth") * (1 - cost_rate * col("turnover"))
    )
    unrealized_growth = when(col("is_rebalance"), 1).otherwise(col("growth"))
    return daily_stats.fillna({"growth": 1.0, "turnover": 0.0, "holdings": 0}).select(
        "trading_date",
        num_holdings.over(cumulative_window).alias("holdings"),
        "turnover",
        (product(realized_growth).over(cumulative_window) * unrealized_growth).alias(
            "portfolio_value"
        ),
        try_divide("price", first("price").over(cumulative_window)).alias(
            "benchmark_value"
        ),
    )


def _build_rebalance_calendar(benchmark: DataFrame) -> DataFrame:
    """Add ``is_rebalance`` and the previous rebalance date, ``bought_on``, to each session."""
    date_window = Window.orderBy("trading_date")
    month = trunc("trading_date", "month")
    flagged = benchmark.withColumn(
        "is_rebalance", ~month.eqNullSafe(lag(month).over(date_window))
    )
    preceding_window = date_window.rowsBetween(Window.unboundedPreceding, -1)
    bought_on = F.max(when(col("is_rebalance"), col("trading_date"))).over(
        preceding_window
    )
    return flagged.withColumn("bought_on", bought_on).drop("symbol")


def _select_holdings(
    returns: DataFrame,
    prices: DataFrame,
    sessions: DataFrame,
    repartition: RepartitionFunction,
) -> DataFrame:
    """Select the symbols to hold at each rebalance, with their ``weight`` and ``price``."""
    volatility = col("volatility_20d")
    rebalances = broadcast(sessions.filter("is_rebalance"))
    trending = (
        with_rolling_indicators(returns)
        .filter((volatility > _MIN_VOLATILITY) & exceeds(col("sma_20"), col("sma_50")))
        .join(rebalances, "trading_date", "left_semi")
        .select(*BAR_KEY, (1 / volatility).alias("calm"))
    )
    entry_prices = prices.join(rebalances, "trading_date", "left_semi")
    holdings = materialize(
        repartition(trending, *BAR_KEY).join(
            repartition(entry_prices, *BAR_KEY), BAR_KEY
        )
    )
    totals = holdings.groupBy("trading_date").agg(F.sum("calm").alias("total"))
    with_totals = holdings.join(broadcast(totals), "trading_date")
    return with_totals.selectExpr(*BAR_KEY, "price", "calm / total AS weight")


def _value_positions(
    holdings: DataFrame,
    prices: DataFrame,
    sessions: DataFrame,
    repartition: RepartitionFunction,
) -> DataFrame:
    """Mark each position to market (``worth``) on every later session through the next rebalance."""
    by_month = sessions.dropna(subset="bought_on").groupBy("bought_on")
    holding_periods = by_month.agg(collect_list("trading_date").alias("sessions"))
    calendar = holding_periods.selectExpr(
        "bought_on",
        "explode(sequence(bought_on + 1, array_max(sessions))) AS trading_date",
    )
    join_keys = ["symbol", "bought_on"]
    grouped = repartition(
        prices.join(broadcast(calendar), "trading_date"), *join_keys
    ).groupBy(join_keys)
    quotes = grouped.agg(collect_list(struct("trading_date", "price")).alias("quotes"))
    last_price_sql = (
        "array_max(filter(quotes, quote -> quote.trading_date <= trading_date)).price"
    )
    return (
        repartition(holdings.withColumnRenamed("trading_date", "bought_on"), *join_keys)
        .join(quotes, join_keys, "left")
        .join(broadcast(holding_periods), "bought_on")
        .selectExpr("*", "explode(sessions) AS trading_date")
        .selectExpr(
            *BAR_KEY,
            f"weight * try_divide(nvl({last_price_sql}, price), price) AS worth",
        )
    )
