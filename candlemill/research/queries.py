"""Research queries that run against a folder of source tables."""

from pyspark.sql import DataFrame, SparkSession

from candlemill.operators.periods import resample_bars
from candlemill.operators.returns import with_returns
from candlemill.research import cross_section, history, peers, risk, signals
from candlemill.research.corporate_actions import (
    compute_abnormal_returns,
    compute_total_returns,
)
from candlemill.research.pairs import compute_spread_statistics
from candlemill.research.portfolio import backtest_trend_portfolio
from candlemill.research.sessions import (
    compute_completeness,
    forward_fill_sessions,
    find_session_gaps,
    get_trading_sessions,
)
from candlemill.research.similarity import find_similar_pairs
from candlemill.runtime import spread_by
from candlemill.sources.tables import (
    read_bars,
    read_price_returns,
    read_prices,
    read_returns,
    read_repartitioned_prices,
    read_repartitioned_returns,
    read_table,
)


def missing_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Find gaps in each symbol's trading days, which row-based windows would silently span."""
    raw = read_table(spark, folder, "ohlcv_raw")
    return find_session_gaps(raw, get_trading_sessions(raw))


def session_completeness(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the fraction of active symbols with a bar per trading day to detect partial loads."""
    raw = read_table(spark, folder, "ohlcv_raw")
    return compute_completeness(raw, get_trading_sessions(raw))


def calendar_filled_closes(spark: SparkSession, folder: str) -> DataFrame:
    """Align all symbols to the benchmark's calendar, forward-filling closes on missing days."""
    sessions = get_trading_sessions(read_table(spark, folder, "ohlcv_raw"))
    return forward_fill_sessions(read_prices(spark, folder), sessions)


def split_adjusted_closes(spark: SparkSession, folder: str) -> DataFrame:
    """Adjust closes for stock splits detected from prices, since loads never restate history."""
    return history.adjust_for_splits(read_prices(spark, folder))


def total_return_closes(spark: SparkSession, folder: str) -> DataFrame:
    """Adjust closes for recorded splits and dividends, and reconcile with detected splits."""
    actions = read_table(spark, folder, "corporate_actions")
    return compute_total_returns(read_repartitioned_prices(spark, folder), actions)


def corporate_action_study(spark: SparkSession, folder: str) -> DataFrame:
    """Compute abnormal returns relative to the benchmark around splits and dividends."""
    return compute_abnormal_returns(total_return_closes(spark, folder))


def portfolio_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Backtest a monthly portfolio of up-trending symbols against the benchmark, net of costs."""
    closes = total_return_closes(spark, folder)
    returns = with_returns(
        spread_by(read_repartitioned_prices(spark, folder), "symbol")
    )
    return backtest_trend_portfolio(returns, closes)


def pair_mean_reversion(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the hedge ratio and spread mean reversion for each symbol and its closest peers."""
    return compute_spread_statistics(
        correlated_peers(spark, folder), total_return_closes(spark, folder)
    )


def period_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Resample to weekly and monthly bars with their returns."""
    return resample_bars(read_bars(spark, folder))


def trailing_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each bar's return over the past week, month and year, and its 52-week range."""
    return history.compute_trailing_returns(read_prices(spark, folder))


def volume_spikes(spark: SparkSession, folder: str) -> DataFrame:
    """Find bars with more than three times the median volume of the previous 20 bars."""
    return history.find_volume_spikes(read_bars(spark, folder))


def max_drawdown(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each symbol's maximum drawdown and recovery date."""
    return risk.compute_max_drawdowns(read_prices(spark, folder))


def yearly_risk_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Compute return, volatility, VaR and expected shortfall per symbol and calendar year."""
    return risk.compute_yearly_risk(read_price_returns(spark, folder))


def rolling_beta(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each symbol's beta and correlation against the benchmark over 60 shared days."""
    return risk.compute_rolling_beta(read_price_returns(spark, folder))


def latest_signal_screen(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest trend and RSI zone for each listed symbol."""
    listed = read_table(spark, folder, "tickers").select("symbol").distinct()
    return signals.get_latest_signals(
        read_returns(spark, folder).join(listed, "symbol", "left_semi")
    )


def sma_crossovers(spark: SparkSession, folder: str) -> DataFrame:
    """Find the days on which the 20-bar SMA crossed the 50-bar SMA."""
    return signals.find_crossovers(read_price_returns(spark, folder))


def rsi_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """Find overbought and oversold episodes, with their duration and most extreme RSI."""
    return signals.find_rsi_episodes(read_price_returns(spark, folder))


def crossover_rule_returns(spark: SparkSession, folder: str) -> DataFrame:
    """Backtest three moving-average crossover rules on each symbol against buy-and-hold."""
    return signals.backtest_crossovers(read_price_returns(spark, folder))


def rsi_forward_returns(spark: SparkSession, folder: str) -> DataFrame:
    """Compute 1-, 5- and 20-bar forward returns by RSI level and sector."""
    return signals.compute_forward_returns_by_rsi(read_returns(spark, folder))


def top_movers(spark: SparkSession, folder: str) -> DataFrame:
    """Return each day's top ten gainers and losers."""
    return cross_section.find_top_movers(read_returns(spark, folder))


def sector_index(spark: SparkSession, folder: str) -> DataFrame:
    """Compute an equal-weight daily return and index level for each sector."""
    return cross_section.compute_equal_weight_index(read_returns(spark, folder))


def market_breadth(spark: SparkSession, folder: str) -> DataFrame:
    """Compute daily market breadth and the cumulative advance-decline line."""
    return cross_section.compute_breadth(read_price_returns(spark, folder))


def momentum_quintiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the next-month return of each six-month momentum quintile."""
    return cross_section.compute_momentum_quintiles(read_prices(spark, folder))


def sector_relative_strength(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each bar's return and RSI with those of its sector on the same day."""
    return cross_section.compute_relative_strength(read_returns(spark, folder))


def turnover_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up traded value and active symbols by sector, year and month, with a grand total."""
    return cross_section.compute_turnover(read_bars(spark, folder))


def approx_return_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the median and tail quantiles of daily returns per sector and year."""
    return cross_section.estimate_return_quantiles(read_returns(spark, folder))


def approx_volatility_percentile(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each bar's volatility percentile across all symbols and days, to within 1%."""
    return cross_section.estimate_volatility_percentiles(
        read_price_returns(spark, folder)
    )


def correlated_peers(spark: SparkSession, folder: str) -> DataFrame:
    """Find each symbol's top five sector peers by return correlation."""
    return peers.find_closest_peers(read_repartitioned_returns(spark, folder))


def correlation_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster each sector's symbols into connected components linked by high return correlation."""
    return peers.cluster_peers(read_repartitioned_returns(spark, folder))


def approx_similar_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Find symbol pairs across all sectors with near-identical returns. A few may be missed."""
    return find_similar_pairs(read_price_returns(spark, folder))
