"""Model queries over a folder of source tables. Trained models are saved in the shared folder."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from candlemill.models.anomalies import score_bars
from candlemill.models.clustering import label_regimes, segment_symbols
from candlemill.models.factors import factor_loadings
from candlemill.models.forecasts import forecast_direction, forecast_volatility
from candlemill.models.garch import fit_symbols
from candlemill.models.minimum_variance import compute_min_variance_weights
from candlemill.models.sectors import predict_held_out
from candlemill.research.corporate_actions import (
    total_log_returns,
    compute_total_returns,
)
from candlemill.runtime import fresh_folder, spread_by
from candlemill.sources.tables import (
    read_price_returns,
    read_returns,
    read_repartitioned_prices,
    read_table,
)

TRAINING_CUTOFF = date(2025, 1, 1)


def return_factors(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each symbol's loadings on the top three common factors of daily returns."""
    return factor_loadings(read_price_returns(spark, folder))


def minimum_variance_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the long-only minimum-variance portfolio of listed symbols from total returns."""
    actions = read_table(spark, folder, "corporate_actions")
    closes = compute_total_returns(read_repartitioned_prices(spark, folder), actions)
    symbols = read_table(spark, folder, "tickers").select("symbol")
    # Co-partition the symbols with the closes so the join does not reshuffle the closes.
    listed_symbols = spread_by(symbols, "symbol", sized_by=closes).distinct()
    return compute_min_variance_weights(
        total_log_returns(closes).join(listed_symbols, "symbol")
    )


def garch_volatility(spark: SparkSession, folder: str) -> DataFrame:
    """Fit GARCH(1,1) for each symbol and forecast the next bar's volatility."""
    return fit_symbols(read_price_returns(spark, folder))


def next_day_direction_model(spark: SparkSession, folder: str) -> DataFrame:
    """Train a next-close direction classifier on bars before 2025 and score later bars."""
    model_path = fresh_folder(spark, "direction-model")
    return forecast_direction(
        read_price_returns(spark, folder), TRAINING_CUTOFF, model_path
    )


def volatility_forecast_model(spark: SparkSession, folder: str) -> DataFrame:
    """Train a 20-bar volatility forecast model on bars before 2025 and score later bars."""
    model_path = fresh_folder(spark, "volatility-model")
    return forecast_volatility(
        read_price_returns(spark, folder), TRAINING_CUTOFF, model_path
    )


def sector_from_returns_model(spark: SparkSession, folder: str) -> DataFrame:
    """Predict every fifth symbol's sector from prices alone to validate manual sector labels."""
    return predict_held_out(read_returns(spark, folder))


def symbol_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster symbols into five segments by price movement, liquidity and price level."""
    return segment_symbols(read_returns(spark, folder))


def anomalous_bar_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Compute an anomaly score per bar to detect bad ticks that rule-based checks miss."""
    return score_bars(read_returns(spark, folder))


def market_regimes(spark: SparkSession, folder: str) -> DataFrame:
    """Label each trading day as calm or turbulent based on the benchmark and market breadth."""
    return label_regimes(read_price_returns(spark, folder))
