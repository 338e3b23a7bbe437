"""Staging, indicator and data quality queries over a folder of source tables."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from candlemill.operators.rolling import bands
from candlemill.operators.smoothing import compute_macd, compute_true_ranges
from candlemill.operators.sweep import sweep_window_lengths
from candlemill.runtime import materialize
from candlemill.sources.tables import read_price_returns, read_prices, read_table


def indicator_window_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the four indicators at window lengths 5, 14, 20, 50 and 200 for comparison."""
    return sweep_window_lengths(read_price_returns(spark, folder))


def macd(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the 12/26-bar MACD line, its 9-bar signal line and the histogram."""
    return compute_macd(read_prices(spark, folder))


def bollinger_bands(spark: SparkSession, folder: str) -> DataFrame:
    """Compute Bollinger Bands (20 bars, 2 standard deviations) and the close's position in them."""
    return bands(read_price_returns(spark, folder))


def average_true_range(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the daily true range, including overnight gaps, and its 14-bar Wilder average."""
    return compute_true_ranges(read_prices(spark, folder))
