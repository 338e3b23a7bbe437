"""Cleaning and deduplication of the append-only raw table into one bar per symbol and day."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from candlemill.functions.prices import nullify_non_finite_prices
from candlemill.operators.picking import min_row_per_key
from candlemill.schemas import BAR_KEY, OHLCV, PRICES


def bar_id() -> Column:
    """Build a bar's surrogate key, such as ``ACME-2025-05-30``; null if symbol or date is null."""
    return expr("concat(symbol, '-', string(trading_date)) AS ohlcv_id")


def stage_bars(raw: DataFrame) -> DataFrame:
    """Null out non-finite prices, deduplicate by symbol and day, and add the surrogate key.

    The raw table does not record which version of a bar is the latest, so the row whose values
    sort first is kept, making the result independent of row order. Duplicates are reduced before
    the shuffle, and every downstream step sees at most one row per symbol and day.
    """
    return _clean_and_deduplicate(raw, [*OHLCV, "sector"]).select(bar_id(), "*")


def stage_prices(raw: DataFrame) -> DataFrame:
    """Stage only the key and price columns, to avoid reading volume and sector."""
    return _clean_and_deduplicate(raw, PRICES)


def _clean_and_deduplicate(raw: DataFrame, value_cols: list[str]) -> DataFrame:
    cleaned = raw.selectExpr(*BAR_KEY, *value_cols).withColumns(
        nullify_non_finite_prices()
    )
    return min_row_per_key(cleaned, BAR_KEY, value_cols)
