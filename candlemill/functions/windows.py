"""Window specifications and functions partitioned by symbol.

These are intended for staged bars. With one row per symbol and date, partition size is bounded
(about 8,000 rows for thirty years) regardless of duplicates in the raw table.
"""

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql.functions import col, lag, lead, when


def series() -> WindowSpec:
    """Return a window partitioned by symbol and ordered by trading date."""
    return Window.partitionBy("symbol").orderBy("trading_date")


def expanding_window() -> WindowSpec:
    """Return a window from the symbol's first bar through the current row."""
    return series().rowsBetween(Window.unboundedPreceding, Window.currentRow)


def rolling_window(length: int) -> WindowSpec:
    """Return a window over the symbol's last ``length`` bars, including the current row."""
    if length < 1:
        raise ValueError(f"A window needs at least one bar, not {length}.")
    return series().rowsBetween(1 - length, Window.currentRow)


def lag_bar(value: Column | str) -> Column:
    """Return ``value`` from the symbol's previous bar, regardless of date gaps."""
    return lag(value).over(series())


def lead_bar(value: Column | str, offset: int = 1) -> Column:
    """Return ``value`` from ``offset`` bars ahead for the same symbol."""
    return lead(value, offset).over(series())


def require_min_bars(min_bars: int, value: Column) -> Column:
    """Null out ``value`` until the symbol has ``min_bars`` bars, masking incomplete windows."""
    return when(col("ticker_row_num") >= min_bars, value)
