"""Price calculations that return null instead of raising when the result is undefined."""

from pyspark.sql import Column
from pyspark.sql.functions import expr, ln, try_divide, when

from candlemill.schemas import PRICES

# Averages of equal prices can differ by floating-point error, so ignore differences this small.
PRICE_TOLERANCE = 1e-9

# Standard RSI thresholds.
OVERBOUGHT = 70
OVERSOLD = 30


def is_finite(column: str) -> Column:
    """Check whether a value is finite, returning false for null, NaN and infinities."""
    return expr(f"{column} IS NOT NULL AND abs({column}) < double('inf')")


def nullify_non_finite_prices() -> dict[str, Column]:
    """Return a ``withColumns`` mapping that replaces NaN and infinite OHLC prices with null."""
    return {
        price: expr(f"if(abs({price}) < double('inf'), {price}, NULL)")
        for price in PRICES
    }


def simple_return(price: Column, base_price: Column) -> Column:
    """Return the relative change from ``base_price`` to ``price``, or null if the base is zero."""
    return try_divide(price - base_price, base_price)


def log_return(price: Column, base_price: Column) -> Column:
    """Return ``ln(price / base_price)``, or null if the ratio is undefined or not positive."""
    return ln(try_divide(price, base_price))


def clip(value: Column, lower: Column | float, upper: Column | float) -> Column:
    """Clip ``value`` to the given bounds. Unlike ``greatest``, this preserves nulls."""
    return when(value < lower, lower).when(value > upper, upper).otherwise(value)


def exceeds(price: Column, other: Column) -> Column:
    """Check whether ``price`` exceeds ``other`` by more than the floating-point tolerance."""
    return price - other > PRICE_TOLERANCE


def trend(fast: Column, slow: Column) -> Column:
    """Return 'up' if the fast average is above the slow average, 'down' if below, else null."""
    return when(exceeds(fast, slow), "up").when(exceeds(slow, fast), "down")


def rsi_zone(rsi: Column) -> Column:
    """Classify RSI as 'overbought', 'oversold' or 'neutral', preserving nulls."""
    return (
        when(rsi > OVERBOUGHT, "overbought")
        .when(rsi < OVERSOLD, "oversold")
        .when(rsi.isNotNull(), "neutral")
    )
