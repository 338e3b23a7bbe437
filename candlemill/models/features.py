"""Feature expressions that are robust to stock splits and bad ticks."""

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    expr,
    greatest,
    least,
    lit,
    try_divide,
)

# Daily moves above this threshold are usually splits or bad ticks rather than real trading.
_MAX_ORDINARY_MOVE = 0.25


def nullify_extreme_move(return_expr: str = "daily_return") -> Column:
    """Return the value of the SQL expression ``return_expr``, or null if it is an outlier."""
    return expr(f"if(abs({return_expr}) < {_MAX_ORDINARY_MOVE}, {return_expr}, NULL)")


def abs_return() -> Column:
    """Compute the absolute daily return, with outliers set to null."""
    return F.abs(nullify_extreme_move())


def mean_abs_return(window: WindowSpec) -> Column:
    """Compute the mean absolute daily return over ``window``, excluding outliers."""
    return avg(abs_return()).over(window)


def scaled_return(window: WindowSpec, limit: float = 3.0) -> Column:
    """Scale the daily return by ``mean_abs_return`` and clip to +/- ``limit``; 0 if undefined."""
    scaled = coalesce(try_divide("daily_return", mean_abs_return(window)), lit(0.0))
    return least(greatest(scaled, lit(-limit)), lit(limit))


def feature_vector(*features: Column) -> Column:
    """Assemble the ``features`` vector column for MLlib estimators."""
    return array_to_vector(array(*features)).alias("features")
