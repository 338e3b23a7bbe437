"""Bar-to-bar returns."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, row_number

from candlemill.functions.prices import log_return, simple_return
from candlemill.functions.windows import lag_bar, series


def with_returns(bars: DataFrame, price_col: str = "close") -> DataFrame:
    """Add ``daily_return``, ``log_return`` and the per-symbol ``ticker_row_num`` to staged bars.

    Null prices are not skipped: both that bar and the next one get null returns.
    """
    current_price = col(price_col)
    previous_price = col("previous_price")
    return bars.withColumns(
        {
            "previous_price": lag_bar(price_col),
            "bar_number": row_number().over(series()),
        }
    ).select(
        *bars.columns,
        simple_return(current_price, previous_price).alias("daily_return"),
        log_return(current_price, previous_price).alias("log_return"),
        col("bar_number").cast("bigint").alias("ticker_row_num"),
    )
