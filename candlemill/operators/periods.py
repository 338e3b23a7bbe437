"""Resampling of daily bars to longer periods."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    inline,
    lag,
    lit,
    max_by,
    min_by,
    struct,
    trunc,
    when,
)

from candlemill.functions.prices import simple_return


def ohlcv_aggregates() -> list[Column]:
    """Return the aggregates that combine daily bars into one OHLCV bar, ignoring null values."""

    def date_if_not_null(price_col: str) -> Column:
        return when(col(price_col).isNotNull(), col("trading_date"))

    return [
        min_by("open", date_if_not_null("open")).alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        max_by("close", date_if_not_null("close")).alias("close"),
        F.sum("volume").alias("volume"),
        count("*").alias("bars"),
    ]


def resample_bars(
    bars: DataFrame, periods: Sequence[str] = ("week", "month")
) -> DataFrame:
    """Aggregate to one bar per symbol and period, with the return since the previous such bar.

    ``periods`` may contain 'week', 'month', 'quarter' and 'year'. The aggregation and the return
    window share a single shuffle by symbol.
    """
    period_structs = (
        struct(
            lit(period).alias("period"),
            trunc("trading_date", period).alias("period_start"),
        )
        for period in periods
    )
    resampled = (
        bars.repartition("symbol")
        .select("*", inline(array(*period_structs)))
        .groupBy("symbol", "period", "period_start")
        .agg(*ohlcv_aggregates())
    )
    prev_close = lag("close").over(
        Window.partitionBy("symbol", "period").orderBy("period_start")
    )
    return resampled.withColumn(
        "period_return", simple_return(col("close"), prev_close)
    )
