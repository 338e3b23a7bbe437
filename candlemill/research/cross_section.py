"""Daily and monthly cross-sectional statistics across symbols.

A cross-section grows with the number of symbols, so it is never processed in a single task. Running
totals are computed only after aggregating to one row per date.
"""

import bisect
import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_format,
    desc,
    exp,
    floor,
    lit,
    max_by,
    month,
    percentile_approx,
    row_number,
    stddev_samp,
    trunc,
    when,
    year,
)

from candlemill.functions.prices import OVERBOUGHT, OVERSOLD, exceeds, log_return
from candlemill.operators.joining import join_lookup
from candlemill.operators.numbering import number_rows, rank_rows
from candlemill.operators.rolling import volatility, with_rolling_indicators
from candlemill.operators.smoothing import with_rsi
from candlemill.runtime import materialize
from candlemill.schemas import BAR_KEY

RETURN_QUANTILES = {"p01": 0.01, "p05": 0.05, "p50": 0.5, "p95": 0.95, "p99": 0.99}

_SECTOR_DAY_KEY = ["sector", "trading_date"]
# A standard deviation of returns below this is floating-point noise.
_RETURN_TOLERANCE = 1e-9


def find_top_movers(returns: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each day's top gainers and losers. Each task shuffles only its local ``top_n``."""
    daily_return = col("daily_return")
    rank_window = Window.partitionBy("trading_date", "side").orderBy(
        desc("size"), "symbol"
    )
    return (
        returns.filter(daily_return != 0)
        .withColumn("side", when(daily_return > 0, "gainer").otherwise("loser"))
        .withColumn("size", F.round(F.abs(daily_return), 10))
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= top_n)
        .select("trading_date", "side", "place", "symbol", "sector", daily_return)
    )


def compute_equal_weight_index(returns: DataFrame) -> DataFrame:
    """Compound each sector's daily mean log return into an index with a base of 100."""
    daily_stats = (
        returns.filter(col("log_return").isNotNull())
        .groupBy(_SECTOR_DAY_KEY)
        .agg(
            count("*").alias("members"),
            avg("log_return").alias("mean_log_return"),
            stddev_samp("log_return").alias("dispersion"),
        )
    )
    log_growth = F.sum("mean_log_return").over(
        Window.partitionBy("sector").orderBy("trading_date")
    )
    return daily_stats.withColumn("index_level", 100 * exp(log_growth))


def compute_breadth(returns: DataFrame) -> DataFrame:
    """Count daily advancers, decliners, and symbols above their 50-bar SMA or at RSI extremes."""
    with_sma = with_rolling_indicators(returns, sma_lengths=[50], volatility_lengths=[])
    flagged = with_sma.withColumn("above_trend", exceeds(col("close"), col("sma_50")))
    daily_counts = (
        with_rsi(flagged, "above_trend")
        .groupBy("trading_date")
        .agg(
            count("*").alias("symbols"),
            count_if(col("daily_return") > 0).alias("advancers"),
            count_if(col("daily_return") < 0).alias("decliners"),
            count_if("above_trend").alias("above_sma_50"),
            count_if(col("rsi_14") > OVERBOUGHT).alias("overbought"),
            count_if(col("rsi_14") < OVERSOLD).alias("oversold"),
        )
    )
    ad_line = F.sum(col("advancers") - col("decliners")).over(
        Window.orderBy("trading_date")
    )
    return daily_counts.withColumn("advance_decline_line", ad_line)


def compute_momentum_quintiles(bars: DataFrame, lookback_months: int = 6) -> DataFrame:
    """Assign symbols to monthly momentum quintiles and compute each quintile's mean return.

    The lookback ends with the previous month, so the score has no look-ahead bias.
    """
    monthly_closes = (
        bars.filter(col("close") > 0)
        .repartition("symbol")
        .groupBy("symbol", trunc("trading_date", "month").alias("month_start"))
        .agg(max_by("close", "trading_date").alias("close"))
        .withColumn("month_no", year("month_start") * 12 + month("month_start"))
    )

    def lag_close(months: int) -> Column:
        lag_window = (
            Window.partitionBy("symbol")
            .orderBy("month_no")
            .rangeBetween(-months, -months)
        )
        return F.max("close").over(lag_window)

    scored = monthly_closes.select(
        "month_start",
        "symbol",
        log_return(lag_close(1), lag_close(1 + lookback_months)).alias("score"),
        log_return(col("close"), lag_close(1)).alias("earned"),
    )
    eligible = scored.filter(col("score").isNotNull()).withColumn(
        "order", F.round("score", 10)
    )
    quintile = floor(5 * col("position") / col("group_size")).cast("int") + 1
    return (
        number_rows(eligible, ["month_start"], ["order", "symbol"])
        .groupBy("month_start", quintile.alias("quintile"))
        .agg(
            count("*").alias("symbols"),
            avg("score").alias("mean_score"),
            avg("earned").alias("mean_return"),
        )
    )


def compute_relative_strength(returns: DataFrame) -> DataFrame:
    """Compute each bar's excess return, z-score and exact RSI rank within its sector and date."""
    daily_return = col("daily_return")
    # Sort by RSI descending, nulls last.
    sort_key = coalesce(-F.round("rsi_14", 6), lit(math.inf)).alias("order")
    valid_returns = with_rsi(returns, "sector").filter(daily_return.isNotNull())
    bars = materialize(
        valid_returns.select("symbol", *_SECTOR_DAY_KEY, daily_return, sort_key)
    )
    agg_exprs = avg(daily_return).alias("mean"), stddev_samp(daily_return).alias(
        "deviation"
    )
    stats = materialize(bars.groupBy(_SECTOR_DAY_KEY).agg(*agg_exprs))
    excess_return = daily_return - col("mean")
    stddev = col("deviation")
    return join_lookup(
        rank_rows(bars, _SECTOR_DAY_KEY, "order", "symbol"), stats, _SECTOR_DAY_KEY
    ).select(
        *BAR_KEY,
        "sector",
        "group_size",
        excess_return.alias("excess_return"),
        when(stddev > _RETURN_TOLERANCE, excess_return / stddev).alias("z_score"),
        when(col("order") < math.inf, col("rank")).alias("rsi_rank"),
    )


def compute_turnover(bars: DataFrame) -> DataFrame:
    """Roll up traded value and active symbols by sector, year and month, with a grand total.

    Bars are pre-aggregated by symbol and month, so the rollup expands only those aggregates.
    """
    monthly_totals = (
        bars.filter((col("close") > 0) & (col("volume") > 0))
        .groupBy("sector", "symbol", trunc("trading_date", "month").alias("month"))
        .agg(
            count("*").alias("bars"),
            F.sum(col("close") * col("volume")).alias("turnover"),
        )
        .withColumn("year", trunc("month", "year"))
    )
    totals = monthly_totals.rollup("sector", "year", "month").agg(
        F.sum("bars").alias("bars"),
        count_distinct("symbol").alias("symbols"),
        F.sum("turnover").alias("turnover"),
    )
    grain = (
        when(col("month").isNotNull(), "month")
        .when(col("year").isNotNull(), "year")
        .when(col("sector").isNotNull(), "sector")
        .otherwise("total")
    )
    period = coalesce(date_format("month", "yyyy-MM"), date_format("year", "yyyy"))
    return totals.select(
        grain.alias("grain"),
        "sector",
        period.alias("period"),
        "bars",
        "symbols",
        "turnover",
    ).fillna("", ["sector", "period"])


def estimate_return_quantiles(
    returns: DataFrame, rank_error: float = 0.001
) -> DataFrame:
    """Estimate daily return quantiles per sector and year using mergeable sketches."""
    quantiles = percentile_approx(
        "daily_return", list(RETURN_QUANTILES.values()), math.ceil(1 / rank_error)
    )
    return (
        returns.filter(col("daily_return").isNotNull())
        .groupBy("sector", year("trading_date").alias("trading_year"))
        .agg(
            count("*").alias("observations"),
            *(
                quantiles[index].alias(name)
                for index, name in enumerate(RETURN_QUANTILES)
            ),
        )
    )


def estimate_volatility_percentiles(
    returns: DataFrame, num_buckets: int = 200
) -> DataFrame:
    """Estimate each bar's volatility percentile, accurate to about ``1 / num_buckets``.

    The percentile is the fraction of all bars with equal or lower volatility. Bars are bucketed by
    ``num_buckets`` approximate quantiles to avoid a global sort.
    """
    name = "volatility_20d"
    bars = materialize(
        returns.select(*BAR_KEY, volatility(20).alias(name)).dropna(subset=name)
    )
    probabilities = [bucket / num_buckets for bucket in range(1, num_buckets + 1)]
    quantiles = bars.approxQuantile(
        name, probabilities, relativeError=0.2 / num_buckets
    )
    edges = sorted({-math.inf, 0.0, *quantiles, math.inf})
    percentiles = lit(
        [bisect.bisect_right(quantiles, edge) / num_buckets for edge in edges]
    )
    binned = Bucketizer(splits=edges, inputCol=name, outputCol="step").transform(bars)
    return binned.select(
        *bars.columns, percentiles[col("step").cast("int")].alias("percentile")
    )
