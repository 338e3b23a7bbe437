"""Sector classification from daily returns."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    count,
    covar_pop,
    mode,
    sqrt,
    stddev_pop,
    struct,
    try_divide,
    when,
)

from candlemill.models.features import scaled_return
from candlemill.operators.numbering import number_rows
from candlemill.operators.vectors import latest_sector
from candlemill.runtime import materialize
from candlemill.schemas import BAR_KEY


def normalize_returns(returns: DataFrame) -> DataFrame:
    """Return each bar's sector and ``move``: its return over the symbol's mean absolute return."""
    normalized_return = when(
        col("log_return").isNotNull(), scaled_return(Window.partitionBy("symbol"))
    )
    return materialize(
        returns.select(*BAR_KEY, "sector", normalized_return.alias("move"))
    )


def predict_sectors(
    returns: DataFrame, train_df: DataFrame, score_df: DataFrame
) -> DataFrame:
    """Add a ``predicted_sector`` to ``score_df`` using the labeled symbols in ``train_df``.

    A sector's profile is the daily mean market-adjusted return of its training symbols. Each symbol
    is assigned the best-correlated sector, or the largest sector if no correlation is defined.
    Comparing against one profile per sector avoids a pairwise join between symbols.
    """
    returns = returns.filter("move IS NOT NULL").drop("sector")
    # Safe to broadcast: only one row per trading date.
    market_returns = broadcast(
        returns.groupBy("trading_date").agg(avg("move").alias("market"))
    )
    excess_returns = returns.join(market_returns, "trading_date").withColumn(
        "own", col("move") - col("market")
    )
    profiles = (
        excess_returns.join(train_df.select("symbol", "sector"), "symbol")
        .groupBy("sector", "trading_date")
        .agg(avg("own").alias("profile"))
    )
    correlation = try_divide(
        covar_pop("own", "profile"), stddev_pop("own") * stddev_pop("profile")
    )
    # Short overlaps can produce spurious correlations, so subtract the standard error.
    sector_scores = (
        excess_returns.join(score_df.select("symbol"), "symbol", "left_semi")
        .join(profiles, "trading_date")
        .groupBy("symbol", "sector")
        .agg((correlation - 1 / sqrt(count("*"))).alias("match"))
    )
    best_matches = (
        sector_scores.dropna()
        .groupBy("symbol")
        .agg(F.max(struct("match", "sector")).alias("best"))
    )
    largest_sector = train_df.agg(mode("sector", deterministic=True)).scalar()
    prediction = coalesce("best.sector", largest_sector).alias("predicted_sector")
    return score_df.join(best_matches, "symbol", "left").select(
        *score_df.columns, prediction
    )


def predict_held_out(
    returns: DataFrame, every_nth: int = 5, min_returns: int = 100
) -> DataFrame:
    """Hold out every nth symbol in name order and return its latest and predicted sectors."""
    normalized = normalize_returns(returns)
    symbols = normalized.groupBy("symbol").agg(
        latest_sector(), count("move").alias("observations")
    )
    symbols = symbols.filter(col("observations") >= min_returns)
    numbered = number_rows(symbols, [], ["symbol"])
    is_held_out = (col("position") + 1) % every_nth == 0
    holdout_df = numbered.filter(is_held_out).select("symbol", "sector")
    return predict_sectors(normalized, numbered.filter(~is_held_out), holdout_df)
