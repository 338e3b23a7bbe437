"""Audits of the raw table and staged bars."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    date_format,
    datediff,
    explode,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    isnull,
    least,
    lit,
    max_by,
    row_number,
    trunc,
    weekday,
    when,
    xxhash64,
    zeroifnull,
)

from candlemill.functions.prices import nullify_non_finite_prices, is_finite
from candlemill.functions.windows import lead_bar, lag_bar, series
from candlemill.operators.staging import bar_id
from candlemill.runtime import materialize, spread_by
from candlemill.schemas import BAR_KEY, OHLCV, PRICES, RAW_BARS
from candlemill.sources.run_modes import LOOKBACK_DAYS, RunMode, latest_date
from candlemill.sources.tickers import deduplicate_tickers

# 2**14 registers give a standard error of 0.8 percent.
_HLL_LG_CONFIG_K = 14


def coverage(raw: DataFrame) -> DataFrame:
    """Return the row count, distinct date count and date range per symbol, with table totals."""
    daily_counts = raw.groupBy(BAR_KEY).agg(
        count("*").alias("raw_rows"),
        count_if(~is_finite("close")).alias("without_close"),
    )
    symbol_stats = materialize(
        daily_counts.groupBy("symbol").agg(
            F.sum("raw_rows").alias("raw_rows"),
            count("*").alias("bars"),
            F.min("trading_date").alias("first_date"),
            F.max("trading_date").alias("last_date"),
            F.sum("without_close").alias("rows_without_close"),
        )
    )
    return symbol_stats.withColumns(
        {
            "total_rows": symbol_stats.agg(F.sum("raw_rows")).scalar(),
            "total_symbols": symbol_stats.agg(count("*")).scalar(),
        }
    )


def estimate_cardinality(raw: DataFrame) -> DataFrame:
    """Count rows and estimate distinct symbols and bars per sector, by month and overall ('all').

    Only fixed-size HyperLogLog sketches are shuffled. Sector totals merge the monthly sketches.
    """
    monthly_sketches = raw.groupBy(
        "sector", trunc("trading_date", "month").alias("month")
    ).agg(
        count("*").alias("raw_rows"),
        hll_sketch_agg(xxhash64("symbol"), _HLL_LG_CONFIG_K).alias("symbols"),
        hll_sketch_agg(xxhash64(*BAR_KEY), _HLL_LG_CONFIG_K).alias("bars"),
    )
    period = explode(array(date_format("month", "yyyy-MM"), lit("all")))
    return (
        monthly_sketches.withColumn("period", period)
        .groupBy("sector", "period")
        .agg(
            F.sum("raw_rows").alias("raw_rows"),
            _estimate_distinct_count(hll_union_agg("symbols")).alias("approx_symbols"),
            _estimate_distinct_count(hll_union_agg("bars")).alias("approx_bars"),
        )
    )


def find_duplicate_days(raw: DataFrame) -> DataFrame:
    """Return duplicate bar keys with their row counts and distinct version counts."""
    version_counts = (
        raw.withColumns(nullify_non_finite_prices()).groupBy(RAW_BARS.names).count()
    )
    daily_stats = version_counts.groupBy(BAR_KEY).agg(
        bar_id(),
        F.sum("count").alias("row_count"),
        count("*").alias("versions"),
        F.min("close").alias("min_close"),
        F.max("close").alias("max_close"),
    )
    return daily_stats.filter(col("row_count") > 1)


def find_rule_violations(bars: DataFrame) -> DataFrame:
    """Return one row per staged bar and violated validation rule."""
    high, low = col("high"), col("low")
    rules = {
        "missing_value": greatest(*(isnull(name) for name in OHLCV)),
        "nonpositive_price": least(*PRICES) <= 0,
        "high_below_low": high < low,
        "outside_range": (greatest("open", "close") > high)
        | (least("open", "close") < low),
        "negative_volume": col("volume") < 0,
        "weekend": weekday("trading_date") >= 5,
    }
    violation = explode(
        array(*(when(condition, rule) for rule, condition in rules.items()))
    )
    return bars.select(*BAR_KEY, violation.alias("rule")).filter(
        col("rule").isNotNull()
    )


def find_constant_price_runs(bars: DataFrame, min_bars: int = 5) -> DataFrame:
    """Find runs of at least ``min_bars`` consecutive bars with an identical close.

    These runs push volatility toward zero. A run without volume is usually a trading halt; a run
    with volume suggests a stale feed repeating its last price.
    """
    close_changed = ~col("close").eqNullSafe(lag_bar("close"))
    matches_next = col("close").eqNullSafe(lead_bar("close"))
    # Most runs contain a single bar, so drop those before aggregating unless min_bars allows them.
    is_candidate = ~col("moved") | col("stays") | lit(min_bars <= 1)
    return (
        spread_by(bars.select(*BAR_KEY, "close", "volume"), "symbol")
        .withColumns({"moved": close_changed, "stays": matches_next})
        .withColumn("run", count_if("moved").over(series()))
        .filter(col("close").isNotNull() & is_candidate)
        .groupBy("symbol", "run")
        .agg(
            F.min("trading_date").alias("first_date"),
            F.max("trading_date").alias("last_date"),
            F.min("close").alias("close"),
            count("*").alias("bars"),
            count_if(col("volume") > 0).alias("bars_with_volume"),
        )
        .filter(col("bars") >= min_bars)
        .drop("run")
    )


def compute_freshness(raw: DataFrame, tickers: DataFrame) -> DataFrame:
    """Compute how many days each listed or stored symbol lags behind the latest stored date.

    A symbol is 'stale' when its lag exceeds the incremental lookback window, because daily runs
    alone can no longer fill the gap.
    """
    last_dates = materialize(
        raw.groupBy("symbol").agg(F.max("trading_date").alias("last_date"))
    )
    status = (
        when(col("sector").isNull(), "unlisted")
        .when(col("last_date").isNull(), "never_loaded")
        .when(col("days_behind") > LOOKBACK_DAYS[RunMode.INCREMENTAL], "stale")
        .otherwise("fresh")
    )
    return (
        deduplicate_tickers(tickers)
        .join(last_dates, "symbol", "full")
        .withColumn(
            "days_behind", datediff(latest_date(last_dates, "last_date"), "last_date")
        )
        .withColumn("status", status)
    )


def build_sector_periods(bars: DataFrame, tickers: DataFrame) -> DataFrame:
    """Build sector validity periods per symbol and flag whether each matches the ticker list."""
    numbered = bars.select(
        *BAR_KEY,
        "sector",
        lag_bar("sector").alias("previous_sector"),
        row_number().over(series()).alias("number"),
        count("*").over(Window.partitionBy("symbol")).alias("symbol_bars"),
    )
    period_starts = numbered.filter(~col("sector").eqNullSafe(col("previous_sector")))
    next_start = coalesce(lead_bar("number"), col("symbol_bars") + 1)
    periods = period_starts.select(
        "symbol",
        col("trading_date").alias("valid_from"),
        lead_bar("trading_date").alias("valid_to"),
        "sector",
        (next_start - col("number")).alias("bars"),
    )
    listed_sectors = deduplicate_tickers(tickers).withColumnRenamed(
        "sector", "listed_sector"
    )
    matches_list = (col("sector") == col("listed_sector")).alias("matches_list")
    return periods.join(listed_sectors, "symbol", "left").select(
        *periods.columns, matches_list
    )


def summarize_run(
    raw_before: DataFrame, raw_after: DataFrame, facts: DataFrame
) -> DataFrame:
    """Summarize the raw rows appended by a run and the latest published facts per symbol."""
    counts_before = raw_before.groupBy("symbol").agg(count("*").alias("rows_before"))
    counts_after = raw_after.groupBy("symbol").agg(count("*").alias("raw_rows"))
    fact_stats = facts.groupBy("symbol").agg(
        count("*").alias("fact_rows"),
        F.max("trading_date").alias("last_date"),
        *(
            max_by(name, "trading_date").alias(name)
            for name in ("close", "ema_20", "rsi_14")
        ),
    )
    appended_rows = col("raw_rows") - zeroifnull("rows_before")
    return (
        counts_after.join(counts_before, "symbol", "left")
        .select("symbol", "raw_rows", appended_rows.alias("appended_rows"))
        .join(fact_stats, "symbol", "left")
        .fillna({"fact_rows": 0})
    )


def _estimate_distinct_count(sketch: Column) -> Column:
    # Union the sketch with itself, because an unmerged sketch's estimate depends on row order.
    return hll_sketch_estimate(hll_union(sketch, sketch))
