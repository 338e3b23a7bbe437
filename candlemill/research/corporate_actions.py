"""Split- and dividend-adjusted closes, and an event study of returns around corporate actions."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    last,
    lit,
    product,
    sort_array,
    struct,
    try_divide,
    when,
)

from candlemill.functions.prices import log_return
from candlemill.functions.windows import lag_bar, series
from candlemill.operators.picking import max_row_per_key
from candlemill.research.history import detect_split_factor
from candlemill.research.sessions import BENCHMARK
from candlemill.runtime import spread_by
from candlemill.schemas import BAR_KEY

# Absolute tolerance for comparing split factors.
_FACTOR_TOLERANCE = 1e-9


def compute_total_returns(bars: DataFrame, actions: DataFrame) -> DataFrame:
    """Back-adjust staged bars with a positive close for all subsequent splits and dividends.

    An action applies to the symbol's first bar on or after its effective date, and is ignored if
    that is the symbol's earliest bar. ``adjusted_close`` adjusts for splits, ``total_return_close``
    also reinvests dividends, and ``split_check`` reconciles recorded splits with those detected
    from prices. Actions and bars are merged in a single shuffle on symbol, which is sized from the
    input and reused by all later steps.
    """
    prices = bars.filter(col("close") > 0).select(*BAR_KEY, "open", "close")
    merged = prices.unionByName(
        _clean_corporate_actions(actions), allowMissingColumns=True
    )
    same_day_window = series().rangeBetween(Window.currentRow, Window.currentRow)
    desc_window = Window.partitionBy("symbol").orderBy(desc("trading_date"))
    next_bar_date = F.min(when(col("close").isNotNull(), col("trading_date"))).over(
        desc_window
    )
    # A groupBy on date would build a hash table of all bars; a window shares the downstream sort.
    daily_bars = (
        spread_by(merged, "symbol")
        .withColumn("trading_date", next_bar_date)
        .dropna(subset="trading_date")
        .select(
            *BAR_KEY,
            *(
                F.max(name).over(same_day_window).alias(name)
                for name in ("open", "close")
            ),
            product("split_factor").over(same_day_window).alias("split_factor"),
            F.sum("dividend").over(same_day_window).alias("dividend"),
            lag_bar("trading_date").alias("previous_date"),
        )
        .filter("NOT previous_date <=> trading_date")
    )

    def get_action_value(col_name: str, default: float) -> Column:
        return coalesce(when(lag_bar("close").isNotNull(), col(col_name)), lit(default))

    def back_adjust(factor: Column) -> Column:
        cum_factor = product(factor).over(
            desc_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        return try_divide("close", coalesce(cum_factor, lit(1.0)))

    last_valid_close = last(when(col("open") > 0, col("close")), ignorenulls=True)
    recorded = col("recorded_factor")
    events = daily_bars.withColumns(
        {
            "recorded_factor": get_action_value("split_factor", 1.0),
            "dividend": get_action_value("dividend", 0.0),
            "earlier": last_valid_close.over(
                series().rowsBetween(Window.unboundedPreceding, -1)
            ),
        }
    )
    return events.select(
        *BAR_KEY,
        "close",
        recorded,
        "dividend",
        back_adjust(recorded).alias("adjusted_close"),
        back_adjust(recorded * (1 + col("dividend") / col("close"))).alias(
            "total_return_close"
        ),
        detect_split_factor(col("earlier")).alias("detected_factor"),
    ).withColumn("split_check", _split_status(recorded, col("detected_factor")))


def total_log_returns(closes: DataFrame) -> DataFrame:
    """Add ``log_return`` to the output of ``compute_total_returns`` and drop rows without one."""
    price = col("total_return_close")
    returns = closes.withColumn("log_return", log_return(price, lag_bar(price)))
    return returns.filter(col("log_return").isNotNull())


def compute_abnormal_returns(
    closes: DataFrame,
    benchmark: str = BENCHMARK,
    estimation_bars: int = 120,
    max_offset: int = 10,
) -> DataFrame:
    """Compute mean abnormal returns per event type, up to ``max_offset`` bars before and after.

    ``closes`` is the output of ``compute_total_returns``. Only days with a benchmark return are
    used, and each event's market model is fitted on the ``estimation_bars`` bars before its event
    window. Events with too few bars or a constant benchmark return are excluded.
    """
    returns = total_log_returns(closes).withColumnRenamed("log_return", "own")
    is_benchmark = col("symbol") == benchmark
    factor = col("recorded_factor")
    market = returns.filter(is_benchmark).select(
        "trading_date", col("own").alias("market")
    )
    event_types = array(
        when(factor > 1 + _FACTOR_TOLERANCE, "split"),
        when(factor < 1 - _FACTOR_TOLERANCE, "reverse_split"),
        when(col("dividend") > 0, "dividend"),
    )
    record = struct(
        "trading_date", "own", "market", array_compact(event_types).alias("kinds")
    )
    # The broadcast benchmark returns and each symbol's array have at most one entry per date.
    joined = returns.filter(~is_benchmark).join(broadcast(market), "trading_date")
    histories = joined.groupBy("symbol").agg(
        sort_array(collect_list(record)).alias("days")
    )

    def mean_sql(expr: str) -> str:
        return f"aggregate(fit, 0D, (total, day) -> total + {expr}) / {estimation_bars}"

    lookback = estimation_bars + max_offset
    event_sql = f"""if(size(day.kinds) > 0 AND at BETWEEN {lookback} AND size(days) - {max_offset + 1}, struct(
        day.kinds,
        slice(days, at - {lookback - 1}, {estimation_bars}) AS fit,
        slice(days, at - {max_offset - 1}, {2 * max_offset + 1}) AS around), NULL)"""
    slope_terms = mean_sql("(day.market - x) * (day.own - y)"), mean_sql(
        "pow(day.market - x, 2)"
    )
    means = (
        histories.selectExpr(
            f"inline_outer(array_compact(transform(days, (day, at) -> {event_sql})))"
        )
        .filter("array_min(fit.market) < array_max(fit.market)")
        .selectExpr(
            "*", f"{mean_sql('day.market')} AS x", f"{mean_sql('day.own')} AS y"
        )
        .selectExpr("*", f"try_divide({', '.join(slope_terms)}) AS slope")
        .selectExpr("around", "x", "y", "slope", "explode(kinds) AS kind")
        .selectExpr("*", "posexplode(around) AS (place, day)")
        .groupBy("kind", (col("place") - max_offset).alias("offset_bars"))
        .agg(
            count("*").alias("events"),
            F.expr("avg(day.own - y - slope * (day.market - x)) AS mean_abnormal"),
        )
    )
    cumulative_window = Window.partitionBy("kind").orderBy("offset_bars")
    return means.withColumn(
        "cumulative_abnormal", F.sum("mean_abnormal").over(cumulative_window)
    )


def _clean_corporate_actions(actions: DataFrame) -> DataFrame:
    """Keep the latest action per symbol and date, and null out non-finite or non-positive values."""
    latest = max_row_per_key(
        actions, ["symbol", "effective_date"], ["recorded_at", "action_id"]
    )
    value_exprs = (
        f"if({name} > 0 AND {name} < double('inf'), {name}, NULL) AS {name}"
        for name in ("split_factor", "dividend")
    )
    return latest.selectExpr("symbol", "effective_date AS trading_date", *value_exprs)


def _split_status(recorded: Column, detected: Column) -> Column:
    def approx_equal(left: Column, right: Column | int) -> Column:
        return F.abs(left - right) <= _FACTOR_TOLERANCE

    return (
        when(approx_equal(recorded, 1) & approx_equal(detected, 1), "none")
        .when(approx_equal(recorded, detected), "confirmed")
        .when(approx_equal(recorded, 1), "unrecorded")
        .when(approx_equal(detected, 1), "undetected")
        .otherwise("differs")
    )
