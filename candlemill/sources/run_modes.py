"""Incremental and backfill run modes and the date ranges they request from the source."""

from datetime import date
from enum import StrEnum

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_add, date_sub, least, lit, when

from candlemill.operators.numbering import number_rows


class RunMode(StrEnum):
    """A daily incremental load or a one-time backfill of a symbol's history."""

    INCREMENTAL = "incremental"
    BACKFILL = "backfill"


# Lookback window for each mode, in calendar days before the run date.
LOOKBACK_DAYS = {RunMode.INCREMENTAL: 5, RunMode.BACKFILL: 5 * 365}
CALLS_PER_DAY = 800


def range_start(mode: RunMode, run_date: date | Column) -> Column:
    """Return the start date of a run's lookback window."""
    return date_sub(lit(run_date), LOOKBACK_DAYS[mode])


def filter_by_mode(responses: DataFrame, mode: RunMode) -> DataFrame:
    """Filter responses by run mode."""
    return responses.filter(col("run_mode") == mode.value)


def filter_by_run_date(responses: DataFrame, run_date: date | None) -> DataFrame:
    """Filter responses by ``run_date``, if given, using a predicate that can be pushed down."""
    return responses.filter(col("run_date") == run_date) if run_date else responses


def latest_date(df: DataFrame, column: str = "trading_date") -> Column:
    """Return the latest date as a literal for predicate pushdown. Used instead of today's date."""
    return lit(df.agg(F.max(column).cast("string")).first()[0]).cast("date")


def filter_to_run_range(raw_bars: DataFrame, run_date: date | Column) -> DataFrame:
    """Filter rows to the backfill range ending on ``run_date``.

    ``in_lookback`` flags rows that also fall within the incremental lookback window.
    """
    trading_date = col("trading_date")
    bars_in_range = raw_bars.filter(
        trading_date.between(range_start(RunMode.BACKFILL, run_date), lit(run_date))
    )
    return bars_in_range.withColumn(
        "in_lookback", trading_date >= range_start(RunMode.INCREMENTAL, run_date)
    )


def build_fetch_requests(
    tickers: DataFrame, raw_bars: DataFrame, run_date: date | Column
) -> DataFrame:
    """Build a fetch request for each listed symbol on ``run_date``; ``end_date`` is exclusive.

    Symbols with no stored bars get a backfill. For the rest, the incremental lookback is extended
    to cover everything after the last stored date, however old, so an outage leaves no gap.
    """
    last_dates = raw_bars.groupBy("symbol").agg(
        F.max("trading_date").alias("last_date")
    )
    is_new = col("last_date").isNull()
    mode = when(is_new, RunMode.BACKFILL.value).otherwise(RunMode.INCREMENTAL.value)
    incremental_start = least(
        range_start(RunMode.INCREMENTAL, run_date), date_add("last_date", 1)
    )
    start_date = when(is_new, range_start(RunMode.BACKFILL, run_date)).otherwise(
        incremental_start
    )
    listed_symbols = (
        tickers.select("symbol").distinct().join(last_dates, "symbol", "left")
    )
    return listed_symbols.select(
        "symbol",
        mode.alias("run_mode"),
        start_date.alias("start_date"),
        date_add(lit(run_date), 1).alias("end_date"),
    )


def schedule_calls(
    requests: DataFrame, calls_per_day: int = CALLS_PER_DAY
) -> DataFrame:
    """Assign each request a call date and sequence number within the source's daily quota.

    Incremental requests come first, ordered by earliest start date, followed by backfills. A
    deferred request's date range is extended through its call date.
    """
    delay_days_sql = f"int(position div {calls_per_day})"
    priority_order = ["is_backfill", "start_date", "symbol"]
    flagged_requests = requests.withColumn(
        "is_backfill", col("run_mode") == RunMode.BACKFILL.value
    )
    return number_rows(flagged_requests, [], priority_order).selectExpr(
        "symbol",
        "run_mode",
        "start_date",
        f"date_add(end_date, {delay_days_sql}) AS end_date",
        f"date_add(end_date, {delay_days_sql} - 1) AS call_date",
        f"int(position % {calls_per_day}) + 1 AS call_no",
    )
