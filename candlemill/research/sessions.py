"""Trading calendar derived from the dates on which a benchmark has a bar.

The calendar has one row per date regardless of the number of symbols, so it is safe to broadcast.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    date_sub,
    datediff,
    explode,
    last,
    lit,
    row_number,
    sequence,
    when,
)

from candlemill.functions.windows import expanding_window, lead_bar, series
from candlemill.schemas import BAR_KEY

BENCHMARK = "BNCHMK"


def get_trading_sessions(raw_bars: DataFrame, benchmark: str = BENCHMARK) -> DataFrame:
    """Return the benchmark's distinct trading dates with a sequential ``session_no``."""
    benchmark_dates = (
        raw_bars.filter(col("symbol") == benchmark).select(BAR_KEY).distinct()
    )
    return benchmark_dates.select(
        "trading_date", row_number().over(series()).alias("session_no")
    )


def find_session_gaps(raw_bars: DataFrame, sessions: DataFrame) -> DataFrame:
    """Find runs of consecutive missing sessions between each symbol's first and last date."""
    bar_dates = (
        raw_bars.select(BAR_KEY)
        .distinct()
        .withColumn("next_date", lead_bar("trading_date"))
    )
    gap_dates = sequence(date_add("trading_date", 1), date_sub("next_date", 1))
    missing_sessions = (
        bar_dates.filter(datediff("next_date", "trading_date") > 1)
        .select("symbol", explode(gap_dates).alias("trading_date"))
        .join(broadcast(sessions), "trading_date")
    )
    return (
        missing_sessions.withColumn(
            "gap", col("session_no") - row_number().over(series())
        )
        .groupBy("symbol", "gap")
        .agg(
            F.min("trading_date").alias("gap_start"),
            F.max("trading_date").alias("gap_end"),
            count("*").alias("sessions_missed"),
        )
        .drop("gap")
    )


def compute_completeness(raw_bars: DataFrame, sessions: DataFrame) -> DataFrame:
    """Compare loaded and expected symbol counts for each session.

    A symbol is expected from its first date through its last. The expected count is a running
    total of entries and exits over one row per date, which avoids joining symbols to the calendar.
    """
    date_ranges = raw_bars.groupBy("symbol").agg(
        F.min("trading_date").alias("first"), F.max("trading_date").alias("last")
    )
    boundaries_by_date = date_ranges.unpivot(
        [], ["first", "last"], "end", "trading_date"
    ).groupBy("trading_date")
    entry_exit_counts = boundaries_by_date.agg(
        count_if(col("end") == "first").alias("entered"),
        count_if(col("end") == "last").alias("exited"),
    )
    loaded_counts = raw_bars.groupBy("trading_date").agg(
        count_distinct("symbol").alias("loaded_symbols")
    )
    active_count = F.sum(col("entered") - col("exited")).over(
        Window.orderBy("trading_date")
    )
    return (
        loaded_counts.join(entry_exit_counts, "trading_date", "left")
        .fillna(0)
        .withColumn("expected_symbols", active_count + col("exited"))
        .join(broadcast(sessions), "trading_date", "left_semi")
        .selectExpr(
            "trading_date",
            "expected_symbols",
            "loaded_symbols",
            "loaded_symbols / expected_symbols AS loaded_share",
        )
    )


def forward_fill_sessions(bars: DataFrame, sessions: DataFrame) -> DataFrame:
    """Forward-fill the close over every session from each symbol's first bar to its last."""
    trading_date = col("trading_date")
    # Each bar is exploded over the dates until the next bar, which avoids a range join.
    fill_end_date = coalesce(date_sub(lead_bar(trading_date), 1), trading_date)
    filled_bars = bars.select(
        *BAR_KEY,
        fill_end_date.alias("last_day"),
        last("close", ignorenulls=True).over(expanding_window()).alias("close"),
        F.max(when(col("close").isNotNull(), trading_date))
        .over(expanding_window())
        .alias("close_date"),
    )
    is_filled = coalesce(col("close_date") < trading_date, lit(False))
    return (
        filled_bars.withColumn(
            "trading_date", explode(sequence(trading_date, "last_day"))
        )
        .join(broadcast(sessions.select(trading_date)), "trading_date", "left_semi")
        .select(*BAR_KEY, "close", "close_date", is_filled.alias("is_filled"))
    )
