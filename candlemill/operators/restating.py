"""Incremental updates to stored indicators, without recomputing full histories.

A new, late or corrected bar changes its symbol's indicators from that date onward. The indicators
depend only on the last 50 closes and four running averages, so each symbol resumes from an anchor:
a stored row just before those closes, whose running averages summarise all earlier bars. Only
symbols without an anchor are recomputed from their first bar.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    expr,
    lead,
    lit,
    row_number,
    struct,
)

from candlemill.functions.windows import lead_bar, lag_bar
from candlemill.operators.returns import with_returns
from candlemill.operators.rolling import with_rolling_indicators
from candlemill.operators.smoothing import RUNNING_AVERAGES, with_running_averages
from candlemill.runtime import materialize

# Days to search back from a change for its anchor: the longest window plus a margin for holidays.
WARMUP_DAYS = 100

_LOOKBACK_BARS = 49


def with_running_indicators(
    bars: DataFrame, num_partitions: int | None = None
) -> DataFrame:
    """Add all indicators and the state ``restate_indicators`` needs to full staged histories.

    Rows are hash-partitioned by symbol into ``num_partitions``, or the session default if unset.
    """
    partitioned = bars.repartition(num_partitions, "symbol") if num_partitions else bars
    return with_running_averages(
        with_rolling_indicators(with_returns(partitioned)), tasks=num_partitions
    )


def get_warmup_start_dates(changes: DataFrame) -> DataFrame:
    """Return each change's symbol and the earliest possible ``trading_date`` of its anchor."""
    return changes.selectExpr(
        "symbol", f"date_sub(trading_date, {WARMUP_DAYS}) AS trading_date"
    )


def restate_indicators(
    changes: DataFrame,
    recent_facts: DataFrame,
    read_histories: Callable[[DataFrame], DataFrame],
    with_lead_in: bool = False,
) -> DataFrame:
    """Recompute the indicators of each changed symbol from its earliest change onward.

    Args:
        changes: Bars to upsert, at most one per symbol and day. Their columns are preserved, and
            their rows are flagged with ``is_changed``.
        recent_facts: Previously computed rows. For each symbol, must contain either every bar from
            some date onward or no bars.
        read_histories: Returns the full pre-change history of the symbols in a DataFrame. Not
            called if every symbol has an anchor.
        with_lead_in: Whether to also return, for fully recomputed symbols, the warm-up rows needed
            to anchor their next change.
    """
    resume_points = materialize(_find_resume_points(changes, recent_facts))
    anchored = resume_points.filter("anchor IS NOT NULL")
    unanchored = resume_points.filter("anchor IS NULL")
    existing = recent_facts.selectExpr(changes.columns).join(anchored, "symbol")
    existing = existing.filter("trading_date >= anchor.trading_date")
    if not unanchored.isEmpty():
        histories = read_histories(unanchored.select("symbol")).selectExpr(
            changes.columns
        )
        existing = existing.unionByName(histories.join(unanchored, "symbol"))

    lead_in_expr = f"if(anchor IS NULL, {WARMUP_DAYS}, 0)" if with_lead_in else "0"
    bars = _upsert_bars(existing, changes.join(resume_points, "symbol")).selectExpr(
        *changes.columns,
        "is_changed",
        f"date_sub(changed_from, {lead_in_expr}) AS wanted_from",
        "nvl(anchor.ticker_row_num - 1, 0) AS bars_before",
        *(f"anchor.{name} AS first_{name}" for name in RUNNING_AVERAGES),
    )
    return _resume_indicators(bars)


def _find_resume_points(changes: DataFrame, recent_facts: DataFrame) -> DataFrame:
    """Return each changed symbol's ``changed_from`` date and ``anchor`` (null if it has none)."""
    symbols = changes.groupBy("symbol").agg(F.min("trading_date").alias("changed_from"))
    warmup_rows = recent_facts.join(symbols, "symbol").filter(
        f"datediff(changed_from, trading_date) BETWEEN 1 AND {WARMUP_DAYS}"
    )
    bars_back = row_number().over(
        Window.partitionBy("symbol").orderBy(desc("trading_date"))
    )
    # Missing closes decay the weight of earlier values, which the averages alone do not capture.
    has_state = " AND ".join(
        f"{name} IS NOT NULL" for name in ["daily_return", *RUNNING_AVERAGES]
    )
    anchors = (
        warmup_rows.withColumn("bars_back", bars_back)
        .filter(
            f"ticker_row_num = 1 OR (bars_back >= {_LOOKBACK_BARS} AND {has_state})"
        )
        .groupBy("symbol")
        .agg(
            F.max(struct("trading_date", "ticker_row_num", *RUNNING_AVERAGES)).alias(
                "anchor"
            )
        )
    )
    return symbols.join(anchors, "symbol", "left")


def _upsert_bars(existing: DataFrame, changes: DataFrame) -> DataFrame:
    """Upsert ``changes`` into ``existing`` by symbol and day. Downstream windows reuse the sort."""
    combined = existing.selectExpr("*", "false AS is_changed").unionByName(
        changes.selectExpr("*", "true AS is_changed")
    )
    dedup_window = Window.partitionBy("symbol").orderBy("trading_date", "is_changed")
    with_next_date = combined.withColumn(
        "next_date", lead("trading_date").over(dedup_window)
    )
    return with_next_date.filter("NOT next_date <=> trading_date")


def _resume_indicators(bars: DataFrame) -> DataFrame:
    """Compute running averages on all bars, but costlier windows only on output and lookback rows."""
    lookahead_date = lead_bar("trading_date", _LOOKBACK_BARS)
    numbered = with_returns(bars).withColumns(
        {
            "ticker_row_num": expr("ticker_row_num + bars_before"),
            "in_reach": coalesce(lookahead_date >= col("wanted_from"), lit(True)),
        }
    )
    seed_cols = [f"first_{name}" for name in RUNNING_AVERAGES]
    smoothed = with_running_averages(numbered.drop("bars_before"), seed_cols).drop(
        *seed_cols
    )
    return (
        with_rolling_indicators(smoothed.filter("in_reach"))
        .withColumn("previous_rsi", lag_bar("rsi_14"))
        .filter("trading_date >= wanted_from")
        .drop("in_reach", "wanted_from")
    )
