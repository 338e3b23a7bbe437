"""Per-symbol time series metrics over staged bars: splits, trailing returns and volume spikes."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    coalesce,
    col,
    collect_list,
    desc,
    floor,
    greatest,
    last,
    lead,
    least,
    lit,
    product,
    size,
    sort_array,
    struct,
    try_divide,
    unix_date,
    when,
)

from candlemill.functions.prices import log_return, simple_return
from candlemill.functions.windows import series
from candlemill.schemas import BAR_KEY

# Split ratios to detect, as new shares per old share; 0.1 is a one-for-ten reverse split.
SPLIT_FACTORS = (2.0, 3.0, 4.0, 0.1)


def detect_split_factor(
    previous_close: Column,
    factors: Sequence[float] = SPLIT_FACTORS,
    tolerance: float = 0.1,
) -> Column:
    """Return the split factor implied by a bar's prices, or 1 if no split is detected.

    A split is detected when both the open and the close, multiplied by one of ``factors``, are
    within ``tolerance`` of the previous close on a log scale. An intraday crash does not qualify.
    """

    def matches(factor: float, price_col: str) -> Column:
        return F.abs(log_return(factor * col(price_col), previous_close)) < tolerance

    cases = (
        when(matches(factor, "open") & matches(factor, "close"), factor)
        for factor in factors
    )
    return coalesce(*cases, lit(1.0))


def adjust_for_splits(
    bars: DataFrame, factors: Sequence[float] = SPLIT_FACTORS, tolerance: float = 0.1
) -> DataFrame:
    """Back-adjust closes for detected splits, keeping only bars with a positive open and close."""
    split_factor = detect_split_factor(col("previous_close"), factors, tolerance)
    desc_window = Window.partitionBy("symbol").orderBy(desc("trading_date"))
    cum_factor = product("split_factor").over(
        desc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        bars.filter((col("open") > 0) & (col("close") > 0))
        .withColumn("previous_close", lead("close").over(desc_window))
        .select(*BAR_KEY, "close", split_factor.alias("split_factor"))
        .withColumn(
            "adjusted_close", try_divide("close", coalesce(cum_factor, lit(1.0)))
        )
    )


def compute_trailing_returns(
    bars: DataFrame, horizons_days: Sequence[int] = (7, 30, 365)
) -> DataFrame:
    """Compute trailing returns and the 52-week range for bars with a positive close.

    Horizons are in calendar days. If the lookback date has no bar, the last bar before it is used.
    """
    close = col("close")
    day_window = Window.partitionBy("symbol").orderBy("day")

    def lag_close(days: int) -> Column:
        return last(close).over(
            day_window.rangeBetween(Window.unboundedPreceding, -days)
        )

    lagged_closes = {f"close_{days}d": lag_close(days) for days in horizons_days}
    prices = bars.filter(close > 0).select(
        *BAR_KEY, close, unix_date("trading_date").alias("day")
    )
    with_high_low = _with_trailing_high_low(prices, days=52 * 7)
    return with_high_low.withColumns(lagged_closes).select(
        *BAR_KEY,
        *(
            simple_return(close, col(f"close_{days}d")).alias(f"return_{days}d")
            for days in horizons_days
        ),
        greatest(close, "past_high").alias("high_52w"),
        least(close, "past_low").alias("low_52w"),
        coalesce(close > col("past_high"), lit(False)).alias("is_new_high"),
    )


def find_volume_spikes(
    bars: DataFrame, length: int = 20, multiplier: float = 3.0
) -> DataFrame:
    """Return bars with volume above ``multiplier`` times the median of the prior ``length`` bars.

    Bars without positive volume are ignored.
    """
    volume, recent = col("volume"), col("recent")
    median = (recent[(length - 1) // 2].cast("double") + recent[length // 2]) / 2
    return (
        bars.filter(volume > 0)
        .withColumn(
            "recent", collect_list(volume).over(series().rowsBetween(-length, -1))
        )
        .filter((size(recent) == length) & (volume > multiplier * array_min(recent)))
        .withColumn("recent", sort_array(recent))
        .select(
            *BAR_KEY,
            volume,
            when(size(recent) == length, median).alias("median_volume"),
        )
        .filter(volume > multiplier * col("median_volume"))
        .withColumn("volume_ratio", volume / col("median_volume"))
    )


def _with_trailing_high_low(bars: DataFrame, days: int) -> DataFrame:
    """Add ``past_high`` and ``past_low``, the highest and lowest close in the preceding ``days``.

    A sliding frame would rescan a year of bars for every row. Instead, dates are split into blocks
    of ``days``, so the lookback is a suffix of the previous block plus a prefix of the current one.
    Each part is a running maximum over (rank, value), where the block scanned last ranks highest.
    """
    block = floor(col("day") / days)
    symbol_window = Window.partitionBy("symbol")
    suffix_window = symbol_window.orderBy(desc("day")).rangeBetween(
        Window.unboundedPreceding, days
    )
    prefix_window = symbol_window.orderBy("day").rowsBetween(
        Window.unboundedPreceding, -1
    )
    # Compute the minimum as the maximum of the negated closes.
    signs = {"high": 1, "low": -1}

    def build_running_max_cols(
        part: str, rank: Column, window: WindowSpec
    ) -> dict[str, Column]:
        return {
            f"{part}_{name}": F.max(
                struct(rank.alias("rank"), (sign * col("close")).alias("value"))
            ).over(window)
            for name, sign in signs.items()
        }

    def get_block_max(col_name: str, rank: Column) -> Column:
        return when(col(col_name)["rank"] == rank, col(col_name)["value"])

    def combine_blocks(name: str) -> Column:
        maxima = get_block_max(f"earlier_{name}", 1 - block), get_block_max(
            f"own_{name}", block
        )
        return (signs[name] * greatest(*maxima)).alias(f"past_{name}")

    return (
        bars.withColumns(build_running_max_cols("earlier", -block, suffix_window))
        .withColumns(build_running_max_cols("own", block, prefix_window))
        .select(*bars.columns, *map(combine_blocks, signs))
    )
