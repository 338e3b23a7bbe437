"""Measure the indicator error caused by ignoring corrections to a bar's first fetch."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, struct

from candlemill.functions.prices import rsi_zone, simple_return
from candlemill.functions.windows import lag_bar
from candlemill.operators.joining import filter_by_symbols
from candlemill.operators.series import mask_warmup, map_series
from candlemill.operators.smoothing import ema, rsi
from candlemill.operators.staging import stage_prices
from candlemill.runtime import materialize
from candlemill.schemas import BAR_KEY
from candlemill.sources.fetched import FETCH_ORDER


def compute_indicator_errors(records: DataFrame, raw: DataFrame) -> DataFrame:
    """Compute the EMA and RSI error per symbol from loading the first fetch of each new date.

    The baseline is a load that keeps the latest fetch; stored dates are unchanged in both cases.
    Only symbols with a corrected close on a new date are returned. ``wrong_zones`` counts the bars
    that fall in a different RSI zone and therefore produce a different signal.
    """

    def compute_indicators(*series: np.ndarray) -> list[np.ndarray]:
        original_closes, corrected_closes, original_returns, corrected_returns = series
        return [
            mask_warmup(20, ema(original_closes, 20) - ema(corrected_closes, 20)),
            mask_warmup(14, rsi(original_returns, 14)),
            mask_warmup(14, rsi(corrected_returns, 14)),
        ]

    close_cols = ["kept", "corrected"]
    returns = {
        f"{name}_return": simple_return(col(name), lag_bar(name)) for name in close_cols
    }
    bars = _join_original_and_corrected_closes(records, raw).withColumns(returns)
    output_cols = ["ema_error", "kept_rsi", "corrected_rsi"]
    original_rsi = col("kept_rsi")
    corrected_rsi = col("corrected_rsi")
    return (
        map_series(bars, [*close_cols, *returns], output_cols, compute_indicators)
        .groupBy("symbol")
        .agg(
            count_if(col("kept") != col("corrected")).alias("corrected_closes"),
            F.max(F.abs("ema_error")).alias("largest_ema_20_error"),
            F.max(F.abs(original_rsi - corrected_rsi)).alias("largest_rsi_14_error"),
            count_if(rsi_zone(original_rsi) != rsi_zone(corrected_rsi)).alias(
                "wrong_zones"
            ),
        )
        .filter("corrected_closes > 0")
    )


def _join_original_and_corrected_closes(
    records: DataFrame, raw: DataFrame
) -> DataFrame:
    """Return the ``kept`` and ``corrected`` close for all bars of symbols with a correction."""
    record = struct(*FETCH_ORDER, "close")
    fetched = materialize(
        records.groupBy(BAR_KEY).agg(
            F.min(record)["close"].alias("kept"),
            F.max(record)["close"].alias("corrected"),
        )
    )
    symbols = fetched.filter("kept != corrected").select("symbol").distinct()
    stored = stage_prices(filter_by_symbols(raw, symbols)).withColumn(
        "is_stored", lit(True)
    )
    return stored.join(
        fetched.join(symbols, "symbol", "left_semi"), BAR_KEY, "full"
    ).selectExpr(
        *BAR_KEY,
        "if(is_stored, close, kept) AS kept",
        "if(is_stored, close, corrected) AS corrected",
    )
