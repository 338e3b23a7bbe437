"""Streaming indicators and alerts, computed incrementally on top of stored history.

A symbol is seeded from its history when it first appears. Later micro-batches resume from its last
few stored rows, so the cost scales with batch size rather than history length. The full history is
reread only if a correction predates those rows or there are too few recent bars.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr
from pyspark.sql.types import DateType, DoubleType, StringType, StructType

from candlemill.functions.prices import rsi_zone
from candlemill.functions.windows import expanding_window
from candlemill.operators.joining import filter_by_symbols
from candlemill.operators.restating import get_warmup_start_dates, restate_indicators
from candlemill.operators.staging import stage_prices
from candlemill.runtime import materialize
from candlemill.schemas import (
    BAR_KEY,
    FACTS,
    FETCHED_BARS,
    RETURN_FIELDS,
    ROLLING_FIELDS,
    RUNNING_FIELDS,
    SMOOTHED_FIELDS,
    SYMBOL,
    TRADING_DATE,
    required,
)
from candlemill.sources.fetched import (
    FETCH_ORDER,
    filter_complete_records,
    earliest_records,
    latest_records,
)
from candlemill.storage.folding import CompactingTable
from candlemill.storage.layout import DEFAULT_GRAIN, Grain, layout_by_date_and_symbol
from candlemill.streaming.job import StreamJob

INDICATORS = StructType(
    [
        SYMBOL,
        TRADING_DATE,
        FACTS["close"],
        *RETURN_FIELDS,
        *ROLLING_FIELDS,
        *SMOOTHED_FIELDS,
    ]
)
# Rows seeded from the stored history have no fetch time or record ID.
SERIES = StructType(
    [
        *INDICATORS,
        *RUNNING_FIELDS,
        *(FETCHED_BARS.toNullable()[name] for name in FETCH_ORDER),
    ]
)
HISTORY_ENDS = StructType(
    [SYMBOL, required("last_date", DateType(), "Last day of stored history")]
)
ALERTS = StructType(
    [
        SYMBOL,
        TRADING_DATE,
        required("zone", StringType(), "The zone entered: overbought or oversold"),
        FACTS["rsi_14"],
        required("previous_rsi", DoubleType(), "The RSI of the preceding bar"),
    ]
)

_CLOSE_COLUMNS = [*BAR_KEY, "close", *FETCH_ORDER]
_IS_STREAMED = "record_id IS NOT NULL"


class LiveSeries:
    """A state table holding the recent closes and indicators of streamed symbols.

    ``history`` holds the raw or staged bars that predate the stream. A streamed bar replaces the
    historical bar for the same day, and ``deduplicate`` selects one record per symbol and day.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        history: DataFrame,
        deduplicate: Callable[[DataFrame], DataFrame],
        grain: Grain,
    ):
        self.table = CompactingTable(
            spark, path, SERIES, layout_by_date_and_symbol(grain)
        )
        self.history = history
        self.pick = deduplicate

    def restated_by(self, records: DataFrame) -> DataFrame:
        """Return the rows that ``records`` insert or update; empty if already processed."""
        changes = materialize(self.pick(records.selectExpr(_CLOSE_COLUMNS)))
        recent = self.table.read_onward(get_warmup_start_dates(changes))
        if not self.table.is_new():
            existing = recent.filter(_IS_STREAMED).selectExpr(_CLOSE_COLUMNS)
            deduped = self.pick(
                existing.join(changes, BAR_KEY, "left_semi").unionByName(changes)
            )
            changes = materialize(
                deduped.join(existing, [*BAR_KEY, "record_id"], "left_anti")
            )
        return materialize(
            restate_indicators(changes, recent, self._histories_of, with_lead_in=True)
        )

    def _histories_of(self, symbols: DataFrame) -> DataFrame:
        current = (
            self.table.read()
            .selectExpr(_CLOSE_COLUMNS)
            .join(symbols, "symbol", "left_semi")
        )
        historical = stage_prices(filter_by_symbols(self.history, symbols))
        return historical.join(current, BAR_KEY, "left_anti").unionByName(
            current, allowMissingColumns=True
        )


class LiveIndicators(StreamJob):
    """Maintain all indicators for each streamed symbol, starting at its earliest streamed date.

    The latest fetch for a date extends the symbol's ``history`` or overrides its bar for that date.
    """

    name = "indicators"
    source = "fetched_bars"
    static_tables = ("ohlcv_raw",)

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        history: DataFrame,
        grain: Grain = DEFAULT_GRAIN,
    ):
        super().__init__(root)
        self.series = LiveSeries(
            spark, f"{root}/indicators", history, latest_records, grain
        )

    def absorb(self, batch: DataFrame, label: str) -> None:
        self.series.table.upsert(
            self.series.restated_by(filter_complete_records(batch)), BAR_KEY
        )

    def result(self) -> DataFrame:
        is_live = F.max(expr(_IS_STREAMED)).over(expanding_window())
        df = self.series.table.read().withColumn("is_live", is_live)
        return df.filter("is_live").selectExpr(INDICATORS.names)


class RsiAlerts(StreamJob):
    """Emit an alert when a streamed bar moves the RSI into the overbought or oversold zone.

    Only dates after the symbol's ``history`` are processed, using the earliest fetch of each.
    Alerts for restated bars are replaced, which retracts any invalidated by a late-arriving record.
    """

    name = "rsi-alerts"
    source = "fetched_bars"
    static_tables = ("ohlcv_raw",)

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        history: DataFrame,
        grain: Grain = DEFAULT_GRAIN,
    ):
        super().__init__(root)
        self.series = LiveSeries(
            spark, f"{root}/series", history, earliest_records, grain
        )
        self.history_ends = CompactingTable(spark, f"{root}/history_ends", HISTORY_ENDS)
        self.alerts = CompactingTable(
            spark, f"{root}/alerts", ALERTS, layout_by_date_and_symbol(grain)
        )

    def absorb(self, batch: DataFrame, label: str) -> None:
        restated = self.series.restated_by(
            self._after_history(filter_complete_records(batch))
        )
        zone = rsi_zone(col("rsi_14"))
        entered_zone = (zone != "neutral") & (zone != rsi_zone(col("previous_rsi")))
        alerts = (
            restated.filter(_IS_STREAMED).filter(entered_zone).withColumn("zone", zone)
        )
        # Write alerts first: until the series is committed, a replay restates the same bars.
        self.alerts.exchange(restated.select(BAR_KEY), alerts)
        self.series.table.upsert(restated, BAR_KEY)

    def result(self) -> DataFrame:
        return self.alerts.read()

    def _after_history(self, records: DataFrame) -> DataFrame:
        if self.history_ends.is_new():
            by_symbol = self.series.history.groupBy("symbol")
            self.history_ends.replace(
                by_symbol.agg(F.max("trading_date").alias("last_date"))
            )
        deduped = earliest_records(records.selectExpr(_CLOSE_COLUMNS))
        with_last_date = deduped.join(self.history_ends.read(), "symbol", "left")
        return with_last_date.filter("last_date IS NULL OR trading_date > last_date")
