"""Live price tables built from fetched bars. The latest fetch of a day replaces earlier ones."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, struct
from pyspark.sql.types import DateType, LongType, StructType

from candlemill.functions.prices import simple_return
from candlemill.functions.windows import lead_bar, lag_bar
from candlemill.operators.periods import ohlcv_aggregates
from candlemill.schemas import FETCHED_BARS, OHLCV_FIELDS, SYMBOL, optional, required
from candlemill.sources.fetched import filter_complete_records, latest_records
from candlemill.storage.folding import CompactingTable
from candlemill.storage.layout import DEFAULT_GRAIN, Grain, by_date, layout_by_symbol
from candlemill.streaming.job import StreamJob, upsert_by_precedence

QUOTES = StructType(
    [
        SYMBOL,
        required(
            "newest", FETCHED_BARS.toNullable(), "Latest record of the newest day"
        ),
        optional(
            "before", FETCHED_BARS.toNullable(), "Latest record of the day before it"
        ),
    ]
)
WEEKS = StructType(
    [
        SYMBOL,
        required("week_start", DateType(), "Monday of the week"),
        *OHLCV_FIELDS,
        required("bars", LongType(), "Number of days in the week so far"),
    ]
)

_WEEK_START = "trunc(trading_date, 'week')"


class LatestQuotes(StreamJob):
    """Maintains one row per symbol with its latest bar and the return since the previous bar.

    Only the two most recent trading days are stored, since older days can never affect the result.
    """

    name = "latest-quotes"
    source = "fetched_bars"

    def __init__(self, spark: SparkSession, root: str, grain: Grain = DEFAULT_GRAIN):
        super().__init__(root)
        self.quotes = CompactingTable(
            spark, f"{root}/quotes", QUOTES, layout_by_symbol()
        )

    def absorb(self, batch: DataFrame, label: str) -> None:
        records = filter_complete_records(batch)
        self.quotes.rewrite(records, lambda existing: _update_quotes(existing, records))

    def result(self) -> DataFrame:
        return self.quotes.read().select(
            "symbol",
            "newest.trading_date",
            "newest.record_id",
            "newest.close",
            "newest.volume",
            col("before.trading_date").alias("previous_date"),
            col("before.close").alias("previous_close"),
            simple_return(col("newest.close"), col("before.close")).alias(
                "daily_return"
            ),
        )


class WeeklyBars(StreamJob):
    """Maintains one bar per symbol and week, including partial weeks.

    A correction can lower a week's high, so affected weeks are recomputed from stored daily bars.
    """

    name = "weekly-bars"
    source = "fetched_bars"

    def __init__(self, spark: SparkSession, root: str, grain: Grain = DEFAULT_GRAIN):
        super().__init__(root)
        self.days = CompactingTable(
            spark, f"{root}/days", FETCHED_BARS, by_date(grain, _WEEK_START)
        )
        self.weeks = CompactingTable(
            spark,
            f"{root}/weeks",
            WEEKS,
            by_date(grain, "week_start", ("symbol", "week_start")),
        )

    def absorb(self, batch: DataFrame, label: str) -> None:
        key = ["symbol", "week_start"]
        week_start = expr(_WEEK_START).alias("week_start")
        incoming = upsert_by_precedence(
            self.days, filter_complete_records(batch), latest_records
        )
        affected_weeks = incoming.select("symbol", week_start).distinct()
        daily_bars = self.days.read(covering=incoming).select("*", week_start)
        weekly_bars = (
            daily_bars.join(affected_weeks, key, "left_semi")
            .groupBy(key)
            .agg(*ohlcv_aggregates())
        )
        self.weeks.exchange(affected_weeks, weekly_bars)

    def result(self) -> DataFrame:
        return self.weeks.read()


def _update_quotes(quotes: DataFrame, records: DataFrame) -> DataFrame:
    """Merge ``records`` into ``quotes``, keeping the two most recent bars per symbol."""
    existing_records = quotes.selectExpr("inline(array_compact(array(newest, before)))")
    record = struct(FETCHED_BARS.names)
    with_neighbors = latest_records(existing_records.unionByName(records)).withColumns(
        {
            "newest": record,
            "before": lag_bar(record),
            "next_date": lead_bar("trading_date"),
        }
    )
    return with_neighbors.filter("next_date IS NULL")
