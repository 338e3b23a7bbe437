"""Declared schemas of the source and warehouse tables, with a description for every column."""

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BAR_KEY = ["symbol", "trading_date"]
PRICES = ["open", "high", "low", "close"]
OHLCV = [*PRICES, "volume"]


def optional(name: str, data_type: DataType, description: str) -> StructField:
    """Create a nullable field with a column comment."""
    return StructField(name, data_type, True, {"comment": description})


def required(name: str, data_type: DataType, description: str) -> StructField:
    """Create a non-nullable field with a column comment. Stored tables reject nulls in it."""
    return StructField(name, data_type, False, {"comment": description})


SYMBOL = required("symbol", StringType(), "Ticker symbol; case and white space matter")
TRADING_DATE = required("trading_date", DateType(), "Day that the bar describes")
SECTOR = required(
    "sector", StringType(), "Sector of the symbol when the row was written"
)
FETCHED_AT = required("fetched_at", TimestampType(), "When the source answered")
OHLCV_FIELDS = [
    optional("open", DoubleType(), "First price of the day"),
    optional("high", DoubleType(), "Highest price of the day"),
    optional("low", DoubleType(), "Lowest price of the day"),
    optional("close", DoubleType(), "Last price of the day"),
    optional("volume", LongType(), "Number of shares traded"),
]
RETURN_FIELDS = [
    optional(
        "daily_return",
        DoubleType(),
        "Relative change of the close since the preceding bar",
    ),
    optional(
        "log_return",
        DoubleType(),
        "Natural logarithm of close over the preceding close",
    ),
]
ROLLING_FIELDS = [
    optional("sma_20", DoubleType(), "Mean close of the last 20 bars"),
    optional("sma_50", DoubleType(), "Mean close of the last 50 bars"),
    optional(
        "volatility_20d", DoubleType(), "Sample deviation of the last 20 daily returns"
    ),
]
SMOOTHED_FIELDS = [
    optional(
        "ema_20",
        DoubleType(),
        "Exponential average of the close with a span of 20 bars",
    ),
    optional(
        "ema_50",
        DoubleType(),
        "Exponential average of the close with a span of 50 bars",
    ),
    optional(
        "rsi_14",
        DoubleType(),
        "Wilder's relative strength index over 14 bars, 0 to 100",
    ),
]

TICKERS = StructType([SYMBOL, SECTOR])

RAW_BARS = StructType([SYMBOL, TRADING_DATE, *OHLCV_FIELDS, SECTOR])

RESPONSES = StructType(
    [
        required(
            "response_id", LongType(), "Identifies the answer; equal ids are copies"
        ),
        SYMBOL,
        required("run_mode", StringType(), "Either incremental or backfill"),
        required("run_date", DateType(), "Day of the run that asked"),
        required("attempt", IntegerType(), "1 for the first try, higher for retries"),
        FETCHED_AT,
        optional("http_status", IntegerType(), "Null after a timeout"),
        optional("body", StringType(), "Text of the answer; null after a timeout"),
    ]
)

LANDED_FILES = StructType(
    [
        required("path", StringType(), "Path of the file within the landing folder"),
        required("written_at", TimestampType(), "When the file was written"),
        required("content", StringType(), "The whole file, one JSON object per line"),
    ]
)

FETCHED_BARS = StructType(
    [
        required(
            "record_id", LongType(), "Identifies the record; equal ids are copies"
        ),
        FETCHED_AT,
        SYMBOL,
        TRADING_DATE,
        *OHLCV_FIELDS,
    ]
)

CORPORATE_ACTIONS = StructType(
    [
        required(
            "action_id", LongType(), "Identifies the notice; equal ids are copies"
        ),
        required(
            "recorded_at",
            TimestampType(),
            "When it came; a later one replaces it whole",
        ),
        SYMBOL,
        required(
            "effective_date",
            DateType(),
            "First day after the split or without the dividend",
        ),
        optional("split_factor", DoubleType(), "New shares per old share"),
        optional("dividend", DoubleType(), "Cash per share as traded on that date"),
    ]
)

REJECTED_LINES = StructType(
    [
        LANDED_FILES["path"],
        required("line_no", IntegerType(), "Position of the line in its file, from 1"),
        required("line", StringType(), "The text as it was landed"),
        required("reason", StringType(), "Why the raw table's schema refuses the line"),
    ]
)

EMA_RSI = StructType([SYMBOL, TRADING_DATE, *SMOOTHED_FIELDS])

FACTS = StructType(
    [
        SYMBOL,
        TRADING_DATE,
        SECTOR,
        *OHLCV_FIELDS,
        *RETURN_FIELDS,
        *ROLLING_FIELDS,
        *SMOOTHED_FIELDS,
    ]
)

# State needed alongside a row's indicators to compute later bars incrementally.
RUNNING_FIELDS = [
    optional(
        "ticker_row_num",
        LongType(),
        "Position of the bar in its symbol's history, from 1",
    ),
    optional("mean_gain_14", DoubleType(), "Smoothed gains behind the RSI"),
    optional("mean_loss_14", DoubleType(), "Smoothed losses behind the RSI"),
]

RUNNING_FACTS = StructType([*FACTS, *RUNNING_FIELDS])

# Each symbol's last closes before a cutoff date. Only the first row has the running averages.
WARMUP_BARS = StructType(
    [
        SYMBOL,
        TRADING_DATE,
        FACTS["close"],
        *(
            optional(
                f"first_{name}",
                DoubleType(),
                f"The {name} that later bars continue from",
            )
            for name in ("ema_20", "ema_50", "mean_gain_14", "mean_loss_14")
        ),
    ]
)

RUN_LOG = StructType(
    [
        RESPONSES["run_date"],
        SYMBOL,
        required("landed_days", LongType(), "Day files that the run created"),
        required("appended_rows", LongType(), "Raw rows that the run appended"),
        required("fact_rows", LongType(), "Rows in the fact table after the run"),
        optional(
            "last_date", DateType(), "Day of the newest of those, whose values follow"
        ),
        *(FACTS[name] for name in ("close", "sma_20", "ema_20", "rsi_14")),
    ]
)

# Each symbol's fact row count and latest values before a cutoff date.
FACT_TOTALS = StructType([SYMBOL, *RUN_LOG.fields[RUN_LOG.names.index("fact_rows") :]])
