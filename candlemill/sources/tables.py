"""Readers for source tables, stored in one folder as ``<name>.parquet`` files or directories."""

from pyspark.sql import DataFrame, SparkSession

from candlemill.operators.returns import with_returns
from candlemill.operators.staging import stage_bars, stage_prices
from candlemill.runtime import spread_by
from candlemill.schemas import (
    BAR_KEY,
    CORPORATE_ACTIONS,
    FETCHED_BARS,
    LANDED_FILES,
    RAW_BARS,
    RESPONSES,
    TICKERS,
)

SOURCE_SCHEMAS = {
    "tickers": TICKERS,
    "ohlcv_raw": RAW_BARS,
    "api_responses": RESPONSES,
    "landed_files": LANDED_FILES,
    "fetched_bars": FETCHED_BARS,
    "corporate_actions": CORPORATE_ACTIONS,
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a source table with its declared schema."""
    return spark.read.schema(SOURCE_SCHEMAS[name]).parquet(f"{folder}/{name}.parquet")


def read_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Read the raw table and stage it to one bar per symbol and trading date."""
    return stage_bars(read_table(spark, folder, "ohlcv_raw"))


def read_returns(spark: SparkSession, folder: str) -> DataFrame:
    """Read the staged bars and add return columns."""
    return with_returns(read_bars(spark, folder))


def read_repartitioned_returns(spark: SparkSession, folder: str) -> DataFrame:
    """Like ``read_returns``, with bounded partition sizes for collecting full symbol histories."""
    return with_returns(
        spread_by(stage_bars(_read_repartitioned_raw(spark, folder)), "symbol")
    )


def read_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Read the staged bars without volume and sector, for analyses that need neither."""
    return stage_prices(read_table(spark, folder, "ohlcv_raw"))


def read_repartitioned_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Like ``read_prices``, but repartition before staging to bound partition sizes."""
    return stage_prices(_read_repartitioned_raw(spark, folder))


def read_price_returns(spark: SparkSession, folder: str) -> DataFrame:
    """Read the staged prices and add return columns."""
    return with_returns(read_prices(spark, folder))


def stream_table(
    spark: SparkSession, folder: str, name: str, batch_bytes: int = 64 * 2**30
) -> DataFrame:
    """Read a source table as a file stream, with about ``batch_bytes`` per micro-batch."""
    # The default maxFileAge ignores files modified more than a week before the newest file.
    options = {"maxBytesPerTrigger": batch_bytes, "maxFileAge": "36500d"}
    reader = spark.readStream.schema(SOURCE_SCHEMAS[name]).options(**options)
    # The file source treats a plain path as a directory; a glob also matches a single file.
    return reader.parquet(f"{folder}/{{{name}}}.parquet")


def _read_repartitioned_raw(spark: SparkSession, folder: str) -> DataFrame:
    """Read the raw table and repartition it by bar key.

    Staging then sorts evenly sized partitions instead of whole input splits. The key includes the
    date, which distributes a heavily duplicated symbol across all tasks.
    """
    return spread_by(read_table(spark, folder, "ohlcv_raw"), *BAR_KEY)
