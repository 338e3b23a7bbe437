"""The manually maintained list of symbols to fetch, and their sectors."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlemill.operators.joining import join_lookup
from candlemill.schemas import TICKERS

try:
    import yaml
except ImportError:
    yaml = None


def read_ticker_file(spark: SparkSession, path: str) -> DataFrame:
    """Read a YAML file whose ``tickers`` key holds ``symbol`` and ``sector`` pairs.

    All values are parsed as strings, so symbols such as ON, NO or 0700 are not type-coerced.
    """
    if yaml is None:
        raise ImportError(
            "Reading a YAML ticker list needs PyYAML; a Parquet list does not."
        )
    with open(path, encoding="utf-8") as file:
        entries = yaml.load(file, Loader=yaml.BaseLoader)["tickers"]
    return spark.createDataFrame(
        [(entry["symbol"], entry["sector"]) for entry in entries], TICKERS
    )


def deduplicate_tickers(tickers: DataFrame) -> DataFrame:
    """Return one row per symbol, keeping the lexicographically smallest sector."""
    return tickers.groupBy("symbol").agg(F.min("sector").alias("sector"))


def with_sector(bars: DataFrame, tickers: DataFrame) -> DataFrame:
    """Add the sector to each bar and drop unlisted symbols. Expects one fetch per symbol and day.

    The ticker list grows with the data, so Spark decides from its size whether to broadcast it.
    """
    return bars.join(deduplicate_tickers(tickers), "symbol")


def enrich_records_with_sector(records: DataFrame, tickers: DataFrame) -> DataFrame:
    """Like ``with_sector``, for input that may have any number of records per symbol."""
    return join_lookup(records, deduplicate_tickers(tickers), ["symbol"])
