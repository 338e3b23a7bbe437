"""Entry points that run the streaming jobs on a folder of source tables.

Each call streams all available data from a source table into new tables in the shared folder.
To keep a job running or resume it later, give it a dedicated folder with ``StreamJob.over``.
"""

from pyspark.sql import DataFrame, SparkSession

from candlemill.runtime import fresh_folder
from candlemill.sources.tables import stream_table
from candlemill.storage.layout import get_session_grain
from candlemill.streaming.indicators import LiveIndicators, RsiAlerts
from candlemill.streaming.ingestion import DayFileLoader, ResponseIngester
from candlemill.streaming.job import StreamJob
from candlemill.streaming.monitoring import FetchHealth, FetchSpans
from candlemill.streaming.quotes import LatestQuotes, WeeklyBars


def stream_load_day_files(spark: SparkSession, folder: str) -> DataFrame:
    """Load daily files into the raw table as they land and return the appended rows."""
    return _run_stream_job(DayFileLoader, spark, folder)


def stream_ingest_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Parse responses as they arrive and keep the earliest fetched version of each bar."""
    return _run_stream_job(ResponseIngester, spark, folder)


def stream_latest_quotes(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain each symbol's latest bar and its return relative to the previous bar."""
    return _run_stream_job(LatestQuotes, spark, folder)


def stream_weekly_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain weekly bars from daily bars, handling duplicates and corrections."""
    return _run_stream_job(WeeklyBars, spark, folder)


def stream_indicators(spark: SparkSession, folder: str) -> DataFrame:
    """Update all indicators incrementally from stored bars, restating for late or corrected days."""
    return _run_stream_job(LiveIndicators, spark, folder)


def stream_rsi_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Record an alert for each new bar that makes its symbol overbought or oversold."""
    return _run_stream_job(RsiAlerts, spark, folder)


def stream_fetch_health(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain hourly counts of API calls, failures and retries."""
    return _run_stream_job(FetchHealth, spark, folder)


def stream_fetch_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Sessionize each symbol's fetches into spans and flag gaps long enough to lose bars."""
    return _run_stream_job(FetchSpans, spark, folder)


def _run_stream_job(
    kind: type[StreamJob], spark: SparkSession, folder: str
) -> DataFrame:
    job = kind.over(
        spark, folder, fresh_folder(spark, kind.name), get_session_grain(spark)
    )
    return job.catch_up(stream_table(spark, folder, kind.source))
