"""Audit queries that run against a folder of source tables."""

from pyspark.sql import DataFrame, SparkSession

from candlemill.audits import corrections, fetching, landing, stored
from candlemill.runtime import ensure_min_partitions
from candlemill.sources.fetched import filter_complete_records
from candlemill.sources.landed import parse_landed_bars
from candlemill.sources.tables import read_bars, read_table


def history_depth_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report how much of the requested five-year history each backfill response covers."""
    return fetching.summarize_history_depth(read_table(spark, folder, "api_responses"))


def bar_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """Find bars that the source revised after the first fetch, which is the version loaded."""
    return fetching.find_revised_bars(
        filter_complete_records(read_table(spark, folder, "fetched_bars"))
    )


def correction_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each symbol's EMA and RSI error caused by loads ignoring later corrections."""
    records = filter_complete_records(read_table(spark, folder, "fetched_bars"))
    return corrections.compute_indicator_errors(
        records, read_table(spark, folder, "ohlcv_raw")
    )


def load_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Dry-run an incremental load, counting requested, skipped and new dates and resulting rows."""
    records = filter_complete_records(read_table(spark, folder, "fetched_bars"))
    return fetching.preview_incremental_load(
        records, read_table(spark, folder, "ohlcv_raw")
    )


def reconcile_landing_with_raw(spark: SparkSession, folder: str) -> DataFrame:
    """Check whether each landed bar was loaded into the raw table with matching values."""
    landed_bars = parse_landed_bars(
        ensure_min_partitions(read_table(spark, folder, "landed_files"))
    )
    return landing.reconcile(landed_bars, read_table(spark, folder, "ohlcv_raw"))


def raw_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Report exact row counts and the date range of each symbol in the raw table."""
    return stored.coverage(read_table(spark, folder, "ohlcv_raw"))


def approx_raw_cardinality(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct symbols and bars per sector and month.

    This is a cheap way to monitor coverage and duplicates.
    """
    return stored.estimate_cardinality(read_table(spark, folder, "ohlcv_raw"))


def duplicate_key_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate bar keys in the raw table and report whether their rows conflict."""
    return stored.find_duplicate_days(read_table(spark, folder, "ohlcv_raw"))


def bar_sanity_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Find staged bars with missing or invalid values that would distort indicators."""
    return stored.find_rule_violations(read_bars(spark, folder))


def frozen_price_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Find runs of five or more bars with a constant close, indicating halts or stale feeds."""
    return stored.find_constant_price_runs(read_bars(spark, folder))


def universe_freshness(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each symbol as fresh, stale, never loaded or missing from the ticker list."""
    raw = read_table(spark, folder, "ohlcv_raw")
    return stored.compute_freshness(raw, read_table(spark, folder, "tickers"))


def sector_history(spark: SparkSession, folder: str) -> DataFrame:
    """Build each symbol's sector history from its bars and compare it to the current tickers."""
    bars = read_bars(spark, folder)
    return stored.build_sector_periods(bars, read_table(spark, folder, "tickers"))
