"""Queries that read and parse the source tables in a folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import date_add

from candlemill.runtime import fresh_folder, ensure_min_partitions
from candlemill.schemas import OHLCV, RAW_BARS, REJECTED_LINES
from candlemill.sources.fetched import filter_complete_records
from candlemill.sources.landed import validate_lines, parse_landed_bars, refused_lines
from candlemill.sources.run_modes import (
    build_fetch_requests,
    latest_date,
    filter_to_run_range,
    schedule_calls,
)
from candlemill.sources.tables import read_table
from candlemill.sources.tickers import enrich_records_with_sector
from candlemill.storage.table import Table


def tag_sectors(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate the complete fetched records of listed symbols and add their sector."""
    records = filter_complete_records(
        read_table(spark, folder, "fetched_bars")
    ).distinct()
    enriched_records = enrich_records_with_sector(
        records, read_table(spark, folder, "tickers")
    )
    return enriched_records.select("record_id", *RAW_BARS.names)


def read_landed_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read the valid lines of the landed day and history files as typed bars."""
    return parse_landed_bars(
        ensure_min_partitions(read_table(spark, folder, "landed_files"))
    )


def quarantine_landed_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Write landed lines that fail validation to a quarantine table with their rejection reason."""
    rejected_lines = refused_lines(
        validate_lines(ensure_min_partitions(read_table(spark, folder, "landed_files")))
    )
    return Table(spark, fresh_folder(spark, "refused-lines"), REJECTED_LINES).replace(
        rejected_lines
    )


def run_range_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Return raw rows in the backfill and incremental ranges as of the latest stored date."""
    raw_bars = read_table(spark, folder, "ohlcv_raw")
    return filter_to_run_range(raw_bars, latest_date(raw_bars))


def plan_fetch_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Build each listed symbol's fetch request for a run one day after the latest stored date."""
    raw_bars = read_table(spark, folder, "ohlcv_raw")
    run_date = date_add(latest_date(raw_bars), 1)
    return build_fetch_requests(
        read_table(spark, folder, "tickers"), raw_bars, run_date
    )


def schedule_fetch_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Schedule the planned requests in priority order within the source's daily quota."""
    return schedule_calls(plan_fetch_requests(spark, folder))
