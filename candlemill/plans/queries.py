"""Entry points that run the batch jobs on a folder of source tables.

The source tables are read-only. Each call works on a new warehouse in the shared folder.
"""

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlemill.audits.landing import summarize_histories, summarize_retention
from candlemill.audits.stored import summarize_run
from candlemill.functions.dates import collect_distinct_dates
from candlemill.operators.joining import broadcast_if_small, join_lookup
from candlemill.plans.bootstrap import create_landing_zone, create_warehouse
from candlemill.plans.daily_run import Stage, run_daily
from candlemill.plans.maintenance import (
    COMPACTED_BARS,
    FILE_LISTING,
    apply_retention,
    compact,
    expire_landing,
    merge_corrections,
    reseed_symbols,
)
from candlemill.plans.refreshing import append_new_facts, running_facts
from candlemill.runtime import fresh_folder, materialize
from candlemill.schemas import BAR_KEY
from candlemill.sources.fetched import (
    filter_complete_records,
    earliest_records,
    get_first_fetch_records,
    latest_records,
)
from candlemill.sources.landed import filter_valid_lines, filter_history_files
from candlemill.sources.run_modes import RunMode, filter_by_mode
from candlemill.sources.tables import read_bars, read_table
from candlemill.sources.tickers import enrich_records_with_sector, with_sector
from candlemill.storage.layout import bar_layout, get_session_grain
from candlemill.storage.table import Table

# As-of timestamp for the retention drill: one year after the first recorded fetches.
RETENTION_DRILL_AT = datetime(2026, 6, 4, tzinfo=UTC)


def daily_run_incremental(spark: SparkSession, folder: str) -> DataFrame:
    """Run the daily job on the incremental responses and return the published fact table."""
    return _run_daily_job(spark, folder, RunMode.INCREMENTAL)


def daily_run_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Run the daily job on the backfill responses and return the published fact table."""
    return _run_daily_job(spark, folder, RunMode.BACKFILL)


def daily_run_restart(spark: SparkSession, folder: str) -> DataFrame:
    """Run a recovery drill that stops and restarts the daily job after each stage.

    Returns a per-symbol summary of the final tables, which matches the result of a single
    uninterrupted run.
    """
    warehouse = create_warehouse(spark, folder, with_landed_files=True)
    responses = read_table(spark, folder, "api_responses")
    tickers = read_table(spark, folder, "tickers")
    for last_stage in Stage:
        run_daily(warehouse, responses, tickers, run_id="drill", stop_after=last_stage)
    raw_before = read_table(spark, folder, "ohlcv_raw")
    return summarize_run(raw_before, warehouse.raw.read(), warehouse.facts.read())


def land_day_files(spark: SparkSession, folder: str) -> DataFrame:
    """Land the first fetch of every day that has no file yet and return the lines written."""
    records = get_first_fetch_records(_read_complete_records(spark, folder))
    enriched = materialize(
        enrich_records_with_sector(records, read_table(spark, folder, "tickers"))
    )
    return create_landing_zone(spark, folder).land_days(enriched)


def incremental_mart_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Add newly fetched days to the stored fact table and return the affected rows."""
    facts = create_warehouse(spark, folder).running_facts
    facts.replace(running_facts(read_table(spark, folder, "ohlcv_raw")), in_place=True)
    records = earliest_records(_read_complete_records(spark, folder))
    return append_new_facts(facts, _materialize_with_sector(spark, folder, records))


def compact_raw_table(spark: SparkSession, folder: str) -> DataFrame:
    """Rewrite the raw table without exact duplicates from repeated loads, adding a copy count."""
    layout = bar_layout(get_session_grain(spark))
    target = Table(spark, fresh_folder(spark, "compacted-bars"), COMPACTED_BARS, layout)
    return compact(read_table(spark, folder, "ohlcv_raw"), target)


def upsert_corrected_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert each day's latest fetch into the staged table; return it with each row's action."""
    staged = create_warehouse(spark, folder).staged
    staged.replace(read_bars(spark, folder))
    records = latest_records(_read_complete_records(spark, folder))
    merge_result = merge_corrections(
        staged, _materialize_with_sector(spark, folder, records)
    )
    merged = staged.read().join(
        broadcast_if_small(merge_result.changes), BAR_KEY, "left"
    )
    return merged.fillna({"action": "unchanged"})


def expire_landed_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return landed files at least a year old, with counts of their bars that were never loaded."""
    files = read_table(spark, folder, "landed_files")
    listing = Table(spark, fresh_folder(spark, "remaining-files"), FILE_LISTING)
    now = files.agg(F.max("written_at")).scalar()
    return apply_retention(files, read_table(spark, folder, "ohlcv_raw"), listing, now)


def _run_daily_job(spark: SparkSession, folder: str, mode: RunMode) -> DataFrame:
    warehouse = create_warehouse(
        spark, folder, with_landed_files=mode is RunMode.INCREMENTAL
    )
    responses = read_table(spark, folder, "api_responses")
    run_daily(warehouse, responses, read_table(spark, folder, "tickers"), mode)
    return warehouse.facts.read()


def _read_complete_records(spark: SparkSession, folder: str) -> DataFrame:
    return filter_complete_records(read_table(spark, folder, "fetched_bars"))


def _materialize_with_sector(
    spark: SparkSession, folder: str, records: DataFrame
) -> DataFrame:
    return materialize(with_sector(records, read_table(spark, folder, "tickers")))
