"""Audits of source API responses."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    count,
    count_if,
    lit,
    min_by,
    size,
    struct,
    try_element_at,
    when,
    zeroifnull,
)

from candlemill.functions.dates import utc_date
from candlemill.operators.overlap import on_dates_of, stored_days
from candlemill.runtime import materialize
from candlemill.schemas import BAR_KEY, OHLCV
from candlemill.sources.fetched import FETCH_ORDER
from candlemill.sources.responses import RESPONSE_ORDER, distinct_responses, open_bodies
from candlemill.sources.run_modes import RunMode, filter_by_mode, range_start


def summarize_history_depth(responses: DataFrame) -> DataFrame:
    """Report the requested start date and the returned date range of each backfill response.

    The source returns entries newest first. Their dates are reported verbatim, even if malformed.
    """
    depths = open_bodies(filter_by_mode(responses, RunMode.BACKFILL)).select(
        "response_id",
        "symbol",
        range_start(RunMode.BACKFILL, col("run_date")).alias("requested_start"),
        "status",
        array_size("entries").cast("bigint").alias("entries"),
        try_element_at("entries.datetime", lit(-1)).alias("earliest"),
        try_element_at("entries.datetime", lit(1)).alias("latest"),
    )
    return distinct_responses(depths)


def summarize_retry_outcomes(parsed: DataFrame) -> DataFrame:
    """Classify the fetch outcome per symbol and run as 'delivered', 'empty' or 'gave_up'."""
    error = when(col("status") == "error", struct(*RESPONSE_ORDER, "message"))
    responses = count("*")
    failed = count_if("failed")
    bars = F.sum(size("bars"))
    outcome = (
        when(bars > 0, "delivered")
        .when(failed == responses, "gave_up")
        .otherwise("empty")
    )
    return parsed.groupBy("symbol", "run_mode", "run_date").agg(
        responses.alias("responses"),
        failed.alias("failed"),
        count_if(col("attempt") > 1).alias("retries"),
        bars.alias("bars"),
        outcome.alias("outcome"),
        F.max(error)["message"].alias("last_message"),
    )


def find_revised_bars(records: DataFrame) -> DataFrame:
    """Find bars whose latest fetch differs from the first fetch, which is the version loaded.

    ``fetched_in_progress`` flags the usual cause: the bar was first fetched before the day ended.
    """
    record = struct(*FETCH_ORDER, struct(OHLCV).alias("bar"))
    bar_versions = (
        records.distinct()
        .groupBy(BAR_KEY)
        .agg(
            count("*").alias("records"),
            F.min(record).alias("first"),
            F.max(record).alias("last"),
        )
    )
    return bar_versions.filter(~col("first.bar").eqNullSafe(col("last.bar"))).select(
        *BAR_KEY,
        "records",
        col("first.bar.close").alias("first_close"),
        col("last.bar.close").alias("last_close"),
        col("first.bar.volume").alias("first_volume"),
        col("last.bar.volume").alias("last_volume"),
        (utc_date("first.fetched_at") <= col("trading_date")).alias(
            "fetched_in_progress"
        ),
    )


def preview_incremental_load(records: DataFrame, raw: DataFrame) -> DataFrame:
    """Report what an incremental load of ``records`` would skip and append for each symbol."""
    deduplicated = records.select(*BAR_KEY, *FETCH_ORDER).distinct()
    fetches = deduplicated.groupBy(*BAR_KEY, "fetched_at").count()
    dates = fetches.groupBy(BAR_KEY).agg(
        min_by("count", "fetched_at").alias("first_fetch_rows")
    )
    existing_keys = stored_days(on_dates_of(raw, records), records).withColumn(
        "held", lit(True)
    )
    is_new = col("held").isNull()
    load_stats = materialize(
        dates.join(existing_keys, BAR_KEY, "left")
        .groupBy("symbol")
        .agg(
            count("*").alias("requested_dates"),
            count("held").alias("skipped_dates"),
            count_if(is_new).alias("new_dates"),
            F.sum(when(is_new, col("first_fetch_rows")).otherwise(0)).alias(
                "rows_loaded"
            ),
        )
    )
    stored_counts = raw.groupBy("symbol").agg(count("*").alias("stored_rows"))
    total_rows = (
        raw.agg(count("*")).scalar() + load_stats.agg(F.sum("rows_loaded")).scalar()
    )
    return load_stats.join(stored_counts, "symbol", "left").select(
        *load_stats.columns,
        (zeroifnull("stored_rows") + col("rows_loaded")).alias("symbol_rows_after"),
        total_rows.alias("table_rows_after"),
    )
