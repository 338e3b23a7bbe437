"""Audits of the landing zone."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, trunc, when, zeroifnull

from candlemill.functions.prices import nullify_non_finite_prices
from candlemill.operators.joining import join_lookup
from candlemill.operators.overlap import on_dates_of
from candlemill.runtime import materialize
from candlemill.schemas import BAR_KEY, OHLCV


def reconcile(landed_bars: DataFrame, raw: DataFrame) -> DataFrame:
    """Reconcile landed values against the raw table by symbol and date.

    Both sides are counted per distinct bar version instead of joined, so duplicates cannot cause
    join fan-out. Only the raw rows in a symbol's landed months are shuffled.
    """
    version_cols = [*BAR_KEY, *OHLCV]
    landed = materialize(
        landed_bars.groupBy(version_cols).agg(count("*").alias("lines"))
    )
    month = trunc("trading_date", "month").alias("month")
    landed_months = landed.select("symbol", month).distinct()
    candidates = on_dates_of(raw, landed).select("*", month)
    stored = join_lookup(candidates, landed_months, ["symbol", "month"], "left_semi")
    stored = stored.withColumns(nullify_non_finite_prices()).selectExpr(
        *version_cols, "1 AS rows"
    )
    version_counts = (
        landed.unionByName(stored, allowMissingColumns=True)
        .groupBy(version_cols)
        .agg(F.sum("lines").alias("lines"), count("rows").alias("rows"))
    )
    daily_counts = version_counts.groupBy(BAR_KEY).agg(
        F.sum("lines").alias("landed_lines"),
        F.sum("rows").alias("raw_rows"),
        F.sum(when(col("rows") == 0, col("lines")).otherwise(0)).alias(
            "unmatched_lines"
        ),
    )
    status = (
        when(col("raw_rows") == 0, "not_loaded")
        .when(col("unmatched_lines") > 0, "differs")
        .otherwise("matched")
    )
    return daily_counts.filter("landed_lines > 0").withColumn("status", status)


def summarize_histories(
    paths_before: DataFrame, written: DataFrame, lines: DataFrame
) -> DataFrame:
    """Summarize each history file after a backfill: action, line count, date range and volume."""
    existing_paths = paths_before.withColumn("existed", lit(True))
    written_paths = written.select("path", lit(True).alias("written")).distinct()
    action = (
        when(col("written").isNull(), "kept")
        .when(col("existed"), "replaced")
        .otherwise("created")
    )
    file_stats = lines.groupBy("path").agg(
        count("*").alias("line_count"),
        F.min("trading_date").alias("first_date"),
        F.max("trading_date").alias("last_date"),
        F.sum("volume").alias("total_volume"),
    )
    files = existing_paths.join(written_paths, "path", "full").select(
        "path", action.alias("action")
    )
    return files.join(file_stats, "path", "left").fillna({"line_count": 0})


def summarize_retention(
    files: DataFrame,
    existing: DataFrame,
    written: DataFrame,
    remaining_lines: DataFrame,
) -> DataFrame:
    """Report the origin and remaining line count of each file checked by the retention policy.

    ``existing`` and ``written`` hold the distinct pre-existing and newly landed paths.
    """
    origin = (
        when(col("written").isNull(), "given")
        .when(col("given"), "replaced")
        .otherwise("created")
    )
    return (
        files.join(existing.selectExpr("path", "true AS given"), "path", "left")
        .join(written.selectExpr("path", "true AS written"), "path", "left")
        .join(remaining_lines.groupBy("path").count(), "path", "left")
        .withColumns({"origin": origin, "lines_left": zeroifnull("count")})
        .select("path", "written_at", "origin", "expired", "lines_left")
    )
