"""Date and time expressions that are independent of the session time zone."""

from collections.abc import Collection
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    date_from_unix_date,
    expr,
    floor,
    lit,
    pmod,
    unix_micros,
    unix_seconds,
)

ISO_DATE_PATTERN = r"\d{4}-\d{2}-\d{2}"


def collect_distinct_dates(df: DataFrame, date_col: str = "trading_date") -> list[str]:
    """Collect distinct dates as yyyy-MM-dd strings. Dates have low enough cardinality to collect."""
    dates = df.selectExpr(f"{date_col} AS day").distinct().selectExpr("string(day)")
    return [date_str for (date_str,) in dates.collect()]


def is_in_dates(date_col: str, dates: Collection[str]) -> Column:
    """Build an IN filter for ``dates`` (yyyy-MM-dd) that supports predicate pushdown."""
    literals = ", ".join(f"DATE '{date_str}'" for date_str in sorted(dates))
    return expr(f"{date_col} IN ({literals})" if dates else "false")


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds, the unit of Spark timestamps."""
    return duration // timedelta(microseconds=1)


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the microseconds elapsed from ``start`` to ``end``."""
    return unix_micros(end) - unix_micros(start)


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    epoch_days = floor(unix_seconds(timestamp) / timedelta(days=1).total_seconds())
    return date_from_unix_date(epoch_days.cast("int"))


def utc_hour(timestamp: Column | str) -> Column:
    """Return the UTC hour of a timestamp, from 0 to 23."""
    epoch_hours = floor(unix_seconds(timestamp) / timedelta(hours=1).total_seconds())
    return pmod(epoch_hours, lit(24)).cast("int")
