"""Filter and deduplicate fetched bars. Lookback windows overlap, so dates are fetched repeatedly."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlemill.functions.prices import nullify_non_finite_prices, is_finite
from candlemill.operators.picking import max_row_per_key, min_row_per_key
from candlemill.schemas import BAR_KEY

FETCH_ORDER = ["fetched_at", "record_id"]


def filter_complete_records(fetched_bars: DataFrame) -> DataFrame:
    """Keep records with a finite open and close; nullify other non-finite prices. Duplicates remain."""
    return fetched_bars.filter(is_finite("open") & is_finite("close")).withColumns(
        nullify_non_finite_prices()
    )


def earliest_records(records: DataFrame) -> DataFrame:
    """Return the earliest fetched record for each symbol and trading date."""
    return min_row_per_key(records, BAR_KEY, FETCH_ORDER)


def latest_records(records: DataFrame) -> DataFrame:
    """Return the latest fetched record for each symbol and trading date."""
    return max_row_per_key(records, BAR_KEY, FETCH_ORDER)


def get_first_fetch_records(records: DataFrame) -> DataFrame:
    """Return all distinct records from the earliest fetch of each symbol and trading date."""
    first_fetches = records.groupBy(BAR_KEY).agg(
        F.min("fetched_at").alias("fetched_at")
    )
    return records.distinct().join(first_fetches, first_fetches.columns, "left_semi")
