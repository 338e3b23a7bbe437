"""Lookup joins that handle skewed join keys.

Adaptive query execution cannot split a skewed partition if the other side was just aggregated by
the join key, which is how lookup tables are usually built.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col

from candlemill.runtime import materialize

# Lookup rows have a short key and one or two values, so this limit is tens of megabytes.
MAX_BROADCAST_ROWS = 500_000
_MAX_PUSHDOWN_SYMBOLS = 100


def broadcast_if_small(lookup: DataFrame) -> DataFrame:
    """Add a broadcast hint if ``lookup`` is within the row limit. Use for joins without skew."""
    return broadcast(lookup) if lookup.count() <= MAX_BROADCAST_ROWS else lookup


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    key_cols: Sequence[str],
    how: str = "inner",
    broadcast_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Join ``df`` to a ``lookup`` with one row per key, using an inner, left, semi or anti join.

    The lookup is counted and broadcast if it has at most ``broadcast_rows`` rows. Otherwise, only
    hot keys (those in more than ``1 / broadcast_rows`` of ``df``) are broadcast, which stays within
    the same limit, and the rest use a shuffle join. Both inputs may be evaluated multiple times.
    """
    key_cols = list(key_cols)
    if lookup.count() <= broadcast_rows:
        return df.join(broadcast(lookup), key_cols, how)

    key_counts = df.groupBy(key_cols).count()
    is_hot = col("count") > df.count() / broadcast_rows
    hot_keys = broadcast(materialize(key_counts.filter(is_hot).select(key_cols)))
    hot_lookup = broadcast(lookup.join(hot_keys, key_cols, "left_semi"))
    hot_joined = df.join(hot_keys, key_cols, "left_semi").join(
        hot_lookup, key_cols, how
    )
    return hot_joined.unionByName(
        df.join(hot_keys, key_cols, "left_anti").join(lookup, key_cols, how)
    )


def filter_by_symbols(df: DataFrame, symbols: DataFrame) -> DataFrame:
    """Filter ``df`` to the given ``symbols``, which must be distinct.

    A short symbol list becomes a predicate that is pushed down to the scan, skipping most files.
    """
    symbol_list = [symbol for (symbol,) in symbols.take(_MAX_PUSHDOWN_SYMBOLS + 1)]
    if len(symbol_list) <= _MAX_PUSHDOWN_SYMBOLS:
        return df.filter(col("symbol").isin(symbol_list))
    return join_lookup(df, symbols, ["symbol"], "left_semi")
