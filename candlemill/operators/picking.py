"""Per-key row selection and deduplication.

Each task reduces its rows map-side before the shuffle, so even a heavily skewed key shuffles only
the candidate rows from each partition.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr


def min_row_per_key(
    df: DataFrame, key_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the minimum row per key by ``order_cols`` (nulls first), then by the other columns."""
    return _select_row_per_key(df, key_cols, order_cols, F.min)


def max_row_per_key(
    df: DataFrame, key_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the maximum row per key by ``order_cols``, then by the other columns."""
    return _select_row_per_key(df, key_cols, order_cols, F.max)


def min_rows_with_ties(
    df: DataFrame, key_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the minimum rows per key by ``order_cols``, including ties.

    Spark plans the rank filter as a window group limit both before and after the shuffle.
    """
    rank = F.rank().over(Window.partitionBy(*key_cols).orderBy(*order_cols))
    return df.withColumn("place", rank).filter("place = 1").drop("place")


def _select_row_per_key(
    df: DataFrame,
    key_cols: Sequence[str],
    order_cols: Sequence[str],
    agg_fn: Callable[[Column], Column],
) -> DataFrame:
    other_cols = [name for name in df.columns if name not in (*key_cols, *order_cols)]
    row_struct = expr(f"struct({', '.join([*order_cols, *other_cols])})")
    deduplicated = df.groupBy(*key_cols).agg(agg_fn(row_struct).alias("picked"))
    return deduplicated.selectExpr(
        [name if name in key_cols else f"picked.{name}" for name in df.columns]
    )
