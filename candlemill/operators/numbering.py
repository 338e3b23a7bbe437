"""Exact row numbers within groups that are too large for one task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    monotonically_increasing_id,
    spark_partition_id,
)

from candlemill.operators.joining import broadcast_if_small, join_lookup
from candlemill.runtime import materialize


def number_rows(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Add each row's zero-based ``position`` within its group and the ``group_size``.

    A window function would process each group in one task. This range-partitions and sorts the rows
    instead, then derives offsets from per-partition counts. ``order_cols`` must break all ties.
    """
    sort_cols = [*group_cols, *order_cols]
    # Range boundaries are sampled, so materialize to give both consumers the same partitioning.
    partitioned = materialize(
        df.repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
        .withColumns(
            {"slice": spark_partition_id(), "serial": monotonically_increasing_id()}
        )
    )
    partition_stats = partitioned.groupBy(*group_cols, "slice").agg(
        count("*").alias("slice_size"), F.max("serial").alias("last_serial")
    )
    group_window = Window.partitionBy(*group_cols)
    last_position = F.sum("slice_size").over(group_window.orderBy("slice")) - 1
    offsets = partition_stats.select(
        *group_cols,
        "slice",
        (last_position - col("last_serial")).alias("offset"),
        F.sum("slice_size").over(group_window).alias("group_size"),
    )
    position = (col("serial") + col("offset")).alias("position")
    with_offsets = partitioned.join(
        broadcast_if_small(materialize(offsets)), [*group_cols, "slice"]
    )
    return with_offsets.select(*df.columns, position, "group_size")


def rank_rows(
    df: DataFrame, group_cols: Sequence[str], value_col: str, tiebreak_col: str
) -> DataFrame:
    """Add each row's one-based ``rank`` by ``value_col`` within its group and the ``group_size``.

    Ties share the lowest rank. ``tiebreak_col`` distributes tied rows across partitions.
    """
    numbered = number_rows(df, group_cols, [value_col, tiebreak_col])
    key_cols = [*group_cols, value_col]
    value_stats = numbered.groupBy(key_cols).agg(
        F.min("position").alias("first"), count("*").alias("tied")
    )
    ties = materialize(value_stats.filter("tied > 1").drop("tied"))
    rank = (coalesce("first", "position") + 1).alias("rank")
    return join_lookup(numbered, ties, key_cols, "left").select(
        *df.columns, "group_size", rank
    )
