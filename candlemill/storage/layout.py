"""Table layouts: how rows are partitioned into folders and sorted within files."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from enum import StrEnum
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, spark_partition_id


class Grain(StrEnum):
    """The granularity of date partitions. Each value is also the partition column's name."""

    DAY = "day"
    MONTH = "month"
    YEAR = "year"

    def first_day(self, date: str) -> str:
        """Return SQL that truncates the SQL expression ``date`` to the start of its period."""
        return date if self is Grain.DAY else f"trunc({date}, '{self}')"


DEFAULT_GRAIN = Grain.YEAR
GRAIN_SETTING = "spark.candlemill.grain"
SYMBOL_BUCKETS = 16

_BUCKET_PREFIX = "bucket_of_"
_WRITERS_PER_PERIOD = 8
_BAR_SORT_ORDER = ("symbol", "trading_date")


@dataclass(frozen=True)
class Layout:
    """Partitioning by ``date`` at a ``grain`` and by symbol hash, with files sorted by ``order``.

    ``date`` is a column name or SQL expression. If ``grain`` or ``buckets`` is unset, that
    partition level is omitted.
    """

    order: Sequence[str] = ()
    grain: Grain | None = None
    date: str = "trading_date"
    buckets: int = 0

    @property
    def bucket(self) -> str:
        """The SQL expression for a row's bucket. Requires the partition columns."""
        return f"{_BUCKET_PREFIX}{self.buckets}" if self.buckets else "0"

    @property
    def folders(self) -> dict[str, str]:
        """A mapping from partition column name to its SQL expression."""
        period = (
            {self.grain.value: self.grain.first_day(self.date)} if self.grain else {}
        )
        bucket = (
            {self.bucket: f"pmod(hash(symbol), {self.buckets})"} if self.buckets else {}
        )
        return period | bucket

    @property
    def path(self) -> str:
        """The SQL expression for a row's partition path. Requires the partition columns."""
        segments = "".join(
            f", concat('{name}=', string({name}))" for name in self.folders
        )
        return f"concat_ws('/'{segments})"

    def as_stored(self, columns: Sequence[str]) -> Self:
        """Return a copy with the grain and bucket count inferred from scanned partition columns."""
        suffixes = (name.removeprefix(_BUCKET_PREFIX) for name in columns)
        return replace(
            self,
            grain=next((grain for grain in Grain if grain in columns), None),
            buckets=next((int(suffix) for suffix in suffixes if suffix.isdigit()), 0),
        )

    def with_folders(self, df: DataFrame) -> DataFrame:
        """Add the partition columns to ``df``."""
        return df.selectExpr(
            "*", *(f"{sql} AS {name}" for name, sql in self.folders.items())
        )

    def partition(self) -> Column:
        """Return a row's partition path, built from its partition columns."""
        return expr(self.path)

    def partitions_of(self, df: DataFrame) -> list[str]:
        """Collect the partition paths for ``df``: at most one per calendar day and bucket."""
        paths = self.with_folders(df).select(self.partition()).distinct()
        return sorted(path for (path,) in paths.collect())

    def arrange(self, df: DataFrame) -> DataFrame:
        """Add the partition columns, then shuffle and sort ``df`` for writing."""
        if not self.folders:
            return df
        shuffled = self._shuffle(self.with_folders(df))
        return shuffled.sortWithinPartitions(*self.folders, *self.order)

    def _shuffle(self, df: DataFrame) -> DataFrame:
        """Rebalance each period by bucket or, without buckets, by a salt from the partition ID.

        The salt distributes even exact duplicates. Adaptive query execution then splits large
        partitions and coalesces small ones, so a skewed date or symbol causes no stragglers.
        """
        salt = (
            self.bucket
            if self.buckets
            else f"spark_partition_id() % {_WRITERS_PER_PERIOD}"
        )
        salted = df.selectExpr("*", f"{salt} AS share")
        return salted.hint("rebalance", *self.folders, "share").drop("share")


class ClusteredLayout(Layout):
    """A layout in which each file holds its own range of ``order``, enabling data skipping."""

    def _shuffle(self, df: DataFrame) -> DataFrame:
        """Repartition by range, using the partition ID as a tiebreaker to split duplicates."""
        tagged = df.withColumn("task", spark_partition_id())
        return tagged.repartitionByRange(*self.folders, *self.order, "task").drop(
            "task"
        )


class UnshuffledLayout(Layout):
    """A layout that writes without a shuffle, for tables with few partition folders."""

    def _shuffle(self, df: DataFrame) -> DataFrame:
        return df


def get_session_grain(spark: SparkSession) -> Grain:
    """Return the grain for new tables from the session config, or the default if unset."""
    return Grain(spark.conf.get(GRAIN_SETTING, DEFAULT_GRAIN.value))


def by_date(
    grain: Grain, date: str = "trading_date", order: Sequence[str] = _BAR_SORT_ORDER
) -> Layout:
    """Return a layout partitioned by ``date`` truncated to ``grain``."""
    return Layout(order, grain, date)


def layout_by_symbol(
    order: Sequence[str] = ("symbol",), buckets: int = SYMBOL_BUCKETS
) -> Layout:
    """Return a layout that hashes symbols into a fixed number of partitions."""
    return Layout(order, buckets=buckets)


def layout_by_date_and_symbol(grain: Grain, buckets: int = SYMBOL_BUCKETS) -> Layout:
    """Return a date layout bucketed by symbol, so restating a symbol rewrites only its bucket."""
    return Layout(_BAR_SORT_ORDER, grain, buckets=buckets)


def bar_layout(grain: Grain) -> Layout:
    """Return the bar table layout: partitioned by trading date, clustered by symbol and sector."""
    return ClusteredLayout(("symbol", "sector", "trading_date"), grain)


# For tables written in full by the tasks that computed them, with no extra shuffle.
UNSHUFFLED_YEAR_LAYOUT = UnshuffledLayout(("trading_date",), Grain.YEAR)
