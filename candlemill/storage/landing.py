"""The landing zone, which stores every fetched bar as a JSON line before it is loaded.

A day file holds one symbol's lines for one day and is immutable. A history file holds a symbol's
full backfill and is replaced by the next backfill. Both are addressed by logical path. One physical
file per path would cost more to list than to read, so day files written here are packed by date and
history files by symbol hash. Each line records the write time of its logical file.
"""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    current_timestamp,
    expr,
    timestamp_micros,
    unix_micros,
)
from pyspark.sql.types import LongType, StructType

from candlemill.functions.dates import collect_distinct_dates
from candlemill.runtime import materialize, ensure_min_partitions
from candlemill.schemas import BAR_KEY, LANDED_FILES, RAW_BARS, required
from candlemill.sources.landed import (
    filter_day_files,
    filter_day_files_by_date,
    day_path,
    filter_history_files,
    history_path,
    validate_lines,
)
from candlemill.storage.layout import DEFAULT_GRAIN, Grain, by_date, layout_by_symbol
from candlemill.storage.table import Table

LANDED_BARS = StructType(
    [
        *RAW_BARS,
        required("written_micros", LongType(), "When the file was written, since 1970"),
    ]
)


class LandingZone:
    """The files landed under ``root``, plus any landed by an external writer.

    ``inherited`` lists the read-only external files, one row per file with its path and content.
    Lines are returned in the ``validate_lines`` format: typed, or with a rejection ``reason``. A
    file's write time is its bars' ``fetched_at``, if present. Where a method accepts ``dates``,
    callers can pass the input's trading dates if they are already known.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        grain: Grain = DEFAULT_GRAIN,
        inherited: DataFrame | None = None,
    ):
        self.days = Table(spark, f"{root}/days", LANDED_BARS, by_date(grain), "json")
        self.histories = Table(
            spark, f"{root}/histories", LANDED_BARS, layout_by_symbol(BAR_KEY), "json"
        )
        self.whole_files = Table(
            spark, f"{root}/whole_files", LANDED_FILES, inherited=inherited
        )

    def land_days(
        self, bars: DataFrame, dates: Collection[str] | None = None, label: str = ""
    ) -> DataFrame:
        """Write bars that have no day file yet and return the new lines with their paths."""
        whole_files, packed_lines = self._days_around(bars, dates)
        existing_paths = whole_files.select("path").union(
            packed_lines.select("path").distinct()
        )
        new_bars = (
            _with_written_micros(bars)
            .select(day_path(), "*")
            .join(existing_paths, "path", "left_anti")
        )
        return self.days.append(new_bars, label).select(day_path(), *RAW_BARS.names)

    def land_histories(self, bars: DataFrame) -> DataFrame:
        """Create or replace the history file of each symbol in ``bars`` and return the lines.

        Readers use each symbol's latest history, so other symbols' files need no rewrite.
        """
        return _mark_as_valid(
            self.histories.append(_with_written_micros(bars)).select(
                history_path(), "*"
            )
        )

    def day_lines(
        self, bar_keys: DataFrame, dates: Collection[str] | None = None
    ) -> DataFrame:
        """Return the day file lines for the given symbols and trading dates."""
        paths = bar_keys.select(BAR_KEY).distinct().select(day_path())
        candidates = self._days_around(bar_keys, dates)
        return _union_lines(*(df.join(paths, "path", "left_semi") for df in candidates))

    def all_day_lines(self) -> DataFrame:
        """Return the lines of all day files."""
        return _union_lines(
            filter_day_files(ensure_min_partitions(self.whole_files.read())),
            self._packed_days(),
        )

    def history_lines(self) -> DataFrame:
        """Return the lines of all history files."""
        return _union_lines(
            filter_history_files(ensure_min_partitions(self._current_whole_files())),
            self._packed_histories(),
        )

    def listing(self) -> DataFrame:
        """List each file's ``path`` and ``written_at``, even if empty, malformed or unexpected."""
        packed_lines = self._packed_days().union(self._packed_histories())
        packed_files = packed_lines.select(
            "path", timestamp_micros("written_micros")
        ).distinct()
        return (
            self._current_whole_files().select("path", "written_at").union(packed_files)
        )

    def expire(self, cutoff: Column) -> None:
        """Drop files written at or before ``cutoff``, and all overwritten histories.

        Obsolete folders written by this instance are deleted; older ones are reported by
        ``list_superseded_folders``. An external writer's files are left untouched.
        """
        # Expire whole files first so that an overwritten history can never become visible again.
        if self.whole_files.inherited is None:
            retained = self._current_whole_files().filter(col("written_at") > cutoff)
            if retained.count() < self.whole_files.read().count():
                self.whole_files.replace(retained)

        is_retained = col("written_micros") > unix_micros(cutoff)
        retained = self._packed_histories().filter(is_retained)
        if retained.count() < self.histories.read().count():
            self.histories.replace(retained)
        expired_dates = materialize(
            self.days.read().filter(~is_retained).select("trading_date").distinct()
        )
        if not expired_dates.isEmpty():
            self.days.rewrite(expired_dates, lambda df: df.filter(is_retained))
        for table in (self.whole_files, self.histories, self.days):
            table.versions.remove_own(table.versions.superseded())

    def _packed_days(self) -> DataFrame:
        return self.days.read().select(day_path(), "*")

    def _packed_histories(self) -> DataFrame:
        lines, _ = self.histories.scan()
        versioned = lines.withColumn(
            "number", expr("bigint(substring_index(version, '.', 1))")
        )
        latest_versions = versioned.groupBy("symbol").agg(
            F.max("number").alias("number")
        )
        current = versioned.join(latest_versions, latest_versions.columns, "left_semi")
        return current.select(history_path(), *LANDED_BARS.names)

    def _current_whole_files(self) -> DataFrame:
        overwritten_paths = self.histories.read().select(history_path()).distinct()
        return self.whole_files.read().join(overwritten_paths, "path", "left_anti")

    def _days_around(
        self, df: DataFrame, dates: Collection[str] | None
    ) -> tuple[DataFrame, DataFrame]:
        """Return the whole day files and packed lines for all symbols on the dates in ``df``."""
        dates = collect_distinct_dates(df) if dates is None else dates
        packed_lines = self.days.read_dates(dates).select(day_path(), "*")
        return filter_day_files_by_date(self.whole_files.read(), dates), packed_lines


def _with_written_micros(bars: DataFrame) -> DataFrame:
    written_at = (
        col("fetched_at") if "fetched_at" in bars.columns else current_timestamp()
    )
    return bars.withColumn("written_micros", unix_micros(written_at))


def _union_lines(whole_files: DataFrame, packed_lines: DataFrame) -> DataFrame:
    return validate_lines(whole_files).unionByName(
        _mark_as_valid(packed_lines), allowMissingColumns=True
    )


def _mark_as_valid(packed_lines: DataFrame) -> DataFrame:
    """Add a null rejection ``reason``; the schema was already enforced on write."""
    return packed_lines.selectExpr("path", *RAW_BARS.names, "string(NULL) AS reason")
