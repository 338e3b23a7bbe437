"""Continuous ingestion of landed files and API responses."""

from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import IntegerType, StructType

from candlemill.functions.dates import collect_distinct_dates
from candlemill.operators.overlap import stored_days, without_days
from candlemill.operators.picking import min_row_per_key
from candlemill.runtime import materialize, ensure_min_partitions
from candlemill.schemas import BAR_KEY, FETCHED_AT, RAW_BARS, RESPONSES, required
from candlemill.sources.landed import (
    filter_valid_lines,
    filter_day_files,
    validate_lines,
    refused_lines,
)
from candlemill.sources.responses import RESPONSE_ORDER, parse_and_report, response_bars
from candlemill.sources.tables import read_table
from candlemill.sources.tickers import with_sector
from candlemill.storage.folding import CompactingTable
from candlemill.storage.layout import DEFAULT_GRAIN, Grain, bar_layout
from candlemill.storage.versions import Version
from candlemill.storage.warehouse import Warehouse
from candlemill.streaming.job import LABEL_PREFIX, StreamJob, upsert_by_precedence

FIRST_BARS = StructType(
    [
        *RAW_BARS,
        RESPONSES["response_id"],
        FETCHED_AT,
        required(
            "entry_no", IntegerType(), "Position of the entry in its response, from 1"
        ),
    ]
)
FAILURES = StructType([RESPONSES["response_id"]])


class DayFileLoader(StreamJob):
    """Appends the lines of each daily file to the raw table exactly once, as the files land.

    Days already written by batch loads are skipped. Days written by the stream itself are not,
    since the result would then depend on which files happen to share a micro-batch.
    """

    name = "day-files"
    source = "landed_files"

    def __init__(self, warehouse: Warehouse):
        super().__init__(f"{warehouse.root}/day_file_loader")
        self.raw = warehouse.raw
        self.refused = warehouse.refused_lines

    @classmethod
    def over(
        cls, spark: SparkSession, folder: str, root: str, grain: Grain = DEFAULT_GRAIN
    ) -> Self:
        """Create a loader for a warehouse at ``root``, seeding its raw table from ``ohlcv_raw``."""
        return cls(
            Warehouse(
                spark, root, grain, raw_bars=read_table(spark, folder, "ohlcv_raw")
            )
        )

    def absorb(self, batch: DataFrame, label: str) -> None:
        if self.raw.versions.has(label):
            return
        validated = materialize(
            validate_lines(filter_day_files(ensure_min_partitions(batch)))
        )
        if not self.refused.versions.has(label):
            self.refused.append(refused_lines(validated), label)
        valid_lines = filter_valid_lines(validated)
        existing = self.raw.read_dates(
            collect_distinct_dates(valid_lines), ignoring=self._own_versions()
        )
        self.raw.append(
            without_days(valid_lines, materialize(stored_days(existing, valid_lines))),
            label,
        )

    def result(self) -> DataFrame:
        """Return the rows appended by the stream."""
        return self.raw.written_by(*self._own_versions())

    def _own_versions(self) -> list[Version]:
        versions = self.raw.versions.published()
        return [
            version for version in versions if version.label.startswith(LABEL_PREFIX)
        ]


class ResponseIngester(StreamJob):
    """Keeps the earliest fetched version of each bar for the symbols in ``tickers``.

    Precedence follows fetch time, so a late-arriving response can replace a stored bar.
    """

    name = "responses"
    source = "api_responses"
    static_tables = ("tickers",)

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        tickers: DataFrame,
        grain: Grain = DEFAULT_GRAIN,
    ):
        super().__init__(root)
        self.tickers = tickers
        self.bars = CompactingTable(
            spark, f"{root}/bars", FIRST_BARS, bar_layout(grain)
        )
        self.failures = CompactingTable(spark, f"{root}/failures", FAILURES)

    def absorb(self, batch: DataFrame, label: str) -> None:
        parsed = parse_and_report(batch)
        self.failures.append(parsed.filter("failed"))
        bars = _keep_first_fetched(response_bars(parsed))
        upsert_by_precedence(
            self.bars, with_sector(bars, self.tickers), _keep_first_fetched
        )

    def result(self) -> DataFrame:
        return self.bars.read().select(*RAW_BARS.names, "response_id")

    def failed_responses(self) -> int:
        """Count the failed responses so far. Duplicates and replays are counted once."""
        return self.failures.read().distinct().count()


def _keep_first_fetched(bars: DataFrame) -> DataFrame:
    return min_row_per_key(bars, BAR_KEY, [*RESPONSE_ORDER, "entry_no"])
