"""The warehouse tables maintained by the batch jobs."""

from pyspark.sql import DataFrame, SparkSession

from candlemill.schemas import (
    EMA_RSI,
    FACT_TOTALS,
    FACTS,
    WARMUP_BARS,
    RAW_BARS,
    REJECTED_LINES,
    RUN_LOG,
    RUNNING_FACTS,
)
from candlemill.storage.folding import CompactingTable
from candlemill.storage.landing import LandingZone
from candlemill.storage.layout import (
    UNSHUFFLED_YEAR_LAYOUT,
    Grain,
    bar_layout,
    layout_by_date_and_symbol,
    get_session_grain,
)
from candlemill.storage.table import Table


class Warehouse:
    """The tables under one root folder.

    ``grain`` defaults to the stored raw table's grain, or the session's if there is no such table.
    ``landed_files`` and ``raw_bars`` attach an existing landing folder and raw table as read-only
    inputs. New data is stored under ``root``.

    Attributes:
        landing: Fetched bars as JSON lines.
        raw: All loaded bars, possibly with duplicates per symbol and day.
        refused_lines: Landed lines that failed validation against the raw table's schema.
        staged: One updatable bar per symbol and day, for teams that merge corrections.
        ema_rsi: The exponential moving averages and RSI for each bar.
        facts: Prices, returns and all indicators, one row per symbol and day, partitioned by year.
        running_facts: The same table for teams that refresh it incrementally. It is partitioned
            by date and symbol and includes the state columns needed to resume the indicators.
        lead_ins: Warm-up data from each symbol's older bars, for dated runs to compute recent ones.
        settled_totals: The fact count and latest fact for those older bars, per symbol.
        run_log: What each dated run landed, loaded and published for every listed symbol.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        grain: Grain | None = None,
        landed_files: DataFrame | None = None,
        raw_bars: DataFrame | None = None,
    ):
        grain = grain or get_stored_grain(spark, root)
        self.root = root
        self.landing = LandingZone(spark, f"{root}/landing", grain, landed_files)
        self.raw = Table(
            spark, f"{root}/raw_bars", RAW_BARS, bar_layout(grain), inherited=raw_bars
        )
        self.refused_lines = Table(spark, f"{root}/refused_lines", REJECTED_LINES)
        self.staged = Table(spark, f"{root}/staged_bars", RAW_BARS, bar_layout(grain))
        self.ema_rsi = Table(spark, f"{root}/ema_rsi", EMA_RSI)
        self.facts = Table(spark, f"{root}/facts", FACTS, UNSHUFFLED_YEAR_LAYOUT)
        self.running_facts = CompactingTable(
            spark, f"{root}/facts", RUNNING_FACTS, layout_by_date_and_symbol(grain)
        )
        self.lead_ins = Table(spark, f"{root}/lead_ins", WARMUP_BARS)
        self.settled_totals = Table(spark, f"{root}/settled_totals", FACT_TOTALS)
        self.run_log = Table(spark, f"{root}/run_log", RUN_LOG)

    def create_views(self) -> None:
        """Register table snapshots as the temp views ``raw_bars``, ``ema_rsi`` and ``facts``.

        Partitioned tables also expose a ``day``, ``month`` or ``year`` column with the period's
        start date. Filtering on it, or on a single ``trading_date``, enables partition pruning.
        """
        tables = {"raw_bars": self.raw, "ema_rsi": self.ema_rsi, "facts": self.facts}
        for name, table in tables.items():
            df, layout = table.scan()
            if layout.grain:
                # Always true, but lets the optimizer infer a partition filter from a date filter.
                df = df.filter(f"{layout.grain} = {layout.folders[layout.grain]}")
            df.drop("version", layout.bucket).createOrReplaceTempView(name)


def get_stored_grain(spark: SparkSession, root: str) -> Grain:
    """Return the grain of a warehouse's raw table, or the session's if the table is empty."""
    raw = Table(
        spark, f"{root}/raw_bars", RAW_BARS, bar_layout(get_session_grain(spark))
    )
    return raw.scan()[1].grain
