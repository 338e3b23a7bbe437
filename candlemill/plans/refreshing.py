"""Incremental refresh of the fact table.

A late-arriving bar changes all later indicators for its symbol, so those rows are restated along
with the new ones. The table is partitioned by date and symbol hash, so history in other buckets is
not rewritten, and full history is read only for symbols that cannot be resumed.
"""

import math

from pyspark.sql import DataFrame

from candlemill.operators.joining import filter_by_symbols
from candlemill.operators.quality import MART_TESTS
from candlemill.operators.restating import (
    get_warmup_start_dates,
    restate_indicators,
    with_running_indicators,
)
from candlemill.operators.staging import stage_bars
from candlemill.runtime import materialize, estimate_partition_count
from candlemill.schemas import BAR_KEY, FACTS, RAW_BARS
from candlemill.storage.layout import SYMBOL_BUCKETS
from candlemill.storage.table import Table
from candlemill.storage.versions import WriteMode
from candlemill.storage.warehouse import Warehouse

# Each refresh is labelled with its high-water mark: the latest raw table version it includes.
_RAW_VERSION_LABEL_PREFIX = "up-to-raw-"


def running_facts(raw: DataFrame) -> DataFrame:
    """Build facts from the full raw table, including the state columns for incremental refreshes.

    Partitions and buckets use the same hash. With a partition count that is a multiple of the
    bucket count, each task holds rows from a single bucket and can write without another shuffle.
    """
    min_partitions = max(
        estimate_partition_count(raw), raw.sparkSession.sparkContext.defaultParallelism
    )
    return with_running_indicators(
        _stage_without_id(raw),
        SYMBOL_BUCKETS * math.ceil(min_partitions / SYMBOL_BUCKETS),
    )


def append_new_facts(facts: Table, bars: DataFrame) -> DataFrame:
    """Insert the bars missing from a running facts table. Existing bars are never corrected.

    ``bars`` must have at most one row per symbol and day. Returns the merged facts, with ``is_new``
    false for rows that were only restated.
    """
    recent_facts = facts.read_onward(get_warmup_start_dates(bars))
    new_bars = bars.selectExpr(RAW_BARS.names).join(recent_facts, BAR_KEY, "left_anti")
    return _merge(facts, new_bars, recent_facts).selectExpr(
        *FACTS.names, "is_changed AS is_new"
    )


def refresh_facts(warehouse: Warehouse) -> None:
    """Refresh the facts from the rows loaded since the last call, matching a full rebuild.

    Falls back to a full rebuild on the first call, after raw rows were replaced, or after another
    job wrote to the fact table.
    """
    raw = warehouse.raw
    facts = warehouse.running_facts
    label = f"{_RAW_VERSION_LABEL_PREFIX}{raw.versions.last_number()}"
    last_label = facts.versions.last_label()
    if last_label == label:
        return
    if last_label.startswith(_RAW_VERSION_LABEL_PREFIX):
        watermark = int(last_label.removeprefix(_RAW_VERSION_LABEL_PREFIX))
        new_versions = [
            version
            for version in raw.versions.published()
            if version.number > watermark
        ]
        if all(version.effect is WriteMode.APPEND for version in new_versions):
            _merge_loaded_rows(facts, raw.written_by(*new_versions), label)
            return
    facts.replace(running_facts(raw.read()), label, MART_TESTS.require, in_place=True)


def _merge_loaded_rows(facts: Table, loaded: DataFrame, label: str) -> None:
    """Deduplicate loaded rows against published rows with the same key, and merge the changes."""
    recent_facts = facts.read_onward(get_warmup_start_dates(loaded))
    loaded_keys = loaded.select(BAR_KEY).distinct()
    published = recent_facts.selectExpr(RAW_BARS.names).join(
        loaded_keys, BAR_KEY, "left_semi"
    )
    _merge(
        facts,
        _stage_without_id(loaded.unionByName(published)).subtract(published),
        recent_facts,
        label,
    )


def _merge(
    facts: Table, changes: DataFrame, recent_facts: DataFrame, label: str = ""
) -> DataFrame:
    def read_histories(symbols: DataFrame) -> DataFrame:
        return filter_by_symbols(facts.read(), symbols)

    merged = materialize(
        restate_indicators(materialize(changes), recent_facts, read_histories)
    )
    # Duplicate keys always share a partition, so only the rewritten partitions need validating.
    facts.upsert(merged, BAR_KEY, label, MART_TESTS.require)
    return merged


def _stage_without_id(raw: DataFrame) -> DataFrame:
    return stage_bars(raw).drop("ohlcv_id")
