"""Tests for maintenance jobs that modify stored tables in place."""

import pytest
from candlemill.operators.staging import stage_bars
from candlemill.plans.maintenance import (
    ReseedResult,
    compact,
    merge_corrections,
    reseed_symbols,
)
from candlemill.plans.refreshing import running_facts
from candlemill.sources.tables import read_table
from candlemill.storage.layout import Grain
from candlemill.storage.table import Table
from candlemill.storage.warehouse import Warehouse
from tests.building import bar, bars, collect_column, day, make_source_df
from tests.comparing import assert_same_rows


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path), Grain.MONTH)


def test_running_facts_are_written_without_repartitioning(spark, tmp_path, warehouse):
    rows = [row for i in range(40) for row in bars(f"S{i}", [1.0, 2.0])]
    table = warehouse.running_facts
    facts_df = running_facts(make_source_df(spark, "ohlcv_raw", rows))
    bucketed_df = table.layout.with_folders(facts_df)
    buckets = (
        bucketed_df.selectExpr("spark_partition_id()", table.layout.bucket)
        .distinct()
        .collect()
    )
    assert len(buckets) == len(dict(buckets))

    assert table.replace(facts_df, in_place=True).count() == 80
    assert len(list(tmp_path.glob("facts/*/month=*/bucket*/*.parquet"))) == len(buckets)


def test_merge_corrections_upserts_idempotently_and_preserves_sector(spark, warehouse):
    warehouse.staged.replace(make_source_df(spark, "ohlcv_raw", bars("A", [1.0, 2.0])))
    corrections_df = make_source_df(
        spark, "ohlcv_raw", bars("A", [1.0, 2.5, 3.0], sector="mining")
    )

    first_merge = merge_corrections(warehouse.staged, corrections_df)
    second_merge = merge_corrections(warehouse.staged, corrections_df)

    assert (first_merge.inserted_rows, first_merge.updated_rows) == (1, 1)
    assert (second_merge.inserted_rows, second_merge.updated_rows) == (0, 0)
    assert collect_column(warehouse.staged.read(), "close") == [1.0, 2.5, 3.0]
    assert collect_column(warehouse.staged.read(), "sector") == [
        "food",
        "food",
        "mining",
    ]


def test_reseed_symbols_is_atomic_and_idempotent(spark, warehouse, monkeypatch):
    existing_rows = [
        bar("A", day(-400), 1.0),
        bar("A", day(0), 2.0),
        bar("B", day(0), 3.0),
    ]
    warehouse.raw.append(make_source_df(spark, "ohlcv_raw", existing_rows))
    history_df = make_source_df(spark, "ohlcv_raw", bars("A", [7.0, 8.0, 9.0]))

    def fail_publish(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Table, "publish", fail_publish)
        reseed_symbols(warehouse.raw, history_df)
    assert collect_column(warehouse.raw.read(), "close") == [1.0, 2.0, 3.0]

    assert reseed_symbols(warehouse.raw, history_df) == ReseedResult(
        removed_rows=2, added_rows=3
    )
    assert reseed_symbols(warehouse.raw, history_df) == ReseedResult(
        removed_rows=3, added_rows=3
    )
    assert collect_column(warehouse.raw.read(), "close") == [7.0, 8.0, 9.0, 3.0]


def test_in_place_compaction_deduplicates_without_changing_staged_bars(
    spark, awkward, warehouse
):
    raw_df = read_table(spark, awkward, "ohlcv_raw")
    warehouse.raw.append(raw_df)
    compact(warehouse.raw.read(), warehouse.raw)
    assert warehouse.raw.read().count() == raw_df.distinct().count() < raw_df.count()
    assert_same_rows(stage_bars(warehouse.raw.read()), stage_bars(raw_df))
