"""Test that the daily job restarts safely and does not publish invalid facts."""

import pytest
from candlemill.plans.daily_run import Stage, run_daily
from candlemill.storage.table import Table
from candlemill.storage.warehouse import Warehouse
from tests.building import (
    bars,
    collect_column,
    day,
    make_response_entry,
    make_source_df,
    make_response,
)


@pytest.fixture
def warehouse(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    warehouse.raw.append(make_source_df(spark, "ohlcv_raw", bars("A", [1.0, 2.0])))
    return warehouse


@pytest.fixture
def inputs(spark):
    responses = [
        make_response(
            1,
            "A",
            [make_response_entry(day(2), "3.0"), make_response_entry(day(1), "9.0")],
        )
    ]
    tickers = [{"symbol": "A", "sector": "food"}]
    return make_source_df(spark, "api_responses", responses), make_source_df(
        spark, "tickers", tickers
    )


def test_crash_before_each_commit_causes_no_data_loss_or_duplicates(
    warehouse, inputs, monkeypatch
):
    original_publish = Table.publish
    crashed_tables = set()

    def crash_once_per_table(table, version):
        if table not in crashed_tables:
            crashed_tables.add(table)
            raise InterruptedError
        return original_publish(table, version)

    monkeypatch.setattr(Table, "publish", crash_once_per_table)
    for _ in Stage:
        with pytest.raises(InterruptedError):
            run_daily(warehouse, *inputs)
    run_daily(warehouse, *inputs)

    assert collect_column(warehouse.landing.days.read(), "close") == [9.0, 3.0]
    assert collect_column(warehouse.raw.read(), "close") == [1.0, 2.0, 3.0]
    assert collect_column(warehouse.facts.read(), "daily_return") == [None, 1.0, 0.5]
    assert warehouse.ema_rsi.read().count() == 3


def test_restart_publishes_previously_staged_facts(warehouse, inputs, tmp_path):
    run_daily(warehouse, *inputs, run_id="monday", stop_after=Stage.INDICATORS)
    assert warehouse.facts.read().isEmpty()

    run_daily(warehouse, *inputs, run_id="monday")
    assert collect_column(warehouse.facts.read(), "close") == [1.0, 2.0, 3.0]
    assert len(list(tmp_path.glob("facts/*"))) == 1


def test_restart_rebuilds_staged_facts_when_raw_table_changes(spark, warehouse, inputs):
    run_daily(warehouse, *inputs, run_id="monday", stop_after=Stage.INDICATORS)
    warehouse.raw.append(make_source_df(spark, "ohlcv_raw", bars("B", [4.0])))

    run_daily(warehouse, *inputs, run_id="monday")
    assert collect_column(warehouse.facts.read(), "close") == [1.0, 2.0, 3.0, 4.0]
    assert warehouse.ema_rsi.read().count() == 4


def test_rejects_unknown_mode_before_writing(warehouse, inputs):
    with pytest.raises(ValueError, match="weekly"):
        run_daily(warehouse, *inputs, mode="weekly")
    assert warehouse.landing.days.is_new()
