"""Tests for landing and loading: first-write-wins semantics and idempotency."""

import json

import pytest
from candlemill.schemas import RAW_BARS
from candlemill.storage.layout import SYMBOL_BUCKETS
from candlemill.storage.warehouse import Warehouse
from tests.building import bar, bars, collect_column, day, make_source_df, landed


@pytest.fixture
def tickers(spark):
    return make_source_df(
        spark, "tickers", [{"symbol": symbol, "sector": "food"} for symbol in "AB"]
    )


def test_land_days_writes_json_lines_with_all_fields_and_never_overwrites(
    spark, tmp_path
):
    landing = Warehouse(spark, str(tmp_path)).landing
    landing.land_days(
        make_source_df(spark, "ohlcv_raw", [bar("Ä", day(0), 1.5, volume=None)])
    )
    rerun_df = landing.land_days(
        make_source_df(spark, "ohlcv_raw", [bar("Ä", day(0), 2.5)])
    )

    (file,) = tmp_path.glob("landing/days/*/year=2025-01-01/*.json")
    record = json.loads(file.read_text(encoding="utf-8"))
    assert record.pop("written_micros") > 0
    assert list(record) == RAW_BARS.names
    assert record == bar("Ä", str(day(0)), 1.5, volume=None)
    assert rerun_df.isEmpty()


def test_land_days_writes_no_json_files_for_empty_input(spark, tmp_path):
    Warehouse(spark, str(tmp_path)).landing.land_days(
        make_source_df(spark, "ohlcv_raw", [])
    )
    assert not list(tmp_path.rglob("*.json"))


def test_land_histories_overwrites_only_incoming_symbols(spark, tmp_path):
    landing = Warehouse(spark, str(tmp_path)).landing
    landing.land_histories(
        make_source_df(spark, "ohlcv_raw", bars("A", [1.0, 2.0]) + bars("B", [3.0]))
    )
    landing.land_histories(make_source_df(spark, "ohlcv_raw", bars("A", [9.0])))
    assert collect_column(landing.history_lines(), "close") == [9.0, 3.0]


def test_land_histories_uses_fixed_bucket_count_for_arbitrary_symbols(spark, tmp_path):
    symbols = ["A._COPYING_", "株" * 90, *(f"S{i}" for i in range(3000))]
    landing = Warehouse(spark, str(tmp_path)).landing
    landing.land_histories(
        make_source_df(
            spark, "ohlcv_raw", [bar(symbol, day(0), 1.0) for symbol in symbols]
        )
    )
    assert len(list(tmp_path.glob("landing/histories/*/*=*"))) == SYMBOL_BUCKETS

    updated_rows = [bar(symbol, day(1), 2.0) for symbol in symbols[:2]]
    landing.land_histories(make_source_df(spark, "ohlcv_raw", updated_rows))
    closes = sorted(landing.history_lines().select("symbol", "close").collect())
    assert closes == sorted(
        (symbol, 2.0 if symbol in symbols[:2] else 1.0) for symbol in symbols
    )
