"""Test the command-line interface."""

from pathlib import Path

import pytest

from candlemill.catalog import QUERIES
from candlemill.cli import main
from candlemill.storage.warehouse import Warehouse, get_stored_grain
from candlemill.streaming.quotes import WeeklyBars
from tests.building import (
    NOON,
    append_file,
    bars,
    collect_column,
    day,
    make_response_entry,
    make_source_df,
    make_record,
    make_response,
    write_tables,
)


def test_warehouse_commands_end_to_end(spark, tmp_path, capsys):
    responses = [make_response(1, "A", [make_response_entry(day(2), "3.0")])]
    tables_dir = write_tables(
        tmp_path, ohlcv_raw=bars("A", [1.0, 2.0]), api_responses=responses
    )
    tickers_path = tmp_path / "symbols.yaml"
    tickers_path.write_text("tickers:\n- {symbol: A, sector: food}\n")
    root = str(tmp_path / "warehouse")

    def run_cli(*args):
        main([*args, "--warehouse", root])

    run_cli("import-raw", f"{tables_dir}/ohlcv_raw.parquet")
    run_cli(
        "daily",
        "--responses",
        f"{tables_dir}/api_responses.parquet",
        "--tickers",
        str(tickers_path),
    )
    for command in ("load-all", "compact", "refresh-facts", "refresh-ema-rsi", "test"):
        run_cli(command)

    assert get_stored_grain(spark, root) == "year"
    Warehouse(spark, root).create_views()
    assert collect_column(spark.table("raw_bars"), "close") == [1.0, 2.0, 3.0]
    assert collect_column(spark.table("facts"), "close") == [1.0, 2.0, 3.0]
    assert len(capsys.readouterr().out.splitlines()) == 3


@pytest.fixture
def dated(spark, tmp_path):
    """Return a warehouse, a CLI runner and input arguments for responses from two run dates."""
    responses = [
        make_response(
            n, "A", [make_response_entry(day(n), f"{n + 1}.0")], run_date=day(n)
        )
        for n in range(2)
    ]
    tickers = [{"symbol": "A", "sector": "food"}]
    tables_dir = write_tables(tmp_path, tickers=tickers, api_responses=responses)
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    input_args = [
        f"--responses={tables_dir}/api_responses.parquet",
        f"--tickers={tables_dir}/tickers.parquet",
    ]
    return (
        warehouse,
        lambda *args: main([*args, "--warehouse", warehouse.root]),
        input_args,
    )


def test_runs_individual_dates_and_stages(dated, capsys):
    warehouse, run_cli, input_args = dated
    run_cli("logged-run", str(day(0)), *input_args)
    assert collect_column(warehouse.facts.read(), "close") == [1.0]
    assert warehouse.run_log.read().count() == 1

    run_cli("daily", *input_args, f"--run-date={day(9)}", "--stop-after=load")
    assert warehouse.raw.read().count() == 1
    run_cli("daily", *input_args, f"--run-date={day(1)}", "--stop-after=load")
    for command in ("refresh-ema-rsi", "publish-facts", "superseded"):
        run_cli(command)
    assert collect_column(warehouse.facts.read(), "close") == [1.0, 2.0]
    superseded_paths = capsys.readouterr().out.split()
    assert [Path(path).parent.name for path in superseded_paths] == ["ema_rsi", "facts"]


def test_partition_grain_change_and_landed_file_retention(spark, dated, capsys):
    warehouse, run_cli, input_args = dated
    run_cli("daily", *input_args, "--stop-after=load")
    run_cli("compact", "--grain=day")
    assert get_stored_grain(spark, warehouse.root) == "day"
    assert collect_column(warehouse.raw.read(), "close") == [1.0, 2.0]

    run_cli("expire-landed", "--now=2026-01-06T12:00:30")
    assert collect_column(warehouse.landing.all_day_lines(), "close") == [2.0]
    assert "/landing/days/" in capsys.readouterr().out


def test_reseed_replaces_symbol_history(spark, tmp_path):
    responses = [
        make_response(1, "A", [make_response_entry(day(1), "3.0")], run_mode="backfill")
    ]
    tickers = [{"symbol": "A", "sector": "food"}]
    tables_dir = write_tables(tmp_path, tickers=tickers, api_responses=responses)
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    warehouse.raw.append(make_source_df(spark, "ohlcv_raw", bars("A", [1.0, 2.0])))

    input_args = [
        f"--responses={tables_dir}/api_responses.parquet",
        f"--tickers={tables_dir}/tickers.parquet",
    ]
    main(["reseed", f"--warehouse={warehouse.root}", *input_args])

    assert collect_column(warehouse.raw.read(), "close") == [3.0]


def test_stream_resumes_from_checkpoint(spark, tmp_path):
    tables_dir = str(tmp_path)
    root = str(tmp_path / "weeks")
    for index, row in enumerate(bars("A", [1.0, 2.0])):
        append_file(tmp_path, "fetched_bars", [make_record(index, NOON, row)])
        main(["stream", "weekly-bars", "--tables", tables_dir, "--root", root])

    (weekly_bar,) = WeeklyBars(spark, root).result().collect()
    assert (weekly_bar.open, weekly_bar.close, weekly_bar.bars) == (1.0, 2.0, 2)


def test_rejects_unknown_mode(capsys):
    with pytest.raises(SystemExit):
        main(
            ["daily", "--warehouse=w", "--responses=r", "--tickers=t", "--mode=weekly"]
        )
    assert "invalid choice: 'weekly'" in capsys.readouterr().err


def test_readme_documents_every_query():
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    assert [name for name in QUERIES if f"- `{name}`: " not in readme] == []
