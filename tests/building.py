"""Test data builders. All symbols, prices and responses are synthetic."""

import json
from collections.abc import Iterable, Sequence
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from candlemill.operators.returns import with_returns
from candlemill.operators.staging import stage_bars
from candlemill.sources.tables import SOURCE_SCHEMAS

MONDAY = date(2025, 1, 6)
NOON = datetime(2025, 1, 6, 12, tzinfo=UTC)


def day(offset: int) -> date:
    return MONDAY + timedelta(days=offset)


def bar(
    symbol: str, trading_date: date, close: float | None = 10.0, **overrides: object
) -> dict:
    """Build a raw row whose OHLC prices all equal ``close`` unless overridden."""
    prices = dict.fromkeys(["open", "high", "low", "close"], close)
    row = {"symbol": symbol, "trading_date": trading_date, **prices, "volume": 100}
    return row | {"sector": "food"} | overrides


def bars(
    symbol: str, closes: Iterable[float | None], first: int = 0, **overrides: object
) -> list:
    """Build raw rows for consecutive days, starting at day offset ``first``."""
    indexed_closes = enumerate(closes, first)
    return [
        bar(symbol, day(offset), close, **overrides) for offset, close in indexed_closes
    ]


def make_record(record_id: int, fetched_at: datetime, row: dict) -> dict:
    """Build a fetched record from a raw row."""
    return {"record_id": record_id, "fetched_at": fetched_at, **row}


def make_corporate_action(
    action_id: int,
    symbol: str,
    effective_date: date,
    split_factor: float | None = None,
    dividend: float | None = None,
    recorded_at: datetime = NOON,
) -> dict:
    """Build a corporate action row for a split, a dividend or both."""
    return {
        "action_id": action_id,
        "recorded_at": recorded_at,
        "symbol": symbol,
        "effective_date": effective_date,
        "split_factor": split_factor,
        "dividend": dividend,
    }


def make_response_entry(
    trading_date: date | str, close: object = "10.0", **overrides: object
) -> dict:
    """Build an API response entry with numeric fields encoded as strings."""
    prices = {"open": "10.0", "high": "11.0", "low": "9.0", "close": close}
    return {"datetime": str(trading_date), **prices, "volume": "100"} | overrides


def make_response(
    response_id: int, symbol: str, entries: Sequence = (), **overrides: object
) -> dict:
    """Build a successful incremental response. Higher IDs get later fetch times."""
    return {
        "response_id": response_id,
        "symbol": symbol,
        "run_mode": "incremental",
        "run_date": MONDAY,
        "attempt": 1,
        "fetched_at": NOON + timedelta(minutes=response_id),
        "http_status": 200,
        "body": json.dumps({"values": list(entries), "status": "ok"}),
    } | overrides


def to_json_line(row: dict) -> str:
    return json.dumps(row, default=str)


def landed(path: str, *lines: dict | str, written_at: datetime = NOON) -> dict:
    """Build a landed file from raw rows or literal lines."""
    content = "".join(
        f"{line if isinstance(line, str) else to_json_line(line)}\n" for line in lines
    )
    return {"path": path, "written_at": written_at, "content": content}


def make_arrow_table(name: str, rows: Sequence[dict]) -> pa.Table:
    return pa.Table.from_pylist(
        list(rows), to_arrow_schema(SOURCE_SCHEMAS[name].toNullable())
    )


def make_source_df(spark: SparkSession, name: str, rows: Sequence[dict]) -> DataFrame:
    """Create a DataFrame with the schema of the named source table."""
    return spark.createDataFrame(make_arrow_table(name, rows))


def make_returns_df(spark: SparkSession, rows: Sequence[dict]) -> DataFrame:
    return with_returns(stage_bars(make_source_df(spark, "ohlcv_raw", rows)))


def collect_column(rows: DataFrame, name: str) -> list:
    """Collect the values of one column, ordered by symbol and date."""
    return [row[name] for row in rows.orderBy("symbol", "trading_date").collect()]


def write_tables(folder: Path, **rows: Sequence[dict]) -> str:
    """Write all source tables to ``folder`` and return its path. Omitted tables are empty."""
    for name in SOURCE_SCHEMAS:
        append_file(folder, name, rows.get(name, []))
    return str(folder)


def append_file(folder: Path, name: str, rows: Sequence[dict]) -> None:
    """Append a Parquet part file to a source table."""
    table_dir = folder / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(name, rows),
        table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet",
    )


def corrupt_files(files: Iterable[Path]) -> None:
    """Corrupt files so that any job that reads one of them fails."""
    files = list(files)
    assert files
    for file in files:
        file.write_bytes(b"?" * file.stat().st_size)
