"""Command-line interface for warehouse jobs, streaming jobs and built-in queries."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from candlemill.catalog import QUERIES, STREAMS
from candlemill.folders import Folder
from candlemill.operators.mart import Layers
from candlemill.operators.quality import MART_TESTS, STAGING_TESTS
from candlemill.operators.staging import stage_bars
from candlemill.plans.daily_run import Stage, run_daily
from candlemill.plans.dated_runs import run_for_date
from candlemill.plans.ingestion import delivered_bars
from candlemill.plans.loading import load_every_day
from candlemill.plans.maintenance import (
    RETENTION_DAYS,
    compact,
    expire_landing,
    reseed_symbols,
)
from candlemill.plans.publishing import publish_from_stored_indicators, refresh_ema_rsi
from candlemill.plans.refreshing import refresh_facts
from candlemill.runtime import build_session
from candlemill.schemas import RAW_BARS, RESPONSES, TICKERS
from candlemill.sources.landed import read_landing_folder
from candlemill.sources.run_modes import RunMode, filter_by_run_date
from candlemill.sources.tables import stream_table
from candlemill.sources.tickers import read_ticker_file
from candlemill.storage.layout import Grain, get_session_grain
from candlemill.storage.versions import list_superseded_folders
from candlemill.storage.warehouse import Warehouse

Command = Callable[[SparkSession, argparse.Namespace], None]


def main(argv: Sequence[str] | None = None) -> None:
    """Run a CLI command. The process exits with an error if a job or data test fails."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("candlemill").setLevel(logging.INFO)
    arguments.command(SparkSession.getActiveSession() or build_session(), arguments)


def _daily(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Land and load source responses, then rebuild, validate and publish the fact table."""
    warehouse = _open_warehouse(spark, arguments)
    inputs = _read_responses_and_tickers(spark, arguments)
    run_daily(
        warehouse, *inputs, arguments.mode, arguments.run_id, arguments.stop_after
    )


def _logged_run(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Run the incremental job idempotently for one run date and log the results per symbol."""
    warehouse = _open_warehouse(spark, arguments)
    inputs = _read_responses_and_tickers(spark, arguments)
    run_for_date(warehouse, *inputs, arguments.run_date)


def _refresh_facts(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Incrementally update the fact table from rows loaded since the last refresh."""
    refresh_facts(_open_warehouse(spark, arguments))


def _reseed(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Replace the raw rows of each backfilled symbol with its newly fetched history."""
    histories = delivered_bars(
        *_read_responses_and_tickers(spark, arguments), RunMode.BACKFILL
    )
    reseed_symbols(_open_warehouse(spark, arguments).raw, histories)


def _import_raw(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Append an existing Parquet table of raw bars to the warehouse."""
    _open_warehouse(spark, arguments).raw.append(
        spark.read.schema(RAW_BARS).parquet(arguments.bars)
    )


def _load_all(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Append all landed daily files to the raw table, including those already loaded."""
    load_every_day(_open_warehouse(spark, arguments))


def _refresh_ema_rsi(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Recompute only the EMA and RSI table."""
    warehouse = _open_warehouse(spark, arguments)
    refresh_ema_rsi(warehouse.ema_rsi, Layers.over(warehouse.raw.read()))


def _publish_facts(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Validate and publish only the fact table, using the stored EMA and RSI values."""
    warehouse = _open_warehouse(spark, arguments)
    layers = Layers.stored(warehouse.raw.read())
    publish_from_stored_indicators(warehouse.facts, layers, warehouse.ema_rsi.read())


def _expire_landed(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Expire old landing files written by the jobs and print superseded folders."""
    now = arguments.now if arguments.now.tzinfo else arguments.now.replace(tzinfo=UTC)
    expire_landing(_open_warehouse(spark, arguments).landing, now, arguments.days)
    _superseded(spark, arguments)


def _superseded(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Print the superseded table folders of a warehouse or stream, unused by new readers."""
    for path in list_superseded_folders(Folder(spark, arguments.warehouse)):
        print(path)


def _compact(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Rewrite the raw table without exact duplicates and print superseded folders.

    The rewrite also applies any change to the partition grain.
    """
    raw = _open_warehouse(spark, arguments).raw
    compact(raw.read(), raw)
    _superseded(spark, arguments)


def _test(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Run data quality tests on the staged bars and the published fact table."""
    warehouse = _open_warehouse(spark, arguments)
    STAGING_TESTS.require(stage_bars(warehouse.raw.read()))
    MART_TESTS.require(warehouse.facts.read())


def _query(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Run a built-in query against a folder of source tables."""
    result = QUERIES[arguments.name](spark, arguments.tables)
    if arguments.output:
        result.write.parquet(arguments.output)
    else:
        result.show(truncate=False)


def _stream(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Run a streaming job, resuming from its last checkpoint."""
    job_class = STREAMS[arguments.name]
    grain = arguments.grain or get_session_grain(spark)
    job = job_class.over(spark, arguments.tables, arguments.root, grain)
    stream = stream_table(spark, arguments.tables, job_class.source)
    job.start(stream, arguments.every).awaitTermination()


def _open_warehouse(spark: SparkSession, arguments: argparse.Namespace) -> Warehouse:
    landed_files = (
        read_landing_folder(spark, arguments.landed) if arguments.landed else None
    )
    return Warehouse(spark, arguments.warehouse, arguments.grain, landed_files)


def _read_responses_and_tickers(
    spark: SparkSession, arguments: argparse.Namespace
) -> tuple[DataFrame, DataFrame]:
    if arguments.tickers.endswith((".yaml", ".yml")):
        tickers = read_ticker_file(spark, arguments.tickers)
    else:
        tickers = spark.read.schema(TICKERS).parquet(arguments.tickers)
    responses = spark.read.schema(RESPONSES).parquet(arguments.responses)
    return filter_by_run_date(responses, arguments.run_date), tickers


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="candlemill", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, command: Command, **options: object
    ) -> argparse.ArgumentParser:
        summary = _get_docstring_summary(command)
        subparser = subparsers.add_parser(
            name, help=summary, description=summary, **options
        )
        subparser.set_defaults(command=command)
        return subparser

    grain_args = argparse.ArgumentParser(add_help=False)
    grain_args.add_argument(
        "--grain", type=Grain, choices=list(Grain), help="dates per partition"
    )
    warehouse_args = argparse.ArgumentParser(add_help=False, parents=[grain_args])
    warehouse_args.add_argument(
        "--warehouse", required=True, help="root folder of the warehouse"
    )
    warehouse_args.add_argument(
        "--landed", help="a landing folder that another writer fills; only read"
    )
    source_args = argparse.ArgumentParser(add_help=False, parents=[warehouse_args])
    source_args.add_argument(
        "--responses", required=True, help="Parquet table of source responses"
    )
    source_args.add_argument(
        "--tickers", required=True, help="ticker list, as YAML or Parquet"
    )
    date_args = argparse.ArgumentParser(add_help=False, parents=[source_args])
    date_args.add_argument(
        "--run-date", type=date.fromisoformat, help="only this day's responses"
    )

    daily = add_command("daily", _daily, parents=[date_args])
    daily.add_argument(
        "--mode", choices=list(map(str, RunMode)), default=RunMode.INCREMENTAL
    )
    daily.add_argument("--run-id", default="", help="lets a restart skip finished work")
    daily.add_argument(
        "--stop-after", choices=list(map(str, Stage)), default=Stage.PUBLISH
    )

    logged_run = add_command("logged-run", _logged_run, parents=[source_args])
    logged_run.add_argument(
        "run_date", type=date.fromisoformat, help="the day, as yyyy-mm-dd"
    )

    expire = add_command("expire-landed", _expire_landed, parents=[warehouse_args])
    expire.add_argument(
        "--now", required=True, type=datetime.fromisoformat, help="UTC by default"
    )
    expire.add_argument(
        "--days", type=int, default=RETENTION_DAYS, help="age at which files go"
    )

    add_command("refresh-facts", _refresh_facts, parents=[warehouse_args])
    add_command("reseed", _reseed, parents=[date_args])
    add_command("import-raw", _import_raw, parents=[warehouse_args]).add_argument(
        "bars", help="Parquet table"
    )
    add_command("load-all", _load_all, parents=[warehouse_args])
    add_command("refresh-ema-rsi", _refresh_ema_rsi, parents=[warehouse_args])
    add_command("publish-facts", _publish_facts, parents=[warehouse_args])
    add_command("compact", _compact, parents=[warehouse_args])
    add_command("superseded", _superseded, parents=[warehouse_args])
    add_command("test", _test, parents=[warehouse_args])

    stream = add_command("stream", _stream, parents=[grain_args])
    stream.add_argument("name", choices=STREAMS)
    stream.add_argument("--tables", required=True, help="folder of the source tables")
    stream.add_argument(
        "--root", required=True, help="folder for the job's tables and progress"
    )
    stream.add_argument(
        "--every", help="keep running at an interval such as '1 minute'"
    )

    query_help = "\n".join(
        f"  {name}\n      {_get_docstring_summary(query)}"
        for name, query in QUERIES.items()
    )
    query = add_command(
        "query",
        _query,
        epilog=f"queries:\n{query_help}",
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    query.add_argument(
        "name", choices=QUERIES, metavar="name", help="one of the queries below"
    )
    query.add_argument("--tables", required=True, help="folder of the source tables")
    query.add_argument(
        "--output", help="new folder for the result; without it a sample is shown"
    )
    return parser


def _get_docstring_summary(function: Callable[..., object]) -> str:
    return inspect.getdoc(function).splitlines()[0]
