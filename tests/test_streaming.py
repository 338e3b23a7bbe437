"""Tests that streaming results are independent of batch boundaries, arrival order and crashes."""

import random
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException
from candlemill.sources.tables import read_table, stream_table
from candlemill.storage.layout import Grain
from candlemill.storage.table import Table
from candlemill.storage.warehouse import Warehouse
from candlemill.streaming.indicators import RsiAlerts
from candlemill.streaming.ingestion import DayFileLoader
from candlemill.streaming.monitoring import FetchHealth, FetchSpans
from tests.awkward_tables import build_edge_case_rows
from tests.building import (
    NOON,
    append_file,
    bar,
    bars,
    day,
    make_source_df,
    make_record,
)
from tests.comparing import ExpectedResults, assert_same_rows


@pytest.fixture
def root(tmp_path):
    return str(tmp_path / "job")


@pytest.fixture
def rough_delivery(spark, tmp_path, monkeypatch):
    """Return a function that runs a job on three out-of-order micro-batches and returns its result.

    During the second micro-batch, the job crashes right after writing each of its tables, before
    Spark commits the batch, and is restarted.
    """
    original_publish = Table.publish
    crashed_paths = set()

    def publish_and_crash_once(table, version):
        original_publish(table, version)
        if table.folder.path not in crashed_paths:
            crashed_paths.add(table.folder.path)
            raise InterruptedError("made-up crash")

    def run_with_failures(job_factory, table_name):
        rows = build_edge_case_rows()[table_name]
        random.Random(3).shuffle(rows)
        append_file(tmp_path, table_name, rows[0::3])
        stream_df = stream_table(spark, str(tmp_path), table_name, batch_bytes=1)
        job_factory().catch_up(stream_df)

        append_file(tmp_path, table_name, rows[1::3])
        append_file(tmp_path, table_name, rows[2::3])
        monkeypatch.setattr(Table, "publish", publish_and_crash_once)
        while True:
            try:
                result_df = job_factory().catch_up(stream_df)
            except StreamingQueryException as error:
                assert "made-up crash" in str(error)
            else:
                assert crashed_paths
                return result_df

    return run_with_failures


def test_day_file_loader(spark, awkward, root, rough_delivery):
    warehouse = Warehouse(spark, root, Grain.YEAR)
    warehouse.raw.replace(read_table(spark, awkward, "ohlcv_raw"))
    expected = ExpectedResults(awkward)

    result_df = rough_delivery(partial(DayFileLoader, warehouse), "landed_files")

    assert_same_rows(result_df, expected.table("stream_load_day_files"))
    quarantine_sql = "FROM quarantine_landed_lines WHERE path LIKE '%/dt=%'"
    assert_same_rows(
        warehouse.refused_lines.read(),
        expected.sql(quarantine_sql, "quarantine_landed_lines"),
    )


def test_fetch_health(spark, awkward, root, rough_delivery):
    result_df = rough_delivery(partial(FetchHealth, spark, root), "api_responses")
    assert_same_rows(result_df, ExpectedResults(awkward).table("stream_fetch_health"))


def test_fetch_spans(spark, awkward, root, rough_delivery):
    result_df = rough_delivery(
        partial(FetchSpans, spark, root, Grain.MONTH), "fetched_bars"
    )
    assert_same_rows(result_df, ExpectedResults(awkward).table("stream_fetch_spans"))


def test_alert_is_retracted_when_earlier_fetch_arrives_late(spark, root):
    history_df = make_source_df(spark, "ohlcv_raw", bars("A", [10.0, 10.1] * 30))
    job = RsiAlerts(spark, root, history_df)

    job.absorb(
        make_source_df(
            spark, "fetched_bars", [make_record(2, NOON, bar("A", day(60), 20.0))]
        ),
        "first",
    )
    assert [row.zone for row in job.result().collect()] == ["overbought"]

    job.absorb(
        make_source_df(
            spark, "fetched_bars", [make_record(1, NOON, bar("A", day(60), 10.0))]
        ),
        "second",
    )
    assert job.result().isEmpty()
